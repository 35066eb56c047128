"""marketlens: e-commerce event-log analytics on Spark.

Batch and streaming DataFrame jobs over landed shop logs: behaviour events,
web-server access lines, ad clicks, app-marketing events, login attempts,
order events and payment receipts.  The building blocks are

* ``sources``   -- typed readers for the landed tables, text/Kafka readers, sinks;
* ``functions`` -- column expressions (event time, business day, log parsing);
* ``operators`` -- reusable DataFrame operators (sliding counts, top-N,
  daily caps, ordered scans, sequence patterns, graph components);
* ``plans``     -- the analytics jobs, each ``(spark, data_dir) -> DataFrame``;
* ``streaming`` -- Structured Streaming versions with checkpoints and sinks.
"""

__version__ = "0.1.0"
