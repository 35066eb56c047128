"""Analytics jobs.  Each public job takes ``(spark, data_dir)`` and returns a
DataFrame over the landed tables in ``data_dir``."""
