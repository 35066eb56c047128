"""Cross-log monitoring: how far each event log runs out of time order.

The measurements size watermark delays: a record's lag is the largest event
time that arrived before it minus its own, when positive.  All five logs are
scanned in one bucketed running-maximum pass keyed by table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import floor_div
from marketlens.operators.scans import Scan, scan_before, seq_bucket
from marketlens.sources.tables import read_table

# Logs measured, with the divisor that turns their event time into seconds.
LOGS = (("user_behavior", 1), ("ad_clicks", 1), ("marketing_events", 1000), ("login_events", 1),
        ("order_events", 1))


def event_time_disorder_stats(spark: SparkSession, data_dir: str, rows_per_bucket: int = 1 << 18) -> DataFrame:
    """Per log: records, late records, largest lag and counts of lags over a minute and an hour."""
    parts = []
    for name, per_second in LOGS:
        t = read_table(spark, data_dir, name).where(F.col("ts").isNotNull())
        secs = floor_div(F.col("ts"), per_second) if per_second != 1 else F.col("ts")
        parts.append(t.select(F.lit(name).alias("table_name"), "seq", secs.alias("t")))
    # Only shopper behaviour is delivered more than once.
    parts[0] = parts[0].dropDuplicates(["seq"])
    records = reduce(DataFrame.unionByName, parts)
    scanned = scan_before(records, ["table_name"], [F.col("seq")], seq_bucket("seq", rows_per_bucket),
                          [Scan("_max_before", F.col("t"), "max")])
    lag = F.col("_max_before") - F.col("t")
    late = F.coalesce(lag > 0, F.lit(False))
    names = spark.createDataFrame([(name,) for name, _ in LOGS], "table_name string")
    stats = (scanned.groupBy("table_name")
             .agg(F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records"),
                  F.coalesce(F.max(F.when(late, lag)), F.lit(0)).cast("bigint").alias("max_lag_seconds"),
                  F.count_if(late & (lag > 60)).alias("late_over_60s"),
                  F.count_if(late & (lag > 3600)).alias("late_over_3600s")))
    # A log without records has a row of zeros.
    return names.join(stats, "table_name", "left").fillna(0)
