"""Result sinks: labelled output, routing one computation to several sinks,
and idempotent per-batch table writes.

Streaming jobs write through ``foreachBatch``.  Each micro-batch lands in
its own ``batch_id=<n>`` partition with dynamic partition overwrite, so a
batch replayed after a failure replaces its earlier output instead of adding
to it; together with the query checkpoint this gives exactly-once results.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_results(df: DataFrame, path: str | None = None, label: str | None = None,
                  format: str = "parquet", mode: str = "append", partition_by: list[str] | None = None):
    """Write a batch or streaming result, optionally tagged with a ``label`` column.

    For streams, returns the started query writing with ``format`` (use
    ``console`` or ``memory`` for inspection); ``path`` doubles as the
    output location and, with ``/_checkpoint`` appended, the checkpoint.
    """
    if label is not None:
        df = df.withColumn("label", F.lit(label))
    if df.isStreaming:
        writer = df.writeStream.format(format).outputMode("append")
        if path:
            writer = writer.option("path", path).option("checkpointLocation", path.rstrip("/") + "_checkpoint")
        return writer.start()
    writer = df.write.mode(mode).format(format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.save(path) if path else writer.save()


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch idempotently under ``path/batch_id=<n>``."""
    out = df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *(partition_by or [])).parquet(path))


def route(df: DataFrame, by: Column, sinks: dict[str, Callable[[DataFrame], None]]) -> None:
    """Send the rows of one computation to several sinks by a routing value.

    The input is computed once (persisted), then each sink receives the rows
    whose ``by`` value equals its name.
    """
    tagged = df.withColumn("_route", by).persist()
    try:
        for name, sink in sinks.items():
            sink(tagged.where(F.col("_route") == F.lit(name)).drop("_route"))
    finally:
        tagged.unpersist()


def route_batches(sinks: dict[str, str], by: str, partition_by: list[str] | None = None):
    """A ``foreachBatch`` function that routes rows to one table per route value."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        route(batch, F.col(by), {name: (lambda d, p=path: write_batch(d, p, batch_id, partition_by))
                                 for name, path in sinks.items()})
    return handle


def write_table_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a table with ``df``: re-running on the same input gives the same table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    writer.parquet(path)


def write_with_quarantine(valid: DataFrame, rejected: DataFrame, path: str, quarantine_path: str,
                          partition_by: list[str] | None = None) -> None:
    """Write valid rows and rejected rows (with their ``reason``) as two tables."""
    write_table_once(valid, path, partition_by)
    write_table_once(rejected, quarantine_path)


class VersionedTable:
    """A small results table rewritten as a whole per committed batch.

    Versions live in ``path/v=<batch_id>`` and every commit appends one row
    to ``path/_commits``; the table is the newest committed version.
    Committing a batch that is already committed is a no-op, which makes a
    replayed micro-batch harmless.  All reads and writes go through Spark
    data sources, so the folder may live on any shared file system.  On a
    cluster with a transactional table format this is where a ``MERGE``
    would go.
    """

    def __init__(self, spark, path: str, schema):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.commits = os.path.join(path, "_commits")

    def committed(self) -> int | None:
        try:
            rows = self.spark.read.schema("batch_id bigint").json(self.commits).agg(F.max("batch_id")).collect()
        except Exception as exc:  # no commit yet: the folder does not exist
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return rows[0][0]

    def read(self) -> DataFrame:
        last = self.committed()
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.path, f"v={last}"))

    def commit(self, df: DataFrame, batch_id: int) -> bool:
        last = self.committed()
        if last is not None and batch_id <= last:
            return False
        df.write.mode("overwrite").parquet(os.path.join(self.path, f"v={batch_id}"))
        (self.spark.createDataFrame([(int(batch_id),)], "batch_id bigint")
         .write.mode("append").json(self.commits))
        return True
