"""Typed readers for the landed e-commerce log tables.

Every table is read with a fixed schema, so no job depends on schema
inference and a column type never changes with the data.  Readers return
lazy DataFrames: Catalyst prunes columns and pushes filters into the Parquet
scan, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "access_log": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "ad_clicks": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "marketing_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "login_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "order_events": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("pay_id", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "receipts": T.StructType([
        T.StructField("pay_id", T.StringType()),
        T.StructField("pay_channel", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "app_signins": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", T.LongType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``data_dir`` with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """A landed table as the source of a stream, which takes a single file only where a pattern finds it."""
    return f"{table_path(data_dir, name)}*"


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of landed Parquet files for ``name`` as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Scan text files, one row per line, in a ``value`` column.

    Batch reads also carry ``seq``, a unique id that increases with the
    line's position inside each file split, so lines keep their file order
    without a global sort (which would funnel every line through one task).
    """
    if stream:
        return spark.readStream.text(path)
    return spark.read.text(path).withColumn("seq", F.monotonically_increasing_id())


def read_kafka_lines(spark: SparkSession, servers: str, topic: str,
                     group_id: str | None = None, starting_offsets: str = "earliest") -> DataFrame:
    """Consume a Kafka topic as text messages: ``partition, offset, value, arrival_time``.

    Needs the Spark Kafka connector on the classpath.  A record is known by
    partition and offset together, as offsets repeat across partitions.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load().select(
        F.col("value").cast("string").alias("value"),
        "partition", "offset",
        F.col("timestamp").alias("arrival_time"),
    )
