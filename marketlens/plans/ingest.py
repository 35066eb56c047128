"""Ingestion: raw text lines or landed tables into typed tables plus quarantine.

Text logs arrive as headerless, unquoted comma-separated lines in a fixed
field order; fields are split with ``split`` (which keeps an empty field as
``""``) and cast with ``try_cast``, so an unparsable number marks the row
invalid instead of failing the job.  Extra fields are ignored.

``write_ingested`` writes the valid rows of a landed table to
``out/<table>`` and the rejected rows with their ``reason`` to
``out/<table>_quarantine``, replacing earlier output: running it twice on the
same input gives the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans import ads, behavior, logins, marketing, orders
from marketlens.sources.sinks import VersionedTable, write_with_quarantine
from marketlens.sources.tables import TABLE_SCHEMAS, read_table

# Field order of each text log (the columns after ``seq`` in the typed table).
CSV_FIELDS = {name: [f for f in schema.fieldNames() if f != "seq"] for name, schema in TABLE_SCHEMAS.items()
              if name != "access_log"}


def parse_csv_lines(lines: DataFrame, name: str, value: str = "value") -> DataFrame:
    """Typed rows of table ``name`` from comma-separated text lines.

    Keeps ``seq`` when the input has it.  An empty numeric field is null.
    Adds ``reason`` (null when the line has every field and every non-empty
    number parses).
    """
    schema = TABLE_SCHEMAS[name]
    fields = CSV_FIELDS[name]
    parts = F.split(F.col(value), ",", -1)
    typed = []
    bad_number = F.lit(False)
    for i, f in enumerate(fields):
        raw = F.get(parts, i)
        typ = schema[f].dataType.simpleString()
        if typ == "string":
            typed.append(raw.alias(f))
            continue
        # An empty numeric field is a missing value; anything else must parse.
        present = F.when(raw != "", raw)
        typed.append(present.try_cast(typ).alias(f))
        bad_number = bad_number | (present.isNotNull() & present.try_cast(typ).isNull())
    reason = (F.when(F.size(parts) < len(fields), F.lit("too_few_fields"))
              .when(bad_number, F.lit("bad_number")))
    keep = [c for c in lines.columns if c == "seq"]
    return lines.select(*keep, *typed, reason.alias("reason"))


def render_csv_lines(df: DataFrame, name: str) -> DataFrame:
    """The inverse of :func:`parse_csv_lines`: ``seq`` and a ``value`` text line per row."""
    fields = CSV_FIELDS[name]
    return df.select("seq", F.concat_ws(",", *[F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields])
                     .alias("value"))


SPLITTERS = {
    "user_behavior": (behavior.split_behaviors, ["event_date"]),
    "ad_clicks": (ads.split_ad_clicks, ["business_day"]),
    "login_events": (logins.split_logins, None),
    "order_events": (orders.split_orders, None),
    "marketing_events": (marketing.split_marketing_events, None),
}


def write_ingested(spark: SparkSession, data_dir: str, out_root: str, name: str) -> None:
    """Write the typed table and its quarantine for one landed log."""
    if name == "access_log":
        from marketlens.plans import pages
        valid = pages.ingest_access_log(spark, data_dir)
        rejected = pages.rejected_lines(spark, data_dir)
        write_with_quarantine(valid, rejected, os.path.join(out_root, name), os.path.join(out_root, f"{name}_quarantine"))
        return
    if name == "receipts":
        write_with_quarantine(orders.ingest_receipts(spark, data_dir), spark.createDataFrame([], "reason string"),
                              os.path.join(out_root, name), os.path.join(out_root, f"{name}_quarantine"))
        return
    split, partition_by = SPLITTERS[name]
    valid, rejected = split(read_table(spark, data_dir, name))
    write_with_quarantine(valid, rejected, os.path.join(out_root, name), os.path.join(out_root, f"{name}_quarantine"),
                          partition_by)


BLACKLIST_SCHEMA = "user_id bigint, ad_id bigint, business_day date, seq bigint, msg string"


def merge_blacklist(spark: SparkSession, warnings: DataFrame, table: str, batch_id: int) -> bool:
    """Merge warnings into the blacklist keyed by user, ad and business day.

    A key already present keeps its first warning, so re-running a batch, or
    feeding the same warnings twice, adds nothing.
    """
    t = VersionedTable(spark, table, spark.createDataFrame([], BLACKLIST_SCHEMA).schema)
    merged = (t.read().withColumn("_old", F.lit(0)).unionByName(warnings.withColumn("_old", F.lit(1)))
              .withColumn("_r", F.row_number().over(
                  Window.partitionBy("user_id", "ad_id", "business_day").orderBy("_old", "seq")))
              .where("_r = 1").drop("_r", "_old"))
    return t.commit(merged, batch_id)
