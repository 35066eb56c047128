"""What the corpus operators share: table access, words, saved steps and distributed numbering."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import checkpoint_root

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps do not repeat it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def words(text: Column) -> Column:
    """The words of a text as an array; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


def in_file_order(df: DataFrame) -> DataFrame:
    """The rows of a written table (read from Parquet) in the order in which they lie in its files.

    A scan takes files in any order; this one sorts by the number in a file's name and the row's place in the file.
    """
    place = [F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long"), F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    placed = df.select("*", F.struct(*(c.alias(f"p{i}") for i, c in enumerate(place))).alias("_place"))
    return placed.repartitionByRange("_place").sortWithinPartitions("_place").drop("_place")


def starts(df: DataFrame, group: list[str], order: str, size: Column, name: str) -> DataFrame:
    """For each ``(group, order)``: the sum of ``size`` over the group's smaller ``order`` values.

    Rows are summed before they are sorted, so a group of any size costs one row per ``order`` value.
    """
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.groupBy(*group, order).agg(size.alias("_sum"))
            .select(*group, order, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias(name)))


def numbered(df: DataFrame, group: list[str], name: str, row: str | None = None, chunk_bits: int = 16) -> DataFrame:
    """``df`` with the column ``name``: a gapless number from 0 within each group (non-null columns).

    Rows are numbered by ``row``, a column of distinct integers, in chunks of
    ``2 ** chunk_bits`` values: each chunk numbers its own rows and adds the
    counts of the chunks before it, so no group has to fit in one task.
    Without ``row``, ``df`` must be saved, as its rows are then told apart by
    their place in it, and a partition is a chunk.
    """
    if row is None:
        row, chunk_bits = "_row", 33
        df = df.withColumn(row, F.monotonically_increasing_id())
    placed = df.withColumn("_chunk", F.shiftright(row, chunk_bits))
    first = starts(placed, group, "_chunk", F.count(F.lit(1)), "_first")
    within = F.row_number().over(Window.partitionBy(*group, "_chunk").orderBy(row))
    return (placed.withColumn("_within", within).join(first, [*group, "_chunk"])
            .withColumn(name, F.col("_first") + F.col("_within") - 1)
            .drop("_row", "_chunk", "_first", "_within"))
