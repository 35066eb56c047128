"""Shards by jump consistent hashing, as plain column expressions.

A key's shard follows from the key and the number of shards alone: no ring
table is kept, and one more shard takes its share of rows from all others
while every other row stays where it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import numbered, saved, table

SHARDS = 24


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of a key; null is a key like any other.

    The key draws a growing list of shard counts at which it moves; the last
    one below ``shards`` names its shard.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def next_move(shard: Column | int, draw: Column | int) -> Column:
        # A uniform number in (0, 1] from 53 bits of the hash of key and draw.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(draw)), 11) + 1) / F.lit(float(1 << 53))
        return F.floor((F.lit(shard) + 1) / uniform).cast("long")

    first = F.struct(F.lit(0).cast("long").alias("shard"), next_move(0, 0).alias("next"))
    jump = lambda s, i: F.when(s["next"] < shards, F.struct(s["next"].alias("shard"), next_move(s["next"], i).alias("next"))).otherwise(s)
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), first, jump, lambda s: s["shard"].cast("int"))


def assign_shards(rows: DataFrame, key: str, shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard``, ``grown_shard`` (after adding one more shard) and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps.  Columns of these
    names are replaced, all others pass.  Rows with equal keys, null included,
    share a shard; an empty table stays empty.
    """
    # The key may be one of the columns replaced.
    keyed = rows.withColumn("_key", F.col(key))
    placed = (keyed.withColumn("shard", jump_shard(F.col("_key"), shards))
              .withColumn("grown_shard", jump_shard(F.col("_key"), shards + 1)).drop("slot", "_key"))
    return numbered(saved(placed), ["shard"], "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its stored size and checksum (null text: empty)."""
    text = F.coalesce("text", F.lit(""))
    sized = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(sized, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
