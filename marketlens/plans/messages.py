"""Behaviour records from the text messages of a partitioned message queue.

A record is known by its partition and offset together; offsets alone repeat
across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import epoch_to_ts

# Field name and type by position in the comma-separated message.
FIELDS = (("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"), ("behavior", "string"), ("ts", "bigint"))


def decoded_behaviors(messages: DataFrame) -> DataFrame:
    """``partition, offset``, the typed fields and ``reason``, which is null for valid messages.

    A time that no timestamp can show, such as one in microseconds, makes a message invalid.
    ``messages`` has ``partition, offset, value``, from a table or a stream.
    """
    def typed(i: int, kind: str) -> Column:
        raw = F.get("parts", F.lit(i))
        return raw if kind == "string" else F.when(raw.rlike(r"\A-?[0-9]+\z"), raw.try_cast(kind))

    fields = F.struct(F.coalesce(F.size("parts"), F.lit(0)).alias("_n"), *(typed(i, kind).alias(name) for i, (name, kind) in enumerate(FIELDS)))
    # As a row of its own a message is split and typed once, and not again for each condition on its fields.
    fields = (messages.select("partition", "offset", F.split("value", ",", -1).alias("parts"))
              .select("partition", "offset", F.inline(F.array(fields))))
    missing = F.coalesce(*(F.when(F.col(name).isNull(), F.lit(f"bad_{name}")) for name, kind in FIELDS if kind != "string"))
    reason = (F.when(F.col("_n") < len(FIELDS), F.lit("too_few_fields"))
              .otherwise(F.coalesce(missing, F.when(epoch_to_ts("ts").isNull(), F.lit("ts_out_of_range")))))
    return fields.withColumn("reason", reason).drop("_n")


def ingest_behavior_messages(messages: DataFrame) -> DataFrame:
    """Typed behaviour events of the valid messages, each record once however often it was delivered."""
    return (decoded_behaviors(messages).where(F.col("reason").isNull()).dropDuplicates(["partition", "offset"])
            .withColumn("event_time", epoch_to_ts("ts")).drop("ts", "reason"))


def rejected_behavior_messages(messages: DataFrame) -> DataFrame:
    """Partition, offset and reason of each message that can't be read."""
    return (decoded_behaviors(messages).where(F.col("reason").isNotNull()).dropDuplicates(["partition", "offset"])
            .select("partition", "offset", "reason"))
