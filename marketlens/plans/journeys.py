"""Jobs that follow shoppers over time: sessions after installs, abandoned carts, page paths, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import business_day
from marketlens.operators.scans import time_bucket
from marketlens.operators.sequences import next_matching, with_next
from marketlens.plans.behavior import DAY, behavior_records, distinct_records, session_records
from marketlens.plans.marketing import events
from marketlens.plans.pages import get_requests
from marketlens.sources.tables import read_table

VISIT_GAP = 1800


def session_conversion_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per acquisition channel, installs followed by a shopping session with a purchase.

    An install converts if one of its device's accounts begins such a session
    no earlier than the install, so each account's latest one decides, and no
    install meets every session.
    """
    bought = (session_records(spark, data_dir).where(F.col("behavior") == "buy")
              .groupBy("user_id").agg(F.max("session_start").alias("last_purchase")))
    accounts = (read_table(spark, data_dir, "app_signins").where(F.col("user_id").isNotNull())
                .select("device_id", "user_id").distinct())
    devices = accounts.join(bought, "user_id", "left").groupBy("device_id").agg(
        F.max("last_purchase").alias("last_purchase"), F.lit(True).alias("linked"))
    installs = events(spark, data_dir).where((F.col("behavior") == "install") & F.col("channel").isNotNull())
    joined = installs.select("channel", "ts", F.col("user_id").alias("device_id")).join(devices, "device_id", "left")
    return (joined.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("installs"), F.count("linked").alias("linked_installs"),
                 F.count_if(F.col("last_purchase") * 1000 >= F.col("ts")).alias("converted_installs"))
            .withColumn("conversion_rate", F.col("converted_installs") / F.col("installs")))


def abandoned_carts(spark: SparkSession, data_dir: str, within: int = DAY) -> DataFrame:
    """Cart adds without a later purchase of the item by the shopper in less than 24 hours."""
    rec = distinct_records(behavior_records(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("ts").isNotNull()
        & F.col("behavior").isin("cart", "buy")))
    looked = next_matching(rec, ["user_id", "item_id"], ["ts", "seq"], time_bucket(-F.col("ts"), DAY),
                           "next_buy", F.when(F.col("behavior") == "buy", F.col("ts")))
    bought = F.coalesce(F.col("next_buy") - F.col("ts") < within, F.lit(False))
    return (looked.where((F.col("behavior") == "cart") & ~bought)
            .select("seq", "user_id", "item_id", "category_id", F.col("ts").alias("cart_time")))


def page_transitions(spark: SparkSession, data_dir: str, gap: int = VISIT_GAP) -> DataFrame:
    """How often visitors go from one page to the next within half an hour, and each step's share."""
    steps = with_next(get_requests(spark, data_dir).select("seq", "ip", "event_ts", "url"), ["ip"], ["event_ts", "seq"],
                      time_bucket(-F.col("event_ts"), 3600), {"url": F.col("url"), "ts": F.col("event_ts")})
    pairs = (steps.where(F.col("next_ts") - F.col("event_ts") < gap)
             .groupBy(F.col("url").alias("from_url"), F.col("next_url").alias("to_url")).agg(F.count(F.lit(1)).alias("cnt")))
    leaving = pairs.groupBy("from_url").agg(F.sum("cnt").alias("leaving"))
    return pairs.join(leaving, "from_url").select("from_url", "to_url", "cnt", (F.col("cnt") / F.col("leaving")).alias("share"))


def shopper_retention_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business day of first activity, how many of its shoppers are active on each later day."""
    active = (behavior_records(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
              .select("user_id", business_day("ts").alias("day")).distinct())
    first = active.groupBy("user_id").agg(F.min("day").alias("cohort_day"))
    returns = (active.join(first, "user_id").groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_since"))
               .agg(F.count(F.lit(1)).alias("shoppers")))
    sizes = returns.where("days_since = 0").select("cohort_day", F.col("shoppers").alias("cohort_size"))
    return returns.join(sizes, "cohort_day").select(
        "cohort_day", "days_since", "shoppers", "cohort_size", (F.col("shoppers") / F.col("cohort_size")).alias("retention"))
