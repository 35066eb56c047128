"""Jobs over the app-marketing event log (``marketing_events``).

Event times are epoch milliseconds and stay in milliseconds: windows and
days are computed on the integer value, so sub-second times are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import business_day, drop_events, is_one_of
from marketlens.operators.windows import sliding_aggregate
from marketlens.sources.tables import read_table

MS = 1000
DAY_MS = 86400 * MS
BEHAVIORS = ("view", "download", "install", "uninstall")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "marketing_events")


def marketing_by_channel(spark: SparkSession, data_dir: str, size_ms: int = DAY_MS,
                         slide_ms: int = 5 * MS) -> DataFrame:
    """Events other than uninstalls per channel and behaviour, per day-long window sliding 5 s.

    Only the exact value ``uninstall`` is dropped; variants and nulls stay.
    With 17,280 windows per event, counts come from the pane running-sum form.
    """
    kept = events(spark, data_dir).where(drop_events("behavior", "uninstall"))
    counts = sliding_aggregate(kept, ["channel", "behavior"], "ts", size_ms, slide_ms)
    return counts.select(F.timestamp_millis(F.col("window_end") - size_ms).alias("window_start"),
                         F.timestamp_millis("window_end").alias("window_end"),
                         "channel", "behavior", "cnt")


def marketing_daily_totals_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per business day, channel and behaviour, uninstalls included."""
    return (events(spark, data_dir)
            .groupBy(business_day("ts", MS).alias("business_day"), "channel", "behavior")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")))


def approx_marketing_users_per_channel(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Events and a HyperLogLog++ estimate of distinct users per business day and channel."""
    agg = (events(spark, data_dir)
           .groupBy(business_day("ts", MS).alias("business_day"), "channel")
           .agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", rsd).alias("_est")))
    return agg.select("business_day", "channel", "events",
                      F.least(F.col("_est"), F.col("events")).alias("users_estimate"))


def counted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir).where(is_one_of("behavior", BEHAVIORS) & F.col("channel").isNotNull())


def marketing_funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers, downloaders, installers and uninstallers per acquisition channel.

    A user's channel is the one on their earliest counted event.  Everything
    is one aggregation per user (mergeable ``min_by`` and flags), then one
    per channel.
    """
    per_user = (counted_events(spark, data_dir).groupBy("user_id")
                .agg(F.min_by("channel", F.struct("ts", "seq")).alias("channel"),
                     *[F.max(F.col("behavior") == b).alias(b) for b in BEHAVIORS]))
    agg = per_user.groupBy("channel").agg(
        F.count_if("view").alias("viewers"), F.count_if("download").alias("downloaders"),
        F.count_if("install").alias("installers"), F.count_if("uninstall").alias("uninstallers"))
    rate = F.when(F.col("viewers") > 0, F.col("installers").cast("double") / F.col("viewers"))
    return agg.select("channel", "viewers", "downloaders", "installers", "uninstallers",
                      rate.alias("install_rate"))


def install_to_uninstall_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per install channel, time from a user's first install to the first uninstall after it."""
    ev = events(spark, data_dir).where(is_one_of("behavior", ("install", "uninstall"))
                                       & F.col("channel").isNotNull())
    first_install = (ev.where(F.col("behavior") == "install").groupBy("user_id")
                     .agg(F.min(F.struct("ts", "seq", "channel")).alias("i")))
    uninstalls = ev.where(F.col("behavior") == "uninstall").select("user_id", "ts", "seq")
    pairs = (first_install.join(uninstalls, "user_id")
             .where(F.struct(F.col("ts"), F.col("seq")) > F.struct(F.col("i.ts"), F.col("i.seq")))
             .groupBy("user_id")
             .agg(F.first("i").alias("i"), F.min(F.struct("ts", "seq")).alias("u")))
    minutes = (F.col("u.ts") - F.col("i.ts")) / F.lit(60000.0)
    return (pairs.select(F.col("i.channel").alias("channel"), minutes.alias("m"))
            .groupBy("channel")
            .agg(F.count(F.lit(1)).alias("pairs"), F.min("m").alias("min_minutes"),
                 F.max("m").alias("max_minutes"), F.avg("m").alias("mean_minutes")))


def ingest_marketing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed marketing events with millisecond event time."""
    valid, _ = split_marketing_events(events(spark, data_dir))
    return valid


def split_marketing_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    reason = (F.when(~is_one_of("behavior", BEHAVIORS), F.lit("bad_behavior"))
              .when(F.col("channel").isNull(), F.lit("null_channel")))
    tagged = raw.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).select(
        "seq", "user_id", "behavior", "channel", F.timestamp_millis("ts").alias("event_time"))
    return valid, tagged.where(F.col("reason").isNotNull())
