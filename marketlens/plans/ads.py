"""Jobs over the ad-click log (``ad_clicks``): daily click caps, blacklist
warnings and click statistics by province and city.

The cap allows 100 clicks per user, ad and business day (the UTC+8 date),
counted in arrival order; click 101 raises one blacklist warning and later
clicks are dropped silently.  The same user's other ads are unaffected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import business_day, local_hour, window_label
from marketlens.operators.caps import cap_daily, cap_overflow_marks
from marketlens.operators.ranking import top_n
from marketlens.operators.windows import sliding_aggregate
from marketlens.session import scratch_path
from marketlens.sources.tables import read_table, stream_path

MAX_CLICKS = 100
CAP_KEYS = ["user_id", "ad_id", "business_day"]
# Blacklist warning text; the number is the daily cap.
WARNING_TEMPLATE = "Click ad over %d times today."


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad clicks with their business day."""
    return read_table(spark, data_dir, "ad_clicks").withColumn("business_day", business_day("ts"))


def passed_clicks(spark: SparkSession, data_dir: str, max_count: int = MAX_CLICKS) -> DataFrame:
    return cap_daily(clicks(spark, data_dir), CAP_KEYS, max_count)


def capped_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks that survive the daily cap, numbered per user, ad and day."""
    return passed_clicks(spark, data_dir).select(
        "seq", "user_id", "ad_id", "province", "city", "ts", "business_day", "click_no")


def ad_blacklist_warnings(spark: SparkSession, data_dir: str, max_count: int = MAX_CLICKS) -> DataFrame:
    """One warning per user, ad and business day, at the click that exceeds the cap."""
    marks = cap_overflow_marks(clicks(spark, data_dir), CAP_KEYS, max_count)
    return marks.select("user_id", "ad_id", "business_day", "seq",
                        F.lit(WARNING_TEMPLATE % max_count).alias("msg"))


def ad_click_daily_counts(spark: SparkSession, data_dir: str, max_count: int = MAX_CLICKS) -> DataFrame:
    """Clicks per user, ad and day with passed and dropped counts under the cap."""
    agg = (clicks(spark, data_dir).groupBy(*CAP_KEYS)
           .agg(F.count(F.lit(1)).alias("clicks"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    passed = F.least(F.col("clicks"), F.lit(max_count))
    return agg.select(*CAP_KEYS, "clicks", passed.alias("passed"), (F.col("clicks") - passed).alias("dropped"),
                      "first_ts", "last_ts")


def blacklist_by_province_daily(spark: SparkSession, data_dir: str, max_count: int = MAX_CLICKS) -> DataFrame:
    """Per business day and province, blacklisted user-ad pairs and dropped clicks.

    Dropped clicks per (user, ad, day, province) are all clicks minus passed
    clicks, computed as one additive aggregation over a union (+1 for every
    click, -1 for every passed click) instead of a join, so the hot pair
    needs no special handling and null provinces group naturally.
    """
    key = [*CAP_KEYS, "province"]
    everything = clicks(spark, data_dir).select(*key, F.lit(1).alias("_d"))
    passed = passed_clicks(spark, data_dir, max_count).select(*key, F.lit(-1).alias("_d"))
    dropped = (everything.unionByName(passed).groupBy(*key).agg(F.sum("_d").alias("dropped"))
               .where(F.col("dropped") > 0))
    return (dropped.groupBy("business_day", "province")
            .agg(F.count(F.lit(1)).alias("blacklisted_pairs"), F.sum("dropped").alias("dropped_clicks")))


HOUR = 3600


def ad_clicks_by_province_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed clicks per province for every hour-long window sliding every 5 seconds."""
    counts = sliding_aggregate(passed_clicks(spark, data_dir), ["province"], "ts", HOUR, 5)
    return counts.select(F.timestamp_seconds("window_end").alias("window_end"), "province", "cnt")


def capped_clicks_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed clicks per province and sliding hour, from a stream over the landed clicks.

    The stream also writes its blacklist warnings, beside the counts.
    """
    from marketlens.streaming.jobs import live_province_clicks, start_capped_province_counts
    root = scratch_path(spark, "province-counts")
    start_capped_province_counts(spark, stream_path(data_dir, "ad_clicks"), root, f"{root}/warnings", f"{root}/checkpoint").awaitTermination()
    return live_province_clicks(spark, root).table().select(F.timestamp_seconds("window_end").alias("window_end"), "province", "cnt")


def raw_ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clicks per province per sliding hour (5-second slide), ends labelled as text."""
    counts = sliding_aggregate(read_table(spark, data_dir, "ad_clicks"), ["province"], "ts", HOUR, 5)
    return counts.select(window_label("window_end", "yyyy/MM/dd-HH:mm:ss").alias("window_end"),
                         "province", "cnt")


def top_ads_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 minutes, each province's three most clicked ads of the last hour, after the cap."""
    passed = passed_clicks(spark, data_dir).where(F.col("province").isNotNull())
    counts = sliding_aggregate(passed, ["province", "ad_id"], "ts", HOUR, 300)
    ranked = top_n(counts, ["window_end", "province"], [F.desc("cnt"), F.asc("ad_id")], 3)
    return ranked.select(F.timestamp_seconds("window_end").alias("window_end"), "province", "rank",
                         "ad_id", "cnt")


def ad_clicks_by_city_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clicks and distinct clicking users per province, city and UTC+8 hour."""
    return (read_table(spark, data_dir, "ad_clicks")
            .groupBy(local_hour("ts").alias("local_hour"), "province", "city")
            .agg(F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users")))


def ingest_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clicks with UTC event time and business day; clicks without province are set aside."""
    valid, _ = split_ad_clicks(read_table(spark, data_dir, "ad_clicks"))
    return valid


def split_ad_clicks(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    reason = F.when(F.col("province").isNull(), F.lit("null_province"))
    tagged = raw.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).select(
        "seq", "user_id", "ad_id", "province", "city", F.timestamp_seconds("ts").alias("event_time"),
        business_day("ts").alias("business_day"))
    return valid, tagged.where(F.col("reason").isNotNull())
