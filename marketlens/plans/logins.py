"""Jobs over the login-attempt log (``login_events``): failure alerts,
address statistics and account linking.

A failure is an attempt whose ``event_type`` is exactly ``fail``; any other
value, null included, is a non-failure.  Event order is ``(ts, seq)``;
arrival order is ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import hour_start, utc_day
from marketlens.operators.graph import connected_components
from marketlens.operators.scans import Scan, scan_before, seq_bucket, time_bucket
from marketlens.operators.sequences import burst_episodes, next_matching, with_next, with_previous
from marketlens.sources.tables import read_table

WITHIN = 2
MORE_THAN = 2
# Ordering buckets: an hour of event time, or 2**18 arrival offsets.
TIME_BUCKET = 3600
SEQ_BUCKET = 1 << 18
# Alert texts; the numbers are the time limit in seconds and counts.
BURST_TEMPLATE = "login fail in %ds for %d times."
CONSECUTIVE_TEMPLATE = "login fail 2 times in %ds"
PAIR_TEMPLATE = "login fail  2 time in %d   to   %d"
TAKEOVER_WINDOW = 600


def attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = read_table(spark, data_dir, "login_events")
    return ev.withColumn("is_fail", F.coalesce(F.col("event_type") == "fail", F.lit(False)))


def _event_order_scans(ev: DataFrame, bucket_seconds: int = TIME_BUCKET) -> DataFrame:
    values = {"is_fail": F.col("is_fail"), "ts": F.col("ts"), "seq": F.col("seq")}
    ev = with_previous(ev, ["user_id"], ["ts", "seq"], time_bucket("ts", bucket_seconds), values)
    return with_next(ev, ["user_id"], ["ts", "seq"], time_bucket(-F.col("ts"), bucket_seconds),
                     {"is_fail": F.col("is_fail"), "ts": F.col("ts")})


def bursts(spark: SparkSession, data_dir: str, within: int = WITHIN, more_than: int = MORE_THAN,
           bucket_seconds: int = TIME_BUCKET) -> DataFrame:
    """Failure episodes with more than ``more_than`` failures (see :func:`login_fail_bursts`)."""
    ev = _event_order_scans(attempts(spark, data_dir), bucket_seconds)
    fails = ev.where("is_fail")
    # A segment is a run of failures with no other event between them and no
    # gap above `within`; episodes never cross a segment boundary.
    starts = fails.withColumn(
        "_start", F.when(F.col("prev_is_fail").isNull() | ~F.col("prev_is_fail")
                         | (F.col("ts") - F.col("prev_ts") > within), F.struct("ts", "seq")))
    seg = scan_before(starts, ["user_id"], [F.col("ts"), F.col("seq")], time_bucket("ts", bucket_seconds),
                      [Scan("_prior", F.col("_start"), "max")])
    seg = seg.withColumn("segment", F.coalesce("_start", "_prior"))
    # Compact each segment to one row per second first (partial aggregation),
    # then gather the per-second counts: the array grows with the segment's
    # duration, not with the number of failures in it.
    per_second = (seg.groupBy("user_id", "segment", "ts")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.max_by(F.struct("next_is_fail", "next_ts"), F.col("seq")).alias("_after")))
    grouped = (per_second.groupBy("user_id", "segment")
               .agg(F.array_sort(F.collect_list(F.struct("ts", "n"))).alias("_seconds"),
                    F.max_by("_after", F.col("ts")).alias("_after")))
    episodes = grouped.select(
        "user_id", "_after", F.explode(burst_episodes(F.col("_seconds"), within, more_than)).alias("e"))
    cancelled = (F.col("e.is_last") & (F.col("_after.next_is_fail") == F.lit(False))
                 & (F.col("_after.next_ts") <= F.col("e.first_time") + within))
    return (episodes.where((F.col("e.fail_count") > more_than) & ~F.coalesce(cancelled, F.lit(False)))
            .select("user_id", F.col("e.first_time").alias("first_time"),
                    F.col("e.last_time").alias("last_time"), F.col("e.fail_count").alias("fail_count")))


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert for more than two failures within 2 seconds of an episode's first failure.

    Walking an account's events in event order, a failure opens an episode at
    ``t0``; failures up to ``t0 + 2`` join it; any other event inside the
    episode cancels it; the first event beyond ``t0 + 2`` (or the end of the
    input) closes it.  Segments of back-to-back failures are found with
    bucketed scans, and each segment's episodes are built by one JVM
    ``aggregate`` over its sorted per-second failure counts.
    """
    b = bursts(spark, data_dir)
    return b.select("user_id", "first_time", "last_time", "fail_count",
                    F.format_string(BURST_TEMPLATE, F.lit(WITHIN), F.col("fail_count"))
                    .alias("msg"))


def login_fail_consecutive(spark: SparkSession, data_dir: str, within: int = WITHIN) -> DataFrame:
    """Alert when a failure follows the account's previous failure in arrival order within 2 s.

    The kept failure is the immediately preceding arrival when that is a
    failure (a non-failure clears it); the time test is signed, so an older
    failure arriving later always alerts.
    """
    ev = with_previous(attempts(spark, data_dir), ["user_id"], ["seq"], seq_bucket("seq", SEQ_BUCKET),
                       {"is_fail": F.col("is_fail"), "ts": F.col("ts")})
    hits = ev.where(F.col("is_fail") & F.coalesce(F.col("prev_is_fail"), F.lit(False))
                    & (F.col("ts") < F.col("prev_ts") + within))
    return hits.select("user_id", "seq", F.col("prev_ts").alias("first_time"), F.col("ts").alias("last_time"),
                       F.lit(CONSECUTIVE_TEMPLATE % within).alias("msg"))


def login_fail_pairs(spark: SparkSession, data_dir: str, within: int = WITHIN) -> DataFrame:
    """Every failure directly followed, in event order, by a failure less than 2 s later."""
    ev = with_previous(attempts(spark, data_dir), ["user_id"], ["ts", "seq"], time_bucket("ts", TIME_BUCKET),
                       {"is_fail": F.col("is_fail"), "ts": F.col("ts"), "seq": F.col("seq")})
    hits = ev.where(F.col("is_fail") & F.coalesce(F.col("prev_is_fail"), F.lit(False))
                    & (F.col("ts") - F.col("prev_ts") < within))
    return hits.select("user_id", F.col("prev_seq").alias("first_seq"), F.col("seq").alias("second_seq"),
                       F.col("prev_ts").alias("first_time"), F.col("ts").alias("last_time"),
                       F.format_string(PAIR_TEMPLATE, F.col("prev_ts"), F.col("ts")).alias("msg"))


def login_success_after_burst(spark: SparkSession, data_dir: str, window: int = TAKEOVER_WINDOW) -> DataFrame:
    """Successful logins up to 10 minutes after a burst alert: possible takeovers.

    Bursts and successes are merged into one ordered sequence per account
    (a burst sorts after every event of its last second), and each burst
    looks ahead to the next success with a bucketed scan, so no burst is
    paired with more than one success.
    """
    b = bursts(spark, data_dir).select(
        "user_id", F.col("last_time").alias("ts"), F.lit(2**63 - 1).cast("bigint").alias("seq"),
        "first_time", "last_time", F.lit(None).cast("string").alias("ip"), F.lit(True).alias("is_burst"))
    ok = (attempts(spark, data_dir).where(F.col("event_type") == "success")
          .select("user_id", "ts", "seq", F.lit(None).cast("bigint").alias("first_time"),
                  F.lit(None).cast("bigint").alias("last_time"), "ip", F.lit(False).alias("is_burst")))
    merged = b.unionByName(ok)
    success = F.when(~F.col("is_burst"), F.struct(F.col("ts").alias("t"), F.col("seq").alias("s"), F.col("ip").alias("i")))
    looked = next_matching(merged, ["user_id"], ["ts", "seq"], time_bucket(-F.col("ts"), TIME_BUCKET),
                           "_next", success)
    return (looked.where(F.col("is_burst") & (F.col("_next.t") <= F.col("last_time") + window))
            .select("user_id", "first_time", "last_time", F.col("_next.s").alias("success_seq"),
                    F.col("_next.t").alias("success_time"), F.col("_next.i").alias("success_ip")))


def login_fail_counts_by_ip_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, failures and targeted accounts per client address and UTC hour."""
    agg = (attempts(spark, data_dir).where(F.col("ip").isNotNull())
           .groupBy("ip", hour_start("ts").alias("hour_start"))
           .agg(F.count(F.lit(1)).alias("attempts"), F.count_if("is_fail").alias("failures"),
                F.countDistinct(F.when(F.col("is_fail"), F.col("user_id"))).alias("accounts")))
    return agg.where(F.col("failures") > 0)


def accounts_per_ip_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, addresses used by two or more accounts."""
    agg = (attempts(spark, data_dir).where(F.col("ip").isNotNull())
           .groupBy(utc_day("ts").alias("day"), "ip")
           .agg(F.countDistinct("user_id").alias("accounts"), F.count(F.lit(1)).alias("attempts"),
                F.count_if("is_fail").alias("failures")))
    return agg.where(F.col("accounts") >= 2)


def attacked_accounts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, accounts whose failures come from at least three addresses."""
    agg = (attempts(spark, data_dir).where(F.col("ip").isNotNull())
           .groupBy(utc_day("ts").alias("day"), "user_id")
           .agg(F.count_if("is_fail").alias("failures"),
                F.countDistinct(F.when(F.col("is_fail"), F.col("ip"))).alias("ips"),
                F.count_if(F.col("event_type") == "success").alias("successes")))
    return agg.where(F.col("ips") >= 3)


def shared_ip_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts grouped by shared client addresses, directly or through chains."""
    edges = attempts(spark, data_dir).select("user_id", "ip")
    comp = connected_components(edges, "user_id", "ip")
    sizes = comp.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "group_id").select("user_id", "group_id", "group_size")


def ingest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed login attempts whose outcome is exactly ``success`` or ``fail``."""
    valid, _ = split_logins(read_table(spark, data_dir, "login_events"))
    return valid


def split_logins(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    ok = F.coalesce(F.col("event_type").isin("success", "fail"), F.lit(False))
    tagged = raw.withColumn("reason", F.when(~ok, F.lit("bad_event_type")))
    valid = tagged.where(F.col("reason").isNull()).select(
        "seq", "user_id", "ip", "event_type", F.timestamp_seconds("ts").alias("event_time"))
    return valid, tagged.where(F.col("reason").isNotNull())
