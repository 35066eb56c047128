"""Jobs over the raw web-server access log (``access_log``).

Lines are parsed with JVM string functions (no Python), so parsing fuses
into the scan stage.  A line is valid when it has at least seven
space-separated fields, a real ``dd/MM/yyyy:HH:mm:ss`` local time in field 3
and a ``+HHMM``/``-HHMM`` zone in field 4; event time is that local time
converted to UTC.  Invalid lines are set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.access_log import parse_access_log
from marketlens.functions.columns import floor_div, hour_start, keep_events, utc_day, window_label
from marketlens.operators.ranking import ranking_report, top_n
from marketlens.operators.scans import Scan, scan_before, seq_bucket
from marketlens.operators.windows import sliding_aggregate, windows_missed, windows_per_event
from marketlens.session import scratch_path
from marketlens.sources.tables import read_table

TEN_MINUTES = 600
# Leaderboard text of the hot-pages report: header label, URL and popularity
# labels, and the closing rule of 34 '=' characters.
REPORT_HEADER = "窗口结束时间："
URL_LABEL = "页面URL = "
HEAT_LABEL = "热门度 = "
REPORT_RULE = "=" * 34


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_access_log(read_table(spark, data_dir, "access_log"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests: ``seq, ip, user_id, event_ts (epoch s), method, url``."""
    return (parsed_lines(spark, data_dir).where(F.col("reason").isNull())
            .select("seq", "ip", "user_id", "event_ts", "method", "url"))


def get_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests(spark, data_dir).where(keep_events("method", "GET"))


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed page requests, one per valid line, with UTC event time."""
    return requests(spark, data_dir).select(
        "seq", "ip", "user_id", F.timestamp_seconds("event_ts").alias("event_time"), "method", "url")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not parse, with the reason."""
    return parsed_lines(spark, data_dir).where(F.col("reason").isNotNull()).select("seq", "line", "reason")


def ranked_pages(spark: SparkSession, data_dir: str, n: int = 3, size: int = TEN_MINUTES,
                 slide: int = 5) -> DataFrame:
    """Top ``n`` URLs per window."""
    counts = sliding_aggregate(get_requests(spark, data_dir), ["url"], "event_ts", size, slide)
    return top_n(counts, ["window_end"], [F.desc("cnt"), F.asc("url")], n)


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 seconds, the three most requested URLs of the last 10 minutes."""
    return ranked_pages(spark, data_dir).select(
        F.timestamp_seconds("window_end").alias("window_end"), "rank", "url", "cnt")


def hot_pages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable leaderboard per window for the top three URLs."""
    ranked = ranked_pages(spark, data_dir)
    line = F.concat(F.lit("NO"), F.col("rank").cast("string"), F.lit(": \t"), F.lit(URL_LABEL),
                    F.col("url"), F.lit("\t"), F.lit(HEAT_LABEL), F.col("cnt").cast("string"), F.lit("\n"))
    header = F.concat(F.lit(REPORT_HEADER), window_label("window_end"), F.lit("\n"))
    report = ranking_report(ranked, "window_end", "rank", line, header, "\n" + REPORT_RULE + "\n\n")
    return report.select(F.timestamp_seconds("window_end").alias("window_end"), "report")


def page_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """GET requests per URL for every 10-minute window sliding every 5 seconds."""
    counts = sliding_aggregate(get_requests(spark, data_dir), ["url"], "event_ts", TEN_MINUTES, 5)
    return counts.select("url", F.timestamp_seconds("window_end").alias("window_end"), "cnt")


def hot_client_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minute, the five client addresses with most requests in the last 10 minutes."""
    counts = sliding_aggregate(requests(spark, data_dir), ["ip"], "event_ts", TEN_MINUTES, 60)
    ranked = top_n(counts, ["window_end"], [F.desc("cnt"), F.asc("ip")], 5)
    return ranked.select(F.timestamp_seconds("window_end").alias("window_end"), "rank", "ip", "cnt")


def page_requests_by_method_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct clients per method and UTC hour, plus one row counting bad lines."""
    lines = parsed_lines(spark, data_dir)
    valid = (lines.where(F.col("reason").isNull())
             .groupBy(hour_start("event_ts").alias("hour_start"), "method")
             .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("ip").alias("clients")))
    invalid = (lines.where(F.col("reason").isNotNull())
               .groupBy(F.lit(None).cast("timestamp").alias("hour_start"),
                        F.lit(None).cast("string").alias("method"))
               .agg(F.count(F.lit(1)).alias("requests"), F.lit(0).cast("bigint").alias("clients")))
    return valid.unionByName(invalid)


def unique_visitors_per_page_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct client addresses and GET requests per URL and UTC day."""
    return (get_requests(spark, data_dir)
            .groupBy(utc_day("event_ts").alias("day"), "url")
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("ip").alias("visitors")))


def approx_unique_visitors_per_page_daily(spark: SparkSession, data_dir: str, precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct client addresses per URL and UTC day.

    A sketch grows with the addresses it has seen, up to ``2 ** precision`` bytes, so
    the many pages with few visitors take little memory and a busy one has a fixed limit.
    The estimate is clamped to ``[1, requests]``.
    """
    agg = (get_requests(spark, data_dir)
           .groupBy(utc_day("event_ts").alias("day"), "url")
           .agg(F.count(F.lit(1)).alias("requests"),
                F.hll_sketch_estimate(F.hll_sketch_agg("ip", precision)).alias("_est")))
    return agg.select("day", "url", "requests",
                      F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("requests")).alias("visitors_estimate"))


WATERMARK_DELAY = 60


def late_page_requests(spark: SparkSession, data_dir: str, delay: int = WATERMARK_DELAY,
                       size: int = TEN_MINUTES, slide: int = 5,
                       rows_per_bucket: int = 1 << 18) -> DataFrame:
    """Requests that arrive behind a 60-second watermark, with the windows they miss.

    The watermark of a line is the largest event time among valid lines that
    arrived earlier, minus ``delay``.  The running maximum is a bucketed
    parallel scan over arrival order, not a single-partition window.
    """
    req = requests(spark, data_dir).select("seq", "event_ts").withColumn("_all", F.lit(0))
    scanned = scan_before(req, ["_all"], [F.col("seq")], seq_bucket("seq", rows_per_bucket),
                          [Scan("_max_before", F.col("event_ts"), "max")])
    wm = F.col("_max_before") - delay
    missed = windows_missed(F.col("event_ts"), wm, size, slide)
    total = windows_per_event(size, slide)
    return (scanned.where(F.col("_max_before").isNotNull())
            .select("seq", F.timestamp_seconds("event_ts").alias("event_time"),
                    F.timestamp_seconds(wm).alias("watermark"), missed.alias("windows_missed"))
            .where(F.col("windows_missed") >= 1)
            .withColumn("fully_lost", F.col("windows_missed") == total))


def hot_pages_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the hot-pages ranking as add and retract rows, slice by slice in arrival order."""
    from marketlens.plans.behavior import arrival_slices, in_emission_order
    from marketlens.streaming.jobs import live_page_views, page_gets
    root = scratch_path(spark, "hot-pages-changelog")
    live = live_page_views(spark, root)
    for batch_id, part in enumerate(arrival_slices(read_table(spark, data_dir, "access_log"))):
        live.write_changes(page_gets(part), batch_id, 3, f"{root}/changes")
    return in_emission_order(spark, f"{root}/changes", "url")
