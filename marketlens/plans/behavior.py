"""Jobs over the shopper behaviour log (``user_behavior``).

A behaviour record is one shopper action on an item.  The log is delivered
at least once: a redelivered record repeats its ``seq`` with identical
content, so every job counts distinct ``seq`` values.  Filters and the
projection run before the de-duplication, so the one wide shuffle (by
``seq``) carries only the two or three columns the job needs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import (business_day, floor_div, hour_start, is_one_of,
                                          keep_events, utc_day, window_label)
from marketlens.operators.ranking import ranking_report, top_n
from marketlens.operators.scans import Scan, scan_before, seq_bucket, time_bucket
from marketlens.operators.spread import shuffle_tasks, spread, tasks_for
from marketlens.operators.windows import sliding_aggregate, windows_missed, windows_per_event
from marketlens.session import scratch_path
from marketlens.sources.tables import read_table

HOUR = 3600
DAY = 86_400
FIVE_MINUTES = 300
BEHAVIORS = ("pv", "cart", "fav", "buy")

# Leaderboard text of the hot-items report: window-end header label, item
# and popularity labels, and the closing rule of 34 '=' characters.
REPORT_HEADER = "窗口结束时间："
ITEM_LABEL = "商品ID = "
HEAT_LABEL = "热门度 = "
REPORT_RULE = "=" * 34


def behavior_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_behavior")


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per ``seq``: redelivered copies are identical, so any copy will do."""
    return spread(df, "seq", tasks=tasks_for(df)).dropDuplicates(["seq"])


def landed_views(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Page-view records as delivered, copies included: behaviour exactly ``pv`` with item and time."""
    ub = behavior_records(spark, data_dir)
    views = ub.where(keep_events("behavior", "pv") & F.col("item_id").isNotNull()
                     & F.col("ts").isNotNull())
    return views.select("seq", "item_id", "ts", *cols)


def page_views(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Distinct page-view records."""
    return distinct_records(landed_views(spark, data_dir, *cols))


def view_windows(views: DataFrame, key: str, size: int = HOUR, slide: int = FIVE_MINUTES, **measures) -> DataFrame:
    """Views per ``key`` and sliding window, from views as delivered: ``key, window_end (epoch s), cnt``."""
    return sliding_aggregate(views, [key], "ts", size, slide, once="seq", tasks=tasks_for(views), **measures)


def ranked_hot_items(spark: SparkSession, data_dir: str, n: int = 5,
                     size: int = HOUR, slide: int = FIVE_MINUTES) -> DataFrame:
    counts = view_windows(landed_views(spark, data_dir), "item_id", size, slide)
    return top_n(counts, ["window_end"], [F.desc("cnt"), F.asc("item_id")], n)


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 minutes, the five most viewed items of the last hour.

    Ties go to the smaller item id.  Rows: ``window_end, rank, item_id, cnt``.
    """
    return ranked_hot_items(spark, data_dir).select(
        F.timestamp_seconds("window_end").alias("window_end"), "rank", "item_id", "cnt")


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per item for every hour-long window sliding every 5 minutes."""
    counts = view_windows(landed_views(spark, data_dir), "item_id")
    return counts.select("item_id", F.timestamp_seconds("window_end").alias("window_end"), "cnt")


def item_mean_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean event time (whole epoch seconds) of each item's views per sliding hour."""
    agg = view_windows(landed_views(spark, data_dir), "item_id", sums={"ts_sum": F.col("ts")}, count_name="views")
    # Integer division of non-negative sums: the mean rounded down to a second.
    return agg.select("item_id", F.timestamp_seconds("window_end").alias("window_end"), "views",
                      F.expr("ts_sum div views").alias("mean_ts"))


def hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 5 minutes, the five categories with most views in the last hour."""
    views = landed_views(spark, data_dir, "category_id").where(F.col("category_id").isNotNull())
    counts = view_windows(views, "category_id")
    ranked = top_n(counts, ["window_end"], [F.desc("cnt"), F.asc("category_id")], 5)
    return ranked.select(F.timestamp_seconds("window_end").alias("window_end"), "rank",
                         "category_id", "cnt")


# The ranking expressed in SQL over window counts: a view, or the query below in brackets.
HOT_ITEMS_RANKING_SQL = """
SELECT item_id, window_end, cnt, row_num
FROM (
  SELECT item_id, window_end, cnt,
         ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id ASC) AS row_num
  FROM {counts}
) ranked
WHERE row_num <= 5
"""
# Window counts over a registered view of parsed events with an event-time column.
# Views are counted in 5-minute panes first, and an item's panes meet in one of {tasks} tasks before they
# are copied into their hours, so neither copies of views nor windows are shuffled.
ITEM_COUNTS_SQL = """(
    SELECT item_id, window_end, SUM(views) AS cnt
    FROM (
      SELECT /*+ REPARTITION({tasks}, item_id) */ item_id, pane, views
      FROM (
        SELECT item_id, window.start AS pane, COUNT(*) AS views
        FROM {view}
        WHERE behavior = 'pv'
        GROUP BY item_id, window(event_time, '5 minutes')
      ) counted
    ) panes
    LATERAL VIEW explode(sequence(pane + INTERVAL '5' MINUTE, pane + INTERVAL '1' HOUR, INTERVAL '5' MINUTE)) ends AS window_end
    GROUP BY item_id, window_end
  )"""


def register_events(df: DataFrame, name: str, columns: list[str], ts: str = "ts",
                    unit: str = "s") -> str:
    """Expose events as a temp view with an ``event_time`` timestamp column."""
    conv = F.timestamp_seconds(ts) if unit == "s" else F.timestamp_millis(ts)
    df.select(*columns, conv.alias("event_time")).createOrReplaceTempView(name)
    return name


def hot_items_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-items ranking as a SQL query over a view of behaviour events."""
    views = page_views(spark, data_dir, "behavior")
    view = register_events(views, f"behavior_events_{uuid.uuid4().hex[:8]}",
                           ["item_id", "behavior"])
    ranked = spark.sql(HOT_ITEMS_RANKING_SQL.format(counts=ITEM_COUNTS_SQL.format(view=view, tasks=shuffle_tasks(views))))
    # The query is resolved by now and no longer needs the name.
    spark.catalog.dropTempView(view)
    return ranked.select("item_id", "window_end", "cnt", F.col("row_num").cast("bigint"))


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable leaderboard per window for the top five items."""
    return item_leaderboards(ranked_hot_items(spark, data_dir))


def item_leaderboards(ranked: DataFrame) -> DataFrame:
    """``window_end, report`` from ranked items with ``window_end`` in epoch seconds."""
    line = F.concat(F.lit("NO"), F.col("rank").cast("string"), F.lit(": \t"),
                    F.lit(ITEM_LABEL), F.col("item_id").cast("string"), F.lit("\t"),
                    F.lit(HEAT_LABEL), F.col("cnt").cast("string"), F.lit("\n"))
    header = F.concat(F.lit(REPORT_HEADER), window_label("window_end"), F.lit("\n"))
    report = ranking_report(ranked, "window_end", "rank", line, header, REPORT_RULE + "\n\n")
    return report.select(F.timestamp_seconds("window_end").alias("window_end"), "report")


def top_items_per_category_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business day (UTC+8), the three most viewed items of every category."""
    views = page_views(spark, data_dir, "category_id").where(F.col("category_id").isNotNull())
    counts = (views.groupBy(business_day("ts").alias("business_day"), "category_id", "item_id")
              .agg(F.count(F.lit(1)).alias("views")))
    ranked = top_n(counts, ["business_day", "category_id"], [F.desc("views"), F.asc("item_id")], 3)
    return ranked.select("business_day", "category_id", "rank", "item_id", "views")


def item_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, carts, favourites and purchases per item and business day."""
    ub = behavior_records(spark, data_dir)
    rec = distinct_records(
        ub.where(F.col("item_id").isNotNull() & F.col("ts").isNotNull()
                 & is_one_of("behavior", BEHAVIORS))
        .select("seq", "item_id", "behavior", "ts"))
    agg = (rec.groupBy("item_id", business_day("ts").alias("business_day"))
           .agg(F.count_if(F.col("behavior") == "pv").alias("views"),
                F.count_if(F.col("behavior") == "cart").alias("carts"),
                F.count_if(F.col("behavior") == "fav").alias("favs"),
                F.count_if(F.col("behavior") == "buy").alias("buys")))
    rate = F.when(F.col("views") > 0, F.col("buys").cast("double") / F.col("views"))
    return agg.select("item_id", "business_day", "views", "carts", "favs", "buys",
                      rate.alias("buy_rate"))


def behavior_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and distinct shoppers per raw behaviour value and UTC hour."""
    ub = behavior_records(spark, data_dir)
    rec = distinct_records(ub.where(F.col("ts").isNotNull()).select("seq", "user_id", "behavior", "ts"))
    return (rec.groupBy(hour_start("ts").alias("hour_start"), "behavior")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.countDistinct("user_id").alias("shoppers")))


SESSION_GAP = 1800


def session_records(spark: SparkSession, data_dir: str, gap: int = SESSION_GAP,
                     bucket_seconds: int = 6 * HOUR) -> DataFrame:
    """Records with the ``session_start`` of their shopper's session.

    A session starts at a shopper's first record and at every record whose
    time is ``gap`` or more after the previous one.  Records are split where a
    shopper's records of some hours meet, so a very active shopper is spread over
    many tasks; only sessions that go on from earlier hours take their start from there.
    """
    ub = behavior_records(spark, data_dir)
    tasks = tasks_for(ub)
    landed = (ub.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
              .select("seq", "user_id", "item_id", "behavior", "ts", time_bucket("ts", bucket_seconds).alias("_bucket")))
    rec = spread(landed, "user_id", "_bucket", tasks=tasks).dropDuplicates(["seq", "user_id", "_bucket"])
    by_time = Window.partitionBy("user_id", "_bucket").orderBy("ts")
    rec = rec.withColumn("_prev", F.lag("ts").over(by_time))
    starts = F.when(F.col("_prev").isNull() | (F.col("ts") - F.col("_prev") >= gap), F.col("ts"))
    split = rec.withColumn("_start", F.max(starts).over(by_time)).drop("_prev")

    edges = split.groupBy("user_id", "_bucket").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.max("_start").alias("_latest"))
    by_bucket = Window.partitionBy("user_id").orderBy("_bucket")
    goes_on = F.coalesce(F.col("_first") - F.lag("_last").over(by_bucket) < gap, F.lit(False))
    # The latest session that began in these hours, if any did.
    began = F.when(~F.col("_goes_on") | (F.col("_latest") > F.col("_first")), F.col("_latest"))
    earlier = (spread(edges, "user_id", tasks=tasks).withColumn("_goes_on", goes_on)
               .withColumn("_earlier", F.max(began).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)))
               .where("_goes_on").select("user_id", "_bucket", "_first", "_earlier"))
    start = F.when(F.col("_start") == F.col("_first"), F.col("_earlier")).otherwise(F.col("_start"))
    return split.join(earlier, ["user_id", "_bucket"], "left").select(
        "seq", "user_id", "item_id", "behavior", "ts", start.alias("session_start"))


# Parts in which the items of a long session are told apart.
ITEM_PARTS = 16


def shopper_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per shopper, split by half an hour of inactivity."""
    tasks = tasks_for(behavior_records(spark, data_dir))
    sess = session_records(spark, data_dir).withColumn("part", F.pmod(F.hash("item_id"), F.lit(ITEM_PARTS)))
    parts = (spread(sess, "user_id", "session_start", "part", tasks=tasks).groupBy("user_id", "session_start", "part")
             .agg(F.max("ts").alias("session_end"),
                  F.count(F.lit(1)).alias("records"),
                  F.count_if(F.col("behavior") == "pv").alias("views"),
                  F.countDistinct("item_id").alias("items")))
    return (spread(parts, "user_id", "session_start", tasks=tasks).groupBy("user_id", "session_start")
            .agg(F.max("session_end").alias("session_end"), *[F.sum(c).alias(c) for c in ("records", "views", "items")]))


def late_behavior_rows(spark: SparkSession, data_dir: str, size: int = HOUR, slide: int = FIVE_MINUTES,
                       rows_per_bucket: int = 1 << 18) -> DataFrame:
    """Records behind the watermark of an ascending-time stream, and windows they miss.

    The watermark of a record is the largest event time among records that
    arrived before it (smaller ``seq``); a record below it is late, and each
    of its windows that already ended at the watermark is missed.
    """
    ub = behavior_records(spark, data_dir)
    rec = distinct_records(ub.where(F.col("ts").isNotNull()).select("seq", "ts"))
    scanned = scan_before(rec.withColumn("_all", F.lit(0)), ["_all"], [F.col("seq")],
                          seq_bucket("seq", rows_per_bucket), [Scan("watermark", F.col("ts"), "max")])
    late = scanned.where(F.col("ts") < F.col("watermark"))
    missed = windows_missed(F.col("ts"), F.col("watermark"), size, slide)
    total = windows_per_event(size, slide)
    return late.select("seq", "ts", "watermark", (F.col("watermark") - F.col("ts")).alias("lag_seconds"),
                       missed.alias("windows_missed"), (missed == total).alias("fully_lost"))


# Items a sketch tracks; its counts are then within 0.022 % of a window's views.
TRACKED_ITEMS = 10_000


def approx_hot_items(spark: SparkSession, data_dir: str, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Approximate top five items per sliding hour with bounded memory.

    Each 5-minute pane is summarised by Spark's frequent-items sketch, and a
    window combines the sketches of its twelve panes, so no exact per-item
    state is kept.  A count is off by at most 3.5 parts in the sketch's table
    size (16,384 for the default) of the window's views.
    """
    views = page_views(spark, data_dir).withColumn("pane", floor_div(F.col("ts"), FIVE_MINUTES))
    panes = views.groupBy("pane").agg(F.expr(f"approx_top_k_accumulate(item_id, {tracked})").alias("sketch"))
    windows = (panes.select("sketch", F.explode(F.sequence(F.col("pane") + 1, F.col("pane") + HOUR // FIVE_MINUTES)).alias("k"))
               .groupBy("k").agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch")))
    best = F.transform(F.expr("approx_top_k_estimate(sketch, 5)"),
                       lambda x: F.struct((-x["count"]).alias("less"), x["item"].alias("item_id")))
    return (windows.select("k", F.posexplode(F.sort_array(best)).alias("place", "x"))
            .select(F.timestamp_seconds(F.col("k") * FIVE_MINUTES).alias("window_end"), (F.col("place") + 1).alias("rank"),
                    "x.item_id", (-F.col("x.less")).cast("bigint").alias("cnt_estimate")))


def _seq_batches(df: DataFrame, batches: int) -> list[tuple[int, int]]:
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    if lo is None:
        return []
    step = -(-(hi - lo + 1) // batches)
    return [(lo + i * step, lo + (i + 1) * step) for i in range(batches)]


def arrival_slices(df: DataFrame, slices: int = 4) -> list[DataFrame]:
    """``df`` in arrival order, in parts of about as many ``seq`` values each."""
    return [df.where((F.col("seq") >= lo) & (F.col("seq") < hi)) for lo, hi in _seq_batches(df, slices)]


def item_view_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding item view counts kept current in a table, slice by slice in arrival order.

    Late records update windows that were already written.
    """
    from marketlens.streaming.jobs import item_views, live_item_views
    live = live_item_views(spark, scratch_path(spark, "item-view-counts"))
    for batch_id, part in enumerate(arrival_slices(behavior_records(spark, data_dir))):
        live.merge(item_views(part), batch_id)
    return live.table().select("item_id", F.timestamp_seconds("window_end").alias("window_end"), "cnt")


def in_emission_order(spark: SparkSession, sink: str, key: str) -> DataFrame:
    """Ranking changes as they were emitted: by batch, retracts before adds."""
    changes = spark.read.parquet(sink).orderBy("batch_id", "is_add", "window_end", "row_num")
    return changes.select(F.timestamp_seconds("window_end").alias("window_end"), "row_num", key, "cnt", "is_add")


def hot_items_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the hot-items ranking as add and retract rows, slice by slice in arrival order.

    Applied to an empty table, they give the hot-items ranking.
    """
    from marketlens.streaming.jobs import item_views, live_item_views
    root = scratch_path(spark, "hot-items-changelog")
    live = live_item_views(spark, root)
    for batch_id, part in enumerate(arrival_slices(behavior_records(spark, data_dir))):
        live.write_changes(item_views(part), batch_id, 5, f"{root}/changes")
    return in_emission_order(spark, f"{root}/changes", "item_id")


def ingest_behaviors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean typed behaviour events: one row per valid record."""
    valid, _ = split_behaviors(behavior_records(spark, data_dir))
    return valid


def behavior_reject_reason(df: DataFrame) -> Column:
    return (F.when(F.col("user_id").isNull(), F.lit("null_user_id"))
            .when(F.col("item_id").isNull(), F.lit("null_item_id"))
            .when(F.col("ts").isNull(), F.lit("null_ts"))
            .when(~is_one_of("behavior", BEHAVIORS), F.lit("bad_behavior")))


def split_behaviors(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed records, rejected rows with a ``reason``), both de-duplicated by ``seq``."""
    rec = distinct_records(raw).withColumn("reason", behavior_reject_reason(raw))
    valid = rec.where(F.col("reason").isNull()).select(
        "seq", "user_id", "item_id", "category_id", "behavior",
        F.timestamp_seconds("ts").alias("event_time"), utc_day("ts").alias("event_date"))
    rejected = rec.where(F.col("reason").isNotNull())
    return valid, rejected
