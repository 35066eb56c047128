"""Streaming jobs: read landed files (or Kafka) as a stream, keep state in the
checkpoint, write exactly once through ``foreachBatch``.

Every ``start_*`` function returns the running query; with
``available_now=True`` it processes what has landed and stops, which is how
the replay tests drive it.  A stopped query resumes from its checkpoint.
Streams only close windows and deadlines when the watermark passes them, so
a bounded replay ends with a far-future marker row (see :func:`flush_row`).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.access_log import parse_access_log
from marketlens.functions.columns import alert_message, business_day, drop_events, epoch_to_ts
from marketlens.operators.ranking import top_n
from marketlens.plans.ads import MAX_CLICKS, WARNING_TEMPLATE
from marketlens.plans.behavior import HOT_ITEMS_RANKING_SQL, item_leaderboards
from marketlens.plans.logins import PAIR_TEMPLATE
from marketlens.plans.messages import decoded_behaviors
from marketlens.sources.sinks import route, route_batches, write_batch, write_results
from marketlens.sources.tables import read_kafka_lines, read_table_stream
from marketlens.streaming.live_windows import LiveWindows
from marketlens.streaming.processors import (AdjacentMatchProcessor, ConsecutiveFailProcessor, DailyCapProcessor,
                                             LoginBurstProcessor, OrderPayProcessor, WindowRunProcessor)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FAR_FUTURE = 4_102_444_800  # 2100-01-01, later than any real event


def use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB so it can grow past executor memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _start(df: DataFrame, handler, checkpoint: str, available_now: bool):
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def late_rows(query: StreamingQuery) -> int:
    """How many rows came too late for the query's watermark and were dropped, over the progress reports that Spark keeps.

    A count by window drops rows that were counted in part already; one row may then stand for several events.
    """
    return sum(state.numRowsDroppedByWatermark for progress in query.recentProgress for state in progress.stateOperators)


# --- windowed rankings -------------------------------------------------------------------------

# How far behind its watermark a log's late records run; later ones miss closed windows.
BEHAVIOR_DELAY = "2 days"
PAGE_DELAY = "60 seconds"
MARKETING_DELAY = "2 days"
DAY_MS = 86_400_000


def behavior_message_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Typed behaviour records of a Kafka topic, for :func:`start_hot_items`."""
    return decoded_behaviors(read_kafka_lines(spark, servers, topic)).where(F.col("reason").isNull()).drop("reason")


def hot_items_window_counts(spark: SparkSession, source: str | DataFrame, delay: str = BEHAVIOR_DELAY,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming views per item and closed 1-hour window sliding 5 minutes.

    ``source`` is a folder of landed files or a stream of decoded messages.

    Every row advances event time (the view test is a ``count_if`` inside the
    aggregate, not a filter in front of the watermark).  Redelivered copies
    are dropped within the watermark.
    """
    raw = read_table_stream(spark, source, "user_behavior", max_files_per_trigger) if isinstance(source, str) else source
    ev = (raw.withColumn("event_time", epoch_to_ts("ts"))
          .where(F.col("event_time").isNotNull())
          .withWatermark("event_time", delay)
          .dropDuplicatesWithinWatermark(["seq"] if "seq" in raw.columns else ["partition", "offset"]))
    is_view = (F.col("behavior") == "pv") & F.col("item_id").isNotNull()
    return (ev.groupBy(F.window("event_time", "1 hour", "5 minutes"), "item_id")
            .agg(F.count_if(is_view).alias("cnt")))


def rank_closed_windows(counts: DataFrame, n: int = 5) -> DataFrame:
    """Rank one micro-batch of closed windows: all of a window's counts arrive together."""
    c = counts.where(F.col("cnt") > 0).select(F.col("window.end").alias("window_end"), "item_id", "cnt")
    return top_n(c, ["window_end"], [F.desc("cnt"), F.asc("item_id")], n)


def start_hot_items(spark: SparkSession, source: str | DataFrame, sink: str, checkpoint: str, delay: str = BEHAVIOR_DELAY,
                    available_now: bool = True, max_files_per_trigger: int | None = None):
    counts = hot_items_window_counts(spark, source, delay, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(rank_closed_windows(batch).select("window_end", "rank", "item_id", "cnt"), sink, batch_id)

    return _start(counts, handle, checkpoint, available_now)


def start_hot_items_sql(spark: SparkSession, source: str | DataFrame, sink: str, checkpoint: str, delay: str = BEHAVIOR_DELAY,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """The hot items by the SQL ranking, run on the window counts that each batch closes."""
    counts = hot_items_window_counts(spark, source, delay, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        closed = batch.where("cnt > 0").select("item_id", F.col("window.end").alias("window_end"), "cnt")
        # Spark names the view for the time of this call only.
        write_batch(batch.sparkSession.sql(HOT_ITEMS_RANKING_SQL, counts=closed), sink, batch_id)

    return _start(counts, handle, checkpoint, available_now)


def start_hot_items_report(spark: SparkSession, source: str | DataFrame, sink: str, checkpoint: str, delay: str = BEHAVIOR_DELAY,
                           available_now: bool = True, max_files_per_trigger: int | None = None):
    """Printable leaderboards as text files that, taken by name, read in order of windows.

    All counts of a window come with the batch that closes it, and later windows
    come with later batches, so a report is written when all earlier ones are.  A batch closes
    few windows, whatever the number of events, so one task writes its reports.
    """
    counts = hot_items_window_counts(spark, source, delay, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        reports = item_leaderboards(rank_closed_windows(batch).withColumn("window_end", F.unix_seconds("window_end")))
        write_results(reports.repartition(1).sortWithinPartitions("window_end").select("report"), f"{sink}/batch={batch_id:012d}",
                      format="text", mode="overwrite")

    return _start(counts, handle, checkpoint, available_now)


def page_runs_stream(spark: SparkSession, source: str, delay: str = PAGE_DELAY, size_ms: int = 600_000, slide_ms: int = 5000,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming GET requests by URL and closed window, as runs of windows: ``first_end, last_end, cnt``.

    Each task adds up its requests by URL and pane before they are shuffled, so a URL that has most requests
    sends few rows.  Other requests count nothing, but their times move the watermark.
    """
    lines = read_table_stream(spark, source, "access_log", max_files_per_trigger)
    requests = (parse_access_log(lines).where(F.col("reason").isNull())
                .withColumn("event_time", F.timestamp_seconds("event_ts")).withWatermark("event_time", delay))
    time = F.col("event_ts") * 1000

    def added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gets = pa.Table.from_batches([batch]).filter(pc.field("is_get"))
            counts = gets.group_by(["url", "pane"]).aggregate([([], "count_all")])
            yield from counts.select(["url", "pane", "count_all"]).rename_columns(["url", "pane", "cnt"]).to_batches()

    panes = requests.select("url", (time - F.pmod(time, F.lit(slide_ms))).alias("pane"), (F.col("method") == "GET").alias("is_get"))
    return (panes.mapInArrow(added_up, "url string, pane bigint, cnt bigint")
            .groupBy("url").transformWithStateInPandas(
                statefulProcessor=WindowRunProcessor(["url"], size_ms, slide_ms, closed_panes=False),
                outputStructType="url string, first_end bigint, last_end bigint, cnt bigint",
                outputMode="Append", timeMode="EventTime"))


def start_hot_pages(spark: SparkSession, source: str, sink: str, checkpoint: str, delay: str = PAGE_DELAY,
                    available_now: bool = True, max_files_per_trigger: int | None = None):
    """The three most requested URLs of each closed 10-minute window, every 5 seconds."""
    use_rocksdb(spark)
    slide_ms = 5000
    runs = page_runs_stream(spark, source, delay, slide_ms=slide_ms, max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # All counts of a window come in the batch whose watermark passes its end.
        ends = batch.select("url", "cnt", F.explode(F.sequence("first_end", "last_end", F.lit(slide_ms))).alias("end"))
        ranked = top_n(ends.withColumn("window_end", F.timestamp_millis("end")), ["window_end"], [F.desc("cnt"), F.asc("url")], 3)
        write_batch(ranked.select("window_end", "rank", "url", "cnt"), sink, batch_id)

    return _start(runs, handle, checkpoint, available_now)


def marketing_runs_stream(spark: SparkSession, source: str, delay: str = MARKETING_DELAY, size_ms: int = DAY_MS, slide_ms: int = 5000,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming counts of closed windows by channel and behaviour, as runs of windows: ``first_end, last_end, cnt``.

    Events are first counted by pane, in part before they are shuffled, so a channel that has most
    events sends the stateful step no more rows than any other.
    """
    raw = read_table_stream(spark, source, "marketing_events", max_files_per_trigger)
    events = (raw.withColumn("event_time", epoch_to_ts("ts", "ms")).where(F.col("event_time").isNotNull())
              .withWatermark("event_time", delay))
    panes = events.groupBy(F.window("event_time", f"{slide_ms} milliseconds"), "channel", "behavior").agg(F.count("*").alias("cnt"))
    return (panes.select("channel", "behavior", "cnt", F.unix_millis("window.start").alias("pane"), F.window_time("window").alias("event_time"))
            .groupBy("channel", "behavior").transformWithStateInPandas(
                statefulProcessor=WindowRunProcessor(["channel", "behavior"], size_ms, slide_ms),
                outputStructType="channel string, behavior string, first_end bigint, last_end bigint, cnt bigint",
                outputMode="Append", timeMode="EventTime"))


def start_marketing_by_channel(spark: SparkSession, source: str, sink: str, checkpoint: str, delay: str = MARKETING_DELAY,
                               size_ms: int = DAY_MS, slide_ms: int = 5000, available_now: bool = True,
                               max_files_per_trigger: int | None = None):
    """Events other than uninstalls by channel and behaviour, for each closed day-long window, every 5 seconds."""
    use_rocksdb(spark)
    runs = marketing_runs_stream(spark, source, delay, size_ms, slide_ms, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Uninstalls are dropped only here, as their times move the watermark too.
        ends = (batch.where(drop_events("behavior", "uninstall"))
                .withColumn("end", F.explode(F.sequence("first_end", "last_end", F.lit(slide_ms)))))
        write_batch(ends.select(F.timestamp_millis(F.col("end") - size_ms).alias("window_start"), F.timestamp_millis("end").alias("window_end"),
                                "channel", "behavior", "cnt"), sink, batch_id)

    return _start(runs, handle, checkpoint, available_now)


# --- incremental tables ------------------------------------------------------------------------

def item_views(records: DataFrame) -> DataFrame:
    """Page views among behaviour records: ``seq, item_id, ts``."""
    return (records.where((F.col("behavior") == "pv") & F.col("item_id").isNotNull() & F.col("ts").isNotNull())
            .select("seq", "item_id", "ts"))


def page_gets(lines: DataFrame) -> DataFrame:
    """Valid GET requests among access-log lines: ``seq, url, ts``."""
    return (parse_access_log(lines).where(F.col("reason").isNull() & (F.col("method") == "GET"))
            .select("seq", "url", F.col("event_ts").alias("ts")))


def live_item_views(spark: SparkSession, folder: str) -> LiveWindows:
    return LiveWindows(spark, folder, "item_id", "bigint", 3600, 300)


def live_page_views(spark: SparkSession, folder: str) -> LiveWindows:
    return LiveWindows(spark, folder, "url", "string", 600, 5)


def start_item_view_counts_merge(spark: SparkSession, source: str, folder: str, checkpoint: str,
                                 available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep the counts table under ``folder`` current, late records included; read it with ``live_item_views(...).table()``."""
    live = live_item_views(spark, folder)
    raw = read_table_stream(spark, source, "user_behavior", max_files_per_trigger)
    return _start(raw, lambda batch, batch_id: live.merge(item_views(batch), batch_id), checkpoint, available_now)


def start_hot_items_changelog(spark: SparkSession, source: str, sink: str, folder: str, checkpoint: str,
                              available_now: bool = True, max_files_per_trigger: int | None = None):
    """Emit add and retract rows after every batch, so that a downstream table mirrors the hot items."""
    live = live_item_views(spark, folder)
    raw = read_table_stream(spark, source, "user_behavior", max_files_per_trigger)
    return _start(raw, lambda batch, batch_id: live.write_changes(item_views(batch), batch_id, 5, sink), checkpoint, available_now)


def start_hot_pages_changelog(spark: SparkSession, source: str, sink: str, folder: str, checkpoint: str,
                              available_now: bool = True, max_files_per_trigger: int | None = None):
    """Emit add and retract rows after every batch, so that a downstream table mirrors the hot pages."""
    live = live_page_views(spark, folder)
    raw = read_table_stream(spark, source, "access_log", max_files_per_trigger)
    return _start(raw, lambda batch, batch_id: live.write_changes(page_gets(batch), batch_id, 3, sink), checkpoint, available_now)


# --- stateful patterns -------------------------------------------------------------------------

def _event_stream(raw: DataFrame, key: str, kind, delay: str) -> DataFrame:
    return (raw.select(key, "ts", "seq", kind.alias("kind"))
            .withColumn("event_time", F.timestamp_seconds("ts"))
            .withWatermark("event_time", delay))


def order_results_stream(spark: SparkSession, source: str, delay: str = "10 seconds",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    raw = read_table_stream(spark, source, "order_events", max_files_per_trigger)
    ev = _event_stream(raw, "order_id", F.col("event_type"), delay)
    return ev.groupBy("order_id").transformWithStateInPandas(
        statefulProcessor=OrderPayProcessor(),
        outputStructType="order_id bigint, create_seq bigint, create_ts bigint, pay_seq bigint, result string",
        outputMode="Append", timeMode="EventTime")


def start_order_timeouts(spark: SparkSession, source: str, paid_sink: str, timeout_sink: str, checkpoint: str,
                         delay: str = "10 seconds", available_now: bool = True,
                         max_files_per_trigger: int | None = None):
    """Paid and timed-out creations, routed to two sinks."""
    use_rocksdb(spark)
    results = order_results_stream(spark, source, delay, max_files_per_trigger)
    handler = route_batches({"payed successfully": paid_sink, "timeout": timeout_sink}, by="result")
    return _start(results, handler, checkpoint, available_now)


def login_burst_stream(spark: SparkSession, source: str, delay: str = "3 seconds",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    raw = read_table_stream(spark, source, "login_events", max_files_per_trigger)
    kind = F.when(F.col("event_type") == "fail", F.lit("fail")).otherwise(F.lit("other"))
    ev = _event_stream(raw, "user_id", kind, delay)
    return ev.groupBy("user_id").transformWithStateInPandas(
        statefulProcessor=LoginBurstProcessor(),
        outputStructType="user_id bigint, first_time bigint, last_time bigint, fail_count bigint, msg string",
        outputMode="Append", timeMode="EventTime")


def start_login_bursts(spark: SparkSession, source: str, sink: str, checkpoint: str, delay: str = "3 seconds",
                       available_now: bool = True, max_files_per_trigger: int | None = None):
    use_rocksdb(spark)
    alerts = login_burst_stream(spark, source, delay, max_files_per_trigger)
    return _start(alerts, lambda b, i: write_batch(b, sink, i), checkpoint, available_now)


def match_next_stream(events: DataFrame, key: str, first: Column, second: Column, within: int, delay: str) -> DataFrame:
    """Pairs of a key's events next to each other in event time, the earlier one ``first`` and the other ``second``.

    ``events`` has ``ts`` in seconds and ``seq``; they are less than ``within`` seconds apart.
    """
    is_first, is_second = (F.coalesce(c, F.lit(False)) for c in (first, second))
    kind = F.when(is_first & is_second, "both").when(is_first, "first").when(is_second, "second").otherwise("none")
    return _event_stream(events, key, kind, delay).groupBy(key).transformWithStateInPandas(
        statefulProcessor=AdjacentMatchProcessor(key, within),
        outputStructType=f"{key} bigint, first_seq bigint, second_seq bigint, first_time bigint, last_time bigint",
        outputMode="Append", timeMode="EventTime")


def start_login_fail_pairs(spark: SparkSession, source: str, sink: str, checkpoint: str, within: int = 2, delay: str = "3 seconds",
                           available_now: bool = True, max_files_per_trigger: int | None = None):
    """Alerts for failures directly followed by another failure of the account."""
    use_rocksdb(spark)
    raw = read_table_stream(spark, source, "login_events", max_files_per_trigger)
    is_fail = F.col("event_type") == "fail"
    pairs = match_next_stream(raw, "user_id", is_fail, is_fail, within, delay)
    message = alert_message(PAIR_TEMPLATE, "first_time", "last_time").alias("msg")
    return _start(pairs, lambda batch, batch_id: write_batch(batch.select("*", message), sink, batch_id), checkpoint, available_now)


def login_consecutive_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    raw = read_table_stream(spark, source, "login_events", max_files_per_trigger)
    kind = F.when(F.col("event_type") == "fail", F.lit("fail")).otherwise(F.lit("other"))
    ev = raw.select("user_id", "ts", "seq", kind.alias("kind"))
    return ev.groupBy("user_id").transformWithStateInPandas(
        statefulProcessor=ConsecutiveFailProcessor(),
        outputStructType="user_id bigint, seq bigint, first_time bigint, last_time bigint, msg string",
        outputMode="Append", timeMode="None")


def start_login_consecutive(spark: SparkSession, source: str, sink: str, checkpoint: str,
                            available_now: bool = True, max_files_per_trigger: int | None = None):
    use_rocksdb(spark)
    alerts = login_consecutive_stream(spark, source, max_files_per_trigger)
    return _start(alerts, lambda b, i: write_batch(b, sink, i), checkpoint, available_now)


def capped_clicks_stream(spark: SparkSession, source: str, delay: str | None = "2 days",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Passed clicks and warnings.  Without ``delay`` no click is ever too late, and the counters of all days stay."""
    ev = read_table_stream(spark, source, "ad_clicks", max_files_per_trigger).withColumn("business_day", business_day("ts"))
    if delay:
        ev = ev.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", delay)
    return ev.groupBy("user_id", "ad_id", "business_day").transformWithStateInPandas(
        statefulProcessor=DailyCapProcessor(expires=bool(delay)),
        outputStructType=("kind string, seq bigint, user_id bigint, ad_id bigint, province string, city string, "
                          "ts bigint, business_day date, click_no bigint"),
        outputMode="Append", timeMode="EventTime" if delay else "None")


def start_capped_clicks(spark: SparkSession, source: str, passed_sink: str, warning_sink: str, checkpoint: str,
                        delay: str = "2 days", available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Passed clicks and blacklist warnings of the daily cap, routed to two sinks."""
    use_rocksdb(spark)
    out = capped_clicks_stream(spark, source, delay, max_files_per_trigger)
    return _start(out, route_batches({"passed": passed_sink, "warning": warning_sink}, by="kind"),
                  checkpoint, available_now)


def live_province_clicks(spark: SparkSession, folder: str) -> LiveWindows:
    return LiveWindows(spark, folder, "province", "string", 3600, 5)


def capped_batch(live: LiveWindows, clicks: DataFrame, batch_id: int, max_count: int = MAX_CLICKS) -> DataFrame:
    """A batch's clicks up to the first one over the cap, with ``click_no``, given the clicks of earlier batches.

    The batch's own clicks by user, ad and day are kept under the folder, apart from other batches', so it can run again.
    """
    keys = ["user_id", "ad_id", "business_day"]
    days = [r[0] for r in clicks.select("business_day").distinct().collect()]
    kept = live.kept("clicks", "user_id bigint, ad_id bigint, n bigint, batch_id bigint, business_day date")
    earlier = kept.where(F.col("business_day").isin(days) & (F.col("batch_id") < batch_id)).groupBy(*keys).agg(F.sum("n").alias("before"))
    live.keep(clicks.groupBy(*keys).agg(F.count("*").alias("n")), "clicks", batch_id, "business_day")
    # No more clicks than these can matter, so a busy user's others stay where they were read.
    first = top_n(clicks, keys, [F.asc("seq")], max_count + 1, "place")
    numbered = first.join(earlier, keys, "left").withColumn("click_no", F.col("place") + F.coalesce("before", F.lit(0)))
    return numbered.where(F.col("click_no") <= max_count + 1).drop("place", "before")


def start_capped_province_counts(spark: SparkSession, source: str, folder: str, warning_sink: str, checkpoint: str,
                                 available_now: bool = True, max_files_per_trigger: int | None = None):
    """Count passed clicks by province per sliding hour, and write blacklist warnings to a sink of their own.

    No click is ever too late, and it counts in all of its windows; read them with ``live_province_clicks(spark, folder).table()``.
    """
    live = live_province_clicks(spark, folder)
    message = F.lit(WARNING_TEMPLATE % MAX_CLICKS).alias("msg")

    def handle(batch: DataFrame, batch_id: int) -> None:
        clicks = batch.withColumn("business_day", business_day("ts")).persist()
        kind = F.when(F.col("click_no") <= MAX_CLICKS, "passed").otherwise("warning")
        route(capped_batch(live, clicks, batch_id), kind, {
            "passed": lambda rows: live.merge(rows, batch_id),
            "warning": lambda rows: write_batch(rows.select("user_id", "ad_id", "business_day", message), warning_sink, batch_id)})
        clicks.unpersist()

    return _start(read_table_stream(spark, source, "ad_clicks", max_files_per_trigger), handle, checkpoint, available_now)
