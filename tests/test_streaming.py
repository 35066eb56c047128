"""Streaming jobs replayed file by file give the batch jobs' results."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens.plans import ads, behavior, logins, marketing, orders, pages
from marketlens.streaming import jobs
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir
from tests.replay import land_in_files, land_rows

SAMPLE = data_dir("sf0.001")
FAR = jobs.FAR_FUTURE


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def schema_of(name):
    return pq.read_schema(os.path.join(SAMPLE, f"{name}.parquet"))


def flush(src, name, row):
    """Marker rows far in the future: the watermark passes every real event."""
    sch = schema_of(name)
    cols = {f.name: [row.get(f.name)] for f in sch}
    land_rows(src, f"zz-flush-{name}-1", cols, sch)
    cols["ts"] = [cols["ts"][0] + 86400 * 30]
    if "seq" in cols:
        cols["seq"] = [cols["seq"][0] + 1]
    land_rows(src, f"zz-flush-{name}-2", cols, sch)


def same(spark, got, want):
    con = duck(SAMPLE)
    con.register("want_arrow", want.toArrow())
    assert_same_rows(got, con, "SELECT * FROM want_arrow")


def test_order_timeouts_stream_equals_batch(spark):
    root = fresh()
    src = os.path.join(root, "in")
    land_in_files(os.path.join(SAMPLE, "order_events.parquet"), src, parts=4)
    flush(src, "order_events", {"seq": 10**9, "order_id": -1, "event_type": "cancel", "pay_id": "", "ts": FAR})
    q = jobs.start_order_timeouts(spark, src, os.path.join(root, "paid"), os.path.join(root, "timeout"),
                                  os.path.join(root, "ck"), delay="3 days", max_files_per_trigger=1)
    q.awaitTermination()
    paid = spark.read.parquet(os.path.join(root, "paid"))
    timeout = spark.read.parquet(os.path.join(root, "timeout"))
    assert paid.where(F.col("result") != "payed successfully").count() == 0
    got = paid.unionByName(timeout).select("order_id", "create_seq", "result")
    same(spark, got, orders.order_pay_timeouts(spark, SAMPLE))


def test_login_bursts_stream_equals_batch_across_restart(spark):
    root = fresh()
    src = os.path.join(root, "in")
    n = pq.read_metadata(os.path.join(SAMPLE, "login_events.parquet")).num_rows
    land_in_files(os.path.join(SAMPLE, "login_events.parquet"), src, parts=2, stop=n // 2)
    ck, sink = os.path.join(root, "ck"), os.path.join(root, "out")
    jobs.start_login_bursts(spark, src, sink, ck, delay="3 days", max_files_per_trigger=1).awaitTermination()
    land_in_files(os.path.join(SAMPLE, "login_events.parquet"), src, parts=2, start=n // 2)
    flush(src, "login_events", {"seq": 10**9, "user_id": -1, "ip": None, "event_type": "success", "ts": FAR})
    jobs.start_login_bursts(spark, src, sink, ck, delay="3 days", max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(sink).drop("batch_id")
    same(spark, got, logins.login_fail_bursts(spark, SAMPLE))


def test_login_consecutive_stream_equals_batch(spark):
    root = fresh()
    src = os.path.join(root, "in")
    land_in_files(os.path.join(SAMPLE, "login_events.parquet"), src, parts=3)
    sink = os.path.join(root, "out")
    jobs.start_login_consecutive(spark, src, sink, os.path.join(root, "ck"), max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(sink).drop("batch_id")
    same(spark, got, logins.login_fail_consecutive(spark, SAMPLE))


def test_capped_clicks_stream_equals_batch(spark):
    root = fresh()
    src = os.path.join(root, "in")
    land_in_files(os.path.join(SAMPLE, "ad_clicks.parquet"), src, parts=3)
    passed, warn = os.path.join(root, "passed"), os.path.join(root, "warn")
    jobs.start_capped_clicks(spark, src, passed, warn, os.path.join(root, "ck"), delay="3 days",
                             max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(passed).select("seq", "user_id", "ad_id", "province", "city", "ts", "business_day",
                                            "click_no")
    same(spark, got, ads.capped_ad_clicks(spark, SAMPLE))
    warnings = spark.read.parquet(warn).select("user_id", "ad_id", "business_day", "seq")
    same(spark, warnings, ads.ad_blacklist_warnings(spark, SAMPLE).drop("msg"))


def test_hot_items_stream_equals_batch(spark):
    root = fresh()
    src = os.path.join(root, "in")
    land_in_files(os.path.join(SAMPLE, "user_behavior.parquet"), src, parts=3)
    flush(src, "user_behavior", {"seq": 10**9, "user_id": -1, "item_id": -1, "category_id": None,
                                 "behavior": "cart", "ts": FAR})
    sink = os.path.join(root, "out")
    jobs.start_hot_items(spark, src, sink, os.path.join(root, "ck"), delay="3 days",
                         max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(sink).select("window_end", "rank", "item_id", "cnt")
    same(spark, got, behavior.hot_items(spark, SAMPLE))


def test_item_view_counts_merge_equals_batch_and_replays_are_harmless(spark):
    root = fresh()
    src = os.path.join(root, "in")
    land_in_files(os.path.join(SAMPLE, "user_behavior.parquet"), src, parts=4)
    table, ck = os.path.join(root, "table"), os.path.join(root, "ck")
    jobs.start_item_view_counts_merge(spark, src, table, ck, max_files_per_trigger=1).awaitTermination()
    live = jobs.live_item_views(spark, table)
    counts = lambda: live.table().select("item_id", F.timestamp_seconds("window_end").alias("window_end"), "cnt")
    same(spark, counts(), behavior.item_view_counts(spark, SAMPLE))
    # Everything is delivered again: once as the last batch, once in a new one.
    records = jobs.item_views(behavior.behavior_records(spark, SAMPLE))
    for batch_id in (3, 4):
        live.merge(records, batch_id)
        same(spark, counts(), behavior.item_view_counts(spark, SAMPLE))


def test_hot_items_changelog_replays_to_ranking(spark):
    root = fresh()
    src = os.path.join(root, "in")
    land_in_files(os.path.join(SAMPLE, "user_behavior.parquet"), src, parts=4)
    sink = os.path.join(root, "changes")
    jobs.start_hot_items_changelog(spark, src, sink, os.path.join(root, "state"), os.path.join(root, "ck"),
                                   max_files_per_trigger=1).awaitTermination()
    changes = spark.read.parquet(sink).orderBy("batch_id", "is_add").collect()
    table = {}
    for r in changes:
        k = (r.window_end, r.row_num, r.item_id, r.cnt)
        if r.is_add:
            table[k] = table.get(k, 0) + 1
        else:
            assert table.get(k, 0) > 0, "retract without an earlier add"
            table[k] -= 1
    final = sorted(k for k, n in table.items() for _ in range(n))
    want = sorted((int(r.window_end.timestamp()), r.rank, r.item_id, r.cnt)
                  for r in behavior.hot_items(spark, SAMPLE).collect())
    assert final == want


def test_hot_pages_stream_equals_batch_after_a_restart(spark):
    root = fresh()
    src = os.path.join(root, "in")
    # A short stretch of the log: every request is part of 120 windows.
    data = os.path.join(root, "data")
    os.makedirs(data)
    line = "10.0.0.{} - - 02/03/2026:10:{:02d}:{:02d} +0000 {} /item/{}"
    lines = [(i, line.format(i % 5, i // 60 % 60, i % 60, "POST" if i % 7 == 0 else "GET", i * i % 11)) for i in range(900)]
    table = pa.table({"seq": [r[0] for r in lines], "line": [r[1] for r in lines]})
    pq.write_table(table, os.path.join(data, "access_log.parquet"))
    os.makedirs(src)
    sink, checkpoint = os.path.join(root, "out"), os.path.join(root, "ck")
    pq.write_table(table.slice(0, 500), os.path.join(src, "a.parquet"))
    jobs.start_hot_pages(spark, src, sink, checkpoint).awaitTermination()
    pq.write_table(table.slice(500), os.path.join(src, "b.parquet"))
    jobs.start_hot_pages(spark, src, sink, checkpoint).awaitTermination()
    # Far-future lines close all windows; the watermark they set holds from the next batch on.
    for i in range(2):
        end = {"seq": [10**9 + i], "line": [f"10.0.0.9 - - 02/03/2036:10:00:0{i} +0000 POST /end"]}
        pq.write_table(pa.table(end), os.path.join(src, f"end{i}.parquet"))
        jobs.start_hot_pages(spark, src, sink, checkpoint).awaitTermination()
    got = spark.read.parquet(sink).select("window_end", "rank", "url", "cnt")
    same(spark, got, pages.hot_pages(spark, data))


def test_a_late_request_counts_in_the_windows_still_open(spark):
    root = fresh()
    src, sink, checkpoint = (os.path.join(root, name) for name in ("in", "out", "ck"))
    os.makedirs(src)
    # Made-up requests: /late is asked for at 10:00:02, but arrives when the watermark stands at 10:04:00.
    arrivals = ["10:05:00 +0000 GET /now", "10:05:01 +0000 GET /now", "10:00:02 +0000 GET /late", "09:50:00 +0000 GET /gone",
                "23:00:00 +0000 POST /end", "23:00:01 +0000 POST /end"]
    for i, request in enumerate(arrivals):
        line = {"seq": [i], "line": [f"10.0.0.1 - - 02/03/2026:{request}"]}
        path = os.path.join(src, f"{i}.parquet")
        pq.write_table(pa.table(line), path)
        os.utime(path, (1_700_000_000 + i,) * 2)  # files arrive in order of their times
    jobs.start_hot_pages(spark, src, sink, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = {}
    for r in spark.read.parquet(sink).selectExpr("url", "unix_seconds(window_end) AS end", "cnt").collect():
        got.setdefault(r.url, []).append(r.end)
    ten = 1_772_445_600
    assert {url: (min(ends) - ten, max(ends) - ten, len(ends)) for url, ends in got.items()} == {
        "/now": (305, 900, 120), "/late": (245, 600, 72)}


def test_a_stop_between_keeping_events_and_writing_changes_loses_nothing(spark):
    root = fresh()
    live, sink = jobs.live_item_views(spark, os.path.join(root, "state")), os.path.join(root, "changes")
    parts = [jobs.item_views(p) for p in behavior.arrival_slices(behavior.behavior_records(spark, SAMPLE), 2)]
    live.write_changes(parts[0], 0, 5, sink)
    live.add(parts[1], 1)  # here the job stops, and the batch runs again
    live.write_changes(parts[1], 1, 5, sink)
    shown = spark.read.parquet(sink).groupBy("window_end", "row_num", "item_id", "cnt").agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("n"))
    got = shown.where("n > 0").select(F.timestamp_seconds("window_end").alias("window_end"), F.col("row_num").cast("int").alias("rank"), "item_id", "cnt")
    same(spark, got, behavior.hot_items(spark, SAMPLE))
    assert shown.where("n not in (0, 1)").count() == 0


def test_province_counts_and_warnings_equal_batch_after_a_restart(spark):
    root = fresh()
    src, folder, warn, ck = (os.path.join(root, name) for name in ("in", "state", "warn", "ck"))
    path = os.path.join(SAMPLE, "ad_clicks.parquet")
    n = pq.read_metadata(path).num_rows
    land_in_files(path, src, parts=1, stop=n // 2)
    jobs.start_capped_province_counts(spark, src, folder, warn, ck).awaitTermination()
    land_in_files(path, src, parts=1, start=n // 2)
    jobs.start_capped_province_counts(spark, src, folder, warn, ck).awaitTermination()
    got = jobs.live_province_clicks(spark, folder).table()
    same(spark, got.select(F.timestamp_seconds("window_end").alias("window_end"), "province", "cnt"), ads.ad_clicks_by_province_capped(spark, SAMPLE))
    warnings = spark.read.parquet(warn).select("user_id", "ad_id", "business_day", "msg")
    same(spark, warnings, ads.ad_blacklist_warnings(spark, SAMPLE).drop("seq"))
    assert warnings.count() > 0
    # The job over the landed table, which is a single file.
    same(spark, ads.capped_clicks_stream_counts(spark, SAMPLE), ads.ad_clicks_by_province_capped(spark, SAMPLE))


def test_login_fail_pairs_stream_equals_batch_across_a_restart(spark):
    root = fresh()
    src, sink, ck = (os.path.join(root, name) for name in ("in", "out", "ck"))
    path = os.path.join(SAMPLE, "login_events.parquet")
    n = pq.read_metadata(path).num_rows
    land_in_files(path, src, parts=1, stop=n // 2)
    jobs.start_login_fail_pairs(spark, src, sink, ck, delay="3 days").awaitTermination()
    land_in_files(path, src, parts=1, start=n // 2)
    flush(src, "login_events", {"seq": 10**9, "user_id": -1, "ip": None, "event_type": "success", "ts": FAR})
    jobs.start_login_fail_pairs(spark, src, sink, ck, delay="3 days", max_files_per_trigger=1).awaitTermination()
    same(spark, spark.read.parquet(sink).drop("batch_id"), logins.login_fail_pairs(spark, SAMPLE))


def test_marketing_counts_stream_equals_batch_after_a_restart(spark):
    root = fresh()
    src, data, sink, ck = (os.path.join(root, name) for name in ("in", "data", "out", "ck"))
    # Made-up events: two channels without events for longer than a window, late ones, a null channel, and one out of range.
    start = 1_772_409_600_000
    events = [(i, f"u{i}", ("view", "install", "uninstall", None)[i % 4], ("forum", "search", None)[i % 3],
               start + (i * 7919 % 5_000_000 if i < 150 else 100_000_000 + i * 1000) - (9000 if i % 5 == 0 else 0)) for i in range(200)]
    columns = dict(zip(("seq", "user_id", "behavior", "channel", "ts"), map(list, zip(*events))))
    table = pa.table(columns, schema=schema_of("marketing_events"))
    os.makedirs(data)
    os.makedirs(src)
    pq.write_table(table, os.path.join(data, "marketing_events.parquet"))
    run = lambda: jobs.start_marketing_by_channel(spark, src, sink, ck, delay="2 hours", available_now=True, max_files_per_trigger=1).awaitTermination()
    pq.write_table(table.slice(0, 120), os.path.join(src, "a.parquet"))
    run()
    pq.write_table(table.slice(120), os.path.join(src, "b.parquet"))
    land_rows(src, "far", {**{c: [None] for c in columns}, "seq": [998], "ts": [2**62]}, table.schema)
    run()
    # Later uninstalls close all windows; they are not counted, but move the watermark.
    for i in range(2):
        land_rows(src, f"end{i}", {"seq": [999 + i], "user_id": ["x"], "behavior": ["uninstall"], "channel": ["end"], "ts": [start + 10**9 + i]}, table.schema)
        run()
    got = spark.read.parquet(sink).drop("batch_id")
    same(spark, got, marketing.marketing_by_channel(spark, data))


def short_log(root):
    """A made-up hour of views: the folder to land files in, one that holds the table, and the table."""
    src, data = os.path.join(root, "in"), os.path.join(root, "data")
    os.makedirs(src)
    os.makedirs(data)
    start = 1_772_409_600
    rows = [(i, i % 50, i * i % 13, 1, "cart" if i % 9 == 0 else "pv", start + i * 4) for i in range(900)]
    table = pa.table(dict(zip(("seq", "user_id", "item_id", "category_id", "behavior", "ts"), map(list, zip(*rows)))), schema=schema_of("user_behavior"))
    pq.write_table(table, os.path.join(data, "user_behavior.parquet"))
    return src, data, table


def end_of_log(src, i):
    land_rows(src, f"end{i}", {"seq": [10**9 + i], "user_id": [1], "item_id": [1], "category_id": [1], "behavior": ["cart"], "ts": [FAR + i]},
              schema_of("user_behavior"))


def test_sql_ranking_and_reports_of_a_stream_after_a_restart(spark):
    root = fresh()
    src, data, table = short_log(root)
    sink = {name: os.path.join(root, name) for name in ("ranked", "reports", "ck1", "ck2")}
    views = {t.name for t in spark.catalog.listTables()}

    def run():
        jobs.start_hot_items_sql(spark, src, sink["ranked"], sink["ck1"], delay="10 seconds").awaitTermination()
        jobs.start_hot_items_report(spark, src, sink["reports"], sink["ck2"], delay="10 seconds").awaitTermination()

    pq.write_table(table.slice(0, 500), os.path.join(src, "a.parquet"))
    run()
    pq.write_table(table.slice(500), os.path.join(src, "b.parquet"))
    run()
    end_of_log(src, 0)
    run()
    got = spark.read.parquet(sink["ranked"]).select("item_id", "window_end", "cnt", F.col("row_num").cast("bigint"))
    same(spark, got, behavior.hot_items_sql(spark, data))
    assert {t.name for t in spark.catalog.listTables()} == views
    files = sorted(os.path.join(folder, f) for folder, _, names in os.walk(sink["reports"]) for f in names if f.startswith("part-"))
    text = "".join(open(f, encoding="utf-8").read() for f in files)
    want = [r.report for r in behavior.hot_items_report(spark, data).orderBy("window_end").collect()]
    assert text == "".join(report + "\n" for report in want) and len([f for f in files if os.path.getsize(f)]) > 1


def test_rows_behind_the_watermark_are_counted(spark):
    root = fresh()
    src, _, table = short_log(root)
    sink, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    run = lambda: jobs.start_hot_items(spark, src, sink, ck, delay="10 seconds")
    pq.write_table(table.slice(0, 800), os.path.join(src, "a.parquet"))
    end_of_log(src, 0)
    first = run()
    first.awaitTermination()
    assert jobs.late_rows(first) == 0
    pq.write_table(table.slice(800, 70), os.path.join(src, "late.parquet"))
    second = run()
    second.awaitTermination()
    assert jobs.late_rows(second) == 70
