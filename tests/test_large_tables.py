"""Jobs over large tables work in parts of bounded size, and keep little; results stay those of direct forms."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.operators import spread
from marketlens.plans import behavior
from marketlens.streaming import jobs
from tests.fixtures import tables

T0 = 1_772_409_600  # 2026-03-02 00:00:00 UTC


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 50)


def dealt_by_number(df, tasks):
    """How often the plan deals rows out to so many tasks."""
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count(f", {tasks}), REPARTITION_BY_NUM")


def test_a_live_table_keeps_equal_windows_in_one_row(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    live = jobs.live_item_views(spark, folder)
    # Made-up views: item 7 once at 23:30, so that its windows end on two days, and again in a later batch.
    view = lambda seq, at: spark.createDataFrame([(seq, 7, T0 + at)] * 2, "seq bigint, item_id bigint, ts bigint")
    live.merge(view(1, 84_600), 0)
    assert spark.read.parquet(os.path.join(folder, "stretches")).count() == 2
    live.merge(view(2, 84_900), 1)
    live.merge(view(1, 84_600), 2)
    got = {r.window_end - T0: r.cnt for r in live.table().collect()}
    assert got == {84_900: 1, 88_500: 1} | {end: 2 for end in range(85_200, 88_201, 300)}


def views(n):
    """Made-up views of a hundred items, each delivered twice."""
    return tables(user_behavior=[(i, i % 9, i % 100, 1, "pv", T0 + 7 * i) for i in range(n)] * 2)


def test_view_counts_use_more_tasks_for_more_views(spark, small_parts):
    counts = behavior.item_view_counts(spark, views(1000)).withColumn("task", F.spark_partition_id())
    assert counts.agg(F.sum("cnt")).first()[0] == 12 * 1000
    assert counts.select("task").distinct().count() > 8


@pytest.mark.parametrize("job", [behavior.hot_items, behavior.hot_items_report])
def test_rankings_sort_windows_in_parts_of_bounded_size(spark, small_parts, job):
    assert dealt_by_number(job(spark, views(1000)), 40) == 2


def test_sessions_go_on_over_many_hours(spark, small_parts):
    # Made-up shoppers: 1 never rests for two days, 2 rests exactly half an hour at midnight, 3 comes once in a while.
    times = {1: range(0, 172_800, 1200), 2: [*range(0, 84_601, 600), *range(86_400, 90_000, 600)], 3: range(0, 172_800, 20_000)}
    records = [(user, i, t) for user, ts in times.items() for i, t in enumerate(ts)]
    d = tables(user_behavior=[(seq, user, i, 1, "buy", T0 + t) for seq, (user, i, t) in enumerate(records)] * 2)
    got = behavior.session_records(spark, d)
    starts = {(r.user_id, r.ts - T0): r.session_start - T0 for r in got.collect()}
    assert got.count() == len(records)
    assert starts == {(user, t): 0 if user == 1 else t if user == 3 else 86_400 * (t >= 86_400) for user, _, t in records}
    assert dealt_by_number(got, -(-2 * len(records) // 50)) >= 2


def test_long_sessions_count_each_item_once(spark, small_parts):
    d = tables(user_behavior=[(i, 1, i % 70 or None, 1, "pv" if i % 2 else "cart", T0 + 900 * i) for i in range(400)] * 2)
    sessions = behavior.shopper_sessions(spark, d)
    assert [tuple(r) for r in sessions.collect()] == [(1, T0, T0 + 900 * 399, 400, 200, 69)]
    assert dealt_by_number(sessions, 16) >= 4
