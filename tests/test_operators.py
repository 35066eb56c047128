"""Properties of the core operators against direct (brute-force) forms."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import ranking_changes, top_n
from marketlens.operators.scans import Scan, scan_before
from marketlens.operators.windows import sliding_aggregate, window_copies, windows_missed
from marketlens.plans.behavior import ITEM_COUNTS_SQL, distinct_records

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_windows(times, size, slide):
    out = {}
    for key, t in times:
        k = -(-(t + 1) // slide)
        while k * slide <= t + size:
            if k * slide - size <= t < k * slide:
                out[(key, k * slide)] = out.get((key, k * slide), 0) + 1
            k += 1
    return out


@SETTINGS
@given(times=st.lists(st.tuples(st.integers(0, 2), st.integers(-50, 400)), max_size=40),
       size=st.integers(1, 60), slide=st.integers(1, 25), copy_limit=st.sampled_from([0, 1000]))
def test_sliding_aggregate_matches_brute_force(spark, times, size, slide, copy_limit):
    df = spark.createDataFrame(times, "key int, t long")
    got = sliding_aggregate(df, ["key"], "t", size, slide, copy_limit=copy_limit)
    assert {(r.key, r.window_end): r.cnt for r in got.collect()} == brute_windows(times, size, slide)


@SETTINGS
@given(times=st.lists(st.integers(0, 300), max_size=30))
def test_window_copies_agree_with_panes_and_sum_law(spark, times):
    df = spark.createDataFrame([(1, t) for t in times], "key int, t long")
    copies = window_copies(df, "t", 60, 5).groupBy("key", "window_end").count()
    panes = sliding_aggregate(df, ["key"], "t", 60, 5, copy_limit=0)
    assert sorted(map(tuple, copies.collect())) == sorted(map(tuple, panes.collect()))
    assert (panes.agg(F.sum("cnt")).first()[0] or 0) == 12 * len(times)


def test_sliding_sums_carry_through_running_form(spark):
    df = spark.createDataFrame([(1, 10), (1, 12), (1, 500)], "key int, t long")
    got = sliding_aggregate(df, ["key"], "t", 100, 5, sums={"s": F.col("t")}, copy_limit=0)
    by_end = {r.window_end: (r.cnt, r.s) for r in got.collect()}
    assert by_end[15] == (2, 22) and by_end[110] == (2, 22) and 115 not in by_end and by_end[505] == (1, 500)


def test_windows_missed_counts_closed_windows(spark):
    df = spark.createDataFrame([(900, 940), (300, 940), (900, None)], "t long, wm long")
    got = [r[0] for r in df.select(windows_missed("t", "wm", 600, 5)).collect()]
    assert got == [8, 120, None]


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 50), st.one_of(st.none(), st.integers(-9, 9))),
                     max_size=40, unique_by=lambda r: r[1]),
       width=st.integers(1, 20))
def test_bucketed_scan_equals_plain_window(spark, rows, width):
    df = spark.createDataFrame(rows, "key int, o long, v int")
    bucket = F.floor(F.col("o") / width).cast("bigint")
    got = scan_before(df, ["key"], [F.col("o")], bucket,
                      [Scan("p", F.col("v"), "prev"), Scan("mx", F.col("v"), "max"),
                       Scan("mn", F.col("v"), "min"), Scan("ln", F.col("v"), "last_nonnull")], has_prev="hp")
    w = Window.partitionBy("key").orderBy("o")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("key", "o", "v", F.lag("v").over(w).alias("p"), F.max("v").over(before).alias("mx"),
                     F.min("v").over(before).alias("mn"), F.last("v", True).over(before).alias("ln"),
                     F.lag(F.lit(1)).over(w).isNotNull().alias("hp"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_top_n_keeps_n_with_ties_broken_by_key(spark):
    df = spark.createDataFrame([(1, "b", 3), (1, "a", 3), (1, "c", 3), (1, "d", 1), (2, "z", 1)],
                               "w int, k string, cnt long")
    got = top_n(df, ["w"], [F.desc("cnt"), F.asc("k")], 2)
    assert sorted((r.w, r["rank"], r.k) for r in got.collect()) == [(1, 1, "a"), (1, 2, "b"), (2, 1, "z")]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_windows_are_written_where_their_key_was_summed(spark):
    df = spark.createDataFrame([(k, 300 * p) for k in range(20) for p in range(30)], "key int, t bigint")
    got = sliding_aggregate(df, ["key"], "t", 3600, 300).withColumn("task", F.spark_partition_id())
    tasks = got.groupBy("key").agg(F.count_distinct("task").alias("n"), F.sum("cnt").alias("cnt"))
    assert {(r.n, r.cnt) for r in tasks.collect()} == {(1, 360)}
    assert got.select("task").distinct().count() > 1


def test_distinct_records_stay_in_many_small_parts(spark):
    df = spark.createDataFrame([(i // 2, "pv") for i in range(200)], "seq bigint, behavior string")
    parts = distinct_records(df).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) > 1 and sum(r["count"] for r in parts) == 100


def test_ranking_changes_work_out_each_ranking_once(spark):
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def place(x):
        worked_out.add(1)
        return x

    ranking = lambda rows: spark.createDataFrame(rows, "item int, x int").select("item", place("x").alias("place"))
    changes = ranking_changes(ranking([(1, 1), (2, 2), (2, 2)]), ranking([(1, 1), (3, 2), (None, 3)])).collect()
    assert sorted(((r.is_add, r.item or 0, r.place) for r in changes)) == [(False, 2, 2), (False, 2, 2), (True, 0, 3), (True, 3, 2)]
    assert worked_out.value == 6


def test_item_windows_in_sql_are_added_up_where_the_panes_met(spark):
    events = spark.createDataFrame([(k, "pv", 300 * p) for k in range(20) for p in range(30)], "item_id bigint, behavior string, t bigint")
    events.withColumn("event_time", F.timestamp_seconds("t")).createOrReplaceTempView("made_up_views")
    counts = spark.sql("SELECT * FROM " + ITEM_COUNTS_SQL.format(view="made_up_views", tasks=8)).withColumn("task", F.spark_partition_id())
    tasks = counts.groupBy("item_id").agg(F.count_distinct("task").alias("n"), F.sum("cnt").alias("cnt")).collect()
    assert {(r.n, r.cnt) for r in tasks} == {(1, 360)} and counts.select("task").distinct().count() > 1
