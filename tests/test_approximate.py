"""Approximate jobs stay within their stated error against exact answers."""

import pytest

from marketlens.plans import behavior, marketing, pages
from marketlens.plans import sql
from tests.compare import duck
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_hot_items_within_error(spark, folder):
    d = data_dir(folder)
    con = duck(d)
    con.register("got", behavior.approx_hot_items(spark, d).toArrow())
    con.execute(f"CREATE TABLE exact AS {sql.load('item_view_counts')}")
    con.execute("""CREATE TABLE w AS SELECT window_end, sum(cnt) AS views,
                   coalesce(list_sort(list(cnt), 'DESC')[5], 0) AS c5 FROM exact GROUP BY window_end""")
    bad_estimate = con.sql("""
        SELECT count(*) FROM got g JOIN w USING (window_end)
        LEFT JOIN exact e ON e.window_end = g.window_end AND e.item_id = g.item_id
        WHERE abs(g.cnt_estimate - coalesce(e.cnt, 0)) > 0.001 * w.views
           OR coalesce(e.cnt, 0) < w.c5 - 2 * 0.001 * w.views""").fetchall()[0][0]
    assert bad_estimate == 0
    missing = con.sql("""
        SELECT count(*) FROM exact e JOIN w USING (window_end)
        WHERE e.cnt > w.c5 + 2 * 0.001 * w.views
          AND NOT EXISTS (SELECT 1 FROM got g WHERE g.window_end = e.window_end AND g.item_id = e.item_id)""").fetchall()[0][0]
    assert missing == 0
    order = con.sql("""
        SELECT count(*) FROM got a JOIN got b ON a.window_end = b.window_end AND a.rank < b.rank
        WHERE a.cnt_estimate < b.cnt_estimate""").fetchall()[0][0]
    assert order == 0
    windows = con.sql("SELECT count(DISTINCT window_end) FROM exact").fetchall()[0][0]
    assert con.sql("SELECT count(DISTINCT window_end) FROM got").fetchall()[0][0] == windows


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_marketing_users_within_five_percent(spark, folder):
    d = data_dir(folder)
    con = duck(d)
    con.register("got", marketing.approx_marketing_users_per_channel(spark, d).toArrow())
    con.execute("""CREATE TABLE exact AS
        SELECT DATE '1970-01-01' + CAST((ts + 28800000) // 86400000 AS INTEGER) AS business_day, channel,
               count(*) AS events, count(DISTINCT user_id) AS users
        FROM marketing_events GROUP BY 1, 2""")
    n, ok, capped = con.sql("""
        SELECT count(*), count(*) FILTER (WHERE abs(g.users_estimate - e.users) <= 0.05 * e.users),
               count(*) FILTER (WHERE g.users_estimate <= g.events AND g.events = e.events)
        FROM got g JOIN exact e ON g.business_day = e.business_day
                               AND g.channel IS NOT DISTINCT FROM e.channel""").fetchall()[0]
    assert n == con.sql("SELECT count(*) FROM exact").fetchall()[0][0]
    assert ok >= 0.95 * n and capped == n


@pytest.mark.parametrize("changes, ranking, key", [(behavior.hot_items_changelog, behavior.hot_items, "item_id"),
                                                  (pages.hot_pages_changelog, pages.hot_pages, "url")])
def test_changes_applied_in_order_give_the_ranking(spark, changes, ranking, key):
    d = data_dir("sf0.001")
    rows = changes(spark, d).collect()
    table = {}
    for r in rows:
        k = (r.window_end, r.row_num, r[key], r.cnt)
        table[k] = table.get(k, 0) + (1 if r.is_add else -1)
        assert table[k] in (0, 1)
    final = sorted(k for k, n in table.items() if n)
    assert final == sorted((r.window_end, r["rank"], r[key], r.cnt) for r in ranking(spark, d).collect())
    assert any(not r.is_add for r in rows), "several batches should revise some rankings"
