"""Boundary cases of the job semantics on small invented rows."""

import datetime as dt

from marketlens.plans import ads, behavior, logins, orders, pages
from tests.fixtures import tables

T0 = 1772409600  # 2026-03-02 00:00:00 UTC


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


# ---- daily cap -----------------------------------------------------------------------------------

def clicks(user, ad, n, start_seq, ts):
    return [(start_seq + i, user, ad, "north", "town", ts + i) for i in range(n)]


def test_cap_passes_100_and_warns_once_at_101(spark):
    # user 1: 102 clicks on ad 10, 101 on ad 11, 100 on ad 12 (all one business day)
    d = tables(ad_clicks=clicks(1, 10, 102, 0, T0) + clicks(1, 11, 101, 1000, T0) + clicks(1, 12, 100, 2000, T0))
    passed = ads.capped_ad_clicks(spark, d)
    assert rows(passed.groupBy("ad_id").count(), "ad_id", "count") == [(10, 100), (11, 100), (12, 100)]
    warnings = ads.ad_blacklist_warnings(spark, d)
    assert rows(warnings, "ad_id", "seq", "msg") == [(10, 100, "Click ad over 100 times today."),
                                                   (11, 1100, "Click ad over 100 times today.")]
    counts = ads.ad_click_daily_counts(spark, d)
    assert rows(counts, "ad_id", "clicks", "passed", "dropped") == [(10, 102, 100, 2), (11, 101, 100, 1),
                                                                    (12, 100, 100, 0)]


def test_cap_resets_at_business_day_boundary(spark):
    # 16:00 UTC is midnight at UTC+8: 60 clicks before it and 60 after are two days of 60
    boundary = T0 + 16 * 3600
    d = tables(ad_clicks=clicks(7, 900001, 60, 0, boundary - 60) + clicks(7, 900001, 60, 100, boundary))
    assert ads.ad_blacklist_warnings(spark, d).count() == 0
    days = rows(ads.ad_click_daily_counts(spark, d), "business_day", "clicks")
    assert days == [(dt.date(2026, 3, 2), 60), (dt.date(2026, 3, 3), 60)]


def test_cap_counts_in_arrival_order_not_time_order(spark):
    # the 101st arrival is dropped even though its event time is the earliest
    c = clicks(3, 5, 100, 0, T0 + 100) + [(100, 3, 5, "north", "town", T0)]
    d = tables(ad_clicks=c)
    warnings = ads.ad_blacklist_warnings(spark, d)
    assert rows(warnings, "seq") == [(100,)]


def test_blacklist_by_province_counts_dropped_clicks_where_they_happen(spark):
    c = clicks(1, 10, 100, 0, T0) + [(100, 1, 10, "south", "x", T0 + 200), (101, 1, 10, None, None, T0 + 201)]
    d = tables(ad_clicks=c)
    got = rows(ads.blacklist_by_province_daily(spark, d), "province", "blacklisted_pairs", "dropped_clicks")
    assert got == [("south", 1, 1), (None, 1, 1)]


# ---- login failure patterns ----------------------------------------------------------------------

def attempts(*events, user=1):
    return [(i, user, "10.0.0.2", kind, ts) for i, (kind, ts) in enumerate(events)]


def test_burst_needs_three_failures_within_two_seconds(spark):
    two = attempts(("fail", T0), ("fail", T0 + 1), user=1)
    three = [(10 + i, 2, "10.0.0.3", k, t) for i, (k, t) in enumerate([("fail", T0), ("fail", T0 + 1), ("fail", T0 + 2)])]
    late_third = [(20 + i, 3, "10.0.0.4", k, t) for i, (k, t) in enumerate([("fail", T0), ("fail", T0 + 1), ("fail", T0 + 3)])]
    d = tables(login_events=two + three + late_third)
    got = rows(logins.login_fail_bursts(spark, d), "user_id", "first_time", "last_time", "fail_count", "msg")
    assert got == [(2, T0, T0 + 2, 3, "login fail in 2s for 3 times.")]


def test_burst_cancelled_inside_episode_but_not_after_it(spark):
    # user 1: success at t0+1 cancels; user 2: out-of-order success after t0+2 does not
    u1 = attempts(("fail", T0), ("success", T0 + 1), ("fail", T0 + 1), ("fail", T0 + 2), user=1)
    u2 = [(10, 2, "ip", "fail", T0), (11, 2, "ip", "fail", T0 + 1), (12, 2, "ip", "success", T0 + 3),
          (13, 2, "ip", "fail", T0 + 2)]
    d = tables(login_events=u1 + u2)
    got = rows(logins.login_fail_bursts(spark, d), "user_id", "first_time", "last_time", "fail_count")
    assert got == [(2, T0, T0 + 2, 3)]


def test_back_to_back_bursts_restart_at_first_failure_beyond(spark):
    ev = attempts(*[("fail", T0 + s) for s in (0, 1, 2, 3, 4, 5, 9)])
    d = tables(login_events=ev)
    got = rows(logins.login_fail_bursts(spark, d), "first_time", "last_time", "fail_count")
    assert got == [(T0, T0 + 2, 3), (T0 + 3, T0 + 5, 3)]


def test_pairs_and_consecutive_gap_rules(spark):
    # gaps: 1 s (pair), exactly 2 s (no pair); success breaks adjacency; an older failure arriving
    # second alerts in arrival order but pairs in event order
    u1 = attempts(("fail", T0), ("fail", T0 + 1), ("fail", T0 + 3), ("success", T0 + 4), ("fail", T0 + 5), user=1)
    u2 = [(20, 2, "ip", "fail", T0 + 10), (21, 2, "ip", "fail", T0 + 5)]
    d = tables(login_events=u1 + u2)
    pairs = rows(logins.login_fail_pairs(spark, d), "user_id", "first_seq", "second_seq", "msg")
    assert pairs == [(1, 0, 1, f"login fail  2 time in {T0}   to   {T0 + 1}")]
    cons = rows(logins.login_fail_consecutive(spark, d), "user_id", "seq", "first_time", "last_time")
    assert cons == [(1, 1, T0, T0 + 1), (2, 21, T0 + 10, T0 + 5)]


def test_success_after_burst_within_ten_minutes(spark):
    ev = attempts(("fail", T0), ("fail", T0 + 1), ("fail", T0 + 2), ("success", T0 + 602), ("success", T0 + 700))
    d = tables(login_events=ev)
    got = rows(logins.login_success_after_burst(spark, d), "first_time", "success_seq", "success_time")
    assert got == [(T0, 3, T0 + 602)]


def test_shared_ip_groups_follow_chains(spark):
    # 1-2 share a, 2-3 share b, 4 alone, 5 only with a null address
    ev = [(0, 1, "a", "fail", T0), (1, 2, "a", "fail", T0), (2, 2, "b", "success", T0), (3, 3, "b", "fail", T0),
          (4, 4, "c", "success", T0), (5, 5, None, "fail", T0)]
    d = tables(login_events=ev)
    got = rows(logins.shared_ip_account_groups(spark, d), "user_id", "group_id", "group_size")
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]


# ---- order payments ------------------------------------------------------------------------------

def test_payment_limits_and_shared_payments(spark):
    ev = [
        (0, 1, "create", "", T0), (1, 1, "pay", "p1", T0 + 899),          # paid at 899 s
        (2, 2, "create", "", T0), (3, 2, "cancel", "", T0 + 10), (4, 2, "pay", "p2", T0 + 900),  # 900 s: timeout
        (5, 3, "create", "", T0), (6, 3, "create", "", T0 + 5), (7, 3, "pay", "p3", T0 + 10),  # two creates share
        (8, 3, "pay", "p3b", T0 + 20),                                    # second payment gives nothing
        (9, 4, "pay", "p4", T0 - 5), (10, 4, "create", "", T0),           # payment before create: timeout
        (11, 5, "pay", "p5", T0),                                          # orphan payment
    ]
    d = tables(order_events=ev)
    got = rows(orders.order_pay_timeouts(spark, d), "order_id", "create_seq", "result")
    assert got == [(1, 0, "payed successfully"), (2, 2, "timeout"), (3, 5, "payed successfully"),
                   (3, 6, "payed successfully"), (4, 10, "timeout")]
    late = rows(orders.timed_out_orders(spark, d), "create_seq", "late_pay_seq")
    assert late == [(2, 4), (10, None)]
    assert rows(orders.orphan_payments(spark, d), "seq") == [(11,)]
    outcome = rows(orders.order_outcomes_daily(spark, d), "creates", "paid", "paid_late", "unpaid", "cancelled")
    assert outcome == [(5, 3, 1, 1, 1)]
    assert rows(orders.duplicate_payments(spark, d), "order_id", "payments", "pay_ids") == [(3, 2, ["p3", "p3b"])]


# ---- windows and ranking -------------------------------------------------------------------------

def test_window_end_is_exclusive_and_ties_break_by_item(spark):
    # a view exactly at 01:00:00 belongs to windows ending 01:05 .. 02:00, not to the one ending 01:00
    ev = [(0, 1, 5, 1, "pv", T0 + 3600), (1, 1, 4, 1, "pv", T0 + 3600), (2, 2, 3, 1, "pv", T0 + 3600)]
    d = tables(user_behavior=ev)
    counts = behavior.item_view_counts(spark, d)
    ends = sorted({r.window_end for r in counts.collect()})
    assert ends[0] == dt.datetime(2026, 3, 2, 1, 5) and ends[-1] == dt.datetime(2026, 3, 2, 2, 0) and len(ends) == 12
    top = behavior.hot_items(spark, d).where("window_end = '2026-03-02 01:05:00'")
    assert rows(top, "rank", "item_id", "cnt") == [(1, 3, 1), (2, 4, 1), (3, 5, 1)]


def test_redelivered_records_count_once_and_dirty_behaviours_are_not_views(spark):
    ev = [(0, 1, 5, 1, "pv", T0), (0, 1, 5, 1, "pv", T0), (1, 1, 5, 1, "PV", T0), (2, 1, 5, 1, " pv", T0),
          (3, None, 5, 1, "pv", None)]
    d = tables(user_behavior=ev)
    assert {r.cnt for r in behavior.item_view_counts(spark, d).collect()} == {1}
    assert behavior.ingest_behaviors(spark, d).count() == 1


def test_empty_input_gives_empty_results(spark):
    d = tables()
    for job in (behavior.hot_items, pages.hot_pages, ads.ad_clicks_by_province_capped, logins.login_fail_bursts,
                orders.order_pay_timeouts):
        assert job(spark, d).count() == 0


# ---- access-log parsing --------------------------------------------------------------------------

def test_access_log_validity_and_zones(spark):
    lines = [
        "10.1.2.3 - - 02/03/2026:10:05:56 +0000 GET /item/7/desk",
        "10.1.2.3 u1 - 02/03/2026:18:05:56 +0800 GET /item/7/desk HTTP/1.1 200 17",   # same instant
        "10.1.2.3 - - 02/03/2026:05:05:56 -0500 get /a",
        "10.1.2.3 - - 31/02/2026:10:05:56 +0000 GET /bad-day",                         # impossible day
        "10.1.2.3 - - 02/03/2026:10:05:56 +0000 GET",                                  # short line
        "10.1.2.3 -  - 02/03/2026:10:05:56 +0000 GET /doubled-space",                  # shifted fields
        "",
    ]
    d = tables(access_log=list(enumerate(lines)))
    got = rows(pages.ingest_access_log(spark, d), "seq", "user_id", "event_time", "method", "url")
    instant = dt.datetime(2026, 3, 2, 10, 5, 56)
    assert got == [(0, "-", instant, "GET", "/item/7/desk"), (1, "u1", instant, "GET", "/item/7/desk"),
                   (2, "-", instant, "get", "/a")]
    rejected = rows(pages.rejected_lines(spark, d), "seq", "reason")
    assert [s for s, _ in rejected] == [3, 4, 5, 6]
    by_method = rows(pages.page_requests_by_method_hourly(spark, d), "method", "requests")
    assert by_method == [("GET", 2), ("get", 1), (None, 4)]


def test_late_page_requests_count_missed_windows(spark):
    base = "10.0.0.9 - - {} +0000 GET /p"
    def stamp(s):
        return (dt.datetime(2026, 3, 2) + dt.timedelta(seconds=s)).strftime("%d/%m/%Y:%H:%M:%S")
    # second line is 100 s behind the first: watermark = 1000 - 60 = 940
    lines = [base.format(stamp(1000)), base.format(stamp(900)), base.format(stamp(300))]
    d = tables(access_log=list(enumerate(lines)))
    got = rows(pages.late_page_requests(spark, d), "seq", "windows_missed", "fully_lost")
    # t=900: window ends 905..1500, those <= 940 are 905..940 -> 8 missed; t=300 misses all 120
    assert got == [(1, 8, False), (2, 120, True)]


def test_many_failures_in_one_second_form_one_episode(spark):
    ev = attempts(*[("fail", T0)] * 5, ("fail", T0 + 2), ("success", T0 + 3), ("fail", T0 + 4))
    d = tables(login_events=ev)
    got = rows(logins.login_fail_bursts(spark, d), "first_time", "last_time", "fail_count")
    assert got == [(T0, T0 + 2, 6)]
