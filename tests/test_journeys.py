"""Hand-worked cases on invented rows: journeys, messages, long account chains, equally popular items."""

from datetime import date

from pyspark.sql import functions as F

from marketlens.plans import behavior, journeys, logins, marketing, messages, monitoring, orders, recommendations
from tests.fixtures import tables

T0 = 1_772_409_600  # 2026-03-02 00:00:00 UTC


def rows(df, *cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_carts_are_abandoned_unless_bought_within_a_day(spark):
    d = tables(user_behavior=[
        (1, 1, 10, None, "cart", T0), (2, 1, 10, 5, "cart", T0 + 60), (3, 1, 10, 5, "buy", T0 + 86_400),
        (4, 1, 11, 5, "buy", T0), (5, 1, 11, 5, "cart", T0), (6, 2, 10, 5, "cart", T0), (6, 2, 10, 5, "cart", T0)])
    assert rows(journeys.abandoned_carts(spark, d), "seq", "category_id") == [(1, None), (5, 5), (6, 5)]


def test_pages_follow_each_other_within_half_an_hour(spark):
    line = "10.0.0.1 - - 02/03/2026:{} +0000 GET {}"
    d = tables(access_log=[(3, line.format("10:00:00", "/a")), (1, line.format("10:10:00", "/b")), (2, line.format("10:10:00", "/a")),
                           (4, line.format("10:40:00", "/b")), (5, "short")])
    assert rows(journeys.page_transitions(spark, d), "from_url", "to_url", "cnt", "share") == [("/a", "/b", 1, 1.0), ("/b", "/a", 1, 1.0)]


def test_retention_counts_from_the_first_business_day(spark):
    d = tables(user_behavior=[(1, 1, 1, 1, "pv", T0), (2, 1, 1, 1, None, T0 + 86_400), (3, 2, 1, 1, "pv", T0 + 57_599), (4, 3, 1, 1, "pv", T0 + 57_600)])
    assert rows(journeys.shopper_retention_daily(spark, d), "cohort_day", "days_since", "shoppers", "cohort_size", "retention") == [
        (date(2026, 3, 2), 0, 2, 2, 1.0), (date(2026, 3, 2), 1, 1, 2, 0.5), (date(2026, 3, 3), 0, 1, 1, 1.0)]


def test_installs_convert_by_any_account_of_the_device(spark):
    install = lambda seq, device, at: (seq, device, "install", "search", (T0 + at) * 1000)
    d = tables(
        marketing_events=[install(1, "a", 0), install(2, "a", 5000), install(3, "b", 0), install(4, "c", 0)],
        app_signins=[(1, "a", 1, 0), (2, "a", 2, 0), (3, "b", 3, 0), (4, "c", None, 0)],
        user_behavior=[(1, 2, 9, 1, "pv", T0 + 100), (2, 2, 9, 1, "buy", T0 + 200), (3, 3, 9, 1, "pv", T0 + 100)])
    assert rows(journeys.session_conversion_by_channel(spark, d), "channel", "installs", "linked_installs", "converted_installs") == [("search", 4, 3, 1)]


def test_messages_are_known_by_partition_and_offset(spark):
    # Invented queue messages, some deliberately unreadable.
    sent = spark.createDataFrame([
        (0, 7, f"1,2,3,pv,{T0}"), (0, 7, f"1,2,3,pv,{T0}"), (1, 7, f"-1,2,3,,{T0},more"), (0, 8, "1,2,3,pv"), (0, 9, f"1,,3,pv,{T0}"),
        (0, 10, f"1, 2,3,pv,{T0}"), (0, 11, f"1,2,3000000000,pv,{T0}"), (0, 12, None), (0, 13, f"1,2,3,pv,{T0}000000")],
        "partition int, offset long, value string")
    assert rows(messages.ingest_behavior_messages(sent), "partition", "offset", "user_id", "behavior") == [(0, 7, 1, "pv"), (1, 7, -1, "")]
    assert rows(messages.rejected_behavior_messages(sent), "offset", "reason") == [
        (10, "bad_item_id"), (11, "bad_category_id"), (12, "too_few_fields"), (13, "ts_out_of_range"), (8, "too_few_fields"), (9, "bad_item_id")]


def test_a_long_chain_of_accounts_is_one_group(spark):
    # Neighbours share an address, and the smallest account is at the far end.
    chain = [*range(2, 201), 1]
    d = tables(login_events=[(2 * i + k, user, f"10.0.0.{i + k}", "success", T0) for i, user in enumerate(chain) for k in (0, 1)])
    got = logins.shared_ip_account_groups(spark, d).select("group_id", "group_size").distinct().collect()
    assert list(map(tuple, got)) == [(1, 200)]


def test_equally_viewed_items_still_fill_every_window(spark):
    d = tables(user_behavior=[(i, 1, i, 1, "pv", T0) for i in range(5000)])
    got = behavior.approx_hot_items(spark, d).groupBy("window_end").agg(F.count("*").alias("n"), F.max("cnt_estimate").alias("most")).collect()
    assert len(got) == 12 and all(r.n == 5 and 1 <= r.most <= 1 + 0.001 * 5000 for r in got)


def test_logs_without_records_have_a_row_of_zeros(spark):
    got = rows(monitoring.event_time_disorder_stats(spark, tables()), "table_name", "records", "max_lag_seconds")
    assert len(got) == 5 and all(r[1:] == (0, 0) for r in got)


def test_uninstall_times_and_funnel(spark):
    event = lambda seq, user, what, at: (seq, user, what, "forum", (T0 + at) * 1000)
    d = tables(marketing_events=[event(1, "a", "view", 0), event(2, "a", "install", 10), event(3, "a", "uninstall", 70), event(4, "b", "install", 0)])
    funnel = marketing.marketing_funnel_by_channel(spark, d).collect()
    assert len(funnel) == 1 and funnel[0].channel == "forum"
    assert marketing.install_to_uninstall_time(spark, d).count() == 1


def test_payments_and_receipts_are_matched_by_id(spark):
    d = tables(order_events=[(1, 5, "create", "", T0), (2, 5, "pay", "p1", T0 + 5), (3, 6, "pay", "p2", T0)],
               receipts=[("p1", "card", T0 + 6), ("p1", "card", T0 + 6), ("p3", "card", T0)])
    assert orders.payment_receipt_reconciliation(spark, d).count() == 3


def test_recommendations_are_new_to_the_shopper_and_follow_taste(spark):
    # Shoppers 1 to 5 like category 1 and 6 to 10 category 2; the last day's record teaches nothing.
    liked = [(u, 100 * c + k, c) for u in range(1, 11) for c in (1 + (u > 5),) for k in range(12) if (u + k) % 5]
    d = tables(user_behavior=[(i, u, item, c, "pv", T0) for i, (u, item, c) in enumerate(liked)] + [(9999, 1, 555, 1, "pv", T0 + 2 * 86_400)])
    got = recommendations.item_recommendations(spark, d).collect()
    known = {(u, item) for u, item, _ in liked}
    assert len(got) == 100 and not any((r.user_id, r.item_id) in known or r.item_id == 555 for r in got)
    for u in range(1, 11):
        mine = sorted((r["rank"], r.item_id, r.score) for r in got if r.user_id == u)
        new = 12 - sum(1 for s, *_ in liked if s == u)
        assert [r[0] for r in mine] == list(range(1, 11))
        assert all(item // 100 == 1 + (u > 5) for _, item, _ in mine[:new]) and [s for *_, s in mine] == sorted((s for *_, s in mine), reverse=True)
    assert recommendations.item_recommendations(spark, tables()).count() == 0


def test_recommendations_look_up_few_places_of_a_shopper_with_many_categories(spark):
    item = "struct<popularity:bigint,item_id:bigint>"
    categories = spark.createDataFrame([(c, c, (1000 - c, 10 * c), 0.005) for c in range(1, 201)], f"category int, number int, first {item}, usual double")
    # The shopper knows the first item of every second category; category 200 has no other item.
    known = spark.createDataFrame([(1, 1, c, 1, (900 - c, 10 * c + 1) if c < 200 else None) for c in range(2, 201, 2)],
                                  f"user_id bigint, times bigint, category int, place int, following {item}")
    got = [(r.category, r.place) for r in recommendations.places_to_look_up(known, categories, 10).collect()]
    assert sorted(got) == [(c, place) for turn, c in enumerate(range(2, 21, 2)) for place in range(2, 12 - turn)]
