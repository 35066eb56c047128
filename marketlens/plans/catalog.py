"""Name -> job lookup for the command line and the test suite."""

from __future__ import annotations

from marketlens.plans import ads, behavior, journeys, logins, marketing, monitoring, orders, pages, recommendations, risk

JOBS = {
    "hot_items": behavior.hot_items,
    "hot_items_sql": behavior.hot_items_sql,
    "hot_items_report": behavior.hot_items_report,
    "item_view_counts": behavior.item_view_counts,
    "item_mean_event_time": behavior.item_mean_event_time,
    "hot_categories": behavior.hot_categories,
    "top_items_per_category_daily": behavior.top_items_per_category_daily,
    "item_conversion_daily": behavior.item_conversion_daily,
    "behavior_counts_hourly": behavior.behavior_counts_hourly,
    "shopper_sessions": behavior.shopper_sessions,
    "late_behavior_rows": behavior.late_behavior_rows,
    "ingest_behaviors": behavior.ingest_behaviors,
    "approx_hot_items": behavior.approx_hot_items,
    "item_view_counts_merge": behavior.item_view_counts_merge,
    "hot_items_changelog": behavior.hot_items_changelog,
    "ingest_access_log": pages.ingest_access_log,
    "hot_pages": pages.hot_pages,
    "hot_pages_changelog": pages.hot_pages_changelog,
    "hot_pages_report": pages.hot_pages_report,
    "page_view_counts": pages.page_view_counts,
    "hot_client_ips": pages.hot_client_ips,
    "page_requests_by_method_hourly": pages.page_requests_by_method_hourly,
    "unique_visitors_per_page_daily": pages.unique_visitors_per_page_daily,
    "approx_unique_visitors_per_page_daily": pages.approx_unique_visitors_per_page_daily,
    "late_page_requests": pages.late_page_requests,
    "capped_ad_clicks": ads.capped_ad_clicks,
    "ad_blacklist_warnings": ads.ad_blacklist_warnings,
    "ad_click_daily_counts": ads.ad_click_daily_counts,
    "blacklist_by_province_daily": ads.blacklist_by_province_daily,
    "ad_clicks_by_province_capped": ads.ad_clicks_by_province_capped,
    "raw_ad_clicks_by_province": ads.raw_ad_clicks_by_province,
    "top_ads_per_province": ads.top_ads_per_province,
    "ad_clicks_by_city_hourly": ads.ad_clicks_by_city_hourly,
    "ingest_ad_clicks": ads.ingest_ad_clicks,
    "marketing_by_channel": marketing.marketing_by_channel,
    "marketing_daily_totals_by_channel": marketing.marketing_daily_totals_by_channel,
    "approx_marketing_users_per_channel": marketing.approx_marketing_users_per_channel,
    "marketing_funnel_by_channel": marketing.marketing_funnel_by_channel,
    "install_to_uninstall_time": marketing.install_to_uninstall_time,
    "ingest_marketing_events": marketing.ingest_marketing_events,
    "login_fail_bursts": logins.login_fail_bursts,
    "login_fail_consecutive": logins.login_fail_consecutive,
    "login_fail_pairs": logins.login_fail_pairs,
    "login_success_after_burst": logins.login_success_after_burst,
    "login_fail_counts_by_ip_hourly": logins.login_fail_counts_by_ip_hourly,
    "accounts_per_ip_daily": logins.accounts_per_ip_daily,
    "attacked_accounts_daily": logins.attacked_accounts_daily,
    "shared_ip_account_groups": logins.shared_ip_account_groups,
    "ingest_logins": logins.ingest_logins,
    "order_pay_timeouts": orders.order_pay_timeouts,
    "paid_orders": orders.paid_orders,
    "timed_out_orders": orders.timed_out_orders,
    "order_outcomes_daily": orders.order_outcomes_daily,
    "order_pay_latency_daily": orders.order_pay_latency_daily,
    "approx_pay_latency_quantiles": orders.approx_pay_latency_quantiles,
    "duplicate_payments": orders.duplicate_payments,
    "orphan_payments": orders.orphan_payments,
    "payment_receipt_reconciliation": orders.payment_receipt_reconciliation,
    "receipts_by_channel_daily": orders.receipts_by_channel_daily,
    "ingest_receipts": orders.ingest_receipts,
    "ingest_orders": orders.ingest_orders,
    "event_time_disorder_stats": monitoring.event_time_disorder_stats,
    "session_conversion_by_channel": journeys.session_conversion_by_channel,
    "abandoned_carts": journeys.abandoned_carts,
    "page_transitions": journeys.page_transitions,
    "shopper_retention_daily": journeys.shopper_retention_daily,
    "item_recommendations": recommendations.item_recommendations,
    "account_risk_review": risk.account_risk_review,
}
