"""Names of the batch jobs, for the command line and the tests."""

from __future__ import annotations

from larkspur.plans import (access, accounts, ads, audience, audit, behavior, buyers, click_velocity, feed_volume,
                            feeds, logins, marketing, orders, recommend, removal_effects, repair, report)

JOBS = {
    "hot_items": behavior.run_hot_items,
    "hot_users": behavior.run_hot_users,
    "hot_categories": behavior.run_hot_categories,
    "hot_items_report": behavior.run_hot_items_report,
    "hot_items_per_category": behavior.run_hot_items_per_category,
    "mean_event_time_per_window": behavior.run_mean_event_time_per_window,
    "page_views_hourly": behavior.run_page_views_hourly,
    "unique_visitors_hourly": behavior.run_unique_visitors_hourly,
    "unique_visitors_bitmap": behavior.run_unique_visitors_bitmap,
    "running_unique_visitors": behavior.run_running_unique_visitors,
    "hll_unique_visitors_hourly": behavior.run_hll_unique_visitors_hourly,
    "daily_unique_visitors": behavior.run_daily_unique_visitors,
    "behavior_counts_hourly": behavior.run_behavior_counts_hourly,
    "item_behavior_funnel_daily": behavior.run_item_behavior_funnel_daily,
    "page_views_by_category_hourly": behavior.run_page_views_by_category_hourly,
    "session_page_paths_daily": behavior.run_session_page_paths_daily,
    "cart_to_purchase_conversion_daily": behavior.run_cart_to_purchase_conversion_daily,
    "repeat_buyers_by_category_daily": behavior.run_repeat_buyers_by_category_daily,
    "login_fail_pairs": logins.run_login_fail_pairs,
    "ip_fail_pairs": logins.run_ip_fail_pairs,
    "login_fail_pairs_by_address_hourly": logins.run_login_fail_pairs_by_address_hourly,
    "login_fail_bursts": logins.run_login_fail_bursts,
    "login_fail_rate_hourly": logins.run_login_fail_rate_hourly,
    "orders_paid": orders.run_orders_paid,
    "orders_timed_out": orders.run_orders_timed_out,
    "order_outcomes": orders.run_order_outcomes,
    "orphan_payments": orders.run_orphan_payments,
    "repeated_payments": orders.run_repeated_payments,
    "order_pay_latency_quantiles": orders.run_order_pay_latency_quantiles,
    "order_timeout_rate_hourly": orders.run_order_timeout_rate_hourly,
    "order_payment_funnel_hourly": orders.run_order_payment_funnel_hourly,
    "ad_clicks_by_province": ads.run_ad_clicks_by_province,
    "ad_click_cap_tags": ads.run_ad_click_cap_tags,
    "ad_clicks_filtered": ads.run_ad_clicks_filtered,
    "ad_blacklist": ads.run_ad_blacklist,
    "top_ads_per_province_daily": ads.run_top_ads_per_province_daily,
    "ad_fraud_summary_daily": ads.run_ad_fraud_summary_daily,
    "ad_clicks_by_city_daily": ads.run_ad_clicks_by_city_daily,
    "ad_unique_clickers_hourly": ads.run_ad_unique_clickers_hourly,
    "ad_click_cap_by_hour_of_day": ads.run_ad_click_cap_by_hour_of_day,
    "marketing_total": marketing.run_marketing_total,
    "marketing_by_channel": marketing.run_marketing_by_channel,
    "marketing_unique_users_by_channel_daily": marketing.run_marketing_unique_users_by_channel_daily,
    "channel_uninstall_share_daily": marketing.run_channel_uninstall_share_daily,
    "hot_urls": access.run_hot_urls,
    "hot_urls_report": access.run_hot_urls_report,
    "hot_urls_per_server": access.run_hot_urls_per_server,
    "hot_client_ips": access.run_hot_client_ips,
    "url_views_hourly": access.run_url_views_hourly,
    "url_unique_visitors": access.run_url_unique_visitors,
    "ingest_behavior_lines": feeds.run_ingest_behavior_lines,
    "ingest_ad_click_lines": feeds.run_ingest_ad_click_lines,
    "ingest_login_lines": feeds.run_ingest_login_lines,
    "ingest_order_lines": feeds.run_ingest_order_lines,
    "quarantine_bad_feed_lines": feeds.run_quarantine_bad_feed_lines,
    "ingest_access_log": feeds.run_ingest_access_log,
    "late_row_audit": audit.run_late_row_audit,
    "merge_behavior_events": behavior.run_merge_behavior_events,
    "visitor_retention_daily": audience.run_visitor_retention_daily,
    "items_bought_together": audience.run_items_bought_together,
    "recommend_items": recommend.run_recommend_items,
    "account_takeover_alerts": accounts.run_account_takeover_alerts,
    "linked_account_groups": accounts.run_linked_account_groups,
    "attribute_purchases_to_clicks": marketing.run_attribute_purchases_to_clicks,
    "nightly_shop_report": report.run_nightly_shop_report,
    "repair_behavior_events": repair.run_repair_behavior_events,
    "predict_next_day_buyers": buyers.run_predict_next_day_buyers,
    "channel_removal_effects": removal_effects.run_channel_removal_effects,
    "page_flow": access.run_page_flow,
    "ad_click_velocity": click_velocity.run_ad_click_velocity,
    "feed_volume_alerts": feed_volume.run_feed_volume_alerts,
}
