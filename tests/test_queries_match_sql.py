"""Compare every query that has a SQL equivalent against DuckDB on realistic, edge-case and empty tables."""

import pytest

from doorstep.plans import queries as plans
from doorstep.plans import sql as plans_sql
from doorstep.quality import queries as quality
from doorstep.quality import sql as quality_sql
from doorstep.reports import queries as reports
from doorstep.reports import sql as reports_sql
from doorstep.sources import queries as sources
from doorstep.streaming import queries as streaming
from doorstep.streaming import sql as streaming_sql
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    sources.lake_folder_scan: sources.RECENT_LAKE_MESSAGES_SQL,
    plans.extract_orders_bronze: plans_sql.BRONZE_ORDERS_SQL,
    plans.extract_messages_bronze: plans_sql.BRONZE_MESSAGES_SQL,
    plans.extract_unpartitioned: plans_sql.BRONZE_DESCRIPTORS_SQL,
    plans.orders_upsert: plans_sql.UPSERTED_ORDERS_SQL,
    plans.messages_append_new: plans_sql.APPENDED_MESSAGES_PER_DAY_SQL,
    plans.silver_orders: plans_sql.SILVER_ORDERS_SQL,
    plans.silver_messages: plans_sql.SILVER_MESSAGES_SQL,
    plans.order_history_snapshot: plans_sql.ORDER_HISTORY_SQL,
    plans.messages_with_order_version: plans_sql.MESSAGE_ORDER_VERSIONS_SQL,
    plans.conversation_summary: plans_sql.CONVERSATION_SUMMARY_SQL,
    plans.conversation_metrics: plans_sql.GOLD_SQL,
    plans.conversation_metrics_as_written: plans_sql.GOLD_WITH_FIRST_STAGE_SQL,
    plans.conversation_metrics_full_outer: plans_sql.ALL_ORDERS_AND_CONVERSATIONS_SQL,
    plans.conversations_with_orders: plans_sql.ALL_CONVERSATIONS_SQL,
    plans.medallion_daily_run: plans_sql.GOLD_SQL,
    plans.gold_from_silver: plans_sql.GOLD_FROM_SILVER_SQL,
    plans.gold_late_message_merge: plans_sql.GOLD_WITH_LATE_MESSAGES_SQL,
    plans.medallion_incremental_run: plans_sql.INCREMENTAL_GOLD_SQL,
    plans.monthly_order_count: plans_sql.LIMITED_MONTHLY_COUNTS_SQL,
    plans.monthly_orders_build: plans_sql.PUBLISHED_MONTHLY_COUNTS_SQL,
    plans.monthly_orders_target_routing: plans_sql.TARGET_PLACEMENTS_SQL,
    plans.shared_orders_monthly_count: plans_sql.BENCHMARK_MONTHLY_COUNTS_SQL,
    quality.source_not_null_check: quality_sql.NULL_DESCRIPTOR_IDS_SQL,
    quality.source_test_suite: quality_sql.SOURCE_TEST_RESULTS_SQL,
    quality.source_freshness: quality_sql.SOURCE_FRESHNESS_SQL,
    quality.extract_reconciliation: quality_sql.EXTRACT_RECONCILIATION_SQL,
    quality.source_column_profile: quality_sql.COLUMN_PROFILE_SQL,
    quality.classify_sender_by_app: quality_sql.SENDER_LABEL_AGREEMENT_SQL,
    quality.last_stage_variant_diff: quality_sql.STAGE_RULE_DIFFERENCES_SQL,
    quality.orders_descriptors_reconciliation: quality_sql.MONTH_RECONCILIATION_SQL,
    quality.message_accounting: quality_sql.MESSAGE_ACCOUNTING_SQL,
    quality.conversation_consistency_audit: quality_sql.INCONSISTENT_CONVERSATIONS_SQL,
    quality.daily_volume_anomalies: quality_sql.VOLUME_ANOMALIES_SQL,
    quality.feed_lateness_report: quality_sql.FEED_LATENESS_SQL,
    reports.city_daily_contact_rate: reports_sql.CONTACT_RATES_SQL,
    reports.contact_cube: reports_sql.CONTACT_TOTALS_SQL,
    reports.response_delay_percentiles: reports_sql.DELAY_PERCENTILES_SQL,
    reports.last_stage_by_first_sender: reports_sql.STAGES_BY_OPENER_SQL,
    reports.slowest_conversations_per_city: reports_sql.SLOWEST_RESPONSES_SQL,
    reports.monthly_order_growth: reports_sql.ORDER_GROWTH_SQL,
    reports.message_timeline: reports_sql.TIMELINE_SQL,
    reports.first_reply_by_other_side: reports_sql.FIRST_REPLIES_SQL,
    reports.conversation_turns: reports_sql.TURNS_SQL,
    reports.chat_sessions: reports_sql.SESSIONS_SQL,
    reports.stage_transitions: reports_sql.STAGE_TRANSITIONS_SQL,
    reports.hour_of_week_load: reports_sql.WEEKLY_LOAD_SQL,
    reports.peak_open_conversations: reports_sql.OPEN_CONVERSATION_PEAKS_SQL,
    reports.courier_overlapping_chats: reports_sql.OVERLAPPING_CHATS_SQL,
    reports.courier_scorecard: reports_sql.COURIER_SCORECARDS_SQL,
    reports.repeat_contact_cohorts: reports_sql.CONTACT_COHORTS_SQL,
    streaming.stream_dedup_messages: streaming_sql.DISTINCT_ON_TIME_MESSAGES_SQL,
    streaming.stream_city_message_volume: streaming_sql.HOURLY_CITY_MESSAGES_SQL,
    streaming.stream_chat_sessions: streaming_sql.FEED_SESSIONS_SQL,
    streaming.stream_unanswered_alerts: streaming_sql.UNANSWERED_ALERTS_SQL,
    streaming.stream_order_first_contact: streaming_sql.FIRST_CONTACTS_SQL,
    streaming.stream_conversation_summary: plans_sql.CONVERSATION_SUMMARY_SQL,
    streaming.stream_feeds_to_gold: streaming_sql.GOLD_FROM_FEEDS_SQL,
    streaming.stream_monthly_order_count: streaming_sql.LIVE_MONTHLY_COUNTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])
