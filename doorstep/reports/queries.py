"""Report entry points that run against a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators.conversations import join_orders_with_conversations
from doorstep.plans.queries import create_gold_warehouse
from doorstep.reports import dashboards, dialogue, sketches, workload
from doorstep.sources.files import load_table, load_orders_and_messages
from doorstep.storage.warehouse import Warehouse


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "chat_messages")


def _compute_gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold rows without materializing them, so Spark can prune metrics a report does not use."""
    return join_orders_with_conversations(*load_orders_and_messages(spark, data_dir))


def city_daily_contact_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of orders with a conversation per city and day, using SQL on the stored gold table."""
    return dashboards.compute_contact_rates(create_gold_warehouse(spark, data_dir))


def contact_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order and conversation totals by city and month, with all subtotals."""
    return dashboards.compute_contact_totals(_compute_gold_rows(spark, data_dir))


def response_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the first response delay per city."""
    return dashboards.compute_delay_percentiles(_compute_gold_rows(spark, data_dir))


def last_stage_by_first_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate conversations by final order stage and first sender."""
    return dashboards.count_stages_by_first_sender(_compute_gold_rows(spark, data_dir))


def slowest_conversations_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten orders with the longest first response delay in each city and month."""
    return dashboards.rank_slowest_responses(_compute_gold_rows(spark, data_dir))


def monthly_order_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month growth and running total of order counts."""
    return dashboards.compute_order_growth(
        load_table(spark, data_dir, "order_descriptors")
    )


def message_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its sender, first sender, next message time, and last known and final stages."""
    return dialogue.timeline(_load_messages(spark, data_dir))


def first_reply_by_other_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from each conversation's first message to the other participant's first reply, if any."""
    return dialogue.first_replies(_load_messages(spark, data_dir))


def conversation_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation turn with the wait time since the previous turn."""
    return dialogue.turns(_load_messages(spark, data_dir))


def chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each order's messages, splitting on inactivity gaps of more than 30 minutes."""
    return dialogue.sessionize_messages(_load_messages(spark, data_dir))


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between order stages within conversations."""
    return dialogue.count_stage_transitions(_load_messages(spark, data_dir))


def hour_of_week_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chat volume by weekday and hour."""
    return workload.compute_weekly_load(_load_messages(spark, data_dir))


def peak_open_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent conversations per day."""
    return workload.compute_peak_concurrency(_load_messages(spark, data_dir))


def courier_overlapping_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chats that overlap the same courier's chats for other orders."""
    return workload.find_overlapping_chats(_load_messages(spark, data_dir))


def courier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chat volume, answered customer messages and median wait time per courier."""
    return workload.compute_courier_scorecards(_load_messages(spark, data_dir))


def repeat_contact_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first message."""
    return workload.compute_cohort_retention(_load_messages(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customers and couriers active in chat per day, per month and overall from stored daily sketches."""
    warehouse = Warehouse.isolated(spark)
    sketches.store_daily_user_sketches(warehouse, _load_messages(spark, data_dir))
    return sketches.estimate_active_users(warehouse.read(sketches.DAILY_USER_SKETCHES))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly percentiles of the first response delay."""
    return sketches.estimate_weekly_delay_percentiles(_load_messages(spark, data_dir))


def approx_heavy_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter orders, customers and couriers by their share of all messages."""
    return sketches.find_heavy_hitters(_load_messages(spark, data_dir))
