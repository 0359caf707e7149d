"""Entry points that replay each streaming job over archived feeds in a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.plans.bronze import BRONZE_ORDERS
from doorstep.plans.gold import GOLD_TABLE
from doorstep.sources.files import load_table, table_path
from doorstep.storage.warehouse import Warehouse
from doorstep.streaming import current, ingest, windows
from doorstep.streaming.replay import Job, replay
from doorstep.streaming.runner import BATCH_ID


def _replay_feeds(
    spark: SparkSession, data_dir: str, job: Job, *feeds: str
) -> Warehouse:
    warehouse = Warehouse.isolated(spark)
    replay(warehouse, job, [load_table(spark, data_dir, feed) for feed in feeds])
    return warehouse


def stream_payloads_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table of messages decoded from valid JSON payloads."""
    return _replay_feeds(
        spark, data_dir, ingest.land_payloads, "message_payloads"
    ).read(ingest.DECODED_MESSAGES)


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated on-time messages from the message feed."""
    warehouse = _replay_feeds(
        spark, data_dir, ingest.deduplicate_messages, "message_feed"
    )
    return warehouse.read(ingest.DISTINCT_MESSAGES).drop(BATCH_ID)


def stream_city_message_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time message counts per hour and city."""
    warehouse = Warehouse.isolated(spark)
    warehouse.register(BRONZE_ORDERS, table_path(data_dir, "delivery_orders"))
    replay(
        warehouse,
        windows.count_city_messages,
        [load_table(spark, data_dir, "message_feed")],
    )
    return warehouse.read(windows.CITY_VOLUME).drop(BATCH_ID)


def stream_chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat sessions in the message feed."""
    return _replay_feeds(spark, data_dir, windows.emit_sessions, "message_feed").read(
        windows.SESSIONS
    )


def stream_unanswered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for customer messages with no courier reply within five minutes."""
    return (
        _replay_feeds(spark, data_dir, windows.alert_unanswered, "message_feed")
        .read(windows.ALERTS)
        .drop(BATCH_ID)
    )


def stream_order_first_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new order with its first message within an hour of creation, if any."""
    warehouse = _replay_feeds(
        spark, data_dir, windows.match_first_contacts, "order_feed", "message_feed"
    )
    return warehouse.read(windows.FIRST_CONTACTS).drop(BATCH_ID)


def stream_conversation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's measures after replaying the stored messages in several batches."""
    warehouse = Warehouse.isolated(spark)
    messages = load_table(spark, data_dir, "chat_messages")
    replay(
        warehouse,
        current.track_conversations,
        [messages],
        min_deliveries=3,
        clock="message_sent_time",
    )
    return current.read_current_conversations(warehouse)


def stream_feeds_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table built from only the order and message feeds."""
    return _replay_feeds(
        spark, data_dir, current.maintain_gold, "order_feed", "message_feed"
    ).read(GOLD_TABLE)


def stream_monthly_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published monthly live order counts after replaying the full order feed."""
    warehouse = _replay_feeds(
        spark, data_dir, current.maintain_monthly_counts, "order_feed"
    )
    return warehouse.read(current.LIVE_MONTHLY_ORDERS)
