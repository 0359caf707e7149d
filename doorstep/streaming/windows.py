"""Windowed streaming jobs that drop late records and emit each result once, after its window is finalized."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, session_window, when
from pyspark.sql.streaming import StreamingQuery

from doorstep.functions.clock import seconds
from doorstep.functions.senders import (
    CUSTOMER,
    UNIDENTIFIED,
    message_counts_by_sender_type,
    sent_by,
)
from doorstep.operators.conversations import filter_messages_with_order_id
from doorstep.operators.joins import filter_by_keys
from doorstep.operators.sequences import WindowOrdering, WindowFrame
from doorstep.plans.bronze import BRONZE_ORDERS
from doorstep.reports.dialogue import SESSION_GAP_SECONDS
from doorstep.streaming.feeds import EVENT_TIME, from_event_time, select_on_time_events
from doorstep.streaming.runner import StreamRunner

CITY_VOLUME = "gold.hourly_city_messages"
SESSIONS = "gold.chat_sessions"
ALERTS = "gold.unanswered_alerts"
FIRST_CONTACTS = "gold.order_first_contacts"

ANSWER_DUE_SECONDS = 300
FIRST_CONTACT_SECONDS = 3600

_SENT_AT = "message_sent_time"
_PARTY_IDS = ("from_id", "courier_id", "customer_id")


def _aggregate_volume_by_city(windowed_df: DataFrame) -> DataFrame:
    return windowed_df.withColumn("window_start", from_event_time("window.start")).drop(
        "window"
    )


def _volume_per_city(hourly_counts: DataFrame, orders: DataFrame) -> DataFrame:
    orders_with_messages = filter_by_keys(orders, hourly_counts, "order_id")
    order_cities = orders_with_messages.groupBy("order_id").agg(
        F.min("city_code").alias("city_code")
    )
    count_columns = ("num_messages", "courier_messages", "customer_messages")
    return (
        hourly_counts.join(order_cities, "order_id", "left")
        .groupBy(col("window_start").alias("hour_start"), "city_code")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
    )


def count_city_messages(
    runner: StreamRunner, messages: DataFrame, orders_table: str = BRONZE_ORDERS
) -> list[StreamingQuery]:
    """Append hourly message counts per city, using the minimum city code for orders with multiple rows.

    Messages are pre-aggregated by order and joined to the orders table only when the hourly window closes,
    so even a hot order contributes a single row to the join.
    """
    hourly_counts = (
        select_on_time_events(messages, _SENT_AT, "order_id", *_PARTY_IDS)
        .groupBy(F.window(EVENT_TIME, "1 hour"), "order_id")
        .agg(count("*").alias("num_messages"), *message_counts_by_sender_type())
    )

    def build_city_counts(batch_df: DataFrame) -> DataFrame:
        return _volume_per_city(batch_df, runner.warehouse.read(orders_table))

    schema = (
        "hour_start timestamp_ntz, city_code string, "
        "num_messages bigint, courier_messages bigint, customer_messages bigint"
    )
    return [
        runner.append_batches(
            _aggregate_volume_by_city(hourly_counts),
            CITY_VOLUME,
            schema,
            build_city_counts,
        )
    ]


def emit_sessions(runner: StreamRunner, messages: DataFrame) -> list[StreamingQuery]:
    """Append each chat session once it has been inactive for longer than the session gap."""
    sessions = (
        filter_messages_with_order_id(
            select_on_time_events(messages, _SENT_AT, "order_id", _SENT_AT)
        )
        .groupBy(
            "order_id", session_window(EVENT_TIME, f"{SESSION_GAP_SECONDS} seconds")
        )
        .agg(
            F.min(_SENT_AT).alias("started_at"),
            F.max(_SENT_AT).alias("ended_at"),
            count("*").alias("num_messages"),
        )
        .drop("session_window")
    )
    # Merge sessions locally first. Otherwise Spark shuffles every message by order_id and a hot order skews one task.
    local_merge_conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    return [runner.with_settings(local_merge_conf).append(sessions, SESSIONS)]


def _buffer_in_sliding_windows(events: DataFrame, timeout_seconds: int) -> DataFrame:
    """Buffer request and response events (``order_id``, ``at``, ``is_call``) until their window is finalized.

    Each window spans twice the timeout and slides by one timeout, so requests in its first half are emitted
    with all their eligible responses. State is keyed by window, order and timestamp. A stream-stream join
    would instead pair every request with every response under a single state key per order.
    """
    window = F.window(
        EVENT_TIME, f"{2 * timeout_seconds} seconds", f"{timeout_seconds} seconds"
    )
    event_flags = (
        filter_messages_with_order_id(events)
        .groupBy(window, "order_id", "at")
        .agg(
            bool_or("is_call").alias("has_call"),
            bool_or(~col("is_call")).alias("has_response"),
        )
    )
    return _aggregate_volume_by_city(event_flags)


def _match_first_responses(batch_df: DataFrame, timeout_seconds: int) -> DataFrame:
    """Return ``order_id``, ``at`` and ``responded_at`` (null on timeout) for the requests in finalized windows."""
    event_time = col("at")
    responded_at = col("responded_at")
    timeout = seconds(timeout_seconds)
    ordering = WindowOrdering(["order_id", "window_start"], "at")
    next_response = ordering.running(
        F.min, when(col("has_response"), event_time), WindowFrame.FROM_NOW
    )
    events = ordering.annotate(batch_df, responded_at=next_response)
    requests = events.filter(
        col("has_call") & (event_time < col("window_start") + timeout)
    )
    return requests.select(
        "order_id",
        event_time,
        when(responded_at <= event_time + timeout, responded_at).alias("responded_at"),
    )


def alert_unanswered(runner: StreamRunner, messages: DataFrame) -> list[StreamingQuery]:
    """Append an alert for each customer message with no courier response within five minutes."""
    events = (
        select_on_time_events(
            messages, _SENT_AT, "order_id", col(_SENT_AT).alias("at"), *_PARTY_IDS
        )
        .filter(~sent_by(UNIDENTIFIED))
        .withColumn("is_call", sent_by(CUSTOMER))
    )

    def build_alerts(batch_df: DataFrame) -> DataFrame:
        unanswered = _match_first_responses(batch_df, ANSWER_DUE_SECONDS).filter(
            col("responded_at").isNull()
        )
        due_at = col("at") + seconds(ANSWER_DUE_SECONDS)
        return unanswered.select(
            "order_id", col("at").alias("asked_at"), due_at.alias("due_at")
        )

    schema = "order_id bigint, asked_at timestamp_ntz, due_at timestamp_ntz"
    return [
        runner.append_batches(
            _buffer_in_sliding_windows(events, ANSWER_DUE_SECONDS),
            ALERTS,
            schema,
            build_alerts,
        )
    ]


def match_first_contacts(
    runner: StreamRunner, order_events: DataFrame, messages: DataFrame
) -> list[StreamingQuery]:
    """Append each newly inserted order with the time of its first message, or null if none is sent within an hour."""
    orders = select_on_time_events(
        order_events,
        "creation_time",
        "order_id",
        col("creation_time").alias("at"),
        "change_type",
    ).filter(col("change_type") == "insert")
    responses = select_on_time_events(
        messages, _SENT_AT, "order_id", col(_SENT_AT).alias("at")
    )
    requests = orders.drop("change_type").withColumn("is_call", lit(True))
    events = requests.unionByName(responses.withColumn("is_call", lit(False)))

    def build_first_contacts(batch_df: DataFrame) -> DataFrame:
        return _match_first_responses(batch_df, FIRST_CONTACT_SECONDS).toDF(
            "order_id", "creation_time", "first_contact_at"
        )

    schema = (
        "order_id bigint, creation_time timestamp_ntz, first_contact_at timestamp_ntz"
    )
    buffered_events = _buffer_in_sliding_windows(events, FIRST_CONTACT_SECONDS)
    return [
        runner.append_batches(
            buffered_events, FIRST_CONTACTS, schema, build_first_contacts
        )
    ]
