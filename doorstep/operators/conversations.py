"""Compute per-order conversation metrics and join them to orders.

A conversation consists of the messages for one non-null ``order_id``, ordered by timestamp with nulls first.
Ties are broken by value, so results do not depend on input order.

A full conversation is never shuffled to a single task for sorting. Before the shuffle, each input partition
reduces an order's messages to one row of partial aggregates and the two earliest timestamps.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    row_number,
    struct,
    when,
)

from doorstep.functions.clock import to_day, epoch_micros, seconds_between
from doorstep.functions.senders import (
    COURIER,
    CUSTOMER,
    UNIDENTIFIED,
    sender_type,
    sent_by,
)
from doorstep.operators.joins import lookup_join
from doorstep.schemas import DATE_PARTITION

StageRule = Literal["last", "first"]
Keep = Literal["orders", "conversations", "both"]

SUMMARY_COLUMNS = (
    "first_courier_message",
    "first_customer_message",
    "num_messages_courier",
    "num_messages_customer",
    "conversation_started_at",
    "last_message_time",
    "first_message_by",
    "second_message_sent_at",
    "last_message_order_stage",
    "first_response_time_delay_seconds",
)


def filter_messages_with_order_id(messages: DataFrame) -> DataFrame:
    """Return messages that belong to a conversation, i.e. have a non-null ``order_id``."""
    return messages.filter(col("order_id").isNotNull())


def filter_timestamped_messages(messages: DataFrame) -> DataFrame:
    """Return messages with a non-null ``order_id`` and ``message_sent_time``."""
    return filter_messages_with_order_id(messages).filter(
        col("message_sent_time").isNotNull()
    )


def select_participant_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Select order id, timestamp, ``user_type`` and ``columns`` from timestamped courier and customer messages."""
    identified = filter_timestamped_messages(messages).filter(~sent_by(UNIDENTIFIED))
    return identified.select(
        "order_id", "message_sent_time", sender_type().alias("user_type"), *columns
    )


def first_message_agg() -> Column:
    """Return an aggregate for the first message's ``sent_at`` and ``sender``. The smallest sender label breaks ties."""
    return F.min(
        struct(col("message_sent_time").alias("sent_at"), sender_type().alias("sender"))
    )


def conversation_stage_agg(rule: StageRule) -> Column:
    """Return a struct aggregate containing the conversation's ``order_stage``. The greatest stage breaks ties.

    ``last`` uses the latest message with a non-null stage. ``first`` considers only the earliest messages,
    matching legacy gold tables so that they can be compared during a migration.
    """
    sent_at = col("message_sent_time")
    stage = col("order_stage")
    if rule == "last":
        return F.max(when(stage.isNotNull(), struct(sent_at, stage)))
    if rule == "first":
        return F.max(
            struct(
                sent_at.isNull().alias("untimed"),
                (-epoch_micros(sent_at)).alias("age"),
                stage,
            )
        )
    raise ValueError(f"unknown stage rule {rule!r}")


def _get_first_two_messages(messages: DataFrame) -> DataFrame:
    """Return each order's ``started_at`` and ``second``, a struct to distinguish a null timestamp from no message."""
    sent_at = col("message_sent_time")
    row_num = row_number().over(Window.partitionBy("order_id").orderBy(sent_at))
    # Spark pushes the row number limit down to each input partition, before the shuffle.
    earliest = (
        filter_messages_with_order_id(messages)
        .select("order_id", sent_at, row_num.alias("place"))
        .filter("place <= 2")
    )
    return earliest.groupBy("order_id").agg(
        F.min(sent_at).alias("started_at"),
        when(count("*") == 2, struct(F.max(sent_at).alias("sent_at"))).alias("second"),
    )


def compute_response_delays(messages: DataFrame) -> DataFrame:
    """Return ``order_id``, ``started_at`` and ``delay_seconds`` for conversations with a first response.

    The first response is the second message, regardless of sender.
    """
    delay = seconds_between("started_at", "second.sent_at").alias("delay_seconds")
    return (
        _get_first_two_messages(messages)
        .select("order_id", "started_at", delay)
        .dropna()
    )


def conversation_states(messages: DataFrame, stage: StageRule = "last") -> DataFrame:
    """Build one fixed-size state row per order, used to derive metrics and merge in new messages incrementally."""
    sent_at = col("message_sent_time")
    aggregates = (
        filter_messages_with_order_id(messages)
        .groupBy("order_id")
        .agg(
            F.min(when(sent_by(COURIER), sent_at)).alias("first_courier_message"),
            F.min(when(sent_by(CUSTOMER), sent_at)).alias("first_customer_message"),
            count_if(sent_by(COURIER)).alias("num_messages_courier"),
            count_if(sent_by(CUSTOMER)).alias("num_messages_customer"),
            F.min(sent_at).alias("conversation_started_at"),
            F.max(sent_at).alias("last_message_time"),
            first_message_agg().alias("opening"),
            conversation_stage_agg(stage).alias("stage"),
        )
    )
    return aggregates.join(
        _get_first_two_messages(messages).select("order_id", "second"),
        "order_id",
        "left",
    )


def state_merge_aggs() -> list[Column]:
    """Return aggregates that merge two state rows for an order into one state covering all their messages."""
    min_columns = (
        "first_courier_message",
        "first_customer_message",
        "conversation_started_at",
        "opening",
    )
    later_first_message = when(
        count("opening") == 2, struct(F.max("opening.sent_at").alias("sent_at"))
    )
    return [
        *[F.min(name).alias(name) for name in min_columns],
        *[F.max(name).alias(name) for name in ("last_message_time", "stage")],
        *[
            F.sum(name).alias(name)
            for name in ("num_messages_courier", "num_messages_customer")
        ],
        least(F.min("second"), later_first_message).alias("second"),
    ]


def derived_measures() -> dict[str, Column]:
    """Return expressions for the ``SUMMARY_COLUMNS`` that are not stored directly in the conversation state."""
    return {
        "first_message_by": col("opening.sender"),
        "second_message_sent_at": col("second.sent_at"),
        "last_message_order_stage": col("stage.order_stage"),
        "first_response_time_delay_seconds": seconds_between(
            "conversation_started_at", "second.sent_at"
        ),
    }


def summarize_conversations(
    messages: DataFrame, stage: StageRule = "last"
) -> DataFrame:
    """Return ``order_id`` and the ``SUMMARY_COLUMNS`` for each conversation. Messages are not deduplicated."""
    return (
        conversation_states(messages, stage)
        .withColumns(derived_measures())
        .select("order_id", *SUMMARY_COLUMNS)
    )


def gold_columns() -> list[Column | str]:
    """Return the gold table's select list, built from order columns and conversation metrics."""
    creation_columns = [
        col("creation_time").alias("order_created_at"),
        to_day("creation_time").alias(DATE_PARTITION),
    ]
    return ["order_id", "city_code", *SUMMARY_COLUMNS, *creation_columns]


def has_conversation() -> Column:
    """Return whether a gold row's order has any messages. Orders without messages have null counts, not zero."""
    return col("num_messages_courier").isNotNull()


def join_orders_with_conversations(
    orders: DataFrame, messages: DataFrame, stage: StageRule = "last"
) -> DataFrame:
    """Build gold rows by left joining orders to conversation metrics, which are null for orders without messages."""
    orders = orders.select("order_id", "city_code", "creation_time")
    return lookup_join(
        orders, summarize_conversations(messages, stage), ["order_id"]
    ).select(gold_columns())


def match_orders_and_conversations(
    orders: DataFrame, messages: DataFrame, keep: Keep = "both"
) -> DataFrame:
    """Return gold rows for all orders, all conversations or both. ``found_in`` indicates each row's source side."""
    if keep not in ("orders", "conversations", "both"):
        raise ValueError(f"cannot keep {keep!r}")
    orders = orders.select(
        "order_id", "city_code", "creation_time", lit(True).alias("is_order")
    )
    joined = lookup_join(
        orders,
        summarize_conversations(messages),
        ["order_id"],
        keep_unused=keep != "orders",
    )
    found_in = (
        when(col("is_order").isNull(), "messages_only")
        .when(has_conversation(), "both")
        .otherwise("orders_only")
    )
    gold_df = joined.select(*gold_columns(), found_in.alias("found_in"))
    return gold_df.filter(has_conversation()) if keep == "conversations" else gold_df
