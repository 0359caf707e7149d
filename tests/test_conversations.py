"""Tests for conversation metrics, using synthetic messages and hand-calculated expected values."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from doorstep.functions.senders import COURIER, CUSTOMER, UNIDENTIFIED
from doorstep.operators.conversations import (
    conversation_states,
    match_orders_and_conversations,
    state_merge_aggs,
    join_orders_with_conversations,
    summarize_conversations,
)
from doorstep.schemas import MESSAGE_SCHEMA, ORDER_SCHEMA
from doorstep.sources.files import load_table
from tests.support import (
    COURIER_ID,
    parse_timestamp,
    to_multiset,
    create_df,
    message,
    order,
)


@pytest.fixture
def orders(spark):
    rows = [
        order(1, "18:05", "LIS"),
        order(2, "19:40"),
        order(3, "2022-10-02 23:58"),
        order(4, "21:15", None),
    ]
    return create_df(spark, rows, ORDER_SCHEMA)


@pytest.fixture
def messages(spark):
    rows = [
        message(1, "18:20:05", COURIER_ID, order_stage="AT_STORE"),
        message(1, "18:20:30", COURIER_ID, order_stage="ON_ROUTE"),
        message(1, "18:31:00", order_stage="AT_DOOR"),
        message(2, "19:55:10", order_stage="CALLED_OFF"),
        message(3, "2022-10-02 23:59:50", order_stage="ASSIGNED"),
        message(3, "00:01:15", sender=None, order_stage="TO_STORE"),
        message(3, "00:04:00", COURIER_ID),
        message(5, "12:00:00"),
        message(None, "12:00:00"),
    ]
    return create_df(spark, rows, MESSAGE_SCHEMA)


def collect_columns(df):
    sorted_rows = df.orderBy("order_id").collect()
    return {name: [row[name] for row in sorted_rows] for name in df.columns}


def summary(spark, *message_rows, stage="last"):
    return summarize_conversations(
        create_df(spark, list(message_rows), MESSAGE_SCHEMA), stage
    ).first()


def test_computes_conversation_metrics_for_every_order(orders, messages):
    assert collect_columns(join_orders_with_conversations(orders, messages)) == {
        "order_id": [1, 2, 3, 4],
        "city_code": ["LIS", "AAA", "AAA", None],
        "first_courier_message": [
            parse_timestamp("18:20:05"),
            None,
            parse_timestamp("00:04:00"),
            None,
        ],
        "first_customer_message": [
            parse_timestamp("18:31:00"),
            parse_timestamp("19:55:10"),
            parse_timestamp("2022-10-02 23:59:50"),
            None,
        ],
        "num_messages_courier": [2, 0, 1, None],
        "num_messages_customer": [1, 1, 1, None],
        "conversation_started_at": [
            parse_timestamp("18:20:05"),
            parse_timestamp("19:55:10"),
            parse_timestamp("2022-10-02 23:59:50"),
            None,
        ],
        "last_message_time": [
            parse_timestamp("18:31:00"),
            parse_timestamp("19:55:10"),
            parse_timestamp("00:04:00"),
            None,
        ],
        "first_message_by": [COURIER, CUSTOMER, CUSTOMER, None],
        "second_message_sent_at": [
            parse_timestamp("18:20:30"),
            None,
            parse_timestamp("00:01:15"),
            None,
        ],
        "last_message_order_stage": ["AT_DOOR", "CALLED_OFF", "TO_STORE", None],
        "first_response_time_delay_seconds": [25, None, 85, None],
        "order_created_at": [
            parse_timestamp("18:05"),
            parse_timestamp("19:40"),
            parse_timestamp("2022-10-02 23:58"),
            parse_timestamp("21:15"),
        ],
        "p_creation_date": [
            date(2022, 10, 3),
            date(2022, 10, 3),
            date(2022, 10, 2),
            date(2022, 10, 3),
        ],
    }


def test_legacy_stage_rule_returns_first_stage(orders, messages):
    stages = collect_columns(
        join_orders_with_conversations(orders, messages, stage="first")
    )["last_message_order_stage"]
    assert stages == ["AT_STORE", "CALLED_OFF", "ASSIGNED", None]


@pytest.mark.parametrize("stage", ["last", "first"])
def test_delays_are_unchanged_with_int_ids_and_ltz_timestamps(orders, messages, stage):
    def cast_id_and_timestamp(df, time_column):
        return df.withColumns(
            {
                "order_id": col("order_id").cast("int"),
                time_column: col(time_column).cast("timestamp"),
            }
        )

    gold_df = join_orders_with_conversations(
        cast_id_and_timestamp(orders, "creation_time"),
        cast_id_and_timestamp(messages, "message_sent_time"),
        stage,
    )
    assert collect_columns(gold_df)["first_response_time_delay_seconds"] == [
        25,
        None,
        85,
        None,
    ]


@pytest.mark.parametrize(
    ("keep", "unmatched"),
    [
        ("orders", [(4, "orders_only")]),
        ("conversations", [(5, "messages_only")]),
        ("both", [(4, "orders_only"), (5, "messages_only")]),
    ],
)
def test_join_keeps_unmatched_rows_from_selected_side(
    orders, messages, keep, unmatched
):
    joined_df = match_orders_and_conversations(orders, messages, keep).select(
        "order_id", "found_in"
    )
    assert to_multiset(joined_df) == to_multiset(
        [(1, "both"), (2, "both"), (3, "both"), *unmatched]
    )


def test_rejects_unknown_options(orders, messages):
    with pytest.raises(ValueError, match="cannot keep"):
        match_orders_and_conversations(orders, messages, "neither")
    with pytest.raises(ValueError, match="unknown stage rule"):
        join_orders_with_conversations(orders, messages, "middle")


def test_timestamp_ties_resolve_to_min_sender_label_and_max_stage(spark):
    result = summary(
        spark,
        message(1, "08:00", order_stage="B"),
        message(1, "08:00", COURIER_ID, order_stage="A"),
    )
    assert (result.first_message_by, result.last_message_order_stage) == (COURIER, "B")
    assert result.first_response_time_delay_seconds == 0


def test_null_timestamp_sorts_first_but_does_not_set_start_time(spark):
    result = summary(
        spark, message(1, None, sender=None), message(1, "08:00"), message(1, "08:05")
    )
    assert result.first_message_by == UNIDENTIFIED
    assert (
        result.conversation_started_at
        == result.second_message_sent_at
        == parse_timestamp("08:00")
    )


def test_two_null_timestamps_produce_null_delay(spark):
    result = summary(spark, message(1, None), message(1, None), message(1, "08:00"))
    assert (
        result.second_message_sent_at,
        result.first_response_time_delay_seconds,
    ) == (None, None)


def test_null_stage_is_ignored_by_last_rule_but_not_first_rule(spark):
    rows = (
        message(1, "08:00"),
        message(1, "08:01", order_stage="ON_ROUTE"),
        message(1, "08:02"),
    )
    assert summary(spark, *rows).last_message_order_stage == "ON_ROUTE"
    assert summary(spark, *rows, stage="first").last_message_order_stage is None


def test_merged_partial_states_match_full_aggregation(spark, messy_dir):
    messages_df = load_table(spark, messy_dir, "chat_messages")
    in_first_split = F.hash("to_id", "sender_app_type") > 0
    partial_states_df = conversation_states(messages_df.filter(in_first_split)).union(
        conversation_states(messages_df.filter(~in_first_split))
    )
    expected_df = conversation_states(messages_df)
    assert to_multiset(
        partial_states_df.groupBy("order_id")
        .agg(*state_merge_aggs())
        .select(expected_df.columns)
    ) == to_multiset(expected_df)
