"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from doorstep.operators import skew
from doorstep.operators.conversations import join_orders_with_conversations
from doorstep.operators.joins import lookup_join
from doorstep.plans import queries as plans
from doorstep.plans.monthly_orders import count_orders_by_month
from doorstep.quality import queries as quality
from doorstep.reports import dialogue
from doorstep.reports import queries as reports
from doorstep.schemas import MESSAGE_SCHEMA
from doorstep.session import settings_applied
from doorstep.sources.files import load_table, load_orders_and_messages
from tests.support import get_physical_plan, create_df, message


@pytest.fixture(autouse=True)
def no_table_is_small(spark):
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        plans.conversation_metrics_full_outer,
        quality.source_test_suite,
        quality.message_accounting,
        quality.feed_lateness_report,
        reports.last_stage_by_first_sender,
        reports.message_timeline,
        reports.peak_open_conversations,
        reports.courier_overlapping_chats,
        reports.courier_scorecard,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_avoids_cross_joins_python_udfs_and_collect_aggregates(
    spark, small_dir, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|collect_list|collect_set",
        get_physical_plan(query(spark, small_dir)),
    )


def test_gold_plan_aggregates_before_shuffle_and_prunes_columns(spark, small_dir):
    plan = get_physical_plan(
        join_orders_with_conversations(*load_orders_and_messages(spark, small_dir))
    )
    assert "row_number(), 2, Partial" in plan and "partial_min" in plan
    assert not re.search(
        "sender_app_type|to_id|chat_started_by_message|Broadcast", plan
    )


def test_hot_key_detection_shuffles_only_a_sample(spark, monkeypatch):
    df = spark.range(300_000).select(greatest("id", lit(100_000)).alias("key"))
    executed_plans = []
    original_collect = type(df).collect
    monkeypatch.setattr(skew, "MIN_HEAVY_ROWS", 1_000)
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: executed_plans.append(get_physical_plan(self))
        or original_collect(self),
    )
    assert df.filter(skew.detect_hot_keys(df, ["key"])).count() == 100_001
    [plan] = executed_plans
    assert re.search(r"\) Sample.*\n.*\nArguments: 0.0, 0.02,", plan)


def test_month_filter_is_pushed_down_to_scan(spark, small_dir):
    plan = get_physical_plan(
        count_orders_by_month(load_table(spark, small_dir, "order_descriptors"))
    )
    assert (
        "GreaterThanOrEqual(p_creation_month,2022-09-01)" in plan
        and "order_id" not in plan
    )


def test_slowest_conversations_per_city_applies_group_limit_before_shuffle(
    spark, small_dir
):
    assert "row_number(), 10, Partial" in get_physical_plan(
        reports.slowest_conversations_per_city(spark, small_dir)
    )


@pytest.mark.parametrize(
    "report", [dialogue.timeline, dialogue.turns, dialogue.first_replies]
)
def test_unskewed_conversations_are_shuffled_once(spark, report):
    messages_df = create_df(
        spark, [message(order_id, "08:00") for order_id in range(100)], MESSAGE_SCHEMA
    )
    assert get_plan_operators(report(messages_df)).count("Exchange") == 1


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_join_to_aggregate_spreads_hot_key_across_tasks(spark, hot_key):
    skewed_df = spark.range(60_000, numPartitions=8).select(
        when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    )
    lookup_df = spark.range(1000).groupBy((col("id") * 2).alias("key")).count()
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = lookup_join(skewed_df.toDF("key"), lookup_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        rows_per_task = Counter(row.task for row in joined_df.collect())
    assert rows_per_task.total() == 60_000 and max(rows_per_task.values()) < 60_000 / 8
