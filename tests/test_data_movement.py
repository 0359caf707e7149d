"""Tests for shuffle and rewrite volume in the medallion layers, which query results alone do not reveal."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from doorstep.operators import joins
from doorstep.plans import bronze, silver
from doorstep.plans.daily_run import run_daily
from doorstep.plans.deliveries import merge_late_messages
from doorstep.schemas import (
    DATE_PARTITION,
    MESSAGE_SCHEMA,
    ORDER_FEED_SCHEMA,
    ORDER_SCHEMA,
)
from doorstep.session import settings_applied
from doorstep.storage.scratch import unique_token
from doorstep.storage.warehouse import Warehouse
from tests.support import (
    to_multiset,
    change,
    list_files_by_partition,
    create_df,
    message,
    order,
)
from tests.test_layers import MONDAY, TUESDAY, create_fake_source

ROWS = 4000
TIMES = [f"{MONDAY} 08:00", f"{TUESDAY} 08:00"]
ORDERS = [order(order_id, TIMES[order_id % 2], " aaa") for order_id in range(ROWS)]
MESSAGES = [
    message(order_id, TIMES[order_id % 2], order_stage="at_door ")
    for order_id in range(ROWS)
]


def count_shuffled_rows(spark, job):
    """Run the job with automatic broadcast joins disabled and return the number of shuffle records written."""
    sc, tag = spark.sparkContext, unique_token()
    sc.addJobTag(tag)
    try:
        with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = jvm_sc.statusStore()
    stage_ids = set()
    for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag):
        # In long sessions Spark evicts stages from the status store, skipped ones first.
        # Skipped stages ran no tasks, but every completed task must still be accounted for.
        retained_stages = filter(
            None, map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        )
        task_counts = {
            stage.stageId: stage.numCompletedTasks
            for stage in retained_stages
            if stage.numCompletedTasks
        }
        assert sum(task_counts.values()) >= status_store.job(job_id).numCompletedTasks()
        stage_ids.update(task_counts)
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def test_shuffle_count_is_exact_beyond_retained_stage_limit(spark):
    rdd = spark.range(10)._jdf.javaRDD()
    for _ in range(20):
        rdd = rdd.repartition(1)
    assert count_shuffled_rows(spark, lambda: [rdd.count() for _ in range(60)]) == 200


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_upsert_does_not_shuffle_unchanged_rows(
    spark, warehouse, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    bronze.extract_table(
        warehouse,
        create_fake_source(spark, ORDERS),
        "delivery_orders",
        partition_column="creation_time",
    )
    changes = [
        change(1, "update", "09:00", created=TIMES[0]),
        change(2, "delete", "09:00", order_id=0),
    ]
    events_df = create_df(spark, changes, ORDER_FEED_SCHEMA)
    assert (
        0
        < count_shuffled_rows(spark, lambda: bronze.upsert_orders(warehouse, events_df))
        < ROWS / 10
    )
    expected_df = create_df(spark, [order(1, TIMES[0]), *ORDERS[2:]], ORDER_SCHEMA)
    assert to_multiset(
        warehouse.read(bronze.BRONZE_ORDERS).drop(DATE_PARTITION)
    ) == to_multiset(expected_df)


def test_silver_shuffles_about_one_key_per_bronze_row(spark, warehouse):
    orders = [
        *ORDERS,
        order(1, TIMES[0], "bbb"),
        ORDERS[2],
        order(3, None),
        order(None, TIMES[0]),
    ]
    near_duplicates = [
        message(0, TIMES[0], order_stage=stage) for stage in ("AT_DOOR", "", None)
    ]
    source = create_fake_source(
        spark, orders, [*MESSAGES, *near_duplicates, message(1, None)]
    )
    baseline = Warehouse.isolated(spark)
    shuffled_with_silver = count_shuffled_rows(
        spark, lambda: run_daily(warehouse, source, through_silver=True)
    )
    assert (
        0
        < shuffled_with_silver
        - count_shuffled_rows(spark, lambda: run_daily(baseline, source))
        < 2.2 * ROWS
    )
    silver.refine_orders(baseline, source.tables["delivery_orders"])
    silver.refine_messages(baseline, source.tables["chat_messages"])
    for name in (silver.SILVER_ORDERS, silver.SILVER_MESSAGES):
        assert warehouse.read(name).schema == baseline.read(name).schema
        assert to_multiset(warehouse.read(name)) == to_multiset(baseline.read(name))


def test_silver_appends_new_messages_and_rewrites_only_partitions_with_updated_rows(
    spark, warehouse
):
    run_daily(
        warehouse,
        create_fake_source(spark, ORDERS[:4], MESSAGES[:4]),
        through_silver=True,
    )
    new_messages = [
        message(order_id, f"{day} 09:00")
        for order_id, day in ((2, MONDAY), (3, TUESDAY))
    ]
    batch = [
        *new_messages,
        {**new_messages[0], "order_stage": " "},
        message(1, TIMES[1], order_stage="AT_DOOR"),
        MESSAGES[0],
    ]
    int_id_batch_df = create_df(spark, batch, MESSAGE_SCHEMA).withColumn(
        "order_id", col("order_id").cast("int")
    )
    files_before = list_files_by_partition(warehouse, silver.SILVER_MESSAGES)
    merge_late_messages(warehouse, int_id_batch_df)
    files_after = list_files_by_partition(warehouse, silver.SILVER_MESSAGES)
    rebuilt = Warehouse.isolated(spark)
    assert files_before[MONDAY] < files_after[MONDAY] and files_before[
        TUESDAY
    ].isdisjoint(files_after[TUESDAY])
    silver.refine_messages(rebuilt, warehouse.read(bronze.BRONZE_MESSAGES))
    assert to_multiset(warehouse.read(silver.SILVER_MESSAGES)) == to_multiset(
        rebuilt.read(silver.SILVER_MESSAGES)
    )


def test_split_by_keys_is_exact_despite_bloom_filter_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(joins, "FILTER_WORDS", 4)
    df = spark.range(1000).select(
        nullif("id", lit(0)).cast("int").alias("key"), (col("id") % 3).alias("day")
    )
    keys_df = spark.range(0, 1000, 10).toDF("key")
    assert 100 < joins.split_by_bloom_filter(df, keys_df, "key")[0].count() < 1000
    splits = joins.split_by_keys(df, keys_df, "key", gather_by="day")
    assert [to_multiset(split) for split in splits] == [
        to_multiset(df.join(keys_df, "key", how)) for how in ("semi", "anti")
    ]
