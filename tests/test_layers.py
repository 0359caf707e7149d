"""Tests for idempotency, failure recovery and partition isolation in the bronze, silver and gold jobs."""

from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from doorstep.functions.clock import DayRange
from doorstep.plans import bronze, silver
from doorstep.plans.bronze import BRONZE_MESSAGES, BRONZE_ORDERS
from doorstep.plans.daily_run import ExtractFailed, run_daily
from doorstep.plans.deliveries import apply_delivery, merge_late_messages
from doorstep.plans.erasure import erase_customers
from doorstep.plans.gold import GOLD_TABLE, backfill_gold, build_gold
from doorstep.schemas import (
    DATE_PARTITION,
    MESSAGE_SCHEMA,
    ORDER_FEED_SCHEMA,
    ORDER_SCHEMA,
)
from doorstep.storage.warehouse import Warehouse
from tests.support import (
    COURIER_ID,
    to_multiset,
    change,
    find_changed_partitions,
    fail_once,
    inject_row_failure,
    list_files_by_partition,
    create_df,
    message,
    order,
    table,
)

MONDAY = "2022-10-03"
TUESDAY = "2022-10-04"
WEDNESDAY = "2022-10-05"
THURSDAY = "2022-10-06"
MONDAY_AND_TUESDAY = DayRange(date(2022, 10, 3), date(2022, 10, 5))

ORDERS = [
    order(1, f"{MONDAY} 08:00"),
    order(2, f"{TUESDAY} 08:00"),
    order(3, f"{WEDNESDAY} 08:00"),
    order(4, None),
]
MESSAGES = [
    message(1, f"{MONDAY} 08:01"),
    message(3, f"{WEDNESDAY} 08:01"),
    message(None, None),
]


@dataclass
class FakeSource:
    """In-memory source that serves the given tables and records which ones are read."""

    tables: dict
    reads: list = field(default_factory=list)

    def read(self, spark, schema, name):
        self.reads.append(name)
        return self.tables[name]

    def read_days(self, spark, schema, name, time_column, days):
        return self.read(spark, schema, name).filter(days.covers(time_column))


def create_fake_source(spark, orders=ORDERS, messages=MESSAGES):
    return FakeSource(
        {
            "delivery_orders": create_df(spark, orders, ORDER_SCHEMA),
            "chat_messages": create_df(spark, messages, MESSAGE_SCHEMA),
        }
    )


@pytest.fixture
def built(spark, warehouse):
    run_daily(warehouse, create_fake_source(spark))
    return warehouse


def read_response_delays(warehouse):
    return to_multiset(
        warehouse.read(GOLD_TABLE).select(
            "order_id", "first_response_time_delay_seconds"
        )
    )


def test_extract_rejects_string_partition_column(spark, warehouse):
    with pytest.raises(TypeError, match="not a date or timestamp"):
        bronze.extract_table(
            warehouse,
            create_fake_source(spark),
            "delivery_orders",
            partition_column="city_code",
        )
    assert not warehouse.exists(BRONZE_ORDERS)


def test_full_extract_drops_partitions_missing_from_source(spark, built):
    bronze.extract_table(
        built,
        create_fake_source(spark, ORDERS[:1]),
        "delivery_orders",
        partition_column="creation_time",
    )
    assert set(list_files_by_partition(built, BRONZE_ORDERS)) == {MONDAY}


def test_range_extract_syncs_only_partitions_in_range(spark, built):
    files_before = list_files_by_partition(built, BRONZE_ORDERS)
    changed_source = create_fake_source(
        spark, [ORDERS[0], order(5, f"{MONDAY} 00:00"), order(6, f"{WEDNESDAY} 00:00")]
    )
    for _ in range(2):
        bronze.extract_days(
            built,
            changed_source,
            "delivery_orders",
            "creation_time",
            MONDAY_AND_TUESDAY,
        )
        assert to_multiset(built.read(BRONZE_ORDERS).select("order_id")) == to_multiset(
            [(1,), (5,), (3,), (4,)]
        )
    assert find_changed_partitions(
        files_before, list_files_by_partition(built, BRONZE_ORDERS)
    ) == {MONDAY, TUESDAY}


def test_resumed_run_skips_completed_extract_and_never_exposes_partial_table(
    spark, built
):
    retry_warehouse = Warehouse.isolated(spark)
    failing_source = create_fake_source(spark)
    failing_source.tables["chat_messages"] = inject_row_failure(
        failing_source.tables["chat_messages"], "order_id", 3
    )
    with pytest.raises(ExtractFailed, match="public.chat_messages"):
        run_daily(retry_warehouse, failing_source, run_id="today")
    assert [
        retry_warehouse.exists(name)
        for name in (BRONZE_ORDERS, BRONZE_MESSAGES, GOLD_TABLE)
    ] == [True, False, False]

    healthy_source = create_fake_source(spark)
    run_daily(retry_warehouse, healthy_source, run_id="today")
    assert healthy_source.reads == ["chat_messages"]
    for name in (BRONZE_ORDERS, BRONZE_MESSAGES, GOLD_TABLE):
        assert to_multiset(retry_warehouse.read(name)) == to_multiset(built.read(name))


def test_run_through_silver_quarantines_invalid_rows_and_is_idempotent(
    spark, warehouse
):
    source = create_fake_source(
        spark, [*ORDERS, order(1, f"{MONDAY} 07:00", " bbb")], MESSAGES * 2
    )
    for _ in range(2):
        run_daily(warehouse, source, through_silver=True)
        gold_df = warehouse.read(GOLD_TABLE).select(
            "order_id", "city_code", "num_messages_customer"
        )
        assert to_multiset(gold_df) == to_multiset(
            [(1, "BBB", 1), (2, "AAA", None), (3, "AAA", 1)]
        )
        assert to_multiset(
            warehouse.read(silver.ORDERS_QUARANTINE).select("reason")
        ) == to_multiset([("missing creation_time",)])
        assert to_multiset(
            warehouse.read(silver.MESSAGES_QUARANTINE).select("reason")
        ) == to_multiset([("missing order_id",)] * 2)
    assert len(source.reads) == 4
    table_names = (
        BRONZE_ORDERS,
        BRONZE_MESSAGES,
        silver.SILVER_ORDERS,
        silver.SILVER_MESSAGES,
        GOLD_TABLE,
    )
    assert {warehouse.partition_column(name) for name in table_names} == {
        DATE_PARTITION
    }


def test_build_gold_prints_only_when_preview_is_enabled(built, capsys):
    build_gold(built)
    assert capsys.readouterr().out == ""
    build_gold(built, preview=True)
    stdout = capsys.readouterr().out
    assert "|-- first_message_by: string" in stdout and "RECORD 3" in stdout


def test_backfill_reads_messages_from_any_date_and_rewrites_only_partitions_in_range(
    spark, built
):
    replies = [
        message(order_id, f"{THURSDAY} 08:01", COURIER_ID) for order_id in (1, 3)
    ]
    bronze.append_new_messages(built, create_df(spark, replies, MESSAGE_SCHEMA))
    files_before = list_files_by_partition(built, GOLD_TABLE)
    for _ in range(2):
        backfill_gold(built, MONDAY_AND_TUESDAY)
        assert read_response_delays(built) == to_multiset(
            [(1, 3 * 86_400), (2, None), (3, None), (4, None)]
        )
    assert find_changed_partitions(
        files_before, list_files_by_partition(built, GOLD_TABLE)
    ) == {MONDAY, TUESDAY}


def test_retried_upsert_moves_order_out_of_old_partition(spark, built, monkeypatch):
    changes = [
        change(1, "update", "09:00", created=f"{TUESDAY} 09:00"),
        change(2, "delete", "09:00", order_id=4),
    ]
    events_df = create_df(
        spark, [*changes, change(3, "merge", "09:00", order_id=3)], ORDER_FEED_SCHEMA
    )
    files_before = list_files_by_partition(built, BRONZE_ORDERS)
    with fail_once(monkeypatch, "drop_partitions"):
        bronze.upsert_orders(built, events_df)
    for _ in range(2):
        bronze.upsert_orders(built, events_df)
        assert to_multiset(built.read(BRONZE_ORDERS).select("order_id")) == to_multiset(
            [(1,), (2,), (3,)]
        )
    files_after = list_files_by_partition(built, BRONZE_ORDERS)
    assert (
        set(files_after) == {TUESDAY, WEDNESDAY}
        and files_after[WEDNESDAY] == files_before[WEDNESDAY]
    )
    assert to_multiset(
        built.read(bronze.CHANGES_QUARANTINE).select("feed_offset", "reason")
    ) == to_multiset([(3, "unknown change_type")])


def test_out_of_order_change_does_not_overwrite_newer_change(spark, built):
    for event in (
        change(1, "delete", "10:00"),
        change(2, "update", "09:00", created=f"{MONDAY} 08:00"),
    ):
        bronze.upsert_orders(built, create_df(spark, [event], ORDER_FEED_SCHEMA))
    assert to_multiset(built.read(BRONZE_ORDERS).select("order_id")) == to_multiset(
        [(2,), (3,), (4,)]
    )


def test_append_new_messages_is_idempotent(spark, built):
    batch_df = create_df(
        spark, [*MESSAGES, *[message(2, f"{MONDAY} 09:00")] * 2], MESSAGE_SCHEMA
    )
    files_before = set(built.read(BRONZE_MESSAGES).inputFiles())
    first_counts, second_counts = (
        bronze.append_new_messages(built, batch_df).groupBy().sum().first()
        for _ in range(2)
    )
    assert (first_counts, second_counts) == ((3, 1, 4), (4, 0, 4))
    assert files_before < set(built.read(BRONZE_MESSAGES).inputFiles())


def test_late_message_merge_rewrites_only_affected_partition_and_is_idempotent(
    spark, built, monkeypatch
):
    batch_df = create_df(
        spark, [*MESSAGES, message(1, f"{TUESDAY} 08:01", COURIER_ID)], MESSAGE_SCHEMA
    )
    files_before = list_files_by_partition(built, GOLD_TABLE)
    with fail_once(monkeypatch, "append"):
        merge_late_messages(built, batch_df)
    merge_late_messages(built, batch_df)
    files_after = list_files_by_partition(built, GOLD_TABLE)
    assert read_response_delays(built) == to_multiset(
        [(1, 86_400), (2, None), (3, None), (4, None)]
    )
    assert find_changed_partitions(files_before, files_after) == {MONDAY}
    merge_late_messages(built, batch_df)
    assert list_files_by_partition(built, GOLD_TABLE) == files_after


def test_upsert_can_be_reapplied_after_full_or_range_extract(spark, built):
    changes = [
        change(1, "delete", "09:00"),
        change(2, "insert", "09:00", order_id=5, created=f"{MONDAY} 09:00"),
    ]
    events_df = create_df(spark, changes, ORDER_FEED_SCHEMA)
    partition_kwargs = {"partition_column": "creation_time"}
    bronze.upsert_orders(built, events_df)
    for extract, range_kwargs in (
        (bronze.extract_table, {}),
        (bronze.extract_days, {"days": MONDAY_AND_TUESDAY}),
    ):
        extract(
            built,
            create_fake_source(spark),
            "delivery_orders",
            **partition_kwargs,
            **range_kwargs,
        )
        bronze.upsert_orders(built, events_df)
        assert to_multiset(built.read(BRONZE_ORDERS).select("order_id")) == to_multiset(
            [(2,), (3,), (4,), (5,)]
        )


def test_late_messages_are_cleaned_if_gold_was_built_through_silver(spark, warehouse):
    source = create_fake_source(
        spark, messages=[message(1, "08:01", order_stage=" at_door ")] * 2
    )
    run_daily(warehouse, source, through_silver=True)
    merge_late_messages(
        warehouse, create_df(spark, [message(1, "08:03", COURIER_ID)], MESSAGE_SCHEMA)
    )
    metric_columns = (
        "num_messages_customer",
        "last_message_order_stage",
        "first_response_time_delay_seconds",
    )
    assert warehouse.read(GOLD_TABLE).filter("order_id = 1").select(
        *metric_columns
    ).first() == (1, "AT_DOOR", 120)


def test_incremental_updates_preserve_stage_rule_and_reject_conflicting_rule(
    spark, warehouse
):
    run_daily(
        warehouse,
        create_fake_source(
            spark, messages=[message(1, "08:01", order_stage="ASSIGNED")]
        ),
    )
    build_gold(warehouse, stage="first")
    merge_late_messages(
        warehouse,
        create_df(spark, [message(1, "08:03", order_stage="AT_DOOR")], MESSAGE_SCHEMA),
    )
    rows_after_merge = to_multiset(warehouse.read(GOLD_TABLE))
    backfill_gold(warehouse, MONDAY_AND_TUESDAY)
    [row] = warehouse.read(GOLD_TABLE).filter("order_id = 1").collect()
    assert (row.num_messages_customer, row.last_message_order_stage) == (2, "ASSIGNED")
    assert to_multiset(warehouse.read(GOLD_TABLE)) == rows_after_merge
    with pytest.raises(ValueError, match="build it whole"):
        backfill_gold(warehouse, MONDAY_AND_TUESDAY, stage="last")


def test_retried_batch_matches_full_rebuild_and_preserves_unaffected_partitions(
    spark, warehouse, monkeypatch
):
    table_names = (
        BRONZE_ORDERS,
        BRONZE_MESSAGES,
        silver.SILVER_ORDERS,
        silver.SILVER_MESSAGES,
        GOLD_TABLE,
    )
    cross_partition_update = change(
        1, "update", "09:00", created=f"{THURSDAY} 09:00", city="bbb"
    )
    changes = [
        cross_partition_update,
        change(2, "update", "09:00", order_id=2),
        change(3, "delete", "09:00", order_id=4),
    ]
    new_messages = [
        message(1, f"{MONDAY} 08:01", order_stage=" "),
        message(1, f"{TUESDAY} 08:01"),
        message(2, None),
    ]
    batch_dfs = create_df(spark, changes, ORDER_FEED_SCHEMA), create_df(
        spark, [*MESSAGES, *new_messages], MESSAGE_SCHEMA
    )
    run_daily(warehouse, create_fake_source(spark), through_silver=True)
    wednesday_files_before = [
        list_files_by_partition(warehouse, name)[WEDNESDAY] for name in table_names
    ]
    with fail_once(monkeypatch, "drop_partitions"):
        apply_delivery(warehouse, *batch_dfs)
    apply_delivery(warehouse, *batch_dfs)
    files_after = [list_files_by_partition(warehouse, name) for name in table_names]
    apply_delivery(warehouse, *batch_dfs)
    assert [
        list_files_by_partition(warehouse, name) for name in table_names
    ] == files_after
    assert [files[WEDNESDAY] for files in files_after] == wednesday_files_before

    rebuilt = Warehouse.isolated(spark)
    orders = [order(1, f"{THURSDAY} 09:00", "bbb"), order(2, None), ORDERS[2]]
    run_daily(
        rebuilt,
        create_fake_source(spark, orders, [*MESSAGES, *new_messages]),
        through_silver=True,
    )
    for name in (*table_names, silver.ORDERS_QUARANTINE, silver.MESSAGES_QUARANTINE):
        assert to_multiset(warehouse.read(name)) == to_multiset(rebuilt.read(name))


def test_retried_erasure_purges_customer_messages_from_all_files(
    spark, warehouse, monkeypatch
):
    customer_messages = [
        message(1, "08:02", 7),
        message(1, f"{THURSDAY} 08:00", to_id=7),
        message(None, None, customer_id=7),
    ]
    source = create_fake_source(spark, messages=MESSAGES + customer_messages)
    customers_df = table(spark, "customer_id long", [(7,), (None,)])
    run_daily(warehouse, source, through_silver=True)
    with fail_once(monkeypatch, "switch"):
        bronze.extract_table(warehouse, source, "chat_messages")
    files_before = list_files_by_partition(warehouse, GOLD_TABLE)
    with fail_once(monkeypatch, "overwrite"):
        erase_customers(warehouse, customers_df)
    erase_customers(warehouse, customers_df)
    assert read_response_delays(warehouse) == to_multiset(
        [(1, None), (2, None), (3, None)]
    )
    assert find_changed_partitions(
        files_before, list_files_by_partition(warehouse, GOLD_TABLE)
    ) == {MONDAY}
    assert warehouse.read(BRONZE_MESSAGES).count() == len(MESSAGES)
    for path in Path(warehouse.root).rglob("*.parquet"):
        assert not any(
            7 in row.values() for row in pq.ParquetFile(path).read().to_pylist()
        ), path
