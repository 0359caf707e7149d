"""Incrementally apply deliveries (batches of order changes and messages) to bronze, silver and gold.

Each step derives its changes from the batch and the upstream layer, not from the rows earlier steps detected as new.
This makes a batch idempotent: replaying it after success or a partial failure rewrites only data that is still stale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from doorstep.functions.clock import to_day
from doorstep.operators.changes import get_valid_changes
from doorstep.operators.joins import filter_by_keys
from doorstep.plans import silver
from doorstep.plans.bronze import (
    BRONZE_MESSAGES,
    BRONZE_ORDERS,
    find_new_messages,
    upsert_orders,
    with_date_column,
)
from doorstep.plans.gold import GOLD_TABLE, read_gold_build_config, refresh_gold
from doorstep.schemas import DATE_PARTITION
from doorstep.session import (
    limit_listing_parallelism,
    run_concurrently,
    limit_split_size,
)
from doorstep.storage.partitions import partition_filter, get_partition_values
from doorstep.storage.scratch import ScratchDir
from doorstep.storage.warehouse import Warehouse


def _is_silver(gold_input: str, bronze_table: str, silver_table: str) -> bool:
    if gold_input not in (bronze_table, silver_table):
        raise ValueError(
            f"{GOLD_TABLE} is built from {gold_input}, which a delivery to {bronze_table} does not reach"
        )
    return gold_input == silver_table


def _distinct_order_ids(df: DataFrame) -> DataFrame:
    return df.select("order_id").dropna().distinct()


def _message_partition_filter(messages: DataFrame) -> Column:
    return partition_filter(
        DATE_PARTITION,
        get_partition_values(
            with_date_column(messages, "message_sent_time"), DATE_PARTITION
        ),
    )


def _land_messages(
    warehouse: Warehouse, messages: DataFrame, table: str, through_silver: bool
) -> None:
    with ScratchDir(warehouse.spark) as scratch:
        warehouse.append(
            scratch.store(
                find_new_messages(messages, warehouse.read_for_update(table))
            ),
            table,
        )
    if through_silver:
        silver.refresh_messages(
            warehouse,
            warehouse.read(table),
            messages,
            _message_partition_filter(messages),
        )


def _land_orders(
    warehouse: Warehouse, events: DataFrame, table: str, through_silver: bool
) -> None:
    upsert_orders(warehouse, events, table)
    if through_silver:
        with ScratchDir(warehouse.spark) as scratch:
            silver.refresh_orders(
                warehouse,
                warehouse.read(table),
                scratch.store(_distinct_order_ids(get_valid_changes(events))),
            )


def apply_delivery(
    warehouse: Warehouse,
    order_events: DataFrame,
    messages: DataFrame,
    orders_table: str = BRONZE_ORDERS,
    messages_table: str = BRONZE_MESSAGES,
) -> None:
    """Apply a batch of order events and messages to bronze, silver (if gold is built from it) and gold.

    The resulting silver and gold tables match a full rebuild from bronze. Only date partitions with changed rows are
    rewritten. Rejected rows and events are quarantined.
    """
    config = read_gold_build_config(warehouse)
    use_silver_orders = _is_silver(
        config.orders_table, orders_table, silver.SILVER_ORDERS
    )
    use_silver_messages = _is_silver(
        config.messages_table, messages_table, silver.SILVER_MESSAGES
    )
    with limit_listing_parallelism(warehouse.spark), limit_split_size(
        warehouse.spark
    ), ScratchDir(warehouse.spark) as scratch:
        run_concurrently(
            warehouse.spark,
            lambda: _land_orders(
                warehouse, order_events, orders_table, use_silver_orders
            ),
            lambda: _land_messages(
                warehouse, messages, messages_table, use_silver_messages
            ),
        )
        affected_ids = (
            get_valid_changes(order_events)
            .select("order_id")
            .union(messages.select("order_id"))
        )
        refresh_gold(
            warehouse,
            scratch.store(_distinct_order_ids(affected_ids)),
            warehouse.read(config.messages_table),
        )


def merge_late_messages(
    warehouse: Warehouse, messages: DataFrame, messages_table: str = BRONZE_MESSAGES
) -> None:
    """Merge late-arriving messages as in :func:`apply_delivery`, refreshing only orders that are already in gold.

    The conversation start and end times in gold are used to prune the message partitions that are reread.
    """
    gold_input = read_gold_build_config(warehouse).messages_table
    through_silver = _is_silver(gold_input, messages_table, silver.SILVER_MESSAGES)
    with limit_listing_parallelism(warehouse.spark), ScratchDir(
        warehouse.spark
    ) as scratch:
        _land_messages(warehouse, messages, messages_table, through_silver)
        matched = filter_by_keys(
            warehouse.read_for_update(GOLD_TABLE), messages, "order_id"
        )
        affected = scratch.store(
            matched.select("order_id", "conversation_started_at", "last_message_time")
        )
        start, end = affected.agg(
            to_day(F.min("conversation_started_at")), to_day(F.max("last_message_time"))
        ).first()
        date_filter = (
            col(DATE_PARTITION).between(start, end)
            | col(DATE_PARTITION).isNull()
            | _message_partition_filter(messages)
        )
        refresh_gold(
            warehouse, affected, warehouse.read(gold_input).filter(date_filter)
        )
