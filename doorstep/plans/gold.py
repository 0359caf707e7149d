"""Gold layer: orders joined with their conversation metrics, partitioned by order date."""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame

from doorstep.functions.clock import DayRange
from doorstep.operators.conversations import StageRule, join_orders_with_conversations
from doorstep.operators.joins import filter_by_keys
from doorstep.plans.bronze import BRONZE_MESSAGES, BRONZE_ORDERS
from doorstep.schemas import DATE_PARTITION
from doorstep.storage.merges import replace_order_rows
from doorstep.storage.warehouse import Warehouse

GOLD_TABLE = "gold.customer_courier_conversations"
_BUILD_CONFIG_PROPERTY = "doorstep.built_from"


class GoldBuildConfig(NamedTuple):
    """Input tables and stage rule for gold, stored as a table property and reused by all later updates."""

    orders_table: str = BRONZE_ORDERS
    messages_table: str = BRONZE_MESSAGES
    stage: StageRule = "last"


def read_gold_build_config(warehouse: Warehouse) -> GoldBuildConfig:
    """Read the gold table's build config. Raise ``ValueError`` if it has none, as when a stream maintains it."""
    config_json = warehouse.properties(GOLD_TABLE).get(_BUILD_CONFIG_PROPERTY)
    if config_json is None:
        raise ValueError(
            f"{GOLD_TABLE} was not built from stored tables; build it whole first"
        )
    return GoldBuildConfig(*json.loads(config_json))


def _write_gold(warehouse: Warehouse, df: DataFrame, config: GoldBuildConfig) -> None:
    warehouse.overwrite(
        df, GOLD_TABLE, DATE_PARTITION, {_BUILD_CONFIG_PROPERTY: json.dumps(config)}
    )


def build_gold(warehouse: Warehouse, preview: bool = False, **choices: str) -> None:
    """Rebuild the gold table. ``choices`` are :class:`GoldBuildConfig` fields; ``preview`` prints a few rows."""
    config = GoldBuildConfig(**choices)
    orders, messages = map(
        warehouse.read_for_update, (config.orders_table, config.messages_table)
    )
    _write_gold(
        warehouse,
        join_orders_with_conversations(orders, messages, config.stage),
        config,
    )
    if preview:
        warehouse.preview(GOLD_TABLE)


def backfill_gold(warehouse: Warehouse, days: DayRange, **choices: str) -> None:
    """Recompute gold for orders placed within ``days``, leaving other partitions untouched.

    An order's messages can fall on any date, so they are filtered by order id rather than timestamp. ``choices`` are
    :class:`GoldBuildConfig` fields. They must match the existing table's config to keep its partitions consistent.
    """
    exists = warehouse.exists(GOLD_TABLE)
    config = read_gold_build_config(warehouse) if exists else GoldBuildConfig(**choices)
    if config._replace(**choices) != config:
        raise ValueError(
            f"{GOLD_TABLE} was built by {config}; build it whole to change that"
        )
    orders = warehouse.read_for_update(config.orders_table)
    orders = orders.filter(
        days.covers(
            DATE_PARTITION if DATE_PARTITION in orders.columns else "creation_time"
        )
    )
    messages = filter_by_keys(
        warehouse.read_for_update(config.messages_table), orders, "order_id"
    )
    gold_df = join_orders_with_conversations(orders, messages, config.stage)
    if exists:
        warehouse.replace_where(gold_df, GOLD_TABLE, days.covers(DATE_PARTITION))
    else:
        _write_gold(warehouse, gold_df, config)


def refresh_gold(
    warehouse: Warehouse, order_ids: DataFrame, messages: DataFrame
) -> None:
    """Recompute gold for ``order_ids`` using the stored build config, rewriting only partitions with changed rows.

    ``messages`` must include every message for these orders.
    """
    config = read_gold_build_config(warehouse)
    orders = filter_by_keys(
        warehouse.read_for_update(config.orders_table), order_ids, "order_id"
    )
    gold_df = join_orders_with_conversations(
        orders, filter_by_keys(messages, order_ids, "order_id"), config.stage
    )
    replace_order_rows(warehouse, GOLD_TABLE, order_ids, gold_df)
