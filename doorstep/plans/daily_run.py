"""Daily batch pipeline from the source system to the gold table."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from doorstep.plans.bronze import (
    BRONZE_MESSAGES,
    BRONZE_ORDERS,
    DEFAULT_SCHEMA,
    bronze_table_name,
    extract_table,
)
from doorstep.plans.gold import build_gold
from doorstep.plans.silver import (
    SILVER_MESSAGES,
    SILVER_ORDERS,
    refine_messages,
    refine_orders,
)
from doorstep.session import run_concurrently, limit_split_size
from doorstep.sources.base import TableSource
from doorstep.storage.scratch import unique_token
from doorstep.storage.warehouse import Warehouse

_log = logging.getLogger(__name__)

_RUN_PROPERTY = "doorstep.run_id"


class Extract(NamedTuple):
    """A source table to ingest into bronze."""

    schema: str
    table: str
    partition_column: str | None = None


DAILY_EXTRACTS = (
    Extract(DEFAULT_SCHEMA, "delivery_orders", "creation_time"),
    Extract(DEFAULT_SCHEMA, "chat_messages", "message_sent_time"),
)


class ExtractFailed(RuntimeError):
    """Raised when an extract fails. No downstream tables are built."""


def _extract_once(
    warehouse: Warehouse, source: TableSource, extract: Extract, run_id: str
) -> None:
    """Run the extract unless the target table's properties show that this run already completed it."""
    schema, table, partition_column = extract
    target = bronze_table_name(table, schema)
    if (
        warehouse.exists(target)
        and warehouse.properties(target).get(_RUN_PROPERTY) == run_id
    ):
        _log.info("keeping %s, which run %s has extracted already", target, run_id)
        return
    try:
        extract_table(
            warehouse,
            source,
            table,
            schema,
            partition_column,
            properties={_RUN_PROPERTY: run_id},
        )
    except Exception as error:
        raise ExtractFailed(
            f"extracting {schema}.{table} failed; restart with run id {run_id}"
        ) from error


def run_daily(
    warehouse: Warehouse,
    source: TableSource,
    run_id: str | None = None,
    extracts: Sequence[Extract] = DAILY_EXTRACTS,
    orders_table: str = BRONZE_ORDERS,
    messages_table: str = BRONZE_MESSAGES,
    through_silver: bool = False,
) -> None:
    """Run all ``extracts`` concurrently and, if all succeed, build gold from the orders and messages tables.

    Args:
        warehouse: The target warehouse, which determines table location and format.
        source: The system to extract from.
        run_id: Run identifier, such as the run date. Rerunning with the same id skips completed
            extracts. If omitted, all tables are extracted.
        extracts: The source tables to ingest into bronze.
        orders_table: Name of the bronze orders table.
        messages_table: Name of the bronze messages table.
        through_silver: Whether to clean both tables into silver first and build gold from silver.

    Raises:
        ExtractFailed: An extract failed. The other extracts still complete, and gold is unchanged.
    """
    spark, run_id = warehouse.spark, run_id or unique_token()
    run_concurrently(
        spark,
        *[
            partial(_extract_once, warehouse, source, extract, run_id)
            for extract in extracts
        ],
    )
    if through_silver:
        time_cols = {
            bronze_table_name(table, schema): time_col
            for schema, table, time_col in extracts
        }
        orders, messages = map(warehouse.read, (orders_table, messages_table))
        with limit_split_size(spark):
            run_concurrently(
                spark,
                lambda: refine_orders(
                    warehouse,
                    orders,
                    by_day=time_cols.get(orders_table) == "creation_time",
                ),
                lambda: refine_messages(
                    warehouse,
                    messages,
                    by_day=time_cols.get(messages_table) == "message_sent_time",
                ),
            )
        orders_table, messages_table = SILVER_ORDERS, SILVER_MESSAGES
    build_gold(warehouse, orders_table=orders_table, messages_table=messages_table)
