"""Delete customers' chat messages to fulfil right-to-erasure requests."""

from pyspark.sql import DataFrame

from doorstep.operators.joins import flag_matching_rows
from doorstep.plans.bronze import BRONZE_MESSAGES
from doorstep.plans.gold import GOLD_TABLE, read_gold_build_config, refresh_gold
from doorstep.plans.silver import MESSAGES_QUARANTINE, SILVER_MESSAGES
from doorstep.session import limit_listing_parallelism
from doorstep.storage.partitions import partition_filter, get_partition_values
from doorstep.storage.scratch import ScratchDir
from doorstep.storage.warehouse import Warehouse

_USER_ID_COLUMNS = ("customer_id", "from_id", "to_id")


def _split_rows_for_erasure(
    warehouse: Warehouse, table: str, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    flagged = flag_matching_rows(
        warehouse.read_for_update(table), customers, _USER_ID_COLUMNS
    )
    return flagged.filter("is_listed"), flagged.filter("NOT is_listed").drop(
        "is_listed"
    )


def _erase_from_table(warehouse: Warehouse, table: str, customers: DataFrame) -> None:
    to_delete, retained = _split_rows_for_erasure(warehouse, table, customers)
    if warehouse.is_partitioned(table):
        partition_column = warehouse.partition_column(table)
        if affected_partitions := get_partition_values(to_delete, partition_column):
            warehouse.replace_where(
                retained, table, partition_filter(partition_column, affected_partitions)
            )
    elif not to_delete.isEmpty():
        warehouse.overwrite(retained, table)
    warehouse.drop_other_versions(table)


def erase_customers(
    warehouse: Warehouse, customers: DataFrame, messages_table: str = BRONZE_MESSAGES
) -> None:
    """Delete every message whose customer, sender or recipient matches a ``customer_id`` in ``customers``.

    Any number of customers is supported. Messages are physically deleted from bronze, silver, the silver quarantine
    and any orphaned versions of those tables. Gold then matches a full rebuild from the remaining messages; orders are
    retained. Only date partitions with changed rows are rewritten.

    Gold is refreshed first, while the messages still identify the affected orders, so an interrupted erasure can be
    completed by rerunning it. Feeds and append-mode streaming sinks are not covered.
    """
    tables = [
        table
        for table in (SILVER_MESSAGES, MESSAGES_QUARANTINE, messages_table)
        if warehouse.exists(table)
    ]
    gold_input = read_gold_build_config(warehouse).messages_table
    if gold_input not in tables or warehouse.version(messages_table) == messages_table:
        raise ValueError(
            f"{messages_table} must be a table of this warehouse from which {GOLD_TABLE} is built"
        )
    with limit_listing_parallelism(warehouse.spark), ScratchDir(
        warehouse.spark
    ) as scratch:
        customer_ids = scratch.store(
            customers.select("customer_id").dropna().distinct()
        )
        to_delete, retained = _split_rows_for_erasure(
            warehouse, gold_input, customer_ids
        )
        refresh_gold(
            warehouse,
            scratch.store(to_delete.select("order_id").dropna().distinct()),
            retained,
        )
        warehouse.drop_other_versions(GOLD_TABLE)
        for table in tables:
            _erase_from_table(warehouse, table, customer_ids)
