"""The bronze layer: raw source tables ingested by full extract, date range or change feed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from doorstep.functions.clock import TIME_TYPES, DayRange, to_day
from doorstep.operators.changes import (
    get_latest_changes,
    get_live_orders,
    rejection_reason,
)
from doorstep.operators.joins import find_new_rows
from doorstep.schemas import DATE_PARTITION, MESSAGE_COLUMNS
from doorstep.sources.base import TableSource
from doorstep.storage.merges import replace_order_rows
from doorstep.storage.partitions import partition_filter, get_partition_values
from doorstep.storage.scratch import ScratchDir, checkpoint
from doorstep.storage.warehouse import Warehouse

DEFAULT_SCHEMA = "public"
CHANGES_QUARANTINE = "quarantine.order_changes"


def bronze_table_name(table: str, schema: str = DEFAULT_SCHEMA) -> str:
    """Return the bronze table name for a source table."""
    return f"bronze.{schema}_{table}"


BRONZE_ORDERS = bronze_table_name("delivery_orders")
BRONZE_MESSAGES = bronze_table_name("chat_messages")


def with_date_column(
    df: DataFrame, time_col: str, date_col: str = DATE_PARTITION
) -> DataFrame:
    """Add the date of ``time_col``. String and numeric columns are rejected because their date is ambiguous."""
    data_type = df.select(time_col).schema[0].dataType
    if not isinstance(data_type, TIME_TYPES):
        raise TypeError(
            f"{time_col} is a {data_type.simpleString()}, not a date or timestamp"
        )
    return df.withColumn(date_col, to_day(time_col))


def extract_table(
    warehouse: Warehouse,
    source: TableSource,
    table: str,
    schema: str = DEFAULT_SCHEMA,
    partition_column: str | None = None,
    partition_name: str = DATE_PARTITION,
    properties: Mapping[str, str] | None = None,
) -> str:
    """Overwrite ``bronze.<schema>_<table>`` with the unmodified source rows and return the table name.

    If ``partition_column`` is given, its date is added as ``partition_name`` and used to partition the table.
    """
    df = source.read(warehouse.spark, schema, table)
    target = bronze_table_name(table, schema)
    if partition_column is None:
        warehouse.overwrite(df, target, properties=properties)
    else:
        warehouse.overwrite(
            with_date_column(df, partition_column, partition_name),
            target,
            partition_name,
            properties,
        )
    return target


def extract_days(
    warehouse: Warehouse,
    source: TableSource,
    table: str,
    partition_column: str,
    days: DayRange,
    schema: str = DEFAULT_SCHEMA,
    partition_name: str = DATE_PARTITION,
) -> str:
    """Re-extract the date partitions in ``days`` and return the bronze table name.

    Other partitions are neither read nor rewritten. Partitions in the range that no longer have source rows
    are dropped.
    """
    source_df = source.read_days(warehouse.spark, schema, table, partition_column, days)
    df = with_date_column(source_df, partition_column, partition_name)
    target = bronze_table_name(table, schema)
    warehouse.create(target, df.schema, partition_name)
    warehouse.replace_where(df, target, days.covers(partition_name))
    return target


def _quarantine_changes(warehouse: Warehouse, events: DataFrame) -> None:
    rejected = events.withColumn("reason", rejection_reason()).filter(
        col("reason").isNotNull()
    )
    warehouse.create(CHANGES_QUARANTINE, rejected.schema)
    newly_rejected = rejected.join(
        warehouse.read(CHANGES_QUARANTINE), "feed_offset", "left_anti"
    )
    warehouse.append(newly_rejected, CHANGES_QUARANTINE)


def _drop_superseded_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    is_superseded = expr(
        "applied.order_id = delivered.order_id AND applied.change > delivered.change"
    )
    return changes.alias("delivered").join(
        applied.alias("applied"), is_superseded, "left_anti"
    )


def upsert_orders(
    warehouse: Warehouse, events: DataFrame, table: str = BRONZE_ORDERS
) -> None:
    """Apply change feed ``events``: each order's latest change replaces or deletes all its existing rows.

    Only date partitions with changed rows are rewritten, and invalid events are quarantined. Applied changes are
    logged in a companion table until the next full extract, so stale changes in later batches are ignored. The log
    never blocks a replay of the same change, so a merge can be rerun after a failure or an extract.
    """
    _quarantine_changes(warehouse, events)
    incoming = get_latest_changes(events)
    applied_table = warehouse.companion(table, "changes")
    warehouse.create(applied_table, incoming.schema)
    with ScratchDir(warehouse.spark) as scratch:
        changes = scratch.store(
            _drop_superseded_changes(incoming, warehouse.read(applied_table))
        )
        replace_order_rows(
            warehouse,
            table,
            changes,
            with_date_column(get_live_orders(changes), "creation_time"),
        )
        warehouse.append(changes, applied_table)


def find_new_messages(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``incoming`` messages missing from the ``existing`` bronze table, with their date.

    Messages have no id, so they are compared on all columns. Only the batch's date partitions are scanned.
    """
    candidates = with_date_column(
        incoming.select(*MESSAGE_COLUMNS), "message_sent_time"
    )
    pruned_df = existing.filter(
        partition_filter(
            DATE_PARTITION, get_partition_values(candidates, DATE_PARTITION)
        )
    )
    return find_new_rows(
        candidates, pruned_df, near_key=["order_id", "message_sent_time"]
    )


def append_new_messages(
    warehouse: Warehouse, incoming: DataFrame, table: str = BRONZE_MESSAGES
) -> DataFrame:
    """Deduplicate the incoming messages and append those missing from bronze, however late they arrive.

    Returns daily row counts for reconciliation: ``rows_before``, ``rows_added`` and ``rows_after``.
    """
    existing = warehouse.read(table)
    with ScratchDir(warehouse.spark) as scratch:
        added = scratch.store(find_new_messages(incoming, existing))
        counts = checkpoint(
            _count_rows_per_day(existing, "rows_before").union(
                _count_rows_per_day(added, "rows_added")
            )
        )
        warehouse.append(added, table)
    metrics = ["rows_before", "rows_added", "rows_after"]
    counts = counts.union(_count_rows_per_day(warehouse.read(table), "rows_after"))
    return (
        counts.groupBy(DATE_PARTITION)
        .pivot("entry", metrics)
        .sum("count")
        .fillna(0, metrics)
    )


def _count_rows_per_day(df: DataFrame, metric: str) -> DataFrame:
    return df.groupBy(DATE_PARTITION).count().withColumn("entry", lit(metric))
