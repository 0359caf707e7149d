"""Silver layer: cleaned, deduplicated orders and messages, plus order history."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, xxhash64

from doorstep.functions.clock import to_day
from doorstep.functions.senders import sender_type
from doorstep.functions.text import normalize_code
from doorstep.operators.changes import build_order_history
from doorstep.operators.joins import (
    split_by_keys,
    filter_by_keys,
    split_by_bloom_filter,
)
from doorstep.operators.orders import deduplicate_orders
from doorstep.schemas import DATE_PARTITION, MESSAGE_COLUMNS, ORDER_SCHEMA
from doorstep.session import run_concurrently
from doorstep.storage.merges import replace_order_rows
from doorstep.storage.partitions import (
    rebalance_for_write,
    as_they_lie,
    partition_filter,
    get_partition_values,
)
from doorstep.storage.scratch import ScratchDir
from doorstep.storage.warehouse import Warehouse

SILVER_ORDERS = "silver.orders"
SILVER_MESSAGES = "silver.messages"
ORDER_HISTORY = "silver.order_history"
ORDERS_QUARANTINE = "quarantine.orders"
MESSAGES_QUARANTINE = "quarantine.messages"

# Messages that are duplicates after normalization already match on these columns.
_MESSAGE_TIME_KEY = ("order_id", "message_sent_time")


def _select_with_unit_count(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, lit(1).cast("long").alias("source_rows"))


def _clean_orders(orders: DataFrame, may_repeat: bool = True) -> DataFrame:
    cleaned = orders.withColumn("city_code", normalize_code("city_code"))
    deduplicated = (
        deduplicate_orders(cleaned)
        if may_repeat
        else _select_with_unit_count(cleaned, *ORDER_SCHEMA.names)
    )
    return deduplicated.withColumn(DATE_PARTITION, to_day("creation_time"))


def _clean_messages(messages: DataFrame, may_repeat: bool = True) -> DataFrame:
    cleaned = messages.withColumns(
        {name: normalize_code(name) for name in ("sender_app_type", "order_stage")}
    )
    if may_repeat:
        deduplicated = cleaned.groupBy(*MESSAGE_COLUMNS).agg(
            count("*").alias("source_rows")
        )
    else:
        deduplicated = _select_with_unit_count(cleaned, *MESSAGE_COLUMNS)
    labelled = deduplicated.select(
        *MESSAGE_COLUMNS, sender_type().alias("user_type"), "source_rows"
    )
    return labelled.withColumn(DATE_PARTITION, to_day("message_sent_time"))


def _rejection_reason(*required_columns: str) -> Column:
    return coalesce(
        *[when(col(name).isNull(), f"missing {name}") for name in required_columns]
    )


def _get_rejected_rows(raw: DataFrame, reason: Column) -> DataFrame:
    # Rebalance the few rejected rows to avoid writing a small file per input partition.
    return raw.filter(reason.isNotNull()).withColumn("reason", reason).hint("rebalance")


def _write_clean(
    warehouse: Warehouse,
    valid: DataFrame,
    clean_fn: Callable[..., DataFrame],
    table: str,
    dedup_key: Column | None,
) -> None:
    """Clean and deduplicate ``valid``, then overwrite ``table``.

    Pass ``dedup_key`` when the input is partitioned by date. It must be equal for all rows that ``clean_fn`` treats as
    duplicates. Only potential duplicates are then shuffled; other rows are written with their input partitioning.
    """
    if dedup_key is None:
        warehouse.overwrite(clean_fn(valid), table, DATE_PARTITION)
        return
    keyed = valid.withColumn("merge_key", dedup_key)
    with ScratchDir(warehouse.spark) as scratch:
        duplicate_keys = scratch.store(
            keyed.groupBy("merge_key").count().filter("count > 1").select("merge_key")
        )
        candidates, unique = split_by_bloom_filter(keyed, duplicate_keys, "merge_key")
        df = clean_fn(unique, may_repeat=False).unionByName(
            rebalance_for_write(clean_fn(candidates), DATE_PARTITION)
        )
        warehouse.overwrite(df, table, DATE_PARTITION, arrange=as_they_lie)


def _refine(
    warehouse: Warehouse,
    raw: DataFrame,
    reason: Column,
    clean_fn: Callable[..., DataFrame],
    table: str,
    quarantine_table: str,
    dedup_key: Column | None,
) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: _write_clean(
            warehouse, raw.filter(reason.isNull()), clean_fn, table, dedup_key
        ),
        lambda: warehouse.overwrite(_get_rejected_rows(raw, reason), quarantine_table),
    )


def refine_orders(
    warehouse: Warehouse, orders: DataFrame, by_day: bool = False
) -> None:
    """Overwrite silver orders with the earliest row per order id, normalizing the city code.

    ``source_rows`` counts the input rows per order. Rows missing an id or timestamp are quarantined with a reason.
    Set ``by_day`` if the input is partitioned by the date of its timestamp, so that most rows avoid a shuffle.
    """
    reason = _rejection_reason("order_id", "creation_time")
    dedup_key = col("order_id") if by_day else None
    _refine(
        warehouse,
        orders,
        reason,
        _clean_orders,
        SILVER_ORDERS,
        ORDERS_QUARANTINE,
        dedup_key,
    )


def refine_messages(
    warehouse: Warehouse, messages: DataFrame, by_day: bool = False
) -> None:
    """Overwrite silver messages after normalizing app type and order stage, deduplicating and adding sender type.

    ``source_rows`` counts the input rows per message. Rows missing an order id or timestamp are quarantined
    with a reason. Messages with no matching order are retained, since the order may arrive late. See
    :func:`refine_orders` for ``by_day``.
    """
    reason = _rejection_reason("order_id", "message_sent_time")
    dedup_key = xxhash64(*_MESSAGE_TIME_KEY) if by_day else None
    _refine(
        warehouse,
        messages,
        reason,
        _clean_messages,
        SILVER_MESSAGES,
        MESSAGES_QUARANTINE,
        dedup_key,
    )


def refresh_orders(
    warehouse: Warehouse, bronze: DataFrame, order_ids: DataFrame
) -> None:
    """Incrementally refresh silver orders and their quarantine table.

    The result matches :func:`refine_orders`, provided only the orders in ``order_ids`` have changed.
    """
    raw = filter_by_keys(bronze, order_ids, "order_id")
    reason = _rejection_reason("order_id", "creation_time")
    _, unaffected = split_by_keys(
        warehouse.read(ORDERS_QUARANTINE), order_ids, "order_id"
    )
    warehouse.overwrite(
        unaffected.unionByName(_get_rejected_rows(raw, reason)), ORDERS_QUARANTINE
    )
    replace_order_rows(
        warehouse, SILVER_ORDERS, order_ids, _clean_orders(raw.filter(reason.isNull()))
    )


def _find_messages_with_changed_counts(
    valid: DataFrame, existing: DataFrame, changed: DataFrame
) -> DataFrame:
    """Return messages whose count in ``valid`` (``source_rows``) differs from the count in silver (``stored_rows``).

    Both sides are restricted to the order id and timestamp keys in ``changed``, plus any Bloom filter false positives.
    """
    source = _clean_messages(valid, may_repeat=False).withColumn("stored_rows", lit(0))
    target = existing.withColumnRenamed("source_rows", "stored_rows").withColumn(
        "source_rows", lit(0)
    )
    combined = source.unionByName(target)
    key_hash = xxhash64(*_MESSAGE_TIME_KEY).alias("instant")
    # Align the key types first: equal values only produce the same hash if their types match.
    changed_keys = changed.to(
        combined.select(*_MESSAGE_TIME_KEY).schema.toNullable()
    ).select(key_hash)
    candidates, _ = split_by_bloom_filter(
        combined.select("*", key_hash), changed_keys, "instant"
    )
    counts = [F.sum(name).alias(name) for name in ("source_rows", "stored_rows")]
    return (
        candidates.groupBy(*MESSAGE_COLUMNS, "user_type", DATE_PARTITION)
        .agg(*counts)
        .filter("source_rows <> stored_rows")
    )


def refresh_messages(
    warehouse: Warehouse, bronze: DataFrame, changed: DataFrame, date_filter: Column
) -> None:
    """Incrementally refresh silver messages and their quarantine table.

    The result matches :func:`refine_messages`, provided only the ``changed`` messages were added to or deleted from
    bronze and all of them match ``date_filter``. Partitions with only inserts are appended to and keep their existing
    files. Partitions in which an existing row changes are rewritten.
    """
    raw = bronze.filter(date_filter)
    reason = _rejection_reason("order_id", "message_sent_time")
    unaffected = warehouse.read(MESSAGES_QUARANTINE).filter(
        ~date_filter.eqNullSafe(True)
    )
    warehouse.overwrite(
        unaffected.unionByName(_get_rejected_rows(raw, reason)), MESSAGES_QUARANTINE
    )
    valid = raw.filter(reason.isNull())
    existing = warehouse.read_for_update(SILVER_MESSAGES).filter(date_filter)
    with ScratchDir(warehouse.spark) as scratch:
        changed_counts = scratch.store(
            _find_messages_with_changed_counts(valid, existing, changed)
        )
        stale_partitions = get_partition_values(
            changed_counts.filter("stored_rows > 0"), DATE_PARTITION
        )
        is_stale = partition_filter(DATE_PARTITION, stale_partitions)
        if stale_partitions:
            order_ids = scratch.store(
                changed_counts.filter(is_stale).select("order_id").distinct()
            )
            cleaned = _clean_messages(
                filter_by_keys(valid.filter(is_stale), order_ids, "order_id")
            )
            replace_order_rows(warehouse, SILVER_MESSAGES, order_ids, cleaned, is_stale)
        warehouse.append(changed_counts.filter(~is_stale), SILVER_MESSAGES)


def write_order_history(warehouse: Warehouse, events: DataFrame) -> None:
    """Overwrite the SCD Type 2 history table with every order version in the order feed."""
    warehouse.overwrite(build_order_history(events), ORDER_HISTORY)
