"""Upsert micro-batches into a table with one row per order.

The table is partitioned by order ID range. IDs increase monotonically, so a batch affects few partitions,
and only those are read and rewritten.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright

from doorstep.storage.partitions import get_partition_values
from doorstep.storage.warehouse import Warehouse
from doorstep.streaming.runner import BATCH_ID

ID_RANGE = "id_range"
# Flag available to upsert aggregates: true for the order's existing row, false for incoming rows.
IS_STORED = "is_stored"

# Each range spans about four million IDs. Range numbers wrap around to bound the partition count for any IDs.
_RANGE_BITS = 22
_MAX_RANGES = 16_384

DerivedColumns = Mapping[str, Column] | None


def _with_id_range(df: DataFrame) -> DataFrame:
    return df.withColumn(
        ID_RANGE, pmod(shiftright("order_id", _RANGE_BITS), lit(_MAX_RANGES))
    )


def id_range_filter(df: DataFrame) -> Column:
    """Return a predicate that prunes a scan to the partitions containing the orders in ``df``."""
    return col(ID_RANGE).isin(get_partition_values(_with_id_range(df), ID_RANGE))


def _merge_batch(
    target_df: DataFrame,
    batch_df: DataFrame,
    aggs: Sequence[Column],
    derived: DerivedColumns,
) -> DataFrame:
    combined_df = target_df.select(*batch_df.columns, lit(True).alias(IS_STORED)).union(
        batch_df.withColumn(IS_STORED, lit(False))
    )
    merged_df = combined_df.groupBy("order_id").agg(
        *aggs, F.max(BATCH_ID).alias(BATCH_ID)
    )
    return _with_id_range(merged_df.withColumns(dict(derived or {})))


def create_order_table(
    warehouse: Warehouse,
    table: str,
    template_df: DataFrame,
    aggs: Sequence[Column],
    derived: DerivedColumns = None,
) -> None:
    """Create the upsert target for batches with the schema of ``template_df``, if it does not exist."""
    batch_df = template_df.withColumn(BATCH_ID, lit(0).cast("long"))
    warehouse.create(
        table, _merge_batch(batch_df, batch_df, aggs, derived).schema, ID_RANGE
    )


def upsert_batch(
    warehouse: Warehouse,
    table: str,
    batch_df: DataFrame,
    batch_id: int,
    aggs: Sequence[Column],
    derived: DerivedColumns = None,
) -> DataFrame:
    """Merge each order's incoming rows with its existing row using ``aggs``, and return the upserted rows.

    ``derived`` columns are computed after the merge. Each row records the ID of the last batch that updated it, so
    retrying a batch after a failure is idempotent.
    """
    range_filter = id_range_filter(batch_df)
    target_df = warehouse.read_for_update(table).filter(range_filter)
    last_batch_id = target_df.agg(F.max(BATCH_ID)).fillna(-1).first()[0]
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table} is ahead of the stream; was the stream's checkpoint replaced?"
        )
    if last_batch_id < batch_id:
        source_df = batch_df.withColumn(BATCH_ID, lit(batch_id))
        warehouse.replace_where(
            _merge_batch(target_df, source_df, aggs, derived), table, range_filter
        )
    return warehouse.read(table).filter(range_filter & (col(BATCH_ID) == batch_id))
