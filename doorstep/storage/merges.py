"""Row replacement by order ID in date-partitioned tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from doorstep.operators.joins import split_by_keys
from doorstep.schemas import DATE_PARTITION
from doorstep.session import limit_split_size
from doorstep.storage.partitions import (
    rebalance_for_write,
    as_they_lie,
    partition_filter,
    get_partition_values,
)
from doorstep.storage.scratch import ScratchDir
from doorstep.storage.warehouse import Warehouse


def replace_order_rows(
    warehouse: Warehouse,
    table: str,
    order_ids: DataFrame,
    source_df: DataFrame,
    date_filter: Column | None = None,
) -> None:
    """Replace all rows for ``order_ids`` with ``source_df``, optionally only in partitions matching ``date_filter``.

    Only partitions whose rows change are rewritten, so a rerun writes nothing. Retained rows are already
    clustered by date and are copied without a shuffle.
    """
    target_df = warehouse.read_for_update(table)
    matched_df, retained_df = split_by_keys(
        target_df if date_filter is None else target_df.filter(date_filter),
        order_ids,
        "order_id",
        DATE_PARTITION,
    )
    with limit_split_size(warehouse.spark), ScratchDir(warehouse.spark) as scratch:
        staged_df = scratch.store(source_df.select(target_df.columns))
        signed_df = staged_df.withColumn("gain", lit(1)).union(
            matched_df.withColumn("gain", lit(-1))
        )
        diff_df = (
            signed_df.groupBy(target_df.columns)
            .agg(F.sum("gain").alias("gain"))
            .filter("gain <> 0")
        )
        if changed_days := get_partition_values(diff_df, DATE_PARTITION):
            merged_df = retained_df.union(
                rebalance_for_write(staged_df, DATE_PARTITION)
            )
            warehouse.replace_where(
                merged_df,
                table,
                partition_filter(DATE_PARTITION, changed_days),
                as_they_lie,
            )
