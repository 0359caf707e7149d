"""Compaction of the small files created by appends to date-partitioned tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    lit,
    pmod,
    struct,
    xxhash64,
)

from doorstep.storage.partitions import partition_filter
from doorstep.storage.warehouse import Warehouse

TARGET_FILE_BYTES = 128 << 20


def get_file_statistics(warehouse: Warehouse, table: str) -> DataFrame:
    """Return ``rows``, ``files`` and ``bytes`` totals per partition without reading any data columns."""
    partition_column = warehouse.partition_column(table)
    df = warehouse.read(warehouse.version(table))
    file_stats = df.groupBy(
        partition_column, "_metadata.file_path", "_metadata.file_size"
    ).count()
    return file_stats.groupBy(partition_column).agg(
        F.sum("count").alias("rows"),
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
    )


def compact(
    warehouse: Warehouse, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> set[date | None]:
    """Compact partitions with more files than needed at ``target_bytes`` per file, and return their dates.

    Row contents are unchanged, and other partitions are not rewritten. An interrupted compaction is completed by
    the next job that modifies the table.
    """
    if target_bytes <= 0:
        raise ValueError("the target file size must be positive")
    existing_df = warehouse.read_for_update(table)
    column = warehouse.partition_column(table)
    max_files = ceil(col("bytes") / target_bytes)
    file_limits = dict(
        get_file_statistics(warehouse, table)
        .filter(col("files") > max_files)
        .select(column, max_files)
        .collect()
    )

    def repartition_for_compaction(df: DataFrame) -> DataFrame:
        # Each task writes one file per date it holds. Hashing the source file and block offset spreads duplicate rows.
        limit_by_day = create_map(
            *[
                lit(item)
                for day, num_files in file_limits.items()
                for item in (str(day), num_files)
            ]
        )
        num_files = limit_by_day[coalesce(col(column).cast("string"), lit(str(None)))]
        row_hash = xxhash64(
            struct("*"), "_metadata.file_path", "_metadata.file_block_start"
        )
        salted_df = df.withColumn("_file_number", pmod(row_hash, num_files))
        num_tasks = min(
            sum(file_limits.values()),
            4
            * df.sparkSession.sparkContext.defaultParallelism
            * max(file_limits.values()),
        )
        return salted_df.repartition(num_tasks, column, "_file_number")

    if file_limits:
        warehouse.replace_where(
            existing_df,
            table,
            partition_filter(column, file_limits),
            repartition_for_compaction,
        )
    return set(file_limits)
