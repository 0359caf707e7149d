"""Table reconciliation using per-partition checksums instead of a row-by-row comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, xxhash64


def _row_hash(columns: Sequence[str]) -> Column:
    """Hash the columns and their null flags, since Spark's hashes skip nulls. Cast to decimal so sums don't overflow."""
    return xxhash64(*[col(name).isNull() for name in columns], *columns).cast(
        "decimal(20, 0)"
    )


def compare_partitions(
    expected: DataFrame, stored: DataFrame, partition_column: str
) -> DataFrame:
    """Return ``expected_rows``, ``stored_rows`` and a ``verdict`` on the stored data for each partition.

    ``verdict`` is 'same', 'different', 'missing' or 'unexpected'. Each side is aggregated to a count and a sum
    of row hashes, which ignores row order but detects duplicates. Only partial aggregates are shuffled.
    """
    is_stored = col("is_stored")
    row_hash = _row_hash(expected.columns)
    hashes = expected.select(
        partition_column, lit(False).alias("is_stored"), row_hash.alias("hash")
    ).union(stored.select(partition_column, lit(True), -row_hash))
    totals = hashes.groupBy(partition_column).agg(
        count_if(~is_stored).alias("expected_rows"),
        count_if(is_stored).alias("stored_rows"),
        F.sum("hash").alias("balance"),
    )
    verdict = (
        when(col("stored_rows") == 0, "missing")
        .when(col("expected_rows") == 0, "unexpected")
        .when(col("balance") == 0, "same")
        .otherwise("different")
    )
    return totals.withColumn("verdict", verdict).drop("balance")
