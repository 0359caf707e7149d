"""Helpers for tables and directories partitioned by a single column."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit


def get_partition_values(rows: DataFrame, column: str) -> set:
    """Collect the distinct partition values in ``rows``: one per date or batch, regardless of row count."""
    return {row[0] for row in rows.select(column).distinct().collect()}


def partition_filter(column: str, days: Collection[date | None]) -> Column:
    """Build a partition pruning predicate for ``days``; ``None`` selects the null partition."""
    literals = ", ".join(sorted(f"DATE '{day}'" for day in days if day))
    predicate = expr(f"`{column}` IN ({literals})") if literals else lit(False)
    return predicate | col(column).isNull() if None in days else predicate


def rebalance_for_write(rows: DataFrame, column: str | None) -> DataFrame:
    """Cluster rows by the partition column to reduce the number of output files.

    Unlike a repartition, a rebalance lets Spark split a skewed partition across multiple tasks.
    """
    return rows.hint("rebalance", column) if column else rows


def as_they_lie(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged, so data already clustered by partition is written without a shuffle."""
    return rows
