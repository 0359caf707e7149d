"""Exact percentiles of integers, without collecting a group's values.

Spark's exact ``percentile`` holds each group in memory. These functions work on a histogram, so a group is
only as large as its number of distinct values, and they compute ranks with integer arithmetic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


def compute_cumulative_frequencies(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute ``frequency``, cumulative frequency (``last_place``) and ``group_size`` per group and non-null value.

    ``weight`` names an optional column holding the number of observations each row represents.
    """
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(weight or lit(1)).alias("frequency"))
    )
    group_window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "last_place": F.sum("frequency").over(group_window.orderBy(value_col)),
            "group_size": F.sum("frequency").over(group_window),
        }
    )


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the value at one-based rank ``ceil(n * percent / 100)``.

    Apply it to the output of :func:`compute_cumulative_frequencies`.
    """
    return F.min(
        when(col("last_place") * 100 >= col("group_size") * percent, col(value_col))
    )
