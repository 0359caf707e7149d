"""Gap filling for daily or monthly time series of counts."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    lead,
    sequence,
    when,
)


def fill_gaps(
    counts: DataFrame,
    period_col: str,
    count_col: str,
    step: Literal["day", "month"],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-count row for each missing period between the first and last period of each series.

    ``counts`` must have one row per key and period, so the size of each series is bounded by its date range.
    """
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    date_ranges = counts.withColumn(
        "last_day", coalesce(date_sub(next_period, 1), period_col)
    )
    filled_period = explode(
        sequence(period_col, "last_day", expr(f"INTERVAL 1 {step}"))
    )
    return date_ranges.withColumn("filled", filled_period).select(
        *keys,
        col("filled").alias(period_col),
        when(col("filled") == col(period_col), col(count_col))
        .otherwise(0)
        .alias(count_col),
    )
