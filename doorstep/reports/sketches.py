"""Approximate aggregations that use fixed-size sketches to avoid shuffling every ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
)

from doorstep.functions.clock import to_day, month_start, week_start
from doorstep.operators.conversations import compute_response_delays
from doorstep.storage.warehouse import Warehouse

DAILY_USER_SKETCHES = "gold.daily_user_sketches"

# 2 ** 14 registers: a standard error of 0.8% in at most 16 KB.
_HLL_LG_CONFIG_K = 14
# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000

# The count error is below 1/2500 of the row count. The threshold is midway between 1/1000 (IDs below it must be
# excluded) and 1/500 (IDs at or above it must be included), so at most 1,000 IDs can reach it.
_MAX_TRACKED_IDS = 10_000
_CANDIDATE_IDS = 1_000
_HEAVY_HITTER_THRESHOLD = 0.0015
_MERGE_GROUPS = 256


def store_daily_user_sketches(warehouse: Warehouse, messages: DataFrame) -> None:
    """Overwrite the daily sketch table with message counts and HyperLogLog sketches of customer and courier IDs."""
    sketches = (
        messages.filter(col("message_sent_time").isNotNull())
        .groupBy(to_day("message_sent_time").alias("day"))
        .agg(
            count("*").alias("num_messages"),
            hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
            hll_sketch_agg("courier_id", _HLL_LG_CONFIG_K).alias("couriers"),
        )
    )
    warehouse.overwrite(sketches, DAILY_USER_SKETCHES)


def estimate_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and couriers per day, per month and overall by merging daily sketches."""
    period_starts = {
        "day": col("day"),
        "month": month_start("day"),
        "total": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        daily_sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("num_messages").alias("num_messages"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
            hll_sketch_estimate(hll_union_agg("couriers")).alias("approx_couriers"),
        )
    )


def estimate_weekly_delay_percentiles(messages: DataFrame) -> DataFrame:
    """Estimate percentiles of the first response delay by conversation start week."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "delay_seconds", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        compute_response_delays(messages)
        .groupBy(week_start("started_at").alias("week_start"))
        .agg(
            count("*").alias("num_delays"),
            *[
                estimates[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def find_heavy_hitters(
    messages: DataFrame,
    id_columns: Sequence[str] = ("order_id", "customer_id", "courier_id"),
) -> DataFrame:
    """Find each column's frequent IDs, including all in at least 1/500 of non-null rows and none below 1/1000.

    Each input partition builds a frequent-items sketch. The sketches are merged in two stages so that no single
    task has to read them all.
    """
    ids = messages.unpivot([], list(id_columns), "column_name", "id_value").dropna()
    merge_group = pmod(spark_partition_id(), lit(_MERGE_GROUPS))
    sketches = (
        ids.withColumn("merge_group", merge_group)
        .groupBy("column_name", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(id_value, {_MAX_TRACKED_IDS}) AS sketch"),
            count("*").alias("rows"),
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_IDS}) AS sketch"),
            F.sum("rows").alias("rows"),
        )
    )
    candidates = inline(expr(f"approx_top_k_estimate(sketch, {_CANDIDATE_IDS})"))
    return (
        sketches.select(
            "column_name", candidates.alias("id_value", "approx_messages"), "rows"
        )
        .filter(col("approx_messages") >= col("rows") * _HEAVY_HITTER_THRESHOLD)
        .withColumnRenamed("rows", "total_messages")
    )
