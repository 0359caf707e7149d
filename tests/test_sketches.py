"""Tests that compare sketch estimates with exact results from DuckDB."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit

from doorstep.plans.sql import CONVERSATION_SUMMARY_SQL
from doorstep.reports import queries, sketches
from tests.support import fetch_sql_rows


def test_approx_active_users_match_exact_counts_within_tolerance(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """
        SELECT grain, period_start, count(*), count(DISTINCT customer_id), count(DISTINCT courier_id)
        FROM (SELECT *, message_sent_time::DATE AS day, unnest(['day', 'month', 'total']) AS grain,
                     unnest([day, date_trunc('month', day)::DATE, NULL]) AS period_start
              FROM chat_messages WHERE message_sent_time IS NOT NULL)
        GROUP BY ALL""",
    )
    estimated = {
        row[:2]: row[2:]
        for row in queries.approx_active_users(spark, data_dir).collect()
    }
    assert len(estimated) == len(exact)
    for grain, period_start, message_count, *user_counts in exact:
        assert estimated[grain, period_start][0] == message_count
        assert estimated[grain, period_start][1:] == pytest.approx(
            user_counts, rel=0.05, abs=2
        )


def test_daily_sketch_stays_small_and_accurate_at_high_cardinality(spark, warehouse):
    sent_at = lit("2022-10-03").cast("timestamp_ntz").alias("message_sent_time")
    messages_df = spark.range(500_000).select(
        sent_at, col("id").alias("customer_id"), lit(1).alias("courier_id")
    )
    sketches.store_daily_user_sketches(warehouse, messages_df)
    sketches_df = warehouse.read(sketches.DAILY_USER_SKETCHES)
    assert len(sketches_df.first().customers) < 17_000
    assert sketches.estimate_active_users(
        sketches_df
    ).first().approx_customers == pytest.approx(500_000, rel=0.05)


def test_weekly_quantiles_are_observed_delays_within_rank_error(spark, data_dir):
    weekly_delays = fetch_sql_rows(
        data_dir,
        f"""
        SELECT date_trunc('week', conversation_started_at)::DATE, list_sort(list(first_response_time_delay_seconds))
        FROM ({CONVERSATION_SUMMARY_SQL}) WHERE first_response_time_delay_seconds IS NOT NULL GROUP BY 1""",
    )
    estimated = {
        row[0]: row[1:]
        for row in queries.approx_delay_quantiles(spark, data_dir).collect()
    }
    assert len(estimated) == len(weekly_delays)
    for week, delays in weekly_delays:
        count, *estimates = estimated[week]
        assert (
            count == len(delays)
            and estimates == sorted(estimates)
            and set(estimates) <= set(delays)
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            tolerance = 0.005 * count + 1
            assert (
                bisect_left(delays, estimate) + 1 - tolerance
                <= quantile * count
                <= bisect_right(delays, estimate) + tolerance
            )


def assert_finds_heavy_hitters(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    assert {value for value, count in exact_counts.items() if count >= total / 500} <= {
        row.id_value for row in heavy_hitters
    }
    for row in heavy_hitters:
        assert (
            row.total_messages == total and exact_counts[row.id_value] >= total / 1000
        )
        assert abs(row.approx_messages - exact_counts[row.id_value]) <= total / 1000


def test_heavy_hitters_include_all_frequent_ids_and_exclude_rare_ids(spark, data_dir):
    heavy_hitters = queries.approx_heavy_chatters(spark, data_dir).collect()
    for column in ("order_id", "customer_id", "courier_id"):
        counts = fetch_sql_rows(
            data_dir,
            f"SELECT {column}, count(*) FROM chat_messages WHERE {column} NOTNULL GROUP BY 1",
        )
        assert_finds_heavy_hitters(
            [row for row in heavy_hitters if row.column_name == column], dict(counts)
        )


def test_heavy_hitters_stay_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    counts = dict.fromkeys(range(298_000), 1) | {-1: 1101, -2: 600, -3: 299}
    repeated_dfs = [
        spark.range(count).select(lit(value))
        for value, count in counts.items()
        if value < 0
    ]
    messages_df = (
        repeated_dfs[0]
        .union(repeated_dfs[1])
        .union(repeated_dfs[2])
        .union(spark.range(298_000))
        .toDF("order_id")
    )
    assert_finds_heavy_hitters(
        sketches.find_heavy_hitters(messages_df.repartition(5), ["order_id"]).collect(),
        counts,
    )
