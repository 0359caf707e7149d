"""Freshness checks that verify each source is recent enough to start a run."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, date_diff, lit, when

from doorstep.functions.clock import to_day
from doorstep.quality.data_tests import TableReader


class FreshnessRule(NamedTuple):
    """Maximum allowed age, in days, of the latest value in a table's date or timestamp column."""

    table: str
    column: str
    max_age_days: int = 1


SOURCE_FRESHNESS_RULES = (
    FreshnessRule("delivery_orders", "creation_time"),
    FreshnessRule("chat_messages", "message_sent_time"),
    FreshnessRule("order_descriptors", "p_creation_month", max_age_days=31),
)


def _check_table_freshness(
    df: DataFrame, rule: FreshnessRule, run_date: date
) -> DataFrame:
    row_date = to_day(rule.column)
    as_of_date = lit(run_date)
    latest_day = F.max(when(row_date <= as_of_date, row_date))
    age_days = date_diff(as_of_date, latest_day)
    return df.agg(
        lit(rule.table).alias("table_name"),
        latest_day.alias("latest_day"),
        age_days.alias("age_days"),
        count_if(row_date > as_of_date).alias("future_rows"),
        when(age_days <= rule.max_age_days, "fresh").otherwise("stale").alias("status"),
    )


def check_freshness(
    read_table: TableReader, rules: Sequence[FreshnessRule], run_date: date
) -> DataFrame:
    """Return one row per rule with the table's ``latest_day``, ``age_days`` and ``status`` ('fresh' or 'stale').

    Rows dated after ``run_date`` only count toward ``future_rows``, so a single bad timestamp cannot make a
    stale source look fresh.
    """
    return reduce(
        DataFrame.union,
        [
            _check_table_freshness(read_table(rule.table), rule, run_date)
            for rule in rules
        ],
    )
