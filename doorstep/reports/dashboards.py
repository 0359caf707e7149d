"""Dashboard queries on the gold table and the monthly order source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    grouping_id,
    lag,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from doorstep.functions.clock import month_start
from doorstep.functions.senders import COURIER, CUSTOMER, UNIDENTIFIED
from doorstep.operators.calendar import fill_gaps
from doorstep.operators.conversations import has_conversation
from doorstep.operators.percentiles import (
    nearest_rank_percentile,
    compute_cumulative_frequencies,
)
from doorstep.plans.gold import GOLD_TABLE
from doorstep.plans.monthly_orders import MONTH, count_orders_by_month
from doorstep.schemas import DATE_PARTITION
from doorstep.storage.warehouse import Warehouse

QUICK_RESPONSE_SECONDS = 60

_DELAY = "first_response_time_delay_seconds"


def compute_contact_rates(warehouse: Warehouse) -> DataFrame:
    """Compute the daily and rolling 7-day share of orders with a conversation, per city.

    Queries the gold table by its catalog name in plain SQL, as an analyst or a dashboard tool would.
    """
    return warehouse.spark.sql(
        """
        WITH daily AS (
            SELECT city_code, p_creation_date,
                   count(*) AS num_orders,
                   count(num_messages_courier) AS num_contacted
            FROM IDENTIFIER(:gold)
            WHERE p_creation_date IS NOT NULL
            GROUP BY city_code, p_creation_date
        )
        SELECT *,
               num_contacted / num_orders AS contact_rate,
               sum(num_contacted) OVER last_week / sum(num_orders) OVER last_week AS contact_rate_7d
        FROM daily
        WINDOW last_week AS (PARTITION BY city_code ORDER BY p_creation_date RANGE 6 PRECEDING)
        """,
        args={"gold": warehouse.catalog_name(GOLD_TABLE)},
    )


def compute_contact_totals(gold: DataFrame) -> DataFrame:
    """Aggregate orders, conversations, messages and mean delay by city and month, with all subtotals.

    ``grain`` distinguishes a subtotal from a group whose city or month is null. The data is pre-aggregated at
    the finest grain so that the cube does not expand every gold row.
    """
    city_month_totals = gold.groupBy(
        "city_code", month_start(DATE_PARTITION).alias("order_month")
    ).agg(
        count("*").alias("num_orders"),
        count_if(has_conversation()).alias("num_contacted"),
        F.sum("num_messages_courier").alias("courier_messages"),
        F.sum("num_messages_customer").alias("customer_messages"),
        F.sum(_DELAY).alias("total_delay"),
        count(_DELAY).alias("num_delays"),
    )
    count_columns = [
        "num_orders",
        "num_contacted",
        "courier_messages",
        "customer_messages",
    ]
    totals = city_month_totals.cube("city_code", "order_month").agg(
        lit(["city_month", "city", "month", "total"])[grouping_id().cast("int")].alias(
            "grain"
        ),
        *[zeroifnull(F.sum(name)).alias(name) for name in count_columns],
        try_divide(F.sum("total_delay"), F.sum("num_delays")).alias(
            "avg_delay_seconds"
        ),
    )
    return totals.select(
        "grain", "city_code", "order_month", *count_columns, "avg_delay_seconds"
    )


def compute_delay_percentiles(gold: DataFrame) -> DataFrame:
    """Compute exact first response delay percentiles and the share of responses within a minute, per city."""
    quick_response_count = F.sum(
        when(col(_DELAY) <= QUICK_RESPONSE_SECONDS, col("frequency")).otherwise(0)
    )
    return (
        compute_cumulative_frequencies(gold, ["city_code"], _DELAY)
        .groupBy("city_code")
        .agg(
            F.sum("frequency").alias("num_delays"),
            *[
                nearest_rank_percentile(_DELAY, percent).alias(f"p{percent}_seconds")
                for percent in (50, 90, 99)
            ],
            (quick_response_count / F.sum("frequency")).alias("share_within_minute"),
        )
    )


def count_stages_by_first_sender(gold: DataFrame) -> DataFrame:
    """Count conversations by final order stage and first sender type."""
    sender_by_column = {
        "opened_by_courier": COURIER,
        "opened_by_customer": CUSTOMER,
        "opened_by_unidentified": UNIDENTIFIED,
    }
    stage_counts = (
        gold.filter(col("first_message_by").isNotNull())
        .groupBy("last_message_order_stage")
        .agg(
            *[
                count_if(col("first_message_by") == label).alias(name)
                for name, label in sender_by_column.items()
            ]
        )
    )
    num_conversations = sum(col(name) for name in sender_by_column)
    # Stages are free text and may have high cardinality, so use a scalar subquery for the total, not a window.
    total = stage_counts.agg(F.sum(num_conversations)).scalar()
    return stage_counts.withColumn("share_of_conversations", num_conversations / total)


def rank_slowest_responses(gold: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` orders by first response delay per city and month, breaking ties by lowest order id."""
    delays = gold.select(
        "city_code",
        month_start(DATE_PARTITION).alias("order_month"),
        "order_id",
        col(_DELAY).alias("delay_seconds"),
    )
    rank_window = Window.partitionBy("city_code", "order_month").orderBy(
        desc("delay_seconds"), "order_id"
    )
    # Spark applies the per-group limit within each input partition, which limits skew from large cities.
    return (
        delays.dropna(subset=["order_month", "delay_seconds"])
        .distinct()
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("city_code", "order_month", "place", "order_id", "delay_seconds")
    )


def compute_order_growth(descriptors: DataFrame) -> DataFrame:
    """Count orders per calendar month, including empty months, with a running total and month-over-month growth."""
    monthly_counts = (
        count_orders_by_month(descriptors)
        .groupBy(month_start(MONTH).alias("order_month"))
        .agg(F.sum("num_orders").alias("num_orders"))
    )
    # An unpartitioned window is safe here because there is only one row per month.
    month_window = Window.orderBy("order_month")
    previous_orders = col("previous_orders")
    return (
        fill_gaps(monthly_counts, "order_month", "num_orders", "month")
        .withColumn("running_total", F.sum("num_orders").over(month_window))
        .withColumn("previous_orders", lag("num_orders").over(month_window))
        .withColumn(
            "growth", try_divide(col("num_orders") - previous_orders, previous_orders)
        )
    )
