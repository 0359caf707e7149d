"""Workload reports: chat volume, concurrency, courier scorecards and customer cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hour,
    lit,
    min_by,
    months_between,
    posexplode,
    sequence,
    struct,
    weekday,
    when,
)

from doorstep.functions.clock import to_day, microsecond, month_start, seconds_between
from doorstep.functions.senders import (
    COURIER,
    CUSTOMER,
    UNIDENTIFIED,
    message_counts_by_sender_type,
    sent_by,
)
from doorstep.operators.conversations import (
    filter_timestamped_messages,
    select_participant_messages,
)
from doorstep.operators.percentiles import (
    nearest_rank_percentile,
    compute_cumulative_frequencies,
)
from doorstep.operators.sequences import COPIES, WindowOrdering, WindowFrame
from doorstep.storage.scratch import checkpoint

_SENT_AT = "message_sent_time"


def compute_weekly_load(messages: DataFrame) -> DataFrame:
    """Count messages and conversations in each of the week's 168 hours, for staffing. Monday is day 1."""
    hourly_counts = (
        messages.filter(col(_SENT_AT).isNotNull())
        .groupBy(
            (weekday(to_day(_SENT_AT)) + 1).alias("weekday_no"),
            hour(_SENT_AT).alias("hour_no"),
        )
        .agg(
            *message_counts_by_sender_type(),
            count_if(sent_by(UNIDENTIFIED)).alias("unidentified_messages"),
            count_distinct("order_id").alias("num_conversations"),
        )
    )
    hour_spine = (
        messages.sparkSession.range(1, 8, numPartitions=1)
        .select(col("id").cast("int").alias("weekday_no"))
        .withColumn("hour_no", explode(sequence(lit(0), lit(23))))
    )
    return hour_spine.join(hourly_counts, hour_spine.columns, "left").fillna(0)


def _get_interval_endpoints(messages: DataFrame, *keys: str) -> DataFrame:
    """Return two rows per group, with its first and last timestamps in ``at`` and ``is_end`` marking the last."""
    intervals = checkpoint(
        messages.groupBy(*keys).agg(
            array(F.min(_SENT_AT), F.max(_SENT_AT)).alias("span")
        )
    )
    endpoints = intervals.select(*keys, posexplode("span").alias("edge_no", "at"))
    return endpoints.select(*keys, "at", (col("edge_no") == 1).alias("is_end"))


def compute_peak_concurrency(messages: DataFrame) -> DataFrame:
    """Compute daily conversation starts, peak concurrency at those starts, and when the peak first occurred.

    A conversation is open from its first message to its last, inclusive. Concurrency is a running sum of
    starts minus ends, which avoids a self-join.
    """
    is_end, row_count = col("is_end"), col(COPIES)
    # End times are inclusive, so decrement the running count one microsecond later.
    effective_at = when(is_end, col("at") + microsecond()).otherwise(col("at"))
    endpoints = _get_interval_endpoints(
        filter_timestamped_messages(messages), "order_id"
    ).select(effective_at.alias("at"), is_end)
    ordering = WindowOrdering([], "at")
    concurrency = col("now_open")
    running_count = ordering.running(
        F.sum, when(is_end, -row_count).otherwise(row_count), WindowFrame.UNTIL_NOW
    )
    return (
        ordering.annotate(endpoints, now_open=running_count)
        .filter(~is_end)
        .groupBy(to_day("at").alias("start_date"))
        .agg(
            F.sum(row_count).alias("num_started"),
            F.max(concurrency).alias("peak_open"),
            min_by("at", struct(-concurrency, "at")).alias("peak_at"),
        )
    )


def _filter_messages_with_courier_id(messages: DataFrame) -> DataFrame:
    return filter_timestamped_messages(messages).filter(col("courier_id").isNotNull())


def find_overlapping_chats(messages: DataFrame) -> DataFrame:
    """Return chats that overlap others for the same courier, with overlap counts. Endpoints are inclusive.

    A chat's overlap count is the number of other chats that start by its end, minus those that end before its
    start. Both are running counts, which avoids a pairwise comparison of a busy courier's chats.
    """
    is_end = col("is_end")
    ordering = WindowOrdering(["courier_id"], "at", ties=["is_end"])
    endpoints = ordering.annotate(
        _get_interval_endpoints(
            _filter_messages_with_courier_id(messages), "courier_id", "order_id"
        ),
        starts=ordering.running(F.sum, (~is_end).cast("long"), WindowFrame.BEFORE),
        ends=ordering.running(F.sum, is_end.cast("long"), WindowFrame.BEFORE),
    )
    overlap_count = F.sum(when(is_end, col("starts")).otherwise(-col("ends"))) - 1
    return (
        endpoints.groupBy("courier_id", "order_id")
        .agg(
            F.min("at").alias("started_at"),
            F.max("at").alias("ended_at"),
            overlap_count.alias("num_overlapping"),
        )
        .filter(col("num_overlapping") > 0)
    )


def compute_courier_scorecards(messages: DataFrame) -> DataFrame:
    """Compute chat volume, answered customer messages and median wait time per courier.

    A customer message is answered by the courier's first message on that order with an equal or later timestamp.
    """
    chats = _filter_messages_with_courier_id(messages)
    volumes = chats.groupBy("courier_id").agg(
        count_distinct("order_id").alias("num_orders"), *message_counts_by_sender_type()
    )
    sender_type = col("user_type")
    ordering = WindowOrdering(["order_id", "courier_id"], _SENT_AT)
    answered_at = ordering.running(
        F.min, when(sender_type == COURIER, col(_SENT_AT)), WindowFrame.FROM_NOW
    )
    customer_messages = (
        ordering.annotate(
            select_participant_messages(chats, "courier_id"), answered_at=answered_at
        )
        .filter(sender_type == CUSTOMER)
        .withColumn("wait", seconds_between(_SENT_AT, "answered_at"))
    )
    wait_stats = (
        compute_cumulative_frequencies(
            customer_messages, ["courier_id"], "wait", weight=COPIES
        )
        .groupBy("courier_id")
        .agg(
            F.sum("frequency").alias("answered"),
            nearest_rank_percentile("wait", 50).alias("median_wait_seconds"),
        )
    )
    return (
        volumes.withColumnRenamed("courier_messages", "messages_sent")
        .join(wait_stats, "courier_id", "left")
        .fillna(0, "answered")
    )


def compute_cohort_retention(messages: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention rates, with cohorts defined by first message month."""
    active_months = (
        messages.filter(col(_SENT_AT).isNotNull() & sent_by(CUSTOMER))
        .select("customer_id", month_start(_SENT_AT).alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_later = (
        months_between("month", "cohort_month").cast("int").alias("months_later")
    )
    cohorts = active_months.groupBy("cohort_month", months_later).agg(
        count("*").alias("num_customers")
    )
    cohort_size = F.max("num_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("share", col("num_customers") / cohort_size)
