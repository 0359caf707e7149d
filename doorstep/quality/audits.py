"""Data quality audits for dropped rows, cross-table discrepancies and feed or extract anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from doorstep.functions.arrival import is_early, is_late, is_on_time
from doorstep.functions.clock import to_day, month_start
from doorstep.functions.senders import (
    UNIDENTIFIED,
    sender_type,
    sender_type_by_app,
    sent_by,
)
from doorstep.operators.calendar import fill_gaps
from doorstep.operators.conversations import (
    conversation_stage_agg,
    filter_timestamped_messages,
    filter_messages_with_order_id,
)
from doorstep.operators.joins import lookup_join
from doorstep.operators.sequences import WindowOrdering, WindowFrame
from doorstep.quality.data_tests import (
    DataTest,
    RelationshipTest,
    RowTest,
    UniqueTest,
    not_null,
)
from doorstep.schemas import DATE_PARTITION, MESSAGE_COLUMNS
from doorstep.storage.scratch import checkpoint

BASELINE_DAYS_BACK = (7, 14, 21, 28)
ANOMALY_FACTOR = 2


def source_tests(
    orders_table: str, messages_table: str, descriptors_table: str
) -> list[DataTest]:
    """Return the data tests for the three source tables, given their names."""
    return [
        not_null("orders_id_not_null", orders_table, "order_id"),
        not_null("orders_time_not_null", orders_table, "creation_time"),
        UniqueTest("orders_id_unique", orders_table, "order_id"),
        not_null("messages_id_not_null", messages_table, "order_id"),
        not_null("messages_time_not_null", messages_table, "message_sent_time"),
        RelationshipTest(
            "messages_order_exists", messages_table, "order_id", parent=orders_table
        ),
        RowTest(
            "messages_sender_known",
            messages_table,
            "(from_id IN (courier_id, customer_id)) IS NOT TRUE",
        ),
        UniqueTest("descriptors_id_unique", descriptors_table, "order_id"),
        RowTest(
            "descriptors_first_of_month",
            descriptors_table,
            "dayofmonth(p_creation_month) <> 1",
        ),
    ]


def compare_sender_labels(messages: DataFrame) -> DataFrame:
    """Count messages by app and sender type, and flag whether the app-based and id-based types match."""
    counts = messages.groupBy(
        "sender_app_type", sender_type().alias("type_by_id")
    ).count()
    return counts.select(
        "sender_app_type",
        "type_by_id",
        sender_type_by_app().alias("type_by_app"),
        (sender_type_by_app() == col("type_by_id")).alias("agrees"),
        col("count").alias("num_messages"),
    )


def compare_stage_rules(messages: DataFrame) -> DataFrame:
    """Count conversations by first stage (which older gold tables reported) and last stage."""
    stages = (
        filter_messages_with_order_id(messages)
        .groupBy("order_id")
        .agg(
            conversation_stage_agg("first")["order_stage"].alias("stage_as_written"),
            conversation_stage_agg("last")["order_stage"].alias("stage_intended"),
        )
    )
    changed = ~col("stage_as_written").eqNullSafe(col("stage_intended"))
    stage_pairs = stages.groupBy(
        "stage_as_written", "stage_intended", changed.alias("changed")
    )
    return stage_pairs.agg(count("*").alias("num_conversations"))


def reconcile_months(orders: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Count order ids by their month in each table, to explain differences in the monthly totals.

    ``outcome`` is 'orders_only', 'descriptors_only', 'same' or 'different'. Duplicate ids within a table use
    their earliest month.
    """
    order_months = orders.select(
        "order_id",
        month_start("creation_time").alias("month"),
        lit(True).alias("is_order"),
    )
    descriptor_months = descriptors.select("order_id", "p_creation_month", lit(False))
    is_order = col("is_order")
    months_by_id = (
        filter_messages_with_order_id(order_months.union(descriptor_months))
        .groupBy("order_id")
        .agg(
            F.min(when(is_order, col("month"))).alias("orders_month"),
            F.min(when(~is_order, col("month"))).alias("descriptor_month"),
            bool_and(is_order).alias("orders_only"),
            bool_and(~is_order).alias("descriptors_only"),
        )
    )
    outcome = (
        when(col("orders_only"), "orders_only")
        .when(col("descriptors_only"), "descriptors_only")
        .when(col("orders_month").eqNullSafe(col("descriptor_month")), "same")
        .otherwise("different")
    )
    groups = months_by_id.groupBy(
        outcome.alias("outcome"), "orders_month", "descriptor_month"
    )
    return groups.agg(count("*").alias("num_orders"))


def reconcile_message_counts(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Break down daily message counts into those counted in gold and the three exclusion reasons.

    ``no_order_id``, ``unknown_order``, ``counted`` and ``unidentified`` sum to ``num_messages``.
    ``before_order`` is a separate count of messages sent before their order was created.
    """
    known_orders = (
        filter_messages_with_order_id(orders)
        .groupBy("order_id")
        .agg(F.min("creation_time").alias("created_at"), lit(True).alias("is_known"))
    )
    projected = messages.select(
        "order_id", "message_sent_time", sent_by(UNIDENTIFIED).alias("is_unidentified")
    )
    is_known = col("is_known").isNotNull()
    is_unidentified = col("is_unidentified")
    return (
        lookup_join(projected, known_orders, ["order_id"])
        .groupBy(to_day("message_sent_time").alias("sent_date"))
        .agg(
            count("*").alias("num_messages"),
            count_if(col("order_id").isNull()).alias("no_order_id"),
            count_if(col("order_id").isNotNull() & ~is_known).alias("unknown_order"),
            count_if(is_known & ~is_unidentified).alias("counted"),
            count_if(is_known & is_unidentified).alias("unidentified"),
            count_if(col("message_sent_time") < col("created_at")).alias(
                "before_order"
            ),
        )
    )


def find_inconsistent_conversations(messages: DataFrame) -> DataFrame:
    """Find conversations without exactly one customer, courier and start flag, or with a self-addressed message.

    Rows are deduplicated, so a redelivered opening message is not counted twice.
    """
    order_messages = filter_messages_with_order_id(messages)
    customer_counts = order_messages.groupBy("order_id").agg(
        count_distinct("customer_id").alias("num_customers")
    )
    courier_counts = order_messages.groupBy("order_id").agg(
        count_distinct("courier_id").alias("num_couriers")
    )
    is_chat_start = col("chat_started_by_message")
    is_self_addressed = col("from_id") == col("to_id")
    # Filter first so that full-row deduplication only runs on the few messages counted here.
    flag_counts = (
        order_messages.filter(is_chat_start | is_self_addressed)
        .select(*MESSAGE_COLUMNS)
        .distinct()
        .groupBy("order_id")
        .agg(
            count_if(is_chat_start).alias("start_flags"),
            count_if(is_self_addressed).alias("self_addressed"),
        )
    )
    counts = (
        customer_counts.join(courier_counts, "order_id")
        .join(flag_counts, "order_id", "left")
        .fillna(0)
    )
    return counts.filter(
        "num_customers <> 1 OR num_couriers <> 1 OR start_flags <> 1 OR self_addressed > 0"
    )


def detect_volume_anomalies(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare each table's daily row count with the mean for the same weekday over the previous four weeks.

    ``verdict`` is 'high' above twice that baseline, 'low' below half of it, 'normal' in between and
    'unknown' during a table's first four weeks. Days with no rows are included, since they are the worst case.
    """
    row_dates = orders.select(
        lit("delivery_orders").alias("table_name"),
        to_day("creation_time").alias(DATE_PARTITION),
    ).union(messages.select(lit("chat_messages"), to_day("message_sent_time")))
    daily_counts = (
        row_dates.dropna()
        .groupBy("table_name", DATE_PARTITION)
        .agg(count("*").alias("num_rows"))
    )
    date_window = Window.partitionBy("table_name").orderBy(DATE_PARTITION)
    lagged_counts = [
        lag("num_rows", days_back).over(date_window) for days_back in BASELINE_DAYS_BACK
    ]
    num_rows = col("num_rows")
    baseline = col("baseline")
    verdict = (
        when(baseline.isNull(), "unknown")
        .when(num_rows > baseline * ANOMALY_FACTOR, "high")
        .when(num_rows < baseline / ANOMALY_FACTOR, "low")
        .otherwise("normal")
    )
    series = fill_gaps(
        daily_counts, DATE_PARTITION, "num_rows", "day", keys=["table_name"]
    )
    return series.withColumn(
        "baseline", sum(lagged_counts) / len(lagged_counts)
    ).withColumn("verdict", verdict)


def _flag_out_of_order(records: DataFrame) -> DataFrame:
    """Add ``out_of_order``, true when another message for the same order was sent later but arrived earlier."""
    keys = ["order_id", "message_sent_time"]
    arrival_bounds = checkpoint(
        filter_timestamped_messages(records)
        .groupBy(keys)
        .agg(
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
        )
    )
    ordering = WindowOrdering(["order_id"], "message_sent_time")
    arrival_bounds = ordering.annotate(
        arrival_bounds,
        overtaken_at=ordering.running(F.min, "first_arrival", WindowFrame.AFTER),
    )
    out_of_order = arrival_bounds.filter(
        col("overtaken_at") < col("last_arrival")
    ).select(*keys, "overtaken_at")
    joined = lookup_join(records.select(*keys, "arrival"), out_of_order, keys)
    return joined.withColumn("out_of_order", col("overtaken_at") < col("arrival"))


def summarize_feed_lateness(message_feed: DataFrame) -> DataFrame:
    """Count early, on-time, late, redelivered and out-of-order records per arrival date.

    Use these metrics to choose the allowed lateness for the streaming jobs.
    """
    records = message_feed.withColumn("arrival", struct("received_at", "feed_offset"))
    sent_at = col("message_sent_time")
    daily_counts = (
        _flag_out_of_order(records)
        .withColumn("received_at", col("arrival.received_at"))
        .groupBy(to_day("received_at").alias("received_date"))
        .agg(
            count("*").alias("num_records"),
            count_if(sent_at.isNull()).alias("no_time"),
            count_if(is_early(sent_at)).alias("early"),
            count_if(is_on_time(sent_at)).alias("on_time"),
            count_if(is_late(sent_at)).alias("late"),
            count_if("out_of_order").alias("out_of_order"),
        )
    )
    first_arrivals = (
        message_feed.groupBy(*MESSAGE_COLUMNS)
        .agg(to_day(F.min("received_at")).alias("received_date"))
        .groupBy("received_date")
        .agg(count("*").alias("first_arrivals"))
    )
    redelivered = (col("num_records") - zeroifnull("first_arrivals")).alias(
        "redelivered"
    )
    return daily_counts.join(first_arrivals, "received_date", "left").select(
        "received_date",
        "num_records",
        "no_time",
        "early",
        "on_time",
        "late",
        redelivered,
        "out_of_order",
    )
