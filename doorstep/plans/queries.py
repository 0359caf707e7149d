"""Batch jobs that run end to end on a directory of Parquet tables, each in an isolated warehouse."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from doorstep.functions.clock import month_start
from doorstep.functions.senders import sender_type
from doorstep.operators.changes import with_order_version
from doorstep.operators.conversations import (
    match_orders_and_conversations,
    join_orders_with_conversations,
    summarize_conversations,
)
from doorstep.plans import bronze, silver
from doorstep.plans.builds import build
from doorstep.plans.daily_run import run_daily
from doorstep.plans.deliveries import apply_delivery, merge_late_messages
from doorstep.plans.gold import GOLD_TABLE, build_gold
from doorstep.plans.monthly_orders import (
    MONTH,
    SOURCE,
    SOURCE_TABLE,
    TRIAL_ROW_LIMIT,
    count_orders_by_month,
    monthly_orders_project,
)
from doorstep.sources.files import (
    ParquetSource,
    load_table,
    load_orders_and_messages,
    table_path,
)
from doorstep.storage.warehouse import Warehouse

ROUTED_TARGETS = (
    "production",
    "production-sandbox",
    "development-sandbox",
    "localhost",
    "staging",
)
DELIVERY_CUTOFF_DATES = (date(2022, 10, 1), date(2022, 12, 1))
BENCHMARK_COUNT_START_DATE = date(1998, 1, 1)


def _extract_to_bronze(
    spark: SparkSession, data_dir: str, table: str, **options: str
) -> tuple[Warehouse, str]:
    warehouse = Warehouse.isolated(spark)
    return warehouse, bronze.extract_table(
        warehouse, ParquetSource(data_dir), table, **options
    )


def extract_orders_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest orders into bronze, partitioned by creation date, and return the table."""
    warehouse, table = _extract_to_bronze(
        spark, data_dir, "delivery_orders", partition_column="creation_time"
    )
    return warehouse.read(table)


def extract_messages_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest chat messages into bronze, partitioned by sent date, and return the table."""
    warehouse, table = _extract_to_bronze(
        spark, data_dir, "chat_messages", partition_column="message_sent_time"
    )
    return warehouse.read(table)


def extract_unpartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``reporting.order_descriptors`` into an unpartitioned bronze table and return it."""
    warehouse, table = _extract_to_bronze(
        spark, data_dir, "order_descriptors", schema="reporting"
    )
    return warehouse.read(table)


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze orders after applying the order feed's inserts, updates and deletes."""
    warehouse, table = _extract_to_bronze(
        spark, data_dir, "delivery_orders", partition_column="creation_time"
    )
    bronze.upsert_orders(warehouse, load_table(spark, data_dir, "order_feed"), table)
    return warehouse.read(table)


def messages_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bronze message counts before and after appending new messages from the feed."""
    warehouse, table = _extract_to_bronze(
        spark, data_dir, "chat_messages", partition_column="message_sent_time"
    )
    return bronze.append_new_messages(
        warehouse, load_table(spark, data_dir, "message_feed"), table
    )


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return silver orders, with one cleaned row per order."""
    warehouse = Warehouse.isolated(spark)
    silver.refine_orders(warehouse, load_table(spark, data_dir, "delivery_orders"))
    return warehouse.read(silver.SILVER_ORDERS)


def silver_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return silver messages: cleaned, deduplicated and labelled with sender type."""
    warehouse = Warehouse.isolated(spark)
    silver.refine_messages(warehouse, load_table(spark, data_dir, "chat_messages"))
    return warehouse.read(silver.SILVER_MESSAGES)


def order_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the SCD Type 2 history: every order version in the feed, with its validity interval."""
    warehouse = Warehouse.isolated(spark)
    silver.write_order_history(warehouse, load_table(spark, data_dir, "order_feed"))
    return warehouse.read(silver.ORDER_HISTORY)


def messages_with_order_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each message feed record to its order's city and creation time as of the time it was sent."""
    messages = load_table(spark, data_dir, "message_feed")
    labelled = messages.select(
        "feed_offset", "order_id", "message_sent_time", sender_type().alias("user_type")
    )
    return with_order_version(
        labelled, "message_sent_time", order_history_snapshot(spark, data_dir)
    )


def create_gold_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse, register the orders and messages in ``data_dir`` as bronze, and build gold from them."""
    warehouse = Warehouse.isolated(spark)
    warehouse.register(bronze.BRONZE_ORDERS, table_path(data_dir, "delivery_orders"))
    warehouse.register(bronze.BRONZE_MESSAGES, table_path(data_dir, "chat_messages"))
    build_gold(warehouse)
    return warehouse


def conversation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the gold table: every order with its conversation metrics."""
    return create_gold_warehouse(spark, data_dir).read(GOLD_TABLE)


def conversation_metrics_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold rows that report the first message's stage as the last, for comparison with legacy gold tables."""
    return join_orders_with_conversations(
        *load_orders_and_messages(spark, data_dir), stage="first"
    )


def conversation_metrics_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold rows for all orders, plus conversations with no matching order."""
    return match_orders_and_conversations(
        *load_orders_and_messages(spark, data_dir), keep="both"
    )


def conversations_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold rows for all conversations, matched to an order or not. Orders without messages are excluded."""
    return match_orders_and_conversations(
        *load_orders_and_messages(spark, data_dir), keep="conversations"
    )


def conversation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-conversation metrics from the messages alone."""
    return summarize_conversations(load_table(spark, data_dir, "chat_messages"))


def medallion_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after a daily run that extracts both tables to bronze and builds gold directly from them."""
    warehouse = Warehouse.isolated(spark)
    run_daily(warehouse, ParquetSource(data_dir))
    return warehouse.read(GOLD_TABLE)


def gold_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after a daily run through all three layers."""
    warehouse = Warehouse.isolated(spark)
    run_daily(warehouse, ParquetSource(data_dir), through_silver=True)
    return warehouse.read(GOLD_TABLE)


def gold_late_message_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline, merge late-arriving messages from the feed, and return gold."""
    warehouse = Warehouse.isolated(spark)
    run_daily(warehouse, ParquetSource(data_dir))
    merge_late_messages(warehouse, load_table(spark, data_dir, "message_feed"))
    return warehouse.read(GOLD_TABLE)


def medallion_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers, apply both feeds to them in three incremental batches, and return gold."""
    warehouse = Warehouse.isolated(spark)
    run_daily(warehouse, ParquetSource(data_dir), through_silver=True)
    batch_id_col = sum(
        (col("received_at") >= lit(cutoff)).cast("int")
        for cutoff in DELIVERY_CUTOFF_DATES
    )
    feeds = [
        load_table(spark, data_dir, feed) for feed in ("order_feed", "message_feed")
    ]
    for batch_id in range(len(DELIVERY_CUTOFF_DATES) + 1):
        apply_delivery(
            warehouse, *[feed.filter(batch_id_col == batch_id) for feed in feeds]
        )
    return warehouse.read(GOLD_TABLE)


def create_descriptors_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with the order descriptors in ``data_dir`` registered as the monthly models' source."""
    warehouse = Warehouse.isolated(spark)
    warehouse.register(SOURCE_TABLE, table_path(data_dir, SOURCE))
    return warehouse


def publish_monthly_orders(warehouse: Warehouse) -> DataFrame:
    """Build all monthly models and return the published counts, or an empty DataFrame if the source test fails."""
    project = monthly_orders_project()
    if build(warehouse, project).succeeded:
        return warehouse.read(project.table("published"))
    return count_orders_by_month(warehouse.read(SOURCE_TABLE)).filter(lit(False))


def monthly_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a trial build of the internal model only, with a row limit and no source test."""
    warehouse = create_descriptors_warehouse(spark, data_dir)
    project = monthly_orders_project(row_limit=TRIAL_ROW_LIMIT)
    build(warehouse, project, select=["internal"], test_sources=False)
    return warehouse.read(project.table("internal"))


def monthly_orders_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily build (source test, internal model, published model) and return the published counts."""
    return publish_monthly_orders(create_descriptors_warehouse(spark, data_dir))


def sum_monthly_orders(counts: DataFrame) -> DataFrame:
    """Sum the monthly counts into a single ``total_orders`` row."""
    return counts.agg(zeroifnull(F.sum("num_orders")).alias("total_orders"))


def monthly_orders_target_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output schema name and total order count for each target and model."""
    warehouse = create_descriptors_warehouse(spark, data_dir)
    project = monthly_orders_project(published_schema=" shared ")
    for target in ROUTED_TARGETS:
        build(warehouse, project, target, test_sources=False)

    def summarize_model(target: str, model: str) -> DataFrame:
        table = project.table(model, target)
        return sum_monthly_orders(warehouse.read(table)).select(
            lit(target).alias("target_name"),
            lit(model).alias("model_name"),
            lit(table.split(".")[0]).alias("schema_name"),
            "total_orders",
        )

    summaries = [
        summarize_model(target, model.name)
        for target in ROUTED_TARGETS
        for model in project.models
    ]
    return reduce(DataFrame.union, summaries)


def shared_orders_monthly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly order counts from a second source, the TPC-H ``orders`` table."""
    descriptors = load_table(spark, data_dir, "orders").select(
        month_start("o_orderdate").alias(MONTH)
    )
    return count_orders_by_month(descriptors, BENCHMARK_COUNT_START_DATE)
