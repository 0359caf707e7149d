"""Entry points that run the data tests, profiles and audits on a directory of Parquet tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from doorstep.plans.bronze import extract_table, with_date_column
from doorstep.plans.monthly_orders import (
    COUNT_START_DATE,
    TEST_START_DATE,
    order_id_test,
)
from doorstep.quality import audits
from doorstep.quality.data_tests import run_tests
from doorstep.quality.freshness import SOURCE_FRESHNESS_RULES, check_freshness
from doorstep.quality.profile import profile_columns
from doorstep.quality.reconcile import compare_partitions
from doorstep.schemas import DATE_PARTITION
from doorstep.sources.files import ParquetSource, load_table, load_orders_and_messages
from doorstep.storage.warehouse import Warehouse

RUN_DATE = date(2023, 1, 1)


def source_not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null test on descriptor order ids, over its declared months and over all counted months."""
    tests = [
        order_id_test(start_date, name=str(start_date))
        for start_date in (TEST_START_DATE, COUNT_START_DATE)
    ]
    results = run_tests(partial(load_table, spark, data_dir), tests)
    return results.select(
        to_date("test_name").alias("scope_from"), "rows_checked", "failures", "status"
    )


def source_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all data tests on the three source tables."""
    tests = audits.source_tests("delivery_orders", "chat_messages", "order_descriptors")
    return run_tests(partial(load_table, spark, data_dir), tests).drop("rows_checked")


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the freshness of the three source tables as of the run date."""
    return check_freshness(
        partial(load_table, spark, data_dir), SOURCE_FRESHNESS_RULES, RUN_DATE
    )


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract orders to bronze and reconcile each date partition against the source."""
    warehouse = Warehouse.isolated(spark)
    table = extract_table(
        warehouse,
        ParquetSource(data_dir),
        "delivery_orders",
        partition_column="creation_time",
    )
    source = with_date_column(
        load_table(spark, data_dir, "delivery_orders"), "creation_time"
    )
    return compare_partitions(source, warehouse.read(table), DATE_PARTITION)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, skew and string length for every column of the orders and messages."""
    orders_profile, messages_profile = (
        profile_columns(load_table(spark, data_dir, table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in ("delivery_orders", "chat_messages")
    )
    return orders_profile.union(messages_profile)


def classify_sender_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the app-based sender type matches the id-based one."""
    return audits.compare_sender_labels(load_table(spark, data_dir, "chat_messages"))


def last_stage_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many conversations change stage when the last stage is used instead of the first."""
    return audits.compare_stage_rules(load_table(spark, data_dir, "chat_messages"))


def orders_descriptors_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly order counts between the orders and descriptors tables."""
    return audits.reconcile_months(
        load_table(spark, data_dir, "delivery_orders"),
        load_table(spark, data_dir, "order_descriptors"),
    )


def message_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily messages included in gold or excluded due to a missing order or an unidentified sender."""
    return audits.reconcile_message_counts(*load_orders_and_messages(spark, data_dir))


def conversation_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conversations without exactly one customer, courier and start flag, or with a self-addressed message."""
    return audits.find_inconsistent_conversations(
        load_table(spark, data_dir, "chat_messages")
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily orders and messages, flagging large deviations from the baseline for that weekday."""
    return audits.detect_volume_anomalies(*load_orders_and_messages(spark, data_dir))


def feed_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late, redelivered and out-of-order records in the message feed."""
    return audits.summarize_feed_lateness(load_table(spark, data_dir, "message_feed"))
