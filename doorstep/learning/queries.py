"""Queries that train and apply each model on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from doorstep.functions.clock import DayRange
from doorstep.learning import contact, delay, forecast, outliers, segments
from doorstep.sources.files import load_table, load_orders_and_messages
from doorstep.storage.scratch import checkpoint, new_scratch_path

HOLDOUT_START_DATE = date(2022, 12, 1)
FORECAST_HORIZON = DayRange(date(2022, 12, 18), date(2023, 1, 1))


def _split_by_time(df: DataFrame, time_column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` by time into training and holdout sets, checkpointing it so it is computed only once."""
    df = checkpoint(df)
    is_holdout = col(time_column) >= lit(HOLDOUT_START_DATE)
    return df.filter(~is_holdout), df.filter(is_holdout)


def predict_order_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted contact probability and actual label for each holdout order."""
    labelled_df = contact.label_orders(*load_orders_and_messages(spark, data_dir))
    train_df, holdout_df = _split_by_time(labelled_df, "creation_time")
    model_path = new_scratch_path(spark, "contact-model")
    contact.train_contact_model(train_df, model_path)
    return contact.predict_contact(holdout_df, model_path).select(
        "order_id", "contacted", "contact_probability"
    )


def predict_response_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual first response delay for each holdout conversation."""
    labelled_df = delay.label_conversation_starts(
        *load_orders_and_messages(spark, data_dir)
    )
    train_df, holdout_df = _split_by_time(labelled_df, "opened_at")
    model_path = new_scratch_path(spark, "delay-model")
    delay.train_delay_model(train_df, model_path)
    return delay.predict_delay(holdout_df, model_path).select(
        "order_id", "delay_seconds", "predicted_seconds"
    )


def forecast_city_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily order counts per city over a two-week horizon."""
    daily_counts = checkpoint(
        forecast.count_daily_city_orders(load_table(spark, data_dir, "delivery_orders"))
    )
    actuals = daily_counts.toDF("city_code", "forecast_date", "actual_orders")
    joined_df = forecast.forecast_orders(daily_counts, FORECAST_HORIZON).join(
        actuals, ["city_code", "forecast_date"], "left"
    )
    return joined_df.fillna(0, "actual_orders").select(
        *actuals.columns, "forecast_orders"
    )


def courier_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each courier's effect on the first response delay, controlling for customer effects."""
    return delay.estimate_courier_effects(load_table(spark, data_dir, "chat_messages"))


def conversation_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster conversations into five segments by duration and message count per sender type."""
    return segments.segment_conversations(load_table(spark, data_dir, "chat_messages"))


def contact_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the customer-courier chat graph."""
    return segments.find_user_components(load_table(spark, data_dir, "chat_messages"))


def unusual_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's anomaly score and main contributing signal."""
    sender_stats = checkpoint(
        outliers.aggregate_sender_behaviour(
            load_table(spark, data_dir, "chat_messages")
        )
    )
    return outliers.score_senders(sender_stats, outliers.fit_baselines(sender_stats))
