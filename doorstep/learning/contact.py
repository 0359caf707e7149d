"""Predict at order creation whether the customer and courier will need to chat."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, hour, lit

from doorstep.functions.text import normalize_code
from doorstep.learning.linear import score, train_and_save
from doorstep.operators.conversations import filter_messages_with_order_id
from doorstep.operators.orders import deduplicate_orders

_FEATURES = ("city", "hour")
# L2 penalty: the precision of a prior on city and hour coefficients with a standard deviation of 0.5 in log odds.
_SHRINKAGE = 4.0


def label_orders(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Keep the earliest row per order and add a ``contacted`` label, true if the order has any message."""
    contacted_orders = (
        filter_messages_with_order_id(messages)
        .select("order_id")
        .distinct()
        .withColumn("contacted", lit(True))
    )
    return (
        deduplicate_orders(orders)
        .join(contacted_orders, "order_id", "left")
        .fillna(False, "contacted")
    )


def _with_features(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {"city": normalize_code("city_code"), "hour": hour("creation_time")}
    )


def train_contact_model(labelled_df: DataFrame, path: str) -> None:
    """Train and save a logistic regression on city and hour of day, using the output of :func:`label_orders`."""
    label = col("contacted").cast("double").alias("label")
    weighted_df = (
        _with_features(labelled_df)
        .groupBy(*_FEATURES, label)
        .agg(count("*").alias("weight"))
    )
    train_and_save(
        LogisticRegression(), weighted_df, _FEATURES, [0.0, 1.0], _SHRINKAGE, path
    )


def predict_contact(orders: DataFrame, path: str) -> DataFrame:
    """Add ``contact_probability`` from the saved model, which uses only ``city_code`` and ``creation_time``."""
    probability = vector_to_array(col("probability"))[1]
    return score(_with_features(orders), path).select(
        *orders.columns, probability.alias("contact_probability")
    )
