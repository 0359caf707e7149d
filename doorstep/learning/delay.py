"""First response delay models: per-conversation predictions and per-courier effects.

Both use ``ln(1 + seconds)`` as the target, since delays range from zero to days.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expm1,
    greatest,
    hour,
    lit,
    log1p,
)

from doorstep.functions.text import normalize_code
from doorstep.learning.linear import score, train_and_save
from doorstep.operators.conversations import (
    first_message_agg,
    compute_response_delays,
    filter_timestamped_messages,
    filter_messages_with_order_id,
)
from doorstep.operators.ridge import crossed_effects

_FEATURES = ("city", "hour", "opened_by")
# L2 penalty: a city or hour with this many conversations has its observed effect shrunk by half.
_SHRINKAGE = 20.0

EFFECT_PENALTY = 5.0
# Tolerance on the log scale: every factor is within 0.9% of its exact value.
_EFFECT_TOLERANCE = 0.009


def get_conversation_starts(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the fields known at conversation start: ``opened_at``, ``opened_by`` and the order's ``city``."""
    conversation_starts = (
        filter_timestamped_messages(messages)
        .groupBy("order_id")
        .agg(
            first_message_agg()["sent_at"].alias("opened_at"),
            first_message_agg()["sender"].alias("opened_by"),
        )
    )
    order_cities = (
        filter_messages_with_order_id(orders)
        .groupBy("order_id")
        .agg(F.min(normalize_code("city_code")).alias("city"))
    )
    return conversation_starts.join(order_cities, "order_id", "left")


def label_conversation_starts(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the :func:`get_conversation_starts` rows that got a response, labelled with ``delay_seconds``."""
    return get_conversation_starts(orders, messages).join(
        compute_response_delays(messages).drop("started_at"), "order_id"
    )


def _with_features(conversation_starts: DataFrame) -> DataFrame:
    return conversation_starts.withColumn("hour", hour("opened_at"))


def train_delay_model(labelled_df: DataFrame, path: str) -> None:
    """Train and save a ridge regression on city, hour and first sender from :func:`label_conversation_starts`."""
    weighted_df = (
        _with_features(labelled_df)
        .groupBy(*_FEATURES)
        .agg(avg(log1p("delay_seconds")).alias("label"), count("*").alias("weight"))
    )
    train_and_save(LinearRegression(), weighted_df, _FEATURES, [0.0], _SHRINKAGE, path)


def predict_delay(conversation_starts: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_seconds`` to the output of :func:`get_conversation_starts` using the saved model."""
    predicted_seconds = greatest(expm1("prediction"), lit(0.0))
    return score(_with_features(conversation_starts), path).select(
        *conversation_starts.columns, predicted_seconds.alias("predicted_seconds")
    )


def estimate_courier_effects(
    messages: DataFrame, penalty: float = EFFECT_PENALTY
) -> DataFrame:
    """Estimate each courier's ``delay_factor``, a multiplier on the typical response delay.

    Customer effects are fitted jointly to control for slow customers. The penalty shrinks factors based on few
    orders toward 1. An order with multiple couriers or customers is attributed to the smallest id.
    """
    participants = (
        filter_messages_with_order_id(messages)
        .groupBy("order_id")
        .agg(
            F.min("courier_id").alias("courier_id"),
            F.min("customer_id").alias("customer_id"),
        )
    )
    delays = (
        participants.dropna()
        .join(compute_response_delays(messages), "order_id")
        .withColumn("y", log1p("delay_seconds"))
    )
    effects = crossed_effects(
        delays, "courier_id", "customer_id", "y", penalty, _EFFECT_TOLERANCE
    )
    return effects.select(
        "courier_id",
        col("num_rows").alias("num_orders"),
        exp("effect").alias("delay_factor"),
    )
