"""Anomaly detection for senders who behave like bots, spammers or broken apps.

Baselines are fitted separately for couriers, customers and unidentified senders. Senders are weighted
equally, so a single high-volume account cannot skew the baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    broadcast,
    col,
    count_distinct,
    greatest,
    hour,
    lit,
    log,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from doorstep.functions.clock import period_number
from doorstep.functions.senders import sender_type, sender_type_by_app
from doorstep.schemas import MESSAGE_COLUMNS

ANOMALY_THRESHOLD = 5.0

# Volume signals are anomalous when high, rate signals when they make up a large share of a sender's messages.
_VOLUME_SIGNALS = ("messages_per_order", "peak_per_minute")
_RATE_SIGNALS = ("repeated", "self_addressed", "wrong_app", "at_night")

_NIGHT_HOURS = (2, 5)
# Minimum standard deviation on the log scale. Prevents extreme z-scores in groups with near-zero variance.
_MIN_SPREAD = 0.4


def aggregate_sender_behaviour(messages: DataFrame) -> DataFrame:
    """Aggregate ``num_messages`` and the anomaly signals per ``sender_id`` and ``user_type``."""
    num_copies = col("count")
    signal_counts = {
        "repeated": num_copies - 1,
        "self_addressed": when(col("from_id") == col("to_id"), num_copies),
        "wrong_app": when(sender_type_by_app() != sender_type(), num_copies),
        "at_night": when(hour("message_sent_time").between(*_NIGHT_HOURS), num_copies),
    }
    sender_keys = ["sender_id", "user_type"]
    sender_messages = messages.filter(col("from_id").isNotNull()).withColumns(
        {"sender_id": col("from_id"), "user_type": sender_type()}
    )
    signals = (
        sender_messages.groupBy(*sender_keys, *MESSAGE_COLUMNS)
        .count()
        .groupBy(*sender_keys, period_number("message_sent_time", 60).alias("minute"))
        .agg(
            F.sum(num_copies).alias("num_messages"),
            *[F.sum(count).alias(name) for name, count in signal_counts.items()],
        )
        .groupBy(sender_keys)
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in ("num_messages", *signal_counts)
            ],
            F.max(when(col("minute").isNull(), 1).otherwise(col("num_messages"))).alias(
                "peak_per_minute"
            ),
        )
    )
    order_counts = sender_messages.groupBy(sender_keys).agg(
        count_distinct("order_id").alias("num_orders")
    )
    messages_per_order = col("num_messages") / greatest("num_orders", lit(1))
    return order_counts.join(signals, sender_keys).withColumn(
        "messages_per_order", messages_per_order
    )


def fit_baselines(sender_stats: DataFrame) -> DataFrame:
    """Compute per-``user_type`` baselines: log-scale median and standard deviation of volumes, and mean rates."""
    agg_exprs = []
    for name in _VOLUME_SIGNALS:
        agg_exprs.append(percentile_approx(log(name), 0.5).alias(f"usual_{name}"))
        agg_exprs.append(
            greatest(stddev_pop(log(name)), lit(_MIN_SPREAD)).alias(f"spread_{name}")
        )
    for name in _RATE_SIGNALS:
        smoothed_rate = (F.sum(col(name) / col("num_messages")) + 0.5) / (
            F.count("*") + 1
        )
        agg_exprs.append(smoothed_rate.alias(f"usual_{name}"))
    return sender_stats.groupBy("user_type").agg(*agg_exprs)


def _volume_z_score(name: str) -> Column:
    return greatest(
        (log(name) - col(f"usual_{name}")) / col(f"spread_{name}"), lit(0.0)
    )


def _rate_z_score(name: str) -> Column:
    """Return the z-score above the baseline rate. The arcsine transform stabilizes variance for small counts."""
    excess = asin(sqrt(col(name) / col("num_messages"))) - asin(sqrt(f"usual_{name}"))
    return greatest(2 * sqrt("num_messages") * excess, lit(0.0))


def score_senders(sender_stats: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add ``score`` (the L2 norm of all z-scores), ``main_signal`` (the largest contributor) and ``flagged``."""
    z_scores = {name: _volume_z_score(name) for name in _VOLUME_SIGNALS} | {
        name: _rate_z_score(name) for name in _RATE_SIGNALS
    }
    score = sqrt(sum(z**2 for z in z_scores.values()))
    top_signal = greatest(
        *[
            struct(z.alias("size"), lit(name).alias("name"))
            for name, z in z_scores.items()
        ]
    )
    # Safe to broadcast: there is one baseline row per sender type, so at most three.
    return sender_stats.join(broadcast(baselines), "user_type").select(
        *sender_stats.columns,
        score.alias("score"),
        when(score > 0, top_signal["name"]).alias("main_signal"),
        (score >= ANOMALY_THRESHOLD).alias("flagged"),
    )
