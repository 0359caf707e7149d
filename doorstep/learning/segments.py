"""Conversation clustering and connected components of the user chat graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import log1p

from doorstep.functions.clock import seconds_between
from doorstep.functions.senders import message_counts_by_sender_type
from doorstep.operators.components import connected_components
from doorstep.operators.conversations import filter_timestamped_messages
from doorstep.operators.kmeans import fit_centroids, nearest_centroid
from doorstep.storage.scratch import checkpoint

_FEATURES = ("courier_messages", "customer_messages", "duration_seconds")


def segment_conversations(messages: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each conversation's courier and customer message counts, duration and assigned ``segment``.

    Segments are k-means clusters on ``ln(1 + x)`` of these three features, numbered from least to most active.
    """
    duration = seconds_between(F.min("message_sent_time"), F.max("message_sent_time"))
    conversations = checkpoint(
        filter_timestamped_messages(messages)
        .groupBy("order_id")
        .agg(*message_counts_by_sender_type(), duration.alias("duration_seconds"))
    )
    log_features = {f"log_{name}": log1p(name) for name in _FEATURES}
    features_df = conversations.withColumns(log_features)
    centroids = fit_centroids(features_df, list(log_features), num_segments)
    return features_df.select(
        *conversations.columns,
        nearest_centroid(list(log_features), centroids).alias("segment"),
    )


def find_user_components(messages: DataFrame) -> DataFrame:
    """Return each customer and courier with the minimum user id and size of their connected component.

    No chat spans two components, so each component can be assigned independently to an experiment arm.
    """
    return connected_components(
        messages.select("customer_id", "courier_id")
    ).withColumnRenamed("node", "user_id")
