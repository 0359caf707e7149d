"""Conversation reports: message timelines, first replies, turns, sessions and stage transitions.

A single long-running order can hold a large share of all messages. To avoid skew, no window here spans the
whole of such a conversation; see :mod:`doorstep.operators.sequences`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    struct,
    when,
)

from doorstep.functions.clock import period_number, seconds, seconds_between
from doorstep.functions.senders import COURIER, CUSTOMER, sender_type
from doorstep.functions.text import normalize_code
from doorstep.operators.conversations import (
    first_message_agg,
    filter_timestamped_messages,
    select_participant_messages,
    filter_messages_with_order_id,
)
from doorstep.operators.sequences import (
    COPIES,
    WindowOrdering,
    WindowFrame,
    explode_copies,
)

SESSION_GAP_SECONDS = 1800

_SENT_AT = "message_sent_time"


def _explode_message_copies(merged: DataFrame) -> DataFrame:
    """Explode merged duplicates to one row per copy. For all but the last, ``following`` is the next copy."""
    following = when(col("copy_no") < col(COPIES), struct(_SENT_AT)).otherwise(
        col("following")
    )
    return explode_copies(merged).withColumn("following", following).drop("copy_no")


def timeline(messages: DataFrame) -> DataFrame:
    """Annotate each message with the first sender, the next message's time and the current and final stages.

    ``stage_so_far`` is the latest stage known at the message's time and ``final_stage`` is the latest in the
    whole conversation. Timestamp ties are broken by sender type, then by stage.
    """
    sent_at = col(_SENT_AT)
    stage = col("order_stage")
    labelled = filter_messages_with_order_id(messages).select(
        "order_id", sent_at, sender_type().alias("user_type"), stage
    )
    known_stage = when(stage.isNotNull(), struct(sent_at, stage))
    ordering = WindowOrdering(["order_id"], _SENT_AT, ties=["user_type", "order_stage"])
    annotated = ordering.annotate(
        labelled,
        unmerge=_explode_message_copies,
        opening=ordering.overall(F.min, struct(sent_at, "user_type")),
        following=ordering.following(struct(sent_at)),
        final=ordering.overall(F.max, known_stage),
        reached=ordering.running(F.max, known_stage, WindowFrame.UNTIL_NOW),
    )
    return annotated.select(
        *labelled.columns,
        col("opening.user_type").alias("first_message_by"),
        col("following")[_SENT_AT].alias("next_message_at"),
        col("reached.order_stage").alias("stage_so_far"),
        col("final.order_stage").alias("final_stage"),
    )


def first_replies(messages: DataFrame) -> DataFrame:
    """Compute each conversation's time to first reply and the number of messages sent before that reply.

    Unlike the gold table's delay, a second message from the same sender type is not a reply. Unidentified
    senders are ignored. If both participants' first messages share a timestamp, the courier is the initiator.
    """
    sent_at = col(_SENT_AT)
    user_type = col("user_type")
    ordering = WindowOrdering(["order_id"], _SENT_AT)
    annotated = ordering.annotate(
        select_participant_messages(messages),
        courier_has_written=ordering.running(
            F.max, user_type == COURIER, WindowFrame.UNTIL_NOW
        ),
        customer_has_written=ordering.running(
            F.max, user_type == CUSTOMER, WindowFrame.UNTIL_NOW
        ),
    )
    has_reply = col("courier_has_written") & col("customer_has_written")
    conversations = annotated.groupBy("order_id").agg(
        bool_and("courier_has_written").alias("courier_opened"),
        F.min(sent_at).alias("opened_at"),
        F.min(when(has_reply, sent_at)).alias("replied_at"),
        F.sum(when(has_reply, 0).otherwise(col(COPIES))).alias("messages_before_reply"),
    )
    return conversations.select(
        "order_id",
        when(col("courier_opened"), COURIER).otherwise(CUSTOMER).alias("opened_by"),
        "opened_at",
        "replied_at",
        seconds_between("opened_at", "replied_at").alias("reply_seconds"),
        "messages_before_reply",
    )


def turns(messages: DataFrame) -> DataFrame:
    """Group consecutive messages from one sender type into turns, with the wait since the previous turn ended."""
    ordering = WindowOrdering(["order_id"], _SENT_AT, ties=["user_type"])
    return ordering.runs(select_participant_messages(messages), "user_type").select(
        "order_id",
        col("run_no").alias("turn_no"),
        "user_type",
        "started_at",
        "ended_at",
        col("num_rows").alias("num_messages"),
        seconds_between("previous_ended_at", "started_at").alias("wait_seconds"),
    )


def sessionize_messages(
    messages: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group each order's messages into sessions separated by inactivity gaps longer than ``gap_seconds``.

    Messages in the same time bucket of that length always belong to the same session, so they are
    pre-aggregated to one row per bucket and the window only sorts those rows.
    """
    time_buckets = (
        filter_timestamped_messages(messages)
        .groupBy("order_id", period_number(_SENT_AT, gap_seconds).alias("period"))
        .agg(
            first_message_agg().alias("opening"),
            F.max(_SENT_AT).alias("ended_at"),
            count("*").alias("count"),
        )
    )
    bucket_window = Window.partitionBy("order_id").orderBy("period")
    is_new_session = col("opening.sent_at") > lag("ended_at").over(
        bucket_window
    ) + seconds(gap_seconds)
    return (
        time_buckets.withColumn("after_pause", is_new_session)
        .withColumn("session_no", count_if("after_pause").over(bucket_window) + 1)
        .groupBy("order_id", "session_no")
        .agg(
            F.min("opening")["sent_at"].alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("count").alias("num_messages"),
            F.min("opening")["sender"].alias("opened_by"),
        )
    )


def count_stage_transitions(messages: DataFrame) -> DataFrame:
    """Count occurrences and distinct orders for each stage transition, including backward transitions.

    Stages are normalized first, and timestamp ties are broken alphabetically by stage. ``share`` is the
    transition's fraction of all transitions with the same ``from_stage``.
    """
    stages = filter_timestamped_messages(messages).select(
        "order_id", _SENT_AT, normalize_code("order_stage").alias("to_stage")
    )
    ordering = WindowOrdering(["order_id"], _SENT_AT, ties=["to_stage"])
    stage_pairs = ordering.annotate(
        stages.dropna(), from_stage=ordering.previous(col("to_stage"))
    )
    transitions = (
        stage_pairs.filter(col("from_stage") != col("to_stage"))
        .groupBy("from_stage", "to_stage")
        .agg(
            count("*").alias("num_transitions"),
            count_distinct("order_id").alias("num_orders"),
        )
    )
    outgoing_total = F.sum("num_transitions").over(Window.partitionBy("from_stage"))
    return transitions.withColumn("share", col("num_transitions") / outgoing_total)
