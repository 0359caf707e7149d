"""Message feed ingestion: decoding raw payloads and deduplicating redelivered messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from doorstep.functions.arrival import is_early, is_late, is_on_time
from doorstep.functions.clock import to_day
from doorstep.schemas import DATE_PARTITION, MESSAGE_COLUMNS, MESSAGE_SCHEMA
from doorstep.sources.payloads import decode_payloads
from doorstep.streaming.feeds import (
    EVENT_TIME,
    deduplicate_stream,
    is_end_marker,
    select_on_time_events,
)
from doorstep.streaming.runner import SKIP_EMPTY_BATCHES_CONF, StreamRunner

LANDED_PAYLOADS = "bronze.landed_payloads"
DECODED_MESSAGES = "bronze.feed_chat_messages"
PAYLOADS_QUARANTINE = "quarantine.message_payloads"
DISTINCT_MESSAGES = "silver.feed_messages"
UNTIMELY_MESSAGES_QUARANTINE = "quarantine.untimely_messages"


def land_payloads(runner: StreamRunner, payloads: DataFrame) -> list[StreamingQuery]:
    """Decode valid payloads into bronze, including late and duplicate ones, and quarantine invalid ones unmodified.

    A single query parses each payload once and commits valid and invalid rows together, to one table partitioned by
    validity and day. The bronze messages and the quarantine are views over those partitions.
    """
    decoded_df = decode_payloads(payloads.filter(~is_end_marker()), MESSAGE_SCHEMA)
    is_valid = col("reason").isNull()
    partition_columns = {
        "is_valid": is_valid,
        DATE_PARTITION: when(is_valid, to_day("message_sent_time")),
    }
    landing_df = decoded_df.withColumns(
        {"payload": when(~is_valid, col("payload")), **partition_columns}
    )
    query = runner.append(landing_df, LANDED_PAYLOADS, *partition_columns)
    for view, columns, predicate in (
        (DECODED_MESSAGES, [*MESSAGE_COLUMNS, DATE_PARTITION], "is_valid"),
        (PAYLOADS_QUARANTINE, ["payload", "reason"], "NOT is_valid"),
    ):
        source = f"{runner.warehouse.catalog_name(LANDED_PAYLOADS)} WHERE {predicate}"
        runner.warehouse.create_view(
            view, f"SELECT feed_offset, received_at, {', '.join(columns)} FROM {source}"
        )
    return [query]


def deduplicate_messages(
    runner: StreamRunner, messages: DataFrame
) -> list[StreamingQuery]:
    """Append deduplicated on-time messages, and quarantine records that are not on time with a reason.

    A message stays in the state store only while a duplicate could still arrive on time.
    """
    deduped_df = deduplicate_stream(
        select_on_time_events(messages, "message_sent_time", *MESSAGE_COLUMNS)
    ).drop(EVENT_TIME)
    sent_at = col("message_sent_time")
    reason = (
        when(is_early(sent_at), "early")
        .when(is_late(sent_at), "late")
        .otherwise("no time")
    )
    quarantine_df = messages.filter(~is_on_time(sent_at) & ~is_end_marker()).withColumn(
        "reason", reason
    )
    # No output waits for the watermark, so skip the no-data batches that would only evict state.
    runner = runner.with_settings(SKIP_EMPTY_BATCHES_CONF)
    return [
        runner.append_batches(
            deduped_df, DISTINCT_MESSAGES, MESSAGE_SCHEMA.toDDL(), mode="update"
        ),
        runner.append(quarantine_df, UNTIMELY_MESSAGES_QUARANTINE),
    ]
