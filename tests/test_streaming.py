"""Tests for streaming behavior across micro-batches: output timing, quarantined records and restart recovery."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from doorstep.plans.bronze import BRONZE_ORDERS
from doorstep.plans.gold import GOLD_TABLE
from doorstep.plans.sql import conversation_summary_sql
from doorstep.schemas import (
    DATE_PARTITION,
    MESSAGE_FEED_SCHEMA,
    ORDER_FEED_SCHEMA,
    ORDER_SCHEMA,
    PAYLOAD_FEED_SCHEMA,
)
from doorstep.sources.files import load_table, table_path
from doorstep.streaming import current, ingest, sql, upserts, windows
from doorstep.streaming.feeds import FeedFolder
from doorstep.streaming.replay import replay
from doorstep.streaming.runner import BATCH_ID, StreamRunner, await_all
from tests.support import (
    COURIER_ID,
    assert_matches_sql,
    parse_timestamp,
    to_multiset,
    change,
    fail_once,
    create_df,
    message,
    order,
    run_sql,
)


class ScheduledJob:
    """Test harness that gives a streaming job its own feeds and restarts it each time records are published."""

    def __init__(self, warehouse, job, *feed_schemas):
        self.job = job
        self.runner = StreamRunner(warehouse, f"{warehouse.root}/checkpoints")
        self.feeds = [
            FeedFolder(warehouse.spark, f"{warehouse.root}/feed-{index}", schema)
            for index, schema in enumerate(feed_schemas)
        ]

    def deliver(self, *records_per_feed):
        for feed, records in zip(self.feeds, records_per_feed, strict=True):
            feed.publish(create_df(feed.spark, records, feed.schema))
        self.restart()

    def restart(self):
        await_all(self.job(self.runner, *[feed.stream() for feed in self.feeds]))


def make_feed_record(chat_message: dict, received_at: str | None = None) -> dict:
    """Wrap a message in a feed record. The arrival time defaults to the time the message was sent."""
    return {
        **chat_message,
        "feed_offset": 1,
        "received_at": parse_timestamp(received_at)
        or chat_message["message_sent_time"],
    }


def test_payloads_are_routed_to_bronze_or_quarantined_intact_exactly_once(warehouse):
    job = ScheduledJob(warehouse, ingest.land_payloads, PAYLOAD_FEED_SCHEMA)
    # The second payload is intentionally truncated.
    payloads = [
        '{"order_id": 1, "message_sent_time": "2022-10-03T08:00:00"}',
        '{"order_id": 2, "mess',
    ]
    job.deliver(
        [
            {
                "feed_offset": offset,
                "received_at": parse_timestamp("09:00"),
                "payload": text,
            }
            for offset, text in enumerate(payloads)
        ]
    )
    job.restart()
    assert to_multiset(
        warehouse.read(ingest.DECODED_MESSAGES).select("order_id", DATE_PARTITION)
    ) == to_multiset([(1, date(2022, 10, 3))])
    assert to_multiset(warehouse.read(ingest.PAYLOADS_QUARANTINE)) == to_multiset(
        [(1, parse_timestamp("09:00"), payloads[1], "not one JSON object")]
    )


def test_payload_ingestion_uses_one_stream_and_exposes_only_committed_batches(
    warehouse,
):
    job = ScheduledJob(warehouse, ingest.land_payloads, PAYLOAD_FEED_SCHEMA)
    for offset in range(2):
        job.deliver(
            [
                {
                    "feed_offset": offset,
                    "received_at": parse_timestamp("09:00"),
                    "payload": "{}",
                }
            ]
        )
        committed_file = Path(
            urlparse(warehouse.read(ingest.DECODED_MESSAGES).inputFiles()[0]).path
        )
        committed_file.with_name("part-of-a-failed-batch.parquet").write_bytes(
            committed_file.read_bytes()
        )
        assert warehouse.read(ingest.DECODED_MESSAGES).count() == offset + 1
    assert [folder.name for folder in Path(job.runner.checkpoints).iterdir()] == [
        ingest.LANDED_PAYLOADS
    ]


def test_deduplicates_across_restarts_and_quarantines_early_and_late_records(warehouse):
    job = ScheduledJob(warehouse, ingest.deduplicate_messages, MESSAGE_FEED_SCHEMA)
    chat_message = message(1, "08:00")
    job.deliver(
        [
            make_feed_record(chat_message, "07:59"),
            make_feed_record(chat_message),
            make_feed_record(message(2, "09:00")),
        ]
    )
    job.deliver(
        [
            make_feed_record(chat_message, "09:00"),
            make_feed_record(message(3, "08:00"), "09:00"),
            make_feed_record(chat_message, "09:01"),
        ]
    )
    assert to_multiset(
        warehouse.read(ingest.DISTINCT_MESSAGES).select("order_id")
    ) == to_multiset([(1,), (2,), (3,)])
    assert to_multiset(
        warehouse.read(ingest.UNTIMELY_MESSAGES_QUARANTINE).select("reason")
    ) == to_multiset([("early",), ("late",)])


def test_out_of_order_message_merges_sessions_before_they_are_emitted(warehouse):
    job = ScheduledJob(warehouse, windows.emit_sessions, MESSAGE_FEED_SCHEMA)
    job.deliver(
        [make_feed_record(message(1, "08:00")), make_feed_record(message(1, "09:00"))]
    )
    assert warehouse.read(windows.SESSIONS).isEmpty()
    job.deliver(
        [
            make_feed_record(message(1, "08:30"), "09:30"),
            make_feed_record(message(2, "11:00")),
        ]
    )
    assert to_multiset(warehouse.read(windows.SESSIONS)) == to_multiset(
        [(1, parse_timestamp("08:00"), parse_timestamp("09:00"), 3)]
    )


def test_alerts_wait_for_delayed_replies_and_recover_from_write_failure(
    warehouse, monkeypatch
):
    job = ScheduledJob(warehouse, windows.alert_unanswered, MESSAGE_FEED_SCHEMA)
    job.deliver(
        [
            make_feed_record(message(1, "08:00")),
            make_feed_record(message(2, "08:00")),
            make_feed_record(message(3, "09:00", COURIER_ID)),
        ]
    )
    assert warehouse.read(windows.ALERTS).isEmpty()
    with fail_once(monkeypatch, "overwrite_partition", after=True):
        job.deliver(
            [
                make_feed_record(message(1, "08:05", COURIER_ID), "09:05"),
                make_feed_record(message(3, "10:00", COURIER_ID)),
            ]
        )
    job.restart()
    assert to_multiset(warehouse.read(windows.ALERTS).drop(BATCH_ID)) == to_multiset(
        [(2, parse_timestamp("08:00"), parse_timestamp("08:05"))]
    )


def test_pre_epoch_records_are_not_treated_as_late(spark, warehouse):
    asked_at = "1969-07-01 08:00"
    replay(
        warehouse,
        windows.alert_unanswered,
        [
            create_df(
                spark, [make_feed_record(message(1, asked_at))], MESSAGE_FEED_SCHEMA
            )
        ],
    )
    assert to_multiset(
        warehouse.read(windows.ALERTS).select("asked_at")
    ) == to_multiset([(parse_timestamp(asked_at),)])


@pytest.mark.parametrize(
    ("method", "after"), [("drop_partitions", False), ("replace_where", True)]
)
def test_retried_batch_is_not_double_counted(warehouse, monkeypatch, method, after):
    job = ScheduledJob(warehouse, current.track_conversations, MESSAGE_FEED_SCHEMA)
    job.deliver(
        [make_feed_record(message(1, "08:10")), make_feed_record(message(1, "08:20"))]
    )
    with fail_once(monkeypatch, method, after):
        job.deliver([make_feed_record(message(1, "08:09"))])
    job.restart()
    [metrics] = current.read_current_conversations(warehouse).collect()
    assert (
        metrics.num_messages_customer,
        metrics.first_response_time_delay_seconds,
    ) == (3, 60)


def test_gold_applies_late_order_insert_partition_change_and_delete(
    warehouse, monkeypatch
):
    job = ScheduledJob(
        warehouse, current.maintain_gold, ORDER_FEED_SCHEMA, MESSAGE_FEED_SCHEMA
    )
    message_record = make_feed_record(message(1, "08:05"))

    def read_gold_rows():
        return to_multiset(
            warehouse.read(GOLD_TABLE).select("num_messages_customer", DATE_PARTITION)
        )

    job.deliver([], [message_record])
    assert not read_gold_rows()
    job.deliver([change(1, "insert", "08:00", created="08:00")], [message_record])
    assert read_gold_rows() == to_multiset([(1, date(2022, 10, 3))])
    with fail_once(monkeypatch, "drop_partitions"):
        job.deliver([change(2, "update", "09:00", created="2022-10-04 08:00")], [])
    job.restart()
    assert read_gold_rows() == to_multiset([(1, date(2022, 10, 4))])
    job.deliver(
        [change(3, "delete", "10:00"), change(4, "update", "09:30", created="08:00")],
        [],
    )
    assert not read_gold_rows() and not warehouse.partitions(GOLD_TABLE)


def test_monthly_counts_apply_month_changes_and_drop_empty_months(
    warehouse, monkeypatch
):
    job = ScheduledJob(warehouse, current.maintain_monthly_counts, ORDER_FEED_SCHEMA)
    job.deliver(
        [
            change(order_id, "insert", "08:00", order_id=order_id, created="08:00")
            for order_id in (1, 2)
        ]
    )
    assert to_multiset(warehouse.read(current.LIVE_MONTHLY_ORDERS)) == to_multiset(
        [(date(2022, 10, 1), 2)]
    )
    with fail_once(monkeypatch, "overwrite"):
        job.deliver(
            [
                change(3, "update", "09:00", created="2022-11-05"),
                change(4, "delete", "09:00", order_id=2),
            ]
        )
    job.restart()
    assert to_multiset(warehouse.read(current.LIVE_MONTHLY_ORDERS)) == to_multiset(
        [(date(2022, 11, 1), 1)]
    )


@pytest.mark.parametrize("after", [False, True])
def test_deduplication_writes_messages_exactly_once_after_batch_failure(
    warehouse, monkeypatch, after
):
    job = ScheduledJob(warehouse, ingest.deduplicate_messages, MESSAGE_FEED_SCHEMA)
    job.deliver([make_feed_record(message(1, "08:00"))])
    with fail_once(monkeypatch, "overwrite_partition", after):
        job.deliver(
            [
                make_feed_record(message(1, "08:00"), "08:10"),
                make_feed_record(message(2, "08:10")),
            ]
        )
    job.restart()
    assert to_multiset(
        warehouse.read(ingest.DISTINCT_MESSAGES).select("order_id")
    ) == to_multiset([(1,), (2,)])


def test_hourly_window_is_emitted_exactly_once_after_batch_failure(
    spark, warehouse, monkeypatch
):
    warehouse.overwrite(
        create_df(spark, [order(1, "07:00")], ORDER_SCHEMA), BRONZE_ORDERS
    )
    job = ScheduledJob(warehouse, windows.count_city_messages, MESSAGE_FEED_SCHEMA)
    with fail_once(monkeypatch, "overwrite_partition", after=True):
        job.deliver(
            [
                make_feed_record(message(1, sent_at))
                for sent_at in ("08:00", "08:59", "11:00")
            ]
        )
    job.restart()
    assert to_multiset(
        warehouse.read(windows.CITY_VOLUME).drop(BATCH_ID)
    ) == to_multiset([(parse_timestamp("08:00"), "AAA", 2, 0, 2)])


def test_first_contact_is_emitted_exactly_once_after_batch_failure(
    warehouse, monkeypatch
):
    job = ScheduledJob(
        warehouse, windows.match_first_contacts, ORDER_FEED_SCHEMA, MESSAGE_FEED_SCHEMA
    )
    order_changes = [
        change(order_id, "insert", time, order_id, time)
        for order_id, time in enumerate(["08:00", "13:00"], start=1)
    ]
    with fail_once(monkeypatch, "overwrite_partition", after=True):
        job.deliver(
            order_changes,
            [
                make_feed_record(message(1, "08:30")),
                make_feed_record(message(2, "13:00")),
            ],
        )
    job.restart()
    assert to_multiset(
        warehouse.read(windows.FIRST_CONTACTS).drop(BATCH_ID)
    ) == to_multiset([(1, parse_timestamp("08:00"), parse_timestamp("08:30"))])


MESSAGES = ["message_feed"]
BOTH_FEEDS = ["order_feed", "message_feed"]
DECODED_FEED_SQL = (
    "SELECT *, message_sent_time::DATE AS p_creation_date FROM message_feed"
)
REPLAY_CASES = {
    ingest.land_payloads: (
        ["message_payloads"],
        ingest.DECODED_MESSAGES,
        DECODED_FEED_SQL,
    ),
    ingest.deduplicate_messages: (
        MESSAGES,
        ingest.DISTINCT_MESSAGES,
        sql.DISTINCT_ON_TIME_MESSAGES_SQL,
    ),
    windows.count_city_messages: (
        MESSAGES,
        windows.CITY_VOLUME,
        sql.HOURLY_CITY_MESSAGES_SQL,
    ),
    windows.emit_sessions: (MESSAGES, windows.SESSIONS, sql.FEED_SESSIONS_SQL),
    windows.alert_unanswered: (MESSAGES, windows.ALERTS, sql.UNANSWERED_ALERTS_SQL),
    windows.match_first_contacts: (
        BOTH_FEEDS,
        windows.FIRST_CONTACTS,
        sql.FIRST_CONTACTS_SQL,
    ),
    current.track_conversations: (
        MESSAGES,
        current.CONVERSATIONS,
        conversation_summary_sql("message_feed"),
    ),
    current.maintain_gold: (BOTH_FEEDS, GOLD_TABLE, sql.GOLD_FROM_FEEDS_SQL),
    current.maintain_monthly_counts: (
        ["order_feed"],
        current.LIVE_MONTHLY_ORDERS,
        sql.LIVE_MONTHLY_COUNTS_SQL,
    ),
}


@pytest.mark.parametrize("job", REPLAY_CASES, ids=lambda job: job.__name__)
def test_multi_batch_replay_matches_reference_sql(spark, warehouse, messy_dir, job):
    feeds, output_table, reference_sql = REPLAY_CASES[job]
    warehouse.register(BRONZE_ORDERS, table_path(messy_dir, "delivery_orders"))
    replay(
        warehouse,
        job,
        [load_table(spark, messy_dir, feed) for feed in feeds],
        min_deliveries=5,
    )
    assert_matches_sql(
        warehouse.read(output_table).select(
            run_sql(messy_dir, reference_sql).column_names
        ),
        messy_dir,
        reference_sql,
    )


def test_replay_scan_count_is_independent_of_delivery_count(
    spark, warehouse, messy_dir
):
    archive_df = load_table(spark, messy_dir, "message_feed")
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    for num_deliveries in (2, 20):
        rows_scanned.value = 0
        replay(
            warehouse,
            lambda *_: [],
            [archive_df.mapInArrow(count_rows, archive_df.schema)],
            num_deliveries,
        )
        assert rows_scanned.value == 3 * archive_df.count()


def test_backlog_is_processed_in_bounded_batches_in_arrival_order(spark, warehouse):
    job = ScheduledJob(warehouse, ingest.deduplicate_messages, MESSAGE_FEED_SCHEMA)
    [feed] = job.feeds
    for order_id, sent_at in enumerate(["08:00", "12:00", "16:00"]):
        feed.publish(
            create_df(
                spark, [make_feed_record(message(order_id, sent_at))], feed.schema
            ).coalesce(1)
        )
    await_all(job.job(job.runner, feed.stream(batch_bytes=1)))
    assert to_multiset(
        warehouse.read(ingest.DISTINCT_MESSAGES).select("order_id", BATCH_ID)
    ) == to_multiset([(0, 0), (1, 1), (2, 2)])


def test_upsert_reads_only_affected_id_range_partitions(spark, warehouse):
    table_name = "silver.totals"
    aggregations = [F.sum("n").alias("n")]
    orders_df = spark.range(0, 1 << 27, 1 << 17).select(
        col("id").alias("order_id"), lit(1).cast("long").alias("n")
    )
    upserts.create_order_table(warehouse, table_name, orders_df, aggregations)
    upserts.upsert_batch(warehouse, table_name, orders_df, 1, aggregations)
    other_partition_files = [
        path
        for path in warehouse.read(table_name).inputFiles()
        if f"{upserts.ID_RANGE}=0/" not in path
    ]
    assert len(other_partition_files) == 31
    for path in other_partition_files:
        # Corrupt these files so that any attempt to read them fails.
        Path(urlparse(path).path).write_bytes(b"unreadable")
    for _ in range(2):
        changed_df = upserts.upsert_batch(
            warehouse, table_name, orders_df.filter("order_id = 0"), 2, aggregations
        )
        assert to_multiset(changed_df.select("order_id", "n")) == to_multiset([(0, 2)])
    with pytest.raises(RuntimeError, match="ahead of the stream"):
        upserts.upsert_batch(
            warehouse, table_name, orders_df.filter("order_id = 0"), 0, aggregations
        )
