"""Jobs that keep tables up to date from out-of-order and arbitrarily late records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, when
from pyspark.sql.streaming import StreamingQuery

from doorstep.functions.clock import to_day, month_start
from doorstep.functions.text import row_hash
from doorstep.operators.changes import (
    get_valid_changes,
    is_live,
    get_latest_changes,
    get_live_orders,
)
from doorstep.operators.conversations import (
    SUMMARY_COLUMNS,
    conversation_states,
    derived_measures,
    gold_columns,
    state_merge_aggs,
    filter_messages_with_order_id,
)
from doorstep.plans.gold import GOLD_TABLE
from doorstep.plans.monthly_orders import COUNT_START_DATE, MONTH
from doorstep.schemas import DATE_PARTITION, MESSAGE_COLUMNS
from doorstep.storage.partitions import partition_filter, get_partition_values
from doorstep.storage.warehouse import Warehouse
from doorstep.streaming.runner import StreamRunner
from doorstep.streaming.upserts import (
    ID_RANGE,
    IS_STORED,
    create_order_table,
    id_range_filter,
    upsert_batch,
)

CONVERSATIONS = "silver.conversations"
ORDER_CONVERSATIONS = "silver.order_conversations"
ORDER_MONTHS = "silver.order_months"
RANGE_COUNTS = "silver.monthly_orders_by_id_range"
LIVE_MONTHLY_ORDERS = "shared.monthly_orders_live"

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _empty_batch(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch with the stream's schema, used to derive table schemas before any record arrives."""
    return stream_df.sparkSession.createDataFrame([], stream_df.schema)


def track_conversations(
    runner: StreamRunner, messages: DataFrame
) -> list[StreamingQuery]:
    """Upsert the state and measures of the conversations in each batch. Duplicate messages are counted.

    Each batch is aggregated to one state per order and merged with the stored state, so earlier messages are
    never reprocessed.
    """
    warehouse = runner.warehouse
    measures = derived_measures()
    create_order_table(
        warehouse,
        CONVERSATIONS,
        conversation_states(_empty_batch(messages)),
        state_merge_aggs(),
        measures,
    )

    def process_batch(states: DataFrame, batch_id: int) -> None:
        upsert_batch(
            warehouse, CONVERSATIONS, states, batch_id, state_merge_aggs(), measures
        )

    return [
        runner.for_each_batch(
            messages, CONVERSATIONS, process_batch, condense=conversation_states
        )
    ]


def read_current_conversations(warehouse: Warehouse) -> DataFrame:
    """Return the measures of every conversation processed by :func:`track_conversations`."""
    return warehouse.read(CONVERSATIONS).select("order_id", *SUMMARY_COLUMNS)


def _latest_change_aggs() -> list[Column]:
    """Return aggregates for an order's latest ``change`` and its latest change before this batch."""
    change = col("change")
    return [
        F.max(change).alias("change"),
        F.max(when(col(IS_STORED), change)).alias("previous_change"),
    ]


def _compute_gold_deltas(batch_df: DataFrame) -> DataFrame:
    is_change = col("change").isNotNull()
    changes = batch_df.filter(is_change).select("order_id", "change")
    return changes.unionByName(
        conversation_states(batch_df.filter(~is_change)), allowMissingColumns=True
    )


def _states_to_gold_rows(states: DataFrame) -> DataFrame:
    live_orders = states.filter(is_live()).select(
        "*", "change.city_code", "change.creation_time"
    )
    return live_orders.withColumns(derived_measures()).select(gold_columns())


def _update_gold(warehouse: Warehouse, updates: DataFrame) -> None:
    """Rewrite the previous and current date partitions of the updated orders."""
    order_versions = get_live_orders(updates).union(
        get_live_orders(updates, "previous_change")
    )
    days = get_partition_values(
        order_versions.withColumn(DATE_PARTITION, to_day("creation_time")),
        DATE_PARTITION,
    )
    unchanged_df = warehouse.read_for_update(GOLD_TABLE).join(
        updates, "order_id", "left_anti"
    )
    warehouse.replace_where(
        unchanged_df.unionByName(_states_to_gold_rows(updates)),
        GOLD_TABLE,
        partition_filter(DATE_PARTITION, days),
    )


def maintain_gold(
    runner: StreamRunner, order_events: DataFrame, messages: DataFrame
) -> list[StreamingQuery]:
    """Incrementally update the gold table from both feeds, handling updates, deletes and redeliveries.

    A message may arrive before its order, so conversation state is also kept for unknown orders. Duplicates can
    be arbitrarily late, so Spark's state store keeps a hash of every distinct message on disk.
    """
    hashed_df = filter_messages_with_order_id(messages).select(
        *MESSAGE_COLUMNS, row_hash(MESSAGE_COLUMNS).alias("digest")
    )
    distinct_messages = hashed_df.dropDuplicates(["digest"]).drop("digest")
    records = distinct_messages.unionByName(
        get_valid_changes(order_events), allowMissingColumns=True
    )
    warehouse = runner.warehouse
    aggs = [*_latest_change_aggs(), *state_merge_aggs()]
    create_order_table(
        warehouse,
        ORDER_CONVERSATIONS,
        _compute_gold_deltas(_empty_batch(records)),
        aggs,
    )
    warehouse.create(
        GOLD_TABLE,
        _states_to_gold_rows(warehouse.read(ORDER_CONVERSATIONS)).schema,
        DATE_PARTITION,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _update_gold(
            warehouse,
            upsert_batch(
                warehouse,
                ORDER_CONVERSATIONS,
                _compute_gold_deltas(batch_df),
                batch_id,
                aggs,
            ),
        )

    return [
        runner.with_settings(_ROCKSDB_STATE_STORE_CONF).for_each_batch(
            records, GOLD_TABLE, process_batch
        )
    ]


def maintain_monthly_counts(
    runner: StreamRunner, order_events: DataFrame
) -> list[StreamingQuery]:
    """Publish monthly live order counts after each batch. Months whose count drops to zero are removed.

    Spark's state store keeps each order's latest change. Only the ID ranges affected by a batch are recounted,
    and the published table sums the per-range counts.
    """
    warehouse = runner.warehouse
    month = when(is_live(), month_start("change.creation_time")).alias(MONTH)
    order_months = get_latest_changes(order_events).select("order_id", month)
    latest_month_aggs = [min_by(MONTH, IS_STORED).alias(MONTH)]

    def count_by_range(orders: DataFrame) -> DataFrame:
        eligible_orders = orders.filter(col(MONTH) >= lit(COUNT_START_DATE))
        return eligible_orders.groupBy(MONTH, ID_RANGE).agg(
            count("*").alias("num_orders")
        )

    def compute_monthly_totals() -> DataFrame:
        return (
            warehouse.read(RANGE_COUNTS)
            .groupBy(MONTH)
            .agg(F.sum("num_orders").alias("num_orders"))
        )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        upsert_batch(warehouse, ORDER_MONTHS, updates, batch_id, latest_month_aggs)
        warehouse.replace_where(
            count_by_range(warehouse.read(ORDER_MONTHS)),
            RANGE_COUNTS,
            id_range_filter(updates),
        )
        warehouse.overwrite(compute_monthly_totals(), LIVE_MONTHLY_ORDERS)

    create_order_table(
        warehouse, ORDER_MONTHS, _empty_batch(order_months), latest_month_aggs
    )
    warehouse.create(
        RANGE_COUNTS, count_by_range(warehouse.read(ORDER_MONTHS)).schema, ID_RANGE
    )
    warehouse.create(LIVE_MONTHLY_ORDERS, compute_monthly_totals().schema)
    return [
        runner.with_settings(_ROCKSDB_STATE_STORE_CONF).for_each_batch(
            order_months, LIVE_MONTHLY_ORDERS, process_batch, mode="update"
        )
    ]
