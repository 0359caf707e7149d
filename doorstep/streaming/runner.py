"""Start streaming queries with exactly-once results across restarts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Literal, Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from doorstep.session import settings_applied
from doorstep.storage.scratch import ScratchDir
from doorstep.storage.warehouse import Warehouse

BATCH_ID = "batch_id"

# By default, Spark runs a no-data micro-batch whenever the watermark advances.
SKIP_EMPTY_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

OutputMode = Literal["append", "update"]
Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries with a common warehouse, checkpoint root and trigger.

    Attributes:
        warehouse: The warehouse that holds the output tables.
        checkpoints: A shared checkpoint root, with one subdirectory per query, named after its table.
        interval: The trigger interval, such as ``1 minute``. If unset, a query processes all available
            data and stops.
        settings: Spark settings applied only to the queries, which copy the session's settings on start.
    """

    warehouse: Warehouse
    checkpoints: str
    interval: str | None = None
    settings: Mapping[str, str] = field(default_factory=dict)

    def with_settings(self, settings: Mapping[str, str]) -> Self:
        """Return a copy with job-specific settings added. Existing settings take precedence."""
        return replace(self, settings={**settings, **self.settings})

    def append(self, df: DataFrame, table: str, *partition_by: str) -> StreamingQuery:
        """Append the stream to a table using Spark's file sink, whose metadata log hides uncommitted batches."""
        self.warehouse.create_database(table.split(".")[0])
        writer = self._writer(
            df.hint("rebalance", *partition_by) if partition_by else df, table
        )
        with settings_applied(df.sparkSession, self.settings):
            name = self.warehouse.catalog_name(table)
            table_format = self.warehouse.table_format
            return writer.toTable(
                name, format=table_format, partitionBy=list(partition_by) or None
            )

    def for_each_batch(
        self,
        df: DataFrame,
        table: str,
        handler: Callable[[DataFrame, int], None],
        condense: Step = lambda batch_df: batch_df,
        mode: OutputMode = "append",
    ) -> StreamingQuery:
        """Call ``handler`` with each non-empty ``condense(batch_df)`` and its batch ID.

        ``handler`` must be idempotent, since the last batch may be retried. Its input is materialized first, so it
        can be read repeatedly while the streaming state is updated only once. This also lets ``handler`` use
        adaptive query execution, which is disabled in a stateful query's own session.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with ScratchDir(self.warehouse.spark) as scratch:
                materialized_df = scratch.store(condense(batch_df))
                if not materialized_df.isEmpty():
                    handler(materialized_df, batch_id)

        with settings_applied(df.sparkSession, self.settings):
            return (
                self._writer(df, table)
                .outputMode(mode)
                .foreachBatch(process_batch)
                .start()
            )

    def append_batches(
        self,
        df: DataFrame,
        table: str,
        schema_ddl: str,
        transform: Step = lambda batch_df: batch_df,
        mode: OutputMode = "append",
    ) -> StreamingQuery:
        """Write each ``transform(batch_df)``, matching ``schema_ddl``, to its own partition. Retries overwrite it."""
        self.warehouse.create(
            table, StructType.fromDDL(f"{schema_ddl}, {BATCH_ID} bigint"), BATCH_ID
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.warehouse.overwrite_partition(transform(batch_df), table, batch_id)

        return self.for_each_batch(df, table, write_batch, mode=mode)

    def _writer(self, df: DataFrame, table: str) -> DataStreamWriter:
        writer = df.writeStream.option(
            "checkpointLocation", f"{self.checkpoints}/{table}"
        )
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its exception."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
