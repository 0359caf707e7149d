"""Event feeds stored as Parquet directories, and event-time handling for the windowed jobs.

Every record has a ``feed_offset`` and a ``received_at``. The only exception is the all-null end marker,
which signals the end of the feed so that jobs flush their pending results.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from doorstep.functions.arrival import ALLOWED_LAG_SECONDS, is_on_time
from doorstep.functions.clock import MICROS_PER_SECOND, epoch_micros, from_epoch_micros

EVENT_TIME = "event_time"

# Spark's watermark starts at 1970 and drops earlier records, so event times are offset to count from year 1.
_EVENT_TIME_OFFSET_MICROS = date(1970, 1, 1).toordinal() * 86_400 * MICROS_PER_SECOND
# A sentinel event time beyond year 9999, later than any real record.
_END_MARKER_MICROS = 4 * 10**17


@dataclass(frozen=True)
class FeedFolder:
    """A directory to which a feed's records are appended as files, in arrival order."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read all records published so far as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Read the feed as a stream. By default a batch includes all new files, so file order does not matter.

        ``batch_bytes`` limits the batch size, reading the oldest files first. The windowed jobs then require the
        files to have been written in arrival order.
        """
        options = {"maxBytesPerTrigger": str(batch_bytes)} if batch_bytes else {}
        return (
            self.spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(self.path)
        )

    def publish(self, records: DataFrame) -> None:
        """Append the records as new files."""
        records.select(self.schema.names).write.mode("append").parquet(self.path)


def end_marker(spark: SparkSession, schema: StructType) -> DataFrame:
    """Build the end-of-feed marker. Windowed jobs treat any subsequent record as late data."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1, numPartitions=1).select(null_columns)


def is_end_marker() -> Column:
    """Return whether a record is the end-of-feed marker."""
    return col("feed_offset").isNull()


def _to_event_time(timestamp: Column) -> Column:
    return timestamp_micros(epoch_micros(timestamp) + _EVENT_TIME_OFFSET_MICROS)


def from_event_time(event_time: Column | str) -> Column:
    """Convert an ``EVENT_TIME`` value or window boundary back to a source timestamp by removing the offset."""
    return from_epoch_micros(unix_micros(event_time) - _EVENT_TIME_OFFSET_MICROS)


def select_on_time_events(
    records: DataFrame, time_column: str, *columns: Column | str
) -> DataFrame:
    """Select ``columns`` and a watermarked ``EVENT_TIME`` from the records that arrived on time.

    A feed is read in arrival order, so on-time records are out of order by at most the allowed lag. The
    watermark delay is one second longer, so none of them is dropped: batch boundaries affect when a result
    is emitted, but not its value.
    """
    timestamp = col(time_column)
    end_marker_time = timestamp_micros(lit(_END_MARKER_MICROS))
    event_time = when(is_end_marker(), end_marker_time).otherwise(
        _to_event_time(timestamp)
    )
    watermarked_df = (
        records.filter(is_on_time(timestamp) | is_end_marker())
        .withColumn(EVENT_TIME, event_time)
        .withWatermark(EVENT_TIME, f"{ALLOWED_LAG_SECONDS + 1} seconds")
    )
    # Drop the marker with a generator. A filter, here or downstream, would be pushed down below the watermark.
    record = when(col(EVENT_TIME) < end_marker_time, array(struct(*columns)))
    return watermarked_df.select(inline(record), EVENT_TIME)


def deduplicate_stream(records: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update output mode.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, while an aggregation combines them
    before the shuffle. Batches are identified by their start timestamp, which Spark preserves on retry.
    """
    return (
        records.withColumn("batch_time", current_timestamp())
        .groupBy(records.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
