"""Replay archived records through a streaming job to backfill its tables or test it on historical data."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit
from pyspark.sql.streaming import StreamingQuery

from doorstep.operators.skew import compute_time_boundaries, with_time_slices
from doorstep.storage.scratch import new_scratch_path
from doorstep.storage.warehouse import Warehouse
from doorstep.streaming.feeds import FeedFolder, end_marker
from doorstep.streaming.runner import SKIP_EMPTY_BATCHES_CONF, StreamRunner, await_all

Job = Callable[..., Sequence[StreamingQuery]]

_MIN_RECORDS_PER_FILE = 2_500
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def _write_deliveries(
    df: DataFrame,
    clock: str,
    boundaries: Sequence[float],
    path: str,
    records_per_file: int,
) -> None:
    """Write one partition per delivery in a single pass. Null timestamps go first and the end marker goes last."""
    sliced_df = with_time_slices(df, clock, "delivery", boundaries)
    deliveries_df = sliced_df.withColumn("delivery", greatest("delivery", lit(0)))
    marker_df = end_marker(df.sparkSession, df.schema).withColumn(
        "delivery", lit(len(boundaries))
    )
    writer = deliveries_df.union(marker_df).write.option(
        "maxRecordsPerFile", max(_MIN_RECORDS_PER_FILE, records_per_file)
    )
    writer.partitionBy("delivery").parquet(path)


def replay(
    warehouse: Warehouse,
    job: Job,
    archives: Sequence[DataFrame],
    min_deliveries: int = 2,
    clock: str = "received_at",
    records_per_delivery: int = 100_000_000,
) -> None:
    """Run ``job(runner, *streams)`` over all rows of ``archives``, ordered by the timestamp column ``clock``.

    The archives are written once, split into time slices (deliveries) of up to roughly ``records_per_delivery`` rows;
    a windowed job temporarily holds one delivery in state. Each run exposes one more delivery: the job resumes from
    its checkpoint, catches up and stops, as it would under a scheduler. Each staged record is read once.
    """
    spark = warehouse.spark
    replay_dir = new_scratch_path(warehouse.spark, "replay")
    row_counts = [archive.count() for archive in archives]
    num_deliveries = max(min_deliveries, ceil(sum(row_counts) / records_per_delivery))
    boundaries = compute_time_boundaries(
        archives[row_counts.index(max(row_counts))], clock, num_deliveries
    ) or [0.0]
    num_cores = spark.sparkContext.defaultParallelism
    for i, (archive, row_count) in enumerate(zip(archives, row_counts, strict=True)):
        _write_deliveries(
            archive,
            clock,
            boundaries,
            f"{replay_dir}/feed-{i}",
            row_count // (num_deliveries * num_cores),
        )

    # Unlike shuffle partitions, state partitions are never coalesced, so use one per core unless configured.
    shuffle_conf = {
        _SHUFFLE_PARTITIONS_KEY: spark.conf.get(_SHUFFLE_PARTITIONS_KEY, str(num_cores))
    }
    runner = StreamRunner(warehouse, f"{replay_dir}/checkpoints", settings=shuffle_conf)
    for delivery in range(len(boundaries) + 1):
        delivery_glob = "delivery={" + ",".join(map(str, range(delivery + 1))) + "}"
        feeds = [
            FeedFolder(spark, f"{replay_dir}/feed-{i}/{delivery_glob}", df.schema)
            for i, df in enumerate(archives)
        ]
        settings = SKIP_EMPTY_BATCHES_CONF if delivery < len(boundaries) else {}
        await_all(
            job(runner.with_settings(settings), *[feed.stream() for feed in feeds])
        )
