"""Utilities to detect hot keys that are too large for one task and split their rows into balanced time slices.

These estimates only affect how rows are partitioned. They never change a result.
"""

from collections.abc import Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, xxhash64

from doorstep.functions.clock import epoch_micros

# A key is hot if it exceeds both this fraction of an average shuffle partition and this minimum row count.
HOT_KEY_PARTITION_FRACTION = 0.25
MIN_HEAVY_ROWS = 1_000
# Expected number of sampled rows for the smallest hot key. This determines the sampling rate.
HOT_KEY_SAMPLE_ROWS = 20
# Slices are hash-partitioned, so there must be enough of them to spread evenly across tasks.
MIN_SLICES = 64


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Estimate the row count per key, including null keys, and return a predicate that matches the hot keys.

    There are always fewer than four hot keys per shuffle partition. Returns ``None`` if there are none.
    The predicate never evaluates to null and can be applied to any DataFrame with these key columns.
    """
    key_hash = xxhash64(*[col(key).try_cast(df.schema[key].dataType) for key in keys])
    rate = HOT_KEY_SAMPLE_ROWS / max(HOT_KEY_SAMPLE_ROWS, MIN_HEAVY_ROWS)
    counts = (
        df.select(key_hash.alias("fingerprint"))
        .sample(rate, seed=0)
        .groupBy("fingerprint")
        .count()
    )
    avg_partition_rows = counts.agg(
        F.sum("count") / get_shuffle_partitions(df)
    ).scalar()
    hot_keys = counts.filter(
        col("count")
        > greatest(
            avg_partition_rows * HOT_KEY_PARTITION_FRACTION, lit(MIN_HEAVY_ROWS * rate)
        )
    )
    hot_hashes = sorted(row.fingerprint for row in hot_keys.collect())
    return key_hash.isin(hot_hashes) if hot_hashes else None


def compute_time_boundaries(
    df: DataFrame, time_col: str, num_slices: int
) -> list[float]:
    """Return ascending boundaries, in epoch microseconds, for at most ``num_slices`` slices of similar size."""
    times = df.select(epoch_micros(time_col).cast("double").alias("micros"))
    return sorted(
        set(
            times.approxQuantile(
                "micros",
                [i / num_slices for i in range(1, num_slices)],
                0.25 / num_slices,
            )
        )
    )


def with_time_slices(
    df: DataFrame, time_col: str, name: str, bounds: Sequence[float] = ()
) -> DataFrame:
    """Add column ``name``, a slice index that increases with ``time_col`` and splits the rows roughly evenly.

    ``bounds`` defaults to quantiles, so slices have similar row counts in busy and quiet periods. Null timestamps
    are assigned to slice -1.
    """
    bounds = (
        bounds
        or compute_time_boundaries(
            df, time_col, max(MIN_SLICES, get_shuffle_partitions(df))
        )
        or [0.0]
    )
    bucketizer = Bucketizer(
        splits=[-inf, *bounds, inf], inputCol="micros", outputCol=name
    )
    sliced_df = bucketizer.transform(
        df.withColumn("micros", epoch_micros(time_col).cast("double"))
    )
    return sliced_df.select(
        *df.columns, coalesce(col(name).cast("int"), lit(-1)).alias(name)
    )
