"""Spark session creation, temporary configuration overrides and concurrent step execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARALLEL_STEPS = 4


def build_session(app_name: str) -> SparkSession:
    """Build a session that registers tables in the Hive metastore so later jobs can read them.

    Configure the master, memory, shuffle sizes and metastore URI through ``spark-submit``.
    """
    return SparkSession.builder.appName(app_name).enableHiveSupport().getOrCreate()


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of the ``with`` block.

    Only settings this block changed are restored, so overlapping blocks across threads do not leak overrides.
    """
    previous = {
        key: current
        for key, value in settings.items()
        if (current := spark.conf.get(key, None)) != value
    }
    try:
        for key in previous:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition discovery to one task per core instead of per directory, for jobs with repeated scans."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return settings_applied(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the input split size so tasks that write partitions directly from a scan can sort without spilling.

    A split size already configured on the session takes precedence.
    """
    config_key = "spark.sql.files.maxPartitionBytes"
    return settings_applied(spark, {config_key: spark.conf.get(config_key, "32m")})


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run the steps concurrently and return their results. Exceptions propagate only after all steps finish."""
    with ThreadPoolExecutor(MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
