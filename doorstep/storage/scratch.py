"""Intermediate results, stored in a shared directory so that they survive executor loss."""

import os
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from doorstep.session import settings_applied

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"
SCRATCH_DIR_ENV_VAR = "DOORSTEP_SCRATCH_DIR"
# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; if that is unset, one inside the session's warehouse.

    A session on a single machine may name it in the environment instead.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not root and sc.master.partition("[")[0] == "local":
        root = os.getenv(SCRATCH_DIR_ENV_VAR)
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch").rstrip("/")


def unique_token() -> str:
    """Return a short random token that prevents directory and table name collisions between runs."""
    return uuid.uuid4().hex[:12]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/doorstep-{label}-{unique_token()}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that it stays readable if its inputs are modified or deleted."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_root(spark))
    return df.checkpoint()


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    with settings_applied(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` under the scratch root and read it back. The files are not cleaned up."""
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, "result"))


class ScratchDir:
    """A temporary directory for one job's intermediate tables, deleted when the ``with`` block exits.

    Unlike a checkpoint, a stored table is columnar and has accurate size statistics, so the optimizer can
    prune columns and choose join strategies by size.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back, truncating its lineage."""
        return _write_and_read_back(df, f"{self._folder}/{unique_token()}")
