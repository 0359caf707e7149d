"""Path-based Parquet I/O for source tables and date-partitioned data lake directories."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from doorstep.functions.clock import DayRange, to_day
from doorstep.schemas import DATE_PARTITION
from doorstep.storage.partitions import rebalance_for_write


def table_path(folder: str, table: str) -> str:
    """Return the Parquet path for ``table`` under ``folder``."""
    return f"{folder}/{table}.parquet"


def load_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(table_path(folder, table))


def load_orders_and_messages(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the order and message tables from ``folder``."""
    return load_table(spark, folder, "delivery_orders"), load_table(
        spark, folder, "chat_messages"
    )


@dataclass(frozen=True)
class ParquetSource:
    """A source system exported as one ``<table>.parquet`` per table.

    If each schema has its own directory, include a ``{schema}`` placeholder in ``folder``.
    """

    folder: str

    def read(self, spark: SparkSession, schema: str, table: str) -> DataFrame:
        return load_table(spark, self.folder.replace("{schema}", schema), table)

    def read_days(
        self,
        spark: SparkSession,
        schema: str,
        table: str,
        time_column: str,
        days: DayRange,
    ) -> DataFrame:
        return self.read(spark, schema, table).filter(days.covers(time_column))


def write_lake_folder(df: DataFrame, root: str, path: str, time_column: str) -> None:
    """Write a new Parquet directory under ``root``, partitioned by the date of ``time_column``."""
    rebalanced_df = rebalance_for_write(
        df.withColumn(DATE_PARTITION, to_day(time_column)), DATE_PARTITION
    )
    rebalanced_df.write.partitionBy(DATE_PARTITION).parquet(f"{root}/{path}")


def read_lake_folder(
    spark: SparkSession, root: str, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet directory by its path under ``root``, bypassing the catalog.

    Partition columns are discovered from subdirectory names and support partition pruning. Pass ``schema`` if the
    directory may be empty or contain only the null partition, as the schema cannot be inferred in those cases.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root}/{path}")
