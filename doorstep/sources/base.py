"""Source system interface for extract jobs."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from doorstep.functions.clock import DayRange


class TableSource(Protocol):
    """A source system whose tables are identified by schema and name."""

    def read(self, spark: SparkSession, schema: str, table: str) -> DataFrame:
        """Read the full table without transforming its values."""

    def read_days(
        self,
        spark: SparkSession,
        schema: str,
        table: str,
        time_column: str,
        days: DayRange,
    ) -> DataFrame:
        """Read rows whose ``time_column`` is within ``days``, using predicate pushdown where possible."""
