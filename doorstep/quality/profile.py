"""Column profiling with exact statistics."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull
from pyspark.sql.types import StringType, StructField


def _profile_column(df: DataFrame, field: StructField) -> DataFrame:
    value, count = col("value"), col("count")
    length = (
        F.length(value)
        if isinstance(field.dataType, StringType)
        else lit(None).cast("int")
    )
    frequencies = df.groupBy(col(field.name).alias("value")).count()
    return frequencies.agg(
        lit(field.name).alias("column_name"),
        zeroifnull(F.sum(count)).alias("num_rows"),
        zeroifnull(F.sum(when(value.isNull(), count))).alias("num_nulls"),
        F.count(value).alias("num_distinct"),
        zeroifnull(F.max(when(value.isNotNull(), count))).alias("top_count"),
        F.max(length).alias("max_length"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, even for an empty table.

    Each column is scanned separately, so columnar files are read only once in total.
    ``num_distinct`` is the number of distinct non-null values and ``top_count`` is the row count of the most
    frequent one, which indicates skew. ``max_length`` is the maximum string length in characters.
    """
    return reduce(DataFrame.union, [_profile_column(df, field) for field in df.schema])
