"""Initial load of a typed source table from batches of string columns."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring
from pyspark.sql.types import (
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from doorstep.storage.warehouse import Warehouse

# Order table schema as declared by the order service.
DECLARED_ORDER_TABLE = StructType(
    [
        StructField("order_id", LongType()),
        StructField("city_code", VarcharType(3)),
        StructField("creation_time", TimestampNTZType()),
    ]
)


def _cast_to_declared_type(field: StructField) -> Column:
    if isinstance(field.dataType, VarcharType):
        return substring(field.name, 1, field.dataType.length).alias(field.name)
    return col(field.name).cast(field.dataType)


def bootstrap_table(
    warehouse: Warehouse, table: str, batches: Sequence[DataFrame], schema: StructType
) -> bool:
    """Create ``table`` from the union of ``batches`` if it does not exist, and return whether it was created.

    Strings are converted using explicit SQL cast semantics: ``varchar(n)`` truncates to n characters,
    and timestamps may use ``T`` or a space as the date/time separator.
    """
    raw_df = reduce(DataFrame.unionByName, batches)
    return warehouse.create_if_absent(
        raw_df.select([_cast_to_declared_type(field) for field in schema]), table
    )
