"""Strict decoding of JSON payloads.

``from_json`` alone is too permissive for validation: it coerces any value to a string, accepts many timestamp formats
and ignores content after the first object. This module checks all three cases while parsing each payload only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from doorstep.functions.text import parse_strict

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


def _get_parse_type(data_type: DataType) -> str:
    """Return the DDL parse type. Spark validates integers and booleans; strings use variant to keep the JSON type."""
    if isinstance(data_type, IntegralType | BooleanType):
        return data_type.simpleString()
    return "variant" if isinstance(data_type, StringType) else "string"


def _convert_field(raw_value: Column, data_type: DataType) -> tuple[Column, Column]:
    """Return the converted value and a flag that is true if the field is present but invalid for its type."""
    if isinstance(data_type, IntegralType | BooleanType):
        return raw_value, lit(False)
    if isinstance(data_type, StringType):
        return raw_value.cast("string"), ~schema_of_variant(raw_value).isin(
            "STRING", "VOID"
        )
    value = parse_strict(raw_value, data_type)
    return value, raw_value.isNotNull() & value.isNull()


def _parse_with_sentinel(payload: Column, schema: StructType) -> Column:
    """Parse the payload as the first of two ``items``, populating ``flaw`` on syntax or type errors.

    The second item is a sentinel derived from the payload's hash. It is parsed as the second element only if the
    payload is exactly one complete JSON value.
    """
    fields_ddl = ", ".join(
        f"`{field.name}` {_get_parse_type(field.dataType)}" for field in schema
    )
    sentinel = xxhash64(payload).cast("string")
    wrapped_payload = concat(
        lit('{"items":['), payload, lit(',{"_seal":'), sentinel, lit("}]}")
    )
    return from_json(
        wrapped_payload,
        f"items array<struct<{fields_ddl}, _seal string>>, flaw string",
        _STRICT_JSON,
    )


def decode_payloads(
    records: DataFrame, schema: StructType, column: str = "payload"
) -> DataFrame:
    """Add the decoded ``schema`` fields and a ``reason`` column with the validation error, or null if valid.

    A payload is valid if it is a single JSON object whose declared fields are each absent, null or correctly typed.
    Names must match exactly, and other fields are ignored. Spark's parser fails on more than 1,000 nesting levels
    or digits in a number anywhere in the payload, so such payloads are rejected as 'not one JSON object'.
    """
    payload = col(column)
    items = col("parsed.items")
    document = get(items, 0)
    sentinel = get(items, 1)["_seal"]
    is_object = document.isNotNull() & sentinel.eqNullSafe(
        xxhash64(payload).cast("string")
    )
    reason = when(~is_object, "not one JSON object").when(
        col("parsed.flaw").isNotNull(), "bad integer or boolean"
    )
    values = []
    for field in schema:
        value, is_invalid = _convert_field(document[field.name], field.dataType)
        values.append(value.alias(field.name))
        reason = reason.when(is_invalid, f"bad {field.name}")
    # Use explode as an optimizer barrier so filters and field accesses do not each reparse the payload.
    parsed_df = records.withColumn(
        "parsed", explode(array(_parse_with_sentinel(payload, schema)))
    )
    return parsed_df.select(*records.columns, *values, reason.alias("reason"))
