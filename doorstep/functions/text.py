"""Code normalization and strict parsing of strings into typed values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    sha2,
    struct,
    to_json,
    trim,
    unhex,
    upper,
    when,
)
from pyspark.sql.types import DataType

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted format for each type. Spark's casts are more lenient, allowing padding and values such as '2022-1'.
_TYPE_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    "boolean": r"(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}


def normalize_code(text: Column | str) -> Column:
    """Trim spaces and convert to upper case. Return null if the result is empty."""
    return upper(nullif(trim(text), lit("")))


def parse_strict(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type`` if it matches the type's accepted format, otherwise return null."""
    type_name = data_type.simpleString()
    if type_name == "string":
        return text
    if type_name not in _TYPE_PATTERNS:
        raise ValueError(f"no text form is defined for type {type_name}")
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[type_name]}\z"), text.try_cast(data_type)
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Return a SHA-256 hash of the given columns for null-safe row comparison."""
    ts_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    row_json = to_json(
        struct(*columns),
        {"timestampNTZFormat": ts_format, "timestampFormat": f"{ts_format}XXX"},
    )
    return unhex(sha2(row_json, 256))
