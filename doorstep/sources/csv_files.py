"""Strict reader for CSV files with a header and a declared schema that reports an outcome for every line.

Spark's CSV source repairs malformed quotes, silently drops blank lines and does not preserve corrupt lines exactly.
Files are therefore read as text, and each line is validated and passed to the same parser through ``from_csv``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_csv,
    lit,
    monotonically_increasing_id,
    nullif,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from doorstep.functions.text import parse_strict

LINE_DETAILS = ("file_path", "line_text", "reason")

# Matches one CSV field, either quoted (with embedded quotes doubled) or unquoted.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def _read_lines(spark: SparkSession, path: str, line_sep: str | None) -> DataFrame:
    """Return ``file_path``, ``line_text`` and ``is_header`` for each line, without shuffling the lines."""
    lines = spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    # Safe to broadcast: one position per file is smaller than the file listing already held on the driver.
    headers = (
        lines.filter("file_block_start = 0")
        .groupBy("file_path")
        .agg(F.min("position").alias("position"))
    )
    header_flags = headers.select("position", lit(True).alias("is_header"))
    return lines.join(broadcast(header_flags), "position", "left").fillna(
        False, "is_header"
    )


def read_csv_files(
    spark: SparkSession, path: str, schema: StructType, line_sep: str | None = None
) -> DataFrame:
    """Read the files at ``path`` as one row per line, with the ``schema`` columns, ``LINE_DETAILS`` and ``outcome``.

    The outcome is 'header' for a file's first line and 'skipped' for an empty line. Any other line is
    'loaded' if it has exactly the declared fields, each empty or valid for its type; otherwise it is
    'rejected' with a ``reason``. Empty fields become null, and whitespace is not trimmed. ``line_sep`` sets the
    line separator; by default CR, LF and CRLF are all accepted.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    cells = from_csv("line_text", string_schema.toDDL(), {"escape": '"'})
    is_well_formed = col("line_text").rlike(
        rf"\A{','.join([_CELL_PATTERN] * len(schema))}\z"
    )
    reason = when(~is_well_formed, f"not {len(schema)} cells")
    values = {}
    for field in schema:
        raw_value = nullif(col("cells")[field.name], lit(""))
        values[field.name] = parse_strict(raw_value, field.dataType)
        reason = reason.when(
            raw_value.isNotNull() & values[field.name].isNull(), f"bad {field.name}"
        )
    outcome = (
        when(col("is_header"), "header")
        .when(col("line_text") == "", "skipped")
        .when(col("reason").isNull(), "loaded")
        .otherwise("rejected")
    )
    parsed_df = (
        _read_lines(spark, path, line_sep)
        .withColumn("cells", cells)
        .withColumns({**values, "reason": reason})
    )
    return parsed_df.select(*values, *LINE_DETAILS, outcome.alias("outcome"))
