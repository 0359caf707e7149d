"""Shared column expressions for text, arrays and document keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SCAN_BLOCK = 128


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once so Spark does not recompute it for each array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def word_ngrams(words: Column, length: int) -> Column:
    """Return all space-joined n-grams of ``length`` words. Bind ``words`` with :func:`let` first."""
    first_words = F.slice(words, 1, greatest(size(words) - (length - 1), lit(0)))
    return transform(
        first_words,
        lambda word, i: concat_ws(" ", word, *[words[i + n] for n in range(1, length)]),
    )


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative sums or maxima of non-negative integers, with a leading zero.

    Appending to an array copies it, so long arrays are scanned in blocks and the block results are then merged.
    """

    def scan(values: Column) -> Column:
        initial = array(lit(0)).cast("array<int>")
        return aggregate(
            values, initial, lambda acc, x: concat(acc, array(combine(last(acc), x)))
        )

    def last(values: Column) -> Column:
        return element_at(values, -1)

    def scan_blocks(values: Column) -> Column:
        block_starts = sequence(lit(1), size(values) + 1, lit(_SCAN_BLOCK))
        return transform(
            block_starts, lambda start: scan(F.slice(values, start, _SCAN_BLOCK))
        )

    def apply_carry(block: Column, carry: Column) -> Column:
        return transform(
            F.slice(block, 1, _SCAN_BLOCK), lambda value: combine(carry, value)
        )

    def merge_blocks(blocks: Column) -> Column:
        return flatten(
            zip_with(
                blocks,
                F.slice(scan(transform(blocks, last)), 1, size(blocks)),
                apply_carry,
            )
        )

    return let(let(numbers, scan_blocks), merge_blocks)


def row_key() -> Column:
    """Build a composite key of ``doc_id`` and a text hash, to distinguish documents with null or duplicate IDs."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("version")
    ).alias("row_key")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the :func:`row_key` fields (``doc_id`` and ``version``) and a non-null ``text``."""
    return documents.select(row_key(), "text").select(
        "row_key.*", text_or_empty().alias("text")
    )


def select_keyed_documents(documents: DataFrame) -> DataFrame:
    """Select the :func:`row_key` and the full row, nested in a ``document`` struct to avoid column name collisions."""
    return documents.select(row_key(), struct("*").alias("document"))


def select_with_row_key(results: DataFrame, *columns: str) -> DataFrame:
    """Select the :func:`row_key` and ``columns`` from results derived from :func:`select_keyed_texts`."""
    return results.select(struct("doc_id", "version").alias("row_key"), *columns)
