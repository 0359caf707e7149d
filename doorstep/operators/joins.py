"""Skew-resistant joins for data in which one key, possibly null, accounts for a large fraction of the rows."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    first,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from doorstep.functions.text import row_hash
from doorstep.operators.skew import detect_hot_keys
from doorstep.storage.partitions import rebalance_for_write

# A hash table of two million 64-bit keys takes a few tens of megabytes.
MAX_BROADCAST_KEYS = 2_000_000
# Bloom filter size in 64-bit words. It fits the same memory budget regardless of the number of keys.
FILTER_WORDS = 1_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], keep_unused: bool = False
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which has one row per key. ``keep_unused`` makes it a full outer join.

    Hot keys are detected by sampling first, because Spark's built-in skew handling misses them: it does not
    apply to full joins or when the lookup retains the partitioning of its aggregation, and it measures
    compressed bytes, which stay small even for a million identical rows.
    """
    return skew_join(df, lookup_df, keys, detect_hot_keys(df, keys), keep_unused)


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_hot_key: Column | None,
    keep_unused: bool = False,
) -> DataFrame:
    """Run a :func:`lookup_join` with a precomputed hot key predicate for ``df``.

    The single lookup row for each hot key is broadcast, so rows with those keys are not shuffled.
    """
    keys = list(keys)
    how = "full" if keep_unused else "left"
    if is_hot_key is None:
        return df.join(lookup_df, keys, how)
    hot_df = df.filter(is_hot_key)
    hot_lookup_df = lookup_df.filter(is_hot_key)
    parts = [
        df.filter(~is_hot_key).join(lookup_df.filter(~is_hot_key), keys, how),
        hot_df.join(broadcast(hot_lookup_df), keys, "left"),
    ]
    if keep_unused:
        parts.append(
            hot_lookup_df.join(hot_df.select(keys).distinct(), keys, "left_anti")
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


def flag_matching_rows(
    df: DataFrame, keys_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``is_listed``, which is true if any of ``columns`` matches a value in the single-column ``keys_df``.

    The keys are counted and broadcast if there are few enough. Otherwise :func:`lookup_join` is used.
    """
    is_small = keys_df.count() <= MAX_BROADCAST_KEYS
    flagged = df
    flag_cols = [f"{column}_is_listed" for column in columns]
    for column, flag_col in zip(columns, flag_cols, strict=True):
        keys = keys_df.toDF(column).distinct().withColumn(flag_col, lit(True))
        flagged = (
            flagged.join(broadcast(keys), column, "left")
            if is_small
            else lookup_join(flagged, keys, [column])
        )
    return flagged.select(
        *df.columns, coalesce(*flag_cols, lit(False)).alias("is_listed")
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and rows whose key definitely is not.

    The keys are broadcast as a Bloom filter of bounded size, so ``df`` is not shuffled. The false positive rate
    grows with the number of keys.
    """
    # Cast to a common type, because equal values of different types can hash differently.
    key_hash = xxhash64(
        col(key).cast(df.select(key).union(keys_df.select(key)).schema[0].dataType)
    )
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    one = lit(1).cast("long")
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    ]
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    bloom_df = keys_df.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    is_hit = (col("filter_word") == word_index) & (
        col("filter_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_df), is_hit, "left_semi"), df.join(
        broadcast(bloom_df), is_hit, "left_anti"
    )


def _split_by_join(
    df: DataFrame, keys: DataFrame, num_keys: int, gather_by: str | None = None
) -> tuple[DataFrame, DataFrame]:
    if num_keys <= MAX_BROADCAST_KEYS:
        parts = [
            df.join(broadcast(keys), keys.columns, how)
            for how in ("left_semi", "left_anti")
        ]
    else:
        candidates, unmatched = split_by_bloom_filter(df, keys, *keys.columns)
        flagged = flag_matching_rows(candidates, keys, keys.columns)
        false_positives = flagged.filter("NOT is_listed").select(df.columns)
        parts = [
            flagged.filter("is_listed"),
            unmatched.union(rebalance_for_write(false_positives, gather_by)),
        ]
    return parts[0].select(df.columns), parts[1].select(df.columns)


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, gather_by: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` is in ``keys_df`` and all other rows.

    The keys are counted and broadcast if there are few enough. Otherwise only the rows that pass
    :func:`split_by_bloom_filter` are shuffled and joined. False positives are rebalanced by the ``gather_by``
    column, if one is given.
    """
    return _split_by_join(df, keys_df.select(key), keys_df.count(), gather_by)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows whose ``key`` is in ``keys_df``, pushing the key range down to the scan."""
    num_keys, min_key, max_key = keys_df.agg(count("*"), F.min(key), F.max(key)).first()
    return _split_by_join(
        df.filter(col(key).between(min_key, max_key)), keys_df.select(key), num_keys
    )[0]


def find_new_rows(
    candidates: DataFrame, existing: DataFrame, near_key: Sequence[str]
) -> DataFrame:
    """Return the distinct ``candidates`` that are not in ``existing``, using null-safe equality.

    ``near_key`` is a blocking key: a few columns that distinguish most rows. Existing rows that match no candidate
    on it are filtered out first, and the rest are compared by a digest of all columns. Full existing rows are
    never shuffled.
    """
    columns = candidates.columns
    key_hash = xxhash64(*near_key).alias("key_hash")
    digest = row_hash(columns).alias("digest")
    # Align the schemas, because equal values of different types can hash differently.
    candidates = candidates.to(existing.select(columns).schema.toNullable())
    key_matches, _ = split_by_keys(
        existing.select(key_hash, digest), candidates.select(key_hash), "key_hash"
    )
    # Unlike an anti-join, an aggregation collapses duplicates before the shuffle.
    hashed_candidates = candidates.select(digest, struct(columns).alias("row"))
    combined = hashed_candidates.unionByName(
        key_matches.select("digest"), allowMissingColumns=True
    )
    deduped = combined.groupBy("digest").agg(
        first("row").alias("row"), bool_or(col("row").isNull()).alias("is_stored")
    )
    return deduped.filter("NOT is_stored").select("row.*")
