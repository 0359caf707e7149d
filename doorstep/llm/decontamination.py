"""Detect benchmark items in training documents, including reformatted or lightly edited copies.

Each document is scanned with one sliding window per item size. Windows whose SimHash is within a Hamming radius of an
item's become candidates, which are verified by the exact weighted Jaccard similarity of their word shingles.

Item sizes are rounded down to buckets about 25% apart, and each item is indexed by all of its windows of the bucket
size. A few passes therefore cover any mix of lengths, and a verbatim copy always has a window at distance zero.
Verification uses the item's full length. Words that are common in the benchmark are down-weighted in both stages.

Items shorter than the smallest bucket are matched exactly by word sequence. In scripts written without spaces, each
character is treated as a word, so an item is found wherever it starts and ends.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from doorstep.llm.columns import (
    select_keyed_documents,
    select_keyed_texts,
    row_key,
    select_with_row_key,
)
from doorstep.llm.simhash import HammingIndex, SlidingSimHash
from doorstep.llm.tasks import Columns, map_partitions, map_texts, split_batch
from doorstep.llm.words import Words, find_hashes, expand_ranges
from doorstep.storage.scratch import ScratchDir, materialize

_MAX_WEIGHT = 4
# A word's weight drops by one for each threshold that its relative frequency in the benchmark exceeds.
_COMMON_FREQUENCY_THRESHOLDS = (0.0005, 0.0015, 0.0045)
_MIN_COMMON_WORD_COUNT = 5
_MAX_BROADCAST_LEAKS = 500_000
_MATCH_SCHEMA = (
    "doc_id long, version long, item_id long, start int, end int, similarity double"
)
_UNSPACED_SCRIPTS = "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tibetan Javanese Balinese Tai_Tham"
_UNSPACED_CHAR_PATTERN = (
    "[ーｰ" + "".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS.split()) + "]"
)


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for matching document windows to benchmark items.

    Windows whose 64-bit SimHash is within Hamming distance ``radius`` are verified, and match if their similarity is
    at least ``threshold``. Items with fewer than ``min_item_words`` words are too short for fuzzy matching and must
    match exactly.
    """

    radius: int = 11
    shingle_words: int = 3
    threshold: float = 0.5
    min_item_words: int = 6

    def window_size(self, item_words: int) -> int:
        """Return the bucketed window size for an item of this length, or zero if it must match exactly."""
        size = 0
        next_size = max(self.min_item_words, self.shingle_words)
        while next_size <= item_words:
            size = next_size
            next_size = next_size + max(1, next_size // 4)
        return size


@dataclass(frozen=True)
class _WordWeights:
    """The sorted hashes of the benchmark's common words, and their weights."""

    common: np.ndarray
    weights: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        result = np.full(len(hashes), _MAX_WEIGHT)
        hits, positions = find_hashes(hashes, self.common)
        result[hits] = self.weights[positions]
        return result


def _words(texts: pa.Array) -> Words:
    """Tokenise texts into normalised words, treating each character of an unspaced script as a separate word."""
    return Words.folded(
        pc.replace_substring_regex(texts, _UNSPACED_CHAR_PATTERN, r" \0 ")
    )


def _compute_word_weights(items: DataFrame) -> _WordWeights:
    """Compute weights for the benchmark's common words.

    At most 2,000 words can exceed the lowest frequency threshold, so the result is safe to collect for any benchmark.
    """
    words = map_texts(
        items, lambda batch: [_words(batch["text"]).hashes.view(int)], "word long"
    )
    word_counts = words.groupBy("word").count()
    frequencies = word_counts.withColumn(
        "share", col("count") / word_counts.agg(F.sum("count")).scalar()
    )
    common = frequencies.filter(
        (col("share") > min(_COMMON_FREQUENCY_THRESHOLDS))
        & (col("count") >= _MIN_COMMON_WORD_COUNT)
    ).collect()
    hashes = np.array([row.word for row in common], int).view(np.uint64)
    weights = _MAX_WEIGHT - np.searchsorted(
        _COMMON_FREQUENCY_THRESHOLDS, [row.share for row in common]
    )
    return _WordWeights(np.sort(hashes), weights[np.argsort(hashes)])


class _WeightedTexts:
    def __init__(self, texts: pa.Array, weights: _WordWeights) -> None:
        self.words = _words(texts)
        self._weights = weights.of(self.words.hashes)
        self.simhash = SlidingSimHash(self.words.hashes, self._weights)

    def sequence(self, start: int, length: int) -> bytes:
        """Return the concatenated hashes of ``length`` consecutive words beginning at ``start``."""
        return self.words.hashes[start : start + length].tobytes()

    def shingles(self, start: int, end: int, length: int) -> dict[tuple, int]:
        """Map each distinct shingle in the word range to the sum of its word weights."""
        hashes = self.words.hashes[start:end].tolist()
        weights = self._weights[start:end].tolist()
        return {
            tuple(hashes[i : i + length]): sum(weights[i : i + length])
            for i in range(end - start - length + 1)
        }


def _weighted_jaccard(left: dict[tuple, int], right: dict[tuple, int]) -> float:
    shared_weight = sum(left[shingle] for shingle in left.keys() & right.keys())
    return shared_weight / (sum(left.values()) + sum(right.values()) - shared_weight)


class _ItemIndex:
    """Index of one benchmark block: a Hamming index per window size and an exact lookup per short-item length."""

    def __init__(
        self, items: list[tuple[int, str]], weights: _WordWeights, rule: MatchRule
    ) -> None:
        self._ids, texts = zip(*items, strict=True)
        self._items = _WeightedTexts(pa.array(texts), weights)
        self._weights = weights
        self._rule = rule
        words = self._items.words
        sizes = np.array([rule.window_size(count) for count in words.counts])
        self._by_size = {}
        for size in set(sizes.tolist()) - {0}:
            item_idx, starts = expand_ranges(
                words.bounds[:-1], np.where(sizes == size, words.counts - size + 1, 0)
            )
            index = HammingIndex(
                self._items.simhash.fingerprints(size)[starts], rule.radius
            )
            self._by_size[size] = index, item_idx, starts - words.bounds[item_idx]
        short_idx = np.flatnonzero((sizes == 0) & (words.counts > 0))
        self._short_items = defaultdict(list)
        for item in short_idx:
            self._short_items[
                self._items.sequence(words.bounds[item], words.counts[item])
            ].append(item)
        self._short_hashes = {
            length: np.unique(
                words.run_hashes(
                    words.bounds[short_idx[words.counts[short_idx] == length]], length
                )
            )
            for length in set(words.counts[short_idx].tolist())
        }

    def _exact_matches(
        self, texts: _WeightedTexts
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(row, item, start, end)`` for each short item's first occurrence in a text, relative to that text."""
        for length, item_hashes in self._short_hashes.items():
            rows, window_starts = texts.words.windows(length)
            hits, positions = find_hashes(
                texts.words.run_hashes(window_starts, length), item_hashes
            )
            first_hits = hits[
                np.unique(rows[hits] * len(item_hashes) + positions, return_index=True)[
                    1
                ]
            ]
            for row, window_start in zip(
                rows[first_hits], window_starts[first_hits], strict=True
            ):
                start = window_start - texts.words.bounds[row]
                for item in self._short_items.get(
                    texts.sequence(window_start, length), ()
                ):
                    yield row, item, start, start + length

    def _candidates(self, texts: _WeightedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(row, item, start, end)`` per candidate, with the batch-relative word range of the full item."""
        bounds = texts.words.bounds
        for size, (index, items, offsets) in self._by_size.items():
            for position, entry in index.search(texts.simhash.fingerprints(size)):
                row = bounds.searchsorted(position, "right") - 1
                item = items[entry]
                start = position - offsets[entry]
                if position + size <= bounds[row + 1]:
                    end = start + self._items.words.counts[item]
                    yield row, item, max(start, bounds[row]), min(end, bounds[row + 1])

    def matches(self, batch: pa.RecordBatch) -> Columns:
        """Return the best verified window for each (text, item) pair, breaking ties by earliest position."""
        texts = _WeightedTexts(batch["text"], self._weights)
        shingle_size = self._rule.shingle_words
        best = {
            (row, item): (start, end, 1.0)
            for row, item, start, end in self._exact_matches(texts)
        }
        for row, item, start, end in sorted(set(self._candidates(texts))):
            item_shingles = self._items.shingles(
                *self._items.words.bounds[item : item + 2], shingle_size
            )
            similarity = _weighted_jaccard(
                item_shingles, texts.shingles(start, end, shingle_size)
            )
            if (
                similarity >= self._rule.threshold
                and similarity > best.get((row, item), (0, 0, -1))[2]
            ):
                best[row, item] = (
                    start - texts.words.bounds[row],
                    end - texts.words.bounds[row],
                    similarity,
                )
        records = [
            (
                batch["doc_id"][row].as_py(),
                batch["version"][row].as_py(),
                self._ids[item],
                *window,
            )
            for (row, item), window in best.items()
        ]
        return list(zip(*records, strict=True))


def _search_benchmark_block(
    block: Broadcast, rule: MatchRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    items, weights = block.value
    if items:
        index = _ItemIndex(items, weights, rule)
        yield from (
            index.matches(batch[chunk])
            for batch in batches
            for chunk in split_batch(batch["text"])
        )


def _find_contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule, block_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``version`` and ``matches`` for documents with at least one match."""
    spark = documents.sparkSession
    texts = select_keyed_texts(documents)
    with ScratchDir(spark) as scratch:
        items = scratch.store(
            benchmark.select(col("item_id").cast("long"), "text")
            .filter("text <> ''")
            .distinct()
        )
        weights = _compute_word_weights(items)
        num_blocks = (
            items.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) // block_bytes + 1
        results = []
        for block_id in range(num_blocks):
            block_items = items.filter(
                pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
            )
            block = spark.sparkContext.broadcast(
                (list(map(tuple, block_items.collect())), weights)
            )
            results.append(
                scratch.store(
                    map_partitions(
                        texts,
                        partial(_search_benchmark_block, block, rule),
                        _MATCH_SCHEMA,
                    )
                )
            )
            block.unpersist()
        matches = sort_array(
            collect_set(struct("item_id", "start", "end", "similarity"))
        )
        return materialize(
            reduce(DataFrame.union, results)
            .groupBy("doc_id", "version")
            .agg(matches.alias("matches"))
        )


def find_benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the ``matches`` against ``benchmark`` for each input row.

    Each match holds the ``item_id``, the ``start`` and ``end`` word offsets of its best window, and the ``similarity``.
    Case and punctuation are ignored. The benchmark is broadcast in blocks of about ``block_bytes``, with one pass over
    the documents per block. Document text is never shuffled, and the block size does not affect the results.

    Texts that are null or have no words never match, in either input. IDs are passed through, so they may be null or
    duplicated; benchmark items are deduplicated. Texts may be any length, other columns are ignored, and either
    DataFrame may be empty.
    """
    leaks = select_with_row_key(
        _find_contaminated_documents(documents, benchmark, rule, block_bytes), "matches"
    )
    joined = documents.select(row_key()).join(leaks, "row_key", "left")
    return joined.select(
        "row_key.doc_id",
        col("matches").isNotNull().alias("contaminated"),
        coalesce("matches", array()).alias("matches"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Drop the rows that :func:`find_benchmark_leaks` flags as contaminated, preserving all input columns.

    If the leak count is small enough, the leak keys are broadcast to avoid shuffling document text.
    """
    leaks = select_with_row_key(
        _find_contaminated_documents(documents, benchmark, rule, block_bytes)
    )
    leaks = broadcast(leaks) if leaks.count() <= _MAX_BROADCAST_LEAKS else leaks
    return (
        select_keyed_documents(documents)
        .join(leaks, "row_key", "left_anti")
        .select("document.*")
    )
