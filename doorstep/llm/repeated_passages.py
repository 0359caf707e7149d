"""Remove passages that also occur in an earlier document, using sharded Aho-Corasick automata.

1. **Partition.** A window's *anchor* is its minimizer (the minimum hash of its word n-grams), and its *home* is a
   partition key identifying the block of the first document that contains that anchor. Identical windows share a home,
   and a window whose anchor is unique to one document cannot be a cross-document duplicate. Each document is split into
   *excerpts*: runs of consecutive windows with the same home.
2. **Count.** The windows in the excerpts are counted. Those found in multiple documents are merged into *passages*
   wherever one always follows the other, so every occurrence of a repeated window is covered by a complete passage.
3. **Match.** The passages are compiled into automata, sharded by home, and each excerpt is searched against the shard
   for its home. A text is therefore only searched by automata that can match it.

Hashes only generate candidates; the automata match on the actual words.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lag,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from doorstep.llm.columns import select_keyed_texts
from doorstep.llm.tasks import Columns, map_texts, iter_rows
from doorstep.llm.words import Words, run_starts
from doorstep.operators.joins import lookup_join
from doorstep.storage.scratch import ScratchDir, materialize

# Longer anchors produce fewer chance matches, but more of them must be shuffled.
_ANCHOR_FRACTION = 0.4
# Long documents get one home per block of this many words, which spreads their passages across shards.
_BLOCK_WORDS = 4_096
# These two limits bound automaton depth: longer chains are split into multiple passages and longer words are hashed.
_PASSAGE_WINDOWS = 256
_MAX_WORD_BYTES = 64
_LONG_WORD_PATTERN = re.compile(rb"\S{%d,}" % (_MAX_WORD_BYTES + 1))
_EXCERPT_KEY = ["doc_id", "version", "start"]
_OCCURRENCES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)


def _window_anchors(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first word index and anchor of each window."""
    ngram_size = ceil(_ANCHOR_FRACTION * window)
    text_indices, window_starts = words.windows(window)
    min_hashes = words.run_hashes(
        np.arange(len(words.starts) - ngram_size + 1), ngram_size
    ).view(np.int64)
    covered, num_ngrams = 1, window - ngram_size + 1
    while covered < num_ngrams:
        step = min(covered, num_ngrams - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return text_indices, window_starts, min_hashes[window_starts]


def _explode_anchors(window: int, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    text_indices, window_starts, anchors = _window_anchors(words, window)
    changes = run_starts(text_indices, anchors)
    rows = text_indices[changes]
    return (
        batch["doc_id"].take(rows),
        (window_starts[changes] - words.bounds[rows]) // _BLOCK_WORDS,
        anchors[changes],
    )


def _extract_excerpts(window: int, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    text_indices, window_starts, anchors = _window_anchors(words, window)
    shared_anchors, homes = (
        field.to_numpy()
        for field in batch["homes"].flatten().sort(by="anchor").flatten()
    )
    positions = np.minimum(
        np.searchsorted(shared_anchors, anchors), len(shared_anchors) - 1
    )
    is_shared = shared_anchors[positions] == anchors
    homes = homes[positions]
    starts = run_starts(text_indices, is_shared, homes)
    last_indices = np.append(starts, len(text_indices))[1:] - 1
    starts, last_indices = starts[is_shared[starts]], last_indices[is_shared[starts]]
    byte_ranges = zip(
        words.starts[window_starts[starts]],
        words.ends[window_starts[last_indices] + window - 1],
        strict=True,
    )
    excerpts = [b" ".join(words.data[start:end].split()) for start, end in byte_ranges]
    if (words.ends - words.starts).max(initial=0) > _MAX_WORD_BYTES:
        excerpts = [
            _LONG_WORD_PATTERN.sub(
                lambda word: hashlib.sha384(word[0]).hexdigest().encode(), e
            )
            for e in excerpts
        ]
    rows = text_indices[starts]
    keys = (
        batch["doc_id"].take(rows),
        batch["version"].take(rows),
        window_starts[starts] - words.bounds[rows],
    )
    return *keys, homes[starts], excerpts


def _find_candidate_excerpts(
    texts: DataFrame, window: int, scratch: ScratchDir
) -> DataFrame:
    """Return ``doc_id``, ``version``, word offset ``start``, ``home`` and ``text`` for excerpts that may repeat."""
    anchors = scratch.store(
        map_texts(
            texts,
            partial(_explode_anchors, window),
            "doc_id long, part int, anchor long",
        )
    )
    home = when(
        F.min("doc_id") < F.max("doc_id"),
        xxhash64(F.min("doc_id"), min_by("part", "doc_id")),
    )
    shared_anchors = scratch.store(
        anchors.groupBy("anchor").agg(home.alias("home")).dropna()
    )
    matched_anchors = lookup_join(
        anchors.drop("part"), shared_anchors, ["anchor"]
    ).filter("home IS NOT NULL")
    homes = matched_anchors.groupBy("doc_id").agg(
        collect_set(struct("anchor", "home")).alias("homes")
    )
    schema = "doc_id long, version long, start int, home long, text binary"
    excerpts = map_texts(
        texts.join(homes, "doc_id"), partial(_extract_excerpts, window), schema
    )
    # Co-locate duplicates so that partial aggregation combines most of their windows before the next shuffle.
    return scratch.store(
        excerpts.hint("rebalance", "home").withColumn(
            "excerpt", monotonically_increasing_id()
        )
    )


def _explode_windows(window: int, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    rows, starts = words.windows(window)
    next_hashes = np.append(words.hashes, np.uint64(0))[starts + window] * (
        starts + window < words.bounds[rows + 1]
    )
    keys = [batch[name].to_numpy()[rows] for name in ("home", "doc_id", "excerpt")]
    return (
        *keys,
        starts - words.bounds[rows],
        words.run_hashes(starts, window).view(int),
        next_hashes.view(int),
    )


def _extract_passages(window: int, batch: pa.RecordBatch) -> Columns:
    passages = []
    for home, owner_id, text, chains in iter_rows(
        batch, "home", "doc_id", "text", "chains"
    ):
        words = text.split()
        for chain in chains:
            passage = words[chain["first"] : chain["last"] + window]
            passages.append((home, owner_id, len(passage), b" ".join(passage)))
    return list(zip(*passages, strict=True))


def _find_repeated_passages(excerpts: DataFrame, window: int) -> DataFrame:
    """Return ``home``, ``owner`` (first document containing it), ``n_words`` and ``text`` per repeated passage."""
    schema = "home long, doc_id long, excerpt long, offset int, fingerprint long, following long"
    window_stats = (
        map_texts(excerpts, partial(_explode_windows, window), schema)
        .groupBy("home", "fingerprint")
        .agg(
            min_by("excerpt", "doc_id").alias("excerpt"),
            min_by("offset", "doc_id").alias("offset"),
            count("*").alias("occurrences"),
            (F.min("doc_id") < F.max("doc_id")).alias("recurs"),
            (F.min("following") == F.max("following")).alias("has_one_sequel"),
        )
    )
    window_spec = Window.partitionBy("excerpt").orderBy("offset")
    continues_chain = (
        lag("has_one_sequel").over(window_spec)
        & (lag("offset").over(window_spec) == col("offset") - 1)
        & (lag("occurrences").over(window_spec) == col("occurrences"))
        & (col("offset") % _PASSAGE_WINDOWS != 0)
    )
    chains = (
        window_stats.filter("recurs")
        .withColumn("first", when(continues_chain, None).otherwise(col("offset")))
        .withColumn("first", F.max("first").over(window_spec))
        .groupBy("excerpt", "first")
        .agg(F.max("offset").alias("last"))
        .groupBy("excerpt")
        .agg(collect_list(struct("first", "last")).alias("chains"))
    )
    schema = "home long, owner long, n_words int, text binary"
    return map_texts(
        excerpts.join(chains, "excerpt"), partial(_extract_passages, window), schema
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _join_and_pad(words: bytes) -> str:
    """Decode to one character per byte and pad with spaces so that only whole words match."""
    return f" {words.decode('latin-1')} "


def _find_later_occurrences(
    automaton: ahocorasick.Automaton, doc_id: int, start: int, text: str
) -> Iterator[tuple]:
    position, end = 1, start
    for match_end, (owner_id, n_words) in automaton.iter(text):
        end = end + text.count(" ", position, match_end + 1)
        position = match_end + 1
        if owner_id < doc_id:
            yield end - n_words, end


def _search_shard(passages: pa.Table, excerpts: pa.Table) -> pa.Table:
    if not passages.num_rows:
        return _OCCURRENCES_SCHEMA.empty_table()
    automaton = ahocorasick.Automaton()
    for text, owner_id, n_words in iter_rows(passages, "text", "owner", "n_words"):
        automaton.add_word(_join_and_pad(text), (owner_id, n_words))
    automaton.make_automaton()
    occurrences = [
        {"doc_id": doc_id, "version": version, "start": start, "end": end}
        for doc_id, version, offset, text in iter_rows(excerpts, *_EXCERPT_KEY, "text")
        for start, end in _merge_spans(
            _find_later_occurrences(automaton, doc_id, offset, _join_and_pad(text))
        )
    ]
    return pa.Table.from_pylist(occurrences, _OCCURRENCES_SCHEMA)


def _find_occurrences(
    passages: DataFrame, excerpts: DataFrame, shard_bytes: int, scratch: ScratchDir
) -> DataFrame:
    """Return the word spans where a document repeats a passage from an earlier document.

    To handle skew, an oversized shard's passages are split into parts and its excerpts into slices, so that no group
    exceeds a small multiple of ``shard_bytes``.
    """
    total_bytes = F.sum(length("text"))
    shard = pmod(
        xxhash64("home"),
        lit((passages.agg(total_bytes).first()[0] or 0) // shard_bytes + 1),
    )
    passages = passages.withColumn("shard", shard)
    excerpts = excerpts.withColumn("shard", shard)
    part_counts = passages.groupBy("shard").agg(
        F.ceil(total_bytes / (4 * shard_bytes)).alias("parts")
    )
    slice_counts = excerpts.groupBy("shard").agg(
        F.ceil(total_bytes / (16 * shard_bytes)).alias("slices")
    )
    layout = scratch.store(part_counts.join(slice_counts, "shard"))

    def add_salt_columns(df: DataFrame, part: Column, slice_: Column) -> DataFrame:
        joined = lookup_join(df, layout, ["shard"]).filter("parts IS NOT NULL")
        return joined.select(*df.columns, part.alias("part"), slice_.alias("slice"))

    def explode_salts(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    keys = ["shard", "part", "slice"]
    passage_groups = add_salt_columns(
        passages, pmod(xxhash64("text"), "parts"), explode_salts("slices")
    ).groupBy(keys)
    excerpt_groups = add_salt_columns(
        excerpts, explode_salts("parts"), pmod(xxhash64("excerpt"), "slices")
    ).groupBy(keys)
    return passage_groups.cogroup(excerpt_groups).applyInArrow(
        _search_shard, "doc_id long, version long, start int, end int"
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    results = []
    for text, spans in zip(
        batch["text"].cast(pa.large_binary()).to_pylist(),
        batch["spans"].to_pylist(),
        strict=True,
    ):
        words, kept_words, position = text.split(), [], 0
        removed_spans = _merge_spans(
            (span["start"], span["end"]) for span in spans or []
        )
        for start, end in [*removed_spans, (len(words), len(words))]:
            kept_words += words[position:start]
            position = end
        results.append(
            (
                len(words),
                len(words) - len(kept_words),
                removed_spans,
                b" ".join(kept_words),
            )
        )
    return batch["doc_id"], *zip(*results, strict=True)


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans (word positions,
    end exclusive) and ``kept_text``, the remaining words joined by spaces. Windows are compared on the original input,
    and repeats within a single document are kept. ``shard_bytes`` is the target amount of text per automaton and does
    not affect the result.

    Null or empty text has no words. Rows with the same id are not deduplicated against each other, and rows with a null
    id are excluded from matching. Texts may be any length, other columns are ignored, and empty input gives empty output.
    """
    texts = select_keyed_texts(documents)
    with_id = texts.filter("doc_id IS NOT NULL")
    without_id = texts.filter("doc_id IS NULL")
    with ScratchDir(documents.sparkSession) as scratch:
        excerpts = _find_candidate_excerpts(with_id, window, scratch)
        passages = scratch.store(_find_repeated_passages(excerpts, window))
        occurrences = _find_occurrences(passages, excerpts, shard_bytes, scratch)
        spans = materialize(
            occurrences.groupBy("doc_id", "version").agg(
                collect_set(struct("start", "end")).alias("spans")
            )
        )
    # The spans grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    with_spans = with_id.join(spans.hint("shuffle_hash"), ["doc_id", "version"], "left")
    with_spans = with_spans.unionByName(without_id, allowMissingColumns=True)
    schema = "doc_id long, n_words long, n_removed long, removed array<struct<start: int, end: int>>, kept_text binary"
    return map_texts(with_spans, _remove_spans, schema).withColumn(
        "kept_text", col("kept_text").cast("string")
    )
