"""Cluster near-duplicate documents using MinHash LSH with sequential Bayesian verification.

Documents with identical shingle sets are merged first. The rest form candidate pairs if they share an LSH bucket in
any band. A pair's signatures are compared batch by batch until the posterior rules it out, and the remaining pairs are
verified on their full shingle sets. Pairs are never materialized as rows: documents are compared within *tiles* of
bounded size, which skip already connected pairs and emit only one label per document.

1. Each document is assigned to one tile of its *leader*, the smallest id in any of its buckets. This resolves most
   groups.
2. Buckets that still contain pairs that are neither connected nor compared are split into blocks, which are compared
   pairwise. Two exact optimizations avoid quadratic cost in oversized buckets: documents with too many unique
   shingles are pruned first, and blocks of the bucket's largest group are not compared with each other.
"""

import hashlib
from collections import namedtuple
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from doorstep.llm.columns import (
    select_keyed_documents,
    select_keyed_texts,
    select_with_row_key,
)
from doorstep.llm.minhash import SimilarityConfig, compute_signatures
from doorstep.llm.tasks import Columns, map_partitions, map_texts, iter_rows
from doorstep.llm.words import Words
from doorstep.operators.components import connected_components
from doorstep.operators.joins import lookup_join
from doorstep.storage.scratch import ScratchDir, materialize

BLOCK_SHINGLES = 250_000
# Fixed per-document overhead, in shingles, which bounds the number of documents in a block.
_SHINGLES_PER_DOCUMENT = 500
# Up to this many low-id documents per leader are replicated to all of its tiles to keep their labels consistent.
_NUM_PIVOTS = 16
_OUTPUT_BATCH_ROWS = 10_000

# Members with the same ``label`` are already connected. Those sharing a ``cell`` or ``side`` are compared elsewhere.
_Member = namedtuple("_Member", "tile band doc_id label cell side signature shingles")
Link = Callable[[DataFrame], DataFrame]


def _shingle_sets(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> list[np.ndarray]:
    return Words(pc.ascii_lower(batch["text"])).shingle_sets(similarity.shingle_words)


def _sketch_batch(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    sets = _shingle_sets(batch, similarity)
    digests = [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
    return (
        batch["doc_id"],
        batch["version"],
        list(map(len, sets)),
        digests,
        list(map(bytes, compute_signatures(sets))),
    )


def _shingle_batch(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    return (
        batch["doc_id"],
        batch["signature"],
        list(map(bytes, _shingle_sets(batch, similarity))),
    )


def _tile_labels(members: list[_Member], similarity: SimilarityConfig) -> np.ndarray:
    """Return the smallest label that each member is connected to within the tile.

    A tile with a band compares only pairs that share no earlier band. A tile without one compares all candidates.
    """
    labels, cells, sides = np.array(
        [(member.label, member.cell, member.side) for member in members]
    ).T.copy()
    signatures = np.array(
        [np.frombuffer(member.signature, np.uint16) for member in members]
    )
    sets = [np.frombuffer(member.shingles, np.uint64) for member in members]
    band_keys = similarity.band_keys(signatures)
    band = members[0].band
    for row in range(1, len(members)):
        is_unresolved = (
            (labels[:row] != labels[row])
            & (cells[:row] != cells[row])
            & (sides[:row] != sides[row])
        )
        unresolved = np.flatnonzero(is_unresolved)
        band_matches = band_keys[unresolved] == band_keys[row]
        candidates = unresolved[
            (
                band_matches.any(axis=1)
                if band is None
                else band_matches.argmax(axis=1) == band
            )
        ]
        pending = similarity.survivors(signatures, row, candidates)
        batch_size = 1
        while len(pending):
            batch, pending = pending[:batch_size], pending[batch_size:]
            connected = {
                labels[row],
                *labels[
                    batch[similarity.links(sets[row], [sets[other] for other in batch])]
                ],
            }
            for label in connected:
                labels[labels == label] = min(connected)
            pending = pending[labels[pending] != labels[row]]
            batch_size = 4 * batch_size
    return labels


def _label_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows = (
        _Member(*row) for batch in batches for row in iter_rows(batch, *_Member._fields)
    )
    edges = []
    for _, tile in groupby(rows, lambda member: member.tile):
        members = list(tile)
        labels = zip(members, _tile_labels(members, similarity).tolist(), strict=True)
        edges += {
            (member.label, label) for member, label in labels if member.label != label
        }
        if len(edges) >= _OUTPUT_BATCH_ROWS:
            yield list(zip(*edges, strict=True))
            edges = []
    yield list(zip(*edges, strict=True))


def _find_label_edges(
    seats: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return an edge for each ``label`` that is connected to a ``smaller`` one.

    Documents are repartitioned by their tile assignments in ``seats`` and compared within each tile.
    """
    members = (
        seats.join(sets, "doc_id")
        .select(*_Member._fields)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return map_partitions(
        members, partial(_label_tiles, similarity), "label long, smaller long"
    )


def _bucket_members(
    representatives: DataFrame, similarity: SimilarityConfig, scratch: ScratchDir
) -> DataFrame:
    """Return ``doc_id``, ``band``, ``bucket`` and its smallest id (``first``) for buckets with multiple documents."""
    num_bands = similarity.banding[0]
    width = 2 * similarity.banding[1]
    keys = [
        xxhash64(lit(band), substring("signature", band * width + 1, width))
        for band in range(num_bands)
    ]
    entries = representatives.select(
        "doc_id", posexplode(array(*keys)).alias("band", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_buckets = scratch.store(buckets.filter("first < last").drop("last"))
    return lookup_join(entries, shared_buckets, ["bucket"]).filter("first IS NOT NULL")


def _hash_block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(num_blocks_col))


def _assign_leader_blocks(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Add the leader's block count (``blocks``), ``is_pivot``, and the document's block key (``cell``)."""
    pivot_slot = pmod(xxhash64("doc_id"), lit(_NUM_PIVOTS))
    leaders = candidates.groupBy("leader").agg(
        ceil(F.sum("room") / block_shingles).alias("blocks"),
        array_compact(
            array(
                *[
                    F.min(when(pivot_slot == n, col("doc_id")))
                    for n in range(_NUM_PIVOTS)
                ]
            )
        ).alias("pivots"),
    )
    is_pivot = (col("blocks") > 1) & array_contains("pivots", col("doc_id"))
    assignments = (
        lookup_join(candidates, leaders, ["leader"])
        .withColumn("is_pivot", is_pivot)
        .drop("pivots")
    )
    return assignments.withColumn("cell", xxhash64("leader", _hash_block_id("blocks")))


def _assign_leader_tiles(block_assignments: DataFrame) -> DataFrame:
    all_blocks = sequence(lit(0), col("blocks") - 1)
    blocks = when(col("is_pivot"), all_blocks).otherwise(
        array(_hash_block_id("blocks"))
    )
    return block_assignments.withColumn("block", explode(blocks)).select(
        array("leader", "block").alias("tile"),
        lit(None).cast("int").alias("band"),
        *[col("doc_id").alias(name) for name in ("doc_id", "label", "cell", "side")],
    )


def _find_unresolved_buckets(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return the buckets that still contain unresolved pairs.

    ``main`` is the label of the bucket's largest group, or null if the bucket fits in one block. ``main_blocks`` and
    ``other_blocks`` are the block counts for that group and for the remaining members. ``smallest`` is the size of
    the bucket's smallest shingle set.
    """
    groups = members.groupBy("bucket", "label").agg(
        F.sum("room").alias("room"),
        F.min("size").alias("size"),
        F.min("cell").alias("low"),
        F.max("cell").alias("high"),
    )
    main_group_size = when(F.sum("room") > block_shingles, F.max("room")).otherwise(0)
    buckets = groups.groupBy("bucket").agg(
        ((count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_open"),
        F.min("size").alias("smallest"),
        when(main_group_size > 0, max_by("label", "room")).alias("main"),
        ceil(main_group_size / block_shingles).alias("main_blocks"),
        ceil((F.sum("room") - main_group_size) / block_shingles).alias("other_blocks"),
    )
    return buckets.filter("is_open")


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        sets = [
            np.frombuffer(shingles, np.int64)
            for shingles in batch["shingles"].to_pylist()
        ]
        yield np.repeat(
            batch["doc_id"].to_numpy(), list(map(len, sets))
        ), np.concatenate(sets)


def _prune_unmatchable_members(
    members: DataFrame, unresolved_buckets: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the members of unresolved buckets, pruning those in oversized buckets that cannot reach ``threshold``.

    The upper bound on similarity assumes that a document shares all of its non-unique shingles with the smallest set
    that could contain them.
    """
    unresolved = lookup_join(members, unresolved_buckets, ["bucket"]).filter("is_open")
    sets_to_check = sets.join(
        unresolved.filter("main IS NOT NULL").select("doc_id").distinct(), "doc_id"
    )
    by_shingle = map_partitions(
        sets_to_check, _explode_shingles, "doc_id long, shingle long"
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    ).filter("holders = 1")
    with_counts = unresolved.join(
        unique_shingles.groupBy("doc_id").agg(count("*").alias("own")), "doc_id", "left"
    )
    max_overlap = col("size") - col("own")
    is_below_threshold = max_overlap + 0.5 < threshold * (
        col("own") + greatest("smallest", max_overlap)
    )
    is_prunable = col("main").isNotNull() & col("has_one_set") & is_below_threshold
    return with_counts.filter(~is_prunable.eqNullSafe(True)).select(members.columns)


def _assign_bucket_tiles(
    members: DataFrame, unresolved_buckets: DataFrame
) -> DataFrame:
    is_main = col("label").eqNullSafe(col("main"))
    other_blocks = col("other_blocks")
    block = when(is_main, other_blocks + _hash_block_id("main_blocks")).otherwise(
        _hash_block_id("other_blocks")
    )
    paired_blocks = sequence(
        lit(0),
        when(is_main, other_blocks).otherwise(other_blocks + col("main_blocks")) - 1,
    )
    unresolved = lookup_join(members, unresolved_buckets, ["bucket"]).filter("is_open")
    return unresolved.select(
        "*", block.alias("block"), explode(paired_blocks).alias("partner")
    ).select(
        array("bucket", least("block", "partner"), greatest("block", "partner")).alias(
            "tile"
        ),
        "band",
        "doc_id",
        "label",
        "cell",
        when(col("block") == col("partner"), col("doc_id"))
        .otherwise(col("block"))
        .alias("side"),
    )


def _build_candidate_shingle_sets(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    candidate_texts = texts.join(
        candidates.select("doc_id", "version", "signature"), ["doc_id", "version"]
    )
    schema = "doc_id long, signature binary, shingles binary"
    return map_texts(
        candidate_texts.dropDuplicates(["doc_id", "version"]),
        partial(_shingle_batch, similarity),
        schema,
    )


def _label_by_leader(
    candidates: DataFrame, find_edges: Link, block_shingles: int, scratch: ScratchDir
) -> DataFrame:
    """Assign each candidate a ``label`` (step 1). ``aliases`` holds the labels a pivot received across its tiles."""
    sized = candidates.groupBy("doc_id", "leader").agg(
        F.sum(col("n_shingles") + _SHINGLES_PER_DOCUMENT).alias("room"),
        F.min("n_shingles").alias("size"),
        (count("*") == 1).alias("has_one_set"),
    )
    block_assignments = scratch.store(_assign_leader_blocks(sized, block_shingles))
    edges = find_edges(_assign_leader_tiles(block_assignments)).toDF("doc_id", "label")
    min_labels = edges.groupBy("doc_id").agg(
        F.min("label").alias("label"), collect_set("label").alias("aliases")
    )
    return block_assignments.join(min_labels, "doc_id", "left").withColumn(
        "label", coalesce("label", "doc_id")
    )


def _find_components(
    representatives: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return ``doc_id`` and ``root`` (its component's smallest id) for each representative that shares a bucket."""
    members = scratch.store(_bucket_members(representatives, similarity, scratch))
    candidates = scratch.store(
        representatives.join(
            members.groupBy("doc_id").agg(F.min("first").alias("leader")), "doc_id"
        )
    )
    sets = scratch.store(_build_candidate_shingle_sets(candidates, texts, similarity))
    find_edges = partial(_find_label_edges, sets=sets, similarity=similarity)
    labelled = scratch.store(
        _label_by_leader(candidates, find_edges, block_shingles, scratch)
    )

    details = labelled.select("doc_id", "label", "cell", "room", "size", "has_one_set")
    members = scratch.store(members.drop("first").join(details, "doc_id"))
    unresolved_buckets = scratch.store(
        _find_unresolved_buckets(members, block_shingles)
    )
    if not unresolved_buckets.filter("main IS NOT NULL").isEmpty():
        members = scratch.store(
            _prune_unmatchable_members(
                members, unresolved_buckets, sets, similarity.threshold
            )
        )
        unresolved_buckets = scratch.store(
            _find_unresolved_buckets(members, block_shingles)
        )
    pivot_edges = labelled.filter("is_pivot").select("doc_id", explode("aliases"))
    components = connected_components(
        find_edges(_assign_bucket_tiles(members, unresolved_buckets)).union(pivot_edges)
    )
    with_components = lookup_join(
        labelled, components.withColumnRenamed("node", "label"), ["label"]
    )
    return with_components.select(
        "doc_id", coalesce("component_id", "label").alias("root")
    )


def _group_documents(
    documents: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    texts = select_keyed_texts(documents)
    schema = (
        "doc_id long, version long, n_shingles long, digest binary, signature binary"
    )
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    with ScratchDir(documents.sparkSession) as scratch:
        sketches = map_texts(texts, partial(_sketch_batch, similarity), schema)
        sketches = scratch.store(
            sketches.withColumn("digest", when(is_matchable, col("digest")))
        )
        first_per_digest = (
            sketches.filter(is_matchable)
            .groupBy("digest")
            .agg(F.min(struct(*sketches.columns)).alias("first"))
        )
        representatives = scratch.store(first_per_digest.select("first.*"))
        roots = representatives.join(
            _find_components(
                representatives, texts, similarity, block_shingles, scratch
            ),
            "doc_id",
            "left",
        )
        roots = scratch.store(
            roots.select("digest", coalesce("root", "doc_id").alias("root"))
        )
        component_id = coalesce("root", "doc_id")
        return materialize(
            lookup_join(sketches.drop("signature"), roots, ["digest"]).select(
                "doc_id",
                "version",
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("doc_id")).alias("kept"),
            )
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` for each input row.

    Text is tokenized on whitespace after ASCII lowercasing. A text shorter than one shingle becomes a single shingle.
    ``block_shingles`` bounds memory use per task and does not affect the result.

    Rows with a null id or no words are never matched and are always kept. Duplicate rows get the same result, and
    different texts that each first occur under the same id are treated as connected. Texts may have any length, other
    columns are ignored, and empty input produces empty output.
    """
    return _group_documents(documents, similarity, block_shingles).drop("version")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, with all columns. Duplicate rows appear once."""
    retained = _group_documents(documents, similarity, BLOCK_SHINGLES).filter("kept")
    retained_documents = select_keyed_documents(documents).join(
        select_with_row_key(retained), "row_key", "left_semi"
    )
    return retained_documents.dropDuplicates(["row_key"]).select("document.*")
