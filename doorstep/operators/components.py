"""Connected components by iterative graph contraction.

In each iteration, every node merges into the lowest-ranked node among itself and its neighbours, using a
pseudo-random ranking. The edges between merged nodes form the next, smaller graph. Unlike ranking by id, a
random ranking shrinks even a long chain by a constant factor per iteration. See Boegeholz, Brand and Todor,
"In-database connected component analysis" (2020).
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    min_by,
    when,
    xxhash64,
)

from doorstep.operators.joins import lookup_join
from doorstep.storage.scratch import ScratchDir, checkpoint


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Order endpoints as ``a <= b`` and deduplicate. An edge with one null endpoint becomes a self-loop."""
    return edges.select(
        least(*edges.columns).alias("a"), greatest(*edges.columns).alias("b")
    ).distinct()


def _find_merge_targets(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``target`` it merges into."""
    min_hash_endpoint = when(xxhash64("a") < xxhash64("b"), col("a")).otherwise(
        col("b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("target")
    )
    return candidates.groupBy("node").agg(
        min_by("target", xxhash64("target")).alias("target")
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    remapped_edges = edges.join(targets.toDF("a", "new_a"), "a").join(
        targets.toDF("b", "new_b"), "b"
    )
    return _normalize_edges(
        remapped_edges.select("new_a", "new_b").filter("new_a <> new_b")
    )


def _compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two node-to-target mappings, applying ``earlier`` and then ``later``."""
    joined = earlier.join(later.toDF("target", "final_target"), "target", "left")
    return joined.select("node", coalesce("final_target", "target").alias("target"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component_id`` (minimum node id) and ``component_size`` for a two-column edge list.

    Edges are undirected, and an id paired with null adds a node but no edge. Contraction runs until no edges
    remain, so the result is fully converged. High-degree nodes only go through partial aggregations and joins
    of materialized tables, where Spark splits skewed partitions.
    """
    with ScratchDir(input_edges.sparkSession) as scratch:
        edges = scratch.store(_normalize_edges(input_edges.dropna(how="all")))
        merges = []
        while not merges or not edges.isEmpty():
            merges.append(scratch.store(_find_merge_targets(edges)))
            edges = scratch.store(_contract_edges(edges, merges[-1]))
        members = scratch.store(reduce(_compose_merges, reversed(merges)))
        components = members.groupBy("target").agg(
            F.min("node").alias("component_id"), count("*").alias("component_size")
        )
        return checkpoint(lookup_join(members, components, ["target"]).drop("target"))
