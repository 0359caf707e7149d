"""Sample overlapping sources to match target mixture weights.

Spark sums document sizes per source membership pattern. A min-cost flow over these totals determines how many tokens
each pattern allocates to each source. The documents of a pattern are then logically concatenated in a seeded order,
once per epoch. Each source gets a contiguous token range and samples every document whose midpoint falls within it.

No global sort is needed. Size totals per rank bucket (``slice``) locate the few *boundary documents* in which a range
ends. Every other document is then assigned by comparing its rank with theirs, without a shuffle.

With at most ``MAX_PATTERNS`` patterns, the totals are collected to the driver and their token ranges (*routes*) are
broadcast. Beyond that, planning is distributed: targets are computed by aggregation, a source that shares no documents
is allocated its target directly, and only overlapping sources need the flow solver.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle
from math import fsum, ldexp

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_sort,
    asc_nulls_last,
    bool_or,
    broadcast,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    floor,
    from_json,
    get,
    least,
    lit,
    log2,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    transform,
    try_mod,
    when,
    xxhash64,
)

from doorstep.llm.flow import Source, allocate_capped_targets, solve_min_cost_flow
from doorstep.operators.joins import lookup_join
from doorstep.operators.skew import get_shuffle_partitions
from doorstep.storage.scratch import ScratchDir, materialize

MAX_PATTERNS = 100_000
_SLICES_PER_TASK = 4
_ROUTES_SCHEMA = (
    "pattern string, tape long, stretches array<struct<source: string, end: long>>"
)
_QUOTAS_SCHEMA = "source string, source_size long, target double"
_WEIGHTS_SCHEMA = "source string, weight double"

# A weights DataFrame has one row per ``source``, with its ``weight``.
Weights = Mapping[Source, float] | DataFrame


@dataclass(frozen=True)
class Mix:
    """The result of :func:`mix_sources`.

    ``draws`` has one row per input row: the original row as ``document``, its ``size``, and ``drawn_for``, an array
    with the source of each sampled copy. ``quotas`` has one row per ``source``, with its ``source_size`` and
    ``target``. ``are_few`` indicates that the quotas are small enough to broadcast.
    """

    draws: DataFrame
    quotas: DataFrame
    are_few: bool

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each input row repeated as many times as it was sampled."""
        return self.draws.select("document", explode("drawn_for")).select("document.*")

    def draws_with_quota(self, source: Column) -> DataFrame:
        """Join each draw to the quota for ``source``, which must be one of the document's sources."""
        quotas = self.quotas.withColumn("pattern", _source_pattern(array("source")))
        draws = self.draws.withColumn("pattern", _source_pattern(array(source)))
        return _join_lookup(draws, quotas, ["pattern"], self.are_few).drop("pattern")


def _source_pattern(sources: Column) -> Column:
    return to_json(
        array_sort(
            array_distinct(coalesce(sources.cast("array<string>"), array(lit(None))))
        )
    )


def _join_lookup(
    df: DataFrame, lookup: DataFrame, keys: list[str], use_broadcast: bool
) -> DataFrame:
    """Inner join ``df`` to ``lookup``, which must have one row per join key."""
    if use_broadcast:
        return df.join(broadcast(lookup), keys)
    return (
        lookup_join(df, lookup.withColumn("is_listed", lit(True)), keys)
        .filter("is_listed")
        .drop("is_listed")
    )


def _collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect all rows, or return ``None`` if there are more than ``MAX_PATTERNS``."""
    rows = df.limit(MAX_PATTERNS + 1).collect()
    return rows if len(rows) <= MAX_PATTERNS else None


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> Weights:
    """Assign ``weights`` round-robin to the distinct ``source`` values, in code point order with nulls last.

    Returns a DataFrame if there are more than ``MAX_PATTERNS`` sources, and a dict otherwise.
    """
    sources = documents.select("source").distinct()
    if (source_rows := _collect_if_small(sources)) is not None:
        names = sorted(
            (row.source for row in source_rows),
            key=lambda source: (source is None, source),
        )
        return dict(zip(names, cycle(weights)))
    order = asc_nulls_last("source")
    num_partitions = get_shuffle_partitions(sources)
    with ScratchDir(documents.sparkSession) as scratch:
        partitioned = scratch.store(
            sources.repartitionByRange(num_partitions, order).withColumn(
                "part", spark_partition_id()
            )
        )
        counts = dict(partitioned.groupBy("part").count().collect())
        offsets = lit(
            [
                0,
                *accumulate(
                    counts.get(partition_id, 0)
                    for partition_id in range(num_partitions)
                ),
            ]
        )
        index = (
            get(offsets, "part")
            + row_number().over(Window.partitionBy("part").orderBy(order))
            - 1
        )
        weight = get(
            lit([float(weight) for weight in weights]),
            try_mod(index, lit(len(weights))).cast("int"),
        )
        return materialize(
            partitioned.select("source", weight.cast("double").alias("weight"))
        )


def _preceding_size(order_by: str, *keys: str) -> Column:
    """Return the running total of ``size`` per pattern and ``keys``, excluding the current row."""
    window = (
        Window.partitionBy("pattern", *keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")


def _compute_flow_routes(
    totals: Mapping[str, int], targets: Mapping[Source, float], max_epochs: int
) -> list[tuple]:
    """Return each pattern's total size (``tape``) and the token ranges allocated to its sources (``stretches``)."""
    totals = dict(sorted(totals.items()))
    sizes = {tuple(json.loads(pattern)): total for pattern, total in totals.items()}
    flows = solve_min_cost_flow(
        sizes, {source: round(target) for source, target in targets.items()}, max_epochs
    )
    token_ranges = [
        list(zip(flow, accumulate(flow.values()), strict=True))
        for flow in flows.values()
    ]
    return list(zip(totals, totals.values(), token_ranges, strict=True))


def _plan_mix_on_driver(
    spark: SparkSession,
    totals: Mapping[str, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int,
) -> tuple[DataFrame, DataFrame]:
    """Compute each pattern's route and each source's target from totals collected to the driver."""
    source_sizes = Counter()
    for pattern, total in sorted(totals.items()):
        source_sizes.update(dict.fromkeys(json.loads(pattern), total))
    caps = {source: max_epochs * total for source, total in source_sizes.items()}
    targets = allocate_capped_targets(weights, caps, budget * sum(totals.values()))
    routes = _compute_flow_routes(totals, targets, max_epochs)
    quotas = [
        (source, total, targets[source]) for source, total in source_sizes.items()
    ]
    return spark.createDataFrame(routes, _ROUTES_SCHEMA), spark.createDataFrame(
        quotas, _QUOTAS_SCHEMA
    )


def _capped_target(sources: DataFrame, cap: Column, total: float) -> Column:
    """Compute the equivalent of :func:`allocate_capped_targets` for a DataFrame.

    Iteratively increases the tokens per unit of ``weight`` until no additional source reaches its cap.
    """
    weight, tokens_per_weight = col("weight"), 0.0
    # Sum weights as integers per binary exponent, because a floating-point sum would depend on the partitioning.
    exponent = (floor(log2(weight)) - 54).alias("exponent")
    mantissa = (weight / F.pow(2.0, exponent)).cast("long").cast("decimal(28, 0)")
    while True:
        is_uncapped = cap > tokens_per_weight * weight
        sums = F.sum(when(is_uncapped, mantissa)).alias("units"), F.sum(
            when(~is_uncapped, cap)
        ).alias("caps")
        groups = sources.filter(weight > 0).groupBy(exponent).agg(*sums).collect()
        remaining = total - sum(group.caps or 0 for group in groups)
        uncapped_weight = fsum(
            ldexp(group.units or 0, group.exponent) for group in groups
        )
        if not uncapped_weight or remaining / uncapped_weight <= tokens_per_weight:
            return when(
                weight > 0,
                least(cap, when(is_uncapped, remaining * weight / uncapped_weight)),
            ).otherwise(0.0)
        tokens_per_weight = remaining / uncapped_weight


def _plan_mix_distributed(
    totals: DataFrame,
    weights: Weights,
    budget: float,
    max_epochs: int,
    scratch: ScratchDir,
) -> tuple[DataFrame, DataFrame]:
    """Compute each pattern's route and each source's target, collecting only the patterns of overlapping sources."""
    spark, totals = totals.sparkSession, scratch.store(totals)
    if isinstance(weights, Mapping):
        weights = spark.createDataFrame(
            zip(weights, map(float, weights.values()), strict=True), _WEIGHTS_SCHEMA
        )
    members = from_json("pattern", "array<string>")
    join_key = _source_pattern(array("source")).alias("key")
    edges = totals.select(
        "*", (F.size(members) > 1).alias("is_shared"), explode(members).alias("source")
    )
    sizes = edges.groupBy("source").agg(
        F.sum("tape").alias("source_size"), bool_or("is_shared").alias("overlaps")
    )
    keyed_weights = weights.select(join_key, col("weight").cast("double"))
    sources = scratch.store(
        sizes.select("*", join_key).join(keyed_weights, "key", "left")
    )
    total = budget * (totals.agg(F.sum("tape")).first()[0] or 0)
    quotas = sources.withColumn(
        "target", _capped_target(sources, max_epochs * col("source_size"), total)
    )

    overlapping = edges.select("pattern", "tape", join_key).join(
        quotas.filter(col("overlaps")), "key"
    )
    overlapping = overlapping.select("pattern", "tape", "source", "target").collect()
    pattern_sizes = {
        row.pattern: row.tape
        for row in overlapping + totals.filter(F.size(members) == 0).collect()
    }
    flow_routes = _compute_flow_routes(
        pattern_sizes, {row.source: row.target for row in overlapping}, max_epochs
    )
    token_range = struct("source", bround("target").cast("long").alias("end"))
    direct_routes = quotas.filter(~col("overlaps")).select(
        "key", "source_size", array(token_range)
    )
    routes = spark.createDataFrame(flow_routes, _ROUTES_SCHEMA).union(direct_routes)
    return scratch.store(routes), materialize(
        quotas.select("source", "source_size", "target")
    )


def _compute_boundaries(
    ranks: DataFrame, slices: DataFrame, routes: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Find each pattern's boundary documents (``borders``).

    Each boundary has a ``rank``, ``start`` and ``end`` token offsets, and a number of ``copies``. A token range ends
    in one slice and in one rank within it, so the number of ranges in ``routes`` bounds the number of both.
    """
    start = col("start")
    end = col("start") + col("size")
    is_boundary = exists("cuts", lambda offset: (start <= offset) & (offset < end))
    cutoffs = routes.select(
        "pattern",
        transform("stretches.end", lambda offset: try_mod(offset, "tape")).alias(
            "cuts"
        ),
    )
    boundary_slices = _join_lookup(
        slices.withColumn("start", _preceding_size("slice")),
        cutoffs,
        ["pattern"],
        use_broadcast,
    ).filter(is_boundary)
    return (
        _join_lookup(
            ranks, boundary_slices.drop("size"), ["pattern", "slice"], use_broadcast
        )
        .groupBy("pattern", "slice", "start", "cuts", "rank")
        .agg(F.sum("size").alias("size"), count("*").alias("copies"))
        .withColumn("start", start + _preceding_size("rank", "slice"))
        .filter(is_boundary)
        .groupBy("pattern")
        .agg(
            collect_list(struct("rank", "start", end.alias("end"), "copies")).alias(
                "borders"
            )
        )
    )


def _offset_duplicate_positions(duplicates: DataFrame) -> DataFrame:
    """Offset each ``position`` by the total size of the preceding duplicates.

    Each window partition contains only the duplicates from one input partition.
    """
    keys = ["pattern", "rank", "share"]
    # Materialize so that both passes see the same partition id for each row.
    partitioned = materialize(duplicates.withColumn("share", spark_partition_id()))
    sizes = partitioned.groupBy(keys).agg(F.sum("size").alias("size"))
    with_offsets = partitioned.join(
        sizes.select(*keys, _preceding_size("share", "rank").alias("share_start")), keys
    )
    position = (
        col("position") + col("share_start") + _preceding_size("size", "rank", "share")
    )
    return with_offsets.withColumn("position", position).select(duplicates.columns)


def _assign_positions(
    df: DataFrame, routes: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Add each row's route and a token offset (``position``) that falls in the same ranges as its midpoint."""

    def boundary_position(boundary: Column) -> Column:
        midpoint = boundary["start"] + shiftright("size", 1)
        return when(boundary["rank"] < col("rank"), boundary["end"]).when(
            boundary["rank"] == col("rank"), midpoint
        )

    position = coalesce(array_max(transform("borders", boundary_position)), lit(0))
    positioned = _join_lookup(df, routes, ["pattern"], use_broadcast).withColumn(
        "position", position
    )
    duplicate_ranks = F.filter("borders", lambda boundary: boundary["copies"] > 1)[
        "rank"
    ]
    if routes.filter(F.size(duplicate_ranks) > 0).isEmpty():
        return positioned
    is_duplicate = array_contains(duplicate_ranks, col("rank")).eqNullSafe(True)
    return positioned.filter(~is_duplicate).union(
        _offset_duplicate_positions(positioned.filter(is_duplicate))
    )


def mix_sources(
    documents: DataFrame,
    sources: Column,
    size: Column,
    sampling_key: Column,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> Mix:
    """Sample whole documents, dividing ``budget`` times the corpus size among the sources by their ``weights``.

    ``sources`` is the array of a document's sources, ``size`` is its token count, and ``sampling_key`` is hashed into
    its seeded rank. No document is sampled more than ``max_epochs`` times, which also caps the targets. The tokens a
    source receives from a pattern are within one document of its flow allocation. The flow meets all targets unless
    the combined demand of overlapping sources exceeds their supply. The result does not depend on the partitioning.

    Null is a valid source, and a null array is treated as that source. Documents with no source, or only unweighted
    sources, are not sampled. A null size counts as zero. Duplicate rows are treated as separate documents, all columns
    pass through unchanged, and empty input produces empty output. There is no limit on the number of sources.
    """
    sized = documents.select(
        struct("*").alias("document"),
        _source_pattern(sources).alias("pattern"),
        coalesce(size.cast("long"), lit(0)).alias("size"),
        sampling_key.alias("identity"),
    )
    ranked = sized.withColumn("rank", xxhash64(lit(seed), "identity", "size")).drop(
        "identity"
    )
    leading_bits = shiftright(
        "rank", 64 - (_SLICES_PER_TASK * get_shuffle_partitions(ranked)).bit_length()
    )
    with ScratchDir(documents.sparkSession) as scratch:
        ranks = scratch.store(ranked.drop("document").withColumn("slice", leading_bits))
        slices = scratch.store(
            ranks.groupBy("pattern", "slice").agg(F.sum("size").alias("size"))
        )
        totals = slices.groupBy("pattern").agg(F.sum("size").alias("tape"))
        local_totals = (
            _collect_if_small(totals) if isinstance(weights, Mapping) else None
        )
        if use_broadcast := local_totals is not None:
            routes, quotas = _plan_mix_on_driver(
                documents.sparkSession, dict(local_totals), weights, budget, max_epochs
            )
        else:
            routes, quotas = _plan_mix_distributed(
                totals, weights, budget, max_epochs, scratch
            )
        routes = materialize(
            routes.join(
                _compute_boundaries(ranks, slices, routes, use_broadcast),
                "pattern",
                "left",
            )
        )

    def find_epoch_range(epoch: Column) -> Column:
        position = epoch * col("tape") + col("position")
        return F.slice(
            F.filter("stretches", lambda token_range: position < token_range["end"]),
            1,
            1,
        )

    drawn_for = flatten(
        transform(sequence(lit(0), lit(max_epochs - 1)), find_epoch_range)
    )["source"]
    draws = _assign_positions(ranked, routes, use_broadcast).select(
        "document", "size", drawn_for.alias("drawn_for")
    )
    return Mix(draws, quotas, use_broadcast)
