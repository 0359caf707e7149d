"""Test target allocation, min-cost flow (against exhaustive search on small quotas) and document sampling."""

import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from doorstep.llm import mixing, queries
from doorstep.llm.flow import (
    COST_STEPS_PER_EPOCH,
    allocate_capped_targets,
    solve_min_cost_flow,
)
from doorstep.session import settings_applied
from tests.support import to_multiset, get_physical_plan, table


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    targets = allocate_capped_targets(
        {"a": 3, "b": 1, None: 2}, {"a": 10, "b": 500, None: 70, "unweighted": 9}, 120
    )
    assert targets == {"a": 10, None: 70, "b": 40, "unweighted": 0}


def compute_repetition_cost(n_tokens: int, epoch_size: int) -> int:
    """Sum the token costs, where each token costs the square of its 1-based epoch step."""
    return sum(
        (-(-token * COST_STEPS_PER_EPOCH // epoch_size)) ** 2
        for token in range(1, n_tokens + 1)
    )


@pytest.mark.parametrize("seed", range(25))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    sizes = {
        pattern: rng.randint(1, 3)
        for pattern in rng.sample([("a",), ("a", "b"), ("b", "c"), ("c",)], 4)
    }
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts, strict=True):
            outflow[pattern] += amount
            inflow[source] += amount
        is_feasible = all(inflow[s] <= quotas[s] for s in quotas) and all(
            outflow[p] <= 2 * sizes[p] for p in sizes
        )
        return (
            (
                sum(amounts),
                -sum(compute_repetition_cost(outflow[p], sizes[p]) for p in sizes),
            )
            if is_feasible
            else (-1, 0)
        )

    flow = solve_min_cost_flow(sizes, quotas, max_epochs=2)
    best_score = max(
        map(score_flow, product(*[range(quotas[source] + 1) for _, source in arcs]))
    )
    assert score_flow([flow[pattern][source] for pattern, source in arcs]) == best_score


def collect_draws(documents, weights, **options):
    mix = mixing.mix_sources(
        documents, col("sources"), col("size"), col("id"), weights, **options
    )
    return {row.document.id: (row.size, row.drawn_for) for row in mix.draws.collect()}


def test_assigns_shared_documents_to_minimize_repetition(spark):
    patterns = [["web"]] * 300 + [["web", "code"]] * 200 + [["code"]] * 100
    documents = table(
        spark,
        "id long, sources array<string>, size long",
        [(n, p, 10) for n, p in enumerate(patterns)],
    )
    draws = collect_draws(documents, {"web": 1, "code": 1})
    assert [draws[doc_id][1] for doc_id in range(600)] == [["web"]] * 300 + [
        ["code"]
    ] * 300


def test_sampling_meets_targets_and_depends_on_seed_but_not_partitioning(spark):
    rows = [
        (n, [["big"], ["big", "big"], ["big"], None][n % 4], 1 + n % 9)
        for n in range(900)
    ]
    edge_case_rows = [(900, [], 50), (901, ["big"], None), (902, ["unweighted"], 50)]
    documents = table(
        spark, "id long, sources array<string>, size long", rows + edge_case_rows
    )
    weights = {"big": 3, None: 2}
    draws = collect_draws(documents, weights)
    sampled_tokens = Counter()
    for size, sources in draws.values():
        sampled_tokens.update(sources * size)
        assert len(sources) <= 2
    assert sampled_tokens == pytest.approx({"big": 0.6 * 4600, None: 0.4 * 4600}, abs=5)
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_draws(documents.repartition(5), weights) == draws
    assert collect_draws(documents, weights, seed=1) != draws


def compute_expected_copies(documents, budget):
    """Yield each row's ID and expected copy count, assuming a single source and two epochs."""
    rows = documents.orderBy(xxhash64(lit(0), "id", "size")).collect()
    total_size, offset = sum(row.size for row in rows), 0
    for row in rows:
        yield row.id, sum(
            epoch * total_size + offset + row.size // 2 < round(budget * total_size)
            for epoch in range(2)
        )
        offset += row.size


@pytest.mark.parametrize("budget", [0.01, 1.0, 1.5])
def test_spreads_duplicate_rows_across_partitions_without_changing_sample(
    spark, budget
):
    ids = spark.range(3_000, numPartitions=25).selectExpr("IF(id % 2 = 0, 0, id) AS id")
    documents = ids.selectExpr("id", "array('web') AS sources", "7 - id % 7 AS size")
    mix = mixing.mix_sources(
        documents, col("sources"), col("size"), col("id"), {"web": 1}, budget
    )
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = mix.draws.select(
            "document.id", F.size("drawn_for"), spark_partition_id()
        ).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        compute_expected_copies(documents, budget)
    )
    assert max(Counter(row[2] for row in rows).values()) < 1_000


def test_samples_distinct_documents_without_shuffle(spark):
    documents = spark.range(2_000).selectExpr(
        "id", "array('web') AS sources", "1 + id % 50 AS size"
    )
    mix = mixing.mix_sources(
        documents, col("sources"), col("size"), col("id"), {"web": 1}, budget=1.3
    )
    assert to_multiset(
        mix.draws.select("document.id", F.size("drawn_for"))
    ) == to_multiset(compute_expected_copies(documents, 1.3))
    assert not re.search(r"\bExchange", get_physical_plan(mix.documents()))


def test_round_robin_weights_follow_code_point_order_for_any_source_count(
    spark, monkeypatch
):
    documents = table(spark, "source string", zip(["s2", None, "s10", "Z", "s2"]))
    assert mixing.assign_round_robin_weights(documents, [3, 1, 2]) == {
        "Z": 3,
        "s10": 1,
        "s2": 2,
        None: 3,
    }
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 3)
    assert dict(mixing.assign_round_robin_weights(documents, [3, 1, 2]).collect()) == {
        "Z": 3,
        "s10": 1,
        "s2": 2,
        None: 3,
    }


@pytest.mark.parametrize("budget", [0.7, 1.6, 5.0])
def test_distributed_and_collected_patterns_produce_same_mix(
    spark, monkeypatch, budget
):
    patterns = [
        ["a"],
        ["a", "b"],
        ["b", "c"],
        ["c"],
        None,
        [],
        ["unweighted"],
        *[[f'é"{n}'] for n in range(12)],
    ]
    rows = [(n, patterns[n % 19], 1 + n % 19 + n % 7) for n in range(400)] + [
        (400, ["hot"], 3)
    ] * 200
    documents = table(
        spark,
        "id long, sources array<string>, size long",
        [*rows, (401, ["empty"], None)],
    )
    weights = {
        "a": 3,
        "b": 0.1,
        "c": 2,
        None: 1,
        "hot": 0.7,
        "empty": 1,
        **{f'é"{n}': n / 3 for n in range(12)},
    }

    def run_mix():
        mix = mixing.mix_sources(
            documents, col("sources"), col("size"), col("id"), weights, budget
        )
        draws = Counter(
            (row.document.id, *row.drawn_for) for row in mix.draws.collect()
        )
        return draws, {
            (row.source, row.source_size): row.target for row in mix.quotas.collect()
        }

    draws, targets = run_mix()
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 1)
    assert run_mix() == (draws, pytest.approx(targets))


def test_source_mix_handles_high_cardinality_sources(spark, tmp_path):
    n_hosts = mixing.MAX_PATTERNS + 1
    source_expr = (
        f"IF(id % {n_hosts} = 0, NULL, concat('host', id % {n_hosts})) AS source"
    )
    documents = spark.range(n_hosts + 500).selectExpr(
        "id AS doc_id", "repeat('word ', 1 + id % 11) AS text", source_expr
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.source_mix(spark, str(tmp_path)).collect()
    caps = Counter()
    sampled_tokens = Counter()
    for row in rows:
        caps[row.source] += 2 * (1 + row.doc_id % 11)
        sampled_tokens[row.source] += row.taken
    weights = {
        name: (3, 1, 2)[i % 3]
        for i, name in enumerate([*sorted(caps.keys() - {None}), None])
    }
    targets = allocate_capped_targets(weights, caps, 1.5 * caps.total() / 2)
    assert sorted(row.doc_id for row in rows) == list(range(n_hosts + 500))
    assert max(abs(row.target - targets[row.source]) for row in rows) < 1e-6
    assert (
        max(abs(sampled_tokens[name] - target) for name, target in targets.items())
        <= 11 / 2 + 1
    )
