"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from doorstep.llm.minhash import SimilarityConfig, compute_signatures
from doorstep.llm.near_duplicates import find_near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    generate_text,
)
from tests.support import to_multiset


def test_groups_match_brute_force_for_threshold_pairs_chains_and_edge_cases(spark):
    words = generate_text(1, 200).split()
    chain_words = generate_text(2, 500).split()
    threshold_rows = [
        (1, " ".join(words[:104])),
        (2, " ".join(words[:84])),
        (3, " ".join(words[21:104])),
    ]
    chain_rows = [
        (100 - step, " ".join(chain_words[10 * step : 10 * step + 104]))
        for step in range(35)
    ]
    rows = threshold_rows + chain_rows + EDGE_CASE_ROWS
    actual = find_near_duplicate_groups(create_documents_df(spark, rows)).collect()
    assert to_multiset(actual) == to_multiset(
        brute_force.find_duplicate_groups(rows, 5)
    )
    assert {(2, 80, 1, False), (3, 79, 3, True), (100, 100, 66, False)} <= set(actual)


def test_group_spanning_many_tiles_stays_connected(spark):
    texts = [
        replace_words(generate_text(3 + seed % 2, 100), seed, 1 + seed % 5)
        for seed in range(400)
    ]
    texts += [
        f"{generate_text(5, 100)} {generate_text(seed + 10, 5 + seed % 40)}"
        for seed in range(160)
    ]
    rows = list(
        zip(random.Random(1).sample(range(1000), len(texts)), texts, strict=True)
    )
    result_df = find_near_duplicate_groups(
        create_documents_df(spark, rows),
        SimilarityConfig(shingle_words=4),
        block_shingles=12_000,
    )
    expected = brute_force.find_duplicate_groups(rows, 4)
    assert (
        to_multiset(result_df) == to_multiset(expected)
        and 50 < sum(is_kept for *_, is_kept in expected) < 450
    )


def generate_pair_signatures(n_shared: int, n_pairs: int = 1000) -> np.ndarray:
    """Return MinHash signatures where rows 2n and 2n + 1 represent sets with Jaccard similarity ``n_shared / 200``."""
    elements = np.random.default_rng(n_shared).integers(
        0, 2**64, (n_pairs, 200), np.uint64
    )
    n_exclusive = (200 - n_shared) // 2
    return compute_signatures(
        [
            subset
            for union in elements
            for subset in (union[n_exclusive:], union[:-n_exclusive])
        ]
    )


@pytest.mark.parametrize(("shared", "surviving"), [(160, 1000), (80, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, surviving):
    signatures = generate_pair_signatures(shared)
    config = SimilarityConfig()
    match_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(shared / 200, abs=0.005)
    assert match_rates.var() == pytest.approx(
        match_rates.mean() * (1 - match_rates.mean()) / signatures.shape[1], rel=0.15
    )
    candidates = [
        config.survivors(signatures, row, np.array([row + 1]))
        for row in range(0, 2000, 2)
    ]
    assert sum(map(len, candidates)) == surviving


def test_lsh_banding_and_pruning_respect_miss_probability():
    strict = SimilarityConfig(miss_probability=1e-6)
    lenient = SimilarityConfig(miss_probability=0.05)
    for config in (strict, lenient):
        bands, rows_per_band = config.banding
        assert (1 - 0.8**rows_per_band) ** bands <= config.miss_probability
    assert all(
        strict_min < lenient_min
        for strict_min, lenient_min in zip(
            strict.least_matches, lenient.least_matches, strict=True
        )
    )
