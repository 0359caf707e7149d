"""Test SimHash and the Hamming index against brute force, and leak detection on injected benchmark items."""

import numpy as np
import pytest

from doorstep.llm.decontamination import drop_contaminated, find_benchmark_leaks
from doorstep.llm.simhash import HammingIndex, SlidingSimHash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    generate_text,
)
from tests.support import to_multiset, table

BENCHMARK_ITEMS = {
    length: generate_text(1000 + length, length)
    for length in (6, 7, 13, 24, 37, 59, 64, 300)
}


def create_benchmark_df(spark, items):
    return table(spark, "item_id long, text string", items)


@pytest.mark.parametrize("length", [1, 20, 63, 64, 300, 400, 401])
def test_sliding_simhash_matches_weighted_majority_vote(length):
    rng = np.random.default_rng(length)
    hashes = rng.integers(0, 2**64, 400, np.uint64)
    weights = rng.integers(1, 5, 400)
    hashes[:70], weights[:70] = 2**64 - 1, 4
    votes = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int) * 2 - 1
    totals = [
        weights[start : start + length] @ votes[start : start + length]
        for start in range(401 - length)
    ]
    expected = [
        sum(1 << bit for bit in range(64) if total[bit] > 0) for total in totals
    ]
    assert SlidingSimHash(hashes, weights).fingerprints(length).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 14, replace=False))
        for i in range(3000)
    ]
    probes = np.tile(fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    expected = set(
        zip(
            *np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius),
            strict=True,
        )
    )
    assert HammingIndex(fingerprints, radius).search(probes, max_pairs=500) == expected


@pytest.mark.parametrize("block_bytes", [2_000, 1 << 20])
def test_detects_items_regardless_of_length_position_and_case(spark, block_bytes):
    rows = [
        (length, f"{generate_text(length, 30)} {item} {generate_text(-length, 30)}")
        for length, item in BENCHMARK_ITEMS.items()
    ]
    rows += [
        (1, BENCHMARK_ITEMS[24].upper().replace(" ", "!!\n")),
        (2, f"{BENCHMARK_ITEMS[13]} {BENCHMARK_ITEMS[37]}"),
    ]
    rows += [(3, f"a yes no {generate_text(3, 99)}")]
    words = BENCHMARK_ITEMS[59].split()
    partial_item_rows = [(4, " ".join(words[:25])), (5, " ".join(words[25:50]))]
    items = [
        *BENCHMARK_ITEMS.items(),
        (13, BENCHMARK_ITEMS[13]),
        (70, "yes no"),
        (71, None),
        (72, ""),
        (73, "?!"),
        (None, generate_text(103, 70)),
    ]
    documents = create_documents_df(spark, rows + partial_item_rows + EDGE_CASE_ROWS)
    actual = find_benchmark_leaks(
        documents, create_benchmark_df(spark, items), block_bytes=block_bytes
    ).collect()
    assert to_multiset([row.doc_id] for row in actual) == to_multiset(
        documents.select("doc_id")
    )
    assert {row.doc_id: row.matches for row in actual if row.contaminated} == {
        **{length: [(length, 30, 30 + length, 1.0)] for length in BENCHMARK_ITEMS},
        1: [(24, 0, 24, 1.0)],
        2: [(13, 0, 13, 1.0), (37, 13, 50, 1.0)],
        3: [(70, 1, 3, 1.0)],
        9008: [(None, 0, 70, 1.0)],
    }


def test_detects_edited_items_but_not_reordered_words(spark):
    leaks = [
        (
            seed,
            f"{generate_text(seed, 40)} {replace_words(BENCHMARK_ITEMS[37], seed, 2)} {generate_text(seed + 500, 40)}",
        )
        for seed in range(100)
    ]
    reordered = [(100, " ".join(reversed(BENCHMARK_ITEMS[37].split())))]
    result_df = find_benchmark_leaks(
        create_documents_df(spark, leaks + reordered),
        create_benchmark_df(spark, BENCHMARK_ITEMS.items()),
    )
    flagged_ids = {row.doc_id for row in result_df.filter("contaminated").collect()}
    assert len(flagged_ids) >= 95 and 100 not in flagged_ids


def test_short_items_require_exact_whole_word_match_within_one_document(spark):
    words = "red tram stops at dawn".split()
    items = [(length, " ".join(words[:length])) for length in range(1, 6)] + [
        (6, "Red, tram!")
    ]
    texts = [
        "So: RED tram stops at dawn; red tram",
        "a red",
        "tram stops at dawn",
        "bored tram stops",
        "reds",
        None,
    ]
    documents = create_documents_df(spark, list(enumerate(texts))).coalesce(1)
    benchmark = create_benchmark_df(spark, items)
    actual = find_benchmark_leaks(documents, benchmark).filter("contaminated").collect()
    assert {row.doc_id: row.matches for row in actual} == {
        0: [*[(length, 1, 1 + length, 1.0) for length in range(1, 6)], (6, 1, 3, 1.0)],
        1: [(1, 1, 2, 1.0)],
    }
    assert sorted(
        row.doc_id for row in drop_contaminated(documents, benchmark).collect()
    ) == [2, 3, 4, 5]


def test_detects_embedded_items_in_scripts_without_spaces(spark):
    # The questions and surrounding text are synthetic.
    items = [
        "一辆红色电车每天早上几点离开车站",
        "赤い電車は何時にターミナルを出ますか",
        "รถรางสีแดงออกกี่โมง",
        "蓝色bus",
    ]
    rows = [(i, f"请问{item}谢谢") for i, item in enumerate(items)] + [
        (9, "请问一辆蓝色电车在哪里")
    ]
    actual = find_benchmark_leaks(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, list(enumerate(items))),
    ).collect()
    lengths = [*map(len, items[:3]), 3]
    assert {row.doc_id: row.matches for row in actual if row.contaminated} == {
        i: [(i, 2, 2 + length, 1.0)] for i, length in enumerate(lengths)
    }


def test_empty_benchmark_matches_nothing(spark):
    result_df = find_benchmark_leaks(
        create_documents_df(spark, [(1, BENCHMARK_ITEMS[24])]),
        create_benchmark_df(spark, []),
    )
    assert result_df.collect() == [(1, False, [])]
