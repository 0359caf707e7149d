"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import random

from doorstep.llm.repeated_passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    generate_text,
)
from tests.support import to_multiset


def test_removes_only_later_window_occurrences_with_edge_case_rows(spark):
    passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    rows = [
        (1, f"start {passage} middle {short_passage} end {passage}"),
        (2, "other\n" + passage.replace(" ", " \t") + " tail"),
        (3, f"before {short_passage} after"),
        (4, passage.upper()),
        (5, f"x{passage}"),
        *EDGE_CASE_ROWS,
    ]
    actual = remove_repeated_passages(create_documents_df(spark, rows)).collect()
    assert to_multiset((*row[:3], row.kept_text) for row in actual) == to_multiset(
        brute_force.remove_repeated_spans(rows, 50)
    )
    assert {
        row.doc_id: row.removed
        for row in actual
        if row.removed and row.doc_id in range(6)
    } == {2: [(1, 51)]}


def test_matches_brute_force_with_skewed_shards_and_self_overlapping_texts(spark):
    rng = random.Random(1)
    base_text = generate_text(3, 80)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(100)]
    texts += [replace_words(base_text, seed, seed % 4) for seed in range(200)] + [
        "a " * 600,
        "a " * 9,
        "a b " * 300,
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), window=8, shard_bytes=600
    )
    assert to_multiset(result_df.drop("removed")) == to_multiset(
        brute_force.remove_repeated_spans(rows, 8)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
