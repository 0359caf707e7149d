"""Tests for shared utilities: array-based word tokenization and running aggregate expressions."""

from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest

from doorstep.llm.columns import running
from doorstep.llm.words import Words
from tests.llm import brute_force
from tests.support import table

TEXTS = st.lists(st.text("ab é\x00\n\t\x1c 😀", max_size=60), min_size=1, max_size=5)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_splits_words_and_hashes_match_only_for_equal_words(texts):
    actual = Words(pa.array(texts))
    expected = [brute_force.words(text) for text in texts]
    decoded = [
        actual.data[start:end].decode()
        for start, end in zip(actual.starts, actual.ends, strict=True)
    ]
    assert decoded == [word for words in expected for word in words]
    assert actual.counts.tolist() == list(map(len, expected))
    assert (
        len(set(decoded))
        == len(set(actual.hashes))
        == len(set(zip(decoded, actual.hashes, strict=True)))
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab ", max_size=40), min_size=2, max_size=2), st.integers(1, 5))
def test_shingle_set_sizes_and_overlap_match_brute_force(texts, shingle_size):
    actual_a, actual_b = map(set, Words(pa.array(texts)).shingle_sets(shingle_size))
    expected_a, expected_b = (
        brute_force.shingles(text, shingle_size) for text in texts
    )
    assert (len(actual_a), len(actual_b), len(actual_a & actual_b)) == (
        len(expected_a),
        len(expected_b),
        len(expected_a & expected_b),
    )


def test_normalized_words_ignore_case_and_punctuation():
    words = Words.folded(pa.array(["“Größe”—ÉTÉ, it's", "GRÖSSE été it s"]))
    assert words.hashes[:4].tolist() == words.hashes[4:].tolist()


def test_running_sum_and_max_across_block_boundaries(spark):
    arrays = [
        [(7 * i) % 301 for i in range(size)] for size in (0, 1, 127, 128, 129, 256, 700)
    ]
    df = table(spark, "numbers array<int>", zip(arrays))
    actual = df.select(
        running(col("numbers"), lambda acc, x: acc + x),
        running(col("numbers"), greatest),
    ).collect()
    assert actual == [
        (list(accumulate([0, *numbers])), list(accumulate([0, *numbers], max)))
        for numbers in arrays
    ]
