"""Test quality metrics against brute force, and shrinkage of per-host failure rates."""

import random

from pyspark.sql.functions import col

from doorstep.llm.host_quality import extract_host, evaluate_quality_by_host
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import to_multiset, table


def test_metrics_match_brute_force_including_edge_cases(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é#", " ", " ", " ", "\n", "\r\n", "\t", "<😀>"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(300))))
        for doc_id in range(150)
    ]
    rows += [
        (200, "a a a a a"),
        (201, "a a a a a a"),
        (202, "a b c d e x a b c d e"),
        (203, "x\n \n \nx\nx \n"),
    ]
    rows += EDGE_CASE_ROWS
    quality_df = evaluate_quality_by_host(
        create_documents_df(spark, rows), col("source")
    )
    metrics_df = quality_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert to_multiset(metrics_df) == to_multiset(
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in rows
    )


def test_rejects_host_only_with_sufficient_sample_size(spark):
    good_text = generate_text(1, 30)
    bad_text = "too short"
    counts = {f"usual{i}": (36 + i % 4, 4 - i % 4) for i in range(40)}
    counts |= {"spam": (30, 70), "unlucky": (1, 2), None: (1, 50)}
    rows = [
        (1, text, host)
        for host, (n_good, n_bad) in counts.items()
        for text in [good_text] * n_good + [bad_text] * n_bad
    ]
    actual = evaluate_quality_by_host(
        create_documents_df(spark, rows), col("source")
    ).collect()
    rates = {row.host: row.host_failure_rate for row in actual}
    assert 0.1 < rates["unlucky"] < 0.5 < rates["spam"] < 0.7 and rates[None] is None
    assert len(actual) == len(rows)
    assert all(row.kept == (row.n_words == 30 and row.host != "spam") for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_quality_by_host(
            create_documents_df(spark, []), col("source")
        ).collect()
        == []
    )


def test_extracts_host_from_url(spark):
    urls = [
        "https://WWW.Example.com:8080/a?b",
        "http://m.news.example.org./",
        "http://m.io",
        "no url",
        None,
    ]
    actual = (
        table(spark, "url string", zip(urls)).select(extract_host(col("url"))).collect()
    )
    assert actual == list(zip(["example.com", "news.example.org", "m.io", None, None]))
