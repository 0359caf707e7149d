"""Tests for the corpus pipeline stages and predefined queries. Toxic words are injected into synthetic texts."""

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from doorstep.llm import queries
from doorstep.llm.token_store import read_token_store
from doorstep.storage.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    generate_text,
)
from tests.support import to_multiset, fetch_sql_rows, table


def write_inputs(spark, input_dir, documents, labels, benchmark_items):
    create_documents_df(spark, documents).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    table(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_removes_expected_rows_and_preserves_edge_cases_and_schema(
    spark, tmp_path
):
    clean_rows = [
        (doc_id, generate_text(doc_id + 200, 100), ["a", "b", None][doc_id % 3])
        for doc_id in range(60)
    ]
    toxic_rows = [
        (doc_id, f"{generate_text(doc_id + 200, 50)} idiot", "a")
        for doc_id in range(60, 75)
    ]
    injected_rows = [
        (80, replace_words(clean_rows[0][1], 1, 1), "b"),
        (81, clean_rows[1][1], "a"),
    ]
    injected_rows += [(82, f"{generate_text(82, 50)} {generate_text(999, 30)}", "a")]
    labels = [(doc_id, int(doc_id >= 60)) for doc_id in range(30, 72)]
    input_dir = write_inputs(
        spark,
        tmp_path,
        clean_rows + toxic_rows + injected_rows + EDGE_CASE_ROWS,
        labels,
        [(1, generate_text(999, 30))],
    )
    stage_dfs = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], input_dir)))
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    raw, non_toxic, deduplicated, decontaminated, mixed, written = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert set(raw - non_toxic) == set(range(60, 75))
    assert non_toxic - deduplicated == Counter(
        [80, 81, 2**63 - 1, 9005, 9007, 9008, 9010, 9012]
    )
    assert deduplicated - decontaminated == {82: 1}
    assert set(mixed) <= set(decontaminated) and mixed[0] == 2 and written == mixed


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [], [])).collect()
        == []
    )


def test_cli_persists_store_reports_row_counts_and_fails_fast_on_existing_output(
    spark, tmp_path, capsys
):
    rows = [
        (1, generate_text(1, 40)),
        (2, generate_text(1, 40)),
        (3, generate_text(3, 40)),
        (4, generate_text(4, 40)),
    ]
    input_dir = write_inputs(spark, tmp_path, rows, [], [(1, generate_text(4, 20))])
    store_dir = str(tmp_path / "store")
    corpus_pipeline.main([input_dir, store_dir])
    row_counts = dict(re.findall(r"(\w+): (\d+) rows", capsys.readouterr().out))
    assert row_counts == dict(
        documents="4",
        toxicity="4",
        near_duplicates="3",
        decontamination="2",
        source_mix="3",
    )
    assert sorted(
        row.doc_id for row in read_token_store(spark, store_dir).collect()
    ) in ([1, 1, 3], [1, 3, 3])
    with pytest.raises(FileExistsError):
        corpus_pipeline.main([str(tmp_path / "never read"), store_dir])


@pytest.fixture(scope="module")
def texts(small_dir):
    return fetch_sql_rows(
        small_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_source_mix_query_meets_capped_targets(spark, small_dir, texts):
    rows = queries.source_mix(spark, small_dir).collect()
    sampled_by_source = Counter()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, len(brute_force.words(text))) for doc_id, text in texts
    )
    for row in rows:
        sampled_by_source[row.source] += row.taken
        assert row.taken <= 2 * row.size and row.target <= 2 * row.source_size
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert sampled_by_source == pytest.approx(
        targets, abs=max(row.size for row in rows) / 2 + 1
    )


def test_benchmark_leaks_query_flags_documents_containing_benchmark_items(
    spark, small_dir, texts
):
    benchmark_items = [
        text.casefold()
        for (text,) in fetch_sql_rows(small_dir, "SELECT text FROM benchmark")
    ]
    expected = [
        (doc_id, any(item in text.casefold() for item in benchmark_items))
        for doc_id, text in texts
    ]
    assert to_multiset(
        queries.benchmark_leaks(spark, small_dir).select("doc_id", "contaminated")
    ) == to_multiset(expected)


def test_repeated_passages_query_hashes_retained_text(spark, small_dir, texts):
    expected = [
        (*counts, sha256(kept_text))
        for *counts, kept_text in brute_force.remove_repeated_spans(texts, 50)
    ]
    assert to_multiset(queries.repeated_passages(spark, small_dir)) == to_multiset(
        expected
    )


def test_host_quality_query_rejects_short_or_repetitive_documents(spark, small_dir):
    for row in queries.host_quality(spark, small_dir).collect():
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.failed_rules and not row.host_rejected)


def test_license_scan_query_finds_documents_with_license_notices(
    spark, small_dir, texts
):
    expected = [
        (doc_id, bool(re.search("(?i)licen|rights reserved", text)))
        for doc_id, text in texts
    ]
    assert to_multiset(
        queries.license_scan(spark, small_dir).selectExpr(
            "doc_id", "license IS NOT NULL"
        )
    ) == to_multiset(expected)


def test_token_store_query_checksums_match_reference_tokenizer(
    spark, small_dir, texts, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    offset = 0
    for doc_id, text in texts:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert to_multiset(
        queries.token_store(spark, small_dir).drop("n_bytes")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("query", "find", "kinds"),
    [
        (queries.secret_scan, brute_force.generic_secrets, ["assign", "access", "hex"]),
        (
            queries.personal_data,
            brute_force.confirmed_personal_data,
            ["email", "ip", "card", "phone"],
        ),
    ],
    ids=["secrets", "personal data"],
)
def test_scan_queries_count_and_hash_detected_spans(
    spark, small_dir, texts, query, find, kinds
):
    expected = []
    for doc_id, text in texts:
        spans = find(text)
        counts = [sum(span[0] == kind for span in spans) for kind in kinds]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)),
            )
        )
    assert to_multiset(query(spark, small_dir).drop("spans")) == to_multiset(expected)


def test_near_duplicates_query_matches_pairwise_comparison(spark, small_dir, texts):
    assert to_multiset(queries.near_duplicates(spark, small_dir)) == to_multiset(
        brute_force.find_duplicate_groups(texts, 4)
    )
