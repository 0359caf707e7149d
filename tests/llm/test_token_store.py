"""Round-trip tests for token stores, and encoder parity tests against the tokenizers library."""

import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doorstep.llm import tokenizing
from doorstep.llm.token_files import Codec, ShardReader, write_shard
from doorstep.llm.token_store import read_token_store, write_token_store
from doorstep.session import settings_applied
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import to_multiset

END = 2
TEXT_FRAGMENTS = [
    *"aAJsStT'.,!#:;9 \n\t\x1c\x85 ̸̌́éΣİ😀<|>=",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "The",
]
ROWS = [
    (7919 * i % 400, generate_text(i % 50, 12) + generate_text(i, 3))
    for i in range(400)
] + EDGE_CASE_ROWS


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text()
    return tokenizing.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_encodings_match(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in encoder.encode(pa.array(texts, pa.string()))
    ] == expected


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=4
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    assert_encodings_match(encoders, texts)


def test_full_word_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 50)
    for seed in range(4):
        assert_encodings_match(
            encoders, [generate_text(seed, 40), generate_text(seed + 1, 40)]
        )


@pytest.fixture(scope="module")
def store(spark, tokenizer_file, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("token store")
    write_token_store(
        create_documents_df(spark, ROWS),
        f"file:{store_dir}",
        tokenizer_file,
        END,
        shard_size=64,
    )
    # Simulate a partial shard left by a task attempt whose executor was lost.
    (store_dir / "shards" / "000000-0000-lost.tokens").write_bytes(b"cut off")
    return store_dir


def unpack_token_ids(row):
    return tuple(np.frombuffer(row.ids, "<u4").tolist())


def test_round_trip_preserves_all_rows_in_doc_id_order(spark, store, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, END))
        for doc_id, text in ROWS
    ]
    actual = sorted(
        read_token_store(spark, str(store)).collect(), key=lambda row: row.start
    )
    assert to_multiset(
        (row.doc_id, unpack_token_ids(row)) for row in actual
    ) == to_multiset(expected)
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )


def test_reads_documents_by_id(spark, store):
    doc_ids = [0, 7, 8, 399, 9007, 5000]
    expected = [
        row
        for row in read_token_store(spark, str(store)).collect()
        if row.doc_id in doc_ids
    ]
    assert (
        sorted(read_token_store(spark, str(store), doc_ids).collect())
        == sorted(expected)
        and len(expected) == 6
    )


def test_dictionary_compresses_short_documents_and_mismatched_dictionary_is_rejected(
    store, tmp_path
):
    shard_path = str(next((store / "shards").glob("000000-0001-*")))
    with ShardReader(shard_path, (store / "dictionary").read_bytes()) as reader:
        baseline_index = write_shard(
            str(tmp_path / "plain"), Codec(b"", 2), enumerate(reader.read(reader.index))
        )
    assert reader.index["n_bytes"].sum() < 0.7 * baseline_index["n_bytes"].sum()
    with pytest.raises(ValueError, match="not a token shard for this dictionary"):
        ShardReader(shard_path, b"another")


def test_skewed_doc_id_is_split_across_write_tasks(spark, tokenizer_file, tmp_path):
    documents_df = spark.range(2_400, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, 1000, id) AS doc_id", "'a b' AS text"
    )
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(documents_df, str(tmp_path), tokenizer_file, END)
    assert (
        max(
            row.n_documents
            for row in spark.read.parquet(f"{tmp_path}/manifest").collect()
        )
        < 600
    )
    actual = sorted(
        (row.start, row.doc_id)
        for row in read_token_store(spark, str(tmp_path)).collect()
    )
    assert actual == list(
        zip(
            range(0, 7_200, 3),
            sorted(row.doc_id for row in documents_df.collect()),
            strict=True,
        )
    )


def test_existing_store_is_not_overwritten(spark, store, tokenizer_file):
    with pytest.raises(FileExistsError):
        write_token_store(
            create_documents_df(spark, []), str(store), tokenizer_file, END
        )


def test_token_ids_over_16_bits_round_trip_in_corpus_too_small_for_dictionary(
    spark, tokenizer_file, tmp_path
):
    write_token_store(
        create_documents_df(spark, [(1, None)]), str(tmp_path), tokenizer_file, 70_000
    )
    assert [
        unpack_token_ids(row)
        for row in read_token_store(spark, str(tmp_path)).collect()
    ] == [(70_000,)]
