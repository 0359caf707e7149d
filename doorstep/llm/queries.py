"""Run each corpus operator with production settings on a directory of tables, returning one row per document."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
)

from doorstep.llm.columns import row_key, text_or_empty, split_words
from doorstep.llm.decontamination import find_benchmark_leaks
from doorstep.llm.host_quality import evaluate_quality_by_host
from doorstep.llm.licenses import scan_licenses
from doorstep.llm.minhash import SimilarityConfig
from doorstep.llm.mixing import Mix, assign_round_robin_weights, mix_sources
from doorstep.llm.near_duplicates import find_near_duplicate_groups
from doorstep.llm.personal_data import find_personal_data
from doorstep.llm.repeated_passages import remove_repeated_passages
from doorstep.llm.secret_ledger import scan_secrets
from doorstep.llm.secret_rules import GENERIC_RULES, RULES
from doorstep.llm.span_candidates import GENERATORS, STRICT_KINDS
from doorstep.llm.span_model import train_span_model
from doorstep.llm.token_store import read_token_store, write_token_store
from doorstep.llm.toxicity import (
    ClassifierChain,
    keyword_category_labels,
    score_toxicity,
    train_chain,
)
from doorstep.sources.files import load_table
from doorstep.storage.scratch import new_scratch_path, materialize

SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def _format_spans(
    spans: Column, kinds: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries.

    ``order_by`` lists the sort keys in priority order: ``start`` and ``rank`` (the kind's position in ``kinds``).
    """

    def build_entry(span: Column) -> Column:
        keys = {
            "start": span["start"],
            "rank": array_position(lit(list(kinds)), span["kind"]),
        }
        text = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            *[keys[name].alias(name) for name in order_by],
            span["end"].alias("end"),
            text.alias("text"),
        )

    return concat_ws(",", sort_array(transform(spans, build_entry))["text"])


def _count_spans(spans: Column, kind: str) -> Column:
    return (
        F.size(F.filter(spans, lambda span: span["kind"] == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def word_count() -> Column:
    """Return a document's word count, used as its size when mixing sources."""
    return F.size(split_words(text_or_empty()))


def build_training_mix(documents: DataFrame, size: Column, sampling_key: Column) -> Mix:
    """Sample 1.5 times the corpus size, weighted by ``SOURCE_WEIGHTS``, using each document at most twice."""
    weights = assign_round_robin_weights(documents, SOURCE_WEIGHTS)
    return mix_sources(
        documents,
        array("source"),
        size,
        sampling_key,
        weights,
        budget=1.5,
        max_epochs=2,
    )


def train_toxicity_chain(documents: DataFrame, sf_dir: str) -> ClassifierChain:
    """Train a classifier chain on the documents marked toxic or non-toxic in the ``labels`` table in ``sf_dir``."""
    labels = (
        load_table(documents.sparkSession, sf_dir, "labels")
        .select("doc_id", "toxic")
        .dropna()
    )
    return train_chain(documents, labels, keyword_category_labels())


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def write_and_summarize_token_store(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store to the shared scratch directory, then read it back and summarize each document."""
    spark = documents.sparkSession
    store_path = new_scratch_path(spark, "tokens")
    write_token_store(
        documents, store_path, resolve_tokenizer_path(tokenizer_dir), END_OF_DOCUMENT
    )
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "n_bytes"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix, with its source's size and target."""
    sized = materialize(
        load_table(spark, sf_dir, "documents").select(
            row_key(), "source", word_count().alias("size")
        )
    )
    mix = build_training_mix(sized, col("size"), col("row_key"))
    num_copies = F.size("drawn_for")
    return mix.draws_with_quota(col("document.source")).select(
        "document.row_key.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * num_copies).alias("taken"),
        "source",
        num_copies.alias("copies"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability per toxicity category and whether it is classified as toxic."""
    documents = load_table(spark, sf_dir, "documents")
    return score_toxicity(documents, train_toxicity_chain(documents, sf_dir))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and highest similarity."""
    leaks = find_benchmark_leaks(
        load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "benchmark")
    )
    return leaks.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_matches"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
        concat_ws(",", col("matches.item_id").cast("array<string>")).alias("items"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-word passages seen in an earlier document, and return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        load_table(spark, sf_dir, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result. With no URL available, ``source`` is the host."""
    evaluated = evaluate_quality_by_host(
        load_table(spark, sf_dir, "documents"), col("source")
    )
    return evaluated.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        arrays_overlap("failed_rules", lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
        *["host", "host_failure_rate", "host_rejected"],
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's best-matching license, if any, and all licenses detected in it."""
    scanned = scan_licenses(load_table(spark, sf_dir, "documents"))
    return scanned.select(
        "doc_id",
        "license",
        "terms",
        "dice",
        concat_ws(",", "matches.license").alias("licenses"),
    )


def token_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a new token store and return each document's offset, length and checksum."""
    return write_and_summarize_token_store(load_table(spark, sf_dir, "documents"))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for secrets using a new ledger. The counts and digest cover only the generic rules."""
    scanned = scan_secrets(
        load_table(spark, sf_dir, "documents"), new_scratch_path(spark, "ledger")
    )
    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    kinds = [rule.kind for rule in RULES]
    order_by = ["start", "rank"]
    generic_findings = F.filter(
        "findings", lambda span: span["kind"].isin(generic_kinds)
    )
    return scanned.select(
        "path.doc_id",
        *[_count_spans(col("findings"), kind) for kind in generic_kinds],
        sha2(_format_spans(generic_findings, kinds, order_by), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("findings"), kinds, order_by).alias("spans"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data in each document. Counts and digest cover the spans that their format confirms."""
    documents = load_table(spark, sf_dir, "documents")
    kinds = [generator.kind for generator in GENERATORS]
    order_by = ["rank", "start"]
    confirmed_spans = F.filter("spans", lambda span: span["confirmed"])
    return find_personal_data(documents, train_span_model(documents)).select(
        "doc_id",
        *[_count_spans(confirmed_spans, kind) for kind in STRICT_KINDS],
        sha2(_format_spans(confirmed_spans, kinds, order_by), 256).alias("base_sha256"),
        _format_spans(col("spans"), kinds, order_by).alias("spans"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on four-word shingles, and whether the document is kept."""
    return find_near_duplicate_groups(
        load_table(spark, sf_dir, "documents"),
        SimilarityConfig(shingle_words=4, threshold=0.8),
    )
