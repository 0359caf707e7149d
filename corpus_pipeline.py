"""Pipeline that turns raw documents into token files for training.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage except
the last preserves its input schema. For the handling of null, empty and duplicate rows, see the operator that each
stage calls.

``run`` writes to the shared scratch directory. To keep the token files, call ``export`` or submit this file::

    spark-submit corpus_pipeline.py INPUT_DIR STORE_DIR
"""

import argparse
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from doorstep.llm.columns import row_key
from doorstep.llm.decontamination import drop_contaminated
from doorstep.llm.minhash import SimilarityConfig
from doorstep.llm.near_duplicates import drop_near_duplicates
from doorstep.llm.queries import (
    END_OF_DOCUMENT,
    write_and_summarize_token_store,
    resolve_tokenizer_path,
    train_toxicity_chain,
    build_training_mix,
    word_count,
)
from doorstep.llm.token_store import require_no_store, write_token_store
from doorstep.llm.toxicity import drop_toxic
from doorstep.sources.files import load_table
from doorstep.storage.scratch import ScratchDir, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(
        docs, train_toxicity_chain(load_table(spark, sf_dir, "documents"), sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their id."""
    return build_training_mix(docs, word_count(), row_key()).documents()


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store and return each document's position, length and checksum."""
    return write_and_summarize_token_store(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("token_store", write_tokens),
]


def _iter_stage_inputs(
    spark: SparkSession, sf_dir: str, scratch: ScratchDir
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(name, docs)`` for the raw documents, then for the materialized output of each stage but the last."""
    docs = load_table(spark, sf_dir, "documents")
    yield "documents", docs
    for name, stage in STAGES[:-1]:
        docs = scratch.store(stage(spark, docs, sf_dir))
        yield name, docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    _, final_stage = STAGES[-1]
    with ScratchDir(spark) as scratch:
        *_, (_, mixed_docs) = _iter_stage_inputs(spark, sf_dir, scratch)
        return materialize(final_stage(spark, mixed_docs, sf_dir))


def export(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    tokenizer_dir: str | None = None,
) -> dict[str, int]:
    """Run the pipeline into a new token store in ``store_dir`` and return row counts before and after each stage."""
    require_no_store(store_dir)
    tokenizer_path = resolve_tokenizer_path(tokenizer_dir)
    with ScratchDir(spark) as scratch:
        stage_inputs = dict(_iter_stage_inputs(spark, input_dir, scratch))
        *_, mixed_docs = stage_inputs.values()
        write_token_store(mixed_docs, store_dir, tokenizer_path, END_OF_DOCUMENT)
        return {name: docs.count() for name, docs in stage_inputs.items()}


def main(argv: Sequence[str] | None = None) -> None:
    """Run :func:`export` from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and mix a corpus, and write its token ids."
    )
    parser.add_argument(
        "input_dir", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "store_dir",
        help="the new token store's folder, as a URI that all executors can write to",
    )
    parser.add_argument(
        "--tokenizer-dir", help="the tokenizer's folder (default: TOKENIZER_DIR)"
    )
    args = parser.parse_args(argv)
    for name, row_count in export(
        SparkSession.builder.getOrCreate(), **vars(args)
    ).items():
        print(f"{name}: {row_count} rows")


if __name__ == "__main__":
    main()
