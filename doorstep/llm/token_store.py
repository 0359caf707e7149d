"""Store a corpus as compressed token ids, with random access to individual documents for training.

Short documents compress poorly on their own, so all documents share one zstandard dictionary trained on serialized
token id arrays. A store is a directory containing the ``dictionary``, the ``shards`` (see ``token_files``) and a
Parquet ``manifest`` with one row per shard.

Each task attempt writes uniquely named shards, which only become part of the store once Spark commits the manifest.
At worst, a lost executor leaves behind an orphaned file.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    exists,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from doorstep.llm.columns import select_keyed_texts
from doorstep.llm.tasks import Columns, map_partitions, split_batch, iter_rows
from doorstep.llm.token_files import Codec, ShardReader, resolve_filesystem, write_shard
from doorstep.llm.tokenizing import worker_encoder
from doorstep.llm.words import counts_to_offsets, run_starts
from doorstep.operators.skew import get_shuffle_partitions
from doorstep.storage.scratch import ScratchDir, unique_token

SHORT_TEXT_BYTES = 4_096
_ENCODED_AT_ONCE = 8 << 20
_TOKENS_READ_AT_ONCE = 1 << 20
_MANIFEST_SCHEMA = "part int, number int, file string, first_id long, last_id long, n_documents long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, n_bytes long, ids binary"


@dataclass(frozen=True)
class _Serializer:
    """Encodes texts as little-endian token id arrays within a task. ``definition`` is the tokenizer's JSON."""

    definition: Broadcast
    end_id: int

    @cached_property
    def id_bytes(self) -> int:
        return (
            2
            if max(worker_encoder(self.definition.value).largest_id, self.end_id)
            < 1 << 16
            else 4
        )

    def documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield the document id and token id array for each row."""
        encoder = worker_encoder(self.definition.value)
        eos_id = np.uint32(self.end_id)
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in split_batch(batch["text"], _ENCODED_AT_ONCE)
        ):
            for doc_id, token_ids in zip(
                rows["doc_id"].to_pylist(), encoder.encode(rows["text"]), strict=True
            ):
                yield doc_id, np.append(token_ids, eos_id).astype(f"<u{self.id_bytes}")


def _train_dictionary(
    texts: DataFrame, serializer: _Serializer, sample_size: int, dictionary_bytes: int
) -> bytes:
    def serialize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield [[token_ids.tobytes() for _, token_ids in serializer.documents(batches)]]

    bucket = pmod(xxhash64("doc_id", "version"), lit(max(texts.count(), 1)))
    short_texts = texts.filter(
        (bucket < 4 * sample_size) & (octet_length("text") <= SHORT_TEXT_BYTES)
    )
    sample = map_partitions(
        short_texts.orderBy(bucket, "version").limit(sample_size),
        serialize_partition,
        "ids binary",
    ).collect()
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, [bytes(row.ids) for row in sample], k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # The sample is too small to train a dictionary.
        return b""


def _write_shards(
    folder: str,
    serializer: _Serializer,
    dictionary: bytes,
    shard_size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    documents = serializer.documents(batches)
    for shard_id, first_doc in enumerate(documents):
        shard_path = f"shards/{partition_id:06d}-{shard_id:04d}-{unique_token()}.tokens"
        codec = Codec(dictionary, serializer.id_bytes)
        index = write_shard(
            f"{folder}/{shard_path}",
            codec,
            chain([first_doc], islice(documents, shard_size - 1)),
        )
        last_id = max(index["doc_id"][index["has_id"]], default=None)
        yield [partition_id], [shard_id], [shard_path], [first_doc[0]], [last_id], [
            len(index)
        ], [index["n_tokens"].sum()]


def require_no_store(folder: str) -> None:
    """Raise ``FileExistsError`` if ``folder`` already contains a store. Long jobs can call this to fail fast."""
    filesystem, root = resolve_filesystem(folder)
    if filesystem.get_file_info(f"{root}/manifest").type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} holds a token store already")


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    sample_size: int = 2_000,
    dictionary_bytes: int = 1 << 16,
    shard_size: int = 200_000,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new store in ascending ``doc_id`` order.

    The compression dictionary is trained on up to ``sample_size`` short documents, sampled by hash, and only affects
    file size. Each shard holds at most ``shard_size`` documents. An existing store is never overwritten.

    Null or empty text is encoded as just ``end_id``. Every row is written: null ids sort last, and duplicate ids are
    ordered by a hash of their text. Text length is unrestricted, other columns are ignored, and empty input produces
    an empty store.
    """
    require_no_store(folder)
    spark = documents.sparkSession
    texts = select_keyed_texts(documents)
    filesystem, root = resolve_filesystem(folder)
    serializer = _Serializer(
        spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8")),
        end_id,
    )
    dictionary = _train_dictionary(texts, serializer, sample_size, dictionary_bytes)
    filesystem.create_dir(f"{root}/shards")
    with filesystem.open_output_stream(f"{root}/dictionary") as file:
        file.write(dictionary)

    sort_keys = asc_nulls_last("doc_id"), "version"
    write_partition = partial(_write_shards, folder, serializer, dictionary, shard_size)
    with ScratchDir(spark) as scratch:
        # Order among duplicate rows is irrelevant, so salt with the input partition id to spread them across tasks.
        partitioned_df = texts.withColumn(
            "origin", spark_partition_id()
        ).repartitionByRange(*sort_keys, "origin")
        sorted_df = partitioned_df.sortWithinPartitions(*sort_keys)
        shards = scratch.store(
            map_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA)
        )
        start_offset = F.sum("n_tokens").over(Window.orderBy("part", "number")) - col(
            "n_tokens"
        )
        checksum = lit(hashlib.sha256(dictionary).hexdigest())
        shards.withColumns(
            {"start": start_offset, "dictionary_sha256": checksum}
        ).write.parquet(f"{folder}/manifest")


def _read_shard(
    path: str, dictionary: bytes, start_offset: int, requested_ids: Sequence[int] | None
) -> Iterator[Columns]:
    with ShardReader(path, dictionary) as shard:
        offsets, row_indices = start_offset + counts_to_offsets(
            shard.index["n_tokens"]
        ), np.arange(len(shard.index))
        if requested_ids is not None:
            row_indices = row_indices[
                shard.index["has_id"] & np.isin(shard.index["doc_id"], requested_ids)
            ]
        chunk_starts = run_starts(
            row_indices - np.arange(len(row_indices)),
            offsets[row_indices] // _TOKENS_READ_AT_ONCE,
        )
        for chunk in np.split(row_indices, chunk_starts)[1:]:
            entries = shard.index[chunk]
            doc_ids = [
                doc_id if has_id else None
                for doc_id, has_id in entries[["doc_id", "has_id"]].tolist()
            ]
            token_ids = [
                document.astype("<u4").tobytes() for document in shard.read(entries)
            ]
            yield doc_ids, offsets[chunk], entries["n_tokens"].copy(), entries[
                "n_bytes"
            ].copy(), token_ids


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read documents from a store. If ``doc_ids`` is given, read only the compressed frames of those documents.

    Returns ``doc_id``, ``start`` (the document's token offset in the store), ``n_tokens``, the compressed size
    ``n_bytes``, and the token ``ids`` as little-endian unsigned 32-bit integers.
    """
    filesystem, root = resolve_filesystem(folder)
    with filesystem.open_input_stream(f"{root}/dictionary") as file:
        dictionary = file.read()
    shards = spark.read.parquet(f"{folder}/manifest")
    if doc_ids is not None:
        requested_ids = lit(list(doc_ids)).cast("array<long>")
        shards = shards.filter(
            exists(
                requested_ids,
                lambda doc_id: doc_id.between(col("first_id"), col("last_id")),
            )
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for shard_path, start_offset in iter_rows(batch, "file", "start"):
                yield from _read_shard(
                    f"{folder}/{shard_path}", dictionary, start_offset, doc_ids
                )

    return map_partitions(
        shards.select("file", "start").repartition(get_shuffle_partitions(shards)),
        read_partition,
        _DOCUMENTS_SCHEMA,
    )
