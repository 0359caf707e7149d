"""Read and write the binary format for a shard of token ids.

::

    header   magic, bytes per token id, SHA-256 of the dictionary
    frames   one zstandard frame per document: its little-endian token ids, compressed with the shared dictionary
    index    per document: document id, non-null id flag, byte offset, byte length, token count
    footer   byte offset of the index

Any document can be read with one seek, without reading adjacent documents. Paths may be local or any URI that
``pyarrow.fs`` supports, such as ``file:``, ``hdfs:``, ``s3:`` and ``gs:``.
"""

import hashlib
import re
import struct
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import zstandard
from pyarrow import fs

_MAGIC = b"TOKZSTD1"
_HEADER = struct.Struct("<8sB32s")
_FOOTER = struct.Struct("<q")
_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("n_bytes", "<i8"),
        ("n_tokens", "<i8"),
    ]
)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and the path within it."""
    local_path = re.sub(r"^file:(//)?", "", path)
    if "://" not in local_path:
        return fs.LocalFileSystem(), local_path
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", path))


@dataclass(frozen=True)
class Codec:
    """Encoding settings shared by all shards in a store. An empty ``dictionary`` means plain zstandard."""

    dictionary: bytes
    id_bytes: int

    @property
    def dictionary_hash(self) -> bytes:
        return hashlib.sha256(self.dictionary).digest()

    def serialized(self, token_ids: np.ndarray) -> bytes:
        return token_ids.astype(f"<u{self.id_bytes}").tobytes()


def write_shard(
    path: str, codec: Codec, documents: Iterable[tuple[int | None, np.ndarray]]
) -> np.ndarray:
    """Write (document id, token ids) pairs in input order and return the index."""
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(codec.dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    filesystem, file_path = resolve_filesystem(path)
    entries, offset = [], _HEADER.size
    with filesystem.open_output_stream(
        file_path, compression=None, buffer_size=1 << 20
    ) as file:
        file.write(_HEADER.pack(_MAGIC, codec.id_bytes, codec.dictionary_hash))
        for doc_id, token_ids in documents:
            frame = compressor.compress(codec.serialized(token_ids))
            entries.append(
                (doc_id or 0, doc_id is not None, offset, len(frame), len(token_ids))
            )
            offset += file.write(frame)
        index = np.array(entries, _INDEX_ENTRY_DTYPE)
        file.write(index.tobytes() + _FOOTER.pack(offset))
    return index


class ShardReader:
    """Opens a shard and loads its ``index``. Raises ``ValueError`` if it was written with a different dictionary."""

    def __init__(self, path: str, dictionary: bytes) -> None:
        filesystem, file_path = resolve_filesystem(path)
        self._file = filesystem.open_input_file(file_path)
        magic, self._id_bytes, dictionary_hash = _HEADER.unpack(
            self._file.read(_HEADER.size)
        )
        if magic != _MAGIC or dictionary_hash != hashlib.sha256(dictionary).digest():
            self._file.close()
            raise ValueError(f"{path} is not a token shard for this dictionary")
        self._decompressor = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary)
        )
        index_end = self._file.size() - _FOOTER.size
        (index_start,) = _FOOTER.unpack(self._file.read_at(_FOOTER.size, index_end))
        self.index = np.frombuffer(
            self._file.read_at(index_end - index_start, index_start), _INDEX_ENTRY_DTYPE
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._file.close()

    def read(self, entries: np.ndarray) -> list[np.ndarray]:
        """Return the token ids for one or more consecutive index entries, fetched in a single read."""
        base_offset = int(entries["offset"][0])
        data = self._file.read_at(int(entries["n_bytes"].sum()), base_offset)
        starts = entries["offset"] - base_offset
        frames = [
            data[start:end]
            for start, end in zip(starts, starts + entries["n_bytes"], strict=True)
        ]
        return [
            np.frombuffer(self._decompressor.decompress(frame), f"<u{self._id_bytes}")
            for frame in frames
        ]
