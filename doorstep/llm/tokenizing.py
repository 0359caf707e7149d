"""Batch tokenization using the ``tokenizers`` library.

Nearly all words in a corpus are repeats. When the tokenizer encodes each word independently, workers therefore cache
token ids by word and only call the tokenizer on a cache miss.
"""

import json
import os
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from doorstep.llm.tasks import split_batch, release_memory

MAX_REMEMBERED_WORDS = 1_500_000
_WORDS_PER_CALL = 10_000

# Pipeline of a tokenizer that ignores case and whitespace, and ends a token at the end of every run of letters.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_TRAILING_PUNCTUATION = b'!"#$%&)*,.:;?'
_SPACE, _OTHER, _MARK, _LOWER, _UPPER = range(5)


def _classify_byte(byte: bytes) -> int:
    checks = {
        _SPACE: byte.isspace(),
        _MARK: byte in _TRAILING_PUNCTUATION,
        _LOWER: byte.islower(),
        _UPPER: byte.isupper(),
    }
    return next(
        (byte_class for byte_class, matches in checks.items() if matches), _OTHER
    )


_BYTE_CLASSES = bytes(_classify_byte(bytes([byte])) for byte in range(256))


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words and per-text counts, lowercasing title-case initials and splitting off trailing punctuation."""
    raw = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b" "])
    byte_classes = np.frombuffer(raw.translate(_BYTE_CLASSES), np.uint8)
    data = np.frombuffer(raw, np.uint8).copy()
    prev, curr = byte_classes[:-1], byte_classes[1:]
    starts = (
        np.flatnonzero(
            (prev == _SPACE) & (curr != _SPACE) | (prev >= _LOWER) & (curr == _MARK)
        )
        + 1
    )
    upper_starts = starts[byte_classes[starts] == _UPPER]
    data[upper_starts[byte_classes[upper_starts + 1] == _LOWER]] += ord("a") - ord("A")
    offsets = np.append(starts, len(data)).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(int) + 1)
    return pc.ascii_rtrim_whitespace(words), np.diff(
        np.searchsorted(starts, text_ends), prepend=0
    )


def _is_wordwise(definition: dict) -> bool:
    """Return whether encoding each word from :func:`_pre_tokenize` is guaranteed to match encoding the full text."""
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and all(
            token[:2] + token[-2:] == "<||>" and token[2:-2].isalpha()
            for token in added_tokens
        )
    )


class Encoder:
    """Encodes full texts identically to the tokenizer in the JSON ``definition``, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_wordwise = _is_wordwise(json.loads(definition))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text. ``texts`` must not contain nulls."""
        if not self._is_wordwise or not len(texts):
            return [
                ids.values.to_numpy()
                for chunk in split_batch(texts)
                for ids in self._ask_library(texts[chunk])
            ]
        release_memory()
        words, counts = zip(
            *[_pre_tokenize(texts[chunk]) for chunk in split_batch(texts)], strict=True
        )
        dict_encoded = pa.concat_arrays(words).dictionary_encode()
        ids_by_word = self._ids_of(dict_encoded.dictionary)
        word_indices = dict_encoded.indices
        text_offsets = np.cumsum(np.concatenate([[0], *counts]))
        encoded = []
        for chunk in split_batch(texts):
            offsets = text_offsets[chunk.start : chunk.stop + 1]
            ids = ids_by_word.take(word_indices[offsets[0] : offsets[-1]])
            values = ids.values.to_numpy()
            encoded += [
                values[start:end]
                for start, end in pairwise(ids.offsets.to_numpy()[offsets - offsets[0]])
            ]
        return encoded

    def _ask_library(self, texts: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct ``words``. If the cache is full, evict all words not in the current batch."""
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._words, self._ids = self._words.filter(
                batch_indices >= 0
            ), self._ids.filter(batch_indices >= 0)
            batch_indices = batch_indices[batch_indices >= 0]
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = [
            self._ask_library(misses[i : i + _WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's encoder, so that its word cache is reused across tasks."""
    # Spark allocates one core per task, but tokenizers would start a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
