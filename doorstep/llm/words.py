"""Vectorized word splitting and hashing for text batches, using NumPy arrays to avoid a Python object per word."""

from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``counts`` with a leading zero."""
    offsets = np.zeros(len(counts) + 1, counts.dtype)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ranges ``[start, start + count)`` and return each element's range index and value."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - counts_to_offsets(counts)[:-1])[range_indices],
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def find_hashes(
    hashes: np.ndarray, lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Match ``hashes`` against a small sorted ``lookup`` array and return the indices of the matches in both."""
    candidates = np.flatnonzero(
        np.isin(hashes.astype(np.uint16), lookup.astype(np.uint16), kind="table")
    )
    lookup_indices = np.minimum(
        np.searchsorted(lookup, hashes[candidates]), len(lookup) - 1
    )
    is_match = lookup[lookup_indices] == hashes[candidates]
    return candidates[is_match], lookup_indices[is_match]


class Words:
    """The whitespace-delimited words of non-null texts, indexed across the whole batch.

    Word ``n`` is ``data[starts[n]:ends[n]]``, and text ``t`` spans ``counts[t]`` words starting at ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = _NOT_SPACE) -> None:
        self.data = b" ".join(
            [b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8]
        )
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(
            self.starts,
            counts_to_offsets(pc.binary_length(texts).to_numpy().astype(int) + 1),
        )
        self.counts = np.diff(self.bounds)

    @classmethod
    def folded(cls, texts: pa.Array) -> Self:
        """Split texts into case-folded alphanumeric words, dropping punctuation."""
        lowercased = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        return cls(
            pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM\pN]", " "),
            _ALPHANUMERIC,
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte blocks."""
        blocks = self._eights()
        lengths = self.ends - self.starts
        hashes = mix64(
            blocks[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        range_indices, block_indices = expand_ranges(
            np.ones_like(long_words), (lengths[long_words] - 1) // 8
        )
        word_indices = long_words[range_indices]
        offsets = 8 * block_indices
        tail_blocks = (
            blocks[self.starts[word_indices] + offsets]
            & _BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        np.add.at(
            hashes, word_indices, mix64(mix64(tail_blocks) + offsets.view(np.uint64))
        )
        return mix64(hashes)

    def stems(self, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and hashes of the first ``n_bytes`` (at most 8) of each word, skipping shorter words."""
        word_indices = np.flatnonzero(self.ends - self.starts >= n_bytes)
        return word_indices, mix64(
            self._eights()[self.starts[word_indices]] & _BYTE_MASKS[n_bytes]
        )

    def _eights(self) -> np.ndarray:
        """Return a strided view of ``data`` with one little-endian uint64 starting at each byte offset."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def run_hashes(
        self, start_indices: np.ndarray, length: int | np.ndarray
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of the ``length``-word n-gram at each of ``start_indices``."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[start_indices + length] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(self.starts), base, np.uint64))

        return counts_to_offsets(self.hashes * powers(_HASH_BASE)), powers(
            pow(_HASH_BASE, -1, 1 << 64)
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every ``length``-word sliding window within a single text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def shingle_sets(self, length: int) -> list[np.ndarray]:
        """Return sorted, distinct ``length``-word shingle hashes per text. A shorter non-empty text is one shingle."""
        counts = np.maximum(self.counts - length + 1, self.counts > 0)
        text_indices, start_indices = expand_ranges(self.bounds[:-1], counts)
        hashes = self.run_hashes(
            start_indices, np.minimum(self.counts, length)[text_indices]
        )
        for text_hashes in np.split(hashes, counts_to_offsets(counts)[1:-1]):
            text_hashes.sort()
        distinct = run_starts(text_indices, hashes)
        return np.split(
            hashes[distinct],
            np.searchsorted(text_indices[distinct], np.arange(1, len(counts))),
        )
