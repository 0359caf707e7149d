"""MinHash signatures and a sequential test that prunes candidate pairs before exact comparison.

See Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search" (2012).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import ceil, comb, log

import numpy as np

from doorstep.llm.words import counts_to_offsets, mix64

NUM_HASHES = 256
BATCH_SIZE = 32
MAX_BANDS = 40
_MULTIPLIERS = mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def compute_signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one signature per set of hashes: 16 bits of its minimum under each of ``NUM_HASHES`` permutations."""
    sizes = np.array([len(members) for members in sets])
    values = np.concatenate(sets).astype(np.uint32) | np.uint32(1)
    offsets = counts_to_offsets(sizes)[:-1][sizes > 0]
    min_hashes = [
        np.minimum.reduceat(values * multiplier, offsets)
        for multiplier in _MULTIPLIERS.astype(np.uint32)
    ]
    signatures = np.zeros((len(sets), NUM_HASHES), np.uint16)
    signatures[sizes > 0] = np.transpose(min_hashes) >> 1
    return signatures


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. LSH banding misses a pair at the threshold with probability at most ``miss_probability``. A candidate
    is pruned only when its posterior probability of reaching the threshold, summed over all sequential tests, is below
    the same bound.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The most selective ``(bands, rows per band)`` that satisfies ``miss_probability``."""
        for rows in range(16, 0, -1):
            bands = ceil(
                log(self.miss_probability) / log(max(1 - self.threshold**rows, 1e-300))
            )
            if bands <= MAX_BANDS and bands * rows <= NUM_HASHES:
                return bands, rows
        raise ValueError(
            f"{MAX_BANDS} bands cannot keep this miss probability at a similarity of {self.threshold}"
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matching hashes a candidate needs after each batch to avoid being pruned.

        Under a uniform prior, ``m`` matches among ``n`` give a Beta(m + 1, n - m + 1) posterior. Its mass above the
        threshold is the probability of at most ``m`` successes in ``n + 1`` trials at the threshold.
        """
        alpha = self.miss_probability * BATCH_SIZE / NUM_HASHES
        p = self.threshold
        return [
            sum(
                mass < alpha
                for mass in accumulate(
                    comb(n, m) * p**m * (1 - p) ** (n - m) for m in range(n - 1)
                )
            )
            for n in range(BATCH_SIZE + 1, NUM_HASHES + 2, BATCH_SIZE)
        ]

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one LSH bucket key per signature and band."""
        bands, rows = self.banding
        return (
            signatures[:, : bands * rows].reshape(-1, bands, rows) @ _MULTIPLIERS[:rows]
        )

    def survivors(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates for ``row`` that pass the test after every batch, sorted by descending match count."""
        matches = np.zeros(len(candidates), int)
        for start, min_matches in zip(
            range(0, NUM_HASHES, BATCH_SIZE), self.least_matches, strict=True
        ):
            if not len(candidates):
                break
            batch = signatures[:, start : start + BATCH_SIZE]
            matches += (batch[candidates] == batch[row]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates[np.argsort(-matches, kind="stable")]

    def links(
        self, query_set: np.ndarray, candidate_sets: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Check which candidate sets meet the exact Jaccard threshold with ``query_set``. Sets must be sorted."""
        sizes = np.array([len(candidate) for candidate in candidate_sets])
        values = np.concatenate(candidate_sets)
        is_shared = (
            query_set.take(np.searchsorted(query_set, values), mode="clip") == values
        )
        overlaps = np.add.reduceat(is_shared, counts_to_offsets(sizes)[:-1], dtype=int)
        return (
            overlaps * self._ratio.denominator
            >= (len(query_set) + sizes - overlaps) * self._ratio.numerator
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)
