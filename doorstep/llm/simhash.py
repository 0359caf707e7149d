"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius.

See Charikar, "Similarity estimation techniques from rounding algorithms" (2002), and Norouzi, Punjani and Fleet,
"Fast search in Hamming space with multi-index hashing" (2012).
"""

import numpy as np

from doorstep.llm.words import counts_to_offsets, expand_ranges

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


class SlidingSimHash:
    """Computes fingerprints for windows of any length over one sequence of weighted 64-bit hashes.

    A window's per-bit votes are differences of prefix sums. Several bits are summed at once in the lanes of a 64-bit
    integer (SWAR). Each lane is just wide enough for one window's total, so carries cancel out in the difference.
    """

    def __init__(self, hashes: np.ndarray, weights: np.ndarray) -> None:
        self._hashes = hashes
        self._weights = weights.astype(np.uint64)
        self._total_weights = counts_to_offsets(self._weights)
        self._heaviest = int(weights.max(initial=0))
        self._votes: dict[int, list[np.ndarray]] = {}

    def fingerprints(self, length: int) -> np.ndarray:
        """Fingerprint each window of ``length`` hashes, setting the bits that have a strict weighted majority."""
        width = next(
            width for width in (8, 16, 32) if self._heaviest * length < 1 << width
        )
        lane_mask = np.uint64(sum(1 << bit for bit in range(0, 64, width)))
        if width not in self._votes:
            self._votes[width] = [
                counts_to_offsets((self._hashes >> bit & lane_mask) * self._weights)
                for bit in range(width)
            ]
        half_weights = (
            self._total_weights[length:] - self._total_weights[:-length]
        ) >> 1
        # Bias each lane so that its top bit is set exactly when its votes exceed half of the total weight.
        bias = (np.uint64((1 << width - 1) - 1) - half_weights) * lane_mask
        result = np.zeros(len(half_weights), np.uint64)
        for votes in self._votes[width]:
            majority = votes[length:] - votes[:-length]
            majority += bias
            majority &= lane_mask << width - 1
            result >>= 1
            result |= majority
        return result


class HammingIndex:
    """Finds every indexed fingerprint within Hamming distance ``radius`` (inclusive) of a query.

    Two such fingerprints differ by at most ``radius // 4`` bits in at least one of their four blocks. Each block's
    table indexes a fingerprint under every value within that distance, so a query needs one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES).astype(np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _NUM_BLOCKS]
        self._tables = []
        for block in self._blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES).astype(np.int32)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts > 0, counts, counts_to_offsets(counts), entries)
            )

    @staticmethod
    def _blocks(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T

    def search(
        self, queries: np.ndarray, max_pairs: int = 1 << 20
    ) -> set[tuple[int, int]]:
        """Return (query index, fingerprint index) for each match, comparing about ``max_pairs`` pairs per batch."""
        pairs = set()
        for block, (is_occupied, counts, offsets, entries) in zip(
            self._blocks(queries), self._tables, strict=True
        ):
            keys = block.astype(np.intp)
            hits = np.flatnonzero(is_occupied.take(keys))
            bucket_sizes = counts.take(keys.take(hits))
            num_batches = int(bucket_sizes.sum(dtype=int)) // max_pairs + 1
            for i in range(num_batches):
                batch = hits[i::num_batches]
                rows, positions = expand_ranges(
                    offsets.take(keys.take(batch)), bucket_sizes[i::num_batches]
                )
                candidates = entries.take(positions)
                distances = np.bitwise_count(
                    queries.take(batch).take(rows) ^ self._fingerprints.take(candidates)
                )
                matches = np.flatnonzero(distances <= self._radius)
                pairs.update(
                    zip(
                        batch[rows[matches]].tolist(),
                        candidates[matches].tolist(),
                        strict=True,
                    )
                )
        return pairs
