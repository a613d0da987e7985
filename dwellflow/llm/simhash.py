"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius.

See Charikar, "Similarity estimation techniques from rounding algorithms", 2002, and Norouzi, Punjani and Fleet,
"Fast search in Hamming space with multi-index hashing", 2012.
"""

from functools import reduce
from operator import iadd

import numpy as np

from dwellflow.llm.ragged import sizes_to_offsets, concat_ranges

FINGERPRINT_BITS = 64
# Per-bit votes are accumulated as int16.
MAX_VOTES = 2**15 - 1

_BIT_SIGNS = (
    2
    * np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.int16)
    - 1
)
_CUMSUM_CHUNK_ROWS = 32
_NUM_BLOCKS = 4
_BLOCK_VALUES = np.arange(2 ** (FINGERPRINT_BITS // _NUM_BLOCKS), dtype=np.uint16)


class RollingSimHash:
    """Computes weighted SimHash fingerprints over sliding windows of words.

    Each word votes +weight for the set bits of its hash and -weight for the others. Prefix sums of the votes give any
    window's fingerprint with one comparison per bit. The weights must sum to at most `MAX_VOTES`.
    """

    def __init__(self, hashes: np.ndarray, weights: np.ndarray):
        count = len(hashes)
        vote_indices = np.zeros(
            (
                -(-(count + 1) // _CUMSUM_CHUNK_ROWS) * _CUMSUM_CHUNK_ROWS,
                FINGERPRINT_BITS // 8,
            ),
            np.intp,
        )
        vote_indices[1 : count + 1] = (
            hashes.view(np.uint8).reshape(count, FINGERPRINT_BITS // 8)
            + 256 * weights.astype(np.intp)[:, None]
        )
        vote_table = (
            np.arange(int(weights.max(initial=0)) + 1, dtype=np.int16)[:, None, None]
            * _BIT_SIGNS
        )
        prefix_sums = (
            vote_table.reshape(-1, 8)
            .take(vote_indices, axis=0)
            .reshape(-1, _CUMSUM_CHUNK_ROWS, FINGERPRINT_BITS)
        )
        # Summing row by row across many chunks at once is several times faster than a single cumulative sum.
        for row in range(1, _CUMSUM_CHUNK_ROWS):
            prefix_sums[:, row] += prefix_sums[:, row - 1]
        prefix_sums[1:] += np.cumsum(prefix_sums[:-1, -1:], axis=0, dtype=np.int16)
        self._sums = prefix_sums.reshape(-1, FINGERPRINT_BITS)[: count + 1]

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the fingerprint of every window of `window_size` words, indexed by start position."""
        bits = (
            self._sums[window_size:]
            > self._sums[: max(len(self._sums) - window_size, 0)]
        )
        return np.packbits(bits.reshape(-1), bitorder="little").view(np.uint64)


class HammingIndex:
    """Finds every indexed fingerprint within `radius` of a query.

    Fingerprints are split into four blocks, so any two within the radius differ by at most ``radius // 4`` bits in
    some block. Each block has a lookup table from its value to the fingerprints within that distance. The sum of a
    query's minimum per-block distances is also a lower bound, which prunes most queries before fetching candidates.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        blocks = fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T
        flip_masks = _BLOCK_VALUES[
            np.bitwise_count(_BLOCK_VALUES) <= radius // _NUM_BLOCKS
        ]
        self._table_starts = np.arange(_NUM_BLOCKS) * len(_BLOCK_VALUES)
        keys = (
            (blocks[:, :, None] ^ flip_masks) + self._table_starts[:, None, None]
        ).reshape(-1)
        self._offsets = sizes_to_offsets(
            np.bincount(keys, minlength=_NUM_BLOCKS * len(_BLOCK_VALUES))
        )
        self._offsets = self._offsets.astype(np.min_scalar_type(len(keys)))
        self._entries = (
            np.argsort(keys) // len(flip_masks) % len(fingerprints)
        ).astype(np.int32)
        self._least_distances = np.array(
            [_min_hamming_distances(values) for values in blocks]
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius."""
        blocks = queries.view(np.uint16).reshape(-1, _NUM_BLOCKS)
        tables = zip(self._least_distances, blocks.T, strict=True)
        lower_bound = reduce(
            iadd, (table.take(block, mode="wrap") for table, block in tables)
        )
        candidate_queries = np.flatnonzero(lower_bound <= self._radius)
        keys = (
            queries.take(candidate_queries).view(np.uint16).reshape(-1, _NUM_BLOCKS).T
            + self._table_starts[:, None]
        ).ravel()
        hit_indices = np.flatnonzero(
            self._least_distances.reshape(-1).take(keys) <= self._radius // _NUM_BLOCKS
        )
        starts = self._offsets.take(keys := keys.take(hit_indices)).astype(np.int64)
        counts = self._offsets.take(keys + 1) - starts
        query_indices = candidate_queries.take(hit_indices, mode="wrap").repeat(counts)
        candidate_indices = self._entries.take(concat_ranges(starts, counts))
        is_match = (
            np.bitwise_count(
                queries.take(query_indices) ^ self._fingerprints.take(candidate_indices)
            )
            <= self._radius
        )
        pairs = np.unique(
            query_indices[is_match] * len(self._fingerprints)
            + candidate_indices[is_match]
        )
        return np.divmod(pairs, len(self._fingerprints))


def _min_hamming_distances(values: np.ndarray) -> np.ndarray:
    """Return the minimum Hamming distance from every possible block value to any of `values`."""
    distances = np.full(len(_BLOCK_VALUES), FINGERPRINT_BITS // _NUM_BLOCKS, np.uint8)
    distances[values] = 0
    for bit in range(FINGERPRINT_BITS // _NUM_BLOCKS):
        halves = distances.reshape(-1, 2, 2**bit)
        np.minimum(halves, halves[:, ::-1] + 1, out=halves)
    return distances
