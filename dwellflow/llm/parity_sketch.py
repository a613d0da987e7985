"""Parity sketches of shingle sets, and blocking keys that guarantee similar sets become candidate pairs.

Each shingle flips the sketch bit indexed by its hash. Shingles common to two sets flip the same bits, so the Hamming
distance between two sketches is at most the size of the sets' symmetric difference. The bound still holds when a
sketch is XOR-folded to a shorter length. Two lengths are used:

- The full sketch has one bit per hash value. It is partitioned into segments, each represented by the XOR of its
  hashes. Sets that differ in at most d shingles differ in at most d segments, so by the pigeonhole principle they
  match on one of their first d + 1 segments, under any segment ordering shared by all sets.
- The folded sketch has 4 to 8 bits per shingle and gives a lower bound on a candidate pair's symmetric difference.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from dwellflow.llm.ragged import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from dwellflow.llm.words import mix64

NUM_TIERS = 8

_TIER_SLOT_BITS = 23
_MIN_BAND = 5
_SEGMENT_BITS = 32
_MAX_SEGMENT_OCCUPANCY = 15


class FrequencyTiers:
    """Fixed-size lookup table from shingle to frequency tier, where tier 0 is the rarest.

    Each tier has its own segments and rarer tiers sort first, so texts that share only boilerplate seldom share a key.
    The table affects only the number of candidate pairs, not the final matches.
    """

    def __init__(self, shingles: np.ndarray, tiers: np.ndarray):
        self._table = np.zeros(2**_TIER_SLOT_BITS, np.uint8)
        np.maximum.at(
            self._table,
            self._slots(shingles),
            np.minimum(tiers, NUM_TIERS - 1).astype(np.uint8),
        )

    def of(self, shingles: np.ndarray) -> np.ndarray:
        return self._table.take(self._slots(shingles))

    @staticmethod
    def _slots(shingles: np.ndarray) -> np.ndarray:
        return (shingles >> (64 - _TIER_SLOT_BITS)).view(np.int64)


def compute_set_digests(sets: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return two independent 64-bit digests for each set."""
    digests = sets.sums(np.uint64), sets.with_values(mix64(sets.values)).sums(np.uint64)
    return digests[0].view(np.int64), digests[1].view(np.int64)


def size_bands(sizes: np.ndarray) -> np.ndarray:
    """Return ``ceil(log2(size))`` for each size, with a minimum of `_MIN_BAND`."""
    return np.maximum(np.frexp(np.maximum(sizes - 1, 0))[1], _MIN_BAND).astype(np.int64)


def folded_sketches(sets: RaggedArray) -> RaggedArray:
    """Return the folded sketch of each set as 64-bit words."""
    word_counts = 2 ** (size_bands(sets.sizes) + 2) // 64
    offsets = sizes_to_offsets(word_counts)
    hashes = sets.values.view(np.int64)
    words = np.zeros(offsets[-1], np.uint64)
    word_idx = offsets[sets.owners] + (hashes >> 6 & (word_counts - 1)[sets.owners])
    np.bitwise_xor.at(words, word_idx, np.uint64(1) << (sets.values & 63))
    return RaggedArray(words, offsets)


def fold_to_shortest(sketches: Sequence[np.ndarray]) -> np.ndarray:
    """XOR-fold all sketches to the length of the shortest and return them as the rows of a 2D array."""
    min_length = min(map(len, sketches))
    return np.array(
        [np.bitwise_xor.reduce(sketch.reshape(-1, min_length)) for sketch in sketches]
    )


def pigeonhole_keys(
    sets: RaggedArray, tiers: FrequencyTiers, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return blocking keys as parallel arrays of set index, key and tier.

    Any two sets with a Jaccard similarity of at least `threshold` share a key. A pair is matched in the size band of
    its larger set, so each set emits keys for its own band and every higher band that could contain a match.
    """
    max_match_sizes = sets.sizes * threshold.denominator // threshold.numerator
    min_bands = size_bands(sets.sizes)
    max_bands = size_bands(max_match_sizes)
    results = []
    for band_offset in range((max_bands - min_bands).max(initial=0) + 1):
        selected = np.flatnonzero(
            (min_bands + band_offset <= max_bands) & (sets.sizes > 0)
        )
        bands = min_bands[selected] + band_offset
        sizes = sets.sizes[selected]
        max_differences = max_symmetric_difference(
            sizes + np.minimum(max_match_sizes[selected], 2**bands), threshold
        )
        set_idx, keys, key_tiers = _select_prefix_segments(
            sets.take(selected), tiers, bands, max_differences + 1
        )
        results.append((selected[set_idx], keys, key_tiers))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def max_symmetric_difference(
    summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the largest symmetric difference at which two sets still meet the Jaccard threshold."""
    return (
        summed_sizes
        * (threshold.denominator - threshold.numerator)
        // (threshold.denominator + threshold.numerator)
    )


def _select_prefix_segments(
    sets: RaggedArray,
    tiers: FrequencyTiers,
    bands: np.ndarray,
    prefix_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select each set's first segments by tier, descending occupancy and index. All empty segments share one key."""
    segment_idx = sets.values.view(np.int64) & (2 ** (bands - 1) - 1)[sets.owners]
    packed_ids = (sets.owners * NUM_TIERS + tiers.of(sets.values)) * (
        _MAX_SEGMENT_OCCUPANCY + 1
    ) << _SEGMENT_BITS | segment_idx
    sort_order = np.argsort(packed_ids)
    starts = run_starts(packed_ids[sort_order])
    segment_hashes = np.bitwise_xor.reduceat(sets.values[sort_order], starts)
    occupancy_rank = _MAX_SEGMENT_OCCUPANCY - np.minimum(
        np.diff(starts, append=len(packed_ids)), _MAX_SEGMENT_OCCUPANCY
    )
    packed_ids = packed_ids[sort_order[starts]]
    set_idx, segment_tiers = np.divmod(
        (packed_ids >> _SEGMENT_BITS) // (_MAX_SEGMENT_OCCUPANCY + 1), NUM_TIERS
    )

    segment_counts = np.bincount(set_idx, minlength=len(sets))
    selected = np.argsort(packed_ids | occupancy_rank << _SEGMENT_BITS)[
        concat_ranges(
            sizes_to_offsets(segment_counts)[:-1],
            np.minimum(segment_counts, prefix_lengths),
        )
    ]
    underfilled_sets = np.flatnonzero(segment_counts < prefix_lengths)
    set_idx = np.concatenate([set_idx[selected], underfilled_sets])
    segment_hashes = np.concatenate(
        [segment_hashes[selected], np.zeros(len(underfilled_sets), np.uint64)]
    )
    keys = segment_hashes.view(np.int64) + bands[set_idx]
    return (
        set_idx,
        keys,
        np.concatenate(
            [segment_tiers[selected], np.full(len(underfilled_sets), NUM_TIERS)]
        ),
    )
