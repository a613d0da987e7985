"""Vectorised 64-bit hashing of words and word shingles over batches of UTF-8 text."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dwellflow.llm.ragged import RaggedArray, run_starts

WHITESPACE = b" \t\n\v\f\r"
SLICE_BYTES = 2**20

_ROW_OVERHEAD_BYTES = 64
_MAX_VECTORISED_WORD_BYTES = 64
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Multipliers taken from the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def slice_bounds(column: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return row slices of roughly `target_bytes` each, to bound the memory usage of vectorised operations."""
    sizes = (
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    starts = run_starts((np.cumsum(sizes) - sizes) // target_bytes)
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(column)])
    ]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the byte size of `column`."""
    for batch in batches:
        for row_slice in slice_bounds(batch[column]):
            yield batch[row_slice]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on every input bit."""
    mixed = (values + _GOLDEN) * _MIX_A
    mixed ^= mixed >> 31
    mixed *= _MIX_B
    mixed ^= mixed >> 29
    mixed *= _GOLDEN
    return mixed ^ (mixed >> 32)


def byte_isin(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that occur in `byte_set`."""
    lookup_table = bytearray(256)
    for byte in byte_set:
        lookup_table[byte] = 1
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def sliding_uint64_view(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the uint64 starting at each byte offset, plus `padding` extra offsets. The input is zero-padded."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def word_hashes(texts: RaggedArray, separators: bytes = WHITESPACE) -> RaggedArray:
    """Hash the words of each text, where a word is a maximal run of non-separator bytes."""
    in_word = ~byte_isin(texts.values, separators)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return RaggedArray(
        _hashes(texts.values, starts, ends - starts),
        np.searchsorted(starts, texts.offsets),
    )


def window_hashes(
    words: RaggedArray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the window of `window_size` words starting at each word, truncated at the end of its text.

    Returns the hashes and a boolean mask of the full-size windows.
    """
    word_count = len(words.values)
    remaining = np.repeat(words.offsets[1:], words.sizes) - np.arange(word_count)
    padded = np.concatenate([words.values, np.zeros(window_size, np.uint64)])
    hashes = words.values.copy()
    for shift in range(1, window_size):
        hashes *= _GOLDEN
        hashes += padded[shift : shift + word_count] * (remaining > shift)
    return mix64(hashes), remaining >= window_size


def shingle_sets(words: RaggedArray, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each text.

    A text with at least one but fewer than `shingle_size` words produces a single shingle.
    """
    hashes, is_shingle = window_hashes(words, shingle_size)
    is_shingle[words.offsets[:-1][words.sizes > 0]] = True
    return words.with_values(hashes).keep(is_shingle).distinct()


def _hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    chunks = sliding_uint64_view(data)
    hashes = mix64(
        (chunks[starts] & _BYTE_PREFIX_MASKS[np.minimum(sizes, 8)])
        + sizes.view(np.uint64) * _MIX_B
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _MAX_VECTORISED_WORD_BYTES, 8):
        if not len(pending):
            break
        remaining = sizes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                chunks[starts[pending] + offset]
                & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + sizes[index]]
        )
    return hashes
