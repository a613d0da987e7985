"""Ragged arrays: many short lists stored in one flat array, to vectorize numpy calls over a batch of documents."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length lists, where list `i` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: Sequence[Sequence], dtype: np.dtype) -> Self:
        offsets = sizes_to_offsets([len(items) for items in lists])
        return cls(np.fromiter(chain.from_iterable(lists), dtype, offsets[-1]), offsets)

    @classmethod
    def from_bytes(cls, column: pa.Array, dtype: np.dtype = np.uint8) -> Self:
        """Build a ragged array from an Arrow string or binary column. Nulls become empty lists."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[column.offset :][
            : len(column) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_bytes(self) -> pa.Array:
        """Return an Arrow binary column with the raw bytes of each list."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(self.values)],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def with_values(self, values: np.ndarray) -> Self:
        """Return a ragged array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def cut(self, starts: np.ndarray, sizes: np.ndarray) -> Self:
        """Build a ragged array from slices of the flat values."""
        return RaggedArray(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def take(self, indices: np.ndarray) -> Self:
        """Select the lists at the given indices."""
        return self.cut(self.offsets[indices], self.sizes[indices])

    def keep(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, preserving the number of lists."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sorted(self) -> Self:
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        return self.with_values(values)

    def distinct(self) -> Self:
        """Sort and deduplicate each list."""
        sorted_lists = self.sorted()
        is_first = np.zeros(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_first[self.offsets] = True
        return sorted_lists.keep(is_first[:-1])

    def sums(self, dtype: np.dtype = np.int64) -> np.ndarray:
        """Return the sum of each list."""
        sums = np.zeros(len(self), dtype)
        is_nonempty = self.sizes > 0
        sums[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        return sums
