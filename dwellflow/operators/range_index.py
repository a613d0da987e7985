"""In-memory index for counting and paginating the matches of many searches over a block of rows.

A search combines equality filters, a range filter on one numeric column and a lower bound on another.
Query time does not depend on the search bounds.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_FAN_OUT = 8
_NODES_AT_ONCE = 100_000


class IndexColumns(NamedTuple):
    """Names of the indexed columns. Searches have the `equal` columns, ``min_<x>``, ``max_<x>`` and ``min_<y>``."""

    equal: Sequence[str]
    x: str
    y: str


class WaveletMatrix:
    """Counts the values at or above a bound in any index range, in one step per bit (Claude and Navarro, 2012)."""

    def __init__(self, values: np.ndarray, bits: int):
        self._zeros_before = {}
        for bit in reversed(range(bits)):
            is_zero = values & (1 << bit) == 0
            self._zeros_before[bit] = np.cumsum(
                np.append(False, is_zero), dtype=np.int32
            )
            values = np.concatenate([values[is_zero], values[~is_zero]])

    def count(
        self, starts: np.ndarray, ends: np.ndarray, lower_bounds: np.ndarray
    ) -> np.ndarray:
        greater_counts = 0
        for bit, zeros_before in self._zeros_before.items():
            is_zero = lower_bounds & (1 << bit) == 0
            start_zeros = zeros_before[starts]
            end_zeros = zeros_before[ends]
            greater_counts += is_zero * (ends - starts - end_zeros + start_zeros)
            starts = np.where(
                is_zero, start_zeros, zeros_before[-1] + starts - start_zeros
            )
            ends = np.where(is_zero, end_zeros, zeros_before[-1] + ends - end_zeros)
        return greater_counts + ends - starts


class RangeIndex:
    """Index of rows and searches with all values encoded as small integers. Null and NaN fail every filter."""

    def __init__(self, rows: pa.Table, searches: pa.Table, columns: IndexColumns):
        self._row_count, self._codes = len(rows), []
        for name in columns.equal:
            combined = pa.chunked_array(
                rows[name].chunks + searches[name].chunks
            ).combine_chunks()
            self._codes.append(
                combined.dictionary_encode(null_encoding="encode")
                .indices.to_numpy()
                .astype(np.int64)
            )
        self._shapes = sum(
            searches[name].is_valid().to_numpy() << bit
            for bit, name in enumerate(columns.equal)
        )

        xs = rows[columns.x].to_numpy()
        ys = rows[columns.y].to_numpy()
        min_x = searches[f"min_{columns.x}"].to_numpy()
        max_x = searches[f"max_{columns.x}"].to_numpy()
        min_y = searches[f"min_{columns.y}"].to_numpy()
        x_values = np.unique(xs[~np.isnan(xs)])
        y_bounds = np.unique(min_y[~np.isnan(min_y)])
        self._xs = _ranks(x_values, xs)
        self._x_limit = len(x_values) + 1
        self._x_starts = np.where(
            np.isnan(min_x), ~np.isnan(max_x), 1 + np.searchsorted(x_values, min_x)
        )
        self._x_ends = np.maximum(
            1 + np.searchsorted(x_values, max_x, "right"), self._x_starts
        )
        self._ys = _ranks(y_bounds, ys)
        self._y_least = _ranks(y_bounds, min_y)
        self._y_bits = len(y_bounds).bit_length()

    def counts(self) -> np.ndarray:
        """Return the number of matches for each search."""
        counts = np.zeros(len(self._shapes), np.int64)
        for groups in self._shelvings():
            counts[groups.searches] = self._count(
                groups.rows, groups.starts, groups.searches, groups.searched
            )
        return counts

    def pages(
        self, page_starts: np.ndarray, page_ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (search, row) index arrays for the matches at offsets ``[page_starts, page_ends)``, in row order."""
        for groups in self._shelvings():
            width = _FAN_OUT
            while width < (groups.ends - groups.starts).max():
                width *= _FAN_OUT
            search_ids = groups.searches
            yield from self._descend(
                groups,
                width,
                np.stack(
                    [
                        search_ids,
                        groups.searched,
                        page_starts[search_ids],
                        page_ends[search_ids],
                    ]
                ),
            )

    def _shelvings(self) -> Iterator["_Shelves"]:
        """For each combination of equality filters in use, yield the rows grouped by the filtered columns."""
        for filter_mask in np.unique(self._shapes):
            keys = np.zeros(len(self._codes[0]), np.int64)
            for codes in (
                codes for bit, codes in enumerate(self._codes) if filter_mask >> bit & 1
            ):
                keys = (
                    np.unique(keys, return_inverse=True)[1]
                    if keys.max() >= 2**31
                    else keys
                )
                keys = keys * (codes.max() + 1) + codes
            rows = np.argsort(keys[: self._row_count], kind="stable")
            sorted_keys, search_keys = keys[rows], keys[self._row_count :]
            search_ids = np.flatnonzero(
                (self._shapes == filter_mask) & np.isin(search_keys, sorted_keys)
            )
            starts, ends = (
                np.searchsorted(sorted_keys, sorted_keys, side)
                for side in ("left", "right")
            )
            yield _Shelves(
                rows,
                starts,
                ends,
                search_ids,
                np.searchsorted(sorted_keys, search_keys[search_ids]),
            )

    def _count(
        self,
        rows: np.ndarray,
        group_ids: np.ndarray,
        search_ids: np.ndarray,
        target_groups: np.ndarray,
    ) -> np.ndarray:
        """Count the matches for each search among the rows of its target group."""
        keys = group_ids * self._x_limit + self._xs[rows]
        order = np.argsort(keys)
        bounds = target_groups * self._x_limit + np.stack(
            [self._x_starts[search_ids], self._x_ends[search_ids]]
        )
        index_ranges = np.searchsorted(keys[order], bounds)
        return WaveletMatrix(self._ys[rows[order]], self._y_bits).count(
            *index_ranges, self._y_least[search_ids]
        )

    def _descend(
        self, groups: "_Shelves", width: int, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Recursively split ranges of `width` rows, descending into those that overlap the search's page."""
        for start in range(0, nodes.shape[1], _NODES_AT_ONCE):
            node_batch = nodes[:, start : start + _NODES_AT_ONCE]
            if width == 1:
                yield node_batch[0], groups.rows[node_batch[1]]
            else:
                yield from self._descend(
                    groups,
                    width // _FAN_OUT,
                    self._nodes_below(groups, width, node_batch),
                )

    def _nodes_below(
        self, groups: "_Shelves", width: int, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the child nodes that overlap their page. Temporary arrays are freed before the next level."""
        child_width = width // _FAN_OUT
        search_ids, node_starts, page_starts, page_ends = nodes[:, :, None]
        row_offsets = np.arange(self._row_count) - groups.starts
        positions = np.flatnonzero(
            np.isin(groups.starts + row_offsets // width * width, node_starts)
        )
        child_starts = node_starts + child_width * np.arange(_FAN_OUT)
        counts = self._count(
            groups.rows[positions],
            positions - row_offsets[positions] % child_width,
            search_ids,
            child_starts,
        )
        counts *= child_starts < groups.ends[node_starts]
        prior_matches = counts.cumsum(axis=1) - counts
        overlaps_page = np.maximum(prior_matches, page_starts) < np.minimum(
            prior_matches + counts, page_ends
        )
        child_nodes = np.broadcast_arrays(
            search_ids,
            child_starts,
            page_starts - prior_matches,
            page_ends - prior_matches,
        )
        return np.stack([values[overlaps_page] for values in child_nodes])


class _Shelves(NamedTuple):
    """Row indices sorted by group, each row's group bounds, and search indices with their target group's start."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    searches: np.ndarray
    searched: np.ndarray


def _ranks(thresholds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the number of sorted `thresholds` at or below each value, or 0 for NaN."""
    return np.searchsorted(thresholds, values, "right") * ~np.isnan(values)
