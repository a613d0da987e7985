"""Deficit round-robin scheduling over source queues, where each span can be computed independently by any task."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

WINDOWS_PER_SPAN = 64


@dataclass(frozen=True)
class SpanAllocations:
    """Token allocations for one span, as arrays of shape (windows, queues)."""

    positions: np.ndarray
    """Token offset of each allocation within its queue."""
    sizes: np.ndarray
    offsets: np.ndarray
    """Token offset of each allocation within its window."""


class MixtureSchedule:
    """Assigns token ranges from the source queues to windows.

    For each window, every queue's deficit grows by its share of the window. Each queue is then allocated the integer
    part of its deficit, and the few remaining slots go to the largest deficits. Unused deficit carries over to the
    next window. Once a queue is exhausted, its share is redistributed among the others by weight.

    Windows are grouped into spans. The tokens served before a span, and hence its initial deficits, are derived from
    the totals with integer arithmetic. Each span ends with exactly the deficits that the next one starts with.
    """

    def __init__(
        self, token_totals: Sequence[int], weights: Sequence[float], window: int
    ):
        self._window = window
        self._span_tokens = window * WINDOWS_PER_SPAN
        self._phases = _phases(token_totals, weights)
        self.token_count = sum(token_totals)
        self.span_count = -(-self.token_count // self._span_tokens)
        self._phase_starts = np.cumsum([[0] * len(token_totals), *self._phases], axis=0)

    def served_before(self, span: int) -> np.ndarray:
        """Return each queue's cumulative token count before `span`: its target, rounded so counts never decrease."""
        remaining = min(span * self._span_tokens, self.token_count)
        phase = int(np.searchsorted(self._phase_starts[1:].sum(axis=1), remaining))
        served = self._phase_starts[phase].copy()
        phase_counts = self._phases[phase]
        remaining = remaining - int(served.sum())
        capacity = sum(phase_counts)
        for count, queue in sorted(
            (count, queue) for queue, count in enumerate(phase_counts) if count
        ):
            share = (2 * remaining * count + capacity) // (2 * capacity)
            served[queue] += share
            remaining = remaining - share
            capacity = capacity - count
        return served

    def turns(self, span: int) -> SpanAllocations:
        """Run deficit round-robin over the windows of one span and return the allocations."""
        span_start = self.served_before(span)
        span_end = self.served_before(span + 1)
        window_ends = np.minimum(
            np.arange(span_start.sum(), span_end.sum(), self._window) + self._window,
            span_end.sum(),
        )
        served, allocations = span_start.copy(), []
        for window_end, targets in zip(
            window_ends, self._targets(window_ends), strict=True
        ):
            allocations.append(
                _fill_window(
                    targets - served, span_end - served, window_end - served.sum()
                )
            )
            served += allocations[-1]
        sizes = np.array(allocations)
        return SpanAllocations(
            span_start + sizes.cumsum(axis=0) - sizes,
            sizes,
            sizes.cumsum(axis=1) - sizes,
        )

    def _targets(self, token_counts: np.ndarray) -> np.ndarray:
        """Return each queue's unrounded cumulative target at each of the given total token counts."""
        starts = self._phase_starts
        return np.column_stack(
            [
                np.interp(token_counts, starts.sum(axis=1), queue_starts)
                for queue_starts in starts.T
            ]
        )


def _fill_window(
    deficits: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    allocated = np.minimum(np.maximum(deficits, 0).astype(np.int64), available)
    while remainder := capacity - allocated.sum():
        step = np.sign(remainder)
        eligible = np.flatnonzero(allocated < available if step > 0 else allocated > 0)
        priority_order = eligible[
            np.argsort(step * (allocated - deficits)[eligible], kind="stable")
        ]
        allocated[priority_order[: abs(remainder)]] += step
    return allocated


def _phases(token_totals: Sequence[int], weights: Sequence[float]) -> list[list[int]]:
    """Return the per-queue token counts for each phase. A phase ends whenever a queue is exhausted."""
    rates = [Fraction(weight) for weight in weights]
    phases, served = [], [0] * len(token_totals)
    for end_time in sorted(
        {total / rate for total, rate in zip(token_totals, rates, strict=True) if total}
    ):
        cumulative = [
            min(total, int(end_time * rate))
            for total, rate in zip(token_totals, rates, strict=True)
        ]
        phases.append(
            [
                current - previous
                for current, previous in zip(cumulative, served, strict=True)
            ]
        )
        served = cumulative
    return phases
