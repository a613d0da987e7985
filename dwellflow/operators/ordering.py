"""Skew-tolerant window aggregates over ordered groups of any size.

A standard window sorts each group in one task, which fails when one city or one source holds a third of
the table. This module samples the data to detect such hot groups and picks range boundaries (*fences*) that
split them into evenly sized *slices*. Windows are evaluated within each slice, then combined with partial
aggregates of the group's other slices. Every other group is a single slice, so rows are still shuffled only once.

There are at most a few slices per shuffle partition, which bounds the size of the broadcast boundaries
and partial aggregates.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    flatten,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from dwellflow.operators.lineage import evaluate_once, measure

SAMPLE_ONE_IN = 2_000
SAMPLES_PER_SLICE = 25
SLICES_PER_PARTITION = 4

_HASH = "_group_hash"
_IS_HOT = "_is_hot"
_SLICE = "_slice"
_GROUP = "_group"


class WindowFrame(Enum):
    """The rows of a group to aggregate, relative to the current row."""

    BEFORE = auto()
    AFTER = auto()
    OVERALL = auto()


class WindowAggregate(NamedTuple):
    """An aggregate over a window frame, with a function that combines partial results across slices."""

    value: Column | str
    reduce: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False
    is_adjacent: bool = False


WindowAggregates = Mapping[str, WindowAggregate]


def total(value: Column | str) -> WindowAggregate:
    """Return an aggregate for the sum of the values, or 0 if there are none."""
    return WindowAggregate(
        value, F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)
    )


def greatest(value: Column | str) -> WindowAggregate:
    """Return an aggregate for the maximum value."""
    return WindowAggregate(value, F.max, F.greatest)


def least(value: Column | str) -> WindowAggregate:
    """Return an aggregate for the minimum value."""
    return WindowAggregate(value, F.min, F.least)


def nearest(value: Column | str) -> WindowAggregate:
    """Return an aggregate for the non-null value nearest to the current row."""
    return WindowAggregate(
        value,
        lambda column: last(column, ignorenulls=True),
        coalesce,
        depends_on_order=True,
    )


def adjacent_value(value: Column | str) -> WindowAggregate:
    """Return a lag/lead aggregate for a non-null `value`. Unlike the others, it looks ahead without a second sort."""
    return nearest(value)._replace(is_adjacent=True)


def _to_window_column(
    agg: WindowAggregate, frame: WindowFrame, keys: Sequence[str], order: Sequence[str]
) -> Column:
    """Convert the aggregate to a standard Spark window expression."""
    window = Window.partitionBy(*keys)
    if frame is WindowFrame.OVERALL:
        unbounded = (Window.unboundedPreceding, Window.unboundedFollowing)
        return agg.reduce(agg.value).over(
            window.orderBy(*order).rowsBetween(*unbounded)
        )
    if agg.is_adjacent:
        return (lag if frame is WindowFrame.BEFORE else lead)(agg.value).over(
            window.orderBy(*order)
        )
    # Reverse the sort to aggregate following rows: a frame that is unbounded only at its end takes quadratic time.
    sort_order = (
        order if frame is WindowFrame.BEFORE else [desc(name) for name in order]
    )
    return agg.reduce(agg.value).over(
        window.orderBy(*sort_order).rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must leave no ties between distinct rows."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_hot_groups: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Split hot groups into slices. `df` is read more than once, so materialize it first if it is expensive."""
        # The hash is also the leading sort key, which avoids most comparisons of the group keys themselves.
        hashed = df.selectExpr("*", f"xxhash64({', '.join(keys) or 0}) AS {_HASH}")
        boundaries, max_boundaries = _fences(
            hashed.selectExpr(_HASH, f"struct({', '.join(order)}) AS _place")
        )
        if not max_boundaries:
            return cls(hashed, keys, order, False)

        # Binary search for the slice index: the number of boundaries at or before the row.
        sliced = hashed.join(broadcast(boundaries), _HASH, "left")
        sliced = sliced.selectExpr(
            "*", f"_fences IS NOT NULL AS {_IS_HOT}", f"0 AS {_SLICE}"
        )
        for step in (2**bit for bit in reversed(range(max_boundaries.bit_length()))):
            reaches_boundary = (
                f"get(_fences, {_SLICE} + {step - 1}) <= struct({', '.join(order)})"
            )
            sliced = sliced.withColumn(
                _SLICE, expr(f"{_SLICE} + if({reaches_boundary}, {step}, 0)")
            )
        return cls(evaluate_once(sliced.drop("_fences"), _SLICE), keys, order, True)

    @property
    def rows(self) -> DataFrame:
        """The rows with all aggregates added so far, without the internal slicing columns."""
        return self.sliced.drop(_HASH, _IS_HOT, _SLICE)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply `func` to filter rows or add columns, preserving the slice assignment."""
        return replace(self, sliced=func(self.sliced))

    def scan(
        self,
        before: WindowAggregates | None = None,
        after: WindowAggregates | None = None,
        overall: WindowAggregates | None = None,
    ) -> Self:
        """Add one column per aggregate, over the group's rows strictly `before` or `after` each row, or all of them."""
        local_columns = {}
        partial_aggs = []
        carry_columns = {}
        final_columns = {}
        for frame, aggs in zip(WindowFrame, (before, after, overall), strict=True):
            for name, agg in (aggs or {}).items():
                local_columns[name] = _to_window_column(
                    agg, frame, self._slice_key, self.order
                )
                if self.has_hot_groups:
                    partial_aggs.append(self._summary(agg, frame).alias(name))
                    carry_columns[f"_far_{name}"] = _to_window_column(
                        agg._replace(value=name), frame, [_GROUP], [_SLICE]
                    )
                carry = col(f"_far_{name}") if self.has_hot_groups else lit(None)
                is_overall = frame is WindowFrame.OVERALL
                final_columns[name] = (
                    coalesce(carry, name)
                    if is_overall
                    else agg.combine(col(name), carry)
                )
        df = self.sliced.withColumns(local_columns)
        if carry_columns:
            df = self._carry(
                df,
                self._hot_rows.groupBy(*self._slice_key).agg(*partial_aggs),
                carry_columns,
            )
        return replace(self, sliced=df.withColumns(final_columns).drop(*carry_columns))

    def trail(self, name: str, value: str, length: int) -> Self:
        """Add an array of `value` from up to `length` preceding rows, oldest first. `value` must not be null."""
        slice_window = Window.partitionBy(*self._slice_key)
        local_values = collect_list(value).over(
            slice_window.orderBy(*self.order).rowsBetween(-length, -1)
        )
        df = self.sliced.withColumn(name, local_values)
        if self.has_hot_groups:
            slice_tails = (
                self._hot_rows.withColumn(
                    "_from_end",
                    row_number().over(slice_window.orderBy(*map(desc, self.order))),
                )
                .filter(f"_from_end <= {length}")
                .groupBy(*self._slice_key)
                .agg(
                    expr(
                        f"sort_array(collect_list(struct(_from_end, {value})), false).{value} AS _tail"
                    )
                )
            )
            preceding_slices = (
                Window.partitionBy(_GROUP).orderBy(_SLICE).rowsBetween(-length, -1)
            )
            df = self._carry(
                df,
                slice_tails,
                {"_far": flatten(collect_list("_tail").over(preceding_slices))},
            )
            trailing_values = f"reverse(slice(reverse(coalesce(concat(_far, {name}), {name})), 1, {length}))"
            df = df.withColumn(name, expr(trailing_values)).drop("_far")
        return replace(self, sliced=df)

    @property
    def _slice_key(self) -> list[str]:
        return (
            [_HASH, _SLICE, _IS_HOT, *self.keys]
            if self.has_hot_groups
            else [_HASH, *self.keys]
        )

    @property
    def _hot_rows(self) -> DataFrame:
        return self.sliced.filter(_IS_HOT)

    def _summary(self, agg: WindowAggregate, frame: WindowFrame) -> Column:
        if not agg.depends_on_order:
            return agg.reduce(agg.value)
        sort_key = when(isnotnull(agg.value), struct(*self.order))
        return (max_by if frame is WindowFrame.BEFORE else min_by)(agg.value, sort_key)

    def _carry(
        self,
        df: DataFrame,
        partial_aggs: DataFrame,
        carry_columns: Mapping[str, Column],
    ) -> DataFrame:
        """Compute `carry_columns` from the partial aggregates of all slices and join them to each slice's rows."""
        # Join on a struct for null-safe equality: null struct fields match, whereas null join keys do not.
        group_key = struct(_HASH, *self.keys)
        carries = (
            partial_aggs.withColumn(_GROUP, group_key)
            .withColumns(carry_columns)
            .select(_SLICE, _GROUP, *carry_columns)
        )
        return (
            df.withColumn(_GROUP, group_key)
            .join(broadcast(carries), [_SLICE, _GROUP], "left")
            .drop(_GROUP)
        )


def _fences(sort_keys: DataFrame) -> tuple[DataFrame | None, int]:
    """Return the sorted slice boundaries of each hot group and the maximum number of boundaries in any group."""
    sample_predicate = f"pmod(xxhash64({_HASH}, _place), {{}}) = 0"
    sample, metrics = measure(sort_keys.filter(sample_predicate.format(SAMPLE_ONE_IN)))
    if metrics["rows"] <= SAMPLES_PER_SLICE:
        return None, 0
    max_slices = SLICES_PER_PARTITION * int(
        sort_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    downsample_factor = math.ceil(metrics["rows"] / (max_slices * SAMPLES_PER_SLICE))
    boundaries, metrics = measure(
        sample.filter(sample_predicate.format(SAMPLE_ONE_IN * downsample_factor))
        .selectExpr(
            "*", f"row_number() OVER (PARTITION BY {_HASH} ORDER BY _place) AS _rank"
        )
        .filter(f"_rank % {SAMPLES_PER_SLICE} = 0")
        .groupBy(_HASH)
        .agg(expr("sort_array(collect_list(_place)) AS _fences")),
        longest="coalesce(max(size(_fences)), 0)",
    )
    return boundaries, metrics["longest"]


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Add a row number within each group, beginning at `start`. If `keys` is empty, number the whole table."""
    counted = OrderedGroups.of(df, keys, order).scan(before={name: total(lit(1))})
    return counted.rows.withColumn(name, col(name) + start)
