"""Exact quantiles for groups that are too large for one task.

Spark's exact ``percentile`` holds every distinct value of a group in one task's memory. This module instead
builds a histogram before the shuffle to find the narrow buckets that contain the target ranks. Buckets
that are still too large are split again, and only the values in the final buckets are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, struct

from dwellflow.operators.lineage import measure
from dwellflow.operators.sizing import broadcast_if_fits

SORTABLE_ROWS = 2_000_000

# Buckets per unit on the log scale. Powers of two nest each finer bucket within a single coarser one,
# and a bucket at the finest resolution can contain only a few thousand distinct doubles.
_RESOLUTIONS = (2**4, 2**16, 2**28, 2**40)


def interpolated_position(fraction: float) -> str:
    """Return a SQL expression for the position of a quantile, interpolated linearly between adjacent values."""
    return f"(1 + {fraction}D * (value_count - 1))"


def nearest_rank_position(numerator: int, denominator: int) -> str:
    """Return a SQL expression for the nearest-rank position, ``ceil(value_count * numerator / denominator)``."""
    return f"((value_count * {numerator} + {denominator - 1}) DIV {denominator})"


MEDIAN = interpolated_position(0.5)


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: Column | str, **positions: str
) -> DataFrame:
    """Return the keys, ``value_count`` and one quantile per named position for each group with a non-null value.

    `rows` is read at least twice, so materialize it first if it is expensive to compute.
    """
    numeric_value = (col(value) if isinstance(value, str) else value).cast("double")
    values = rows.select(
        struct(*keys).alias("key"), numeric_value.alias("value")
    ).filter("value IS NOT NULL")
    candidates = values.selectExpr(
        "*", "0L AS below", "CAST(NULL AS bigint) AS value_count"
    )
    for resolution in _RESOLUTIONS:
        bucket = expr(f"floor(signum(value) * log1p(abs(value)) * {resolution}D)")
        target_buckets, metrics = measure(
            _refine_buckets(candidates, bucket, positions),
            largest="coalesce(max(size), 0)",
        )
        bucket_lookup = broadcast_if_fits(target_buckets.drop("size"), metrics["bytes"])
        candidates = values.withColumn("band", bucket).join(
            bucket_lookup, ["key", "band"]
        )
        if metrics["largest"] <= SORTABLE_ROWS:
            break
    quantile_aggs = [
        expr(f"{_value_at(position)} AS {name}") for name, position in positions.items()
    ]
    return (
        _refine_buckets(candidates, col("value"), positions)
        .groupBy("key", "value_count")
        .agg(*quantile_aggs)
        .select("key.*", "value_count", *positions)
    )


def _refine_buckets(
    candidates: DataFrame, bucket: Column, positions: Mapping[str, str]
) -> DataFrame:
    """Split the candidate buckets by `bucket` and keep the sub-buckets that contain a target rank.

    ``below`` counts the group's values in lower buckets, so it also identifies a bucket within its group.
    """
    contains_rank = [
        f"(ceil({rank}) > below AND floor({rank}) <= below + size)"
        for rank in positions.values()
    ]
    return (
        candidates.groupBy("key", "value_count", "below", bucket.alias("band"))
        .agg(count("*").alias("size"))
        .selectExpr(
            "key",
            "band",
            "size",
            "coalesce(value_count, sum(size) OVER (PARTITION BY key, below)) AS value_count",
            "below + sum(size) OVER (PARTITION BY key, below ORDER BY band) - size AS below",
        )
        .filter(" OR ".join(contains_rank))
    )


def _value_at(position: str) -> str:
    lower, upper = (
        f"min(if({round_func}({position}) <= below + size, band, NULL))"
        for round_func in ("floor", "ceil")
    )
    return f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({position} - floor({position})))"
