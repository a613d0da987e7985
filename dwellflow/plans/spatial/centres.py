"""Estimate city centres from ad coordinates."""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from dwellflow.functions.sphere import is_placed
from dwellflow.operators.lineage import materialize, measure
from dwellflow.operators.sizing import as_lookup, broadcast_if_fits
from dwellflow.plans.geography.places import with_city_columns
from dwellflow.plans.market.ads import stored_ads
from dwellflow.sources.schemas import CITY_TABLE
from dwellflow.sources.warehouse import Warehouse

MIN_POINTS = 3
# A centre has converged once its mean distance is provably within this relative tolerance of the optimum.
TOLERANCE = 5e-4

_SECTORS_BY_PASS = tuple(2**power for power in range(8, 20))
_RINGS_PER_DOUBLING = 4
_MAX_SOLVER_ITERATIONS = 20_000
_OFFSETS = ("latitude - centre_latitude", "longitude - centre_longitude")
_DISTANCE = f"hypot({', '.join(_OFFSETS)})"


def city_centre_from_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's centre as the geometric median of its distinct ad coordinates, which is robust to outliers.

    To avoid collecting a city's points in one task, they are aggregated into the cells of a polar grid around an
    initial estimate, and the weighted median of those cells is computed. Aggregation can only reduce mean distances,
    so the cells also give a lower bound on the optimum. Centres not within ``TOLERANCE`` of that bound are refined on
    a finer, recentred grid. Raises ``RuntimeError`` if any centre fails to converge.
    """
    warehouse = Warehouse(spark, data_dir)
    cities = warehouse.read(CITY_TABLE).withColumn("is_placed", is_placed())
    geolocated_ads = stored_ads(warehouse).filter(is_placed())
    points = materialize(
        geolocated_ads.select("city_insee_code", "latitude", "longitude").distinct()
    )
    initial_centres = points.groupBy("city_insee_code").agg(
        count("*").alias("point_count"),
        *[
            expr(f"percentile_approx({axis}, 0.5, 100) AS centre_{axis}")
            for axis in ("latitude", "longitude")
        ],
    )
    centres = as_lookup(
        with_city_columns(
            initial_centres.filter(f"point_count >= {MIN_POINTS}"), cities, how="inner"
        )
    )

    is_converged = f"mean_distance <= lower_bound * (1 + {TOLERANCE}D)"
    converged_dfs = []
    for num_sectors in _SECTORS_BY_PASS:
        refined, metrics = measure(
            _refine_centres(points, centres, num_sectors),
            unproven=f"count_if(NOT ({is_converged}))",
        )
        converged_dfs.append(refined.filter(is_converged))
        centres = broadcast_if_fits(
            refined.filter(f"NOT ({is_converged})"), metrics["bytes"]
        )
        if not metrics["unproven"]:
            break
    else:
        raise RuntimeError(
            f"the centres of {metrics['unproven']} cities could not be proven, even on the finest grid"
        )
    return with_city_columns(
        reduce(DataFrame.union, converged_dfs), cities, "is_placed"
    ).select(
        "city_insee_code",
        "is_placed",
        "point_count",
        "centre_latitude",
        "centre_longitude",
        "mean_distance",
    )


def _refine_centres(
    points: DataFrame, centres: DataFrame, num_sectors: int
) -> DataFrame:
    """Return refined centres, each with its exact ``mean_distance`` and a ``lower_bound`` on the optimal value."""
    sector = expr(f"floor(atan2({', '.join(_OFFSETS)}) / (2 * pi()) * {num_sectors})")
    ring = expr(f"floor(log2(greatest({_DISTANCE}, 1e-12)) * {_RINGS_PER_DOUBLING})")
    medians = (
        points.join(centres, "city_insee_code")
        .groupBy("city_insee_code", "centre_latitude", "centre_longitude", sector, ring)
        .agg(expr("struct(avg(latitude), avg(longitude), double(count(*))) AS cell"))
        .groupBy("city_insee_code", "centre_latitude", "centre_longitude")
        .agg(expr("sort_array(collect_list(cell)) AS cells"))
        .mapInArrow(
            _make_median_solver(),
            "city_insee_code string, centre_latitude double, centre_longitude double, lower_bound double",
        )
    )
    return (
        points.join(as_lookup(medians), "city_insee_code")
        .groupBy(*medians.columns)
        .agg(
            count("*").alias("point_count"), expr(f"avg({_DISTANCE}) AS mean_distance")
        )
    )


def _make_median_solver() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build a Weiszfeld solver for ``mapInArrow``, vectorized across cities, with coordinates as complex numbers."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            num_cities = batch.num_rows
            city_idx = batch["cells"].value_parent_indices().to_numpy()
            latitude, longitude, weight = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            cell = latitude + 1j * longitude
            weight = weight / np.bincount(city_idx, weight, num_cities)[city_idx]
            centre = (
                batch["centre_latitude"].to_numpy()
                + 1j * batch["centre_longitude"].to_numpy()
            )
            # Smoothing prevents the iteration from stalling when the estimate coincides with a cell centroid.
            smoothing = (
                TOLERANCE
                / 50
                * np.bincount(
                    city_idx, weight * np.abs(cell - centre[city_idx]), num_cities
                )
                + 1e-300
            )
            lower_bound = np.zeros(num_cities)
            is_active = np.ones(num_cities, dtype=bool)

            for _ in range(_MAX_SOLVER_ITERATIONS):
                offset = cell - centre[city_idx]
                distance = np.hypot(np.abs(offset), smoothing[city_idx])
                scaled_weight = weight / distance
                neg_gradient = np.bincount(
                    city_idx, scaled_weight * offset.real, num_cities
                ) + 1j * np.bincount(city_idx, scaled_weight * offset.imag, num_cities)
                # The optimum is at most two mean distances away, and by convexity the gradient bounds the descent rate.
                bound = (
                    np.bincount(city_idx, weight * distance, num_cities)
                    * (1 - 2 * np.abs(neg_gradient))
                    - smoothing
                )
                lower_bound[is_active] = bound[is_active]
                is_active &= np.abs(neg_gradient) > TOLERANCE / 10
                if not is_active.any():
                    break
                centre[is_active] += (
                    1.8
                    * neg_gradient[is_active]
                    / np.bincount(city_idx, scaled_weight, num_cities)[is_active]
                )
                is_active_cell = is_active[city_idx]
                city_idx = city_idx[is_active_cell]
                cell = cell[is_active_cell]
                weight = weight[is_active_cell]

            yield pa.record_batch(
                {
                    "city_insee_code": batch["city_insee_code"],
                    "centre_latitude": centre.real.copy(),
                    "centre_longitude": centre.imag.copy(),
                    "lower_bound": lower_bound,
                }
            )

    return solve
