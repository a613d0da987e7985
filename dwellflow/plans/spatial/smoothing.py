"""Spatially smoothed price levels for all cities, including those with few or no ads."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from dwellflow.functions.measures import log_unit_price
from dwellflow.functions.sphere import (
    cube,
    distance_m,
    is_placed,
    point,
    explode_nearby_cubes,
)
from dwellflow.operators.lineage import measure
from dwellflow.operators.sizing import broadcast_if_small
from dwellflow.plans.market.ads import read_priced_homes
from dwellflow.sources.schemas import CITY_TABLE
from dwellflow.sources.warehouse import Warehouse

NEIGHBOUR_RADIUS_M = 10_000
# Weights of the neighbour mean and the national mean, each expressed as an equivalent number of ads.
NEIGHBOUR_WEIGHT, COUNTRY_WEIGHT = 4, 1

BLOCK_SIDE_M, BLOCK_MARGIN_M = 250_000, 70_000
CONVERGENCE_TOLERANCE = 1e-8


def smooth_city_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's sale price level by smoothing across neighbouring cities until convergence.

    A city's level is the weighted mean of its own ads' log prices per square metre, its neighbours' mean level
    and the national mean. The equations are solved in overlapping spatial blocks (the additive Schwarz method):
    each task solves one block with the previous levels as boundary values, converging globally in a few iterations.
    """
    cities, metrics = measure(
        _cities_with_neighbours(Warehouse(spark, data_dir)),
        country_level="try_divide(sum(log_sum), sum(ad_count))",
    )
    country_level = metrics["country_level"]
    cities = cities.withColumn("level", lit(country_level).cast("double"))
    max_change = 0 if country_level is None else float("inf")
    while max_change > CONVERGENCE_TOLERANCE:
        blocks = explode_nearby_cubes(cities, "point", BLOCK_MARGIN_M, BLOCK_SIDE_M)
        solved = (
            blocks.select(
                *cities.columns,
                "cube.*",
                (col("cube") == cube("point", BLOCK_SIDE_M)).alias("is_own"),
            )
            .groupBy("x", "y", "z")
            .applyInPandas(
                _block_solver(country_level),
                cities.withColumn("change", col("level")).schema,
            )
        )
        updated, metrics = measure(solved, change="max(change)")
        cities = updated.drop("change")
        max_change = metrics["change"]
    return cities.selectExpr(
        "city_insee_code",
        "ad_count",
        "bigint(size(neighbours)) AS neighbour_count",
        "exp(level) AS smooth_unit_price",
    )


def _cities_with_neighbours(warehouse: Warehouse) -> DataFrame:
    """Return each geolocated city with its sale ad aggregates and the codes of other cities within the radius."""
    cities = (
        warehouse.read(CITY_TABLE)
        .where(is_placed())
        .select("city_insee_code", point().alias("point"))
    )
    candidates = cities.toDF("other_code", "other_point").withColumn(
        "cube", cube("other_point", 2 * NEIGHBOUR_RADIUS_M)
    )
    sales = (
        read_priced_homes(warehouse)
        .where("NOT is_rental")
        .groupBy("city_insee_code")
        .agg(count("*").alias("ad_count"), F.sum(log_unit_price()).alias("log_sum"))
    )
    # Every city matches at least itself, so the inner join drops none.
    return (
        explode_nearby_cubes(
            cities, "point", NEIGHBOUR_RADIUS_M, 2 * NEIGHBOUR_RADIUS_M
        )
        .join(broadcast_if_small(candidates), "cube")
        .where(distance_m("point", "other_point") <= NEIGHBOUR_RADIUS_M)
        .groupBy("city_insee_code", "point")
        .agg(
            expr(
                "sort_array(collect_list(nullif(other_code, city_insee_code))) AS neighbours"
            )
        )
        .join(sales, "city_insee_code", "left")
        .fillna(0)
    )


def _block_solver(country_level: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build the pandas function that solves one block. Cities with a neighbour outside the block are held fixed."""

    def solve_block(block: pd.DataFrame) -> pd.DataFrame:
        city_count = len(block)
        degree = block["neighbours"].map(len).to_numpy()
        city_idx = np.repeat(np.arange(city_count), degree)
        neighbour_idx = pd.Index(block["city_insee_code"]).get_indexer(
            np.concatenate(block["neighbours"].to_list())
        )
        is_boundary = np.bincount(city_idx[neighbour_idx < 0], minlength=city_count) > 0

        total_weight = block["ad_count"].to_numpy() + NEIGHBOUR_WEIGHT + COUNTRY_WEIGHT
        fixed_term = block["log_sum"].to_numpy() + COUNTRY_WEIGHT * country_level
        level = block["level"].to_numpy()
        max_change = np.inf
        while max_change > CONVERGENCE_TOLERANCE / 1_000:
            neighbour_mean = np.bincount(
                city_idx, level[neighbour_idx], city_count
            ) / np.maximum(degree, 1)
            new_level = (
                fixed_term
                + NEIGHBOUR_WEIGHT * np.where(degree > 0, neighbour_mean, country_level)
            ) / total_weight
            new_level[is_boundary] = level[is_boundary]
            level, max_change = new_level, np.abs(new_level - level).max()

        solved = block.assign(level=level, change=np.abs(level - block["level"]))
        return solved[block["is_own"]].drop(columns=["x", "y", "z", "is_own"])

    return solve_block
