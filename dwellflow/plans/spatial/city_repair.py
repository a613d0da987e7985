"""Propose city code corrections for ads based on their coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from dwellflow.functions.sphere import (
    chord_distance_m,
    cube,
    distance_m,
    is_placed,
    point,
    explode_nearby_cubes,
)
from dwellflow.operators.lineage import materialize
from dwellflow.operators.sizing import as_lookup
from dwellflow.plans.geography.places import with_city_columns
from dwellflow.plans.market.ads import stored_ads
from dwellflow.sources.schemas import CITY_TABLE
from dwellflow.sources.warehouse import Warehouse

CITY_RADIUS_M = 20_000

_LOCATION_KEY = ["latitude", "longitude"]
# Distances within this rounding tolerance count as equal; ties are broken by the smallest city code.
_TIE_TOLERANCE_M = 1e-8


def nearest_city_repair(
    spark: SparkSession, data_dir: str, *, radius_m: int = CITY_RADIUS_M
) -> DataFrame:
    """Propose the nearest city for ads whose city is unknown or more than ``radius_m`` from their coordinates."""
    warehouse = Warehouse(spark, data_dir)
    cities = warehouse.read(CITY_TABLE).withColumn(
        "city_point", when(is_placed(), point())
    )
    ads = stored_ads(warehouse).filter(is_placed()).withColumn("point", point())
    is_outside_radius = distance_m("point", "city_point") > radius_m
    invalid_reason = when(isnull("is_known"), "unknown_code").when(
        is_outside_radius, "far_from_city"
    )
    invalid_ads = materialize(
        with_city_columns(ads, cities, "city_point", "true AS is_known")
        .select(
            "ad_id", "city_insee_code", invalid_reason.alias("fault"), *_LOCATION_KEY
        )
        .filter("fault IS NOT NULL")
    )
    # The data is small but the search is expensive, so repartition explicitly to prevent coalescing into a few tasks.
    locations = (
        invalid_ads.select(*_LOCATION_KEY)
        .distinct()
        .repartition(2 * spark.sparkContext.defaultParallelism, *_LOCATION_KEY)
    )
    nearest_cities = _find_nearest_cities(
        locations, cities.filter(is_placed()), radius_m
    )
    return invalid_ads.join(nearest_cities, _LOCATION_KEY, "left").drop(*_LOCATION_KEY)


def _find_nearest_cities(
    locations: DataFrame, cities: DataFrame, radius_m: int
) -> DataFrame:
    """Find each location's nearest city within the radius, if any, using an equi-join on 3D grid cells."""
    city_points = cities.selectExpr("city_insee_code AS code", "city_point")
    city_cells = as_lookup(
        explode_nearby_cubes(city_points, "city_point", radius_m, radius_m)
    )

    def join_nearby_cities(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("point", point())
            .withColumn("cube", cube("point", radius_m))
            .join(city_cells, "cube")
        )

    chord_distance = chord_distance_m("point", "city_point")
    distance = distance_m("point", "city_point")
    # Find the minimum distance first, then its city: aggregating a plain numeric column avoids a sort-based aggregate.
    min_distances = (
        join_nearby_cities(locations)
        .groupBy(*_LOCATION_KEY)
        .agg(F.min(chord_distance).alias("least_chord"))
    )
    return (
        join_nearby_cities(min_distances)
        .filter(
            (chord_distance <= col("least_chord") + _TIE_TOLERANCE_M)
            & (distance <= radius_m)
        )
        .groupBy(*_LOCATION_KEY)
        .agg(
            F.min("code").alias("nearest_city_code"),
            (F.min(distance) + 0.5).cast("int").alias("distance_m"),
        )
    )
