"""City market segmentation using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, expr, lit, when, zeroifnull

from dwellflow.functions.codes import energy_class_score, is_energy_class
from dwellflow.functions.measures import log_unit_price
from dwellflow.operators.lineage import materialize, measure
from dwellflow.plans.geography.places import with_city_columns
from dwellflow.plans.market.ads import read_priced_homes
from dwellflow.sources.schemas import CITY_TABLE
from dwellflow.sources.warehouse import Warehouse

MIN_ADS_PER_CITY = 5
FEATURES = ("log_unit_price", "log_area", "rental_share", "energy_score")

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_ZERO_SPREAD_TOLERANCE = 1e-9


def segment_city_markets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    segments: int = 6,
) -> DataFrame:
    """Cluster cities into market segments by price level, home size, rental share and energy score.

    Features are standardised for equal weight. Cluster centroids are written to ``city_segments`` in original units.
    """
    warehouse = Warehouse(spark, data_dir)
    city_features = (
        read_priced_homes(warehouse)
        .filter(is_energy_class("energy_consumption"))
        .groupBy("city_insee_code")
        .agg(
            avg(when(~col("is_rental"), log_unit_price())).alias("log_unit_price"),
            expr("avg(ln(area)) AS log_area"),
            expr("avg(int(is_rental)) AS rental_share"),
            avg(energy_class_score("energy_consumption")).alias("energy_score"),
            count("*").alias("ads"),
        )
        .filter(f"ads >= {MIN_ADS_PER_CITY} AND log_unit_price IS NOT NULL")
        .drop("ads")
    )
    cities, stats = measure(
        with_city_columns(
            city_features, warehouse.read(CITY_TABLE), how="inner"
        ).sortWithinPartitions("city_insee_code"),
        **{
            f"{agg_func}_{name}": f"{agg_func}({name})"
            for name in FEATURES
            for agg_func in ("avg", "stddev_pop")
        },
    )
    non_constant_features = [
        name
        for name in FEATURES
        if (stats[f"stddev_pop_{name}"] or 0) > _ZERO_SPREAD_TOLERANCE
    ]
    if non_constant_features:
        standardised = [
            (col(name) - stats[f"avg_{name}"]) / stats[f"stddev_pop_{name}"]
            for name in non_constant_features
        ]
        scaled_df = cities.withColumn("features", array(*map(zeroifnull, standardised)))
        model = KMeans(k=segments, seed=1, maxIter=200, tol=5e-3).fit(scaled_df)
        cities = materialize(
            model.transform(scaled_df).selectExpr(
                *cities.columns, "prediction + 1 AS segment_no"
            )
        )
    else:
        cities = cities.withColumn("segment_no", lit(1))
    means = [avg(name).alias(name) for name in FEATURES]
    centroids = cities.groupBy("segment_no").agg(count("*").alias("city_count"), *means)
    Warehouse.for_output(spark, output_dir).replace("city_segments", centroids)
    return cities
