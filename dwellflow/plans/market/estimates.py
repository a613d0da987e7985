"""Single-pass, fixed-memory approximations with known error, and confidence intervals for energy class prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    hll_sketch_agg,
    percentile_approx,
)

from dwellflow.functions.codes import energy_class_label, is_energy_class
from dwellflow.functions.measures import log_unit_price
from dwellflow.functions.times import month_start
from dwellflow.operators.lineage import materialize, measure
from dwellflow.operators.ordering import with_row_number
from dwellflow.operators.sizing import broadcast_if_fits
from dwellflow.plans.geography.places import with_department_code
from dwellflow.plans.market.ads import DWELLING_KEY, read_priced_homes, stored_ads
from dwellflow.sources.warehouse import Warehouse

PERCENTS = (10, 25, 50, 75, 90)
# A quantile's rank error, relative to the group size, is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2**14 registers give a distinct count a standard error of 0.8 %.
SKETCH_BITS = 14


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the price per square metre by department and nationwide, for map legends."""
    warehouse = Warehouse(spark, data_dir)
    group_columns = ["department_code", "is_rental"]
    quantiles = percentile_approx(
        "unit_price", [percent / 100 for percent in PERCENTS], QUANTILE_ACCURACY
    )
    return (
        with_department_code(read_priced_homes(warehouse), warehouse, keep_unknown=True)
        .groupingSets([group_columns, ["is_rental"]], *group_columns)
        .agg(count("*").alias("ad_count"), quantiles.alias("quantiles"))
        .selectExpr(
            "coalesce(department_code, 'all') AS department_code",
            "is_rental",
            "ad_count",
            *[
                f"quantiles[{index}] AS p{percent}"
                for index, percent in enumerate(PERCENTS)
            ],
        )
    )


def approx_distinct_dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct dwellings per energy class by month, by year and overall.

    Each ad is added to one monthly HyperLogLog sketch, and the sketches are merged for longer periods.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    dwelling_hash = expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in DWELLING_KEY)})"
    )
    return (
        stored_ads(Warehouse(spark, data_dir))
        .withColumns(
            {
                "energy_class": energy_class_label("energy_consumption"),
                "month": month_start("publication_date"),
            }
        )
        .groupBy("energy_class", "month")
        .agg(
            count("*").alias("ads"),
            hll_sketch_agg(dwelling_hash, SKETCH_BITS).alias("sketch"),
        )
        .selectExpr(
            "*",
            "explode(array(left(string(month), 7), left(string(month), 4), 'all')) AS period_label",
        )
        .groupBy("energy_class", "period_label")
        .agg(
            F.sum("ads").alias("ad_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS dwelling_estimate"),
        )
    )


def bootstrap_class_prices(
    spark: SparkSession, data_dir: str, *, resamples: int = 1_000
) -> DataFrame:
    """Bootstrap a 95 % confidence interval for each energy class's geometric mean price per square metre.

    Whole cities are resampled. Ads are pre-aggregated by city, so resampling cost does not grow with the ad count.
    Each resample makes one draw per city, using a deterministic hash so that results are reproducible.
    """
    group_columns = ["is_rental", "energy_consumption"]
    city_totals = (
        read_priced_homes(Warehouse(spark, data_dir))
        .filter(is_energy_class("energy_consumption"))
        .groupBy(*group_columns, "city_insee_code")
        .agg(count("*").alias("ads"), F.sum(log_unit_price()).alias("log_sum"))
    )
    # Ordering by group first gives each group's cities a contiguous range of row numbers.
    cities, metrics = measure(
        with_row_number(
            materialize(city_totals), [], [*group_columns, "city_insee_code"], "city_no"
        )
    )
    geometric_mean = "exp(sum(log_sum) / sum(ads))"
    # At most 14 rows: two transaction types times seven energy classes.
    group_stats = cities.groupBy(*group_columns).agg(
        F.min("city_no").alias("first_no"),
        F.sum("ads").alias("ad_count"),
        count("*").alias("city_count"),
        expr(f"{geometric_mean} AS typical_unit_price"),
    )
    samples = (
        cities.join(broadcast(group_stats), group_columns)
        .repartition(spark.sparkContext.defaultParallelism, "city_no")
        .selectExpr(
            "first_no",
            "city_count",
            "city_no",
            f"explode(sequence(1, {resamples})) AS resample",
        )
        .selectExpr(
            "first_no",
            "resample",
            "first_no + pmod(xxhash64(city_no, resample), city_count) AS city_no",
        )
    )
    intervals = (
        samples.join(
            broadcast_if_fits(
                cities.select("city_no", "ads", "log_sum"), metrics["bytes"]
            ),
            "city_no",
        )
        .groupBy("first_no", "resample")
        .agg(expr(f"{geometric_mean} AS price"))
        .groupBy("first_no")
        .agg(
            expr("percentile(price, 0.025) AS interval_low"),
            expr("percentile(price, 0.975) AS interval_high"),
        )
    )
    return group_stats.join(intervals, "first_no").drop("first_no")
