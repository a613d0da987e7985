"""Energy class and price dashboards. Each uses a single scan with partial aggregation before the shuffle."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    struct,
    try_divide,
)

from dwellflow.functions.codes import (
    ENERGY_CLASSES,
    UNRATED,
    energy_class_label,
    energy_class_score,
    coalesce_unknown,
)
from dwellflow.functions.measures import is_finite, price_per_m2
from dwellflow.plans.geography.places import (
    cities_with_departments,
    with_city_columns,
    with_department_code,
)
from dwellflow.plans.market.ads import read_priced_homes, stored_ads
from dwellflow.sources.schemas import AD_TABLE, FULL_AD_SCHEMA
from dwellflow.sources.warehouse import Warehouse

POOR_CLASSES = ("F", "G")


def price_by_energy_class(
    spark: SparkSession, data_dir: str, *, exclude_imputed: bool = False
) -> DataFrame:
    """Compute mean price and price per square metre by energy class, separately for sales and rentals."""
    return (
        _read_dashboard_ads(Warehouse(spark, data_dir), exclude_imputed)
        .filter(is_finite("price", "area"))
        .groupBy(
            "is_rental", energy_class_label("energy_consumption").alias("energy_class")
        )
        .agg(
            count("*").alias("ad_count"),
            avg("price").alias("mean_price"),
            avg(price_per_m2()).alias("mean_price_per_m2"),
        )
    )


def price_class_correlation(
    spark: SparkSession, data_dir: str, *, exclude_imputed: bool = False
) -> DataFrame:
    """Compute Pearson correlations among price, price per square metre and both class scores, for sales and rentals."""
    measures = {
        "price": col("price"),
        "price_per_m2": price_per_m2(),
        "energy_score": energy_class_score("energy_consumption"),
        "ges_score": energy_class_score("ges"),
    }
    pairs = [_correlation(col_a, col_b) for col_a, col_b in combinations(measures, 2)]
    return (
        _read_dashboard_ads(Warehouse(spark, data_dir), exclude_imputed)
        .filter(is_finite("price", "area"))
        .withColumns(measures)
        .groupBy("is_rental")
        .agg(array(*pairs).alias("pairs"))
        .select("is_rental", inline("pairs"))
    )


def class_distribution(
    spark: SparkSession, data_dir: str, *, exclude_imputed: bool = False
) -> DataFrame:
    """Compute the distribution of sales and rentals over all energy and emission class pairs, including empty ones."""
    classes = f"array{(*ENERGY_CLASSES, UNRATED)}"
    cell = struct(
        energy_class_label("energy_consumption").alias("energy_class"),
        energy_class_label("ges").alias("ges_class"),
    )
    return (
        _read_dashboard_ads(Warehouse(spark, data_dir), exclude_imputed)
        .groupBy("is_rental", cell.alias("cell"))
        .count()
        .groupBy("is_rental")
        .agg(expr("map_from_entries(collect_list(struct(cell, count))) AS counts"))
        .selectExpr("*", f"explode({classes}) AS energy_class")
        .selectExpr("*", f"explode({classes}) AS ges_class")
        .selectExpr(
            "*",
            "coalesce(try_element_at(counts, struct(energy_class, ges_class)), 0) AS ad_count",
        )
        .selectExpr(
            "is_rental",
            "energy_class",
            "ges_class",
            "ad_count",
            "ad_count / sum(ad_count) OVER (PARTITION BY is_rental) AS deal_share",
            "try_divide(ad_count, sum(ad_count) OVER (PARTITION BY is_rental, energy_class)) AS class_share",
        )
    )


def department_map(
    spark: SparkSession, data_dir: str, *, exclude_imputed: bool = False
) -> DataFrame:
    """Compute mean emission score and price per square metre by department, for display on a map."""
    warehouse = Warehouse(spark, data_dir)
    ads = _read_dashboard_ads(warehouse, exclude_imputed).filter(
        is_finite("price", "area")
    )
    return (
        with_city_columns(
            ads,
            cities_with_departments(warehouse),
            "department_code",
            "department_name",
        )
        .groupBy(
            coalesce_unknown("department_code").alias("department_code"),
            "is_rental",
            "department_name",
        )
        .agg(
            count("*").alias("ad_count"),
            avg(energy_class_score("ges")).alias("mean_ges_score"),
            avg(price_per_m2()).alias("mean_price_per_m2"),
        )
    )


def rental_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate rental homes by department and energy class, with the share and rent ratio of classes F and G."""
    warehouse = Warehouse(spark, data_dir)
    rentals = with_department_code(
        read_priced_homes(warehouse).filter("is_rental"), warehouse, keep_unknown=True
    )
    is_poor = f"if(energy_consumption IN {ENERGY_CLASSES}, energy_consumption IN {POOR_CLASSES}, NULL) AS is_poor"
    poor_rent, other_rent = (
        expr(f"avg(unit_price) FILTER (WHERE {condition})")
        for condition in ("is_poor", "NOT is_poor")
    )
    return (
        rentals.selectExpr("*", is_poor)
        .groupBy("department_code")
        .agg(
            *[
                expr(
                    f"count_if(energy_consumption = '{letter}') AS class_{letter.lower()}"
                )
                for letter in ENERGY_CLASSES
            ],
            expr("count_if(is_poor IS NULL) AS unrated"),
            expr("avg(int(is_poor)) AS poor_share"),
            try_divide(poor_rent, other_rent).alias("poor_rent_ratio"),
        )
    )


def _read_dashboard_ads(warehouse: Warehouse, exclude_imputed: bool) -> DataFrame:
    """Read all ads, optionally excluding those whose classes were imputed by the analyzer."""
    if not exclude_imputed:
        return stored_ads(warehouse)
    return warehouse.read(AD_TABLE, FULL_AD_SCHEMA).filter("is_imputed IS NOT TRUE")


def _correlation(col_a: str, col_b: str) -> Column:
    """Build the correlation struct for two columns. Avoids the built-in ``corr``, which raises on a constant column."""
    x = f"if({col_b} IS NULL, NULL, {col_a})"
    y = f"if({col_a} IS NULL, NULL, {col_b})"
    pearson = (
        f"try_divide(covar_pop({col_a}, {col_b}), stddev_pop({x}) * stddev_pop({y}))"
    )
    return expr(
        f"""struct('{col_a}' AS measure_a, '{col_b}' AS measure_b, count({col_a}, {col_b}) AS pair_count,
        if(min({x}) < max({x}) AND min({y}) < max({y}), {pearson}, NULL) AS correlation)"""
    )
