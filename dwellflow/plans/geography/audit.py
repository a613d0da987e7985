"""Join ads to cities, departments and regions on implicit foreign keys, and check referential integrity."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from dwellflow.functions.codes import zero_pad_code
from dwellflow.functions.sphere import is_placed
from dwellflow.operators.lineage import materialize
from dwellflow.plans.geography.places import (
    DEPARTMENT,
    REGION,
    count_ads_per_city,
    read_places,
    cities_with_regions,
    linkable,
    with_city_columns,
)
from dwellflow.sources.schemas import AD_TABLE
from dwellflow.sources.warehouse import Warehouse

_PLACE_NAMES = (
    "city_name",
    "zip_code",
    "department_code",
    "department_name",
    "region_code",
    "region_name",
)


def ads_with_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every stored ad with its city, department and region, leaving unmatched levels null."""
    data = Warehouse(spark, data_dir)
    match_level = """CASE WHEN region_code IS NOT NULL THEN 'region' WHEN department_code IS NOT NULL THEN 'department'
        WHEN has_city THEN 'city' ELSE 'none' END"""
    enriched = with_city_columns(
        data.read(AD_TABLE),
        cities_with_regions(data),
        *_PLACE_NAMES,
        "true AS has_city",
    )
    return enriched.selectExpr(
        "ad_id",
        "city_insee_code",
        "is_rental",
        "price",
        "area",
        *_PLACE_NAMES,
        f"{match_level} AS match_level",
    )


def capital_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capital of each region and department with its share of that territory's ads."""
    data = Warehouse(spark, data_dir)
    return _summarize_territories(data, _summarize_city_codes(data)).selectExpr(
        "geo_level",
        "geo_code",
        "place_name",
        "capital_city_insee_code",
        "capital.city_name AS capital_name",
        "ad_count",
        "capital_ad_count",
        "try_divide(capital_ad_count, ad_count) AS capital_share",
    )


def geography_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every integrity violation in the geography data with the number of affected ads."""
    data = Warehouse(spark, data_dir)
    city_summary = _summarize_city_codes(data)
    territories = materialize(_summarize_territories(data, city_summary))
    departments = territories.filter(f"geo_level = '{DEPARTMENT.name}'").join(
        linkable(data, REGION),
        zero_pad_code("parent_code") == col("region_code"),
        "left",
    )
    referenced_regions = departments.selectExpr(
        "region_key AS geo_code", "true AS is_linked"
    ).distinct()
    regions = territories.filter(f"geo_level = '{REGION.name}'").join(
        referenced_regions, "geo_code", "left"
    )

    capital_unknown = "capital_city_insee_code IS NOT NULL AND capital IS NULL"
    violations = [
        _find_violations(
            city_summary.withColumns(
                {"geo_code": col("city_insee_code"), "is_placed": is_placed()}
            ),
            unknown_city="is_stored IS NULL",
            city_unplaced="is_stored AND NOT is_placed",
            city_without_department="is_stored AND department_key IS NULL",
        ),
        _find_violations(
            departments,
            department_without_region="region_key IS NULL",
            department_without_city="city_count = 0",
            department_capital_unknown=capital_unknown,
            department_capital_elsewhere="capital IS NOT NULL AND NOT capital.department_key <=> geo_code",
        ),
        _find_violations(
            regions,
            region_without_department="is_linked IS NULL",
            region_capital_unknown=capital_unknown,
        ),
    ]
    return reduce(DataFrame.unionByName, violations)


def _summarize_city_codes(data: Warehouse) -> DataFrame:
    """Return every city code in the city or ad table with its department, region and ad count."""
    cities = cities_with_regions(data).withColumn("is_stored", lit(True))
    return materialize(
        cities.join(count_ads_per_city(data), "city_insee_code", "full").fillna(
            {"ad_count": 0}
        )
    )


def _summarize_territories(data: Warehouse, city_summary: DataFrame) -> DataFrame:
    """Return every region and department with its capital's details and its city and ad counts."""
    cities = city_summary.filter("is_stored")
    territory_cities = cities.selectExpr(
        "city_insee_code",
        "ad_count",
        f"stack(2, '{REGION.name}', region_key, '{DEPARTMENT.name}', department_key) AS (geo_level, geo_code)",
    )
    capitals = cities.selectExpr(
        "city_insee_code AS capital_city_insee_code",
        "struct(city_name, department_key) AS capital",
    )
    return (
        read_places(data, (REGION, DEPARTMENT))
        .join(territory_cities, ["geo_level", "geo_code"], "left")
        .groupBy(
            "geo_level",
            "geo_code",
            "place_name",
            "parent_code",
            "capital_city_insee_code",
        )
        .agg(
            count("city_insee_code").alias("city_count"),
            expr("coalesce(sum(ad_count), 0) AS ad_count"),
            expr(
                "sum(if(city_insee_code = capital_city_insee_code, ad_count, 0)) AS capital_ad_count"
            ),
        )
        .join(capitals, "capital_city_insee_code", "left")
    )


def _find_violations(places: DataFrame, **conditions: str) -> DataFrame:
    violation_exprs = ", ".join(
        f"if({condition}, '{kind}', NULL)" for kind, condition in conditions.items()
    )
    return places.selectExpr(
        f"explode(array_compact(array({violation_exprs}))) AS fault_kind",
        "geo_code AS subject_code",
        "ad_count",
    )
