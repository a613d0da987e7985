"""Data quality checks for crawled documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline

from dwellflow.functions.codes import BUILDING_TYPES, ENERGY_CLASSES, coalesce_unknown
from dwellflow.functions.json_values import parse_timestamp_sql
from dwellflow.functions.measures import INFINITY
from dwellflow.sources.schemas import DOCUMENT_TABLE
from dwellflow.sources.warehouse import Warehouse

# SQL predicates that non-null values must satisfy to be valid.
VALIDITY_RULES = {
    "building_type": f"building_type IN {tuple(BUILDING_TYPES)}",
    "is_rent": "true",
    "price": f"price > 0 AND price < {INFINITY}",
    "area": f"area > 0 AND area < {INFINITY}",
    "latitude": "abs(latitude) <= 90",
    "longitude": "abs(longitude) <= 180",
    "rooms_count": "rooms_count >= 1",
    "energy_consumption": f"energy_consumption IN {ENERGY_CLASSES}",
    "ges": f"ges IN {ENERGY_CLASSES}",
    "city_insee_code": r"city_insee_code RLIKE r'^[0-9A-Z]{5}\z'",
    "publication_date": f"{parse_timestamp_sql('publication_date')} IS NOT NULL",
}


def source_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count, invalid count and share of usable values for each source portal and field."""
    field_stats_exprs = [
        f"""struct('{name}' AS field_name, count(*) AS doc_count, count_if({name} IS NULL) AS null_count,
        count_if({name} IS NOT NULL AND NOT ({condition})) AS bad_count)"""
        for name, condition in VALIDITY_RULES.items()
    ]
    return (
        Warehouse(spark, data_dir)
        .read(DOCUMENT_TABLE)
        .select(coalesce_unknown("source_id").alias("source_id"), "property_ad_data.*")
        .groupBy("source_id")
        .agg(expr(f"array({', '.join(field_stats_exprs)}) AS fields"))
        .select("source_id", inline("fields"))
        .selectExpr(
            "*", "(doc_count - null_count - bad_count) / doc_count AS usable_share"
        )
    )
