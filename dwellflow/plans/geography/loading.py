"""Load the geography tables from a CSV snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from dwellflow.plans.geography.places import (
    CITY,
    LEVELS,
    count_ads_per_city,
    read_places,
)
from dwellflow.sources.place_files import parse_lines, read_lines
from dwellflow.sources.schemas import CITY_TABLE, GEO_LINE_TABLE
from dwellflow.sources.warehouse import Warehouse

_EDITION_COLUMNS = (
    "city_name",
    "zip_code",
    "latitude",
    "longitude",
    "department_insee_code",
)


def seed_geography(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load regions, departments and cities from CSV into three typed tables, and return their rows.

    Reads the files in `csv_dir` if given, otherwise the ``geo_csv_lines`` table. Rejected lines are written to
    ``refused_geo_lines``, and ``geo_load_report`` records the loaded and rejected counts per file.
    """
    target = Warehouse.for_output(spark, output_dir)
    lines = parse_lines(_read_edition(spark, data_dir, csv_dir))
    tables = {
        level.table: level.from_places(
            lines.filter(f"fault IS NULL AND file_name = '{level.file_name}'")
        )
        for level in LEVELS
    }
    report = lines.groupBy("file_name").agg(
        expr("count_if(fault IS NULL) AS loaded_count"),
        count("fault").alias("refused_count"),
    )
    target.replace_all(
        {
            **tables,
            "refused_geo_lines": _get_rejected_lines(lines),
            "geo_load_report": report,
        }
    )
    return read_places(target).drop("resource_name")


def upsert_city_edition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Upsert a new city CSV snapshot into the city table, and return each city with its merge action and ad count.

    Existing area and population values are preserved, as the file lacks them. Cities without a valid line are left
    unchanged. Rejected lines are written to ``refused_edition_lines``.
    """
    data = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    lines = parse_lines(
        _read_edition(spark, data_dir, csv_dir).filter(
            f"file_name = '{CITY.file_name}'"
        )
    )
    merged = merge_cities(
        data.read(CITY_TABLE), CITY.from_places(lines.filter("fault IS NULL"))
    )
    cities = target.replace_all(
        {CITY_TABLE: merged, "refused_edition_lines": _get_rejected_lines(lines)}
    )[CITY_TABLE]
    return cities.join(count_ads_per_city(data), CITY.key, "left").fillna(
        {"ad_count": 0}
    )


def merge_cities(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming and existing cities, setting ``merge_action`` to inserted, updated, unchanged or retained."""
    values_struct = f"struct({', '.join(_EDITION_COLUMNS)})"
    merge_action = """CASE WHEN new IS NULL THEN 'retained' WHEN old IS NULL THEN 'inserted'
        WHEN old = new THEN 'unchanged' ELSE 'updated' END"""
    return (
        existing.selectExpr(CITY.key, "area", "population", f"{values_struct} AS old")
        .join(
            incoming.selectExpr(CITY.key, f"{values_struct} AS new"), CITY.key, "full"
        )
        .selectExpr(
            "*", *[f"coalesce(new, old).{name} AS {name}" for name in _EDITION_COLUMNS]
        )
        .selectExpr(*CITY.columns, f"{merge_action} AS merge_action")
    )


def _read_edition(spark: SparkSession, data_dir: str, csv_dir: str | None) -> DataFrame:
    return (
        read_lines(spark, csv_dir)
        if csv_dir
        else Warehouse(spark, data_dir).read(GEO_LINE_TABLE)
    )


def _get_rejected_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("fault IS NOT NULL").select(
        "file_name", "line_no", "fault", "line_text"
    )
