"""The region, department and city tables, their common schema, and the joins between them.

City codes are joined by exact match. Department and region keys were stored without their leading zero
while most foreign keys keep it, so those codes are zero-padded before comparison.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from dwellflow.functions.codes import coalesce_unknown, zero_pad_code
from dwellflow.operators.sizing import broadcast_if_small
from dwellflow.sources.place_files import CITY_FILE, DEPARTMENT_FILE, REGION_FILE
from dwellflow.sources.schemas import (
    AD_TABLE,
    CITY_TABLE,
    DEPARTMENT_TABLE,
    REGION_TABLE,
)
from dwellflow.sources.warehouse import Warehouse

PLACE_COLUMNS = {
    "geo_code": "string",
    "place_name": "string",
    "parent_code": "string",
    "capital_city_insee_code": "string",
    "area": "double",
    "population": "int",
    "zip_code": "int",
    "latitude": "double",
    "longitude": "double",
}


class GeoLevel(NamedTuple):
    """A level of the geographic hierarchy. `columns` maps its table's columns to the common place schema."""

    name: str
    resource: str
    file_name: str
    table: str
    columns: Mapping[str, str]

    @property
    def key(self) -> str:
        """The name of the table's key column."""
        return next(iter(self.columns))

    def to_places(self, df: DataFrame) -> DataFrame:
        """Convert this level's rows to the common place schema, adding ``geo_level`` and ``resource_name``."""
        col_map = {
            place_col: table_col for table_col, place_col in self.columns.items()
        }
        return df.selectExpr(
            f"'{self.name}' AS geo_level",
            f"'{self.resource}' AS resource_name",
            *[
                f"CAST({col_map.get(name, 'NULL')} AS {dtype}) AS {name}"
                for name, dtype in PLACE_COLUMNS.items()
            ],
        )

    def from_places(self, places: DataFrame) -> DataFrame:
        """Convert rows from the common place schema to this level's table schema."""
        return places.selectExpr(
            *[
                f"{place_col} AS {table_col}"
                for table_col, place_col in self.columns.items()
            ]
        )


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


REGION = GeoLevel(
    "region",
    "regions",
    REGION_FILE,
    REGION_TABLE,
    {
        "region_insee_code": "geo_code",
        "region_name": "place_name",
        **_identity_mapping("area", "population", "capital_city_insee_code"),
    },
)
DEPARTMENT = GeoLevel(
    "department",
    "departments",
    DEPARTMENT_FILE,
    DEPARTMENT_TABLE,
    {
        "department_insee_code": "geo_code",
        "department_name": "place_name",
        **_identity_mapping("area", "population"),
        "region_insee_code": "parent_code",
        **_identity_mapping("capital_city_insee_code"),
    },
)
CITY = GeoLevel(
    "city",
    "cities",
    CITY_FILE,
    CITY_TABLE,
    {
        "city_insee_code": "geo_code",
        "city_name": "place_name",
        **_identity_mapping("zip_code", "latitude", "longitude", "area", "population"),
        "department_insee_code": "parent_code",
    },
)
LEVELS = (REGION, DEPARTMENT, CITY)


def read_places(data: Warehouse, levels: tuple[GeoLevel, ...] = LEVELS) -> DataFrame:
    """Read the tables for `levels` and union them in the common place schema."""
    return reduce(
        DataFrame.unionByName,
        [level.to_places(data.read(level.table)) for level in levels],
    )


def linkable(data: Warehouse, level: GeoLevel) -> DataFrame:
    """Build a department or region lookup deduplicated by zero-padded code, preferring already padded keys.

    Returns ``<level>_code`` (padded), ``<level>_key`` (as stored), ``<level>_name`` and ``<level>_parent``.
    """
    prefix = level.name
    row_struct = f"struct(geo_code AS {prefix}_key, place_name AS {prefix}_name, parent_code AS {prefix}_parent)"
    lookup = (
        level.to_places(data.read(level.table))
        .groupBy(zero_pad_code("geo_code").alias(f"{prefix}_code"))
        .agg(expr(f"max_by({row_struct}, length(geo_code)) AS found"))
    )
    return broadcast_if_small(lookup.select(f"{prefix}_code", "found.*"))


def cities_with_departments(data: Warehouse) -> DataFrame:
    """Left-join every stored city to its department."""
    join_condition = zero_pad_code("department_insee_code") == col("department_code")
    return data.read(CITY_TABLE).join(
        linkable(data, DEPARTMENT), join_condition, "left"
    )


def cities_with_regions(data: Warehouse) -> DataFrame:
    """Left-join every stored city to its department and region."""
    join_condition = zero_pad_code("department_parent") == col("region_code")
    return cities_with_departments(data).join(
        linkable(data, REGION), join_condition, "left"
    )


def with_city_columns(
    rows: DataFrame, cities: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Add `columns` from `cities` by joining on ``city_insee_code``."""
    return rows.join(
        broadcast_if_small(cities.selectExpr("city_insee_code", *columns)),
        "city_insee_code",
        how,
    )


def with_department_code(
    rows: DataFrame, data: Warehouse, *, keep_unknown: bool
) -> DataFrame:
    """Add the zero-padded ``department_code`` of each row's city.

    Rows with no matching city get the code ``unknown`` if `keep_unknown` is set, and are dropped otherwise.
    """
    cities = data.read(CITY_TABLE).withColumn(
        "department_code", zero_pad_code("department_insee_code")
    )
    enriched = with_city_columns(
        rows, cities, "department_code", how="left" if keep_unknown else "inner"
    )
    return enriched.withColumn("department_code", coalesce_unknown("department_code"))


def count_ads_per_city(data: Warehouse) -> DataFrame:
    """Return the ``ad_count`` for each city code in the ad table."""
    return (
        data.read(AD_TABLE).groupBy("city_insee_code").agg(count("*").alias("ad_count"))
    )
