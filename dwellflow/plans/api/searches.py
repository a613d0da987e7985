"""Filtered ad search. Every predicate is pushed down to the scan of the ad table or the city table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from dwellflow.functions.codes import HOME_TYPES
from dwellflow.functions.times import moment
from dwellflow.plans.api.reads import PUBLIC_AD_FIELDS
from dwellflow.plans.geography.places import with_department_code
from dwellflow.sources.schemas import AD_TABLE
from dwellflow.sources.warehouse import Warehouse


@dataclass(frozen=True)
class AdFilter:
    """Search criteria for ads. Filters set to None are ignored, and numeric bounds are inclusive."""

    building_types: Sequence[int] | None = None
    is_rental: bool | None = None
    min_price: float | None = None
    max_price: float | None = None
    min_area: float | None = None
    max_area: float | None = None
    energy_classes: Sequence[str] | None = None
    ges_classes: Sequence[str] | None = None
    cities: Sequence[str] | None = None
    departments: Sequence[str] | None = None
    published_from: str | None = None
    published_before: str | None = None

    def conditions(self) -> list[Column]:
        """Return the predicates for the filters that are set; null and NaN values never match."""
        allowed = {
            "building_type": self.building_types,
            "is_rental": None if self.is_rental is None else [self.is_rental],
            "energy_consumption": self.energy_classes,
            "ges": self.ges_classes,
            "city_insee_code": self.cities,
            "department_code": self.departments,
        }
        conditions = [
            col(name).isin(list(values))
            for name, values in allowed.items()
            if values is not None
        ]
        for name, low, high in (
            ("price", self.min_price, self.max_price),
            ("area", self.min_area, self.max_area),
        ):
            if low is not None or high is not None:
                bounds = (
                    float("-inf" if low is None else low),
                    float("inf" if high is None else high),
                )
                conditions.append(col(name).between(*bounds))
        if self.published_from:
            conditions.append(col("publication_date") >= moment(self.published_from))
        if self.published_before:
            conditions.append(col("publication_date") < moment(self.published_before))
        return conditions


EFFICIENT_FAMILY_HOMES = AdFilter(
    building_types=HOME_TYPES,
    is_rental=False,
    min_price=100_000,
    max_price=400_000,
    min_area=40,
    max_area=150,
    energy_classes=("A", "B", "C", "D"),
    departments=("07", "12", "7A", "991"),
    published_from="2024-01-01",
    published_before="2025-01-01",
)


def search_ads(
    spark: SparkSession, data_dir: str, *, wanted: AdFilter = EFFICIENT_FAMILY_HOMES
) -> DataFrame:
    """Return stored ads filtered by building type, rental or sale, price, area, energy class, location and date."""
    source = Warehouse(spark, data_dir)
    ads = with_department_code(
        source.read(AD_TABLE), source, keep_unknown=wanted.departments is None
    )
    for condition in wanted.conditions():
        ads = ads.filter(condition)
    return ads.select("ad_id", *PUBLIC_AD_FIELDS, "department_code")
