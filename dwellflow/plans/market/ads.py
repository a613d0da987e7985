"""Base ad datasets for price statistics. Ads are not deduplicated."""

from pyspark.sql import DataFrame

from dwellflow.functions.measures import is_finite, is_priced_home, unit_price
from dwellflow.sources.schemas import AD_TABLE
from dwellflow.sources.warehouse import Warehouse

# Ads that match on all of these columns are treated as observations of the same dwelling.
DWELLING_KEY = (
    "city_insee_code",
    "building_type",
    "is_rental",
    "area",
    "rooms_count",
    "latitude",
    "longitude",
)


def stored_ads(warehouse: Warehouse) -> DataFrame:
    """Read all stored ads."""
    return warehouse.read(AD_TABLE)


def read_finite_ads(warehouse: Warehouse) -> DataFrame:
    """Read ads of any type with a finite price and area, including zero and negative values."""
    return stored_ads(warehouse).filter(is_finite("price", "area"))


def read_priced_homes(warehouse: Warehouse) -> DataFrame:
    """Read houses and apartments with a positive price and area, adding an unrounded ``unit_price``."""
    return (
        stored_ads(warehouse)
        .filter(is_priced_home())
        .withColumn("unit_price", unit_price())
    )
