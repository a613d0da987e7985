"""Ad predicates and derived metrics shared across jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from dwellflow.functions.codes import HOME_TYPES, energy_class_score

# Spark orders NaN above infinity, so one comparison rules out both.
INFINITY = "double('inf')"


def is_finite(*columns: str) -> Column:
    """Check that every column contains a number that is neither NaN nor infinite."""
    return expr(" AND ".join(f"abs({column}) < {INFINITY}" for column in columns))


def is_positive(*columns: str) -> Column:
    """Check that every column contains a finite, positive number."""
    return expr(
        " AND ".join(f"{column} > 0 AND {column} < {INFINITY}" for column in columns)
    )


def is_home() -> Column:
    """Check whether the ad is for a house or an apartment."""
    return expr(f"building_type IN {HOME_TYPES}")


def is_priced_home() -> Column:
    """Check whether the ad is for a home with a finite, positive price and area."""
    return is_home() & is_positive("price", "area")


def unit_price() -> Column:
    """Return the unrounded price per square metre; null if the area is null or zero."""
    return expr("try_divide(price, area)")


def log_unit_price() -> Column:
    """Return the natural log of the price per square metre. Requires a positive price and area."""
    return expr("ln(price) - ln(area)")


def price_per_m2() -> Column:
    """Return the price per square metre rounded half up to the nearest cent; null if not finite."""
    cents = "(try_divide(price, area) * 100 + 0.5D)"
    # floor() returns a 64-bit integer; doubles that would overflow it have no fractional part anyway.
    return expr(
        f"CASE WHEN abs({cents}) < 1e18 THEN floor({cents}) / 100 WHEN abs({cents}) < {INFINITY} THEN {cents} / 100 END"
    )


def with_energy_class_scores(ads_df: DataFrame) -> DataFrame:
    """Add the ad table's numeric score columns for the energy consumption and emission classes."""
    return ads_df.withColumns(
        {
            "energy_consumption_score": energy_class_score("energy_consumption"),
            "ges_score": energy_class_score("ges"),
        }
    )
