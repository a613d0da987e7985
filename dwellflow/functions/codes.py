"""Building types, energy classes and geographic codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Building type names mapped to the codes stored in ads.
BUILDING_TYPES = {
    "HOUSE": 1,
    "APARTMENT": 2,
    "BUILDING": 3,
    "LAND": 4,
    "PARKING": 5,
    "OFFICE": 6,
    "SHOP": 7,
    "WAREHOUSE": 8,
    "OTHER": 9,
}
HOUSE = BUILDING_TYPES["HOUSE"]
APARTMENT = BUILDING_TYPES["APARTMENT"]
OTHER = BUILDING_TYPES["OTHER"]
HOME_TYPES = (HOUSE, APARTMENT)

# Lowercase portal labels for each building type.
PORTAL_LABELS = {
    "HOUSE": ("house", "townhouse", "castle"),
    "APARTMENT": ("flat", "apartment", "loft"),
    "BUILDING": ("programme", "immeuble", "building"),
    "LAND": ("terrain", "land"),
    "PARKING": ("parking",),
    "OFFICE": ("office", "bureau"),
    "SHOP": ("commerce", "shop", "local_commercial"),
    "WAREHOUSE": ("entrepot", "warehouse"),
}

# Sales register labels for the two home types.
REGISTER_LABELS = {"Maison": HOUSE, "Appartement": APARTMENT}

# Sale messages use a different encoding: 2 for houses and 1 for everything else.
SALE_HOUSE, SALE_OTHER = 2, 1

# Energy and emission classes, ordered from best to worst.
ENERGY_CLASSES = ("A", "B", "C", "D", "E", "F", "G")
BASELINE_ENERGY_CLASS = "D"
UNRATED = "unrated"
UNKNOWN = "unknown"


def map_lookup_sql(mapping: Mapping, key_sql: str) -> str:
    """Build SQL that looks up `key_sql` in a small map literal, yielding null for a missing key."""
    entries = ", ".join(f"{key!r}, {value!r}" for key, value in mapping.items())
    return f"try_element_at(map({entries}), {key_sql})"


def portal_type_name(label_col: str) -> Column:
    """Map a portal label to a building type name, defaulting to OTHER for unknown or null labels."""
    label_to_type = {
        label: name for name, labels in PORTAL_LABELS.items() for label in labels
    }
    return expr(
        f"coalesce({map_lookup_sql(label_to_type, f'lower({label_col})')}, 'OTHER')"
    )


def register_home_type(label_col: str) -> Column:
    """Map a sales register home label to a building type code; null for other property types."""
    return expr(map_lookup_sql(REGISTER_LABELS, label_col))


def sale_home_type(code_col: str) -> Column:
    """Convert a home type from the sale message encoding to the standard building type code."""
    return expr(f"if({code_col} = {SALE_HOUSE}, {HOUSE}, {APARTMENT})")


def is_energy_class(column: str) -> Column:
    """Check whether the value is a valid energy class letter."""
    return expr(f"{column} IN {ENERGY_CLASSES}")


def energy_class_score(column: str) -> Column:
    """Map energy classes A-G to scores 1-7; null for any other value."""
    return expr(
        f"CASE WHEN {column} IN {ENERGY_CLASSES} THEN ascii({column}) - ascii('A') + 1 END"
    )


def energy_class_label(column: str) -> Column:
    """Return the energy class if valid, otherwise ``unrated``."""
    return expr(
        f"CASE WHEN {column} IN {ENERGY_CLASSES} THEN {column} ELSE '{UNRATED}' END"
    )


def nearest_energy_class(score_col: str) -> Column:
    """Round a continuous score to the nearest energy class."""
    return expr(
        f"chr(ascii('A') - 1 + CAST(rint(least(greatest({score_col}, 1D), {len(ENERGY_CLASSES)}D)) AS int))"
    )


def zero_pad_code(column: str) -> Column:
    """Left-pad a single-digit department or region code with a zero."""
    return expr(f"if(length({column}) = 1, concat('0', {column}), {column})")


def coalesce_unknown(column: str) -> Column:
    """Replace nulls with ``unknown``."""
    return expr(f"coalesce({column}, '{UNKNOWN}')")
