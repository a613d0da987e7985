"""Lenient parsing of JSON object fields.

Producers send loosely typed JSON: a price may be ``12.5`` or ``"12.5"``, while a city code must be a string.
A *field parser* defines the accepted values. It takes a field and returns a SQL expression for its typed value,
which is null when the field is invalid. Parsers return SQL strings so that they compose easily.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import struct, to_json

from dwellflow.functions.codes import BUILDING_TYPES, ENERGY_CLASSES, map_lookup_sql
from dwellflow.functions.times import EPOCH

# Formats accepted inside JSON strings.
DECIMAL_PATTERN = r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?"
DECIMAL_TEXT_PATTERN = rf"^\s*+{DECIMAL_PATTERN}\s*+\z"
NUMBER_TEXT_PATTERN = rf"(?i)^\s*+({DECIMAL_PATTERN}|[+-]?(nan|inf|infinity))\s*+\z"
INTEGER_TEXT_PATTERN = r"^\s*+[+-]?\d++\s*+\z"
DATE = r"(?!0000)\d{4}-\d\d-\d\d"
TIMESTAMP_TEXT_PATTERN = (
    rf"^({DATE}(?:\z|[ T]\d\d:\d\d:\d\d(?:\.\d++)?))(?:Z|[+-]\d\d:\d\d)?\z"
)
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")

# Epoch-second bounds for years 1 to 9999.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799


class JsonField(NamedTuple):
    """SQL expressions for the string and VARIANT representations of a JSON field.

    Attributes:
        spelling: the content of a JSON string, or the JSON text of another value; null if absent or JSON null.
        variant: the value with its JSON type. It is expensive to evaluate, so parsers use it only when the
            string representation is ambiguous, as with ``true`` and ``"true"``.
        may_be_nested: a cheap predicate that holds for every array and object, used to skip variant evaluations.
    """

    spelling: str
    variant: str
    may_be_nested: str = "true"

    @property
    def is_string(self) -> str:
        """SQL predicate that checks whether the field is a JSON string."""
        # Schema inference overflows the stack on deep arrays and objects. These casts check only the top level.
        casts = (
            f"try_cast({self.variant} AS {dtype}) IS NOT NULL"
            for dtype in ("array<boolean>", "struct<_: boolean>")
        )
        is_nested = f"{self.may_be_nested} AND ({' OR '.join(casts)})"
        return f"if({is_nested}, false, schema_of_variant({self.variant}) = 'STRING')"

    def matches(self, pattern: str) -> str:
        """Build a SQL predicate that matches the string representation against a regular expression."""
        return f"({self.spelling} RLIKE r'{pattern}')"


FieldParser = Callable[[JsonField], str]


def field_from_variant(variant: str) -> JsonField:
    """Create a JsonField from a VARIANT expression."""
    return JsonField(f"CAST({variant} AS string)", variant)


def text(member: JsonField) -> str:
    """Parse a JSON string; numbers are not coerced."""
    return f"(CASE WHEN {member.is_string} THEN {member.spelling} END)"


def letter(member: JsonField) -> str:
    """Parse an energy class letter, requiring an exact match."""
    return (
        f"(CASE WHEN {member.spelling} IN {ENERGY_CLASSES} THEN {member.spelling} END)"
    )


def number(member: JsonField) -> str:
    """Parse a double from a JSON number, a boolean (as 1 or 0), or a decimal, infinity or NaN string."""
    # Signed NaN is the only accepted format that the cast rejects.
    parsed_double = f"coalesce(try_cast({member.spelling} AS double), double('nan'))"
    return f"""(CASE WHEN {member.matches(NUMBER_TEXT_PATTERN)} THEN {parsed_double}
        WHEN {member.spelling} IS NOT NULL AND NOT {member.is_string} THEN try_cast({member.variant} AS double) END)"""


def whole(member: JsonField) -> str:
    """Parse a number with no fractional part as a 32-bit integer."""
    return f"""(CASE WHEN {member.matches(INTEGER_TEXT_PATTERN)} THEN try_cast({member.spelling} AS int)
        WHEN {number(member)} % 1 = 0 THEN try_cast({number(member)} AS int) END)"""


def truncated(member: JsonField) -> str:
    """Parse a 32-bit integer from an integer string or a JSON number truncated toward zero."""
    return f"""if({member.matches(INTEGER_TEXT_PATTERN)}, try_cast({member.spelling} AS int),
        try_cast({_unquoted_decimal_sql(member)} AS int))"""


def building_code(member: JsonField) -> str:
    """Parse an integer that is a valid building type code."""
    entries = ", ".join(f"{code}D, {code}" for code in BUILDING_TYPES.values())
    return f"try_element_at(map({entries}), {number(member)})"


def building_name_or_code(member: JsonField) -> str:
    """Parse a building type code from either an exact type name or a numeric code."""
    return f"coalesce({map_lookup_sql(BUILDING_TYPES, member.spelling)}, {building_code(member)})"


def flag(member: JsonField) -> str:
    """Parse a JSON boolean, the number 1 or 0, or a case-insensitive boolean string such as ``yes`` or ``no``."""
    string_to_bool = dict.fromkeys(TRUE_STRINGS, True) | dict.fromkeys(
        FALSE_STRINGS, False
    )
    return f"""coalesce({map_lookup_sql(string_to_bool, f"lower({member.spelling})")},
        try_element_at(map(1D, true, 0D, false), {_unquoted_decimal_sql(member)}))"""


def time(member: JsonField) -> str:
    """Parse a timestamp from an ISO date or datetime string, or a JSON integer of epoch seconds."""
    seconds = f"try_cast({member.spelling} AS bigint)"
    # Failed casts are slow, so this cast is in a separate branch that only integers reach.
    from_seconds = f"""CASE WHEN {seconds} >= {FIRST_SECOND} AND {seconds} <= {LAST_SECOND} AND NOT {member.is_string}
        THEN {EPOCH} + INTERVAL '1' SECOND * {seconds} END"""
    return f"if({member.matches(INTEGER_TEXT_PATTERN)}, {from_seconds}, {parse_timestamp_sql(member.spelling)})"


def parse_timestamp_sql(string_sql: str) -> str:
    """Build SQL that parses an ISO date or datetime string. Any UTC offset is dropped, not applied."""
    return f"try_cast(regexp_extract({string_sql}, r'{TIMESTAMP_TEXT_PATTERN}', 1) AS timestamp_ntz)"


def parse_date_sql(string_sql: str) -> str:
    """Build SQL that parses a ``YYYY-MM-DD`` string as a date."""
    return f"(CASE WHEN {string_sql} RLIKE r'^{DATE}\\z' THEN try_cast({string_sql} AS date) END)"


def is_object_sql(variant: str) -> str:
    """Build SQL that checks whether a VARIANT is a JSON object; only objects can be cast to a struct."""
    return f"(try_cast({variant} AS struct<_: variant>) IS NOT NULL)"


def to_json_object(fields: Iterable[Column | str]) -> Column:
    """Serialise the fields as a JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _unquoted_decimal_sql(member: JsonField) -> str:
    is_unquoted_decimal = (
        f"{member.matches(DECIMAL_TEXT_PATTERN)} AND NOT {member.is_string}"
    )
    return f"(CASE WHEN {is_unquoted_decimal} THEN try_cast({member.spelling} AS double) END)"
