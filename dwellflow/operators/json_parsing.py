"""Strict parsing of JSON string columns with Spark's built-in parser. Malformed input never raises an error.

Valid input is exactly one standard JSON value. Unquoted ``NaN``, ``Infinity`` and ``-Infinity`` are accepted as
numbers, and duplicate keys take the last value. Numbers, strings and keys may have any length. Nesting is limited to
`MAX_NESTING_DEPTH`, since values are built recursively and a stack overflow would fail the whole batch.

Spark's parser stops after the first value and ignores trailing content. To detect this, the input is wrapped in an
array between two unguessable sentinels. Both are parsed at their expected positions only if it is a single value.
"""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, from_json, isnull, lit, when

from dwellflow.functions import json_values as js
from dwellflow.operators.lineage import evaluate_once

MAX_NESTING_DEPTH = 2_500

_PARSER_LIMITS = {
    "maxNestingDepth": str(MAX_NESTING_DEPTH),
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}
_PARSER_OPTIONS = {
    **_PARSER_LIMITS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_LITERAL_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# The parser rejects keys over 50,000 UTF-16 code units. Requested keys are short, so long keys are safe to truncate.
_MAX_KEY_LENGTH = 24_000
_CHARACTER_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_LONG_KEY_OR_STRING_PATTERN = rf'("{_CHARACTER_PATTERN}{{{_MAX_KEY_LENGTH}}}+){_CHARACTER_PATTERN}++("\s*+:)|({_STRING_LITERAL_PATTERN}?)'
_SENTINEL = secrets.token_hex(8)
_JSON_TEXT_COLUMN = "_json_text"


def parse_documents(df: DataFrame, column: str) -> DataFrame:
    """Parse `column` into a new VARIANT column ``document``, which is null for invalid JSON."""
    _allow_duplicate_keys(df)
    parsed_df = _with_truncated_keys(df, column).withColumn(
        "_sealed", _sealed("variant")
    )
    return evaluate_once(
        parsed_df.selectExpr(*df.columns, f"{_unwrap_variant(column)} AS document"),
        "document",
    )


def parse_objects(
    df: DataFrame, column: str, field_parsers: Mapping[str, js.FieldParser]
) -> DataFrame:
    """Parse the JSON objects in `column`, extracting each key in `field_parsers` with its parser.

    Adds ``is_json``, ``is_object`` and two columns per key: ``<key>`` with the parsed value, and ``raw_<key>``
    with the field's raw text, which distinguishes an unparseable value from a missing or null one.
    """
    _allow_duplicate_keys(df)
    schema_fields, json_fields = ["seal: string"], {}
    for key, parser in field_parsers.items():
        # Text fields keep their JSON type to distinguish strings from numbers. Other fields are re-parsed if ambiguous.
        if parser is js.text:
            schema_fields.append(f"{key}: variant")
            json_fields[key] = js.field_from_variant(f"_object.{key}")
        else:
            schema_fields.append(f"{key}: string")
            json_fields[key] = js.JsonField(
                f"_object.{key}",
                _variant_field_sql(key),
                f"left(_object.{key}, 1) IN ('[', '{{')",
            )

    parsed_df = _with_truncated_keys(df, column).withColumn(
        "_sealed", _sealed(f"struct<{', '.join(schema_fields)}>")
    )
    objects_df = parsed_df.selectExpr(
        *df.columns,
        _JSON_TEXT_COLUMN,
        f"{_unwrap_sentinels_sql(column, '{}.seal')} AS _object",
    )
    # Only the few non-object rows are parsed a second time, to check whether they are valid JSON.
    return (
        evaluate_once(objects_df, "_object")
        .withColumn("_sealed", when(isnull("_object"), _sealed("variant")))
        .selectExpr(
            *df.columns,
            _JSON_TEXT_COLUMN,
            f"_object IS NOT NULL OR {_unwrap_variant(column)} IS NOT NULL AS is_json",
            "_object IS NOT NULL AS is_object",
            *[f"{field.spelling} AS raw_{key}" for key, field in json_fields.items()],
            *[
                f"{field_parsers[key](field)} AS {key}"
                for key, field in json_fields.items()
            ],
        )
    )


def is_key_missing_sql(key: str) -> str:
    """Return a SQL predicate for `key` being absent (not just null) in an object parsed by `parse_objects`."""
    return f"({_variant_field_sql(key)} IS NULL)"


def _variant_field_sql(key: str) -> str:
    limits_sql = ", ".join(
        f"'{name}', '{value}'" for name, value in _PARSER_LIMITS.items()
    )
    return f"from_json({_JSON_TEXT_COLUMN}, '{key} variant', map({limits_sql})).{key}"


def _with_truncated_keys(df: DataFrame, column: str) -> DataFrame:
    truncated_sql = (
        f"regexp_replace({column}, r'{_LONG_KEY_OR_STRING_PATTERN}', '$1$2$3')"
    )
    return df.withColumn(
        _JSON_TEXT_COLUMN,
        expr(
            f"if(octet_length({column}) > {2 * _MAX_KEY_LENGTH}, {truncated_sql}, {column})"
        ),
    )


def _allow_duplicate_keys(df: DataFrame) -> None:
    # This is only available as a session config, not as a parser option.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _sealed(element_type: str) -> Column:
    sentinel_json = f'{{"seal": "{_SENTINEL}"}}'
    wrapped = concat(
        lit(f'{{"items": [{sentinel_json}, '),
        col(_JSON_TEXT_COLUMN),
        lit(f", {sentinel_json}]}}"),
    )
    return from_json(
        wrapped, f"items array<{element_type}>, corrupt string", _PARSER_OPTIONS
    )


def _unwrap_sentinels_sql(column: str, sentinel_template: str) -> str:
    """Return SQL that extracts the value between the sentinels in ``_sealed``, or null for invalid JSON."""
    first, last = (
        sentinel_template.format(f"get(_sealed.items, {index})") for index in (0, 2)
    )
    # The parser may continue after an error, but then it populates the corrupt record column.
    is_well_formed = f"_sealed.corrupt IS NULL AND {first} = '{_SENTINEL}' AND {last} = '{_SENTINEL}'"
    # The parser also accepts unquoted +INF, -INF and +Infinity, which must be rejected.
    has_invalid_number = f"""(contains({column}, 'INF') OR contains({column}, '+Inf'))
        AND regexp_replace({column}, r'{_STRING_LITERAL_PATTERN}', '') RLIKE 'INF|[+]Inf'"""
    return f"(CASE WHEN {is_well_formed} AND NOT ({has_invalid_number}) THEN get(_sealed.items, 1) END)"


def _unwrap_variant(column: str) -> str:
    return _unwrap_sentinels_sql(column, "try_variant_get({}, '$.seal', 'string')")
