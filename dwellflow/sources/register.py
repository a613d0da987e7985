"""Read and parse raw API responses from the open sales register.

A harvest requests the communes of a department, the cadastral sections of each commune, and the sale
records (*mutations*) of each section. Every attempt is stored, including failed and repeated requests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from dwellflow.functions import json_values as js
from dwellflow.functions.codes import zero_pad_code, register_home_type
from dwellflow.operators.json_parsing import parse_documents
from dwellflow.operators.lineage import evaluate_once
from dwellflow.operators.sizing import broadcast_if_small, spread
from dwellflow.sources.schemas import DEPARTMENT_TABLE, RESPONSE_TABLE
from dwellflow.sources.warehouse import Warehouse

COMMUNES = "communes"
SECTIONS = "sections"
MUTATIONS = "mutations"

# Sale record schema: maps each field to the register's JSON key and the parser for its value.
RECORD_FIELDS: dict[str, tuple[str, js.FieldParser]] = {
    "deed_id": ("id_mutation", js.text),
    "date_text": ("date_mutation", js.text),
    "price": ("valeur_fonciere", js.number),
    "plot_id": ("id_parcelle", js.text),
    "type_label": ("type_local", js.text),
    "area": ("surface_reelle_bati", js.number),
    "rooms": ("nombre_pieces_principales", js.number),
    "longitude": ("longitude", js.number),
    "latitude": ("latitude", js.number),
}

# Array schemas for the three response types. Values stay VARIANT because the register mixes strings and numbers.
FEATURES_SCHEMA = "array<struct<properties: struct<code: variant, prefixe: string>>>"
MUTATIONS_SCHEMA = f"array<struct<{', '.join(f'{key}: variant' for key, _ in RECORD_FIELDS.values())}>>"

# Sentinel strings that the register uses for missing values.
MISSING_VALUE_PATTERN = r"(?i)^(none|nan)\z"

_AMOUNT_FIELDS = ("price", "area", "rooms")
_COORDINATE_FIELDS = ("latitude", "longitude")


def read_responses(
    warehouse: Warehouse, harvest_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read all request attempts, optionally filtered to the given harvests."""
    responses = warehouse.read(RESPONSE_TABLE)
    return (
        responses
        if harvest_ids is None
        else responses.filter(col("harvest_id").isin(list(harvest_ids)))
    )


def departments_to_harvest(warehouse: Warehouse) -> DataFrame:
    """Return each stored ``department_code``, zero-padded as the register expects. These codes seed a harvest."""
    departments = warehouse.read(DEPARTMENT_TABLE)
    return broadcast_if_small(
        departments.select(
            zero_pad_code("department_insee_code").alias("department_code")
        )
    )


def with_parsed_documents(responses: DataFrame) -> DataFrame:
    """Replace each body with its parsed ``document`` and add ``is_good``, true for HTTP 200 with a JSON object."""
    masked = responses.withColumn(
        "response_body", expr("if(http_status = 200, response_body, NULL)")
    )
    parsed = parse_documents(spread(masked, "response_id"), "response_body").drop(
        "response_body"
    )
    return parsed.selectExpr("*", f"{js.is_object_sql('document')} AS is_good")


def valid_responses(responses: DataFrame, request_kind: str) -> DataFrame:
    """Return the parsed, valid responses for one request kind."""
    return with_parsed_documents(
        responses.filter(f"request_kind = '{request_kind}' AND http_status = 200")
    ).filter("is_good")


def listed_codes() -> Column:
    """Extract the commune codes or section keys (prefix plus code) from a parsed response."""
    features = f"try_variant_get(document, '$.features', '{FEATURES_SCHEMA}')"
    code = js.text(js.field_from_variant("feature.properties.code"))
    section_key = f"if({code} = '', NULL, concat(coalesce(feature.properties.prefixe, ''), {code}))"
    entry = f"if(request_kind = '{COMMUNES}', {code}, {section_key})"
    return expr(f"array_compact(transform({features}, feature -> {entry}))")


def sale_records(
    responses: DataFrame,
    passthrough_cols: Sequence[str],
    fields: Sequence[str],
    lead_with_blank: bool = False,
) -> DataFrame:
    """Explode parsed mutations responses into one row per record, with `passthrough_cols`, ``record_no`` and `fields`.

    Available fields are those in ``RECORD_FIELDS`` (null if missing or unparseable) and three derived columns:
    ``sale_date``, ``home_type``, and ``is_readable``, which is false if the record contains an invalid number.
    `lead_with_blank` prepends an empty record to every response, so that responses can be counted too.
    """
    mutations = f"try_variant_get(document, '$.mutations', '{MUTATIONS_SCHEMA}')"
    if lead_with_blank:
        mutations = f"concat(CAST(parse_json('[{{}}]') AS {MUTATIONS_SCHEMA}), coalesce({mutations}, array()))"
    raw_exprs = [
        f"CAST(record.{key} AS string) AS raw_{name}"
        for name, (key, _) in RECORD_FIELDS.items()
    ]
    parse_exprs = [
        f"if({_is_missing(name)}, NULL, {parser(_member(name))}) AS {name}"
        for name, (_, parser) in RECORD_FIELDS.items()
    ]
    derived_cols = {
        "record_no": expr("position + 1"),
        "sale_date": expr(js.parse_date_sql("date_text")),
        "home_type": register_home_type("type_label"),
        "is_readable": expr(_is_readable()),
    }
    records = (
        responses.selectExpr(
            *passthrough_cols, f"posexplode({mutations}) AS (position, record)"
        )
        .filter("record IS NOT NULL")
        .selectExpr("*", *raw_exprs)
        .selectExpr("*", *parse_exprs)
        .withColumns(derived_cols)
    )
    return evaluate_once(
        records.select(*passthrough_cols, "record_no", *fields), *fields
    )


def _member(name: str) -> js.JsonField:
    return js.JsonField(f"raw_{name}", f"record.{RECORD_FIELDS[name][0]}")


def _is_missing(name: str) -> str:
    field = _member(name)
    return f"({field.spelling} IS NULL OR {field.matches(MISSING_VALUE_PATTERN)} AND {field.is_string})"


def _is_readable() -> str:
    """Build the validation predicate. Amounts may be empty strings, coordinates may not, and rooms must fit an int."""
    conditions = ["try_cast(coalesce(rooms, 0) AS int) IS NOT NULL"]
    conditions += [
        f"({name} IS NOT NULL OR {_is_missing(name)} OR raw_{name} = '')"
        for name in _AMOUNT_FIELDS
    ]
    conditions += [
        f"({name} IS NOT NULL OR {_is_missing(name)})" for name in _COORDINATE_FIELDS
    ]
    return " AND ".join(conditions)
