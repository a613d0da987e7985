"""Schemas and validation for the create and update request bodies of the seven resources."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from dwellflow.functions import json_values as js
from dwellflow.functions.draws import digest
from dwellflow.operators.json_parsing import is_key_missing_sql, parse_objects
from dwellflow.operators.lineage import evaluate_once, measure
from dwellflow.operators.sizing import spread
from dwellflow.sources.run_log import REPORT_KINDS
from dwellflow.sources.schemas import REQUEST_TABLE
from dwellflow.sources.warehouse import Warehouse

ADS = "property_ads"
PLACES = ("regions", "departments", "cities")
REPORTS = tuple(f"{kind}_reports" for kind in REPORT_KINDS)

# The report kind that a request targets, and the order in which requests are applied.
REPORT_KIND = "substring_index(resource_name, '_', 1)"
REQUEST_ORDER = "struct(received_at, request_id)"
IS_CREATION = "is_valid AND http_method = 'POST'"

# Possible request outcomes, and the columns recorded for each request along with its target key and resulting row.
DONE = "done"
INVALID = "invalid"
NOT_FOUND = "not_found"
KEY_CLASH = "key_clash"
OUTCOME_COLUMNS = (
    "request_id",
    "received_at",
    "http_method",
    "resource_name",
    "outcome",
    "bad_fields",
    "request_body",
)

# A field has the same type in every schema that includes it.
FIELD_PARSERS: dict[str, js.FieldParser] = {
    "accepted": js.flag,
    "area": js.number,
    "building_type": js.building_code,
    "capital_city_insee_code": js.text,
    "city_insee_code": js.text,
    "department_insee_code": js.text,
    "discard_reason": js.text,
    "duration_in_seconds": js.number,
    "ended_at": js.time,
    "energy_consumption": js.letter,
    "fetch_type": js.whole,
    "ges": js.letter,
    "is_rental": js.flag,
    "item_processed_count": js.whole,
    "latitude": js.number,
    "longitude": js.number,
    "name": js.text,
    "population": js.whole,
    "price": js.number,
    "publication_date": js.time,
    "region_insee_code": js.text,
    "rooms_count": js.whole,
    "scheduled_ads_count": js.whole,
    "source_name": js.text,
    "started_at": js.time,
    "success": js.flag,
    "zip_code": js.whole,
}


class BodySchema(NamedTuple):
    """A resource's body fields. `optional` ones may be absent or null; `nullable` ones may be null but not absent."""

    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()

    @property
    def fields(self) -> tuple[str, ...]:
        """All fields of the body."""
        return self.required + self.optional + self.nullable


_TERRITORY_FIELDS = ("capital_city_insee_code", "area", "population")
_RUN_FIELDS = ("success", "started_at", "ended_at", "duration_in_seconds")
BODY_SCHEMAS = {
    ADS: BodySchema(
        (
            "city_insee_code",
            "building_type",
            "is_rental",
            "price",
            "area",
            "publication_date",
        ),
        ("rooms_count", "longitude", "latitude", "energy_consumption", "ges"),
    ),
    "regions": BodySchema(("region_insee_code", "name"), _TERRITORY_FIELDS),
    "departments": BodySchema(
        ("department_insee_code", "name", "region_insee_code"), _TERRITORY_FIELDS
    ),
    "cities": BodySchema(
        ("city_insee_code", "name", "zip_code", "department_insee_code"),
        ("area", "population"),
        ("latitude", "longitude"),
    ),
    "fetching_reports": BodySchema(
        (*_RUN_FIELDS, "source_name", "fetch_type", "item_processed_count")
    ),
    "scheduling_reports": BodySchema((*_RUN_FIELDS, "scheduled_ads_count")),
    "analysis_reports": BodySchema((*_RUN_FIELDS, "accepted"), ("discard_reason",)),
}


def validate_request_bodies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every POST and PUT body against its resource's schema and report the invalid fields.

    Valid bodies are written as typed rows to ``valid_<resource>``, and the others to ``invalid_bodies``.
    """
    requests = (
        Warehouse(spark, data_dir)
        .read(REQUEST_TABLE)
        .filter("http_method IN ('POST', 'PUT')")
    )
    validated, _ = validate_requests(requests, list(BODY_SCHEMAS))
    valid = validated.filter("is_valid")
    tables = {
        f"valid_{resource}": valid.filter(f"resource_name = '{resource}'").select(
            "request_id", *schema.fields
        )
        for resource, schema in BODY_SCHEMAS.items()
    }
    invalid = validated.filter("NOT is_valid").select(
        "request_id", "resource_name", "bad_fields", "request_body"
    )
    Warehouse.for_output(spark, output_dir).replace_all(
        {**tables, "invalid_bodies": invalid}
    )
    return validated.select("request_id", "resource_name", "is_valid", "bad_fields")


def body_fields(resources: Sequence[str]) -> list[str]:
    """Return the sorted union of the resources' body fields."""
    return sorted(
        {name for resource in resources for name in BODY_SCHEMAS[resource].fields}
    )


def validate_requests(
    requests: DataFrame, resources: Sequence[str], is_read: str = "false"
) -> tuple[DataFrame, dict]:
    """Return validated writes and the reads matching `is_read`, with metrics. Only invalid requests keep their body."""
    selected = requests.filter(
        f"http_method IN ('POST', 'PUT', 'DELETE') OR {is_read}"
    ).drop("query_params")
    validated = validate_bodies(spread(selected, "request_id"), resources)
    return measure(
        validated.withColumn("request_body", expr("if(is_valid, NULL, request_body)")),
        creations=f"count_if({IS_CREATION})",
        digest=digest("request_id"),
    )


def validate_bodies(requests: DataFrame, resources: Sequence[str]) -> DataFrame:
    """Return the requests for `resources` with one typed column per body field, ``bad_fields`` and ``is_valid``.

    ``bad_fields`` is a sorted, comma-separated list of the invalid fields, or ``body`` if the body is not a JSON
    object. DELETE and GET requests need no body. Fields of other resources are null.
    """
    field_names = body_fields(resources)

    def has_field_sql(category: str, name: str) -> str:
        matches = [
            f"'{resource}'"
            for resource in resources
            if name in getattr(BODY_SCHEMAS[resource], category)
        ]
        return (
            f"resource_name IN ({', '.join(matches)})"
            if 0 < len(matches) < len(resources)
            else str(bool(matches))
        )

    def must_parse_sql(name: str) -> str:
        is_missing = f"{has_field_sql('nullable', name)} AND {is_key_missing_sql(name)}"
        return f"{has_field_sql('required', name)} OR {has_field_sql('fields', name)} AND raw_{name} IS NOT NULL OR {is_missing}"

    selected = requests.filter(col("resource_name").isin(*resources))
    error_exprs = [
        f"if({name} IS NULL AND ({must_parse_sql(name)}), '{name}', NULL)"
        for name in field_names
    ]
    bad_fields = f"""CASE WHEN http_method IN ('DELETE', 'GET') THEN '' WHEN NOT is_object THEN 'body'
        ELSE concat_ws(',', {", ".join(error_exprs)}) END"""
    field_exprs = [
        f"if({has_field_sql('fields', name)}, {name}, NULL) AS {name}"
        for name in field_names
    ]
    parsed = parse_objects(
        selected, "request_body", {name: FIELD_PARSERS[name] for name in field_names}
    )
    validated = parsed.selectExpr(
        *selected.columns, *field_exprs, f"{bad_fields} AS bad_fields"
    )
    return evaluate_once(validated, "bad_fields").selectExpr(
        "*", "bad_fields = '' AS is_valid"
    )
