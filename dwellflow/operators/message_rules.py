"""Validation rules for sale and listing messages, and conversion of accepted messages to ads."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from dwellflow.functions import json_values as js
from dwellflow.functions.codes import HOME_TYPES
from dwellflow.functions.draws import sample_energy_class
from dwellflow.functions.measures import (
    INFINITY,
    price_per_m2,
    with_energy_class_scores,
)
from dwellflow.functions.times import moment
from dwellflow.operators.json_parsing import parse_objects
from dwellflow.operators.lineage import evaluate_once
from dwellflow.sources.schemas import AD_FIELDS, DERIVED_AD_FIELDS, MESSAGE_KEY
from dwellflow.sources.topics import SALES_TOPIC

FieldParsers = Mapping[str, js.FieldParser]

SALE, LISTING = "sale", "listing"
ACCEPTED = "accepted"
FILTER_CONDITIONS, INVALID_JSON, MISSING_FIELDS = REASONS = (
    "filter_conditions",
    "invalid_json",
    "missing_fields",
)
NO_RECORDS = "no_records"
VERDICT_COUNTS = {f"{verdict}_count": verdict for verdict in (ACCEPTED, *REASONS)}

# Prices in euros. The sale price bounds are exclusive; a sale priced at or below MAX_RENT is treated as a rental.
MIN_SALE_PRICE = 200
MAX_SALE_PRICE = 10_000_000
MAX_RENT = 5_000

REJECT_TABLE = "rejected_messages"
REJECT_COLUMNS = (*MESSAGE_KEY, "sent_at", "route", "verdict", "payload")
# Columns written to the ad table for an accepted message, excluding the id.
MESSAGE_AD_COLUMNS = (
    *AD_FIELDS,
    "inserted_at",
    *DERIVED_AD_FIELDS,
    "is_imputed",
    *MESSAGE_KEY,
)

_ENERGY_CLASS_FIELDS = ("energy_consumption", "ges")
_COORDINATES = ("latitude", "longitude")


def _is_finite(name: str) -> str:
    return f"abs({name}) < {INFINITY}"


def _null_or(name: str, condition: str) -> str:
    return f"(raw_{name} IS NULL OR {condition})"


def _by_route(sale_expr: str, listing_expr: str) -> str:
    return f"if(route = '{SALE}', {sale_expr}, {listing_expr})"


# Parser for each payload field.
PAYLOAD_PARSERS: FieldParsers = {
    "city_insee_code": js.text,
    "building_type": lambda field: _by_route(
        js.truncated(field), js.building_name_or_code(field)
    ),
    "rooms_count": lambda field: _by_route(js.truncated(field), js.whole(field)),
    **dict.fromkeys(("price", "area", *_COORDINATES), js.number),
    **dict.fromkeys(_ENERGY_CLASS_FIELDS, js.letter),
    "is_rent": js.flag,
    "last_seen": js.time,
    "publication_date": js.time,
}

# Per-field conditions that a message must satisfy to be well formed.
FORMAT_RULES = {
    SALE: {
        "city_insee_code": "city_insee_code <> ''",
        **{
            name: f"{name} IS NOT NULL"
            for name in ("building_type", "rooms_count", "price", "area")
        },
        **{name: _null_or(name, f"{name} IS NOT NULL") for name in _COORDINATES},
    },
    LISTING: {
        **{
            name: f"{name} IS NOT NULL"
            for name in ("city_insee_code", "building_type", "is_rent", "listed_at")
        },
        **{name: _is_finite(name) for name in ("price", "area")},
        **{name: _null_or(name, _is_finite(name)) for name in _COORDINATES},
        **{
            name: _null_or(name, f"{name} IS NOT NULL")
            for name in ("rooms_count", *_ENERGY_CLASS_FIELDS)
        },
    },
}

# Additional conditions for accepting a well-formed message. Spark orders NaN above every number,
# so a NaN price fails the upper bound while a NaN area passes.
ACCEPTANCE_RULES = {
    SALE: {
        "price": f"price > {MIN_SALE_PRICE} AND price < {MAX_SALE_PRICE}",
        "area": "area > 0",
        "rooms_count": "rooms_count > 0",
        "building_type": f"building_type IN {HOME_TYPES}",
    },
    LISTING: {name: f"raw_{name} IS NOT NULL" for name in _ENERGY_CLASS_FIELDS},
}


def route(sales_topic: str = SALES_TOPIC) -> Column:
    """Return ``sale`` for messages from the sales topic and ``listing`` for all others."""
    return when(col("topic") == sales_topic, SALE).otherwise(LISTING)


def parse_object_messages(messages: DataFrame, *fields: str) -> DataFrame:
    """Return the messages whose payload is a JSON object, with their ``route`` and the parsed `fields`."""
    parsers = {field: PAYLOAD_PARSERS[field] for field in fields}
    return parse_objects(
        messages.withColumn("route", route()), "payload", parsers
    ).filter("is_object")


def parse_payloads(
    messages: DataFrame,
    sales_topic: str = SALES_TOPIC,
    forms: FieldParsers = PAYLOAD_PARSERS,
) -> DataFrame:
    """Add each message's ``route``, parsed payload columns and ``listed_at``.

    ``listed_at`` is a listing's ``last_seen``, or its ``publication_date`` if ``last_seen`` is missing or empty.
    """
    parsed = parse_objects(
        messages.withColumn("route", route(sales_topic)), "payload", forms
    )
    listed_at = _by_route(
        "NULL", "if(raw_last_seen <> '', last_seen, publication_date)"
    )
    return parsed.selectExpr("*", f"{listed_at} AS listed_at")


def validate_messages(
    messages: DataFrame,
    sales_topic: str = SALES_TOPIC,
    forms: FieldParsers = PAYLOAD_PARSERS,
) -> DataFrame:
    """Add each message's ``route``, typed fields, ``is_well_formed`` and ``verdict`` in a single pass.

    The verdict is ``accepted`` or the rejection reason. Malformed payloads never raise an error.
    """
    verdict = f"""CASE WHEN NOT is_json THEN '{INVALID_JSON}'
        WHEN is_well_formed AND is_wanted THEN '{ACCEPTED}'
        WHEN route = '{LISTING}' AND is_object AND NOT is_wanted THEN '{MISSING_FIELDS}'
        ELSE '{FILTER_CONDITIONS}' END"""
    derived_columns = [
        *[name for name in PAYLOAD_PARSERS if name != "last_seen"],
        "listed_at",
        "is_well_formed",
    ]
    validated = (
        parse_payloads(messages, sales_topic, forms)
        .withColumns(
            {
                "is_well_formed": _satisfies_rules(FORMAT_RULES),
                "is_wanted": _satisfies_rules(ACCEPTANCE_RULES),
            }
        )
        .selectExpr(
            *messages.columns, "route", *derived_columns, f"{verdict} AS verdict"
        )
    )
    return evaluate_once(validated, *derived_columns, "verdict")


def _satisfies_rules(rules: Mapping[str, Mapping[str, str]]) -> Column:
    return expr(
        f"{_by_route(*[' AND '.join(rules[route_name].values()) for route_name in (SALE, LISTING)])} IS TRUE"
    )


def drop_accepted_payloads(validated: DataFrame) -> DataFrame:
    """Set the payload of accepted messages to null. Rejected messages keep theirs for inspection or replay."""
    return validated.withColumn(
        "payload", expr(f"if(verdict = '{ACCEPTED}', NULL, payload)")
    )


def rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the rejected messages with the columns of the reject table."""
    return validated.filter(f"verdict <> '{ACCEPTED}'").select(*REJECT_COLUMNS)


def build_accepted_ads(
    validated: DataFrame, now: datetime, keep_sale_dates: bool = False
) -> DataFrame:
    """Convert accepted messages to scored ads with ``inserted_at`` set to `now`.

    The sales register has no energy classes, so they are imputed by sampling and flagged with ``is_imputed``.
    A sale's publication date is `now`, unless `keep_sale_dates` is set and the payload provides one.
    """
    is_sale = col("route") == SALE
    date_columns = (
        ["listed_at", "publication_date"] if keep_sale_dates else ["listed_at"]
    )
    energy_classes = {
        name: when(
            is_sale, sample_energy_class(name, "city_insee_code", *MESSAGE_KEY)
        ).otherwise(col(name))
        for name in _ENERGY_CLASS_FIELDS
    }
    ads = validated.filter(f"verdict = '{ACCEPTED}'").withColumns(
        {
            "is_rental": expr(_by_route(f"price <= {MAX_RENT}", "is_rent")),
            "area": expr(f"if(abs(area) < {INFINITY}, area, 0D)"),
            **{
                name: expr(f"if(abs({name}) < {INFINITY}, {name}, NULL)")
                for name in _COORDINATES
            },
            **energy_classes,
            "is_imputed": is_sale,
            "publication_date": coalesce(*date_columns, moment(now)),
            "inserted_at": moment(now),
        }
    )
    return with_energy_class_scores(ads).withColumn("price_per_m2", price_per_m2())


def verdict_counts() -> list[Column]:
    """Return one ``<verdict>_count`` aggregate per verdict for counting validated messages."""
    return [
        expr(f"count_if(verdict = '{verdict}') AS {name}")
        for name, verdict in VERDICT_COUNTS.items()
    ]


def batch_outcome() -> dict[str, Column]:
    """Derive the batch report columns from verdict counts. Reasons are listed only if no message was accepted."""
    rejected_count = " + ".join(f"{reason}_count" for reason in REASONS)
    reasons = ", ".join(
        f"if({reason}_count > 0, '{reason}', NULL)" for reason in REASONS
    )
    return {
        "rejected_count": expr(rejected_count),
        "accepted": expr("accepted_count > 0"),
        "discard_reason": expr(
            f"""CASE WHEN accepted_count > 0 THEN NULL WHEN {rejected_count} = 0 THEN '{NO_RECORDS}'
            ELSE concat_ws(',', {reasons}) END"""
        ),
        "success": lit(True),
    }
