"""Recover ads from messages that were rejected only because of formatting errors."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from dwellflow.functions import json_values as js
from dwellflow.functions.times import utc_now
from dwellflow.operators.ids import with_consecutive_ids
from dwellflow.operators.lineage import materialize, measure
from dwellflow.operators.message_rules import (
    ACCEPTED,
    MESSAGE_AD_COLUMNS,
    PAYLOAD_PARSERS,
    REJECT_COLUMNS,
    build_accepted_ads,
    validate_messages,
    rejected_messages,
)
from dwellflow.sources.journal import Journal
from dwellflow.sources.schemas import AD_TABLE, MESSAGE_KEY
from dwellflow.sources.sequence import IdSequence
from dwellflow.sources.topics import read_messages
from dwellflow.sources.warehouse import Warehouse

REPLAY_TABLE = "replayed_messages"


def _repairing_parser(key: str, repair: Callable[[str], str]) -> js.FieldParser:
    """Wrap the field's default parser to repair string values first. Non-string values are parsed unchanged."""

    def parse(member: js.JsonField) -> str:
        repaired = repair(member.spelling)
        value_expr = f"if({repaired} <> {member.spelling} AND {member.is_string}, {repaired}, {member.spelling})"
        return PAYLOAD_PARSERS[key](member._replace(spelling=value_expr))

    return parse


def _to_uppercase(text: str) -> str:
    return f"translate(trim({text}), '{ascii_lowercase}', '{ascii_uppercase}')"


def _normalize_decimal_separator(text: str) -> str:
    return f"translate({text}, ', ', '.')"


def _to_iso_date(text: str) -> str:
    return rf"regexp_replace({text}, r'^(\d\d)/(\d\d)/(\d{{4}})\z', '$3-$2-$1')"


def _parse_city_code(member: js.JsonField) -> str:
    """Parse a city code from a string, or from a JSON integer by restoring its leading zeros."""
    is_code = member.matches(r"^\d{1,5}\z")
    return f"coalesce({js.text(member)}, CASE WHEN {is_code} THEN lpad({member.spelling}, 5, '0') END)"


REPAIRING_PARSERS = {
    **PAYLOAD_PARSERS,
    **{
        key: _repairing_parser(key, _to_uppercase)
        for key in ("energy_consumption", "ges", "building_type")
    },
    **{
        key: _repairing_parser(key, _normalize_decimal_separator)
        for key in ("price", "area")
    },
    **{
        key: _repairing_parser(key, _to_iso_date)
        for key in ("last_seen", "publication_date")
    },
    "city_insee_code": _parse_city_code,
}


def replay_rejected_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair formatting errors in rejected messages, revalidate them and store the recovered ads.

    Handles lowercase or space-padded class letters and building types, numbers with spaces or a decimal comma, integer
    city codes, and DD/MM/YYYY dates. ``replayed_messages`` stores every rejected message with its original payload
    and new validation result. Messages already in that table are not replayed again.
    """
    warehouse = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)

    def store_ads(replayed: DataFrame, label: str) -> None:
        ads = replayed.filter(f"verdict = '{ACCEPTED}'").select("ad.*")
        first_id = IdSequence(target, AD_TABLE, "ad_id").reserve(ads.count(), label)
        target.append(AD_TABLE, with_consecutive_ids(ads, "ad_id", first_id), label)

    journal = Journal(target, REPLAY_TABLE, MESSAGE_KEY, store_ads, AD_TABLE)
    rejected = materialize(
        rejected_messages(validate_messages(read_messages(warehouse))).drop(
            "route", "verdict"
        )
    )
    revalidated, metrics = measure(
        validate_messages(journal.unseen(rejected), forms=REPAIRING_PARSERS)
    )
    recovered = build_accepted_ads(revalidated, utc_now()).select(
        *REJECT_COLUMNS, struct(*MESSAGE_AD_COLUMNS).alias("ad")
    )
    if metrics["rows"] or not target.has(REPLAY_TABLE):
        journal.record(
            recovered.unionByName(
                rejected_messages(revalidated), allowMissingColumns=True
            )
        )
    return target.read(REPLAY_TABLE).selectExpr(
        *MESSAGE_KEY,
        f"verdict = '{ACCEPTED}' AS is_recovered",
        *[
            f"ad.{name}"
            for name in ("city_insee_code", "building_type", "price", "area")
        ],
        "if(ad.is_imputed, NULL, concat(ad.energy_consumption, ad.ges)) AS listed_letters",
    )
