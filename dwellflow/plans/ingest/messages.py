"""Batch versions of the analyzer's steps, for inspecting and replaying the message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, when

from dwellflow.functions.draws import sample_energy_class, city_default_energy_class
from dwellflow.functions.times import HOUR, MINUTE, period_start
from dwellflow.operators.lineage import materialize
from dwellflow.operators.message_rules import (
    REJECT_COLUMNS,
    batch_outcome,
    validate_messages,
    parse_object_messages,
    rejected_messages,
    verdict_counts,
    drop_accepted_payloads,
)
from dwellflow.sources.schemas import MESSAGE_KEY
from dwellflow.sources.topics import SALES_TOPIC, read_messages
from dwellflow.sources.warehouse import Warehouse


def classify_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each message's route and validation result, and write rejects unmodified to ``classified_rejects``."""
    validated = validate_messages(read_messages(Warehouse(spark, data_dir)))
    results = materialize(drop_accepted_payloads(validated).select(*REJECT_COLUMNS))
    Warehouse.for_output(spark, output_dir).replace(
        "classified_rejects", rejected_messages(results)
    )
    return results.select(*MESSAGE_KEY, "route", "verdict")


def analysis_batch_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an analyzer report for each minute of the message log: whether any message was accepted and, if not, why.

    Every clock hour with at least one message is reported in full, so minutes with no messages also appear.
    """
    validated = validate_messages(read_messages(Warehouse(spark, data_dir)))
    batches = validated.groupBy(period_start("sent_at", MINUTE).alias("batch_start"))
    minute_counts = materialize(batches.agg(*verdict_counts()))
    all_minutes = (
        minute_counts.select(period_start("batch_start", HOUR).alias("hour_start"))
        .distinct()
        .selectExpr("hour_start", "explode(sequence(0, 59)) AS minutes")
        .selectExpr("hour_start + INTERVAL '1' MINUTE * minutes AS batch_start")
    )
    outcome_columns = batch_outcome()
    reports = (
        all_minutes.join(minute_counts, "batch_start", "left")
        .fillna(0)
        .withColumns(outcome_columns)
    )
    return Warehouse.for_output(spark, output_dir).replace(
        "analysis_reports",
        reports.select("batch_start", "accepted_count", *outcome_columns),
    )


def impute_sale_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute energy and emission classes for register sales, correlated within each city, as the analyzer does."""
    sales = read_messages(Warehouse(spark, data_dir)).filter(
        F.col("topic") == SALES_TOPIC
    )
    city_code_expr = "nullif(city_insee_code, '') AS city_insee_code"
    parsed = parse_object_messages(sales, "city_insee_code").selectExpr(
        *MESSAGE_KEY, city_code_expr
    )
    class_exprs = {
        "city_energy": city_default_energy_class(
            "energy_consumption", "city_insee_code"
        ),
        "city_ges": city_default_energy_class("ges", "city_insee_code"),
        "energy_consumption": sample_energy_class(
            "energy_consumption", "city_insee_code", *MESSAGE_KEY
        ),
        "ges": sample_energy_class("ges", "city_insee_code", *MESSAGE_KEY),
    }
    return parsed.withColumns(
        {
            name: when(isnotnull("city_insee_code"), col)
            for name, col in class_exprs.items()
        }
    )
