"""Impact of the analyzer's rules: message rejection causes and bias from randomly imputed energy classes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, expr, when

from dwellflow.functions.codes import BASELINE_ENERGY_CLASS
from dwellflow.functions.measures import is_priced_home, log_unit_price
from dwellflow.functions.times import utc_now
from dwellflow.operators.message_rules import (
    ACCEPTANCE_RULES,
    FORMAT_RULES,
    LISTING,
    SALE,
    build_accepted_ads,
    validate_messages,
    parse_payloads,
)
from dwellflow.sources.topics import read_messages
from dwellflow.sources.warehouse import Warehouse


def rejection_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages by route, field and validation error to help prioritise fixes.

    Field errors are ``missing``, ``malformed`` or, for sales, ``implausible``. Errors on the whole ``payload`` are
    ``not_json`` or ``not_an_object``. A message is counted once per error; ``sole_cause_count`` counts messages
    with no other error, which would be accepted if this one were fixed.
    """
    causes_sql = f"""CASE WHEN NOT is_object
        THEN array(struct('payload' AS field_name, if(is_json, 'not_an_object', 'not_json') AS fault))
        WHEN route = '{SALE}' THEN {_field_errors_sql(SALE)} ELSE {_field_errors_sql(LISTING)} END"""
    messages = (
        parse_payloads(read_messages(Warehouse(spark, data_dir)))
        .withColumn(
            "raw_listed_at",
            expr("coalesce(nullif(raw_last_seen, ''), raw_publication_date)"),
        )
        .selectExpr(
            "route",
            "sent_at",
            f"filter({causes_sql}, cause -> cause.fault IS NOT NULL) AS causes",
        )
    )
    return (
        messages.selectExpr(
            "route", "sent_at", "size(causes) = 1 AS is_sole", "inline_outer(causes)"
        )
        .filter("fault IS NOT NULL")
        .groupBy("route", "field_name", "fault")
        .agg(
            count("*").alias("message_count"),
            count_if("is_sole").alias("sole_cause_count"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def imputed_class_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much random class imputation for register sales attenuates price gaps between energy classes.

    For each transaction type and class, ``stated_ratio`` is the geometric mean price per square metre relative to
    class D, using only listings with a reported class. ``mixed_ratio`` also includes sales with an imputed class,
    as the dashboards do by default.
    """
    homes = build_accepted_ads(
        validate_messages(read_messages(Warehouse(spark, data_dir))), utc_now()
    ).filter(is_priced_home())
    class_stats = homes.groupBy("is_rental", "energy_consumption").agg(
        count_if(~col("is_imputed")).alias("stated_count"),
        count_if("is_imputed").alias("drawn_count"),
        avg(when(~col("is_imputed"), log_unit_price())).alias("stated_level"),
        avg(log_unit_price()).alias("mixed_level"),
    )
    is_baseline = col("energy_consumption") == BASELINE_ENERGY_CLASS
    window = Window.partitionBy("is_rental")
    ratios = {
        f"{prefix}_ratio": exp(
            mean_log_price - F.max(when(is_baseline, mean_log_price)).over(window)
        )
        for prefix, mean_log_price in (
            ("stated", col("stated_level")),
            ("mixed", col("mixed_level")),
        )
    }
    return class_stats.withColumns(ratios).drop("stated_level", "mixed_level")


def _field_errors_sql(route: str) -> str:
    """Build a SQL array pairing each of the route's fields with its validation error, or null if valid."""
    error_exprs = [
        f"""struct('{name}' AS field_name, CASE WHEN ({format_rule}) AND ({ACCEPTANCE_RULES[route].get(name, "true")})
        THEN NULL WHEN raw_{name} IS NULL THEN 'missing' WHEN {format_rule} THEN 'implausible' ELSE 'malformed'
        END AS fault)"""
        for name, format_rule in FORMAT_RULES[route].items()
    ]
    return f"array({', '.join(error_exprs)})"
