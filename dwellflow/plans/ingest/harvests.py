"""Reports on sales register harvests: request counts, failures and record volumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit

from dwellflow.functions.codes import coalesce_unknown
from dwellflow.operators.lineage import materialize
from dwellflow.sources.register import (
    COMMUNES,
    MUTATIONS,
    SECTIONS,
    valid_responses,
    read_responses,
    listed_codes,
    sale_records,
    departments_to_harvest,
    with_parsed_documents,
)
from dwellflow.sources.warehouse import Warehouse

# The composite key that identifies a request across retries.
_REQUEST_KEY_EXPRS = {
    "harvest_id": "harvest_id",
    "request_kind": "request_kind",
    "place_code": f"if(request_kind = '{COMMUNES}', department_code, commune_code)",
    "section_key": f"if(request_kind = '{MUTATIONS}', section_key, '')",
}
_BRANCH_KEY = list(_REQUEST_KEY_EXPRS)
_BRANCH_COLUMNS = [f"{sql} AS {name}" for name, sql in _REQUEST_KEY_EXPRS.items()]


def harvest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests, retries and throttled attempts of each harvest, to help tune the request rate.

    A request counts as unanswered if none of its attempts returned HTTP 200. Response bodies are not read.
    """
    return (
        read_responses(Warehouse(spark, data_dir))
        .selectExpr(*_BRANCH_COLUMNS, "http_status", "fetched_at")
        .groupBy(*_BRANCH_KEY)
        .agg(
            count("*").alias("attempts"),
            count_if(col("http_status") == 429).alias("throttled"),
            count_if(col("http_status") == 200).alias("answers"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
        )
        .groupBy("harvest_id", "request_kind")
        .agg(
            count("*").alias("request_count"),
            count_if(col("attempts") > 1).alias("retried_count"),
            count_if(col("answers") == 0).alias("unanswered_count"),
            F.sum("attempts").alias("attempt_count"),
            (F.sum("throttled") / F.sum("attempts")).alias("throttled_share"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
        )
    )


def register_failed_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the departments, communes and sections that a harvest failed to fetch, with the cause, for retrying."""
    data = Warehouse(spark, data_dir)
    attempts = materialize(
        with_parsed_documents(read_responses(data))
        .withColumn("listed", listed_codes())
        .selectExpr(*_BRANCH_COLUMNS, "response_id", "http_status", "is_good", "listed")
    )
    departments = departments_to_harvest(data).withColumnRenamed(
        "department_code", "place_code"
    )
    department_attempts = attempts.filter(f"request_kind = '{COMMUNES}'").join(
        departments, "place_code", "left_semi"
    )
    communes = department_attempts.filter("is_good").selectExpr(
        "harvest_id", f"'{SECTIONS}'", "explode(listed)", "''"
    )
    communes = communes.toDF(*_BRANCH_KEY).distinct()
    commune_responses = attempts.filter("is_good").join(
        communes, _BRANCH_KEY, "left_semi"
    )
    sections = commune_responses.selectExpr(
        "harvest_id", f"'{MUTATIONS}'", "place_code", "explode(listed)"
    )
    expected_requests = (
        department_attempts.select(*_BRANCH_KEY)
        .union(communes)
        .union(sections)
        .distinct()
    )

    outcomes = attempts.groupBy(*_BRANCH_KEY).agg(
        count("*").alias("attempt_count"),
        bool_or("is_good").alias("succeeded"),
        expr("max_by(http_status, response_id) AS last_status"),
    )
    cause = """CASE WHEN attempt_count IS NULL THEN 'not_landed' WHEN last_status = 429 THEN 'throttled'
        WHEN last_status = 404 THEN 'not_found' WHEN last_status = 200 THEN 'bad_body' ELSE 'failed' END"""
    return (
        expected_requests.join(outcomes, _BRANCH_KEY, "left")
        .filter("succeeded IS NOT TRUE")
        .selectExpr(
            "harvest_id",
            "request_kind",
            f"if(request_kind = '{MUTATIONS}', concat(place_code, '/', section_key), place_code) AS branch_code",
            "coalesce(attempt_count, 0) AS attempt_count",
            f"{cause} AS cause",
        )
    )


def register_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count harvested responses, records and parseable records per section, commune and department, and in total."""
    keys = ["department_code", "commune_code", "section_key"]
    responses = valid_responses(read_responses(Warehouse(spark, data_dir)), MUTATIONS)
    count_exprs = {
        "response_count": "count_if(record_no = 1)",
        "record_count": "count_if(record_no > 1)",
        "clean_count": "count_if(record_no > 1 AND is_readable)",
    }
    section_counts = materialize(
        sale_records(responses, keys, ["is_readable"], lead_with_blank=True)
        .groupBy(*[coalesce_unknown(key).alias(key) for key in keys])
        .agg(*[expr(f"{sql} AS {name}") for name, sql in count_exprs.items()])
    )
    sum_exprs = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_exprs]
    rollup_level = expr(
        "elt(bit_count(grouping_id()) + 1, 'section', 'commune', 'department') AS rollup_level"
    )
    subtotals = section_counts.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        rollup_level, *sum_exprs
    )
    # Aggregate the grand total separately so that its row exists even when the input is empty.
    grand_total = section_counts.agg(lit("total").alias("rollup_level"), *sum_exprs)
    rollup = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return rollup.fillna("all", keys).select("rollup_level", *keys, *count_exprs)
