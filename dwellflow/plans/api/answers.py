"""Bulk processing of write and single-record read requests, with the same responses as sequential execution."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dwellflow.plans.api.changes import API_ADS, API_REPORTS, RequestProcessor, ApiTable
from dwellflow.plans.api.place_changes import (
    PLACE_OUTCOME_TABLE,
    PLACE_TABLES,
    apply_place_requests,
)
from dwellflow.plans.api.validation import INVALID, KEY_CLASH, NOT_FOUND
from dwellflow.session import run_concurrently
from dwellflow.sources.schemas import REQUEST_TABLE
from dwellflow.sources.warehouse import Warehouse

_HTTP_STATUS = f"""CASE outcome WHEN '{INVALID}' THEN 422 WHEN '{NOT_FOUND}' THEN 404 WHEN '{KEY_CLASH}' THEN 500
    ELSE CASE http_method WHEN 'POST' THEN 201 WHEN 'DELETE' THEN 204 ELSE 200 END END AS http_status"""


def process_api_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all new requests and return each one's HTTP status and resulting row state, including generated ids.

    Ads and reports created by a request cannot be referenced by other requests, which were issued without knowing
    those ids. The three outcome tables store the full rows, and later runs preserve all earlier responses.
    """
    source = Warehouse(spark, data_dir)
    tables = [
        *API_ADS.with_outcomes,
        *API_REPORTS.with_outcomes,
        *PLACE_TABLES,
        PLACE_OUTCOME_TABLE,
    ]
    target = Warehouse.for_output(spark, output_dir).starting_from(source, *tables)
    requests = source.read(REQUEST_TABLE)

    def read_responses(outcome_table: str, *fields: str) -> DataFrame:
        return target.read(outcome_table).selectExpr(
            "request_id", _HTTP_STATUS, *[f"result.{name}" for name in fields]
        )

    def process_table(table: ApiTable, response_field: str) -> DataFrame:
        RequestProcessor(target, replace(table, reachable="created_by IS NULL")).apply(
            requests, with_reads=True
        )
        return read_responses(
            table.outcome_table,
            f"{table.key[0]} AS row_id",
            "inserted_at",
            response_field,
        )

    def process_places() -> DataFrame:
        apply_place_requests(target, requests, with_reads=True)
        return read_responses(PLACE_OUTCOME_TABLE, "geo_code", "place_name")

    responses = run_concurrently(
        spark,
        lambda: process_table(API_ADS, "price"),
        lambda: process_table(API_REPORTS, "success"),
        process_places,
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), responses
    )
