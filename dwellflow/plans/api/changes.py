"""Merge create, update and delete requests into a table with generated ids. Cost scales with the affected rows.

Requests are not replayed one by one. A row takes the body of each valid update until its first delete removes it;
both follow from one aggregation, however many requests target the same row. Each request's outcome and resulting row
are recorded in a journal, and journaled requests are skipped, which makes reruns idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from dwellflow.functions.measures import price_per_m2, with_energy_class_scores
from dwellflow.operators.lineage import materialize, measure
from dwellflow.operators.ordering import OrderedGroups, nearest, with_row_number
from dwellflow.operators.sizing import as_lookup, broadcast_if_fits
from dwellflow.plans.api.validation import (
    ADS,
    REQUEST_ORDER,
    DONE,
    INVALID,
    IS_CREATION,
    NOT_FOUND,
    OUTCOME_COLUMNS,
    REPORT_KIND,
    REPORTS,
    body_fields,
    validate_requests,
)
from dwellflow.session import run_concurrently
from dwellflow.sources.journal import Journal
from dwellflow.sources.parts import with_tombstones
from dwellflow.sources.schemas import (
    AD_FIELDS,
    AD_TABLE,
    DERIVED_AD_FIELDS,
    FULL_AD_SCHEMA,
    FULL_REPORT_SCHEMA,
    REPORT_TABLE,
    REQUEST_TABLE,
)
from dwellflow.sources.sequence import IdSequence
from dwellflow.sources.warehouse import Warehouse

_ORDER = ["received_at", "request_id"]


@dataclass(frozen=True)
class ApiTable:
    """A table written through the API. Requests match a row on `key` (id column first) and set all its `fields`."""

    name: str
    schema: str
    outcome_table: str
    resources: Sequence[str]
    key: list[str]
    fields: Sequence[str]
    derive: Callable[[DataFrame], DataFrame] = lambda df: df
    """Adds derived columns to created and updated rows."""
    reachable: str = "true"
    """SQL predicate selecting the stored rows that a request can target."""

    @property
    def with_outcomes(self) -> tuple[str, str]:
        """Names of the table and its journal. Copy them together, or requests will be reapplied at the destination."""
        return self.name, self.outcome_table


def _with_derived_ad_columns(
    ads: DataFrame, refresh_unit_prices: bool = False
) -> DataFrame:
    should_recompute = lit(refresh_unit_prices) | (col("last_change") == "created")
    unit_price = when(should_recompute, price_per_m2()).otherwise(col("price_per_m2"))
    return with_energy_class_scores(ads).withColumns(
        {"price_per_m2": unit_price, "is_imputed": lit(False)}
    )


API_ADS = ApiTable(
    AD_TABLE,
    FULL_AD_SCHEMA,
    "ad_call_outcomes",
    [ADS],
    ["ad_id"],
    AD_FIELDS,
    _with_derived_ad_columns,
)
API_REPORTS = ApiTable(
    REPORT_TABLE,
    FULL_REPORT_SCHEMA,
    "report_call_outcomes",
    REPORTS,
    ["report_id", "report_kind"],
    body_fields(REPORTS),
)
# For requests logged before any new id was assigned, which can only refer to the ads originally in the table.
ORIGINAL_ADS = replace(API_ADS, reachable="topic IS NULL AND created_by IS NULL")


def apply_ad_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    refresh_unit_prices: bool = False,
) -> DataFrame:
    """Validate and merge new write requests into the ad table, assigning ids and computing derived columns.

    An update recomputes the scores but keeps the original price per square metre, unless `refresh_unit_prices`
    is set. ``ad_call_outcomes`` records each request's rejection reason, or its resulting ad and id.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir).starting_from(
        source, *API_ADS.with_outcomes
    )
    table = replace(
        API_ADS,
        derive=partial(
            _with_derived_ad_columns, refresh_unit_prices=refresh_unit_prices
        ),
    )
    RequestProcessor(target, table).apply(source.read(REQUEST_TABLE))
    ads = with_energy_class_scores(_read_stored_rows(target, table)).fillna(
        {"last_change": "none"}
    )
    return ads.select(
        "ad_id", *AD_FIELDS, *DERIVED_AD_FIELDS, "inserted_at", "last_change"
    )


def apply_report_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new create, update and delete requests for run reports into the monitoring table.

    A request only matches reports of its own kind. ``report_call_outcomes`` records each request's outcome.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir).starting_from(
        source, *API_REPORTS.with_outcomes
    )
    RequestProcessor(target, API_REPORTS).apply(source.read(REQUEST_TABLE))
    reports = _read_stored_rows(target, API_REPORTS).fillna({"last_change": "none"})
    return reports.select(
        *reports.columns[: reports.columns.index("inserted_at") + 1], "last_change"
    )


class RequestProcessor:
    """Applies batches of requests to one table, which other jobs may be appending to.

    Created rows get the next ids in request order and are not visible to requests in the same batch. A late-arriving
    update leaves the row unchanged if a newer update has already been applied to it.
    """

    def __init__(self, store: Warehouse, table: ApiTable):
        self._store = store
        self._table = table
        self._id = table.key[0]
        self._journal = Journal(
            store, table.outcome_table, ["request_id"], self._carry_out, table.name
        )

    def apply(
        self, requests: DataFrame, with_reads: bool = False, among: str = "true"
    ) -> None:
        """Apply unprocessed write requests; `with_reads` also answers single-row reads as of their request time."""
        is_read = f"{with_reads} AND http_method = 'GET' AND {self._id} IS NOT NULL"
        pending = self._journal.unseen(
            requests.filter(col("resource_name").isin(*self._table.resources)), among
        )
        (validated, metrics), id_sequence = run_concurrently(
            self._store.spark,
            lambda: validate_requests(pending, self._table.resources, is_read),
            lambda: self._ids,
        )
        if metrics["rows"] or not self._store.has(self._table.outcome_table):
            first_id = id_sequence.reserve(metrics["creations"], metrics["digest"])
            outcomes = self._outcomes(
                validated.selectExpr("*", f"{REPORT_KIND} AS report_kind"), first_id
            )
            outcomes = (
                self._with_read_rows(materialize(outcomes)) if with_reads else outcomes
            )
            self._journal.record(outcomes.select(*OUTCOME_COLUMNS, self._id, "result"))

    @cached_property
    def _ids(self) -> IdSequence:
        return IdSequence(self._store, self._table.name, self._id)

    def _outcomes(self, requests: DataFrame, first_id: int) -> DataFrame:
        """Return each request with its ``outcome``, the ``stored`` row from before the batch and the ``result`` row."""
        stored = _read_stored_rows(self._store, self._table)
        key = self._table.key
        matched, created = run_concurrently(
            self._store.spark,
            lambda: self._named_rows(requests, stored),
            lambda: with_row_number(
                requests.filter(IS_CREATION).drop(self._id),
                [],
                _ORDER,
                self._id,
                first_id,
            ),
        )
        outcome = f"""CASE WHEN NOT is_valid THEN '{INVALID}' WHEN http_method = 'POST' THEN '{DONE}'
            WHEN stored IS NULL OR {REQUEST_ORDER} > deleted_in THEN '{NOT_FOUND}' ELSE '{DONE}' END"""
        column_exprs = {
            name: f"stored.{name}"
            for name in stored.drop(*key, *self._table.fields).columns
        } | {
            "outcome": outcome,
            "inserted_at": "if(stored IS NULL, received_at, stored.inserted_at)",
            "last_change": "if(stored IS NULL, 'created', 'updated')",
            "created_by": "if(stored IS NULL, request_id, stored.created_by)",
            "changed_in": REQUEST_ORDER,
        }
        result = f"""CASE WHEN outcome <> '{DONE}' OR http_method NOT IN ('POST', 'PUT') THEN NULL
            WHEN changed_in < stored.changed_in THEN stored ELSE struct({", ".join(stored.columns)}) END"""
        return (
            requests.filter(f"NOT ({IS_CREATION})")
            .join(matched, key, "left")
            .unionByName(created, allowMissingColumns=True)
            .withColumns({name: expr(sql) for name, sql in column_exprs.items()})
            .transform(self._table.derive)
            .selectExpr(*OUTCOME_COLUMNS, *key, "stored", f"{result} AS result")
        )

    def _named_rows(self, requests: DataFrame, stored: DataFrame) -> DataFrame:
        """Return the stored rows that valid requests target, each with its first delete. The table is not shuffled."""
        keys, metrics = measure(
            requests.filter(
                f"is_valid AND http_method <> 'POST' AND {self._id} IS NOT NULL"
            )
            .groupBy(*self._table.key)
            .agg(
                expr(
                    f"min(if(http_method = 'DELETE', {REQUEST_ORDER}, NULL)) AS deleted_in"
                )
            ),
            least=f"min({self._id})",
            greatest=f"max({self._id})",
        )
        in_range = stored.filter(
            col(self._id).between(metrics["least"], metrics["greatest"])
        )
        matched = in_range.filter(self._table.reachable).join(
            broadcast_if_fits(keys, metrics["bytes"]), self._table.key
        )
        return as_lookup(
            matched.select(*keys.columns, struct(*stored.columns).alias("stored"))
        )

    def _with_read_rows(self, outcomes: DataFrame) -> DataFrame:
        history = OrderedGroups.of(outcomes, self._table.key, _ORDER).scan(
            before={"latest": nearest("result")}
        )
        read_result = f"if(http_method = 'GET' AND outcome = '{DONE}', coalesce(latest, stored), result)"
        return history.rows.withColumn("result", expr(read_result))

    def _carry_out(self, outcomes: DataFrame, label: str) -> None:
        successful = outcomes.filter(f"outcome = '{DONE}'")
        changes_by_id = successful.filter("http_method IN ('PUT', 'DELETE')").groupBy(
            self._id
        )
        latest_changes = changes_by_id.agg(
            expr(f"max_by(result, {REQUEST_ORDER}) AS result")
        )
        results = (
            successful.filter("http_method = 'POST'")
            .select("result")
            .union(latest_changes.select("result"))
        )
        upserts = results.filter("result IS NOT NULL").select("result.*")
        self._store.edit(
            self._table.name,
            with_tombstones(upserts, latest_changes.select(self._id)),
            label,
        )


def _read_stored_rows(store: Warehouse, table: ApiTable) -> DataFrame:
    df = store.read(table.name, table.schema, missing_ok=True)
    if table.name != AD_TABLE:
        return df
    # Ads written by a request store their original price per square metre; derive it for the others.
    original_unit_price = when(isnull("last_change"), price_per_m2()).otherwise(
        col("price_per_m2")
    )
    return df.withColumn("price_per_m2", original_unit_price)
