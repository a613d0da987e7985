"""Load crawler events into the document store and build fetch reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    lag,
    lit,
    lower,
    struct,
    when,
)

from dwellflow.functions.codes import portal_type_name
from dwellflow.functions.draws import digest
from dwellflow.functions.measures import is_finite
from dwellflow.functions.times import seconds_between
from dwellflow.operators.ids import next_id, with_consecutive_ids
from dwellflow.operators.lineage import materialize, measure
from dwellflow.operators.ordering import with_row_number
from dwellflow.operators.sizing import as_lookup, broadcast_if_fits
from dwellflow.session import run_concurrently
from dwellflow.sources.parts import ADD, with_tombstones
from dwellflow.sources.run_log import (
    FETCH_TYPES,
    FETCHING,
    to_report_rows,
    report_id_sequence,
)
from dwellflow.sources.schemas import (
    CRAWL_TABLE,
    DOCUMENT_TABLE,
    FULL_REPORT_SCHEMA,
    OFFER_FIELDS,
    REPORT_TABLE,
    TABLES,
)
from dwellflow.sources.warehouse import Warehouse

LOADED_TABLE = "loaded_crawls"

_LOADED_SCHEMA = "source_id string, run_id bigint, offer_count bigint"
_IS_OFFER = "event_kind = 'item' AND ad_item IS NOT NULL"
_RUN_KEY = ["source_id", "run_id"]
_OFFER_KEY = [
    "city_insee_code",
    "is_rent",
    "area",
    "rooms_count",
    "latitude",
    "longitude",
]


def store_crawl_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load crawled items into the document store, treating each run as a full refresh of its source.

    Only the most recently started run is loaded, and it replaces the source's documents even if empty or unfinished.
    Closed runs are reported. Returns the stored documents, flattened, with ``is_new`` set on the crawled ones.
    """
    data = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir).starting_from(data, DOCUMENT_TABLE)
    load_crawls(data, target)
    documents = target.read(
        DOCUMENT_TABLE, f"{TABLES[DOCUMENT_TABLE]}, run_id bigint", missing_ok=True
    )
    return documents.selectExpr(
        "source_id", "last_seen", "property_ad_data.*", "run_id IS NOT NULL AS is_new"
    )


def load_crawls(data: Warehouse, target: Warehouse) -> None:
    """Overwrite documents only for sources whose latest run is new or has gained offers since it was loaded."""
    events = data.read(CRAWL_TABLE)
    runs, first_id = run_concurrently(
        data.spark,
        lambda: materialize(
            _aggregate_runs(events, expr(f"count_if({_IS_OFFER}) AS offer_count"))
        ),
        lambda: next_id(target.read(DOCUMENT_TABLE, missing_ok=True), "doc_id"),
    )

    def overwrite_documents() -> None:
        latest_runs = runs.groupBy("source_id").agg(
            expr("max(struct(started_at, run_id, offer_count)) AS last")
        )
        loaded = target.read(LOADED_TABLE, _LOADED_SCHEMA, missing_ok=True)
        pending, stats = measure(
            latest_runs.select("source_id", "last.run_id", "last.offer_count").subtract(
                loaded
            )
        )
        if stats["rows"]:
            items = events.filter(_IS_OFFER).join(
                broadcast_if_fits(pending, stats["bytes"]), _RUN_KEY, "left_semi"
            )
            documents = with_consecutive_ids(
                items.select(*_document_columns(), "run_id"), "doc_id", first_id
            )
            _, staged_load_log = run_concurrently(
                data.spark,
                lambda: target.edit(
                    DOCUMENT_TABLE,
                    with_tombstones(documents, pending.select("source_id")),
                ),
                lambda: target.draft(LOADED_TABLE, pending, None),
            )
            target.publish(staged_load_log, ADD)

    run_concurrently(
        data.spark,
        overwrite_documents,
        lambda: _append_new_reports(target, _build_fetch_reports(runs)),
    )


def fetch_run_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each finished crawl's item count, duration and success, and append new reports to the monitoring table."""
    reports = materialize(
        _build_fetch_reports(
            _aggregate_runs(Warehouse(spark, data_dir).read(CRAWL_TABLE))
        )
    )
    _append_new_reports(Warehouse.for_output(spark, output_dir), reports)
    return reports


def crawl_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers added, removed, retained or repriced between consecutive completed, non-empty crawls.

    The document store keeps no history, as every run overwrites its source's documents. Offers are matched
    on location, transaction type, area and room count.
    """
    events = Warehouse(spark, data_dir).read(CRAWL_TABLE)
    run_window = Window.partitionBy("source_id").orderBy("started_at", "run_id")
    # Emit two rows per comparison so the join picks up offers from both the current and the previous run.
    comparison_runs = (
        _aggregate_runs(events, expr(f"bool_or({_IS_OFFER}) AS has_offers"))
        .filter("has_offers AND ended_at IS NOT NULL")
        .withColumn("previous_run_id", lag("run_id").over(run_window))
        .filter("previous_run_id IS NOT NULL")
        .selectExpr(
            "source_id",
            "run_id AS compared_run_id",
            "previous_run_id",
            "stack(2, run_id, true, previous_run_id, false) AS (run_id, is_current)",
        )
    )
    return (
        events.filter(_IS_OFFER)
        .select(*_RUN_KEY, "ad_item.*")
        .withColumn("price", when(is_finite("price"), col("price")))
        .join(as_lookup(comparison_runs), _RUN_KEY)
        .groupBy(
            "source_id",
            col("compared_run_id").alias("run_id"),
            "previous_run_id",
            *_OFFER_KEY,
        )
        .agg(
            bool_or("is_current").alias("is_offered"),
            expr("bool_or(NOT is_current) AS was_offered"),
            expr("min(if(is_current, price, NULL)) AS price"),
            expr("min(if(is_current, NULL, price)) AS previous_price"),
        )
        .groupBy(*_RUN_KEY, "previous_run_id")
        .agg(
            expr("count_if(NOT was_offered) AS new_count"),
            expr("count_if(NOT is_offered) AS gone_count"),
            expr("count_if(is_offered AND was_offered) AS kept_count"),
            expr("count_if(price < previous_price) AS cheaper_count"),
            expr("count_if(price > previous_price) AS dearer_count"),
        )
    )


def portal_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each portal's labels with their mapped building type, to detect new labels that default to OTHER."""
    label_counts = materialize(
        Warehouse(spark, data_dir)
        .read(CRAWL_TABLE)
        .filter(_IS_OFFER)
        .groupBy("source_id", lower("ad_item.type_label").alias("type_label"))
        .agg(count("*").alias("item_count"), F.min("event_time").alias("first_seen_at"))
    )
    source_totals = label_counts.groupBy("source_id").agg(
        F.sum("item_count").alias("source_items")
    )
    return label_counts.join(source_totals, "source_id").select(
        "source_id",
        "type_label",
        portal_type_name("type_label").alias("building_type"),
        "item_count",
        (col("item_count") / col("source_items")).alias("source_share"),
        "first_seen_at",
    )


def _aggregate_runs(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    return events.groupBy(*_RUN_KEY).agg(
        F.min("event_time").alias("started_at"),
        expr("max(if(event_kind = 'closed', event_time, NULL)) AS ended_at"),
        expr("count_if(event_kind = 'item') AS item_processed_count"),
        *extra_aggs,
    )


def _document_columns() -> list[Column]:
    building_type = portal_type_name("ad_item.type_label").alias("building_type")
    offer = struct(building_type, *[col(f"ad_item.{name}") for name in OFFER_FIELDS])
    return [
        col("source_id"),
        offer.alias("property_ad_data"),
        col("event_time").alias("last_seen"),
    ]


def _build_fetch_reports(runs: DataFrame) -> DataFrame:
    return runs.filter("ended_at IS NOT NULL").select(
        col("source_id").alias("source_name"),
        "run_id",
        lit(FETCH_TYPES["SCRAP"]).alias("fetch_type"),
        expr("item_processed_count > 0 AS success"),
        "started_at",
        "ended_at",
        seconds_between("started_at", "ended_at").alias("duration_in_seconds"),
        "item_processed_count",
    )


def _append_new_reports(target: Warehouse, reports: DataFrame) -> None:
    """Append reports for runs that are not yet in the monitoring table."""
    existing = target.read(REPORT_TABLE, FULL_REPORT_SCHEMA, missing_ok=True).filter(
        f"report_kind = '{FETCHING}'"
    )
    join_keys = ["source_name", "run_id"]
    new_reports, stats = measure(
        reports.join(existing, join_keys, "left_anti"), digest=digest(*join_keys)
    )
    if stats["rows"]:
        first_id = report_id_sequence(target).reserve(stats["rows"], stats["digest"])
        reports_with_ids = with_row_number(
            new_reports, [], ["ended_at", *join_keys], "report_id", first_id
        )
        target.append(REPORT_TABLE, to_report_rows(reports_with_ids, FETCHING))
