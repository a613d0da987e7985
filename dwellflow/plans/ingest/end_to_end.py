"""End-to-end pipelines from the sources to the ad table and its summaries.

To resume a pipeline, rerun it with the same output directory.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from dwellflow.functions.codes import energy_class_label
from dwellflow.functions.measures import is_positive, unit_price
from dwellflow.functions.times import moment, utc_now
from dwellflow.operators.sizing import as_lookup
from dwellflow.plans.api.changes import (
    API_ADS,
    ORIGINAL_ADS,
    RequestProcessor,
    ApiTable,
)
from dwellflow.plans.ingest.crawls import load_crawls
from dwellflow.plans.ingest.register import SENT_TABLE, publish_new_sales
from dwellflow.plans.ingest.scheduling import run_scheduler
from dwellflow.plans.market.summary import MARKET_SUMMARY, AdSummary
from dwellflow.session import run_concurrently
from dwellflow.sources.register import read_responses
from dwellflow.sources.run_log import build_run_report
from dwellflow.sources.schemas import (
    AD_FIELDS,
    AD_TABLE,
    CITY_TABLE,
    DERIVED_AD_FIELDS,
    DOCUMENT_TABLE,
    MARK_TABLE,
    REPORT_TABLE,
    REQUEST_TABLE,
)
from dwellflow.sources.sequence import IdSequence
from dwellflow.sources.topics import LISTINGS_TOPIC, SALES_TOPIC, Topics
from dwellflow.sources.warehouse import Warehouse
from dwellflow.streaming.analyzer import run_analyzer
from dwellflow.streaming.runner import AVAILABLE_NOW, StreamSettings

CYCLE_TABLE = "flow_cycles"
ORIGIN_SUMMARY_TABLE = "origin_summary"

_ORIGIN_KEY = ["origin", "cycle_no", "department_code", "is_rental", "energy_class"]
_CYCLE_SCHEMA = "cycle_no bigint, next_ad_id bigint"


def listings_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Schedule newly crawled documents, publish them as messages, run the analyzer and return the stored ads."""
    target = Warehouse.for_output(spark, output_dir)
    run_scheduler(Warehouse(spark, data_dir), target, _open_topics(target, stream))
    return (
        _analyze(target, stream)
        .filter(col("topic") == LISTINGS_TOPIC)
        .select(*AD_FIELDS, *DERIVED_AD_FIELDS)
    )


def register_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = AVAILABLE_NOW,
    harvests: Sequence[int] | None = None,
) -> DataFrame:
    """Clean newly harvested register records, publish them as messages, run the analyzer and return the stored ads."""
    data = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    publish_new_sales(
        read_responses(data, harvests), data, target, _open_topics(target, stream)
    )
    return (
        _analyze(target, stream)
        .filter(col("topic") == SALES_TOPIC)
        .select(*AD_FIELDS, *DERIVED_AD_FIELDS)
    )


def run_flow_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Run one incremental pipeline cycle over all new crawls, harvests and API requests, and refresh the summaries.

    Returns an ad summary by origin and ingestion cycle. A cycle with no new input leaves the ads unchanged.
    """
    pipeline = _Pipeline(
        Warehouse(spark, data_dir), Warehouse.for_output(spark, output_dir), stream
    )
    return pipeline.run_cycle(read_responses(pipeline.data), API_ADS)


def sources_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = AVAILABLE_NOW,
    backlog_until: str = "2025-07-04",
) -> DataFrame:
    """Run a backfill cycle and then an incremental cycle, and summarize the ads by origin and ingestion cycle.

    The backfill publishes the existing documents before any crawl can overwrite them, plus the harvests that ended
    before `backlog_until`. The incremental cycle processes the crawls, the remaining harvests and the API requests,
    which can only reference the warehouse's initial ads. Rerunning on the same directory adds one incremental cycle.
    """
    pipeline = _Pipeline(
        Warehouse(spark, data_dir), Warehouse.for_output(spark, output_dir), stream
    )
    responses = read_responses(pipeline.data)
    if not pipeline.store.has(CYCLE_TABLE):
        recent = (
            responses.filter(col("fetched_at") >= moment(backlog_until))
            .select("harvest_id")
            .distinct()
        )
        pipeline.run_cycle(
            responses.join(as_lookup(recent), "harvest_id", "left_anti"),
            called=None,
            with_crawls=False,
        )
    return pipeline.run_cycle(responses, ORIGINAL_ADS)


class _Pipeline:
    """Runs all stages on one warehouse. Each tracks its progress there, so an interrupted cycle is safe to rerun."""

    def __init__(self, data: Warehouse, target: Warehouse, stream: StreamSettings):
        self.data = data
        self._stream = replace(stream, interval=None)
        state_tables = [MARK_TABLE, SENT_TABLE, CYCLE_TABLE, REPORT_TABLE]
        self.store = target.starting_from(
            data, *API_ADS.with_outcomes, DOCUMENT_TABLE, CITY_TABLE, *state_tables
        )

    def run_cycle(
        self, responses: DataFrame, called: ApiTable | None, with_crawls: bool = True
    ) -> DataFrame:
        started_at = utc_now()
        store = self.store
        topics = _open_topics(self.store, self._stream)

        def publish_listings() -> None:
            if with_crawls:
                load_crawls(self.data, store)
            run_scheduler(store, store, topics)

        run_concurrently(
            store.spark,
            publish_listings,
            lambda: publish_new_sales(responses, self.data, store, topics),
        )
        _analyze(store, self._stream)
        if called:
            RequestProcessor(store, called).apply(self.data.read(REQUEST_TABLE))

        # Safe to collect: the table has only one row per completed cycle.
        bounds = [
            row.next_ad_id
            for row in store.read(CYCLE_TABLE, _CYCLE_SCHEMA, missing_ok=True).collect()
        ]
        summaries = (
            AdSummary(
                ORIGIN_SUMMARY_TABLE,
                _ORIGIN_KEY,
                partial(_origin_contributions, bounds),
            ),
            MARKET_SUMMARY,
        )
        by_origin, _ = run_concurrently(
            store.spark,
            *[partial(summary.refresh, store, store) for summary in summaries],
        )
        next_ad_id = IdSequence(store, AD_TABLE, "ad_id").reserve(
            0, label := f"cycle-{len(bounds) + 1}"
        )
        cycle_report = build_run_report(
            store.spark, started_at, cycle_no=len(bounds) + 1, next_ad_id=next_ad_id
        )
        store.append(CYCLE_TABLE, cycle_report, label)
        return by_origin.selectExpr(
            *_ORIGIN_KEY, "ad_count", "unit_price_sum / priced_count AS mean_unit_price"
        )


def _origin_contributions(cycle_ends: list[int], ads: DataFrame) -> DataFrame:
    """Return each ad's grouping keys and additive measures for the origin summary.

    Ad IDs increase monotonically, so the ID boundaries in `cycle_ends` determine which cycle added each ad.
    """
    origin = f"""CASE WHEN created_by IS NOT NULL THEN 'call' WHEN topic = '{SALES_TOPIC}' THEN 'register'
        WHEN topic IS NOT NULL THEN 'listing' ELSE 'stored' END"""
    bounds_sql = f"array({', '.join(f'{bound}L' for bound in cycle_ends)})"
    return ads.withColumn("origin", expr(origin)).select(
        "origin",
        expr(
            f"if(origin = 'stored', 0, 1 + size(filter({bounds_sql}, id -> id <= ad_id))) AS cycle_no"
        ),
        "department_code",
        "is_rental",
        when(col("is_imputed"), "drawn")
        .otherwise(energy_class_label("energy_consumption"))
        .alias("energy_class"),
        lit(1).alias("ad_count"),
        when(is_positive("price", "area"), 1).alias("priced_count"),
        when(is_positive("price", "area"), unit_price()).alias("unit_price_sum"),
    )


def _open_topics(target: Warehouse, stream: StreamSettings) -> Topics:
    return stream.open_topics(target, from_start=True)


def _analyze(target: Warehouse, stream: StreamSettings) -> DataFrame:
    return run_analyzer(
        _open_topics(target, stream).subscribe(stream.topics, stream.batch_limit),
        target,
        stream,
    )
