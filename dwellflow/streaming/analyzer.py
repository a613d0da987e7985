"""The main streaming job, which turns sale and listing messages into stored ads."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from dwellflow.functions.times import utc_now
from dwellflow.operators.ids import consecutive_ids
from dwellflow.operators.message_rules import (
    MESSAGE_AD_COLUMNS,
    REJECT_TABLE,
    VERDICT_COUNTS,
    build_accepted_ads,
    batch_outcome,
    validate_messages,
    rejected_messages,
    verdict_counts,
    drop_accepted_payloads,
)
from dwellflow.session import run_concurrently
from dwellflow.sources.parts import ADD
from dwellflow.sources.run_log import (
    ANALYSIS,
    to_report_rows,
    report_id_sequence,
    build_run_report,
)
from dwellflow.sources.schemas import (
    AD_TABLE,
    FULL_AD_SCHEMA,
    MESSAGE_KEY,
    REPORT_TABLE,
)
from dwellflow.sources.sequence import IdSequence
from dwellflow.sources.topics import SALES_TOPIC
from dwellflow.sources.warehouse import StagedWrite, Warehouse
from dwellflow.streaming.runner import (
    AVAILABLE_NOW,
    StreamSettings,
    await_streams,
    start_stream,
)


def analyze_ads_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = AVAILABLE_NOW,
    sales_topic: str = SALES_TOPIC,
    keep_sale_dates: bool = False,
) -> DataFrame:
    """Validate, filter and score sale and listing messages, store the accepted ads and report each micro-batch.

    Returns the stored ads with their source message keys. ``listed_at`` and ``listed_letters`` hold a listing's
    original values; they are null for sales, which get imputed energy ratings and, by default, the processing time.
    """
    target = Warehouse.for_output(spark, output_dir)
    ads = run_analyzer(
        stream.messages(spark, data_dir), target, stream, sales_topic, keep_sale_dates
    )
    return ads.selectExpr(
        *MESSAGE_KEY,
        "ad_id",
        "city_insee_code",
        "building_type",
        "is_rental",
        "price",
        "area",
        "rooms_count",
        "latitude",
        "longitude",
        "price_per_m2",
        "if(is_imputed, NULL, publication_date) AS listed_at",
        "if(is_imputed, NULL, concat(energy_consumption, ges)) AS listed_letters",
        "energy_consumption",
        "ges",
        "energy_consumption_score",
        "ges_score",
    )


def run_analyzer(
    messages: DataFrame,
    target: Warehouse,
    settings: StreamSettings = AVAILABLE_NOW,
    sales_topic: str = SALES_TOPIC,
    keep_sale_dates: bool = False,
) -> DataFrame:
    """Run the analyzer until it terminates and return the ads in `target` that came from messages."""
    await_streams(
        start_analyzer(messages, target, settings, sales_topic, keep_sale_dates)
    )
    return target.read(AD_TABLE, FULL_AD_SCHEMA, missing_ok=True).filter(
        "topic IS NOT NULL"
    )


def start_analyzer(
    messages: DataFrame,
    target: Warehouse,
    settings: StreamSettings,
    sales_topic: str = SALES_TOPIC,
    keep_sale_dates: bool = False,
) -> StreamingQuery:
    """Start the streaming query that analyzes messages and writes the results to `target`."""
    validated = drop_accepted_payloads(validate_messages(messages, sales_topic))
    return start_stream(
        validated, "analyzer", target, settings, AnalyzerSink(target, keep_sale_dates)
    )


class AnalyzerSink:
    """Writes one micro-batch of validated messages: its ads, its rejected messages and, last, its report.

    Each write is idempotent per batch, so a replay completes only what an interrupted run left unfinished. The three
    are staged concurrently, so the reported duration covers only reading and validation. IDs come from the table's
    sequence, which other jobs may use concurrently. A partition recomputed after executor loss contains the same
    messages and therefore gets the same ID range.
    """

    def __init__(self, target: Warehouse, keep_sale_dates: bool = False) -> None:
        self._target = target
        self._keep_sale_dates = keep_sale_dates
        self._ad_ids = IdSequence(target, AD_TABLE, "ad_id")
        self._report_ids = report_id_sequence(target)

    def __call__(self, batch: DataFrame, label: str) -> None:
        started_at = utc_now()
        batch.persist()
        try:
            # One row per partition.
            partition_counts = (
                batch.groupBy(spark_partition_id().alias("partition"))
                .agg(*verdict_counts())
                .collect()
            )
            counts = {
                name: sum(row[name] for row in partition_counts)
                for name in VERDICT_COUNTS
            }
            report = build_run_report(batch.sparkSession, started_at, **counts)
            staged_writes = run_concurrently(
                batch.sparkSession,
                lambda: self._draft_ads(
                    build_accepted_ads(batch, started_at, self._keep_sale_dates),
                    partition_counts,
                    label,
                ),
                lambda: self._target.draft(
                    REJECT_TABLE, rejected_messages(batch), label
                ),
                lambda: self._draft_report(report.withColumns(batch_outcome()), label),
            )
        finally:
            batch.unpersist()
        for staged in staged_writes:
            self._target.publish(staged, ADD)

    def _draft_ads(
        self, ads: DataFrame, partition_counts: list[Row], label: str
    ) -> StagedWrite:
        sizes = {row.partition: row.accepted_count for row in partition_counts}
        first_id = (
            0
            if self._target.holds(AD_TABLE, label)
            else self._ad_ids.reserve(sum(sizes.values()), label)
        )
        ads_with_ids = ads.withColumn("ad_id", consecutive_ids(sizes, first_id))
        return self._target.draft(
            AD_TABLE, ads_with_ids.selectExpr("ad_id", *MESSAGE_AD_COLUMNS), label
        )

    def _draft_report(self, report: DataFrame, label: str) -> StagedWrite:
        report_with_id = report.selectExpr(
            f"{self._report_ids.reserve(1, label)}L AS report_id", "*"
        )
        return self._target.draft(
            REPORT_TABLE, to_report_rows(report_with_id, ANALYSIS), label
        )
