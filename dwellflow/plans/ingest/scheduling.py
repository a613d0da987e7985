"""Incremental scheduler that publishes documents newer than each source's high watermark."""

from collections.abc import Mapping
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, from_json, inline, lit

from dwellflow.functions.draws import digest
from dwellflow.functions.json_values import to_json_object
from dwellflow.functions.times import moment, utc_now
from dwellflow.operators.lineage import measure
from dwellflow.operators.sizing import as_lookup
from dwellflow.session import run_concurrently
from dwellflow.sources.parts import ADD, FULL
from dwellflow.sources.run_log import (
    SCHEDULING,
    to_report_rows,
    report_id_sequence,
    build_run_report,
)
from dwellflow.sources.schemas import (
    DOCUMENT_TABLE,
    MARK_TABLE,
    OFFER_COLUMNS,
    REPORT_TABLE,
    TABLES,
)
from dwellflow.sources.topics import LISTINGS_TOPIC, Topics, open_topics
from dwellflow.sources.warehouse import Warehouse

QUARANTINE_TABLE = "unschedulable_documents"

_IS_DUE = "last_seen IS NOT NULL AND (old_mark IS NULL OR last_seen > old_mark)"
_LISTING_MESSAGE_SCHEMA = (
    f"source_id string, last_seen string, building_type string, {OFFER_COLUMNS}"
)


class ScheduledBatch(NamedTuple):
    """The messages to publish in one run and the resulting watermarks."""

    messages: DataFrame
    size: int
    label: str
    new_marks: DataFrame


def schedule_new_ads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = LISTINGS_TOPIC,
    brokers: str | None = None,
    kafka_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish documents newer than their source's watermark as flat JSON messages, then advance the watermarks.

    Runs once; call it every few minutes with the same `output_dir`. Returns this run's messages, decoded.
    """
    target = Warehouse.for_output(spark, output_dir)
    sent = run_scheduler(
        Warehouse(spark, data_dir),
        target,
        open_topics(target, brokers, kafka_options),
        topic,
    )
    decoded = sent.select(
        lit(topic).alias("topic"),
        inline(array(from_json("payload", _LISTING_MESSAGE_SCHEMA))),
    )
    return decoded.withColumn("last_seen", col("last_seen").cast("timestamp_ntz"))


def scheduler_source_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's scheduling status, pending document count and next watermark."""
    warehouse = Warehouse(spark, data_dir)
    watermarked = _with_watermarks(
        warehouse.read(DOCUMENT_TABLE), warehouse.read(MARK_TABLE, missing_ok=True)
    )
    status, metrics = measure(
        _aggregate_source_status(watermarked), sent_count="sum(sent_count)"
    )
    return status.withColumn(
        "scheduled_ads_count", lit(metrics["sent_count"]).cast("bigint")
    )


def run_scheduler(
    warehouse: Warehouse, target: Warehouse, topics: Topics, topic: str = LISTINGS_TOPIC
) -> DataFrame:
    """Run the scheduler once and return the published messages. A run report is written even on failure.

    Watermarks are written after the messages, so a crash in between loses no data. The batch label is derived from
    the range it covers, so the next run can detect the batch instead of publishing it again. Quarantined documents
    are committed last, labelled with the document store version, and the next run reads only later changes.
    """
    started_at = utc_now()
    sent_count = 0
    success = False
    try:
        store = warehouse.existing(DOCUMENT_TABLE)
        changes = store.changes_since(
            target.last_label(QUARANTINE_TABLE), TABLES[DOCUMENT_TABLE]
        )
        documents = changes.added if changes else store.rows(TABLES[DOCUMENT_TABLE])
        watermarks = warehouse.read(MARK_TABLE, missing_ok=True).union(
            target.read(MARK_TABLE, missing_ok=True)
        )
        unschedulable = documents.filter("source_id IS NULL OR last_seen IS NULL")
        batch, staged_quarantine = run_concurrently(
            warehouse.spark,
            lambda: _plan_next_batch(documents, watermarks),
            lambda: target.draft(QUARANTINE_TABLE, unschedulable, store.version),
        )
        messages = batch.messages
        if batch.size:
            messages = topics.publish(topic, messages, batch.label)
            sent_count = batch.size
            target.append(MARK_TABLE, batch.new_marks)
        target.publish(staged_quarantine, ADD if changes else FULL)
        success = True
        return messages
    finally:
        report_id = report_id_sequence(target).reserve(1, uuid4().hex)
        report = build_run_report(
            warehouse.spark,
            started_at,
            success,
            report_id=report_id,
            scheduled_ads_count=sent_count,
        )
        target.append(REPORT_TABLE, to_report_rows(report, SCHEDULING))


def listing_messages(documents: DataFrame) -> DataFrame:
    """Serialize each document's source, last-seen timestamp and nested ad fields into a flat JSON ``payload``."""
    last_seen = col("last_seen").cast("string").alias("last_seen")
    return documents.select(
        to_json_object(["source_id", last_seen, "property_ad_data.*"]).alias("payload")
    )


def _plan_next_batch(documents: DataFrame, watermarks: DataFrame) -> ScheduledBatch:
    """Plan the next batch from two narrow columns; full documents are read only past the oldest pending watermark."""
    watermarked = _with_watermarks(documents, watermarks)
    pending_sources, metrics = measure(
        _aggregate_source_status(watermarked).filter("sent_count > 0"),
        size="coalesce(sum(sent_count), 0)",
        oldest_mark="if(bool_and(old_mark IS NOT NULL), string(min(old_mark)), NULL)",
        digest=digest("source_id", "old_mark", "new_mark", "sent_count"),
    )
    pending = watermarked.filter(_IS_DUE if metrics["size"] else "false")
    if metrics["oldest_mark"]:
        # Unlike the joined watermarks, a literal allows predicate pushdown to the scan.
        pending = pending.filter(col("last_seen") > moment(metrics["oldest_mark"]))
    new_watermarks = pending_sources.selectExpr(
        "source_id", "new_mark AS last_schedule_date"
    )
    return ScheduledBatch(
        listing_messages(pending),
        metrics["size"],
        f"listings-{metrics['digest']}",
        new_watermarks,
    )


def _with_watermarks(documents: DataFrame, watermarks: DataFrame) -> DataFrame:
    latest = watermarks.groupBy("source_id").agg(
        F.max("last_schedule_date").alias("old_mark")
    )
    return documents.filter("source_id IS NOT NULL").join(
        as_lookup(latest), "source_id", "left"
    )


def _aggregate_source_status(watermarked: DataFrame) -> DataFrame:
    return (
        watermarked.groupBy("source_id")
        .agg(
            count("*").alias("ad_count"),
            expr("count_if(last_seen IS NULL) AS undated_count"),
            F.max("last_seen").alias("newest_seen"),
            F.max("old_mark").alias("old_mark"),
            expr(f"count_if({_IS_DUE}) AS sent_count"),
        )
        .selectExpr(
            "*",
            "if(sent_count > 0, 'scheduled', 'up_to_date') AS source_status",
            "if(sent_count > 0, newest_seen, NULL) AS new_mark",
        )
    )
