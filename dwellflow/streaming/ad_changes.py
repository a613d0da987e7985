"""Track the current state of updated and deleted ads from out-of-order API requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from dwellflow.operators.lineage import measure
from dwellflow.operators.sizing import as_lookup, broadcast_if_fits
from dwellflow.plans.api.validation import (
    ADS,
    REQUEST_ORDER,
    INVALID,
    NOT_FOUND,
    validate_bodies,
)
from dwellflow.session import run_concurrently
from dwellflow.sources.live_tables import LiveTable
from dwellflow.sources.schemas import AD_TABLE, REQUEST_TABLE
from dwellflow.sources.warehouse import Warehouse
from dwellflow.streaming.runner import AVAILABLE_NOW, StreamSettings, run_stream

REJECTED_TABLE = "refused_ad_changes"

_TRACKED_FIELDS = ["price", "area", "energy_consumption", "ges"]
_TRACKED_STRUCT = f"struct({', '.join(_TRACKED_FIELDS)})"
_TRACKED_COLUMNS = "price double, area double, energy_consumption string, ges string"
_STATE_SCHEMA = f"ad_id bigint, is_deleted boolean, update_count bigint, {_TRACKED_COLUMNS}, changed_at timestamp_ntz"
_LOG_TABLE = "ad_change_log"
_LOG_SCHEMA = f"ad_id bigint, request_id bigint, received_at timestamp_ntz, http_method string, {_TRACKED_COLUMNS}"
_REQUEST_FIELDS = ["ad_id", "request_id", "received_at", "http_method"]


def stream_ad_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the current state of updated and deleted ads from a stream of out-of-order API requests.

    A late delete invalidates updates that were already applied, so accepted requests are logged and each
    micro-batch recomputes the affected ads from their full change log.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    states = LiveTable(target, "ad_states", _STATE_SCHEMA)

    def process_batch(batch: DataFrame, label: str) -> None:
        if states.holds(label):
            return
        batch_requests, stats = measure(
            batch, first_id="min(ad_id)", last_id="max(ad_id)"
        )
        # IDs increase over time and most requests target recent ads, so a range filter lets scans skip most files.
        in_range = col("ad_id").between(stats["first_id"], stats["last_id"])
        affected_ads = (
            source.read(AD_TABLE)
            .filter(in_range)
            .join(
                broadcast_if_fits(batch_requests.select("ad_id"), stats["bytes"]),
                "ad_id",
                "left_semi",
            )
            .selectExpr("ad_id", f"{_TRACKED_STRUCT} AS stored")
        )
        stored_ads = as_lookup(affected_ads)
        outcome = f"CASE WHEN NOT is_valid THEN '{INVALID}' WHEN stored IS NULL THEN '{NOT_FOUND}' END AS outcome"
        validated = batch_requests.join(stored_ads, "ad_id", "left").selectExpr(
            "*", outcome
        )
        accepted = validated.filter("outcome IS NULL").select(
            *_REQUEST_FIELDS, *_TRACKED_FIELDS
        )
        rejected = validated.filter("outcome IS NOT NULL").select(
            *_REQUEST_FIELDS, "outcome", "bad_fields"
        )
        run_concurrently(
            spark,
            lambda: target.append(_LOG_TABLE, accepted, label),
            lambda: target.append(REJECTED_TABLE, rejected, label),
        )
        states.upsert(
            _current_states(
                target.read(_LOG_TABLE, _LOG_SCHEMA).filter(in_range), stored_ads
            ),
            label,
        )

    requests = source.stream(REQUEST_TABLE, stream.batch_limit)
    changes = validate_bodies(
        requests.filter("http_method IN ('PUT', 'DELETE')"), [ADS]
    )
    run_stream(
        changes.select(*_REQUEST_FIELDS, *_TRACKED_FIELDS, "is_valid", "bad_fields"),
        states.name,
        target,
        stream,
        process_batch,
    )
    return states.read()


def _current_states(change_log: DataFrame, stored_ads: DataFrame) -> DataFrame:
    """Apply the logged requests to `stored_ads`, up to and including each ad's first delete."""
    # Deduplicate, because overwriting the request table can redeliver requests.
    requests = (
        change_log.join(stored_ads, "ad_id", "left_semi")
        .distinct()
        .selectExpr("*", f"{REQUEST_ORDER} AS turn")
    )
    deletions = (
        requests.filter("http_method = 'DELETE'")
        .groupBy("ad_id")
        .agg(F.min("turn").alias("deleted_in"))
    )
    return (
        requests.join(deletions, "ad_id", "left")
        .filter("deleted_in IS NULL OR turn <= deleted_in")
        .groupBy("ad_id")
        .agg(
            expr("bool_or(http_method = 'DELETE') AS is_deleted"),
            expr("count_if(http_method = 'PUT') AS update_count"),
            expr(
                f"max_by({_TRACKED_STRUCT}, if(http_method = 'PUT', turn, NULL)) AS edited"
            ),
            F.max("received_at").alias("changed_at"),
        )
        .join(stored_ads, "ad_id")
        .withColumn("current", coalesce("edited", "stored"))
        .select("ad_id", "is_deleted", "update_count", "current.*", "changed_at")
    )
