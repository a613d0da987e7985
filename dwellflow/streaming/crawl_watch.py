"""Streaming jobs that monitor the crawlers.

Late data can change earlier results by merging two sessions or splitting a failure streak. Spark's session
windows cannot retract emitted rows, so each micro-batch recomputes and upserts the affected rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, lit, try_divide

from dwellflow.functions.times import MINUTE, period_index, seconds_between
from dwellflow.operators.lineage import materialize
from dwellflow.operators.ordering import OrderedGroups, greatest, least, total
from dwellflow.operators.sizing import as_lookup
from dwellflow.sources.live_tables import LiveTable
from dwellflow.sources.run_log import FETCHING
from dwellflow.sources.schemas import CRAWL_TABLE, REPORT_TABLE
from dwellflow.sources.warehouse import Warehouse
from dwellflow.streaming.runner import AVAILABLE_NOW, StreamSettings, run_stream

SESSION_GAP_SECONDS = 600
FAILURE_ALERT_THRESHOLD = 3

_SESSION_GAP_INTERVAL = f"INTERVAL '{SESSION_GAP_SECONDS}' SECOND"
_BURST_SCHEMA = """source_id string, burst_start timestamp_ntz, burst_end timestamp_ntz, item_count bigint,
    items_per_minute double"""
_ALERT_SCHEMA = """source_name string, first_failed_at timestamp_ntz, alerted_at timestamp_ntz, last_failed_at timestamp_ntz,
    failed_runs bigint, recovered_at timestamp_ntz"""
_RUN_TABLE = "fetch_outcomes"
_RUN = "source_name string, started_at timestamp_ntz, success boolean"


def stream_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each source's crawled items with a ten-minute inactivity gap to show when crawlers stall."""
    target = Warehouse.for_output(spark, output_dir)
    sessions = LiveTable(target, "crawl_bursts", _BURST_SCHEMA)

    def process_batch(items: DataFrame, label: str) -> None:
        if sessions.holds(label):
            return
        # Pre-aggregate into time buckets as wide as the session gap: items in one bucket always share a session.
        buckets = materialize(
            items.groupBy(
                "source_id",
                period_index("event_time", SESSION_GAP_SECONDS).alias("slot"),
            )
            .agg(
                F.min("event_time").alias("burst_start"),
                F.max("event_time").alias("burst_end"),
                count("*").alias("item_count"),
            )
            .drop("slot")
        )
        cutoffs = buckets.groupBy("source_id").agg(
            expr(f"min(burst_start) - {_SESSION_GAP_INTERVAL} AS since")
        )
        affected = (
            sessions.read()
            .join(cutoffs, "source_id")
            .filter("burst_end >= since")
            .drop("since")
        )
        sessions.upsert(
            _merge_spans(buckets.union(affected.select(*buckets.columns))),
            label,
            instead_of=affected,
        )

    events = Warehouse(spark, data_dir).stream(CRAWL_TABLE, stream.batch_limit)
    items = events.filter("event_kind = 'item'").select("source_id", "event_time")
    run_stream(items, sessions.name, target, stream, process_batch)
    return sessions.read()


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans that overlap or lie within the session gap. A source has at most two spans per time bucket."""
    window = Window.partitionBy("source_id").orderBy("burst_start", "burst_end")
    active_until = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    minutes = seconds_between("burst_start", "burst_end") / MINUTE
    return (
        spans.withColumn("active_until", active_until)
        .withColumn(
            "burst_no",
            expr(
                f"count_if(burst_start > active_until + {_SESSION_GAP_INTERVAL})"
            ).over(window),
        )
        .groupBy("source_id", "burst_no")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("item_count").alias("item_count"),
        )
        .drop("burst_no")
        .withColumn("items_per_minute", try_divide("item_count", minutes))
    )


def stream_blocked_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Raise an alert after three consecutive crawl failures for a source, and resolve it on the next success.

    A late-arriving success can split a failure streak and retract its alert.
    """
    target = Warehouse.for_output(spark, output_dir)
    alerts = LiveTable(target, "blocked_sources", _ALERT_SCHEMA)

    def process_batch(reports: DataFrame, label: str) -> None:
        if alerts.holds(label):
            return
        new_runs = target.append(_RUN_TABLE, _deduplicate_runs(reports), label)
        history = target.read(_RUN_TABLE, _RUN)
        # Results up to a source's last success before its earliest new run cannot change.
        earliest_starts = new_runs.groupBy("source_name").agg(
            F.min("started_at").alias("earliest")
        )
        cutoffs = as_lookup(
            history.join(earliest_starts, "source_name")
            .groupBy("source_name")
            .agg(
                expr(
                    "max(if(success AND started_at < earliest, started_at, NULL)) AS settled_at"
                )
            )
        )

        def filter_after_cutoff(df: DataFrame, time_column: str) -> DataFrame:
            return (
                df.join(cutoffs, "source_name")
                .filter(f"({time_column} <= settled_at) IS NOT TRUE")
                .drop("settled_at")
            )

        streaks = materialize(
            failure_streaks(
                _deduplicate_runs(filter_after_cutoff(history, "started_at"))
            )
        )
        alerts.upsert(
            streaks,
            label,
            instead_of=filter_after_cutoff(alerts.read(), "first_failed_at"),
        )

    reports = Warehouse(spark, data_dir).stream(REPORT_TABLE, stream.batch_limit)
    fetches = reports.filter(f"report_kind = '{FETCHING}' AND source_name IS NOT NULL")
    run_stream(
        fetches.select("source_name", "started_at", "success"),
        alerts.name,
        target,
        stream,
        process_batch,
    )
    return alerts.read()


def _deduplicate_runs(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by source and start time. A run is successful if any of its reports is."""
    return reports.groupBy("source_name", "started_at").agg(
        bool_or("success").alias("success")
    )


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Return one alert for each maximal streak of a source's failed runs that reaches the alert threshold."""
    success_time = expr("if(success, started_at, NULL)")
    failures = (
        OrderedGroups.of(materialize(runs), ["source_name"], ["started_at"])
        .scan(
            before={"run_no": total(lit(1))},
            after={"recovered_at": least(success_time)},
        )
        .scan(before={"last_success_no": greatest(expr("if(success, run_no, NULL)"))})
        .rows.filter("NOT success")
    )
    raises_alert = f"run_no - coalesce(last_success_no, -1) = {FAILURE_ALERT_THRESHOLD}"
    streaks = failures.groupBy("source_name", "last_success_no").agg(
        F.min("started_at").alias("first_failed_at"),
        expr(f"max(if({raises_alert}, started_at, NULL)) AS alerted_at"),
        F.max("started_at").alias("last_failed_at"),
        count("*").alias("failed_runs"),
        F.max("recovered_at").alias("recovered_at"),
    )
    return streaks.filter("alerted_at IS NOT NULL").drop("last_success_no")
