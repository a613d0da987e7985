"""Crawler, scheduler and analyzer health metrics from run reports. Reports are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, expr, sort_array

from dwellflow.functions.codes import UNKNOWN, coalesce_unknown
from dwellflow.functions.measures import INFINITY
from dwellflow.functions.times import HOUR, MINUTE, period_start, seconds_between
from dwellflow.operators.ordering import OrderedGroups, greatest, least
from dwellflow.operators.quantiles import exact_quantiles, interpolated_position
from dwellflow.sources.run_log import ANALYSIS, FETCHING, SCHEDULING, read_reports
from dwellflow.sources.schemas import AD_TABLE, MESSAGE_TABLE, REPORT_TABLE
from dwellflow.sources.topics import SALES_TOPIC
from dwellflow.sources.warehouse import Warehouse

POLLING_SECONDS = 300
USUAL_FROM_REPORTS, FEWEST_REPORTS = 7, 3

_REPORT_DAY = "CAST(started_at AS date) AS report_day"


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run count, success rate, item count and scraping throughput per source and day."""
    has_valid_duration = f"duration_in_seconds > 0 AND duration_in_seconds < {INFINITY}"
    throughput = f"{MINUTE} * sum(items) FILTER (WHERE {has_valid_duration}) / sum(duration_in_seconds) FILTER (WHERE {has_valid_duration})"
    return (
        read_reports(Warehouse(spark, data_dir), FETCHING)
        .selectExpr("*", _REPORT_DAY, "coalesce(item_processed_count, 0) AS items")
        .groupBy(coalesce_unknown("source_name").alias("source_name"), "report_day")
        .agg(
            count("*").alias("run_count"),
            expr("avg(int(success)) AS success_rate"),
            F.sum("items").alias("item_count"),
            expr(f"{throughput} AS items_per_minute"),
            expr("max(if(success, ended_at, NULL)) AS last_success_at"),
        )
    )


def batch_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, p50, p95, p99 and maximum duration of the analyzer's micro-batches per hour."""
    has_valid_duration = (
        f"duration_in_seconds >= 0 AND duration_in_seconds < {INFINITY}"
    )
    batches = read_reports(Warehouse(spark, data_dir), ANALYSIS).select(
        period_start("started_at", HOUR).alias("hour_start"),
        expr(f"if({has_valid_duration}, duration_in_seconds, NULL) AS seconds"),
    )
    hourly_stats = batches.groupBy("hour_start").agg(
        count("*").alias("batch_count"),
        count("seconds").alias("timed_count"),
        avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    percentiles = {
        f"p{percent}_seconds": interpolated_position(percent / 100)
        for percent in (50, 95, 99)
    }
    return hourly_stats.join(
        exact_quantiles(batches, ["hour_start"], "seconds", **percentiles),
        "hour_start",
        "left",
    ).select(
        "hour_start",
        "batch_count",
        "timed_count",
        "mean_seconds",
        *percentiles,
        "max_seconds",
    )


def discard_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analyzer's daily error rate and discarded batch counts by reason."""
    reasons = "array_remove(array_distinct(transform(split(discard_reason, ','), piece -> trim(piece))), '')"
    outcome_counts = (
        read_reports(Warehouse(spark, data_dir), ANALYSIS)
        .groupBy(
            expr(_REPORT_DAY),
            expr("accepted IS NOT TRUE AS is_discarded"),
            "discard_reason",
        )
        .agg(count("*").alias("reports"))
    )
    daily_stats = outcome_counts.groupBy("report_day").agg(
        F.sum("reports").alias("day_batch_count"),
        expr("sum(if(is_discarded, reports, 0)) / sum(reports) AS day_error_rate"),
    )
    return (
        outcome_counts.filter("is_discarded")
        .selectExpr("report_day", "reports", f"explode_outer({reasons}) AS reason")
        .fillna({"reason": UNKNOWN})
        .groupBy("report_day", "reason")
        .agg(F.sum("reports").alias("report_count"))
        .join(daily_stats, "report_day")
        .selectExpr(
            "report_day",
            "reason",
            "report_count",
            "day_batch_count",
            "report_count / day_batch_count AS reason_share",
            "day_error_rate",
        )
    )


def scheduling_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of scheduler runs, failures and scheduled ads, with a running total of ads."""
    daily_stats = (
        read_reports(Warehouse(spark, data_dir), SCHEDULING)
        .selectExpr(
            "success",
            _REPORT_DAY,
            "CAST(coalesce(scheduled_ads_count, 0) AS bigint) AS ads",
        )
        .groupBy("report_day")
        .agg(
            count("*").alias("run_count"),
            expr("count_if(NOT success) AS failed_count"),
            expr("count_if(success AND ads = 0) AS idle_count"),
            F.sum("ads").alias("scheduled_ads"),
            F.max("ads").alias("largest_run"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    return daily_stats.withColumn(
        "scheduled_to_date", F.sum("scheduled_ads").over(Window.orderBy("report_day"))
    )


def daily_flow_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily fetched, scheduled, sent, analyzed and stored counts to show data loss between stages."""
    warehouse = Warehouse(spark, data_dir)

    def aggregate_by_day(table: str, timestamp_col: str, *agg_exprs: str) -> DataFrame:
        return (
            warehouse.read(table)
            .groupBy(expr(f"CAST({timestamp_col} AS date) AS flow_day"))
            .agg(*map(expr, agg_exprs))
        )

    daily_runs = aggregate_by_day(
        REPORT_TABLE,
        "started_at",
        f"sum(item_processed_count) FILTER (WHERE report_kind = '{FETCHING}') AS fetched_items",
        f"sum(scheduled_ads_count) FILTER (WHERE report_kind = '{SCHEDULING}') AS scheduled_ads",
        f"count_if(report_kind = '{ANALYSIS}') AS batch_count",
        f"count_if(report_kind = '{ANALYSIS}' AND accepted) AS accepted_batches",
    )
    daily_messages = aggregate_by_day(
        MESSAGE_TABLE,
        "sent_at",
        f"count_if(topic <> '{SALES_TOPIC}') AS listing_messages",
        f"count_if(topic = '{SALES_TOPIC}') AS sale_messages",
    )
    daily_ads = aggregate_by_day(AD_TABLE, "inserted_at", "count(*) AS stored_ads")
    return (
        daily_runs.join(daily_messages, "flow_day", "full")
        .join(daily_ads, "flow_day", "full")
        .fillna(0)
        .selectExpr(
            "flow_day",
            "fetched_items",
            "scheduled_ads",
            "listing_messages",
            "sale_messages",
            "batch_count",
            "accepted_batches",
            "stored_ads",
            "try_divide(stored_ads, listing_messages + sale_messages) AS stored_per_message",
        )
    )


def scheduler_outages(
    spark: SparkSession, data_dir: str, *, polling_seconds: int = POLLING_SECONDS
) -> DataFrame:
    """Find gaps of over two polling intervals between successful scheduler runs, with their failures and backlog."""
    is_scheduling = f"report_kind = '{SCHEDULING}'"
    timeline = (
        Warehouse(spark, data_dir)
        .read(REPORT_TABLE)
        .filter(f"report_kind IN {(SCHEDULING, FETCHING)}")
        .groupBy(expr(f"if({is_scheduling}, started_at, ended_at) AS time"))
        .agg(
            expr(
                f"max(if({is_scheduling} AND success, started_at, NULL)) AS success_at"
            ),
            expr(f"count_if({is_scheduling} AND NOT success) AS failures"),
            expr(
                f"sum(if({is_scheduling}, 0, coalesce(item_processed_count, 0))) AS items"
            ),
        )
    )
    # A gap starts at a successful run and excludes other events with the same timestamp.
    return (
        OrderedGroups.of(timeline, [], ["time"])
        .scan(
            before={"last_success": greatest("success_at")},
            after={"outage_end": least("success_at")},
        )
        .rows.withColumn("outage_start", coalesce("success_at", "last_success"))
        .withColumn("outage_seconds", seconds_between("outage_start", "outage_end"))
        .filter(f"outage_seconds > {2 * polling_seconds}")
        .groupBy("outage_start", "outage_end", "outage_seconds")
        .agg(
            expr("sum(if(success_at IS NULL, failures, 0)) AS failed_runs"),
            expr("sum(if(success_at IS NULL, items, 0)) AS waiting_items"),
        )
    )


def fetch_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag silent volume drops: crawls that return less than half of their source's baseline item count.

    The baseline is the median of the source's last seven non-empty crawls.
    """
    columns = ["report_id", "source_name", "started_at", "item_processed_count"]
    fetch_reports = read_reports(Warehouse(spark, data_dir), FETCHING)
    non_empty_crawls = fetch_reports.filter(
        "source_name IS NOT NULL AND item_processed_count > 0"
    )
    median = (
        "(double(recent[(size(recent) - 1) DIV 2]) + recent[size(recent) DIV 2]) / 2"
    )
    return (
        OrderedGroups.of(
            non_empty_crawls.select(*columns),
            ["source_name"],
            ["started_at", "report_id"],
        )
        .trail("recent", "item_processed_count", USUAL_FROM_REPORTS)
        .rows.withColumn("recent", sort_array("recent"))
        .selectExpr(
            *columns,
            f"if(size(recent) >= {FEWEST_REPORTS}, {median}, NULL) AS usual_count",
        )
        .selectExpr(
            "*",
            "item_processed_count / usual_count AS volume_ratio",
            "(item_processed_count < usual_count / 2) IS TRUE AS is_drop",
        )
    )
