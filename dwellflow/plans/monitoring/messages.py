"""Message log audits: offset gaps, latency and payload profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from dwellflow.functions import json_values as js
from dwellflow.functions.times import seconds_between
from dwellflow.operators.json_parsing import parse_documents
from dwellflow.operators.lineage import materialize
from dwellflow.operators.message_rules import parse_object_messages
from dwellflow.operators.ordering import OrderedGroups, greatest, nearest
from dwellflow.operators.quantiles import exact_quantiles, nearest_rank_position
from dwellflow.sources.run_log import ANALYSIS, read_reports
from dwellflow.sources.schemas import MESSAGE_KEY, MESSAGE_TABLE
from dwellflow.sources.topics import read_messages
from dwellflow.sources.warehouse import Warehouse

LATENCY_GOAL_SECONDS = 0.2

# The sketch's count error is under 0.05% of a route's messages, so this threshold includes every city with
# at least 1% of the messages and excludes any with less than 0.5%.
HEAVY_HITTER_SHARE = 0.0075
MAX_TRACKED_CITIES = 10_000


def offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition of the message log for offset gaps and out-of-order timestamps."""
    partition_keys = ["topic", "partition_id"]
    messages = Warehouse(spark, data_dir).read(MESSAGE_TABLE).drop("payload")
    return (
        OrderedGroups.of(messages, partition_keys, ["msg_offset"])
        .scan(
            before={
                "previous_offset": greatest("msg_offset"),
                "latest_sent": greatest("sent_at"),
            }
        )
        .rows.selectExpr("*", "coalesce(msg_offset - previous_offset - 1, 0) AS gap")
        .groupBy(*partition_keys)
        .agg(
            count("*").alias("message_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            expr("count_if(gap > 0) AS gap_count"),
            F.sum("gap").alias("missing_count"),
            F.max("gap").alias("longest_gap"),
            expr("count_if(sent_at < latest_sent) AS late_count"),
        )
    )


def message_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure latency from message send time to batch completion, per topic and day.

    Each message is matched to the first batch starting at or after its send time. This forward as-of join is
    implemented by unioning messages and batches and scanning them in time order.
    """
    warehouse = Warehouse(spark, data_dir)
    messages = warehouse.read(MESSAGE_TABLE).selectExpr(
        "sent_at AS time", "false AS is_batch", *MESSAGE_KEY
    )
    batches = (
        read_reports(warehouse, ANALYSIS)
        .groupBy(col("started_at").alias("time"))
        .agg(expr("true AS is_batch"), expr("min_by(ended_at, report_id) AS ended_at"))
    )
    events = messages.unionByName(batches, allowMissingColumns=True)
    latencies = materialize(
        OrderedGroups.of(events, [], ["time", "is_batch", *MESSAGE_KEY])
        .scan(after={"done_at": nearest("ended_at")})
        .rows.filter("NOT is_batch")
        .withColumn("seconds", seconds_between("time", "done_at"))
        .selectExpr(
            "topic",
            "CAST(time AS date) AS sent_day",
            "if(seconds < 0, 0D, seconds) AS seconds",
        )
    )
    group_keys = ["topic", "sent_day"]
    daily_stats = latencies.groupBy(*group_keys).agg(
        count("*").alias("message_count"),
        expr("count_if(seconds IS NULL) AS waiting_count"),
        expr(f"count_if(seconds < {LATENCY_GOAL_SECONDS}D) AS fast_count"),
        avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    daily_p95 = exact_quantiles(
        latencies, group_keys, "seconds", p95_seconds=nearest_rank_position(19, 20)
    )
    return daily_stats.join(daily_p95, group_keys, "left").select(
        *daily_stats.columns[:-1], "p95_seconds", "max_seconds"
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys and JSON types observed on each topic, since no schema is enforced on producers."""
    json_type_sql = """CASE left(schema_of_variant(value), 4) WHEN 'VOID' THEN 'null' WHEN 'BOOL' THEN 'boolean'
        WHEN 'STRI' THEN 'text' WHEN 'ARRA' THEN 'array' WHEN 'OBJE' THEN 'object' ELSE 'number' END AS json_type"""
    # Append a null sentinel entry to each message so that messages can be counted in the same pass.
    entries_sql = "inline(array_append(map_entries(CAST(document AS map<string, variant>)), NULL))"
    field_counts = materialize(
        parse_documents(read_messages(Warehouse(spark, data_dir)), "payload")
        .filter(js.is_object_sql("document"))
        .selectExpr("topic", "sent_at", entries_sql)
        .groupBy("topic", col("key").alias("field_name"), expr(json_type_sql))
        .agg(
            count("*").alias("message_count"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    topic_totals = field_counts.filter("field_name IS NULL").selectExpr(
        "topic", "message_count AS object_count"
    )
    return (
        field_counts.filter("field_name IS NOT NULL")
        .join(topic_totals, "topic")
        .selectExpr(
            "topic",
            "field_name",
            "json_type",
            "message_count",
            "message_count / object_count AS topic_share",
            "first_sent_at",
            "last_sent_at",
        )
    )


def approx_busiest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent cities in sale and listing messages using a fixed-size frequent-items sketch."""
    messages = parse_object_messages(
        read_messages(Warehouse(spark, data_dir)), "city_insee_code"
    )
    return (
        messages.filter("city_insee_code <> ''")
        .groupBy("route")
        .agg(
            count("*").alias("route_count"),
            expr(
                f"approx_top_k(city_insee_code, {int(2 / HEAVY_HITTER_SHARE)}, {MAX_TRACKED_CITIES}) AS leaders"
            ),
        )
        .selectExpr("route", "route_count", "inline(leaders)")
        .filter(f"count >= {HEAVY_HITTER_SHARE} * route_count")
        .selectExpr(
            "route",
            "item AS city_insee_code",
            "route_count",
            "count AS message_estimate",
        )
    )
