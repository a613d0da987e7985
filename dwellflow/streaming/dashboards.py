"""Streaming aggregations that maintain the live tables for the monitoring and price dashboards.

Messages can arrive days late, and by default none are dropped. State is one small row per group, so it grows
with elapsed time rather than message volume. Set ``StreamSettings.max_delay`` to evict old windows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, window

from dwellflow.functions.codes import (
    energy_class_score,
    is_energy_class,
    coalesce_unknown,
)
from dwellflow.functions.times import MINUTE, instant_to_ntz
from dwellflow.operators.json_parsing import parse_objects
from dwellflow.operators.message_rules import (
    ACCEPTED,
    LISTING,
    SALE,
    validate_messages,
    parse_object_messages,
)
from dwellflow.operators.sizing import as_lookup
from dwellflow.plans.geography.places import cities_with_departments
from dwellflow.sources.schemas import CRAWL_TABLE
from dwellflow.sources.topics import SALES_TOPIC
from dwellflow.sources.warehouse import Warehouse
from dwellflow.streaming.runner import AVAILABLE_NOW, StreamSettings, run_upsert_stream

WINDOW_MINUTES, SLIDE_MINUTES = 15, 5


def stream_topic_throughput(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Count messages, bytes and unparseable payloads per topic and minute."""
    throughput = (
        stream.timed(
            parse_objects(stream.messages(spark, data_dir), "payload", {}), "sent_at"
        )
        .withColumn("bytes", expr("CAST(coalesce(octet_length(payload), 0) AS bigint)"))
        .groupBy("topic", window("instant", "1 minute"))
        .agg(
            count("*").alias("message_count"),
            F.sum("bytes").alias("payload_bytes"),
            F.max("bytes").alias("largest_bytes"),
            expr("count_if(NOT is_json) AS unreadable_count"),
            expr(f"count(*) / {MINUTE} AS messages_per_second"),
        )
        .withColumn("window", instant_to_ntz("window.start"))
        .withColumnRenamed("window", "minute_start")
    )
    return run_upsert_stream(throughput, "topic_throughput", output_dir, stream)


def stream_class_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate daily prices of accepted listings by energy class. Sales have no real class and are excluded.

    The date comes from the listing itself and can be arbitrarily old, so daily state is never evicted.
    """
    listings = validate_messages(
        stream.messages(spark, data_dir).filter(col("topic") != SALES_TOPIC)
    )
    daily_prices = (
        listings.filter(f"verdict = '{ACCEPTED}'")
        .selectExpr(
            "*", "CAST(listed_at AS date) AS listing_day", "is_rent AS is_rental"
        )
        .groupBy("listing_day", "is_rental", "energy_consumption")
        .agg(
            count("*").alias("ad_count"),
            avg("price").alias("mean_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            expr("avg(if(area > 0, price / area, NULL)) AS mean_unit_price"),
        )
    )
    return run_upsert_stream(daily_prices, "class_prices", output_dir, stream)


def stream_department_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Count incoming sales and listings per department and day, using the geography tables as of stream start."""
    cities = cities_with_departments(Warehouse(spark, data_dir))
    messages = parse_object_messages(
        stream.messages(spark, data_dir), "city_insee_code", "ges"
    ).selectExpr(
        "route",
        "sent_at",
        "city_insee_code",
        f"if(route = '{LISTING}', ges, NULL) AS ges",
    )
    daily_activity = (
        stream.timed(messages, "sent_at")
        .join(
            as_lookup(cities.select("city_insee_code", "department_code")),
            "city_insee_code",
            "left",
        )
        .groupBy(
            window("instant", "1 day"),
            coalesce_unknown("department_code").alias("department_code"),
        )
        .agg(
            expr(f"count_if(route = '{SALE}') AS sale_count"),
            expr(f"count_if(route = '{LISTING}') AS listing_count"),
            avg(energy_class_score("ges")).alias("mean_ges_score"),
        )
        .withColumn("sent_day", instant_to_ntz("window.start").cast("date"))
    )
    # Join names after aggregating to keep them out of the state, so renaming a department does not reset its counts.
    department_names = as_lookup(
        cities.select("department_code", "department_name").distinct()
    )
    enriched = daily_activity.join(department_names, "department_code", "left").select(
        "sent_day",
        "department_code",
        "department_name",
        "sale_count",
        "listing_count",
        "mean_ges_score",
    )
    return run_upsert_stream(enriched, "department_activity", output_dir, stream)


def stream_crawl_velocity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Compute each source's crawl rate over a 15-minute sliding window."""
    items = (
        Warehouse(spark, data_dir)
        .stream(CRAWL_TABLE, stream.batch_limit)
        .filter("event_kind = 'item'")
    )
    is_rated = is_energy_class("ad_item.energy_consumption") & is_energy_class(
        "ad_item.ges"
    )
    crawl_rates = (
        stream.timed(items, "event_time")
        .groupBy(
            "source_id",
            window("instant", f"{WINDOW_MINUTES} minutes", f"{SLIDE_MINUTES} minutes"),
        )
        .agg(count("*").alias("item_count"), count_if(is_rated).alias("rated_count"))
        .select(
            "source_id",
            instant_to_ntz("window.start").alias("window_start"),
            instant_to_ntz("window.end").alias("window_end"),
            "item_count",
            (col("item_count") / WINDOW_MINUTES).alias("items_per_minute"),
            (col("rated_count") / col("item_count")).alias("rated_share"),
        )
    )
    return run_upsert_stream(crawl_rates, "crawl_velocity", output_dir, stream)
