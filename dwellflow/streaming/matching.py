"""Stateful streaming jobs: message deduplication and a stream-stream join across topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, ceil, col, expr, when

from dwellflow.functions.measures import is_positive
from dwellflow.functions.sphere import is_placed
from dwellflow.functions.times import DAY, period_index, seconds_between
from dwellflow.operators.lineage import measure
from dwellflow.operators.message_rules import validate_messages, parse_object_messages
from dwellflow.sources.schemas import MESSAGE_KEY, MESSAGE_TABLE
from dwellflow.sources.topics import SALES_TOPIC
from dwellflow.sources.warehouse import Warehouse
from dwellflow.streaming.runner import AVAILABLE_NOW, StreamSettings, run_append_stream

MATCH_WINDOW_DAYS = 30

# Number of shards used to spread duplicates of one payload across state partitions.
PAYLOAD_SHARDS = 256
# Hot locations are detected from a 1-in-N sample of listings; SAMPLES_PER_SHARD is the minimum target shard size.
SAMPLE_ONE_IN, SAMPLES_PER_SHARD = 100, 50
HOT_LOCATION_TABLE = "busy_spots"

_LOCATION_KEY = ["city_insee_code", "latitude", "longitude"]


def stream_drop_resent_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate messages by topic and payload, regardless of how far apart producer retries arrive.

    State stores hashes rather than payloads, indefinitely or for the stream's ``max_delay``. Duplicates are first
    dropped within each shard so that a hot payload does not overload a single task. The ``distinct_messages``
    table also stores the payloads, which the returned DataFrame omits.
    """
    dedup_key = ["topic", "payload_sha256"]
    messages = stream.timed(
        stream.messages(spark, data_dir).filter("payload IS NOT NULL"), "sent_at"
    ).selectExpr(
        "*",
        "sha2(payload, 256) AS payload_sha256",
        "CAST(octet_length(payload) AS bigint) AS payload_bytes",
        f"{_shard_sql(PAYLOAD_SHARDS)} AS shard",
    )
    for key in ([*dedup_key, "shard"], dedup_key):
        messages = (
            messages.dropDuplicatesWithinWatermark(key)
            if stream.max_delay
            else messages.dropDuplicates(key)
        )
    deduplicated = messages.select(
        *dedup_key, "payload_bytes", "partition_id", "msg_offset", "sent_at", "payload"
    )
    return run_append_stream(
        deduplicated, "distinct_messages", output_dir, stream
    ).drop("payload")


def stream_listing_sale_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Join each sale to listings at the same location in the prior 30 days to get its energy class and discount.

    Either side may arrive first, so messages stay in state indefinitely, or until the ``max_delay`` watermark
    rules out a match. Each is stored once, except at hot locations, which are detected from the message log on first
    start. There, listings are bucketed by 30-day period and salted across shards; sales are replicated to every shard.
    """
    messages = stream.messages(spark, data_dir)
    is_sale = col("topic") == SALES_TOPIC
    target = Warehouse.for_output(spark, output_dir)
    hot_locations = broadcast(_hot_locations(Warehouse(spark, data_dir), target))
    listings = _prepare_join_side(
        _matchable_messages(messages.filter(~is_sale)).filter("NOT is_rent"),
        "listing",
        hot_locations,
        stream,
    ).selectExpr(
        *_join_side_columns("listing"),
        "topic AS listing_topic",
        "price AS asked_price",
        "energy_consumption",
        f"{_shard_sql('shards')} AS shard",
    )
    sales = (
        _prepare_join_side(
            _matchable_messages(messages.filter(is_sale)), "sale", hot_locations, stream
        )
        .withColumn(
            "period", expr("explode(sequence(period - int(shards > 1), period))")
        )
        .selectExpr(
            *_join_side_columns("sale"),
            "price AS sold_price",
            "explode(sequence(0, shards - 1)) AS shard",
        )
    )
    # The event-time bounds let Spark evict expired state; the TIMESTAMP_NTZ bound enforces the exact window.
    within_window = f"""sale_instant >= listing_instant AND sale_instant <= listing_instant + INTERVAL {MATCH_WINDOW_DAYS + 1} DAYS
        AND sale_sent_at <= listing_sent_at + INTERVAL {MATCH_WINDOW_DAYS} DAYS"""
    pairs = (
        sales.join(listings, [*_LOCATION_KEY, "period", "shard"])
        .filter(within_window)
        .select(
            "sale_partition_id",
            "sale_offset",
            "listing_topic",
            "listing_partition_id",
            "listing_offset",
            "city_insee_code",
            "sold_price",
            "asked_price",
            (col("sold_price") / col("asked_price")).alias("sold_to_asked"),
            (seconds_between("listing_sent_at", "sale_sent_at") / DAY).alias(
                "days_between"
            ),
            "energy_consumption",
        )
    )
    return run_append_stream(pairs, "listing_sale_pairs", target.root, stream)


def _shard_sql(shard_count: int | str) -> str:
    return f"pmod(hash({', '.join(MESSAGE_KEY)}), {shard_count})"


def _matchable_messages(messages: DataFrame) -> DataFrame:
    """Return well-formed messages with valid coordinates and a positive price."""
    return validate_messages(messages).filter(
        col("is_well_formed") & is_placed() & is_positive("price")
    )


def _hot_locations(source: Warehouse, target: Warehouse) -> DataFrame:
    """Return shard counts for locations that would skew a state partition; there are fewer of these than partitions.

    The counts determine the state layout, so they are persisted with the output for the lifetime of the checkpoint.
    """
    if not target.has(HOT_LOCATION_TABLE):
        listings = source.read(MESSAGE_TABLE, missing_ok=True).filter(
            col("topic") != SALES_TOPIC
        )
        sample = parse_object_messages(
            listings.filter(f"{_shard_sql(SAMPLE_ONE_IN)} = 0"), *_LOCATION_KEY
        )
        counts, metrics = measure(
            sample.groupBy(*_LOCATION_KEY).count(), total="coalesce(sum(count), 0)"
        )
        shard_size = max(
            metrics["total"]
            / int(source.spark.conf.get("spark.sql.shuffle.partitions")),
            SAMPLES_PER_SHARD,
        )
        shard_counts = counts.select(
            *_LOCATION_KEY, ceil(col("count") / shard_size).cast("int").alias("shards")
        )
        target.replace(HOT_LOCATION_TABLE, shard_counts.filter("shards > 1"))
    return target.read(HOT_LOCATION_TABLE)


def _prepare_join_side(
    messages: DataFrame, side: str, hot_locations: DataFrame, stream: StreamSettings
) -> DataFrame:
    with_shards = messages.join(hot_locations, _LOCATION_KEY, "left").fillna(
        {"shards": 1}
    )
    period = when(
        col("shards") > 1, period_index("sent_at", MATCH_WINDOW_DAYS * DAY)
    ).otherwise(0)
    return stream.timed(
        with_shards.withColumn("period", period), "sent_at", f"{side}_instant"
    )


def _join_side_columns(side: str) -> list[str]:
    prefixed = [
        f"sent_at AS {side}_sent_at",
        f"partition_id AS {side}_partition_id",
        f"msg_offset AS {side}_offset",
    ]
    return [*_LOCATION_KEY, "period", f"{side}_instant", *prefixed]
