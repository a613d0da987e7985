"""Run the analyzer and the ad API request processor as two concurrent streams that write to one ad table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dwellflow.plans.api.changes import API_ADS, ORIGINAL_ADS, RequestProcessor
from dwellflow.sources.schemas import (
    AD_TABLE,
    FULL_AD_SCHEMA,
    MESSAGE_KEY,
    REQUEST_TABLE,
)
from dwellflow.sources.warehouse import Warehouse
from dwellflow.streaming.analyzer import start_analyzer
from dwellflow.streaming.runner import (
    AVAILABLE_NOW,
    StreamSettings,
    await_streams,
    start_stream,
)


def stream_shared_ad_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stream: StreamSettings = AVAILABLE_NOW,
    expose_new_ads: bool = False,
) -> DataFrame:
    """Process messages and API requests concurrently with a shared ID sequence, and return the ads with their origin.

    By default, requests can only target ads that were in the table initially, so arrival order affects only new IDs.
    Set `expose_new_ads` if clients read new IDs from ``ad_call_outcomes`` or the table and use them in later requests.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir).starting_from(
        source, *API_ADS.with_outcomes
    )
    processor = RequestProcessor(target, API_ADS if expose_new_ads else ORIGINAL_ADS)

    def apply_requests(batch: DataFrame, batch_label: str) -> None:
        min_id, max_id = batch.selectExpr(
            "coalesce(min(request_id), 0)", "coalesce(max(request_id), 0)"
        ).first()
        processor.apply(batch, among=f"request_id BETWEEN {min_id}L AND {max_id}L")

    def settings_for(query_name: str) -> StreamSettings:
        return replace(
            stream,
            checkpoint_dir=stream.checkpoint_dir
            and f"{stream.checkpoint_dir}/{query_name}",
        )

    requests = source.stream(REQUEST_TABLE, stream.batch_limit)
    analyzer = start_analyzer(
        stream.messages(spark, data_dir), target, settings_for("analyzer")
    )
    try:
        await_streams(
            analyzer,
            start_stream(
                requests, "ad_calls", target, settings_for("ad_calls"), apply_requests
            ),
        )
    finally:
        analyzer.stop()

    origin_sql = f"""CASE WHEN created_by IS NOT NULL THEN ('call', string(created_by))
        WHEN topic IS NOT NULL THEN ('message', concat_ws('/', {", ".join(MESSAGE_KEY)}))
        ELSE ('stored', string(ad_id)) END"""
    ads = target.read(AD_TABLE, FULL_AD_SCHEMA, missing_ok=True)
    return ads.withColumn(
        "source", expr(origin_sql).cast("struct<origin string, origin_key string>")
    ).select(
        "source.*",
        "ad_id",
        "city_insee_code",
        "building_type",
        "is_rental",
        "price",
        "area",
        "rooms_count",
    )
