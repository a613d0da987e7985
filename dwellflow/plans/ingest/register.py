"""Transform raw sales register responses into sale messages and deeds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, isnotnull, lit, when

from dwellflow.functions.codes import APARTMENT, HOUSE, OTHER, SALE_HOUSE, SALE_OTHER
from dwellflow.functions.json_values import to_json_object
from dwellflow.functions.measures import is_finite, is_positive
from dwellflow.functions.times import utc_now
from dwellflow.operators.lineage import measure
from dwellflow.operators.sizing import as_lookup, broadcast_if_small
from dwellflow.sources.journal import Journal
from dwellflow.sources.register import (
    COMMUNES,
    MUTATIONS,
    SECTIONS,
    valid_responses,
    read_responses,
    listed_codes,
    sale_records,
    departments_to_harvest,
)
from dwellflow.sources.run_log import build_run_report
from dwellflow.sources.topics import SALES_TOPIC, Topics, open_topics
from dwellflow.sources.warehouse import Warehouse

REGISTER_SOURCE = "dvf"
PRODUCER_REPORT_TABLE = "producer_reports"
SENT_TABLE = "sent_responses"

_SECTION_KEY = ["harvest_id", "commune_code", "section_key"]
_RECORD_KEY = ["response_id", "record_no"]


def produce_register_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    topic: str = SALES_TOPIC,
    brokers: str | None = None,
    kafka_options: Mapping[str, str] | None = None,
    harvests: Sequence[int] | None = None,
    ad_type_codes: bool = False,
) -> DataFrame:
    """Traverse departments, communes and sections, clean each sale record and publish it as a message.

    Each response is published only once across runs; `harvests` limits a run to the given harvest IDs. Sale messages
    encode houses as 2 and all other lots as 1; `ad_type_codes` uses the ad table's building type codes instead.
    Returns the records published by this run.
    """
    warehouse = Warehouse(spark, data_dir)
    target = Warehouse.for_output(spark, output_dir)
    topics = open_topics(target, brokers, kafka_options)
    return publish_new_sales(
        read_responses(warehouse, harvests),
        warehouse,
        target,
        topics,
        topic,
        ad_type_codes,
    )


def publish_new_sales(
    responses: DataFrame,
    warehouse: Warehouse,
    target: Warehouse,
    topics: Topics,
    topic: str = SALES_TOPIC,
    ad_type_codes: bool = False,
) -> DataFrame:
    """Publish and return the records of reachable, unsent responses, and write their count to the run report."""
    started_at = utc_now()

    def publish_batch(response_ids: DataFrame, label: str) -> DataFrame:
        batch_responses = read_responses(warehouse).join(
            broadcast_if_small(response_ids), "response_id", "left_semi"
        )
        sales, metrics = measure(_clean_sales(batch_responses, ad_type_codes))
        fields = [
            *sales.drop(*_RECORD_KEY).columns,
            lit(f"{started_at.isoformat()}+00:00").alias("last_seen"),
        ]
        topics.publish(
            topic, sales.select(to_json_object(fields).alias("payload")), label
        )
        target.append(
            PRODUCER_REPORT_TABLE,
            build_run_report(warehouse.spark, started_at, sent_count=metrics["rows"]),
            label,
        )
        return sales

    journal = Journal(
        target, SENT_TABLE, ["response_id"], publish_batch, PRODUCER_REPORT_TABLE
    )
    successful = responses.filter(
        f"request_kind = '{MUTATIONS}' AND http_status = 200"
    ).select("response_id", *_SECTION_KEY)
    unsent = journal.unseen(successful)
    if not target.has(SENT_TABLE):
        return journal.record(_get_reachable_response_ids(unsent, responses, warehouse))
    pending_harvest_responses = responses.join(
        as_lookup(unsent.select("harvest_id").distinct()), "harvest_id", "left_semi"
    )
    pending_ids, metrics = measure(
        _get_reachable_response_ids(unsent, pending_harvest_responses, warehouse)
    )
    return (
        journal.record(pending_ids)
        if metrics["rows"]
        else _clean_sales(responses.limit(0), ad_type_codes)
    )


def _get_reachable_response_ids(
    candidates: DataFrame, responses: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return the IDs of candidate responses whose section is reachable from the stored departments."""
    return candidates.join(
        _get_listed_sections(responses, warehouse), _SECTION_KEY, "left_semi"
    ).select("response_id")


def _clean_sales(responses: DataFrame, ad_type_codes: bool) -> DataFrame:
    """Extract and clean the parseable sale records in the responses."""
    sale_type = f"if(home_type = {HOUSE}, {SALE_HOUSE}, {SALE_OTHER})"
    building_type = f"coalesce(home_type, {OTHER})" if ad_type_codes else sale_type
    fields = [
        "home_type",
        "price",
        "area",
        "rooms",
        "latitude",
        "longitude",
        "date_text",
        "is_readable",
    ]
    records = sale_records(
        valid_responses(responses, MUTATIONS), ["response_id", "commune_code"], fields
    )
    return records.filter("is_readable").selectExpr(
        *_RECORD_KEY,
        f"'{REGISTER_SOURCE}' AS source_id",
        "commune_code AS city_insee_code",
        f"{building_type} AS building_type",
        "coalesce(price, 0) AS price",
        "coalesce(area, 0) AS area",
        "try_cast(coalesce(rooms, 0) AS int) AS rooms_count",
        "latitude",
        "longitude",
        "date_text AS publication_date",
    )


def register_deeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the register's lots into one row per deed, so that a multi-lot sale counts once.

    Uses the latest valid response for each section. Every lot repeats the total price of its deed.
    """
    responses = read_responses(Warehouse(spark, data_dir)).dropna(
        subset=["commune_code", "section_key"]
    )
    latest_ids = (
        valid_responses(responses, MUTATIONS)
        .groupBy("commune_code", "section_key")
        .agg(expr("max(struct(fetched_at, response_id)).response_id AS response_id"))
        .select("response_id")
    )
    latest_responses = valid_responses(
        responses.join(as_lookup(latest_ids), "response_id", "left_semi"), MUTATIONS
    )
    deeds = (
        sale_records(
            latest_responses,
            ["commune_code"],
            ["deed_id", "sale_date", "home_type", "price", "area"],
        )
        .filter("deed_id <> ''")
        .groupBy("commune_code", "deed_id")
        .agg(
            F.min("sale_date").alias("sale_date"),
            F.max(when(is_finite("price"), col("price"))).alias("price"),
            count("*").alias("lot_count"),
            expr(f"count_if(home_type = {HOUSE}) AS house_count"),
            expr(f"count_if(home_type = {APARTMENT}) AS flat_count"),
            F.sum(
                when(isnotnull("home_type") & is_positive("area"), col("area"))
            ).alias("home_area"),
        )
        .selectExpr("*", "price / home_area AS unit_price")
    )
    return Warehouse.for_output(spark, output_dir).replace("register_deeds", deeds)


def _get_listed_sections(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the sections discovered by each harvest; a failed request excludes only its own subtree."""
    department_responses = responses.join(
        departments_to_harvest(warehouse), "department_code", "left_semi"
    )
    communes = valid_responses(department_responses, COMMUNES).select(
        "harvest_id", explode(listed_codes()).alias("commune_code")
    )
    sections = valid_responses(responses, SECTIONS).select(
        "harvest_id", "commune_code", explode(listed_codes()).alias("section_key")
    )
    return sections.distinct().join(
        communes.distinct(), ["harvest_id", "commune_code"], "left_semi"
    )
