"""DuckDB SQL reference queries for the monitoring jobs."""

from dwellflow.functions.plain_sql import (
    IS_SALE,
    JSON_NUMERIC_TYPES,
    VALIDATED_MESSAGES,
    ENERGY_CLASSES,
    TYPE_NAMES,
    document,
    is_not_null,
    discrete_percentile,
    spelling,
    parse_timestamp,
)

FETCH_HEALTH = """
SELECT coalesce(source_name, 'unknown') AS source_name, started_at::DATE AS report_day, count(*) AS run_count,
    avg(success::INT) AS success_rate, sum(items)::BIGINT AS item_count,
    60 * sum(items) FILTER (is_timed) / sum(duration_in_seconds) FILTER (is_timed) AS items_per_minute,
    max(ended_at) FILTER (success) AS last_success_at
FROM (
    SELECT *, coalesce(item_processed_count, 0) AS items,
        isfinite(duration_in_seconds) AND duration_in_seconds > 0 AS is_timed
    FROM run_reports WHERE report_kind = 'fetching')
GROUP BY 1, 2
"""

BATCH_LATENCY_SUMMARY = """
SELECT date_trunc('hour', started_at) AS hour_start, count(*) AS batch_count, count(s) AS timed_count,
    avg(s) AS mean_seconds, quantile_cont(s, 0.5) AS p50_seconds, quantile_cont(s, 0.95) AS p95_seconds,
    quantile_cont(s, 0.99) AS p99_seconds, max(s) AS max_seconds
FROM (
    SELECT *, CASE WHEN isfinite(duration_in_seconds) AND duration_in_seconds >= 0 THEN duration_in_seconds END AS s
    FROM run_reports WHERE report_kind = 'analysis')
GROUP BY 1
"""

DISCARD_BREAKDOWN = """
WITH batches AS (
    SELECT started_at::DATE AS report_day, accepted IS NOT TRUE AS is_discarded,
        count(*) OVER (PARTITION BY report_day) AS day_batch_count,
        avg(is_discarded::INT) OVER (PARTITION BY report_day) AS day_error_rate,
        list_distinct([nullif(trim(piece, ' '), '') FOR piece IN string_split(discard_reason, ',')]) AS reasons
    FROM run_reports WHERE report_kind = 'analysis')
SELECT report_day, reason, count(*) AS report_count, day_batch_count, report_count / day_batch_count AS reason_share,
    day_error_rate
FROM (SELECT *, unnest(if(len(reasons) > 0, reasons, ['unknown'])) AS reason FROM batches WHERE is_discarded)
GROUP BY report_day, reason, day_batch_count, day_error_rate
"""

SCHEDULING_HEALTH = """
SELECT started_at::DATE AS report_day, count(*) AS run_count, count(*) FILTER (NOT success) AS failed_count,
    count(*) FILTER (success AND ads = 0) AS idle_count, sum(ads)::BIGINT AS scheduled_ads,
    max(ads)::BIGINT AS largest_run,
    (sum(scheduled_ads) OVER (ORDER BY report_day))::BIGINT AS scheduled_to_date
FROM (SELECT *, coalesce(scheduled_ads_count, 0) AS ads FROM run_reports WHERE report_kind = 'scheduling') GROUP BY 1
"""

DAILY_FLOW_FUNNEL = f"""
WITH events AS (
    SELECT started_at::DATE AS flow_day, report_kind AS kind, item_processed_count, scheduled_ads_count, accepted
    FROM run_reports
    UNION ALL BY NAME SELECT sent_at::DATE AS flow_day, {IS_SALE} AS is_sale FROM ad_messages
    UNION ALL BY NAME SELECT inserted_at::DATE AS flow_day, ad_id FROM property_ads)
SELECT flow_day, coalesce(sum(item_processed_count) FILTER (kind = 'fetching'), 0)::BIGINT AS fetched_items,
    coalesce(sum(scheduled_ads_count) FILTER (kind = 'scheduling'), 0)::BIGINT AS scheduled_ads,
    count(*) FILTER (NOT is_sale) AS listing_messages, count(*) FILTER (is_sale) AS sale_messages,
    count(*) FILTER (kind = 'analysis') AS batch_count,
    count(*) FILTER (kind = 'analysis' AND accepted) AS accepted_batches,
    count(ad_id) AS stored_ads, count(ad_id) / nullif(count(is_sale), 0) AS stored_per_message
FROM events GROUP BY 1
"""

SCHEDULER_OUTAGES = """
WITH gaps AS (
    SELECT started_at AS outage_start, lead(started_at) OVER (ORDER BY started_at) AS outage_end,
        (epoch_us(outage_end) - epoch_us(outage_start)) / 1e6 AS outage_seconds
    FROM (SELECT DISTINCT started_at FROM run_reports WHERE report_kind = 'scheduling' AND success))
SELECT *,
    (SELECT count(*) FROM run_reports
        WHERE report_kind = 'scheduling' AND NOT success AND started_at > outage_start AND started_at < outage_end
    ) AS failed_runs,
    (SELECT coalesce(sum(item_processed_count), 0)::BIGINT FROM run_reports
        WHERE report_kind = 'fetching' AND ended_at > outage_start AND ended_at < outage_end) AS waiting_items
FROM gaps WHERE outage_seconds > 600
"""

FETCH_VOLUME_DROPS = """
SELECT report_id, source_name, started_at, item_processed_count,
    CASE WHEN count(*) OVER recent >= 3 THEN median(item_processed_count::DOUBLE) OVER recent END AS usual_count,
    item_processed_count / usual_count AS volume_ratio,
    coalesce(item_processed_count < usual_count / 2, false) AS is_drop
FROM run_reports WHERE report_kind = 'fetching' AND source_name IS NOT NULL AND item_processed_count > 0
WINDOW recent AS (PARTITION BY source_name ORDER BY started_at, report_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

OFFSET_AUDIT = """
SELECT topic, partition_id, count(*) AS message_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gap_count, coalesce(sum(gap), 0)::BIGINT AS missing_count,
    coalesce(max(gap), 0) AS longest_gap, count(*) FILTER (is_late) AS late_count
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER log - 1 AS gap, sent_at < max(sent_at) OVER log AS is_late
    FROM ad_messages WINDOW log AS (PARTITION BY topic, partition_id ORDER BY msg_offset))
GROUP BY 1, 2
"""

MESSAGE_LATENCY = f"""
WITH batches AS (
    SELECT started_at, arg_min(ended_at, report_id) AS ended_at FROM run_reports WHERE report_kind = 'analysis'
    GROUP BY 1),
latencies AS (
    SELECT topic, sent_at::DATE AS sent_day,
        CASE WHEN ended_at IS NOT NULL THEN greatest(epoch_us(ended_at) - epoch_us(sent_at), 0) / 1e6 END AS s
    FROM ad_messages ASOF LEFT JOIN batches ON sent_at <= started_at)
SELECT topic, sent_day, count(*) AS message_count, count(*) - count(s) AS waiting_count,
    count(*) FILTER (s < 0.2) AS fast_count, avg(s) AS mean_seconds, {discrete_percentile("s", "19 / 20")} AS p95_seconds,
    max(s) AS max_seconds
FROM latencies GROUP BY 1, 2
"""

PAYLOAD_FIELD_PROFILE = f"""
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS object_count
    FROM (SELECT *, {document("payload")} AS doc FROM ad_messages) WHERE json_type(doc) = 'OBJECT')
SELECT topic, entry.key AS field_name,
    CASE WHEN entry.type IN {JSON_NUMERIC_TYPES} THEN 'number' WHEN entry.type = 'VARCHAR' THEN 'text' ELSE lower(entry.type)
    END AS json_type,
    count(*) AS message_count, count(*) / max(object_count) AS topic_share, min(sent_at) AS first_sent_at,
    max(sent_at) AS last_sent_at
FROM objects, json_each(doc) AS entry GROUP BY 1, 2, 3
"""

_VALIDITY_RULES = {
    "building_type": f"list_contains({TYPE_NAMES}, building_type)",
    "is_rent": "true",
    "price": "isfinite(price) AND price > 0",
    "area": "isfinite(area) AND area > 0",
    "latitude": "latitude BETWEEN -90 AND 90",
    "longitude": "longitude BETWEEN -180 AND 180",
    "rooms_count": "rooms_count >= 1",
    "energy_consumption": f"energy_consumption IN {ENERGY_CLASSES}",
    "ges": f"ges IN {ENERGY_CLASSES}",
    "city_insee_code": "regexp_full_match(city_insee_code, '[0-9A-Z]{5}')",
    "publication_date": f"{parse_timestamp('publication_date')} IS NOT NULL",
}

SOURCE_COMPLETENESS = " UNION ALL ".join(
    f"""
    SELECT coalesce(source_id, 'unknown') AS source_id, '{name}' AS field_name, count(*) AS doc_count,
        count(*) - count({name}) AS null_count, count({name}) FILTER (NOT ({condition})) AS bad_count,
        count({name}) FILTER ({condition}) / count(*) AS usable_share
    FROM (SELECT source_id, property_ad_data.* FROM raw_ads) GROUP BY 1"""
    for name, condition in _VALIDITY_RULES.items()
)

# Predicates per field: (check applies to the message, value is present, value is well-formed, value is plausible).
_CHECKS = {
    "city_insee_code": (
        "true",
        is_not_null("city_insee_code"),
        "length(city_insee_code) >= is_sale::INT",
        "true",
    ),
    "building_type": (
        "true",
        is_not_null("building_type"),
        "building_type IS NOT NULL",
        "building_type IN (1, 2)",
    ),
    "rooms_count": (
        "is_sale OR is_given",
        is_not_null("rooms_count"),
        "rooms_count IS NOT NULL",
        "rooms_count > 0",
    ),
    "price": (
        "true",
        is_not_null("price"),
        "if(is_sale, price IS NOT NULL, isfinite(price))",
        "price > 200 AND price < 1e7",
    ),
    "area": (
        "true",
        is_not_null("area"),
        "if(is_sale, area IS NOT NULL, isfinite(area))",
        "NOT area <= 0",
    ),
    "latitude": (
        "is_given",
        is_not_null("latitude"),
        "if(is_sale, latitude IS NOT NULL, isfinite(latitude))",
        "true",
    ),
    "longitude": (
        "is_given",
        is_not_null("longitude"),
        "if(is_sale, longitude IS NOT NULL, isfinite(longitude))",
        "true",
    ),
    "is_rent": ("NOT is_sale", is_not_null("is_rent"), "is_rent IS NOT NULL", "true"),
    "energy_consumption": (
        "NOT is_sale",
        is_not_null("energy_consumption"),
        "energy_consumption IS NOT NULL",
        "true",
    ),
    "ges": ("NOT is_sale", is_not_null("ges"), "ges IS NOT NULL", "true"),
    "listed_at": (
        "NOT is_sale",
        f"coalesce({spelling('last_seen')}, '') <> '' OR {is_not_null('publication_date')}",
        "listed_at IS NOT NULL",
        "true",
    ),
}
_FIELD_ERRORS = " UNION ALL BY NAME ".join(
    f"""
    SELECT *, '{name}' AS field_name, {is_present} AS is_given,
        CASE WHEN NOT is_given THEN 'missing' WHEN ({is_well_formed}) IS NOT TRUE THEN 'malformed'
            WHEN is_sale AND NOT ({is_plausible}) THEN 'implausible' END AS fault
    FROM rejected WHERE json_type(doc) = 'OBJECT' AND ({is_applicable}) AND fault IS NOT NULL"""
    for name, (
        is_applicable,
        is_present,
        is_well_formed,
        is_plausible,
    ) in _CHECKS.items()
)

REJECTION_CAUSES = f"""
WITH {VALIDATED_MESSAGES},
rejected AS MATERIALIZED (FROM judged WHERE verdict <> 'accepted'),
faults AS (
    SELECT *, 'payload' AS field_name, if(doc IS NULL, 'not_json', 'not_an_object') AS fault
    FROM rejected WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
    UNION ALL BY NAME {_FIELD_ERRORS})
SELECT if(is_sale, 'sale', 'listing') AS route, field_name, fault, count(*) AS message_count,
    count(*) FILTER (fault_count = 1) AS sole_cause_count, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM (SELECT *, count(*) OVER (PARTITION BY topic, partition_id, msg_offset) AS fault_count FROM faults)
GROUP BY 1, 2, 3
"""
