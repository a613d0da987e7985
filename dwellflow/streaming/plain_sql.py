"""DuckDB reference queries for the expected output of the streaming jobs after all input is processed."""

from dwellflow.functions.plain_sql import (
    CITY_HIERARCHY,
    HAS_VALID_COORDINATES,
    VALIDATED_MESSAGES,
    ENERGY_CLASSES,
    PRICE_PER_M2,
    document,
    score,
)
from dwellflow.plans.api.plain_sql import VALIDATED_AD_REQUESTS

# The analyzer's output ads, excluding randomly sampled and generated columns.
ANALYZED_ADS = f"""
WITH {VALIDATED_MESSAGES}
SELECT *, {PRICE_PER_M2} AS price_per_m2 FROM (
    SELECT topic, partition_id, msg_offset, city_insee_code, building_type,
        if(is_sale, price <= 5000, is_rent) AS is_rental,
        price, if(isfinite(area), area, 0) AS area, rooms_count, if(isfinite(latitude), latitude, NULL) AS latitude,
        if(isfinite(longitude), longitude, NULL) AS longitude, listed_at,
        if(is_sale, NULL, energy_consumption || ges) AS listed_letters
    FROM judged WHERE verdict = 'accepted')
"""

# The deduplicated messages. Which duplicate the stream keeps is nondeterministic.
DISTINCT_PAYLOADS = """
SELECT DISTINCT topic, sha256(payload) AS payload_sha256, strlen(payload) AS payload_bytes
FROM ad_messages WHERE payload IS NOT NULL
"""

STREAM_TOPIC_THROUGHPUT = f"""
SELECT topic, date_trunc('minute', sent_at) AS minute_start, count(*) AS message_count,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, coalesce(max(strlen(payload)), 0) AS largest_bytes,
    count(*) - count({document("payload")}) AS unreadable_count, count(*) / 60 AS messages_per_second
FROM ad_messages GROUP BY 1, 2
"""

STREAM_CLASS_PRICES = f"""
WITH {VALIDATED_MESSAGES}
SELECT listed_at::DATE AS listing_day, is_rent AS is_rental, energy_consumption, count(*) AS ad_count,
    avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price,
    avg(price / area) FILTER (area > 0) AS mean_unit_price
FROM judged WHERE verdict = 'accepted' AND NOT is_sale GROUP BY 1, 2, 3
"""

STREAM_DEPARTMENT_ACTIVITY = f"""
WITH {VALIDATED_MESSAGES}
SELECT sent_at::DATE AS sent_day, coalesce(department_code, 'unknown') AS department_code, department_name,
    count(*) FILTER (is_sale) AS sale_count, count(*) FILTER (NOT is_sale) AS listing_count,
    avg({score("ges")}) FILTER (NOT is_sale) AS mean_ges_score
FROM judged LEFT JOIN {CITY_HIERARCHY} USING (city_insee_code) WHERE json_type(doc) = 'OBJECT' GROUP BY 1, 2, 3
"""

STREAM_CRAWL_VELOCITY = f"""
SELECT source_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS item_count,
    count(*) / 15 AS items_per_minute,
    count(*) FILTER (ad_item.energy_consumption IN {ENERGY_CLASSES} AND ad_item.ges IN {ENERGY_CLASSES}) / count(*) AS rated_share
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM crawl_events WHERE event_kind = 'item')
GROUP BY 1, 2
"""

STREAM_CRAWL_SESSIONS = """
WITH items AS (
    SELECT *, event_time > lag(event_time)
        OVER (PARTITION BY source_id ORDER BY event_time) + INTERVAL 600 SECOND AS opens
    FROM crawl_events WHERE event_kind = 'item')
SELECT source_id, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS item_count,
    count(*) / nullif((epoch_us(burst_end) - epoch_us(burst_start)) / 60e6, 0) AS items_per_minute
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_id ORDER BY event_time) AS burst FROM items)
GROUP BY source_id, burst
"""

STREAM_BLOCKED_SOURCES = """
WITH runs AS (
    SELECT source_name, started_at, bool_or(success) AS succeeded,
        min(CASE WHEN succeeded THEN started_at END)
        OVER (PARTITION BY source_name ORDER BY started_at DESC) AS recovered_at
    FROM run_reports WHERE report_kind = 'fetching' AND source_name IS NOT NULL GROUP BY 1, 2)
SELECT source_name, min(started_at) AS first_failed_at, list(started_at ORDER BY started_at)[3] AS alerted_at,
    max(started_at) AS last_failed_at, count(*) AS failed_runs, recovered_at
FROM runs WHERE NOT succeeded GROUP BY source_name, recovered_at HAVING failed_runs >= 3
"""

STREAM_LISTING_SALE_MATCH = f"""
WITH {VALIDATED_MESSAGES},
usable AS (SELECT * FROM judged WHERE is_well_formed AND {HAS_VALID_COORDINATES} AND isfinite(price) AND price > 0)
SELECT s.partition_id AS sale_partition_id, s.msg_offset AS sale_offset, l.topic AS listing_topic,
    l.partition_id AS listing_partition_id, l.msg_offset AS listing_offset, city_insee_code, s.price AS sold_price,
    l.price AS asked_price, s.price / l.price AS sold_to_asked,
    (epoch_us(s.sent_at) - epoch_us(l.sent_at)) / 86400e6 AS days_between, l.energy_consumption
FROM usable s JOIN usable l USING (city_insee_code, latitude, longitude)
WHERE s.is_sale AND NOT l.is_sale AND NOT l.is_rent AND days_between BETWEEN 0 AND 30
"""

STREAM_AD_CHANGES = f"""
WITH effective AS (
    SELECT *, row_number() OVER turns AS turn FROM ({VALIDATED_AD_REQUESTS})
    WHERE http_method = 'DELETE' OR (http_method = 'PUT' AND bad_fields = '')
    WINDOW turns AS (PARTITION BY ad_id ORDER BY received_at, request_id)
    QUALIFY count(*) FILTER (http_method = 'DELETE') OVER (turns ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0),
latest AS (
    SELECT * FROM (
        SELECT ad_id, 0 AS turn, price, area, energy_consumption, ges FROM property_ads
        UNION ALL SELECT ad_id, turn, price, area, energy_consumption, ges FROM effective WHERE http_method = 'PUT')
    QUALIFY turn = max(turn) OVER (PARTITION BY ad_id))
SELECT ad_id, bool_or(http_method = 'DELETE') AS is_deleted, count(*) FILTER (http_method = 'PUT') AS update_count,
    l.price, l.area, l.energy_consumption, l.ges, max(received_at) AS changed_at
FROM effective SEMI JOIN property_ads USING (ad_id) JOIN latest l USING (ad_id) GROUP BY ALL
"""
