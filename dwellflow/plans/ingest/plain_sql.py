"""DuckDB reference queries for the expected output of the ingest jobs."""

from dwellflow.functions.plain_sql import (
    CITY_CODES,
    DECIMAL_PATTERN,
    VALIDATED_MESSAGES,
    ENERGY_CLASSES,
    PRICE_PER_M2,
    REGISTER,
    TYPE_NAMES,
    energy_class_label,
    zero_pad_code,
    score,
)
from dwellflow.plans.api.plain_sql import APPLY_AD_REQUESTS

_OFFER_COLUMNS = """is_rent, price, area, latitude, longitude, rooms_count, energy_consumption, ges, city_insee_code,
    publication_date"""
_DOCUMENTS_WITH_WATERMARKS = """(SELECT source_id, last_seen, property_ad_data.*, old_mark,
        coalesce(last_seen > coalesce(old_mark, '-infinity'), false) AS is_due
    FROM raw_ads
    LEFT JOIN (SELECT source_id, max(last_schedule_date) AS old_mark FROM schedule_marks GROUP BY 1) USING (source_id)
    WHERE source_id IS NOT NULL)"""
_LABEL_TO_BUILDING_TYPE = """CASE WHEN label IN ('house', 'townhouse', 'castle') THEN 'HOUSE'
    WHEN label IN ('flat', 'apartment', 'loft') THEN 'APARTMENT'
    WHEN label IN ('programme', 'immeuble', 'building') THEN 'BUILDING'
    WHEN label IN ('terrain', 'land') THEN 'LAND' WHEN label = 'parking' THEN 'PARKING'
    WHEN label IN ('office', 'bureau') THEN 'OFFICE'
    WHEN label IN ('commerce', 'shop', 'local_commercial') THEN 'SHOP'
    WHEN label IN ('entrepot', 'warehouse') THEN 'WAREHOUSE' ELSE 'OTHER' END"""

STORE_CRAWL_RUNS = f"""
WITH last_runs AS (
    SELECT source_id, run_id FROM crawl_events GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY min(event_time) DESC, run_id DESC) = 1),
items AS (
    SELECT source_id, event_time, ad_item.*, lower(ad_item.type_label) AS label
    FROM crawl_events SEMI JOIN last_runs USING (source_id, run_id) WHERE event_kind = 'item' AND ad_item IS NOT NULL)
SELECT source_id, event_time AS last_seen,
    {_LABEL_TO_BUILDING_TYPE} AS building_type,
    {_OFFER_COLUMNS}, true AS is_new
FROM items
UNION ALL BY NAME
SELECT source_id, last_seen, property_ad_data.*, false AS is_new FROM raw_ads ANTI JOIN last_runs USING (source_id)
"""

FETCH_RUN_REPORTS = """
SELECT source_id AS source_name, run_id, 1 AS fetch_type, bool_or(event_kind = 'item') AS success,
    min(event_time) AS started_at, max(event_time) FILTER (event_kind = 'closed') AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_in_seconds,
    count(*) FILTER (event_kind = 'item') AS item_processed_count
FROM crawl_events GROUP BY 1, 2 HAVING ended_at IS NOT NULL
"""

CRAWL_CHURN = """
WITH runs AS (
    SELECT source_id, run_id, lag(run_id)
        OVER (PARTITION BY source_id ORDER BY min(event_time), run_id) AS previous_run_id
    FROM crawl_events GROUP BY 1, 2
    HAVING bool_or(event_kind = 'closed') AND bool_or(event_kind = 'item' AND ad_item IS NOT NULL)
    QUALIFY previous_run_id IS NOT NULL),
offers AS MATERIALIZED (
    SELECT source_id, run_id, min(price) FILTER (isfinite(price)) AS price,
        dense_rank() OVER (ORDER BY city_insee_code, is_rent, area, rooms_count, latitude, longitude) AS offer
    FROM (SELECT source_id, run_id, ad_item.* FROM crawl_events WHERE event_kind = 'item' AND ad_item IS NOT NULL)
    GROUP BY source_id, run_id, city_insee_code, is_rent, area, rooms_count, latitude, longitude),
later AS (SELECT * FROM runs JOIN offers USING (source_id, run_id)),
earlier AS (SELECT r.*, offer, price
    FROM runs r JOIN offers o ON o.source_id = r.source_id AND o.run_id = previous_run_id)
SELECT source_id, run_id, previous_run_id, count(*) FILTER (e.offer IS NULL) AS new_count,
    count(*) FILTER (l.offer IS NULL) AS gone_count, count(*) FILTER (l.offer = e.offer) AS kept_count,
    count(*) FILTER (l.price < e.price) AS cheaper_count, count(*) FILTER (l.price > e.price) AS dearer_count
FROM later l FULL JOIN earlier e USING (source_id, run_id, previous_run_id, offer) GROUP BY 1, 2, 3
"""

SCHEDULE_NEW_ADS = f"""
SELECT 'property-ads' AS topic, source_id, last_seen, building_type, {_OFFER_COLUMNS} FROM {_DOCUMENTS_WITH_WATERMARKS} WHERE is_due
"""

SCHEDULER_SOURCE_STATUS = f"""
SELECT source_id, count(*) AS ad_count, count(*) - count(last_seen) AS undated_count, max(last_seen) AS newest_seen,
    old_mark, count(*) FILTER (is_due) AS sent_count,
    CASE WHEN sent_count > 0 THEN 'scheduled' ELSE 'up_to_date' END AS source_status,
    max(last_seen) FILTER (is_due) AS new_mark, (sum(sent_count) OVER ())::BIGINT AS scheduled_ads_count
FROM {_DOCUMENTS_WITH_WATERMARKS} GROUP BY source_id, old_mark
"""

LISTINGS_END_TO_END = rf"""
WITH due AS (
    SELECT *, coalesce(list_position({TYPE_NAMES}, building_type),
        CASE WHEN regexp_full_match(building_type,
        '\s*{DECIMAL_PATTERN}\s*') THEN try_cast(building_type AS DOUBLE) END) AS code
    FROM {_DOCUMENTS_WITH_WATERMARKS} WHERE is_due)
SELECT city_insee_code, code::INT AS building_type, is_rent AS is_rental, price, area, last_seen AS publication_date,
    rooms_count, longitude, latitude, energy_consumption, ges,
    {score("energy_consumption")} AS energy_consumption_score,
    {score("ges")} AS ges_score, {PRICE_PER_M2} AS price_per_m2
FROM due
WHERE code IN (1, 2, 3, 4, 5, 6, 7, 8, 9) AND is_rent IS NOT NULL AND city_insee_code IS NOT NULL AND isfinite(price)
    AND isfinite(area) AND isfinite(coalesce(latitude, 0)) AND isfinite(coalesce(longitude, 0))
    AND energy_consumption IN {ENERGY_CLASSES} AND ges IN {ENERGY_CLASSES}
"""

CLASSIFY_MESSAGES = f"""
WITH {VALIDATED_MESSAGES}
SELECT topic, partition_id, msg_offset, CASE WHEN is_sale THEN 'sale' ELSE 'listing' END AS route, verdict FROM judged
"""

ANALYSIS_BATCH_REPORTS = f"""
WITH {VALIDATED_MESSAGES},
minutes AS (
    SELECT hour_start + to_minutes(unnest(range(60))) AS batch_start
    FROM (SELECT DISTINCT date_trunc('hour', sent_at) AS hour_start FROM ad_messages))
SELECT batch_start, count(*) FILTER (verdict = 'accepted') AS accepted_count,
    count(*) FILTER (verdict <> 'accepted') AS rejected_count, accepted_count > 0 AS accepted,
    CASE WHEN NOT accepted THEN coalesce(string_agg(DISTINCT verdict, ',' ORDER BY verdict), 'no_records')
    END AS discard_reason, true AS success
FROM minutes LEFT JOIN judged ON date_trunc('minute', sent_at) = batch_start GROUP BY 1
"""

PRODUCE_REGISTER_SALES = f"""
WITH {REGISTER}
SELECT response_id, record_no::INT AS record_no, 'dvf' AS source_id, commune_code AS city_insee_code,
    CASE WHEN type_local = 'Maison' THEN 2 ELSE 1 END AS building_type, price, area, rooms_count, latitude, longitude,
    date_text AS publication_date
FROM records SEMI JOIN listed_sections USING (harvest_id, commune_code, section_key) WHERE is_clean
"""

# Columns of the stored register sales, excluding imputed values and run timestamps.
STORED_REGISTER_SALES = f"""
SELECT *, {PRICE_PER_M2} AS price_per_m2 FROM (
    SELECT city_insee_code, building_type, price <= 5000 AS is_rental, price, if(isfinite(area), area, 0) AS area,
        rooms_count, if(isfinite(longitude), longitude, NULL) AS longitude,
        if(isfinite(latitude), latitude, NULL) AS latitude
    FROM ({PRODUCE_REGISTER_SALES}) WHERE price > 200 AND price < 10000000 AND NOT area <= 0 AND rooms_count > 0)
"""

REGISTER_FAILED_BRANCHES = f"""
WITH {REGISTER},
attempts AS (
    SELECT *, response_id IN (SELECT response_id FROM good) AS is_good,
        CASE request_kind WHEN 'communes' THEN department_code WHEN 'sections' THEN commune_code
            ELSE commune_code || '/' || section_key END AS branch_code
    FROM register_responses),
expected AS (
    SELECT harvest_id, request_kind, branch_code FROM attempts
    WHERE request_kind = 'communes' AND branch_code IN (SELECT {zero_pad_code("department_insee_code")} FROM geo_departments)
    UNION SELECT harvest_id, 'sections', commune_code FROM listed_communes
    UNION SELECT harvest_id, 'mutations', commune_code || '/' || section_key FROM listed_sections)
SELECT harvest_id, request_kind, branch_code, count(response_id) AS attempt_count,
    CASE WHEN attempt_count = 0 THEN 'not_landed' ELSE CASE last(http_status ORDER BY response_id)
        WHEN 429 THEN 'throttled' WHEN 404 THEN 'not_found' WHEN 200 THEN 'bad_body' ELSE 'failed' END END AS cause
FROM expected LEFT JOIN attempts USING (harvest_id, request_kind, branch_code)
GROUP BY 1, 2, 3 HAVING count(*) FILTER (is_good) = 0
"""

REGISTER_VOLUME_ROLLUP = f"""
WITH {REGISTER},
counted AS (
    SELECT coalesce(g.department_code, 'unknown') AS d, coalesce(g.commune_code, 'unknown') AS c,
        coalesce(g.section_key, 'unknown') AS s, response_id, record_no, is_clean
    FROM good g LEFT JOIN records USING (response_id) WHERE g.request_kind = 'mutations')
SELECT CASE WHEN d IS NULL THEN 'total' WHEN c IS NULL THEN 'department' WHEN s IS NULL THEN 'commune' ELSE 'section'
    END AS rollup_level,
    coalesce(d, 'all') AS department_code, coalesce(c, 'all') AS commune_code, coalesce(s, 'all') AS section_key,
    count(DISTINCT response_id) AS response_count, count(record_no) AS record_count,
    count(*) FILTER (is_clean) AS clean_count
FROM counted GROUP BY ROLLUP (d, c, s)
"""

REGISTER_DEEDS = f"""
WITH {REGISTER},
latest AS (
    SELECT response_id FROM good WHERE request_kind = 'mutations' AND commune_code IS NOT NULL
        AND section_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY commune_code, section_key ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT *, price / home_area AS unit_price FROM (
    SELECT commune_code, deed_id, min(sale_date) AS sale_date,
        max(stated_price) FILTER (isfinite(stated_price)) AS price,
        count(*) AS lot_count, count(*) FILTER (type_local = 'Maison') AS house_count,
        count(*) FILTER (type_local = 'Appartement') AS flat_count,
        sum(area) FILTER (type_local IN ('Maison', 'Appartement') AND isfinite(area) AND area > 0) AS home_area
    FROM records SEMI JOIN latest USING (response_id) WHERE deed_id <> '' GROUP BY 1, 2)
"""

HARVEST_SUMMARY = """
WITH attempts AS (
    SELECT *, row_number() OVER request = 1 AS is_first, count(*) OVER request AS tries,
        count(*) FILTER (http_status = 200) OVER request AS answers
    FROM register_responses
    WINDOW request AS (PARTITION BY harvest_id, request_kind, CASE request_kind WHEN 'communes' THEN [department_code]
        WHEN 'mutations' THEN [commune_code, section_key] ELSE [commune_code] END))
SELECT harvest_id, request_kind, count(*) FILTER (is_first) AS request_count,
    count(*) FILTER (is_first AND tries > 1) AS retried_count,
    count(*) FILTER (is_first AND answers = 0) AS unanswered_count, count(*) AS attempt_count,
    count(*) FILTER (http_status = 429) / count(*) AS throttled_share, min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at
FROM attempts GROUP BY 1, 2
"""

PORTAL_LABEL_COVERAGE = f"""
SELECT source_id, label AS type_label, {_LABEL_TO_BUILDING_TYPE} AS building_type, count(*) AS item_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source_id) AS source_share, min(event_time) AS first_seen_at
FROM (SELECT *, lower(ad_item.type_label) AS label FROM crawl_events WHERE event_kind = 'item' AND ad_item IS NOT NULL)
GROUP BY source_id, label
"""

# Each downstream stage reuses its job's query, with CTEs shadowing its input tables with the upstream results.
SOURCES_TO_DASHBOARD = f"""
WITH crawled AS (SELECT source_id, last_seen, struct_pack(building_type, {_OFFER_COLUMNS}) AS property_ad_data
    FROM ({STORE_CRAWL_RUNS})),
advanced AS (FROM schedule_marks UNION ALL SELECT source_id, new_mark FROM ({SCHEDULER_SOURCE_STATUS})),
cycles AS (SELECT response_id, if(max(fetched_at) OVER (PARTITION BY harvest_id) < '2025-07-04', 1, 2) AS cycle_no
    FROM register_responses),
ads AS (
    SELECT *, if(last_change = 'created', 'call', 'stored') AS origin, if(last_change = 'created', 2, 0) AS cycle_no
    FROM ({APPLY_AD_REQUESTS})
    UNION ALL BY NAME SELECT *, 'listing' AS origin, 1 AS cycle_no FROM ({LISTINGS_END_TO_END})
    UNION ALL BY NAME SELECT *, 'listing' AS origin, 2 AS cycle_no
    FROM (WITH raw_ads AS (FROM crawled), schedule_marks AS (FROM advanced) FROM ({LISTINGS_END_TO_END}))
    UNION ALL BY NAME SELECT city_insee_code, price, area, price <= 5000 AS is_rental, 'register' AS origin, cycle_no
    FROM ({PRODUCE_REGISTER_SALES}) JOIN cycles USING (response_id)
    WHERE price > 200 AND price < 10000000 AND NOT area <= 0 AND rooms_count > 0)
SELECT origin, cycle_no, coalesce(department_code, 'unknown') AS department_code, is_rental,
    if(origin = 'register', 'drawn', {energy_class_label("energy_consumption")}) AS energy_class, count(*) AS ad_count,
    avg(price / area) FILTER (isfinite(price) AND isfinite(area) AND price > 0 AND area > 0) AS mean_unit_price
FROM ads LEFT JOIN {CITY_CODES} USING (city_insee_code) GROUP BY 1, 2, 3, 4, 5
"""
