"""DuckDB reference queries for the jobs that process logged API requests."""

from dwellflow.functions.plain_sql import (
    AD_FIELDS,
    CITY_CODES,
    PRICE_PER_M2,
    document,
    flag,
    is_not_null,
    kind,
    letter,
    number,
    score,
    text,
    time,
    type_code,
    whole,
)

# Request body fields: "?" marks a field that may be absent or null, and "!" one that must be present but may be null.
_TERRITORY_FIELDS = {
    "region_insee_code": text,
    "name": text,
    "capital_city_insee_code?": text,
    "area?": number,
    "population?": whole,
}
_RUN_FIELDS = {
    "success": flag,
    "started_at": time,
    "ended_at": time,
    "duration_in_seconds": number,
}
_BODY_SCHEMAS = {
    "property_ads": {
        "city_insee_code": text,
        "building_type": type_code,
        "is_rental": flag,
        "price": number,
        "area": number,
        "publication_date": time,
        "rooms_count?": whole,
        "longitude?": number,
        "latitude?": number,
        "energy_consumption?": letter,
        "ges?": letter,
    },
    "regions": _TERRITORY_FIELDS,
    "departments": {**_TERRITORY_FIELDS, "department_insee_code": text},
    "cities": {
        "city_insee_code": text,
        "name": text,
        "department_insee_code": text,
        "zip_code": whole,
        "population?": whole,
        "area?": number,
        "latitude!": number,
        "longitude!": number,
    },
    "fetching_reports": {
        **_RUN_FIELDS,
        "source_name": text,
        "fetch_type": whole,
        "item_processed_count": whole,
    },
    "scheduling_reports": {**_RUN_FIELDS, "scheduled_ads_count": whole},
    "analysis_reports": {**_RUN_FIELDS, "accepted": flag, "discard_reason?": text},
}
_REPORTS = ("fetching_reports", "scheduling_reports", "analysis_reports")


def _validated_requests_sql(*resources: str) -> str:
    selects = []
    for resource in resources:
        field_exprs, error_exprs = [], []
        for spec, parser in _BODY_SCHEMAS[resource].items():
            name = spec.rstrip("?!")
            must_parse = {
                "?": is_not_null(name),
                "!": f"{kind(name)} IS DISTINCT FROM 'NULL'",
            }.get(spec[-1], "true")
            field_exprs.append(f"{parser(name)} AS {name}")
            error_exprs.append(
                f"CASE WHEN {name} IS NULL AND {must_parse} THEN '{name}' END"
            )
        selects.append(f"""
            SELECT *, CASE WHEN json_type(doc) = 'OBJECT'
                THEN coalesce(list_aggregate(list_sort([{", ".join(error_exprs)}]), 'string_agg', ','), '')
                ELSE 'body' END AS bad_fields
            FROM (SELECT *, {", ".join(field_exprs)}
                FROM (SELECT *, {document("request_body")} AS doc FROM api_requests
                    WHERE resource_name = '{resource}'))""")
    return f"({' UNION ALL BY NAME '.join(selects)})"


def _merge_sql(table: str, key: str, fields: str, preserved_columns: str) -> str:
    id_column = key.split(",")[0]
    return f"""
    survivors AS (
        SELECT * FROM {table} ANTI JOIN (SELECT * FROM calls WHERE http_method = 'DELETE') USING ({key})),
    edits AS (
        SELECT {key}, {fields} FROM calls WHERE http_method = 'PUT' AND bad_fields = ''
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY received_at DESC, request_id DESC) = 1),
    merged AS (
        SELECT *, 'none' AS last_change FROM survivors ANTI JOIN edits USING ({key})
        UNION ALL BY NAME
        SELECT edits.*, {preserved_columns}, 'updated' AS last_change FROM edits JOIN survivors USING ({key})
        UNION ALL BY NAME
        SELECT {key}, {fields}, received_at AS inserted_at, 'created' AS last_change FROM (
            SELECT * REPLACE ((SELECT coalesce(max({id_column}), 0) FROM {table})
                + row_number() OVER (ORDER BY received_at, request_id) AS {id_column})
            FROM calls WHERE http_method = 'POST' AND bad_fields = ''))"""


VALIDATE_REQUEST_BODIES = f"""
SELECT request_id, resource_name, bad_fields = '' AS is_valid, bad_fields
FROM {_validated_requests_sql(*_BODY_SCHEMAS)} WHERE http_method IN ('POST', 'PUT')
"""

# Place requests that can modify data, parsed and sorted in the order they are applied.
EFFECTIVE_PLACE_REQUESTS = f"""
SELECT * EXCLUDE (doc) FROM {_validated_requests_sql("regions", "departments", "cities")}
WHERE http_method = 'DELETE' OR (http_method IN ('POST', 'PUT') AND bad_fields = '') ORDER BY received_at, request_id
"""

# All requests for the seven resources, parsed and sorted in request order.
VALIDATED_REQUESTS = f"SELECT * EXCLUDE (doc) FROM {_validated_requests_sql(*_BODY_SCHEMAS)} ORDER BY received_at, request_id"

VALIDATED_AD_REQUESTS = f"SELECT * FROM {_validated_requests_sql('property_ads')}"

APPLY_AD_REQUESTS = f"""
WITH calls AS MATERIALIZED ({VALIDATED_AD_REQUESTS}),
stored AS (SELECT *, {PRICE_PER_M2} AS first_price FROM property_ads),
{_merge_sql("stored", "ad_id", AD_FIELDS, "inserted_at, first_price")}
SELECT ad_id, {AD_FIELDS}, {score("energy_consumption")} AS energy_consumption_score, {score("ges")} AS ges_score,
    CASE WHEN last_change = 'created' THEN {PRICE_PER_M2} ELSE first_price END AS price_per_m2, inserted_at, last_change
FROM merged
"""

_REPORT_FIELDS = """success, started_at, ended_at, duration_in_seconds, source_name, fetch_type, item_processed_count,
    scheduled_ads_count, accepted, discard_reason"""

APPLY_REPORT_REQUESTS = f"""
WITH calls AS MATERIALIZED (SELECT *, split_part(resource_name, '_', 1) AS report_kind
    FROM {_validated_requests_sql(*_REPORTS)}),
{_merge_sql("run_reports", "report_id, report_kind", _REPORT_FIELDS, "inserted_at")}
SELECT report_id, report_kind, {_REPORT_FIELDS}, inserted_at, last_change FROM merged
"""

_PLACES = """(
    SELECT 'regions' AS resource_name, region_insee_code AS geo_code, region_name AS place_name,
        NULL::VARCHAR AS parent_code, capital_city_insee_code, area, population, NULL::INT AS zip_code,
        NULL::DOUBLE AS latitude, NULL::DOUBLE AS longitude FROM geo_regions
    UNION ALL SELECT 'departments', department_insee_code, department_name, region_insee_code, capital_city_insee_code,
        area, population, NULL, NULL, NULL FROM geo_departments
    UNION ALL SELECT 'cities', city_insee_code, city_name, department_insee_code, NULL, area, population, zip_code,
        latitude, longitude FROM geo_cities)"""

STORED_PLACES = f"SELECT * FROM {_PLACES}"

LOOKUP_BY_KEY = f"""
WITH reads AS (SELECT * FROM api_requests WHERE http_method = 'GET')
SELECT request_id, resource_name, inserted_at IS NOT NULL AS found, {AD_FIELDS}, inserted_at
FROM reads LEFT JOIN property_ads USING (ad_id) WHERE resource_name = 'property_ads' AND ad_id IS NOT NULL
UNION ALL BY NAME
SELECT request_id, resource_name, place_name IS NOT NULL AS found, place_name
FROM reads LEFT JOIN {_PLACES} USING (resource_name, geo_code)
WHERE resource_name IN ('regions', 'departments', 'cities') AND geo_code IS NOT NULL
UNION ALL BY NAME
SELECT request_id, resource_name, inserted_at IS NOT NULL AS found, success, started_at, inserted_at
FROM reads LEFT JOIN (SELECT *, report_kind || '_reports' AS resource_name FROM run_reports)
    USING (resource_name, report_id)
WHERE resource_name IN {_REPORTS} AND report_id IS NOT NULL
"""

_LIST_REQUESTS = """(
    SELECT request_id, resource_name, ad_id IS NULL AS lists_ads, report_id IS NULL AS lists_reports,
        geo_code IS NULL AS lists_places, q,
        coalesce(q.city_insee_code, q.building_type::VARCHAR, q.is_rental::VARCHAR, q.energy_consumption,
            q.min_price::VARCHAR, q.max_price::VARCHAR, q.min_area::VARCHAR) IS NOT NULL AS has_filter,
        greatest(coalesce(q.skip_rows, 0), 0)::BIGINT AS skipped, greatest(coalesce(q.page_size, 10), 0)::BIGINT AS size
    FROM (SELECT *, query_params AS q FROM api_requests) WHERE http_method = 'GET')"""


def _pagination_sql(source: str, order_by: str, condition: str) -> str:
    return f"""(
    SELECT request_id, (place - skipped)::INT AS page_position, r.* EXCLUDE (place)
    FROM {_LIST_REQUESTS} l JOIN (SELECT *, row_number() OVER (PARTITION BY resource_name ORDER BY {order_by}) AS place
        FROM {source}) r
        ON place > skipped AND place <= skipped + size AND r.resource_name = l.resource_name
    WHERE {condition})"""


PAGE_ADS = f"""
SELECT request_id, page_position, ad_id, {AD_FIELDS}, inserted_at
FROM {_pagination_sql("(SELECT *, 'property_ads' AS resource_name FROM property_ads)", "ad_id", "lists_ads AND NOT has_filter")}
"""

PAGE_PLACES = f"SELECT * FROM {_pagination_sql(_PLACES, 'geo_code', 'lists_places')}"

PAGE_REPORTS = f"""
SELECT * EXCLUDE (resource_name)
FROM {_pagination_sql("(SELECT *, report_kind || '_reports' AS resource_name FROM run_reports)", "report_id", "lists_reports")}
"""

SEARCH_ADS = f"""
SELECT ad_id, {AD_FIELDS}, inserted_at, department_code FROM property_ads JOIN {CITY_CODES} USING (city_insee_code)
WHERE building_type IN (1, 2) AND NOT is_rental AND price BETWEEN 100000 AND 400000 AND area BETWEEN 40 AND 150
    AND energy_consumption IN ('A', 'B', 'C', 'D') AND year(publication_date) = 2024
    AND department_code IN ('07', '12', '7A', '991')
"""

ANSWER_AD_SEARCHES = f"""
SELECT request_id, count(ad_id) AS match_count,
    coalesce(array_to_string(list(ad_id ORDER BY ad_id)[skipped + 1:skipped + size], ','), '') AS page_ids
FROM (SELECT * FROM {_LIST_REQUESTS} WHERE resource_name = 'property_ads' AND lists_ads AND has_filter)
LEFT JOIN property_ads a ON (q.city_insee_code IS NULL OR q.city_insee_code = a.city_insee_code)
    AND (q.building_type IS NULL OR q.building_type = a.building_type)
    AND (q.is_rental IS NULL OR q.is_rental = a.is_rental)
    AND (q.energy_consumption IS NULL OR q.energy_consumption = a.energy_consumption)
    AND (q.min_price IS NULL OR (price >= q.min_price AND NOT isnan(price)))
    AND (q.max_price IS NULL OR (price <= q.max_price AND NOT isnan(q.max_price)))
    AND (q.min_area IS NULL OR (area >= q.min_area AND NOT isnan(area)))
GROUP BY request_id, skipped, size
"""
