"""Names and declared schemas of the tables that the jobs read. All timestamps are timezone-naive UTC."""

AD_TABLE = "property_ads"
MESSAGE_TABLE = "ad_messages"
DOCUMENT_TABLE = "raw_ads"
CRAWL_TABLE = "crawl_events"
MARK_TABLE = "schedule_marks"
RESPONSE_TABLE = "register_responses"
REPORT_TABLE = "run_reports"
REQUEST_TABLE = "api_requests"
REGION_TABLE = "geo_regions"
DEPARTMENT_TABLE = "geo_departments"
CITY_TABLE = "geo_cities"
GEO_LINE_TABLE = "geo_csv_lines"

# Offer fields recorded by a crawler, excluding the building type.
_OFFER_TYPES = {
    "is_rent": "boolean",
    "price": "double",
    "area": "double",
    "latitude": "double",
    "longitude": "double",
    "rooms_count": "int",
    "energy_consumption": "string",
    "ges": "string",
    "city_insee_code": "string",
    "publication_date": "string",
}
OFFER_FIELDS = tuple(_OFFER_TYPES)
OFFER_COLUMNS = ", ".join(
    f"{name} {data_type}" for name, data_type in _OFFER_TYPES.items()
)

# Ad fields that clients send and receive, excluding the ID, the insert time and the derived fields.
AD_FIELDS = (
    "city_insee_code",
    "building_type",
    "is_rental",
    "price",
    "area",
    "publication_date",
    "rooms_count",
    "longitude",
    "latitude",
    "energy_consumption",
    "ges",
)
DERIVED_AD_FIELDS = ("energy_consumption_score", "ges_score", "price_per_m2")

MESSAGE_KEY = ("topic", "partition_id", "msg_offset")

TABLES = {
    AD_TABLE: """ad_id bigint, city_insee_code string, building_type int, is_rental boolean, price double,
        area double, publication_date timestamp_ntz, rooms_count int, longitude double, latitude double,
        energy_consumption string, ges string, inserted_at timestamp_ntz""",
    MESSAGE_TABLE: "topic string, partition_id int, msg_offset bigint, sent_at timestamp_ntz, payload string",
    DOCUMENT_TABLE: f"""doc_id bigint, source_id string, property_ad_data struct<building_type string, {OFFER_COLUMNS}>,
        last_seen timestamp_ntz""",
    CRAWL_TABLE: f"""run_id bigint, source_id string, event_kind string, event_time timestamp_ntz,
        ad_item struct<type_label string, {OFFER_COLUMNS}>""",
    MARK_TABLE: "source_id string, last_schedule_date timestamp_ntz",
    RESPONSE_TABLE: """response_id bigint, harvest_id bigint, request_kind string, department_code string,
        commune_code string, section_key string, http_status int, fetched_at timestamp_ntz, response_body string""",
    REPORT_TABLE: """report_id bigint, report_kind string, success boolean, started_at timestamp_ntz,
        ended_at timestamp_ntz, duration_in_seconds double, source_name string, fetch_type int,
        item_processed_count int, scheduled_ads_count int, accepted boolean, discard_reason string,
        inserted_at timestamp_ntz""",
    REQUEST_TABLE: """request_id bigint, received_at timestamp_ntz, http_method string, resource_name string,
        ad_id bigint, report_id bigint, geo_code string,
        query_params struct<skip_rows int, page_size int, city_insee_code string, building_type int,
            is_rental boolean, energy_consumption string, min_price double, max_price double, min_area double>,
        request_body string""",
    REGION_TABLE: """region_insee_code string, region_name string, area double, population int,
        capital_city_insee_code string""",
    DEPARTMENT_TABLE: """department_insee_code string, department_name string, area double, population int,
        region_insee_code string, capital_city_insee_code string""",
    CITY_TABLE: """city_insee_code string, city_name string, zip_code int, latitude double, longitude double,
        area double, population int, department_insee_code string""",
    GEO_LINE_TABLE: "file_name string, line_no bigint, line_text string",
}

# A row's last change type, the request that created it, and the ordering key of the request that last wrote it.
_REQUEST_AUDIT_COLUMNS = "last_change string, created_by bigint, changed_in struct<received_at timestamp_ntz, request_id bigint>"

# Schemas including the columns added by writers, which are null in an extract. Ads add derived fields, a flag for
# imputed energy ratings, and the source message key; reports add the crawl run ID and the batch's validation counts.
FULL_AD_SCHEMA = f"""{TABLES[AD_TABLE]}, energy_consumption_score int, ges_score int, price_per_m2 double,
    is_imputed boolean, topic string, partition_id int, msg_offset bigint, {_REQUEST_AUDIT_COLUMNS}"""
FULL_REPORT_SCHEMA = f"""{TABLES[REPORT_TABLE]}, run_id bigint, accepted_count bigint, rejected_count bigint,
    filter_conditions_count bigint, invalid_json_count bigint, missing_fields_count bigint, {_REQUEST_AUDIT_COLUMNS}"""

# Mutable tables and the key columns that tombstones use to identify deleted rows.
PRIMARY_KEYS = {
    AD_TABLE: ("ad_id",),
    REPORT_TABLE: ("report_id",),
    DOCUMENT_TABLE: ("source_id",),
    "ad_states": ("ad_id",),
    "blocked_sources": ("source_name", "first_failed_at"),
    "class_prices": ("listing_day", "is_rental", "energy_consumption"),
    "crawl_bursts": ("source_id", "burst_start"),
    "crawl_velocity": ("source_id", "window_start"),
    "department_activity": ("sent_day", "department_code"),
    "topic_throughput": ("topic", "minute_start"),
}
