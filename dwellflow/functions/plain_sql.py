"""DuckDB SQL fragments for the reference queries that define the jobs' expected output.

Each package has a ``plain_sql`` module with one query per job. The queries favour simplicity over
scalability and share no code with the jobs; the tests compare the results of the two.
"""

ENERGY_CLASSES = "('A', 'B', 'C', 'D', 'E', 'F', 'G')"
TYPE_NAMES = "['HOUSE', 'APARTMENT', 'BUILDING', 'LAND', 'PARKING', 'OFFICE', 'SHOP', 'WAREHOUSE', 'OTHER']"
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
JSON_NUMERIC_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"

AD_FIELDS = """city_insee_code, building_type, is_rental, price, area, publication_date, rooms_count, longitude,
    latitude, energy_consumption, ges"""
IS_SALE = "topic = 'dvf-property-ads'"
HAS_VALID_COORDINATES = """coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT isnan(latitude + longitude) AND NOT (latitude = 0 AND longitude = 0), false)"""
PRICE_PER_M2 = "CASE WHEN area <> 0 AND isfinite(price / area * 100) THEN floor(price / area * 100 + 0.5) / 100 END"

FINITE_ADS = "(SELECT * FROM property_ads WHERE isfinite(price) AND isfinite(area))"
HOMES = f"""(SELECT *, price / area AS unit_price FROM {FINITE_ADS}
    WHERE building_type IN (1, 2) AND price > 0 AND area > 0)"""


def score(column: str) -> str:
    """Map energy classes A-G to scores 1-7."""
    return f"CASE WHEN {column} IN {ENERGY_CLASSES} THEN ascii({column}) - 64 END"


def energy_class_label(column: str) -> str:
    """Return the energy class if valid, otherwise ``unrated``."""
    return f"CASE WHEN {column} IN {ENERGY_CLASSES} THEN {column} ELSE 'unrated' END"


def zero_pad_code(column: str) -> str:
    """Left-pad a single-digit code with a zero."""
    return f"CASE WHEN length({column}) = 1 THEN '0' || {column} ELSE {column} END"


def metres(left: str, right: str) -> str:
    """Compute the haversine distance in metres between the rows of two table aliases."""
    return f"""2 * 6371000 * asin(least(1, sqrt(sin(radians({left}.latitude - {right}.latitude) / 2) ^ 2
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * sin(radians({left}.longitude - {right}.longitude) / 2) ^ 2)))"""


def discrete_percentile(column: str, quantile: str) -> str:
    """Compute the nearest-rank percentile: the value at rank ceil(n * quantile) in ascending order."""
    return f"list_sort(list({column}) FILTER ({column} IS NOT NULL))[ceil(count({column}) * {quantile})::BIGINT]"


def _deduplicate_by_padded_code(table: str, key: str) -> str:
    return f"""(SELECT *, {zero_pad_code(key)} AS code FROM {table}
        WHERE length({key}) <> 1 OR '0' || {key} NOT IN (SELECT {key} FROM {table}))"""


REGIONS = _deduplicate_by_padded_code("geo_regions", "region_insee_code")
DEPARTMENTS = _deduplicate_by_padded_code("geo_departments", "department_insee_code")
CITY_CODES = f"""(SELECT city_insee_code, city_name, {zero_pad_code("department_insee_code")} AS department_code
    FROM geo_cities)"""
CITY_HIERARCHY = f"""(
    SELECT c.city_insee_code, c.city_insee_code AS city_code, city_name, zip_code,
        d.code AS department_code, d.department_insee_code AS department_key, department_name,
        r.code AS region_code, r.region_insee_code AS region_key, region_name
    FROM geo_cities c
    LEFT JOIN {DEPARTMENTS} d ON d.code = {zero_pad_code("c.department_insee_code")}
    LEFT JOIN {REGIONS} r ON r.code = {zero_pad_code("d.region_insee_code")})"""


def document(column: str) -> str:
    """Parse a string as JSON; null if malformed."""
    return f"CASE WHEN json_valid({column}) THEN {column} END::JSON"


def kind(key: str) -> str:
    """Return the JSON type of a field in ``doc``. The field parsers below also read from ``doc``."""
    return f"json_type(doc, '$.{key}')"


def spelling(key: str) -> str:
    """Extract the field as a string, regardless of its JSON type."""
    return f"json_extract_string(doc, '$.{key}')"


def is_not_null(key: str) -> str:
    """Check whether the field is present and not null."""
    return f"coalesce({kind(key)} <> 'NULL', false)"


def text(key: str) -> str:
    """Parse a JSON string."""
    return f"(CASE WHEN {kind(key)} = 'VARCHAR' THEN {spelling(key)} END)"


def letter(key: str) -> str:
    """Parse an energy class letter."""
    return f"(CASE WHEN {spelling(key)} IN {ENERGY_CLASSES} THEN {spelling(key)} END)"


def number(key: str) -> str:
    """Parse a double from a number, a boolean or a numeric string."""
    return rf"""(CASE WHEN {kind(key)} = 'BOOLEAN' THEN ({spelling(key)} = 'true')::INT::DOUBLE
        WHEN regexp_full_match({spelling(key)}, '(?i)\s*({DECIMAL_PATTERN}|[+-]?(nan|inf|infinity))\s*')
        THEN try_cast(ltrim(trim({spelling(key)}), '+') AS DOUBLE) END)"""


def whole(key: str) -> str:
    """Parse a number with no fractional part as a 32-bit integer."""
    return f"(CASE WHEN {number(key)} = trunc({number(key)}) THEN try_cast({number(key)} AS INT) END)"


def type_code(key: str) -> str:
    """Parse a building type code, an integer from 1 to 9."""
    return f"(CASE WHEN {whole(key)} BETWEEN 1 AND 9 THEN {whole(key)} END)"


def truncate_to_integer(key: str) -> str:
    """Parse an integer string or a JSON number truncated toward zero."""
    return rf"""(CASE WHEN {kind(key)} IN {JSON_NUMERIC_TYPES} OR regexp_full_match({text(key)}, '\s*[+-]?\d+\s*')
        THEN try_cast(trunc({number(key)}) AS INT) END)"""


def flag(key: str) -> str:
    """Parse a JSON boolean, the number 1 or 0, or a boolean string such as ``yes`` or ``no``."""
    return f"""(CASE WHEN {kind(key)} IN {JSON_NUMERIC_TYPES} THEN CASE {number(key)} WHEN 1 THEN true WHEN 0 THEN false END
        WHEN lower({spelling(key)}) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
        WHEN lower({spelling(key)}) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END)"""


def parse_timestamp(string_sql: str) -> str:
    """Parse an ISO date or datetime string, ignoring any UTC offset."""
    return rf"""(CASE WHEN {string_sql} NOT LIKE '0000%' AND regexp_full_match({string_sql},
            '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
        THEN try_cast(regexp_replace({string_sql}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END)"""


def time(key: str) -> str:
    """Parse a timestamp from an ISO string or epoch seconds."""
    return f"""(CASE WHEN {kind(key)} IN ('UBIGINT', 'BIGINT') AND {number(key)} BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(try_cast({spelling(key)} AS BIGINT) * 1000000) ELSE {parse_timestamp(text(key))} END)"""


# CTEs ending in ``judged``, which contains every message with its typed fields and validation result.
VALIDATED_MESSAGES = f"""
parsed AS MATERIALIZED (SELECT *, {IS_SALE} AS is_sale, {document("payload")} AS doc FROM ad_messages),
typed AS MATERIALIZED (
    SELECT *, {text("city_insee_code")} AS city_insee_code, {number("price")} AS price, {number("area")} AS area,
        {number("latitude")} AS latitude, {number("longitude")} AS longitude, {flag("is_rent")} AS is_rent,
        {letter("energy_consumption")} AS energy_consumption, {letter("ges")} AS ges,
        CASE WHEN is_sale THEN {truncate_to_integer("rooms_count")} ELSE {whole("rooms_count")} END AS rooms_count,
        CASE WHEN is_sale THEN {truncate_to_integer("building_type")}
            ELSE coalesce(list_position({TYPE_NAMES}, {text("building_type")}), {type_code("building_type")})
        END AS building_type,
        CASE WHEN is_sale THEN NULL WHEN coalesce({spelling("last_seen")}, '') <> '' THEN {time("last_seen")}
            ELSE {time("publication_date")} END AS listed_at
    FROM parsed),
formed AS (
    SELECT *, {is_not_null("energy_consumption")} AND {is_not_null("ges")} AS has_letters,
        coalesce(city_insee_code IS NOT NULL AND building_type IS NOT NULL AND CASE WHEN is_sale
            THEN city_insee_code <> '' AND price IS NOT NULL AND area IS NOT NULL AND rooms_count IS NOT NULL
                AND {is_not_null("latitude")} = (latitude IS NOT NULL) AND {is_not_null("longitude")} = (longitude IS NOT NULL)
            ELSE is_rent IS NOT NULL AND isfinite(price) AND isfinite(area) AND listed_at IS NOT NULL
                AND (NOT {is_not_null("latitude")} OR isfinite(latitude))
                AND (NOT {is_not_null("longitude")} OR isfinite(longitude))
                AND {is_not_null("rooms_count")} = (rooms_count IS NOT NULL) AND {is_not_null("ges")} = (ges IS NOT NULL)
                AND {is_not_null("energy_consumption")} = (energy_consumption IS NOT NULL) END, false) AS is_well_formed
    FROM typed),
judged AS MATERIALIZED (
    SELECT *, CASE WHEN doc IS NULL THEN 'invalid_json'
        WHEN is_well_formed AND is_sale AND price > 200 AND price < 10000000 AND NOT area <= 0 AND rooms_count > 0
            AND building_type IN (1, 2) THEN 'accepted'
        WHEN is_well_formed AND NOT is_sale AND has_letters THEN 'accepted'
        WHEN NOT is_sale AND json_type(doc) = 'OBJECT' AND NOT has_letters THEN 'missing_fields'
        ELSE 'filter_conditions' END AS verdict
    FROM formed)"""


def _is_missing(key: str) -> str:
    return f"(NOT {is_not_null(key)} OR coalesce(lower({text(key)}) IN ('none', 'nan'), false))"


def _null_if_missing(key: str, value_sql: str) -> str:
    return f"CASE WHEN NOT {_is_missing(key)} THEN {value_sql} END"


def _parse_amount(key: str) -> str:
    return f"CASE WHEN {_is_missing(key)} OR {text(key)} = '' THEN 0 ELSE {number(key)} END"


def _entries(request_kind: str, key: str) -> str:
    return f"""(SELECT * EXCLUDE (doc, entries), unnest(entries) AS doc, generate_subscripts(entries, 1) AS record_no
        FROM (SELECT *, json_extract(doc, '$.{key}[*]') AS entries FROM good WHERE request_kind = '{request_kind}'))"""


# Sales register CTEs: successful responses (``good``), the communes and sections they list, and parsed ``records``.
REGISTER = rf"""
good AS MATERIALIZED (
    SELECT * EXCLUDE (response_body), {document("response_body")} AS doc FROM register_responses
    WHERE http_status = 200 AND json_type(doc) = 'OBJECT'),
listed_communes AS (
    SELECT DISTINCT harvest_id, {text("properties.code")} AS commune_code FROM {_entries("communes", "features")}
    WHERE department_code IN (SELECT {zero_pad_code("department_insee_code")} FROM geo_departments)
        AND {text("properties.code")} IS NOT NULL),
listed_sections AS (
    SELECT DISTINCT harvest_id, commune_code,
        coalesce({spelling("properties.prefixe")}, '') || {text("properties.code")} AS section_key
    FROM {_entries("sections", "features")} SEMI JOIN listed_communes USING (harvest_id, commune_code)
    WHERE {text("properties.code")} <> ''),
records AS MATERIALIZED (
    SELECT * EXCLUDE (doc), {_null_if_missing("id_mutation", text("id_mutation"))} AS deed_id,
        {_null_if_missing("id_parcelle", text("id_parcelle"))} AS plot_id, {text("type_local")} AS type_local,
        {_null_if_missing("date_mutation", text("date_mutation"))} AS date_text,
        CASE WHEN length(date_text) = 10 THEN {parse_timestamp("date_text")}::DATE END AS sale_date,
        {_null_if_missing("valeur_fonciere", number("valeur_fonciere"))} AS stated_price,
        {_parse_amount("valeur_fonciere")} AS price, {_parse_amount("surface_reelle_bati")} AS area,
        try_cast(trunc({_parse_amount("nombre_pieces_principales")}) AS INT) AS rooms_count,
        {_null_if_missing("latitude", number("latitude"))} AS latitude,
        {_null_if_missing("longitude", number("longitude"))} AS longitude,
        price IS NOT NULL AND area IS NOT NULL AND rooms_count IS NOT NULL
            AND {_is_missing("latitude")} = (latitude IS NULL)
            AND {_is_missing("longitude")} = (longitude IS NULL) AS is_clean
    FROM {_entries("mutations", "mutations")} WHERE json_type(doc) = 'OBJECT')"""
