"""DuckDB SQL reference queries for the geography jobs."""

from dwellflow.functions.plain_sql import (
    CITY_HIERARCHY,
    DECIMAL_PATTERN,
    HAS_VALID_COORDINATES,
    REGIONS,
    zero_pad_code,
)


def _parse_integer(field: str) -> str:
    return rf"CASE WHEN regexp_full_match({field}, '\s*[+-]?\d+\s*') THEN try_cast({field} AS INT) END"


def _parse_decimal(field: str) -> str:
    value = f"try_cast({field} AS DOUBLE)"
    return rf"CASE WHEN regexp_full_match({field}, '\s*{DECIMAL_PATTERN}\s*') AND isfinite({value}) THEN {value} END"


SEED_GEOGRAPHY = rf"""
WITH lines AS (
    SELECT file_name, line_no, string_split(regexp_replace(line_text, '^\s+|\s+$', '', 'g'), ',') AS f
    FROM geo_csv_lines WHERE line_no <> 1),
good AS (
    SELECT line_no, file_name[:-6] AS geo_level, ({_parse_integer("f[1]")})::VARCHAR AS geo_code, f[2] AS place_name,
        f[6] AS parent_code, f[5] AS capital_city_insee_code, {_parse_decimal("f[3]")} AS area,
        {_parse_integer("f[4]")} AS population
    FROM lines
    WHERE (file_name, len(f)) IN (('regions.csv', 5), ('departments.csv', 6))
        AND geo_code IS NOT NULL AND area IS NOT NULL AND population IS NOT NULL
    UNION ALL BY NAME
    SELECT line_no, 'city' AS geo_level, f[1] AS geo_code, f[3] AS place_name, f[6] AS parent_code,
        {_parse_integer("f[2]")} AS zip_code, {_parse_decimal("f[4]")} AS latitude, {_parse_decimal("f[5]")} AS longitude
    FROM lines
    WHERE file_name = 'cities.csv' AND len(f) = 6 AND zip_code IS NOT NULL
        AND (f[4] = '' OR latitude IS NOT NULL) AND (f[5] = '' OR longitude IS NOT NULL))
SELECT * EXCLUDE (line_no) FROM good QUALIFY row_number() OVER (PARTITION BY geo_level, geo_code ORDER BY line_no) = 1
"""

UPSERT_CITY_EDITION = f"""
WITH edition AS (
    SELECT geo_code AS city_insee_code, place_name AS city_name, zip_code, latitude, longitude,
        parent_code AS department_insee_code
    FROM ({SEED_GEOGRAPHY}) WHERE geo_level = 'city'),
merged AS (
    SELECT e.city_insee_code, e.city_name, e.zip_code, e.latitude, e.longitude, c.area, c.population,
        e.department_insee_code,
        CASE WHEN c.city_insee_code IS NULL THEN 'inserted'
            WHEN e.city_name = c.city_name AND e.zip_code = c.zip_code AND e.latitude IS NOT DISTINCT FROM c.latitude
                AND e.longitude IS NOT DISTINCT FROM c.longitude AND e.department_insee_code = c.department_insee_code
            THEN 'unchanged' ELSE 'updated' END AS merge_action
    FROM edition e LEFT JOIN geo_cities c ON c.city_insee_code = e.city_insee_code
    UNION ALL BY NAME
    SELECT *, 'retained' AS merge_action FROM geo_cities ANTI JOIN edition USING (city_insee_code))
SELECT *, (SELECT count(*) FROM property_ads a WHERE a.city_insee_code = merged.city_insee_code) AS ad_count FROM merged
"""

ADS_WITH_GEOGRAPHY = f"""
SELECT ad_id, city_insee_code, is_rental, price, area, city_name, zip_code, department_code, department_name,
    region_code, region_name,
    CASE WHEN city_code IS NULL THEN 'none' WHEN department_code IS NULL THEN 'city'
        WHEN region_code IS NULL THEN 'department' ELSE 'region' END AS match_level
FROM property_ads LEFT JOIN {CITY_HIERARCHY} USING (city_insee_code)
"""

CAPITAL_CITIES = f"""
WITH territories AS (
    SELECT 'region' AS geo_level, region_insee_code AS geo_code, region_name AS place_name, capital_city_insee_code
    FROM geo_regions
    UNION ALL SELECT 'department', department_insee_code, department_name, capital_city_insee_code
        FROM geo_departments),
linked AS (SELECT * FROM property_ads JOIN {CITY_HIERARCHY} USING (city_insee_code)),
reached AS (
    SELECT 'region' AS geo_level, region_key AS geo_code, city_code FROM linked
    UNION ALL SELECT 'department', department_key, city_code FROM linked)
SELECT geo_level, geo_code, place_name, capital_city_insee_code, city_name AS capital_name,
    count(city_code) AS ad_count,
    count(*) FILTER (city_code = capital_city_insee_code) AS capital_ad_count,
    capital_ad_count / nullif(ad_count, 0) AS capital_share
FROM territories LEFT JOIN reached USING (geo_level, geo_code)
LEFT JOIN geo_cities ON city_insee_code = capital_city_insee_code
GROUP BY 1, 2, 3, 4, 5
"""

GEOGRAPHY_INTEGRITY = f"""
WITH links AS {CITY_HIERARCHY},
departments AS (
    SELECT d.*, r.region_insee_code AS region_key
    FROM geo_departments d LEFT JOIN {REGIONS} r ON r.code = {zero_pad_code("d.region_insee_code")}),
faults(geo_level, fault_kind, geo_code) AS (
    SELECT DISTINCT 'city', 'unknown_city', city_insee_code
    FROM property_ads ANTI JOIN geo_cities USING (city_insee_code)
    UNION ALL SELECT 'city', 'city_unplaced', city_insee_code FROM geo_cities WHERE NOT {HAS_VALID_COORDINATES}
    UNION ALL SELECT 'city', 'city_without_department', city_code FROM links WHERE department_key IS NULL
    UNION ALL SELECT 'department', 'department_without_region', department_insee_code FROM departments
        WHERE region_key IS NULL
    UNION ALL SELECT 'department', 'department_without_city', department_insee_code FROM geo_departments
        ANTI JOIN links ON department_key = department_insee_code
    UNION ALL SELECT 'department', 'department_capital_unknown', department_insee_code FROM geo_departments
        WHERE capital_city_insee_code IS NOT NULL AND capital_city_insee_code NOT IN (SELECT city_code FROM links)
    UNION ALL SELECT 'department', 'department_capital_elsewhere', department_insee_code FROM geo_departments
        JOIN links ON city_code = capital_city_insee_code WHERE department_key IS DISTINCT FROM department_insee_code
    UNION ALL SELECT 'region', 'region_without_department', r.region_insee_code FROM geo_regions r
        ANTI JOIN departments ON region_key = r.region_insee_code
    UNION ALL SELECT 'region', 'region_capital_unknown', region_insee_code FROM geo_regions
        WHERE capital_city_insee_code IS NOT NULL AND capital_city_insee_code NOT IN (SELECT city_code FROM links)),
counts AS (
    SELECT geo_level, geo_code, ad_count FROM ({CAPITAL_CITIES})
    UNION ALL SELECT 'city', city_insee_code, count(*) FROM property_ads GROUP BY 2)
SELECT fault_kind, geo_code AS subject_code, coalesce(ad_count, 0) AS ad_count
FROM faults LEFT JOIN counts USING (geo_level, geo_code)
"""
