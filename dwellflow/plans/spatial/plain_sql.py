"""DuckDB SQL reference implementations of the spatial jobs."""

from dwellflow.functions.plain_sql import HOMES, HAS_VALID_COORDINATES, metres, score

_GEOLOCATED_HOMES = f"(SELECT * FROM {HOMES} WHERE {HAS_VALID_COORDINATES})"

# Labels the connected components of ``nodes`` by propagating the minimum node id along ``edges`` until convergence.
_LABEL_PROPAGATION_CTE = """
labels(node, label) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT e.other, min(l.label)
    FROM labels l JOIN edges e ON e.one = l.node JOIN recurring.labels known ON known.node = e.other
    WHERE l.label < known.label GROUP BY 1)"""

PRICE_GRID_MAP = f"""
SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_y,
    floor(longitude * cells_per_degree)::INT AS cell_x, is_rental, count(*) AS ad_count,
    avg(unit_price) AS mean_unit_price, avg({score("ges")}) AS mean_ges_score
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM {_GEOLOCATED_HOMES}) GROUP BY 1, 2, 3, 4
"""

MARKET_ZONES = f"""
WITH RECURSIVE ads AS (SELECT *, floor(latitude * 64)::INT AS y, floor(longitude * 64)::INT AS x FROM {_GEOLOCATED_HOMES}),
nodes AS MATERIALIZED (
    SELECT y, x, row_number() OVER (ORDER BY y, x) AS node FROM ads GROUP BY 1, 2
    HAVING count(*) >= 3 AND count(*) >= (SELECT count(*) FROM ads) / 20000),
edges AS MATERIALIZED (
    SELECT a.node AS one, b.node AS other
    FROM nodes a JOIN nodes b ON b.y BETWEEN a.y - 1 AND a.y + 1 AND b.x BETWEEN a.x - 1 AND a.x + 1),
{_LABEL_PROPAGATION_CTE}
SELECT arg_min(y, node) AS anchor_y, arg_min(x, node) AS anchor_x, count(DISTINCT node) AS cell_count,
    count(*) AS ad_count, avg(unit_price) FILTER (NOT is_rental) AS sale_unit_price,
    avg({score("energy_consumption")}) AS mean_energy_score
FROM ads JOIN nodes USING (y, x) JOIN labels USING (node) GROUP BY label
"""

NEAREST_CITY_REPAIR = f"""
WITH cities AS MATERIALIZED (SELECT * FROM geo_cities WHERE {HAS_VALID_COORDINATES}),
ads AS MATERIALIZED (SELECT * FROM property_ads WHERE {HAS_VALID_COORDINATES}),
faulty AS (
    SELECT *, 'unknown_code' AS fault FROM ads ANTI JOIN geo_cities USING (city_insee_code)
    UNION ALL SELECT a.*, 'far_from_city' FROM ads a JOIN cities c USING (city_insee_code)
        WHERE {metres("a", "c")} > 20000),
closest AS (
    SELECT ad_id, c.city_insee_code AS nearest_city_code, {metres("a", "c")} AS distance
    FROM faulty a JOIN cities c ON c.latitude BETWEEN a.latitude - 0.2 AND a.latitude + 0.2 WHERE distance <= 20000
    QUALIFY row_number() OVER (PARTITION BY ad_id ORDER BY distance, c.city_insee_code) = 1)
SELECT ad_id, city_insee_code, fault, nearest_city_code, round(distance)::INT AS distance_m
FROM faulty LEFT JOIN closest USING (ad_id)
"""

COMPARABLE_ADS = f"""
WITH homes AS MATERIALIZED {_GEOLOCATED_HOMES},
closest AS (
    SELECT a.ad_id, b.ad_id AS other_id, b.unit_price AS other_price, round({metres("a", "b")}) AS distance
    FROM (SELECT *, floor(latitude * 50) + unnest([-1, 0, 1]) AS strip FROM homes) a
    JOIN homes b ON floor(b.latitude * 50) = strip AND b.building_type = a.building_type AND b.is_rental = a.is_rental
    WHERE greatest(a.area, b.area) <= 1.25 * least(a.area, b.area) AND distance BETWEEN 1 AND 2000
    QUALIFY row_number() OVER (PARTITION BY a.ad_id ORDER BY distance, b.ad_id) <= 5)
SELECT ad_id, count(other_id)::INT AS comparable_count,
    coalesce(string_agg(other_id, ',' ORDER BY distance, other_id), '') AS comparable_ids,
    area * avg(other_price) AS estimated_price
FROM homes LEFT JOIN closest USING (ad_id) GROUP BY ad_id, area
"""

CROSS_PORTAL_CLUSTERS = f"""
WITH RECURSIVE nodes AS (SELECT doc_id AS node, source_id, property_ad_data.* FROM raw_ads),
linkable AS (SELECT * FROM nodes WHERE {HAS_VALID_COORDINATES} AND isfinite(price) AND isfinite(area) AND price > 0 AND area > 0),
edges AS MATERIALIZED (
    SELECT a.node AS one, b.node AS other
    FROM linkable a JOIN linkable b USING (city_insee_code, building_type, is_rent)
    WHERE a.source_id <> b.source_id AND abs(a.area - b.area) <= 1.25 AND abs(a.latitude - b.latitude) <= 1 / 1024
        AND abs(a.longitude - b.longitude) <= 1 / 1024
        AND greatest(a.price, b.price) <= 1.0625 * least(a.price, b.price)),
{_LABEL_PROPAGATION_CTE}
SELECT node AS doc_id, label AS cluster_id, count(*) OVER (PARTITION BY label) AS cluster_size,
    count(DISTINCT source_id) OVER (PARTITION BY label) AS source_count
FROM nodes JOIN labels USING (node)
"""
