"""DuckDB reference queries for the expected output of the market jobs."""

from dwellflow.functions.plain_sql import (
    AD_FIELDS,
    CITY_CODES,
    CITY_HIERARCHY,
    FINITE_ADS,
    HOMES,
    HAS_VALID_COORDINATES,
    ENERGY_CLASSES,
    PRICE_PER_M2,
    REGISTER,
    energy_class_label,
    discrete_percentile,
    score,
)

_ENERGY_CLASS = f"{energy_class_label('energy_consumption')} AS energy_class"
_MONTH = "date_trunc('month', publication_date)::DATE AS month_start"

PRICE_BY_ENERGY_CLASS = f"""
SELECT is_rental, {_ENERGY_CLASS}, count(*) AS ad_count, avg(price) AS mean_price,
    avg({PRICE_PER_M2}) AS mean_price_per_m2
FROM {FINITE_ADS} GROUP BY 1, 2
"""

PRICE_CLASS_CORRELATION = f"""
WITH measures AS (
    SELECT ad_id, is_rental, unnest([1, 2, 3, 4]) AS place,
        unnest(['price', 'price_per_m2', 'energy_score', 'ges_score']) AS measure,
        unnest([price, {PRICE_PER_M2}, {score("energy_consumption")}, {score("ges")}]) AS value
    FROM {FINITE_ADS})
SELECT a.is_rental, a.measure AS measure_a, b.measure AS measure_b, count(a.value + b.value) AS pair_count,
    CASE WHEN count(DISTINCT a.value + 0 * b.value) > 1 AND count(DISTINCT b.value + 0 * a.value) > 1
        THEN corr(a.value, b.value) END AS correlation
FROM measures a JOIN measures b ON a.ad_id = b.ad_id AND a.place < b.place GROUP BY 1, 2, 3
"""

CLASS_DISTRIBUTION = f"""
WITH ads AS (SELECT ad_id, is_rental, {_ENERGY_CLASS}, {energy_class_label("ges")} AS ges_class FROM property_ads),
deals AS (SELECT DISTINCT is_rental, ['A', 'B', 'C', 'D', 'E', 'F', 'G', 'unrated'] AS classes FROM ads),
grid AS (SELECT *, unnest(classes) AS ges_class FROM (SELECT *, unnest(classes) AS energy_class FROM deals))
SELECT is_rental, energy_class, ges_class, count(ad_id) AS ad_count,
    ad_count / sum(ad_count) OVER (PARTITION BY is_rental) AS deal_share,
    ad_count / nullif(sum(ad_count) OVER (PARTITION BY is_rental, energy_class), 0) AS class_share
FROM grid LEFT JOIN ads USING (is_rental, energy_class, ges_class) GROUP BY 1, 2, 3
"""

DEPARTMENT_MAP = f"""
SELECT coalesce(department_code, 'unknown') AS department_code, is_rental, department_name, count(*) AS ad_count,
    avg({score("ges")}) AS mean_ges_score, avg({PRICE_PER_M2}) AS mean_price_per_m2
FROM {FINITE_ADS} LEFT JOIN {CITY_HIERARCHY} USING (city_insee_code) GROUP BY 1, 2, 3
"""

RENTAL_CLASS_MIX = f"""
SELECT coalesce(department_code, 'unknown') AS department_code,
    {", ".join(f"count(*) FILTER (s = {rank}) AS class_{letter}" for rank, letter in enumerate("abcdefg", 1))},
    count(*) - count(s) AS unrated, count(*) FILTER (s >= 6) / nullif(count(s), 0) AS poor_share,
    avg(unit_price) FILTER (s >= 6) / avg(unit_price) FILTER (s < 6) AS poor_rent_ratio
FROM (SELECT *, {score("energy_consumption")} AS s FROM {HOMES} WHERE is_rental)
LEFT JOIN {CITY_CODES} USING (city_insee_code) GROUP BY 1
"""

REFRESH_MARKET_SUMMARY = f"""
SELECT {_MONTH}, coalesce(department_code, 'unknown') AS department_code, is_rental, {_ENERGY_CLASS},
    count(*) AS ad_count, sum(price) AS price_sum, sum(area) AS area_sum,
    count(*) FILTER (inserted_at >= '2025-06-01') AS new_ad_count, max(inserted_at) AS last_inserted_at
FROM {FINITE_ADS} LEFT JOIN {CITY_CODES} USING (city_insee_code) GROUP BY 1, 2, 3, 4
"""

CLASS_PRICE_PREMIUM = f"""
WITH rated AS (
    SELECT *, ln(unit_price) AS y, (city_insee_code, building_type, year(publication_date)) AS stratum,
        unnest(['energy', 'ges']) AS class_scale, unnest([energy_consumption, ges]) AS class_letter
    FROM {HOMES}),
compared AS (
    SELECT *, avg(y) FILTER (class_letter = 'D') OVER (PARTITION BY class_scale, is_rental, stratum) AS baseline
    FROM rated WHERE class_letter IN {ENERGY_CLASSES})
SELECT class_scale, is_rental, class_letter, count(*) AS ad_count, count(DISTINCT stratum) AS stratum_count,
    exp(avg(y - baseline)) AS price_ratio
FROM compared WHERE baseline IS NOT NULL GROUP BY 1, 2, 3
"""

MARKET_ROLLUP = f"""
SELECT geo_level, coalesce(code, 'unknown') AS geo_code, is_rental, count(*) AS ad_count,
    count(DISTINCT city_insee_code) AS city_count, sum(price) / sum(area) AS pooled_unit_price,
    median(unit_price) AS median_unit_price, avg({score("energy_consumption")}) AS mean_energy_score
FROM (
    SELECT *, unnest(['city', 'department', 'region', 'country']) AS geo_level,
        unnest([city_code, department_code, region_code, 'all']) AS code
    FROM {HOMES} LEFT JOIN {CITY_HIERARCHY} USING (city_insee_code))
GROUP BY 1, 2, 3
"""

MONTHLY_PRICE_TREND = f"""
WITH months AS (
    SELECT department_code, is_rental, {_MONTH}, count(*) AS ad_count, median(unit_price) AS median_unit_price
    FROM {HOMES} JOIN {CITY_CODES} USING (city_insee_code) GROUP BY 1, 2, 3)
SELECT m.*, m.median_unit_price / p.median_unit_price AS month_ratio,
    m.median_unit_price / y.median_unit_price AS year_ratio
FROM months m
LEFT JOIN months p ON p.department_code = m.department_code AND p.is_rental = m.is_rental
    AND p.month_start + INTERVAL 1 MONTH = m.month_start
LEFT JOIN months y ON y.department_code = m.department_code AND y.is_rental = m.is_rental
    AND y.month_start + INTERVAL 12 MONTH = m.month_start
"""

ROLLING_CITY_PRICE = f"""
SELECT ad_id, unit_price, count(*) OVER market AS market_count,
    sum(price) OVER market / sum(area) OVER market AS market_unit_price, unit_price / market_unit_price AS price_ratio
FROM {HOMES}
WINDOW market AS (PARTITION BY city_insee_code, building_type, is_rental ORDER BY epoch_us(publication_date)
    RANGE BETWEEN 90 * 86400000000 PRECEDING AND 1 PRECEDING)
"""

RENTAL_YIELD_BY_CITY = f"""
SELECT city_insee_code, building_type, city_name, count(*) FILTER (is_rental) AS rental_count,
    count(*) FILTER (NOT is_rental) AS sale_count, median(unit_price) FILTER (is_rental) AS median_unit_rent,
    median(unit_price) FILTER (NOT is_rental) AS median_unit_price,
    12 * median_unit_rent / median_unit_price AS gross_yield
FROM {HOMES} JOIN {CITY_CODES} USING (city_insee_code) GROUP BY 1, 2, 3 HAVING rental_count >= 3 AND sale_count >= 3
"""

TOP_CITIES_PER_DEPARTMENT = f"""
SELECT department_code, is_rental,
    row_number() OVER (PARTITION BY department_code, is_rental ORDER BY median_unit_price DESC, city_insee_code)::INT
        AS price_rank, city_insee_code, city_name, ad_count, median_unit_price
FROM (
    SELECT department_code, is_rental, city_insee_code, city_name, count(*) AS ad_count,
        {discrete_percentile("unit_price", "1 / 2")} AS median_unit_price
    FROM {HOMES} JOIN {CITY_CODES} USING (city_insee_code) GROUP BY 1, 2, 3, 4 HAVING ad_count >= 5)
QUALIFY price_rank <= 5
"""

PRICE_OUTLIERS = f"""
WITH ads AS (
    SELECT ad_id, coalesce(department_code, 'unknown') AS department_code, building_type, is_rental,
        price / area AS unit_price
    FROM {FINITE_ADS} LEFT JOIN {CITY_CODES} USING (city_insee_code) WHERE area > 0),
peers AS (
    SELECT department_code, building_type, is_rental, count(*) AS peer_count,
        {discrete_percentile("unit_price", "1 / 4")} AS lower_quartile, {discrete_percentile("unit_price", "3 / 4")} AS upper_quartile
    FROM ads GROUP BY 1, 2, 3 HAVING peer_count >= 20)
SELECT ad_id, department_code, unit_price, peer_count, lower_quartile, upper_quartile,
    CASE WHEN unit_price < lower_quartile - 1.5 * (upper_quartile - lower_quartile) THEN 'low'
        WHEN unit_price > upper_quartile + 1.5 * (upper_quartile - lower_quartile) THEN 'high' END AS outlier_side
FROM ads JOIN peers USING (department_code, building_type, is_rental) WHERE outlier_side IS NOT NULL
"""

ASKING_VERSUS_SOLD = f"""
WITH {REGISTER},
prices AS (
    SELECT city_insee_code, building_type, year(publication_date) AS price_year, unit_price AS asked, NULL AS sold
    FROM {HOMES} WHERE NOT is_rental
    UNION ALL
    SELECT commune_code, if(type_local = 'Maison', 1, 2), year(sale_date), NULL, price / area
    FROM (SELECT DISTINCT commune_code, deed_id, type_local, price, area, sale_date FROM records)
    WHERE type_local IN ('Maison', 'Appartement') AND isfinite(price) AND isfinite(area) AND price > 0 AND area > 0
        AND sale_date IS NOT NULL)
SELECT department_code, building_type, price_year::INT AS price_year, count(asked) AS asked_count,
    median(asked) AS asked_median, count(sold) AS sold_count, median(sold) AS sold_median,
    sold_median / asked_median AS sold_to_asked
FROM prices JOIN {CITY_CODES} USING (city_insee_code) GROUP BY 1, 2, 3
"""

REMOVE_REPLAYED_ADS = f"""
SELECT ad_id, {AD_FIELDS}, inserted_at, count(*) OVER copies AS copy_count,
    max(inserted_at) OVER copies AS last_inserted_at
FROM property_ads WINDOW copies AS (PARTITION BY {AD_FIELDS})
QUALIFY row_number() OVER (copies ORDER BY inserted_at, ad_id) = 1
"""

_DWELLING_OBSERVATIONS = f"""(
    SELECT *, lag(price) OVER history AS price_before, lag(publication_date) OVER history AS seen_before
    FROM (
        SELECT *, min(ad_id) OVER (
            PARTITION BY city_insee_code, building_type, is_rental, area, rooms_count, latitude, longitude
        ) AS dwelling_id
        FROM {FINITE_ADS} WHERE {HAS_VALID_COORDINATES})
    WINDOW history AS (PARTITION BY dwelling_id ORDER BY publication_date, ad_id))"""

DWELLING_PRICE_HISTORY = f"""
WITH versions AS (
    SELECT *, count(*) FILTER (price IS DISTINCT FROM price_before)
        OVER (PARTITION BY dwelling_id ORDER BY publication_date, ad_id)::INT AS version_no
    FROM {_DWELLING_OBSERVATIONS})
SELECT dwelling_id, version_no, price, min(publication_date) AS valid_from, lead(valid_from) OVER history AS valid_to,
    count(*) AS sighting_count, price / nullif(lag(price) OVER history, 0) AS price_ratio
FROM versions GROUP BY 1, 2, 3 WINDOW history AS (PARTITION BY dwelling_id ORDER BY version_no)
"""

TIME_ON_MARKET = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (publication_date > seen_before + INTERVAL 720 HOUR)
        OVER (PARTITION BY dwelling_id ORDER BY publication_date, ad_id) AS spell_no
    FROM {_DWELLING_OBSERVATIONS}),
spells AS (
    SELECT is_rental, spell_no, first(energy_consumption ORDER BY publication_date, ad_id) AS energy_consumption,
        (epoch_us(max(publication_date)) - epoch_us(min(publication_date))) / 86400e6 AS length,
        last(price ORDER BY publication_date, ad_id) < first(price ORDER BY publication_date, ad_id) AS is_reduced
    FROM numbered GROUP BY dwelling_id, is_rental, spell_no)
SELECT is_rental, {_ENERGY_CLASS}, count(*) AS spell_count, avg(length) AS mean_days, max(length) AS max_days,
    avg(is_reduced::INT) AS reduced_share, count(*) FILTER (spell_no > 0) AS relisted_count
FROM spells GROUP BY 1, 2
"""

DAILY_MARKET_STOCK = f"""
WITH ads AS MATERIALIZED (
    SELECT *, publication_date::DATE AS day, dense_rank()
        OVER (ORDER BY city_insee_code, building_type, is_rental, area, rooms_count, latitude, longitude) AS dwelling
    FROM {HOMES} LEFT JOIN {CITY_CODES} USING (city_insee_code) WHERE {HAS_VALID_COORDINATES}),
on_offer AS MATERIALIZED (
    SELECT *, day + age::INT AS stock_day FROM ads, range(30) ages(age) WHERE stock_day <= (SELECT max(day) FROM ads)
    QUALIFY row_number() OVER (PARTITION BY dwelling, stock_day ORDER BY publication_date DESC, ad_id DESC) = 1)
SELECT t.stock_day, coalesce(t.department_code, 'unknown') AS department_code, t.is_rental, count(*) AS stock_count,
    count(*) - count(y.dwelling) AS new_count, count(*) FILTER (t.energy_consumption IN ('F', 'G')) AS poor_count,
    median(t.unit_price) AS median_unit_price
FROM on_offer t LEFT JOIN on_offer y ON y.dwelling = t.dwelling AND y.stock_day = t.stock_day - 1 GROUP BY 1, 2, 3
"""
