"""Price levels, trends and comparisons. All medians and quartiles are exact."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, expr, row_number, try_divide, year

from dwellflow.functions.codes import (
    BASELINE_ENERGY_CLASS,
    UNKNOWN,
    energy_class_score,
    is_energy_class,
)
from dwellflow.functions.measures import is_positive, log_unit_price, unit_price
from dwellflow.functions.times import month_start
from dwellflow.operators.lineage import materialize
from dwellflow.operators.ordering import OrderedGroups, total
from dwellflow.operators.quantiles import MEDIAN, exact_quantiles, nearest_rank_position
from dwellflow.operators.sizing import as_lookup
from dwellflow.plans.geography.places import (
    LEVELS,
    cities_with_regions,
    with_city_columns,
    with_department_code,
)
from dwellflow.plans.market.ads import read_finite_ads, read_priced_homes
from dwellflow.sources.register import (
    MUTATIONS,
    valid_responses,
    read_responses,
    sale_records,
)
from dwellflow.sources.schemas import CITY_TABLE
from dwellflow.sources.warehouse import Warehouse

ROLLING_DAYS = 90
MIN_ADS_FOR_YIELD = 3
MIN_ADS_FOR_RANKING, TOP_CITIES = 5, 5
MIN_PEERS, OUTLIER_SPREADS = 20, 1.5

_LOCAL_MARKET_KEY = ["city_insee_code", "building_type", "is_rental"]


def class_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price ratio of each energy and emission class to class D among comparable homes.

    Homes are stratified by city, building type, transaction type and year. Strata without a class D ad are excluded.
    """
    stratum_key = ["class_scale", *_LOCAL_MARKET_KEY, "year"]
    baseline = expr(
        f"max(if(class_letter = '{BASELINE_ENERGY_CLASS}', mean_log, NULL))"
    ).over(Window.partitionBy(*stratum_key))
    return (
        read_priced_homes(Warehouse(spark, data_dir))
        .selectExpr(
            "*",
            "year(publication_date) AS year",
            "stack(2, 'energy', energy_consumption, 'ges', ges) AS (class_scale, class_letter)",
        )
        .filter(is_energy_class("class_letter"))
        .groupBy(*stratum_key, "class_letter")
        .agg(count("*").alias("ads"), avg(log_unit_price()).alias("mean_log"))
        .withColumn("baseline", baseline)
        .filter("baseline IS NOT NULL")
        .groupBy("class_scale", "is_rental", "class_letter")
        .agg(
            F.sum("ads").alias("ad_count"),
            count("*").alias("stratum_count"),
            expr("exp(sum(ads * (mean_log - baseline)) / sum(ads)) AS price_ratio"),
        )
    )


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up home prices and energy scores to city, department, region and country level."""
    warehouse = Warehouse(spark, data_dir)
    group_key = ["geo_level", "geo_code", "is_rental"]
    homes = read_priced_homes(warehouse)
    cities = cities_with_regions(warehouse)

    def unpivot_geo_levels(df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"'{level.name}', coalesce({level.name}_code, '{UNKNOWN}')"
            for level in LEVELS
        )
        enriched = with_city_columns(
            df, cities, "city_insee_code AS city_code", "department_code", "region_code"
        )
        return enriched.selectExpr(
            "*", f"stack(4, {stack_args}, 'country', 'all') AS (geo_level, geo_code)"
        )

    city_totals = (
        homes.withColumn("score", energy_class_score("energy_consumption"))
        .groupBy("city_insee_code", "is_rental")
        .agg(
            count("*").alias("ads"),
            count("score").alias("rated"),
            *[expr(f"sum({name}) AS {name}") for name in ("price", "area", "score")],
        )
    )
    totals = (
        unpivot_geo_levels(city_totals)
        .groupBy(*group_key)
        .agg(
            F.sum("ads").alias("ad_count"),
            count("*").alias("city_count"),
            expr("sum(price) / sum(area) AS pooled_unit_price"),
            expr("try_divide(sum(score), sum(rated)) AS mean_energy_score"),
        )
    )
    medians = exact_quantiles(
        unpivot_geo_levels(homes), group_key, "unit_price", median_unit_price=MEDIAN
    )
    return totals.join(medians, group_key).select(
        *group_key,
        "ad_count",
        "city_count",
        "pooled_unit_price",
        "median_unit_price",
        "mean_energy_score",
    )


def compute_monthly_medians(homes: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compute ``ad_count`` and ``median_unit_price`` per department, transaction type and month (known cities only)."""
    enriched = with_department_code(homes, warehouse, keep_unknown=False)
    return exact_quantiles(
        enriched.withColumn("month_start", month_start("publication_date")),
        ["department_code", "is_rental", "month_start"],
        "unit_price",
        median_unit_price=MEDIAN,
    ).withColumnRenamed("value_count", "ad_count")


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly median price per square metre by department, with month-over-month and year-over-year ratios."""
    warehouse = Warehouse(spark, data_dir)
    month_window = Window.partitionBy("department_code", "is_rental").orderBy(
        expr("12 * year(month_start) + month(month_start)")
    )
    ratios = {
        name: try_divide(
            "median_unit_price",
            F.max("median_unit_price").over(month_window.rangeBetween(-lag, -lag)),
        )
        for name, lag in (("month_ratio", 1), ("year_ratio", 12))
    }
    return compute_monthly_medians(read_priced_homes(warehouse), warehouse).withColumns(
        ratios
    )


def rolling_city_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each home's price per square metre with its city's market over the 90 days before its publication.

    Ads are bucketed into 90-day periods. An ad's rolling window covers the earlier ads in its own period, plus the
    previous period from the same offset onwards. Both are running sums, so no self-join or subtraction is needed.
    """
    window_interval = f"INTERVAL '{ROLLING_DAYS}' DAY"
    period = f"floor(unix_date(CAST(publication_date AS date)) / {ROLLING_DAYS})"
    # Query events sort first on ties: the window excludes simultaneous ads and includes ads exactly 90 days old.
    query_role, entry_role, exit_role = range(3)
    events = read_priced_homes(Warehouse(spark, data_dir)).selectExpr(
        *_LOCAL_MARKET_KEY,
        "ad_id",
        "price",
        "area",
        f"""stack(3, {period}, publication_date, {query_role}, {period}, publication_date, {entry_role},
        {period} + 1, publication_date + {window_interval}, {exit_role}) AS (period, time, role)""",
    )
    metrics = {"count": "1", "price": "price", "area": "area"}

    def build_running_sums(prefix: str, role: int) -> dict:
        return {
            f"{prefix}_{name}": total(expr(f"if(role = {role}, {sql}, 0)"))
            for name, sql in metrics.items()
        }

    return (
        OrderedGroups.of(
            events, [*_LOCAL_MARKET_KEY, "period"], ["time", "role", "ad_id"]
        )
        .scan(
            before=build_running_sums("recent", entry_role),
            after=build_running_sums("older", exit_role),
        )
        .rows.filter(f"role = {query_role}")
        .selectExpr(
            "ad_id",
            "price / area AS unit_price",
            "recent_count + older_count AS market_count",
            "try_divide(recent_price + older_price, recent_area + older_area) AS market_unit_price",
        )
        .selectExpr("*", "try_divide(unit_price, market_unit_price) AS price_ratio")
    )


def rental_yield_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross rental yield per city and home type from median asking rents and prices per square metre."""
    warehouse = Warehouse(spark, data_dir)
    group_key = ["city_insee_code", "building_type"]
    city_medians = (
        exact_quantiles(
            read_priced_homes(warehouse), _LOCAL_MARKET_KEY, "unit_price", median=MEDIAN
        )
        .filter(f"value_count >= {MIN_ADS_FOR_YIELD}")
        .groupBy(*group_key)
        .agg(
            expr("max(if(is_rental, value_count, NULL)) AS rental_count"),
            expr("max(if(is_rental, NULL, value_count)) AS sale_count"),
            expr("max(if(is_rental, median, NULL)) AS median_unit_rent"),
            expr("max(if(is_rental, NULL, median)) AS median_unit_price"),
        )
        .dropna()
    )
    return with_city_columns(
        city_medians, warehouse.read(CITY_TABLE), "city_name", how="inner"
    ).selectExpr(
        *group_key,
        "city_name",
        *city_medians.drop(*group_key).columns,
        "try_divide(12 * median_unit_rent, median_unit_price) AS gross_yield",
    )


def top_cities_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most expensive cities per department and transaction type, using the lower median unit price."""
    warehouse = Warehouse(spark, data_dir)
    city_medians = exact_quantiles(
        read_priced_homes(warehouse),
        ["city_insee_code", "is_rental"],
        "unit_price",
        median_unit_price=nearest_rank_position(1, 2),
    ).filter(f"value_count >= {MIN_ADS_FOR_RANKING}")
    with_departments = with_department_code(city_medians, warehouse, keep_unknown=False)
    with_city_names = with_city_columns(
        with_departments, warehouse.read(CITY_TABLE), "city_name"
    )
    rank_window = Window.partitionBy("department_code", "is_rental").orderBy(
        desc("median_unit_price"), "city_insee_code"
    )
    return (
        with_city_names.withColumn("price_rank", row_number().over(rank_window))
        .filter(f"price_rank <= {TOP_CITIES}")
        .selectExpr(
            "department_code",
            "is_rental",
            "price_rank",
            "city_insee_code",
            "city_name",
            "value_count AS ad_count",
            "median_unit_price",
        )
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads whose price per square metre lies outside Tukey's fences for comparable ads in their department."""
    warehouse = Warehouse(spark, data_dir)
    peer_key = ["department_code", "building_type", "is_rental"]
    ads = with_department_code(
        read_finite_ads(warehouse).filter("area > 0"), warehouse, keep_unknown=True
    )
    ads = ads.withColumn("unit_price", unit_price())
    quartiles = exact_quantiles(
        ads,
        peer_key,
        "unit_price",
        lower_quartile=nearest_rank_position(1, 4),
        upper_quartile=nearest_rank_position(3, 4),
    )
    margin = f"{OUTLIER_SPREADS} * (upper_quartile - lower_quartile)"
    return (
        ads.join(as_lookup(quartiles.filter(f"value_count >= {MIN_PEERS}")), peer_key)
        .selectExpr(
            "ad_id",
            "department_code",
            "unit_price",
            "value_count AS peer_count",
            "lower_quartile",
            "upper_quartile",
            f"""CASE WHEN unit_price < lower_quartile - {margin} THEN 'low'
            WHEN unit_price > upper_quartile + {margin} THEN 'high' END AS outlier_side""",
        )
        .filter("outlier_side IS NOT NULL")
    )


def asking_versus_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare asking prices with register sale prices by department, home type and actual year of sale."""
    warehouse = Warehouse(spark, data_dir)
    asking_prices = (
        read_priced_homes(warehouse)
        .filter("NOT is_rental")
        .withColumn("price_year", year("publication_date"))
        .selectExpr(
            "city_insee_code",
            "building_type",
            "price_year",
            "unit_price",
            "'asked' AS side",
        )
    )
    responses = valid_responses(read_responses(warehouse), MUTATIONS)
    sold_prices = (
        sale_records(
            responses,
            ["commune_code"],
            ["deed_id", "home_type", "sale_date", "price", "area"],
        )
        .drop("record_no")
        .distinct()
        .filter(
            is_positive("price", "area")
            & expr("home_type IS NOT NULL AND sale_date IS NOT NULL")
        )
        .selectExpr(
            "commune_code", "home_type", "year(sale_date)", "price / area", "'sold'"
        )
    )
    prices = with_department_code(
        asking_prices.union(materialize(sold_prices)), warehouse, keep_unknown=False
    )
    group_key = ["department_code", "building_type", "price_year"]
    agg_exprs = []
    for side in ("asked", "sold"):
        agg_exprs.append(
            expr(f"sum(if(side = '{side}', value_count, 0)) AS {side}_count")
        )
        agg_exprs.append(
            expr(f"max(if(side = '{side}', median, NULL)) AS {side}_median")
        )
    return (
        exact_quantiles(prices, [*group_key, "side"], "unit_price", median=MEDIAN)
        .groupBy(*group_key)
        .agg(*agg_exprs)
        .selectExpr("*", "try_divide(sold_median, asked_median) AS sold_to_asked")
    )
