"""Exact least-squares regressions. Spark aggregates the data and the driver solves a system with one row per term."""

from collections.abc import Iterable, Iterator
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, log

from dwellflow.functions.codes import (
    APARTMENT,
    BASELINE_ENERGY_CLASS,
    ENERGY_CLASSES,
    energy_class_score,
    is_energy_class,
)
from dwellflow.functions.measures import is_positive, log_unit_price
from dwellflow.functions.times import month_start
from dwellflow.operators.least_squares import (
    has_full_rank,
    compute_gram_matrices,
    solve_singular,
)
from dwellflow.operators.lineage import materialize
from dwellflow.operators.message_rules import MAX_RENT
from dwellflow.plans.market.ads import read_priced_homes
from dwellflow.session import create_local_df
from dwellflow.sources.register import (
    MUTATIONS,
    valid_responses,
    read_responses,
    sale_records,
)
from dwellflow.sources.warehouse import Warehouse

TIME_ORIGIN = "2023-01-01"


def hedonic_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log home prices on size, type, time, emission score and energy class, with standard errors.

    Sales and rentals are fitted separately. Estimates are null if there are too few ads or the terms are collinear.
    """
    terms = {
        "log_area": expr("ln(area)"),
        "apartment": expr(f"building_type = {APARTMENT}"),
        "years": expr(
            f"datediff(CAST(publication_date AS date), DATE '{TIME_ORIGIN}') / 365.25D"
        ),
        "ges_score": energy_class_score("ges"),
        **{
            f"energy_{energy_class.lower()}": expr(
                f"energy_consumption = '{energy_class}'"
            )
            for energy_class in ENERGY_CLASSES
            if energy_class != BASELINE_ENERGY_CLASS
        },
    }
    homes = read_priced_homes(Warehouse(spark, data_dir)).filter(
        is_energy_class("energy_consumption") & is_energy_class("ges")
    )
    features_df = homes.withColumns({**terms, "log_price": log("price")})
    rows = [
        (is_rental, term, round(cross_products[0, 0]), *stats)
        for (is_rental,), cross_products in compute_gram_matrices(
            features_df, [*terms, "log_price"], by=["is_rental"]
        ).items()
        for term, stats in zip(
            ["intercept", *terms], _fit_ols(cross_products), strict=True
        )
    ]
    schema = "is_rental boolean, term string, ad_count bigint, coefficient double, std_error double, r_squared double"
    return create_local_df(spark, rows, schema)


def _fit_ols(cross_products: np.ndarray) -> list[tuple]:
    """Return (coefficient, standard error, R-squared) per term from a Gram matrix whose last column is the target."""
    gram = cross_products[:-1, :-1]
    moments = cross_products[:-1, -1]
    count = cross_products[0, 0]
    if count <= len(gram) or not has_full_rank(gram):
        return [(None, None, None)] * len(gram)
    coefficients = np.linalg.solve(gram, moments)
    ss_residual = max(cross_products[-1, -1] - coefficients @ moments, 0.0)
    ss_total = cross_products[-1, -1] - moments[0] ** 2 / count
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(gram)) * ss_residual / (count - len(gram))
    )
    r_squared = (
        1 - ss_residual / ss_total
        if has_full_rank(cross_products[np.ix_([0, -1], [0, -1])])
        else None
    )
    return [
        (coefficient, std_error, r_squared)
        for coefficient, std_error in zip(coefficients, std_errors, strict=True)
    ]


def class_effect_net_of_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price effect of each energy class, controlling for local market and month fixed effects.

    The high-cardinality market effects are absorbed by demeaning the month and class terms within each market.
    This gives a small system with the same solution (Frisch-Waugh-Lovell theorem), solved without iteration.
    """
    market_keys = ["is_rental", "city_insee_code", "building_type"]
    group_totals = (
        read_priced_homes(Warehouse(spark, data_dir))
        .filter(is_energy_class("energy_consumption"))
        .groupBy(
            *market_keys,
            month_start("publication_date").alias("month"),
            col("energy_consumption").alias("letter"),
        )
        .agg(F.count("*").alias("ads"), F.sum(log_unit_price()).alias("log_sum"))
        .selectExpr(
            *market_keys, "ads", "log_sum", "array(string(month), letter) AS terms"
        )
    )
    group_totals = materialize(group_totals.selectExpr("*", "explode(terms) AS term"))
    # collect_list is bounded: each market has at most one entry per month and one per class, regardless of ad count.
    market_stats = (
        group_totals.groupBy(*market_keys, "term")
        .agg(F.sum("ads").alias("ads"), F.sum("log_sum").alias("log_sum"))
        .groupBy(*market_keys)
        .agg(
            expr("collect_list(struct(term, ads)) AS entries"),
            expr("sum(ads) / 2 AS size"),
            expr("sum(log_sum) / sum(ads) AS mean_log"),
        )
    )
    cross_products = group_totals.selectExpr(
        "is_rental",
        "term",
        "explode(terms) AS other",
        "ads",
        "double(ads) AS product",
        "log_sum AS moment",
    )
    mean_corrections = (
        market_stats.selectExpr("*", "explode(entries) AS first")
        .selectExpr(
            "is_rental", "size", "mean_log", "first", "explode(entries) AS second"
        )
        .selectExpr(
            "is_rental",
            "first.term",
            "second.term AS other",
            "0 AS ads",
            "-first.ads / size * second.ads AS product",
            "-first.ads * mean_log AS moment",
        )
    )
    # Safe to collect: one row per transaction type and term pair, so the size grows only with the number of months.
    equations = (
        cross_products.unionByName(mean_corrections)
        .groupBy("is_rental", "term", "other")
        .agg(*[F.sum(name).alias(name) for name in ("ads", "product", "moment")])
        .collect()
    )
    rows = [
        (is_rental, *effect)
        for is_rental in {entry.is_rental for entry in equations}
        for effect in _solve_class_effects(
            [entry for entry in equations if entry.is_rental == is_rental]
        )
    ]
    return create_local_df(
        spark,
        rows,
        "is_rental boolean, energy_consumption string, ad_count bigint, price_ratio double",
    )


def _solve_class_effects(equations: list[Row]) -> Iterator[tuple]:
    """Yield (energy class, ad count, price ratio to baseline). Diagonal entries hold each term's count and moment."""
    diagonal = {entry.term: entry for entry in equations if entry.term == entry.other}
    term_index = {term: position for position, term in enumerate(sorted(diagonal))}
    gram = np.zeros((len(term_index), len(term_index)))
    for entry in equations:
        gram[term_index[entry.term], term_index[entry.other]] = entry.product
    column_norms = np.sqrt([diagonal[term].ads for term in term_index])
    effects = solve_singular(
        gram, np.array([diagonal[term].moment for term in term_index]), column_norms
    )
    for energy_class in set(ENERGY_CLASSES) & set(term_index):
        ratio = (
            np.exp(
                effects[term_index[energy_class]]
                - effects[term_index[BASELINE_ENERGY_CLASS]]
            )
            if BASELINE_ENERGY_CLASS in term_index
            else None
        )
        yield energy_class, diagonal[energy_class].ads, ratio


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quarterly price index from homes with multiple sales in the register.

    Uses the Bailey-Muth-Nourse regression on each home's consecutive sales. The earliest quarter is the base (100).
    The index is null for quarters not connected to the base by a chain of resales.
    """
    home_keys = ["plot_id", "home_type", "area"]
    responses = valid_responses(read_responses(Warehouse(spark, data_dir)), MUTATIONS)
    records = sale_records(responses, [], [*home_keys, "sale_date", "price"])
    # Aggregation leaves at most one row per home and day. The collected result has one row per pair of quarters.
    sale_window = Window.partitionBy(*home_keys).orderBy("sale_date")
    resales = (
        records.filter(is_positive("price", "area"))
        .filter(
            f"home_type IS NOT NULL AND plot_id <> '' AND sale_date IS NOT NULL AND price > {MAX_RENT}"
        )
        .groupBy(*home_keys, "sale_date")
        .agg(
            expr("ln(max(price)) AS log_price"),
            expr("trunc(sale_date, 'quarter') AS later"),
        )
        .withColumns(
            {
                "earlier": lag("later").over(sale_window),
                "growth": col("log_price") - lag("log_price").over(sale_window),
            }
        )
        .filter("earlier < later")
        .groupBy("earlier", "later")
        .agg(F.count("*").alias("pairs"), F.sum("growth").alias("growth"))
        .collect()
    )
    return create_local_df(
        spark,
        _solve_quarterly_index(resales),
        "quarter_start date, pair_count bigint, price_index double",
    )


def _solve_quarterly_index(
    resales: list[Row],
) -> Iterable[tuple[date, int, float | None]]:
    """Solve for the price index from the resale count and total log growth for each pair of quarters."""
    quarters = sorted(
        {quarter for resale in resales for quarter in (resale.earlier, resale.later)}
    )
    quarter_index = {quarter: position for position, quarter in enumerate(quarters)}
    gram = np.zeros((len(quarter_index), len(quarter_index)))
    moments = np.zeros(len(quarter_index))
    for resale in resales:
        pair_indices = [quarter_index[resale.earlier], quarter_index[resale.later]]
        gram[np.ix_(pair_indices, pair_indices)] += resale.pairs * np.array(
            [[1, -1], [-1, 1]]
        )
        moments[pair_indices] += [-resale.growth, resale.growth]

    is_connected = np.arange(len(quarter_index)) == 0
    while (is_reachable := gram[is_connected].any(axis=0)).sum() > is_connected.sum():
        is_connected = is_reachable
    free_indices = np.flatnonzero(is_connected)[1:]
    log_levels = np.zeros(len(quarter_index))
    log_levels[free_indices] = np.linalg.solve(
        gram[np.ix_(free_indices, free_indices)], moments[free_indices]
    )
    return [
        (
            quarter,
            round(gram[i, i]),
            100 * np.exp(log_levels[i]) if is_connected[i] else None,
        )
        for quarter, i in quarter_index.items()
    ]
