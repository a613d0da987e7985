"""Test that sketches, sampling and bootstrap estimates stay within their stated error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from dwellflow.functions.plain_sql import (
    CITY_CODES,
    HOMES,
    HAS_VALID_COORDINATES,
    VALIDATED_MESSAGES,
    ENERGY_CLASSES,
    energy_class_label,
)
from dwellflow.plans.market.estimates import (
    approx_distinct_dwellings,
    approx_price_quantiles,
    bootstrap_class_prices,
)
from dwellflow.plans.monitoring.messages import approx_busiest_cities
from dwellflow.plans.spatial.maps import map_point_sample
from tests.support import assert_same_rows, by_key, collect_rows, run_sql, settings

ENERGY_CLASS = f"{energy_class_label('energy_consumption')} AS energy_class"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    key_cols = ("department_code", "is_rental")
    sql = f"""SELECT place AS department_code, is_rental, list(unit_price ORDER BY unit_price) AS prices
        FROM (SELECT *, unnest([coalesce(department_code, 'unknown'), 'all']) AS place
            FROM {HOMES} LEFT JOIN {CITY_CODES} USING (city_insee_code)) GROUP BY 1, 2"""
    exact = by_key(run_sql(folder, sql), *key_cols)
    result = by_key(approx_price_quantiles(spark, folder), *key_cols)
    assert result.keys() == exact.keys()
    for group, row in result.items():
        prices = exact[group]["prices"]
        count = row["ad_count"]
        assert count == len(prices)
        for percentile in (10, 25, 50, 75, 90):
            low = math.floor((percentile - 1) * count / 100)
            high = math.ceil((percentile + 1) * count / 100) + 1
            assert (
                prices[max(low, 1) - 1]
                <= row[f"p{percentile}"]
                <= prices[min(high, count) - 1]
            )


def test_approx_distinct_dwelling_count_is_within_four_percent(spark, folder):
    key_cols = ("energy_class", "period_label")
    sql = f"""SELECT {ENERGY_CLASS}, period_label, count(*) AS ads,
            count(DISTINCT (city_insee_code, building_type, is_rental, area, rooms_count, latitude, longitude))
                AS dwellings
        FROM (SELECT *,
                unnest([strftime(publication_date, '%Y-%m'), strftime(publication_date, '%Y'), 'all']) AS period_label
            FROM property_ads) GROUP BY 1, 2"""
    exact = by_key(run_sql(folder, sql), *key_cols)
    result = by_key(approx_distinct_dwellings(spark, folder), *key_cols)
    assert {
        group: (row["ad_count"], row["dwelling_estimate"])
        for group, row in result.items()
    } == {
        group: (row["ads"], pytest.approx(row["dwellings"], rel=0.04, abs=2))
        for group, row in exact.items()
    }


def test_busiest_cities_include_heavy_hitters_and_exclude_infrequent_cities(
    spark, folder
):
    key_cols = ("route", "city_insee_code")
    sql = f"""WITH {VALIDATED_MESSAGES} SELECT if(is_sale, 'sale', 'listing') AS route, city_insee_code,
        count(*) AS messages, (sum(messages) OVER (PARTITION BY route))::BIGINT AS total
        FROM judged WHERE city_insee_code <> '' GROUP BY 1, 2"""
    exact = by_key(run_sql(folder, sql), *key_cols)
    result = by_key(approx_busiest_cities(spark, folder), *key_cols)
    assert {
        city for city, row in exact.items() if row["messages"] >= 0.01 * row["total"]
    } <= result.keys()
    for city, row in result.items():
        assert row["route_count"] == exact[city]["total"]
        assert exact[city]["messages"] >= 0.005 * row["route_count"]
        assert (
            abs(row["message_estimate"] - exact[city]["messages"])
            <= 0.005 * row["route_count"]
        )


def test_map_sample_is_unbiased_weighted_and_deterministic(spark, folder):
    sql = f"""SELECT ad_id, coalesce(department_code, 'unknown') AS department, {ENERGY_CLASS},
            count(*) OVER peers AS size,
            (row_number() OVER (peers ORDER BY ad_id) - 0.5) / size AS position
        FROM property_ads LEFT JOIN {CITY_CODES} USING (city_insee_code) WHERE {HAS_VALID_COORDINATES}
        WINDOW peers AS (PARTITION BY department, energy_class)"""
    ads = by_key(run_sql(folder, sql), "ad_id")
    sample = by_key(map_point_sample(spark, folder), "ad_id")
    assert Counter(
        (row["department_code"], row["energy_class"]) for row in sample.values()
    ) == {
        (ad["department"], ad["energy_class"]): min(ad["size"], 20)
        for ad in ads.values()
    }
    assert sum(row["sample_weight"] for row in sample.values()) == pytest.approx(
        len(ads)
    )
    assert np.mean([ads[ad_id]["position"] for ad_id in sample]) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(sample))
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert by_key(map_point_sample(spark, folder), "ad_id").keys() == sample.keys()


def test_bootstrap_intervals_match_numpy_reference(spark, folder):
    key_cols = ("is_rental", "energy_consumption")
    sql = f"""SELECT is_rental, energy_consumption, list([n, s]) AS cities FROM (
        SELECT is_rental, energy_consumption, count(*) AS n, sum(ln(unit_price)) AS s FROM {HOMES}
        WHERE energy_consumption IN {ENERGY_CLASSES} GROUP BY 1, 2, city_insee_code) GROUP BY 1, 2"""
    groups = by_key(run_sql(folder, sql), *key_cols)
    result = collect_rows(bootstrap_class_prices(spark, folder))
    assert by_key(result, *key_cols).keys() == groups.keys()
    for group, row in by_key(result, *key_cols).items():
        counts, sums = np.array(sorted(groups[group]["cities"])).T
        assert (row["ad_count"], row["city_count"]) == (counts.sum(), len(counts))
        assert row["typical_unit_price"] == pytest.approx(
            np.exp(sums.sum() / counts.sum())
        )
        assert row["interval_low"] <= row["interval_high"]
        if len(counts) >= 50:
            resamples = np.random.default_rng(9).integers(
                len(counts), size=(8_000, len(counts))
            )
            low, high = np.quantile(
                sums[resamples].sum(axis=1) / counts[resamples].sum(axis=1),
                [0.025, 0.975],
            )
            log_interval = np.log([row["interval_low"], row["interval_high"]])
            assert log_interval == pytest.approx([low, high], abs=0.15 * (high - low))
    assert_same_rows(bootstrap_class_prices(spark, folder), result)
