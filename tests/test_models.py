"""Validate regressions against dense least squares and predictions against held-out data."""

import json
from datetime import date, datetime
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pytest

from dwellflow.functions.plain_sql import (
    CITY_CODES,
    HOMES,
    VALIDATED_MESSAGES,
    ENERGY_CLASSES,
    REGISTER,
    score,
)
from dwellflow.plans.market.plain_sql import MONTHLY_PRICE_TREND
from dwellflow.plans.models.forecast import forecast_department_prices
from dwellflow.plans.models.linkage import LinkLimits, link_listings_to_sales
from dwellflow.plans.models.place_model import PLACE_LEVELS, PlaceModel
from dwellflow.plans.models.predictions import (
    estimate_ad_prices,
    predict_missing_classes,
    predict_register_classes,
)
from dwellflow.plans.models.regressions import (
    class_effect_net_of_place,
    hedonic_price_regression,
    repeat_sales_index,
)
from dwellflow.plans.models.segments import FEATURES, segment_city_markets
from dwellflow.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    at,
    by_key,
    collect_rows,
    run_sql,
    write_tables,
)

SPLIT_DATE = datetime(2025, 1, 1)
SCORES = f"{score('energy_consumption')} AS energy, {score('ges')} AS emissions"


def table(data_dir, sql) -> pd.DataFrame:
    return pd.DataFrame(run_sql(data_dir, sql))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_hedonic_regression(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    class_dummies = ", ".join(
        f"energy_consumption = '{letter.upper()}' AS energy_{letter}"
        for letter in "abcefg"
    )
    ads = table(
        data_dir,
        f"""SELECT is_rental, ln(price) AS y, 1 AS intercept, ln(area) AS log_area, building_type = 2 AS apartment,
            (publication_date::DATE - DATE '2023-01-01') / 365.25 AS years, {score("ges")} AS ges_score, {class_dummies}
        FROM {HOMES} WHERE energy_consumption IN {ENERGY_CLASSES} AND ges IN {ENERGY_CLASSES}""",
    )
    expected = []
    for is_rental, group in ads.groupby("is_rental"):
        design = group.iloc[:, 2:].to_numpy(float)
        y = group.y.to_numpy()
        coefficients, (rss,), *_ = np.linalg.lstsq(design, y)
        std_errors = np.sqrt(
            np.diag(np.linalg.inv(design.T @ design)) * rss / (len(y) - 11)
        )
        fit_stats = {
            "is_rental": bool(is_rental),
            "ad_count": len(y),
            "r_squared": 1 - rss / (y.var() * len(y)),
        }
        expected += [
            fit_stats
            | {"term": term, "coefficient": coefficient, "std_error": std_error}
            for term, coefficient, std_error in zip(
                group.columns[2:], coefficients, std_errors, strict=True
            )
        ]
    assert_same_rows(
        hedonic_price_regression(spark, data_dir), expected, tolerance=1e-7
    )


@pytest.mark.parametrize(
    "change",
    [
        "* REPLACE (33.3::DOUBLE AS area)",
        "* REPLACE (energy_consumption AS ges)",
        "* REPLACE (1 AS building_type)",
    ],
)
def test_hedonic_estimates_are_null_for_collinear_terms(
    spark, awkward_dir, tmp_path, change
):
    data_dir = write_tables(
        tmp_path,
        property_ads=run_sql(awkward_dir, f"SELECT {change} FROM property_ads"),
    )
    assert {
        tuple(row)[3:] for row in hedonic_price_regression(spark, data_dir).collect()
    } == {(None, None, None)}


def test_class_effects_match_regression_with_market_fixed_effects(spark, awkward_dir):
    ads = table(
        awkward_dir,
        f"""SELECT is_rental, ln(unit_price) AS y, city_insee_code || '/' || building_type AS market,
        strftime(publication_date, '%Y-%m') AS month, energy_consumption AS letter FROM {HOMES}
        WHERE letter IN {ENERGY_CLASSES}""",
    )
    expected = []
    for is_rental, group in ads.groupby("is_rental"):
        design = pd.get_dummies(group[["market", "month", "letter"]], dtype=float)
        effects = dict(
            zip(
                design.columns,
                np.linalg.lstsq(design, group.y, rcond=1e-10)[0],
                strict=True,
            )
        )
        for energy_class, count in group.letter.value_counts().items():
            ratio = np.exp(effects[f"letter_{energy_class}"] - effects["letter_D"])
            group_key = {
                "is_rental": bool(is_rental),
                "energy_consumption": energy_class,
            }
            expected.append(group_key | {"ad_count": count, "price_ratio": ratio})
    assert_same_rows(class_effect_net_of_place(spark, awkward_dir), expected)


def test_class_effects_are_null_without_baseline_class(spark, awkward_dir, tmp_path):
    ads = run_sql(
        awkward_dir, "FROM property_ads WHERE is_rental OR energy_consumption <> 'D'"
    )
    effects = class_effect_net_of_place(
        spark, write_tables(tmp_path, property_ads=ads)
    ).collect()
    assert {(row.is_rental, row.price_ratio is None) for row in effects} == {
        (True, False),
        (False, True),
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_repeat_sales_index(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sales = run_sql(
        data_dir,
        f"""WITH {REGISTER} SELECT concat_ws('/', plot_id, type_local, area) AS home, ln(max(price)) AS y,
            date_trunc('quarter', sale_date)::DATE AS quarter FROM records
        WHERE type_local IN ('Maison', 'Appartement') AND plot_id <> '' AND isfinite(price) AND isfinite(area)
            AND price > 5000 AND area > 0 AND sale_date IS NOT NULL GROUP BY 1, sale_date ORDER BY 1, sale_date""",
    )
    pairs = [
        pair
        for _, history in groupby(sales, lambda sale: sale["home"])
        for pair in pairwise(history)
    ]
    pairs = [
        (first, second)
        for first, second in pairs
        if first["quarter"] != second["quarter"]
    ]
    quarters = sorted({sale["quarter"] for pair in pairs for sale in pair})
    design = np.array(
        [
            [(q == second["quarter"]) - (q == first["quarter"]) for q in quarters]
            for first, second in pairs
        ]
    )
    log_levels = [
        0,
        *np.linalg.lstsq(
            design[:, 1:], [second["y"] - first["y"] for first, second in pairs]
        )[0],
    ]
    expected = [
        {
            "quarter_start": quarter,
            "pair_count": count,
            "price_index": 100 * np.exp(log_level),
        }
        for quarter, count, log_level in zip(
            quarters, np.abs(design).sum(axis=0).tolist(), log_levels, strict=True
        )
    ]
    assert_same_rows(repeat_sales_index(spark, data_dir), expected)


def test_index_is_null_for_quarters_disconnected_from_base_quarter(spark, tmp_path):
    sales = [
        ("a", "2020-01-05", 1e5),
        ("a", "2020-07-05", 2e5),
        ("b", "2020-04-05", 1e5),
        ("b", "2020-10-05", 3e5),
    ]
    house = {"type_local": "Maison", "surface_reelle_bati": 50}
    records = [
        house | {"id_parcelle": plot, "date_mutation": day, "valeur_fonciere": price}
        for plot, day, price in sales
    ]
    body = json.dumps({"mutations": records})
    response = {
        "response_id": 1,
        "request_kind": "mutations",
        "http_status": 200,
        "response_body": body,
    }
    index = repeat_sales_index(
        spark, write_tables(tmp_path, register_responses=[response])
    ).orderBy("quarter_start")
    assert [row.price_index for row in index.collect()] == [
        100,
        None,
        pytest.approx(200),
        None,
    ]


def assert_beats_median_baseline(
    homes: pd.DataFrame,
    predictions: pd.DataFrame,
    join_keys: list[str],
    report: dict,
    max_error_ratio: float,
):
    test_set = homes[homes.role == "test"].merge(predictions, on=join_keys)
    for label_col, scale in (("energy", "energy"), ("emissions", "ges")):
        mae = (
            (test_set[f"predicted_{scale}"].map(ord) - 64 - test_set[label_col])
            .abs()
            .mean()
        )
        baseline_mae = (
            (homes[homes.role == "train"][label_col].median() - test_set[label_col])
            .abs()
            .mean()
        )
        assert mae <= max_error_ratio * baseline_mae
        assert (
            report[scale]["model_error"],
            report[scale]["baseline_error"],
        ) == pytest.approx((mae, baseline_mae))


def test_missing_class_predictions_beat_median_baseline(spark, sample_dir, tmp_path):
    homes = table(
        sample_dir,
        f"""SELECT ad_id, {SCORES}, CASE WHEN energy + emissions IS NULL THEN 'fill'
            WHEN publication_date < '2025-01-01' THEN 'train' ELSE 'test' END AS role
        FROM property_ads WHERE building_type IN (1, 2)""",
    )
    predictions = predict_missing_classes(spark, sample_dir, str(tmp_path)).toPandas()
    assert dict(predictions[["ad_id", "ad_role"]].values) == dict(
        homes[homes.role != "train"][["ad_id", "role"]].values
    )
    report = by_key(
        Warehouse(spark, str(tmp_path)).read("ad_class_model_errors"), "class_scale"
    )
    assert_beats_median_baseline(homes, predictions, ["ad_id"], report, 0.8)


def test_register_class_predictions_beat_median_baseline(spark, sample_dir, tmp_path):
    join_keys = ["topic", "partition_id", "msg_offset"]
    homes = table(
        sample_dir,
        f"""WITH {VALIDATED_MESSAGES} SELECT {", ".join(join_keys)}, {SCORES},
            CASE WHEN is_sale THEN 'sale' WHEN sent_at < '2025-06-10' THEN 'train' ELSE 'test' END AS role,
            if(building_type = if(is_sale, 2, 1), 'house', 'apartment') AS home_type
        FROM judged WHERE verdict = 'accepted' AND building_type IN (1, 2)""",
    )
    predictions = predict_register_classes(spark, sample_dir, str(tmp_path)).toPandas()
    assert sorted(
        predictions[[*join_keys, "message_role", "home_type"]].values.tolist()
    ) == sorted(
        homes[homes.role != "train"][[*join_keys, "role", "home_type"]].values.tolist()
    )
    report = by_key(
        Warehouse(spark, str(tmp_path)).read("sale_class_model_errors"), "class_scale"
    )
    assert_beats_median_baseline(homes, predictions, join_keys, report, 0.85)


def test_price_estimates_beat_median_baseline(spark, sample_dir):
    homes = table(sample_dir, f"FROM {HOMES}")
    medians = (
        homes[homes.publication_date < SPLIT_DATE]
        .groupby(["is_rental", "building_type"])
        .unit_price.median()
    )
    test_set = homes[homes.publication_date >= SPLIT_DATE].join(
        medians.rename("usual"), on=["is_rental", "building_type"]
    )
    estimates = estimate_ad_prices(spark, sample_dir).toPandas()
    assert sorted(estimates.ad_id) == sorted(test_set.ad_id)
    error = np.log(estimates.estimated_price / estimates.price).abs().median()
    assert error <= 0.65 * np.log(test_set.usual / test_set.unit_price).abs().median()


def test_predictions_handle_edge_cases_without_target_leakage(
    spark, awkward_dir, tmp_path
):
    ads = run_sql(awkward_dir, "FROM property_ads")
    cities = run_sql(awkward_dir, "FROM geo_cities")

    def write_with_modified_test_set(name, get_overrides):
        modified_ads = [
            ad | get_overrides(ad) if ad["publication_date"] >= SPLIT_DATE else ad
            for ad in ads
        ]
        return write_tables(
            tmp_path / name, property_ads=modified_ads, geo_cities=cities
        )

    classes_df = predict_missing_classes(spark, awkward_dir).drop("ad_role")
    relabeled_dir = write_with_modified_test_set(
        "letters", lambda ad: {"energy_consumption": "A", "ges": None}
    )
    assert_same_rows(
        predict_missing_classes(spark, relabeled_dir).drop("ad_role"), classes_df
    )
    for predictions in (classes_df, predict_register_classes(spark, awkward_dir)):
        assert {label for row in predictions.collect() for label in row[-2:]} <= set(
            "ABCDEFG"
        )

    prices_df = estimate_ad_prices(spark, awkward_dir).drop("price")
    repriced_dir = write_with_modified_test_set(
        "prices", lambda ad: {"price": 3 * ad["price"]}
    )
    assert_same_rows(estimate_ad_prices(spark, repriced_dir).drop("price"), prices_df)
    assert all(0 < row.estimated_price < np.inf for row in prices_df.collect())


def test_reloaded_model_returns_same_predictions(spark, tmp_path):
    df = spark.range(200).selectExpr(
        "id",
        "id % 3 AS department_code",
        "id % 12 AS city_insee_code",
        "id % 60 AS dwelling",
        "sin(id) AS x",
        "2 * sin(id) + id % 12 AS y",
    )
    model = PlaceModel.fit(df, ["x"], ["y"])
    store = Warehouse(spark, str(tmp_path))
    store.replace_all(model.tables("toy"))
    assert_same_rows(PlaceModel.load(store, "toy").predict(df), model.predict(df))

    # The rollup must be equivalent to averaging the residuals one level at a time, with shrinkage.
    homes = model.predict(df).toPandas()
    fitted = (
        model.coefficients["y"]["intercept"] + model.coefficients["y"]["x"] * homes.x
    )
    for column, shrinkage in PLACE_LEVELS:
        residuals = (homes.y - fitted).groupby(homes[column])
        fitted += residuals.transform("sum") / (
            residuals.transform("count") + shrinkage
        )
    assert homes.fitted_y.tolist() == pytest.approx(fitted.tolist())


def test_city_segments_are_compact(spark, sample_dir, tmp_path):
    result = segment_city_markets(spark, sample_dir, str(tmp_path))
    profiles_sql = f"""SELECT city_insee_code, avg(ln(unit_price)) FILTER (NOT is_rental) AS log_unit_price,
            avg(ln(area)) AS log_area, avg(is_rental::INT) AS rental_share,
            avg({score("energy_consumption")}) AS energy_score
        FROM {HOMES} JOIN {CITY_CODES} USING (city_insee_code) WHERE energy_consumption IN {ENERGY_CLASSES}
        GROUP BY 1 HAVING count(*) >= 5 AND NOT bool_and(is_rental)"""
    assert_same_rows(result.drop("segment_no"), run_sql(sample_dir, profiles_sql))

    cities = result.toPandas()
    features = cities[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(cities.segment_no).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) + 1 == cities.segment_no).mean() >= 0.99
    assert (
        squared_distances[cities.index, cities.segment_no - 1].sum()
        <= 0.55 * (scaled**2).sum().sum()
    )
    assert Warehouse(spark, str(tmp_path)).read("city_segments").count() == 6


def test_fewer_cities_than_segments(spark, tmp_path):
    home = {
        "city_insee_code": "a",
        "building_type": 1,
        "is_rental": False,
        "price": 9.0,
        "area": 3.0,
    }
    home |= {"energy_consumption": "A"}
    data_dir = write_tables(
        tmp_path, property_ads=[home] * 5, geo_cities=[{"city_insee_code": "a"}]
    )
    assert [
        city.segment_no for city in segment_city_markets(spark, data_dir).collect()
    ] == [1]


def test_forecasts_beat_naive_baseline_without_lookahead(spark, sample_dir, tmp_path):
    monthly_prices = table(
        sample_dir,
        f"FROM ({MONTHLY_PRICE_TREND}) WHERE NOT is_rental ORDER BY month_start",
    )
    expected = []
    for code, prices in (
        monthly_prices.set_index("month_start")
        .groupby("department_code")
        .median_unit_price
    ):
        if len(history := prices[prices.index < SPLIT_DATE.date()]) >= 12:
            base_row = {"department_code": code, "naive_unit_price": history.iloc[-1]}
            horizon = [date(2025, month, 1) for month in range(1, 7)]
            expected += [
                base_row
                | {"month_start": start, "actual_unit_price": prices.get(start)}
                for start in horizon
            ]
    result = forecast_department_prices(spark, sample_dir)
    assert_same_rows(result.drop("forecast_unit_price"), expected)

    pdf = result.toPandas()
    errors = {
        name: np.log(pdf[f"{name}_unit_price"] / pdf.actual_unit_price).abs().mean()
        for name in ("forecast", "naive")
    }
    assert errors["forecast"] <= 0.9 * errors["naive"]
    train_ads = run_sql(
        sample_dir, "FROM property_ads WHERE publication_date < '2025-01-01'"
    )
    train_only_dir = write_tables(
        tmp_path,
        property_ads=train_ads,
        geo_cities=run_sql(sample_dir, "FROM geo_cities"),
    )
    train_only_result = forecast_department_prices(spark, train_only_dir)
    assert_same_rows(
        train_only_result.drop("actual_unit_price"), result.drop("actual_unit_price")
    )


def test_links_are_recovered_for_sales_without_coordinates(spark, tmp_path):
    rng = np.random.default_rng(10)
    messages = []
    for offset in range(1_500):
        home = {
            "city_insee_code": str(rng.integers(15)),
            "area": int(rng.integers(30, 150)),
            "rooms_count": int(rng.integers(1, 5)),
            "price": rng.uniform(8e4, 5e5),
            "latitude": 45 + offset / 1e4,
            "longitude": 1.0,
        }
        listing = home | {"building_type": "HOUSE", "is_rent": False, "last_seen": 0}
        listing |= {"energy_consumption": "ABC"[offset % 3], "ges": "D"}
        sale = home | {
            "building_type": 2,
            "price": home["price"] * rng.uniform(0.92, 0.98),
        }
        sale |= {"latitude": None} if offset % 4 == 0 else {}
        listing_day = rng.uniform(0, 60)
        # The first third of the homes have no sale, and the last third have no listing.
        events = [("property-ads", listing, listing_day)] * (offset < 1_000)
        events += [("dvf-property-ads", sale, listing_day + 9)] * (offset >= 500)
        metadata = {"partition_id": 0, "msg_offset": offset}
        messages += [
            metadata
            | {"topic": topic, "sent_at": at(days=day), "payload": json.dumps(payload)}
            for topic, payload, day in events
        ]
    data_dir = write_tables(tmp_path, ad_messages=messages)
    links = by_key(link_listings_to_sales(spark, data_dir, data_dir), "sale_offset")

    exact_links = {
        sale: link["listing_offset"]
        for sale, link in links.items()
        if link["link_basis"] == "same_spot"
    }
    assert exact_links == {offset: offset for offset in range(500, 1_000) if offset % 4}
    learned_links = [link for link in links.values() if link["link_basis"] == "learned"]
    true_positives = [
        link for link in learned_links if link["listing_offset"] == link["sale_offset"]
    ]
    assert (
        len(true_positives) >= 0.9 * len(learned_links)
        and len(true_positives) >= 0.9 * 125
    )
    assert all(
        link["energy_consumption"] == "ABC"[link["sale_offset"] % 3]
        for link in true_positives
    )
    (report,) = collect_rows(Warehouse(spark, data_dir).read("link_model_errors"))
    assert min(report["link_precision"], report["link_recall"]) >= 0.9


def test_linkage_handles_edge_case_messages(spark, awkward_dir):
    links = by_key(
        link_listings_to_sales(spark, awkward_dir), "sale_partition_id", "sale_offset"
    )
    assert links and all(
        0.5 <= link["match_probability"] <= 1 for link in links.values()
    )


def test_single_candidate_pair_is_linked_by_prior_within_exact_time_bounds(
    spark, tmp_path
):
    home = {"area": 60, "rooms_count": 3, "price": 2e5}
    listing = home | {
        "building_type": "HOUSE",
        "is_rent": False,
        "last_seen": 0,
        "energy_consumption": "B",
        "ges": "C",
    }
    messages = [
        {
            "topic": topic,
            "partition_id": 0,
            "msg_offset": offset,
            "sent_at": sent_at,
            "payload": json.dumps(payload | {"city_insee_code": str(offset)}),
        }
        for offset, listed_at in enumerate(
            [at(), at(1), at(days=-20), at(-1, days=-20)]
        )
        for topic, payload, sent_at in (
            ("property-ads", listing, listed_at),
            ("dvf-property-ads", home | {"building_type": 2}, at()),
        )
    ]
    links = link_listings_to_sales(
        spark,
        write_tables(tmp_path, ad_messages=messages),
        limits=LinkLimits(max_days=20),
    )
    assert dict(links.select("sale_offset", "link_basis").collect()) == {
        0: "prior",
        2: "prior",
    }


def test_price_model_learns_city_with_outlier_prices(spark, tmp_path):
    home = {
        "building_type": 1,
        "is_rental": False,
        "area": 100.0,
        "publication_date": datetime(2024, 6, 1),
    }
    ads = [
        home | {"city_insee_code": f"plain {n % 9}", "price": 2e5} for n in range(200)
    ]
    ads += [home | {"city_insee_code": "dear", "price": 2e6}] * 60
    ads.append(ads[-1] | {"publication_date": SPLIT_DATE})
    data_dir = write_tables(
        tmp_path, property_ads=[ad | {"ad_id": ad_id} for ad_id, ad in enumerate(ads)]
    )
    assert estimate_ad_prices(spark, data_dir).first().estimated_price > 8e5
