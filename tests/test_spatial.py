"""Compare spatial jobs with brute-force results on spatially skewed data."""

import json
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from dwellflow.functions.plain_sql import HOMES, HAS_VALID_COORDINATES, metres
from dwellflow.plans.spatial import comparables, plain_sql, portal_clusters
from dwellflow.plans.spatial.centres import city_centre_from_ads
from dwellflow.plans.spatial.comparables import comparable_ads
from dwellflow.plans.spatial.outlines import ads_within_outlines
from dwellflow.plans.spatial.portal_clusters import cross_portal_clusters
from dwellflow.plans.spatial.smoothing import smooth_city_prices
from tests.support import (
    assert_same_rows,
    at,
    by_key,
    record_input_counts,
    run_sql,
    write_tables,
)

HOME = {
    "city_insee_code": "a",
    "building_type": 1,
    "is_rental": False,
    "price": 1e5,
    "area": 50.0,
}


def make_homes(overrides):
    return [
        HOME | {"ad_id": ad_id} | override for ad_id, override in enumerate(overrides)
    ]


def test_comparables_match_sql_under_extreme_density_skew(spark, as_if_large, tmp_path):
    rng = Random(6)
    homes = make_homes(
        {
            "latitude": round(rng.gauss(45, stddev), 6),
            "longitude": round(rng.gauss(0, stddev), 6),
            "area": float(rng.randint(40, 80)),
            "price": rng.uniform(1e5, 3e5),
        }
        for stddev in rng.choices([0, 0.00002, 0.0005, 0.02], k=1_500)
    )
    data_dir = write_tables(tmp_path, property_ads=homes)
    assert_same_rows(
        comparable_ads(spark, data_dir), run_sql(data_dir, plain_sql.COMPARABLE_ADS)
    )


def test_comparables_match_sql_for_colocated_ads_with_different_areas(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr("dwellflow.plans.spatial.comparables.CROWDED_SITES", 64)
    rng = Random(12)
    homes = make_homes(
        {
            "latitude": 45
            + rng.choice([0, 0, 0, 0.001, 0.001, rng.uniform(-0.5, 0.5)]),
            "longitude": 1.0,
            "area": round(rng.uniform(40, 80), rng.choice([0, 2, 2])),
            "price": rng.uniform(1e5, 3e5),
        }
        for _ in range(2_000)
    )
    data_dir = write_tables(tmp_path, property_ads=homes)
    assert_same_rows(
        comparable_ads(spark, data_dir), run_sql(data_dir, plain_sql.COMPARABLE_ADS)
    )


def within_two_metres(count):
    rng = Random(count)
    return [
        {"latitude": 45 + rng.uniform(0, 2e-5), "longitude": 1 + rng.uniform(0, 2e-5)}
        for _ in range(count)
    ]


def two_spots_with_ids_rising_by_area(count):
    return [
        {"latitude": 45 + n % 2 / 1000, "longitude": 1.0, "area": 40 + 20 * n / count}
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "layout", [within_two_metres, two_spots_with_ids_rising_by_area]
)
def test_comparables_in_hotspots_are_exact_with_bounded_candidate_pairs(
    spark, tmp_path, monkeypatch, layout
):
    small_dir = write_tables(tmp_path / "small", property_ads=make_homes(layout(1_200)))
    assert_same_rows(
        comparable_ads(spark, small_dir), run_sql(small_dir, plain_sql.COMPARABLE_ADS)
    )
    pair_counts = record_input_counts(monkeypatch, comparables, "_candidates")
    large_dir = write_tables(tmp_path / "large", property_ads=make_homes(layout(8_000)))
    assert (
        comparable_ads(spark, large_dir).filter("comparable_count = 5").count() == 8_000
    )
    assert sum(pair_counts) < 500 * 8_000


def test_clustering_avoids_all_pairs_comparison_of_adjacent_dense_groups(
    spark, tmp_path, monkeypatch
):
    """Area decreases with latitude in both groups, so their bounding boxes are close although no offers match."""
    offer = {
        "city_insee_code": "a",
        "building_type": "HOUSE",
        "is_rent": False,
        "longitude": 1.0,
        "price": 1e5,
    }
    documents = [
        {
            "doc_id": 2 * n + group,
            "source_id": "ab"[group],
            "property_ad_data": offer
            | {
                "latitude": 45 + (n / 4_000 + 1.001 * group) / 1024,
                "area": 51 - n / 3_200 + 1.251 * group,
            },
        }
        for n in range(2_000)
        for group in (0, 1)
    ]
    pair_counts = record_input_counts(monkeypatch, portal_clusters, "_links")
    clusters_df = cross_portal_clusters(
        spark, write_tables(tmp_path, raw_ads=documents)
    )
    assert (
        clusters_df.filter("cluster_size = 1").count() == 4_000
        and sum(pair_counts) < 80 * 4_000
    )


@pytest.mark.parametrize(
    ("scouts", "portals"), [(1, ["a", "b"]), (6, ["a", "b"]), (1, ["aaaac", "bbbbc"])]
)
def test_clusters_match_sql_in_dense_cells(
    spark, tmp_path, monkeypatch, scouts, portals
):
    monkeypatch.setattr(
        "dwellflow.plans.spatial.portal_clusters.SCOUTS_PER_CELL", scouts
    )
    monkeypatch.setattr("dwellflow.plans.spatial.portal_clusters.COMPARED_WHOLE", 2)
    rng = Random(7)
    documents = []
    # Each city has two dense groups, each mostly from one portal, spaced so that only offers at their edges can match.
    for doc_id in range(1_500):
        city, group = rng.randrange(25), rng.randrange(2)
        offer = {
            "city_insee_code": str(city),
            "building_type": "HOUSE",
            "is_rent": False,
            "latitude": 45 + (rng.uniform(0, 0.9) + group * city / 12) / 1024,
            "longitude": 1.0,
            "area": 50 + rng.uniform(0, 1) + group,
            "price": rng.uniform(100_000, 104_000),
        }
        portal = portals[group][doc_id % len(portals[group])]
        documents.append(
            {"doc_id": doc_id, "source_id": portal, "property_ad_data": offer}
        )
    data_dir = write_tables(tmp_path, raw_ads=documents)
    assert_same_rows(
        cross_portal_clusters(spark, data_dir),
        run_sql(data_dir, plain_sql.CROSS_PORTAL_CLUSTERS),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_smoothed_prices_satisfy_smoothing_equations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    geocoded_sql = f"(SELECT * FROM geo_cities WHERE {HAS_VALID_COORDINATES})"
    totals_sql = f"""SELECT city_insee_code, count(ad_id) AS n, coalesce(sum(ln(unit_price)), 0) AS s
        FROM {geocoded_sql} LEFT JOIN (FROM {HOMES} WHERE NOT is_rental) USING (city_insee_code) GROUP BY 1"""
    pairs_sql = f"""SELECT a.city_insee_code AS one, b.city_insee_code AS other FROM {geocoded_sql} a JOIN {geocoded_sql} b
        ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
        WHERE one <> other AND {metres("a", "b")} <= 10000"""
    cities = by_key(run_sql(data_dir, totals_sql), "city_insee_code")
    neighbours = defaultdict(list)
    for pair in run_sql(data_dir, pairs_sql):
        neighbours[pair["one"]].append(pair["other"])
    global_mean = sum(city["s"] for city in cities.values()) / sum(
        city["n"] for city in cities.values()
    )

    result = by_key(smooth_city_prices(spark, data_dir), "city_insee_code")
    log_prices = {
        code: np.log(row["smooth_unit_price"]) for code, row in result.items()
    }
    assert result.keys() == cities.keys()
    for code, city in cities.items():
        assert (result[code]["ad_count"], result[code]["neighbour_count"]) == (
            city["n"],
            len(neighbours[code]),
        )
        local_mean = np.mean(
            [log_prices[neighbour] for neighbour in neighbours[code]] or global_mean
        )
        assert log_prices[code] == pytest.approx(
            (city["s"] + 4 * local_mean + global_mean) / (city["n"] + 5), abs=1e-8
        )


def test_smoothed_prices_are_null_without_ads(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        geo_cities=[{"city_insee_code": "a", "latitude": 1.0, "longitude": 1.0}],
    )
    assert [tuple(city) for city in smooth_city_prices(spark, data_dir).collect()] == [
        ("a", 0, 0, None)
    ]


def least_mean_distance(points: np.ndarray) -> float:
    """Return the minimum mean distance to the points. Nested ternary search works because the objective is convex."""

    def ternary_search(objective, low, high):
        for _ in range(55):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (
                (low, right) if objective(left) < objective(right) else (left, high)
            )
        return objective(low)

    def minimize_over_y(x):
        return ternary_search(
            lambda y: np.abs(points - complex(x, y)).mean(),
            points.imag.min(),
            points.imag.max(),
        )

    return ternary_search(minimize_over_y, points.real.min(), points.real.max())


def test_city_centres_are_geometric_medians(spark, tmp_path):
    rng = np.random.default_rng(8)

    def sample_points(count, centre, stddev):
        return centre + stddev * (rng.normal(size=count) + 1j * rng.normal(size=count))

    layouts = {
        "round": sample_points(3_000, 45 + 1j, 0.02),
        "with strays": np.append(
            sample_points(40, 45 + 1j, 0.01), [1 + 45j, -60 - 170j]
        ),
        "two towns": np.append(
            sample_points(200, 45 + 1j, 0.001), sample_points(200, 46 + 3j, 0.001)
        ),
        "three towns": np.concatenate(
            [
                sample_points(300, centre, 0.05)
                for centre in (45 + 1j, 46 + 1j, 45.5 + 2j)
            ]
        ),
        "line": np.array([1 + 1j, 2 + 2j, 3 + 3j, 9 + 9j]),
        "corner": np.array([1 + 1j, 2 + 1j, 1 + 2j]),
        "obtuse": np.array([1 + 1j, 2 + 1.1j, 3 + 1j]),
        "too few": np.array([1 + 1j, 2 + 2j]),
    }
    ads = make_homes(
        {"city_insee_code": code, "latitude": point.real, "longitude": point.imag}
        for code, points in (layouts | {"not stored": layouts["line"]}).items()
        for point in [*points, *[points[0]] * 5, 0j, 95 + 0j]
    )
    data_dir = write_tables(
        tmp_path,
        property_ads=ads,
        geo_cities=[{"city_insee_code": code} for code in layouts],
    )

    result = by_key(city_centre_from_ads(spark, data_dir), "city_insee_code")
    assert result.keys() == layouts.keys() - {"too few"}
    for code, city in result.items():
        points, centre = layouts[code], complex(
            city["centre_latitude"], city["centre_longitude"]
        )
        assert (city["point_count"], city["is_placed"]) == (len(points), False)
        assert city["mean_distance"] == pytest.approx(np.abs(points - centre).mean())
        assert city["mean_distance"] <= 1.0005 * least_mean_distance(points)


def test_city_centre_raises_when_error_bound_is_not_met(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("dwellflow.plans.spatial.centres._SECTORS_BY_PASS", (2,))
    data_dir = write_tables(
        tmp_path,
        property_ads=make_homes(within_two_metres(300)),
        geo_cities=[{"city_insee_code": "a"}],
    )
    with pytest.raises(RuntimeError, match="proven"):
        city_centre_from_ads(spark, data_dir)


def square(west, south, side):
    return [
        [west, south],
        [west + side, south],
        [west + side, south + side],
        [west, south + side],
        [west, south],
    ]


def commune_list_response(response_id, **geometries):
    features = [
        {
            "properties": {"code": code},
            "geometry": {"type": geometry_type, "coordinates": coordinates},
        }
        for code, (geometry_type, coordinates) in geometries.items()
    ]
    row = {
        "request_kind": "communes",
        "http_status": 200,
        "response_body": json.dumps({"features": [7, *features]}),
    }
    return row | {"response_id": response_id, "fetched_at": at(response_id)}


def test_outlines_handle_holes_multipolygons_boundaries_and_invalid_geometry(
    spark, tmp_path, as_if_large
):
    responses = [
        commune_list_response(
            1,
            a=("Polygon", [square(50, 50, 1)]),
            b=("MultiPolygon", [[square(3, 3, 3)], [square(-9, -9, 0.01)]]),
        ),
        commune_list_response(
            2, a=("Polygon", [square(1, 1, 3), square(2, 2, 0.5)]), c=("Point", [1, 1])
        ),
        # Synthetic outlines that are deliberately malformed.
        commune_list_response(
            3,
            a=("Polygon", [square(1, 1, 80)[:-1]]),
            b=("Polygon", [[[1, "x"]] * 4]),
            c=("Polygon", []),
            d=("Polygon", 5),
        ),
    ]
    cases = [
        ("a", 1.5, 2.0, "a", "inside"),
        ("a", 2.2, 2.2, "", "outside"),
        ("a", 2.5, 2.2, "a", "inside"),
        ("a", 1 - 5e-10, 1 - 5e-10, "a", "inside"),
        ("a", 1 - 9e-10, 1 - 9e-10, "", "outside"),
        ("a", 50.5, 50.5, "", "outside"),
        ("b", -8.995, -8.995, "b", "inside"),
        ("a", 5.0, 4.0, "b", "outside"),
        ("c", 3.5, 3.5, "a,b", "no_outline"),
    ]
    ads = make_homes(
        {"city_insee_code": code, "longitude": x, "latitude": y}
        for code, x, y, *_ in [*cases, ("a", 0, 0)]
    )
    result_df = ads_within_outlines(
        spark, write_tables(tmp_path, property_ads=ads, register_responses=responses)
    )
    assert [row[2:] for row in result_df.orderBy("ad_id").collect()] == [
        case[3:] for case in cases
    ]


def test_point_in_polygon_matches_winding_numbers_for_detailed_outline(spark, tmp_path):
    rng = np.random.default_rng(2)
    ring = (
        5 + 45j + rng.uniform(0.2, 1, 700) * np.exp(2j * np.pi * np.arange(700) / 700)
    )
    points = 5 + 45j + rng.uniform(-1, 1, 2_000) + 1j * rng.uniform(-1, 1, 2_000)
    angles = np.angle(
        (np.roll(ring, -1) - points[:, None]) / (ring - points[:, None])
    ).sum(axis=1)
    ads = make_homes(
        {"longitude": point.real, "latitude": point.imag} for point in points
    )
    response = commune_list_response(
        1, a=("Polygon", [[[vertex.real, vertex.imag] for vertex in [*ring, ring[0]]]])
    )
    result_df = ads_within_outlines(
        spark, write_tables(tmp_path, property_ads=ads, register_responses=[response])
    )
    assert (
        sorted(by_key(result_df.filter("code_check = 'inside'"), "ad_id"))
        == np.flatnonzero(angles > np.pi).tolist()
    )
