"""Tests that batch processing of API requests matches a sequential replay."""

import json
import tracemalloc
from collections.abc import Iterator
from random import Random

import pytest

from dwellflow.plans.api import bulk_searches, place_changes, plain_sql
from dwellflow.plans.api.answers import process_api_requests
from dwellflow.plans.api.bulk_searches import answer_ad_searches
from dwellflow.plans.api.changes import apply_ad_requests, apply_report_requests
from dwellflow.plans.api.place_changes import apply_geography_requests
from dwellflow.plans.api.reads import page_ads
from dwellflow.plans.api.searches import AdFilter, search_ads
from dwellflow.plans.api.validation import BODY_SCHEMAS, validate_request_bodies
from dwellflow.sources.schemas import FULL_REPORT_SCHEMA
from dwellflow.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    at,
    by_key,
    record_input_counts,
    run_sql,
    settings,
    stopped_at,
    write_file,
    write_tables,
)

OWN_AND_PARENT_CODE = {
    "regions": ("region_insee_code", None),
    "departments": ("department_insee_code", "region_insee_code"),
    "cities": ("city_insee_code", "department_insee_code"),
}
COPIED_FIELDS = (
    "resource_name",
    "capital_city_insee_code",
    "area",
    "population",
    "zip_code",
    "latitude",
    "longitude",
)
AD = {
    "city_insee_code": "07001",
    "building_type": 1,
    "is_rental": False,
    "price": 100.0,
    "area": 10.0,
}


def make_request(seq_no, method, resource, body=None, **extra_fields):
    fields = {
        "request_id": seq_no,
        "received_at": at(seq_no // 2),
        "http_method": method,
        "resource_name": resource,
    }
    return fields | {"request_body": json.dumps(body)} | extra_fields


def replay_sequentially(data_dir):
    places = by_key(
        run_sql(data_dir, plain_sql.STORED_PLACES), "resource_name", "geo_code"
    )
    rejections = {}
    for request in run_sql(data_dir, plain_sql.EFFECTIVE_PLACE_REQUESTS):
        resource = request["resource_name"]
        method = request["http_method"]
        code_col, parent_col = OWN_AND_PARENT_CODE[resource]
        old_key = None if method == "POST" else (resource, request["geo_code"])
        new_key = None if method == "DELETE" else (resource, request[code_col])
        if old_key and old_key not in places:
            rejections[request["request_id"]] = "not_found"
        elif new_key in places and new_key != old_key:
            rejections[request["request_id"]] = "key_clash"
        else:
            places.pop(old_key, None)
            if new_key:
                place = {
                    "geo_code": request[code_col],
                    "place_name": request["name"],
                    "parent_code": request.get(parent_col),
                }
                places[new_key] = place | {
                    name: request[name] for name in COPIED_FIELDS
                }
    return list(places.values()), rejections


def assert_matches_sequential_replay(spark, data_dir, output_dir):
    expected_places, expected_rejections = replay_sequentially(data_dir)
    assert_same_rows(
        apply_geography_requests(spark, data_dir, str(output_dir)), expected_places
    )
    outcomes_df = Warehouse(spark, str(output_dir)).read("geography_call_outcomes")
    rejected_df = outcomes_df.filter("outcome NOT IN ('done', 'invalid')")
    assert (
        dict(rejected_df.select("request_id", "outcome").collect())
        == expected_rejections
    )


def test_geography_requests_match_replay_on_sample_data(spark, sample_dir, tmp_path):
    assert_matches_sequential_replay(spark, sample_dir, tmp_path)


def test_geography_requests_match_replay_with_interdependent_renames(
    spark, awkward_dir, as_if_large, tmp_path
):
    assert_matches_sequential_replay(spark, awkward_dir, tmp_path)


@pytest.mark.parametrize("slice_size", [20, 1_000])
def test_long_rename_chain_with_retries_matches_replay(
    spark, tmp_path, monkeypatch, slice_size
):
    monkeypatch.setattr(place_changes, "SLICE_RENAMES", slice_size)
    input_counts = record_input_counts(monkeypatch, place_changes, "measure")
    rng = Random(2)
    renames = [
        rename
        for _ in range(200)
        for rename in [rng.sample("abcd", 2)] * rng.choice([1, 1, 3])
    ]
    requests = [
        make_request(
            seq_no,
            "PUT",
            "regions",
            {"region_insee_code": new, "name": f"Name {seq_no}"},
            geo_code=old,
        )
        for seq_no, (old, new) in enumerate(renames)
    ]
    regions = [{"region_insee_code": code, "region_name": code} for code in "ab"]
    data_dir = write_tables(tmp_path / "in", api_requests=requests, geo_regions=regions)
    assert_matches_sequential_replay(spark, data_dir, tmp_path / "out")
    assert len(input_counts) <= 5


def test_ad_requests_apply_changes_and_record_rejection_reasons(spark, tmp_path):
    body = AD | {"price": 200, "publication_date": "2025-01-01", "ges": "G"}
    requests = [
        make_request(1, "PUT", "property_ads", body, ad_id=1),
        make_request(2, "PUT", "property_ads", body, ad_id=2),
        make_request(3, "DELETE", "property_ads", ad_id=2),
        make_request(4, "DELETE", "property_ads", ad_id=2),
        make_request(5, "PUT", "property_ads", body, ad_id=2),
        make_request(6, "POST", "property_ads", body),
        make_request(7, "DELETE", "property_ads", ad_id=3),
        make_request(8, "PUT", "property_ads", body | {"area": "wide"}, ad_id=1),
        make_request(9, "DELETE", "property_ads"),
    ]
    rated_ad = AD | {
        "publication_date": at(),
        "inserted_at": at(),
        "energy_consumption": "A",
    }
    existing_ads = [rated_ad | {"ad_id": ad_id} for ad_id in (1, 2)]
    data_dir = write_tables(
        tmp_path / "in", api_requests=requests, property_ads=existing_ads
    )
    output_dir = str(tmp_path / "out")

    def collect_derived_fields(ads_df):
        return {
            ad.ad_id: (
                ad.price_per_m2,
                ad.energy_consumption_score,
                ad.ges_score,
                ad.inserted_at,
            )
            for ad in ads_df.collect()
        }

    merged = collect_derived_fields(apply_ad_requests(spark, data_dir, output_dir))
    assert merged == {1: (10.0, None, 7, at()), 3: (20.0, None, 7, at(3))}
    outcomes_df = Warehouse(spark, output_dir).read("ad_call_outcomes")
    assert dict(
        outcomes_df.filter("outcome = 'done'").select("request_id", "ad_id").collect()
    ) == {1: 1, 2: 2, 3: 2, 6: 3}
    rejected_df = outcomes_df.filter("outcome <> 'done'").select(
        "request_id", "outcome"
    )
    assert dict(rejected_df.collect()) == {8: "invalid"} | dict.fromkeys(
        [4, 5, 7, 9], "not_found"
    )
    assert (
        collect_derived_fields(
            apply_ad_requests(spark, data_dir, refresh_unit_prices=True)
        )[1][0]
        == 20.0
    )

    # The next batch reads the output table and still preserves the original price per square metre.
    write_file(output_dir, "api_requests", [])
    assert (
        collect_derived_fields(apply_ad_requests(spark, output_dir, output_dir))
        == merged
    )


def test_in_place_retry_is_idempotent(spark, tmp_path):
    post_request = make_request(
        1, "POST", "property_ads", AD | {"publication_date": "2025-01-01"}
    )
    data_dir = write_tables(tmp_path, api_requests=[post_request])
    assert [apply_ad_requests(spark, data_dir, data_dir).count() for _ in range(2)] == [
        1,
        1,
    ]
    assert apply_ad_requests(spark, data_dir, f"{data_dir}/elsewhere").count() == 1

    warehouse = Warehouse(spark, data_dir)
    warehouse.replace(
        "api_requests", warehouse.read("api_requests").replace(1, 2, "request_id")
    )
    assert sorted(by_key(apply_ad_requests(spark, data_dir, data_dir), "ad_id")) == [
        1,
        2,
    ]


def test_validation_writes_typed_bodies_and_quarantines_invalid_ones(
    spark, awkward_dir, tmp_path
):
    results = by_key(
        validate_request_bodies(spark, awkward_dir, str(tmp_path)), "request_id"
    )
    warehouse = Warehouse(spark, str(tmp_path))
    valid_ids = [
        request_id
        for resource in BODY_SCHEMAS
        for request_id in by_key(warehouse.read(f"valid_{resource}"), "request_id")
    ]
    assert sorted(valid_ids) == sorted(
        request_id for request_id, row in results.items() if row["is_valid"]
    )
    assert (
        by_key(warehouse.read("invalid_bodies"), "request_id").keys()
        == results.keys() - valid_ids
    )

    typed_df = warehouse.read("valid_property_ads")
    predicate = "bad_fields = '' AND http_method IN ('POST', 'PUT')"
    sql = f"SELECT {', '.join(typed_df.columns)} FROM ({plain_sql.VALIDATED_AD_REQUESTS}) WHERE {predicate}"
    assert_same_rows(typed_df, run_sql(awkward_dir, sql))


def test_pagination_handles_mixed_page_sizes(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("dwellflow.plans.api.reads._LARGE_BLOCK", 100)
    assert_same_rows(
        page_ads(spark, awkward_dir), run_sql(awkward_dir, plain_sql.PAGE_ADS)
    )


def test_searches_match_reference_when_pages_span_blocks(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("dwellflow.plans.api.bulk_searches.BLOCK_ADS", 150)
    monkeypatch.setattr("dwellflow.plans.api.bulk_searches.BATCH_SEARCHES", 40)
    assert_same_rows(
        answer_ad_searches(spark, awkward_dir),
        run_sql(awkward_dir, plain_sql.ANSWER_AD_SEARCHES),
    )


@pytest.mark.parametrize(
    ("wanted", "condition"),
    [
        (AdFilter(), "true"),
        (AdFilter(min_price=170_000), "price >= 170000 AND NOT isnan(price)"),
        (AdFilter(max_area=0, is_rental=True), "area <= 0 AND is_rental"),
        (
            AdFilter(cities=["55555"], ges_classes=["A", "B"]),
            "city_insee_code = '55555' AND ges IN ('A', 'B')",
        ),
        (AdFilter(departments=[]), "false"),
    ],
)
def test_every_search_filter_is_optional(spark, awkward_dir, wanted, condition):
    expected = run_sql(awkward_dir, f"SELECT ad_id FROM property_ads WHERE {condition}")
    assert_same_rows(
        search_ads(spark, awkward_dir, wanted=wanted).select("ad_id"), expected
    )


def test_searches_with_arbitrary_bounds_and_deep_pagination(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("dwellflow.plans.api.bulk_searches.BLOCK_ADS", 2_500)
    rng = Random(3)
    ads = [
        AD
        | {
            "ad_id": 7 * n,
            "price": n + rng.uniform(0, 900),
            "area": rng.uniform(9, 99),
            "is_rental": n % 5 == 0,
        }
        for n in range(6_000)
    ]

    def generate_query_params():
        bounds = {
            "min_price": rng.uniform(0, 5_000),
            "max_price": rng.choice(ads)["price"],
            "min_area": rng.uniform(0, 99),
        }
        params = bounds | {
            "is_rental": rng.random() < 0.5,
            "skip_rows": rng.randrange(900),
            "page_size": rng.randrange(70),
        }
        return {name: value for name, value in params.items() if rng.random() < 0.7}

    requests = [
        make_request(
            seq_no, "GET", "property_ads", query_params=generate_query_params()
        )
        for seq_no in range(1_500)
    ]
    data_dir = write_tables(tmp_path, property_ads=ads, api_requests=requests)
    assert_same_rows(
        answer_ad_searches(spark, data_dir),
        run_sql(data_dir, plain_sql.ANSWER_AD_SEARCHES),
    )


@pytest.mark.parametrize(("slice_ads", "arrow_rows"), [(7, "10000"), (32, "16")])
def test_searches_match_reference_when_pages_span_slices(
    spark, awkward_dir, monkeypatch, slice_ads, arrow_rows
):
    monkeypatch.setattr("dwellflow.plans.api.bulk_searches.BLOCK_ADS", 150)
    monkeypatch.setattr("dwellflow.plans.api.bulk_searches.BATCH_SEARCHES", 40)
    monkeypatch.setattr("dwellflow.plans.api.bulk_searches.SLICE_ADS", slice_ads)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": arrow_rows}):
        assert_same_rows(
            answer_ad_searches(spark, awkward_dir),
            run_sql(awkward_dir, plain_sql.ANSWER_AD_SEARCHES),
        )


def test_large_block_search_uses_bounded_python_memory(spark, tmp_path, monkeypatch):
    ads_df = spark.range(900_000).selectExpr(
        "id AS ad_id", "id * 1D AS price", "id % 100 * 1D AS area"
    )
    ads_df.write.parquet(str(tmp_path / "property_ads.parquet"))
    params = {
        "min_price": 100.0,
        "min_area": 50.0,
        "skip_rows": 400_000,
        "page_size": 2,
    }
    write_file(
        tmp_path,
        "api_requests",
        [make_request(1, "GET", "property_ads", query_params=params)],
    )
    peak_memory_path = tmp_path / "peaks.txt"

    def trace_memory(func):
        def wrapper(ads, searches):
            tracemalloc.start()
            result = func(ads, searches)
            result = list(result) if isinstance(result, Iterator) else result
            with peak_memory_path.open("a") as log:
                print(tracemalloc.get_traced_memory()[1], file=log)
            tracemalloc.stop()
            return result

        return wrapper

    for name in ("_count", "_pick"):
        monkeypatch.setattr(
            bulk_searches, name, trace_memory(getattr(bulk_searches, name))
        )
    expected = [{"request_id": 1, "match_count": 449_950, "page_ids": "800150,800151"}]
    assert_same_rows(answer_ad_searches(spark, str(tmp_path)), expected)
    assert max(map(int, peak_memory_path.read_text().split())) < 40 * 2**20


def respond_sequentially(data_dir):
    rows = {
        ("property_ads", ad["ad_id"]): ad | {"row_id": ad["ad_id"]}
        for ad in run_sql(data_dir, "FROM property_ads")
    }
    for report in run_sql(data_dir, "FROM run_reports"):
        rows[f"{report['report_kind']}_reports", report["report_id"]] = report | {
            "row_id": report["report_id"]
        }
    last_ids = {
        name: max(row.get(name, 0) for row in rows.values())
        for name in ("ad_id", "report_id")
    }
    rows |= by_key(
        run_sql(data_dir, plain_sql.STORED_PLACES), "resource_name", "geo_code"
    )

    def handle_request(request, resource, method, key_col):
        key = None if method == "POST" else (resource, request[key_col])
        if method in ("POST", "PUT") and request["bad_fields"]:
            return 422, {}
        if key and key not in rows:
            return 404, {}
        if method in ("GET", "DELETE"):
            return (200, rows[key]) if method == "GET" else (204, rows.pop(key) and {})
        values = {"price": request["price"], "success": request["success"]}
        if key_col == "geo_code":
            new_key = (resource, request[OWN_AND_PARENT_CODE[resource][0]])
            if new_key != key and new_key in rows:
                return 500, {}
            rows.pop(key, None)
            rows[new_key] = row = {
                "geo_code": new_key[1],
                "place_name": request["name"],
            }
        elif key:
            rows[key] = row = rows[key] | values
        else:
            last_ids[key_col] += 1
            row = values | {
                "row_id": last_ids[key_col],
                "inserted_at": request["received_at"],
            }
        return 200 if key else 201, row

    for request in run_sql(data_dir, plain_sql.VALIDATED_REQUESTS):
        resource, method = request["resource_name"], request["http_method"]
        key_col = (
            "geo_code"
            if resource in OWN_AND_PARENT_CODE
            else "ad_id" if "ads" in resource else "report_id"
        )
        if (
            method in ("POST", "PUT", "DELETE")
            or method == "GET"
            and request[key_col] is not None
        ):
            status, row = handle_request(request, resource, method, key_col)
            response_fields = {
                name: row.get(name)
                for name in (
                    "row_id",
                    "inserted_at",
                    "price",
                    "success",
                    "geo_code",
                    "place_name",
                )
            }
            yield {
                "request_id": request["request_id"],
                "http_status": status,
            } | response_fields


def test_responses_match_replay_on_sample_data(spark, sample_dir):
    assert_same_rows(
        process_api_requests(spark, sample_dir), list(respond_sequentially(sample_dir))
    )


def test_responses_match_replay_after_failed_incremental_runs(
    spark, awkward_dir, awkward_copy, as_if_large
):
    warehouse = Warehouse(spark, awkward_copy)
    requests_df = warehouse.read("api_requests")
    (median_row,) = run_sql(
        warehouse.root, "SELECT median(received_at) AS time FROM api_requests"
    )
    in_first_batch = f"received_at < TIMESTAMP_NTZ '{median_row['time']}'"
    warehouse.replace("api_requests", requests_df.filter(in_first_batch))
    with stopped_at("geo_departments"):
        process_api_requests(spark, warehouse.root, warehouse.root)
    warehouse.append("api_requests", requests_df.filter(f"NOT {in_first_batch}"))
    with stopped_at("ad_call_outcomes"):
        process_api_requests(spark, warehouse.root, warehouse.root)
    assert_same_rows(
        process_api_requests(spark, warehouse.root, warehouse.root),
        list(respond_sequentially(awkward_dir)),
    )


def test_requests_write_only_affected_rows(spark, tmp_path):
    body = AD | {"publication_date": "2025-01-01"}
    requests = [
        make_request(1, "PUT", "property_ads", body, ad_id=5),
        make_request(2, "DELETE", "property_ads", ad_id=499),
    ]
    warehouse = Warehouse(
        spark,
        write_tables(
            tmp_path,
            api_requests=requests,
            property_ads=[{"ad_id": n} for n in range(500)],
        ),
    )
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in tmp_path.glob("property_ads.parquet/*")
    }
    with stopped_at("property_ads"):
        apply_ad_requests(spark, warehouse.root, warehouse.root)
    assert warehouse.read("property_ads").filter("price IS NULL").count() == 500

    write_file(
        warehouse.root,
        "api_requests",
        [
            make_request(3, "GET", "property_ads", ad_id=5),
            make_request(4, "POST", "property_ads", body),
        ],
    )
    ads_df = apply_ad_requests(spark, warehouse.root, warehouse.root).filter(
        "ad_id = 5 OR ad_id > 497"
    )
    assert dict(ads_df.select("ad_id", "last_change").collect()) == {
        5: "updated",
        498: "none",
        500: "created",
    }
    assert [
        spark.read.parquet(part.path).count()
        for part in warehouse.live_parts("property_ads")
    ] == [500, 3, 1]
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }


def test_report_requests_are_scoped_by_kind_and_preserve_pipeline_metrics(
    spark, tmp_path
):
    body = {
        "success": False,
        "started_at": "2025-01-01",
        "ended_at": "2025-01-02",
        "duration_in_seconds": -1,
    }
    requests = [
        make_request(
            1, "PUT", "analysis_reports", body | {"accepted": "no"}, report_id=1
        ),
        make_request(2, "DELETE", "fetching_reports", report_id=2),
        make_request(3, "DELETE", "analysis_reports", report_id=3),
        make_request(
            4,
            "POST",
            "scheduling_reports",
            body | {"scheduled_ads_count": "12", "accepted": True},
        ),
    ]
    warehouse = Warehouse(spark, write_tables(tmp_path, api_requests=requests))
    existing_df = spark.range(1, 4).selectExpr(
        "id AS report_id",
        "'analysis' AS report_kind",
        "true AS accepted",
        "id * 10 AS accepted_count",
    )
    warehouse.append("run_reports", existing_df)
    reports_df = apply_report_requests(spark, warehouse.root, warehouse.root).orderBy(
        "report_id"
    )
    assert reports_df.select(
        "report_id", "accepted", "scheduled_ads_count", "last_change"
    ).collect() == [
        (1, False, None, "updated"),
        (2, True, None, "none"),
        (4, None, 12, "created"),
    ]
    accepted_counts_df = warehouse.read("run_reports", FULL_REPORT_SCHEMA).select(
        "report_id", "accepted_count"
    )
    assert dict(accepted_counts_df.collect()) == {1: 10, 2: 20, 4: None}
