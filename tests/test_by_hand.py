"""Job tests with small inputs and hand-calculated expected results. All places, portals and deeds are fictional."""

import json
import math
from datetime import date, datetime

import pytest

from dwellflow.catalog import discover_jobs
from tests.support import assert_same_rows, at, write_tables

JOBS = discover_jobs()
SALES = "dvf-property-ads"
LISTINGS = "property-ads"
DAY, NEXT_DAY = at().date(), at(days=1).date()


def table(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def with_sequential_ids(id_col: str, rows: list[dict]) -> list[dict]:
    return [row | {id_col: row_id} for row_id, row in enumerate(rows, 1)]


GEOGRAPHY = {
    "geo_regions": table(
        "region_insee_code region_name capital_city_insee_code",
        ("1", "North", "b"),
        ("2", "Void", "x"),
    ),
    "geo_departments": table(
        "department_insee_code department_name region_insee_code capital_city_insee_code",
        ("7", "Hills", "01", "a"),
        ("8", "Moor", "09", "a"),
    ),
    "geo_cities": table(
        "city_insee_code city_name department_insee_code latitude longitude",
        ("a", "Aby", "07", 45, 1),
        ("b", "Bern", "7", 46, 1),
        ("c", "Cole", "08", None, None),
        ("d", "Dun", "55", 47, 1),
    ),
}


def ads(columns: str, *rows: tuple) -> list[dict]:
    property_defaults = {
        "city_insee_code": "a",
        "building_type": 1,
        "is_rental": False,
        "price": 100,
        "area": 10,
    }
    listing_defaults = {
        "publication_date": at(),
        "inserted_at": at(),
        "latitude": 45,
        "longitude": 1,
    }
    return with_sequential_ids(
        "ad_id", table(columns, *rows, **property_defaults, **listing_defaults)
    )


def reports(kind: str, columns: str, *rows: tuple) -> list[dict]:
    return with_sequential_ids(
        "report_id",
        table(
            columns,
            *rows,
            report_kind=kind,
            success=True,
            started_at=at(),
            ended_at=at(),
        ),
    )


def messages(*rows: tuple) -> list[dict]:
    return with_sequential_ids(
        "msg_offset", table("topic sent_at payload", *rows, partition_id=0)
    )


def make_requests(columns: str, *rows: tuple) -> list[dict]:
    return with_sequential_ids(
        "request_id", table(columns, *rows, http_method="GET", received_at=at())
    )


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input tables and returns an assertion helper for selected job output columns."""

    def write_inputs(**tables):
        data_dir = write_tables(tmp_path, **GEOGRAPHY | tables)

        def expect(job: str, columns: str, *rows: tuple) -> None:
            assert_same_rows(
                JOBS[job](spark, data_dir).select(*columns.split()),
                table(columns, *rows),
            )

        return expect

    return write_inputs


def test_key_lookups_and_pagination(given):
    expect = given(
        property_ads=ads("price", (5,)),
        run_reports=reports("analysis", "success", (False,), (True,), (True,)),
        api_requests=make_requests(
            "resource_name ad_id report_id geo_code query_params",
            ("property_ads", 1, None, None, None),
            ("regions", None, None, "1", None),
            ("regions", None, None, "01", None),
            ("analysis_reports", None, 1, None, None),
            ("fetching_reports", None, 1, None, None),
            ("cities", None, None, None, {"skip_rows": 1, "page_size": 2}),
            ("analysis_reports", None, None, None, {"skip_rows": 2}),
            ("departments", None, None, None, {"page_size": -1}),
        ),
    )
    found = [
        (1, True, 5.0, None, None),
        (2, True, None, "North", None),
        (4, True, None, None, False),
    ]
    missing = [(request_id, False, None, None, None) for request_id in (3, 5)]
    expect(
        "lookup_by_key", "request_id found price place_name success", *found, *missing
    )
    expect("page_places", "request_id page_position geo_code", (6, 1, "b"), (6, 2, "c"))
    expect("page_reports", "request_id page_position report_id", (7, 1, 3))


def test_geography_joins_and_referential_integrity(given):
    ad_rows = [
        ("a", 45, "A"),
        ("a", 46.001, "D"),
        ("b", 46, "g"),
        ("c", 0, None),
        ("d", 47, "B"),
        ("?", 10, "C"),
    ]
    expect = given(property_ads=ads("city_insee_code latitude ges", *ad_rows))
    expect(
        "ads_with_geography",
        "ad_id department_code region_code match_level",
        *[(ad_id, "07", "01", "region") for ad_id in (1, 2, 3)],
        (4, "08", None, "department"),
        (5, None, None, "city"),
        (6, None, None, "none"),
    )
    capitals = [
        ("1", "Bern", 3, 1 / 3),
        ("2", None, 0, None),
        ("7", "Aby", 3, 2 / 3),
        ("8", "Aby", 1, 0.0),
    ]
    expect("capital_cities", "geo_code capital_name ad_count capital_share", *capitals)
    expect(
        "geography_integrity",
        "fault_kind subject_code ad_count",
        ("unknown_city", "?", 1),
        ("city_unplaced", "c", 1),
        ("city_without_department", "d", 1),
        ("department_without_region", "8", 1),
        ("department_capital_elsewhere", "8", 1),
        ("region_without_department", "2", 0),
        ("region_capital_unknown", "2", 0),
    )
    departments = [("07", 3, 2.5), ("08", 1, None), ("unknown", 2, 2.5)]
    expect("department_map", "department_code ad_count mean_ges_score", *departments)
    location_errors = [(2, "far_from_city", "b", 111), (6, "unknown_code", None, None)]
    expect(
        "nearest_city_repair",
        "ad_id fault nearest_city_code distance_m",
        *location_errors,
    )


def test_crawl_reports_churn_and_label_coverage(given):
    def make_item(area, price, label="Flat"):
        return {"area": area, "price": price, "type_label": label}

    events = table(
        "run_id event_kind event_time ad_item",
        *[
            (1, "item", at(1), make_item(area, price))
            for area, price in ((1, 10), (2, 10), (2, 30), (3, 10))
        ],
        (1, "closed", at(3.5), None),
        (2, "closed", at(5), None),
        *[
            (3, "item", at(7), item)
            for item in (
                make_item(1, 9),
                make_item(2, 20),
                make_item(4, 1, "yurt"),
                None,
            )
        ],
        (3, "closed", at(8), None),
        (4, "item", at(9), make_item(5, 1)),
        source_id="p",
    )
    expect = given(crawl_events=events)
    runs = [(1, True, 2.5, 4), (2, False, 0.0, 0), (3, True, 1.0, 4)]
    expect(
        "fetch_run_reports",
        "run_id success duration_in_seconds item_processed_count",
        *runs,
    )
    count_cols = "new_count gone_count kept_count cheaper_count dearer_count"
    expect("crawl_churn", f"run_id previous_run_id {count_cols}", (3, 1, 1, 1, 2, 1, 1))
    labels = [("flat", "APARTMENT", 7 / 8), ("yurt", "OTHER", 1 / 8)]
    expect("portal_label_coverage", "type_label building_type source_share", *labels)


def test_source_status_and_completeness(given):
    documents = [
        ("p", at(1), {"price": 5}),
        ("p", at(2), {"price": 0}),
        ("p", None, None),
        ("q", at(1), None),
    ]
    expect = given(
        raw_ads=table("source_id last_seen property_ad_data", *documents),
        schedule_marks=table(
            "source_id last_schedule_date",
            ("p", at(1)),
            ("p", None),
            ("q", at(1)),
            ("r", at(1)),
        ),
    )
    sources = [("p", 1, 1, "scheduled", at(2), 1), ("q", 0, 0, "up_to_date", None, 1)]
    columns = (
        "source_id undated_count sent_count source_status new_mark scheduled_ads_count"
    )
    expect("scheduler_source_status", columns, *sources)
    field_stats = [
        ("p", 1, 1, 1 / 3),
        *[("p", 3, 0, 0.0)] * 10,
        *[("q", 1, 0, 0.0)] * 11,
    ]
    expect(
        "source_completeness",
        "source_id null_count bad_count usable_share",
        *field_stats,
    )


def test_register_ingestion_and_sales_metrics(given):
    def make_features_json(*codes):
        return json.dumps(
            {"features": [{"properties": {"code": code}} for code in codes]}
        )

    lots = table(
        "id_mutation type_local surface_reelle_bati",
        ("deed", "Maison", "30"),
        ("deed", "Appartement", 20),
        ("deed", "Garage", "wide"),
        valeur_fonciere="600",
        date_mutation="2025-01-02",
    )
    attempts = table(
        "request_kind commune_code section_key http_status response_body",
        ("communes", None, None, 200, make_features_json("a", "b")),
        ("sections", "a", None, 429, None),
        ("sections", "a", None, 200, make_features_json("X", "Y")),
        ("mutations", "a", "X", 200, json.dumps({"mutations": lots})),
        ("mutations", "a", "Y", 200, "{"),
        harvest_id=1,
        department_code="07",
        fetched_at=at(),
    )
    expect = given(
        register_responses=with_sequential_ids("response_id", attempts),
        property_ads=ads("price", (400,)),
    )
    failed_branches = [("b", 0, "not_landed"), ("a/Y", 1, "bad_body")]
    expect(
        "register_failed_branches", "branch_code attempt_count cause", *failed_branches
    )
    levels = [
        (level, 1, 3, 2) for level in ("section", "commune", "department", "total")
    ]
    expect(
        "register_volume_rollup",
        "rollup_level response_count record_count clean_count",
        *levels,
    )
    request_stats = [
        ("communes", 1, 0, 0.0),
        ("sections", 1, 1, 0.5),
        ("mutations", 2, 0, 0.0),
    ]
    expect(
        "harvest_summary",
        "request_kind request_count retried_count throttled_share",
        *request_stats,
    )
    expect(
        "register_deeds",
        "price lot_count house_count flat_count unit_price",
        (600.0, 3, 1, 1, 12.0),
    )
    expect(
        "asking_versus_sold",
        "building_type sold_median sold_to_asked",
        (1, 20.0, 0.5),
        (2, 30.0, None),
    )


def test_rents_by_energy_class(given):
    rents = [(10, 1, "A"), (60, 3, "F"), (70, 1, "G"), (50, 0, "G"), (9, 1, "a")]
    expect = given(
        property_ads=ads(
            "price area energy_consumption is_rental",
            *[(*rent, True) for rent in rents],
        )
    )
    classes = [
        ("A", 1, 10.0, 10.0),
        ("F", 1, 60.0, 20.0),
        ("G", 2, 60.0, 70.0),
        ("unrated", 1, 9.0, 9.0),
    ]
    expect(
        "price_by_energy_class",
        "energy_class ad_count mean_price mean_price_per_m2",
        *classes,
    )
    expect(
        "rental_class_mix",
        "class_a class_b class_g unrated poor_share poor_rent_ratio",
        (1, 0, 1, 1, 2 / 3, 4.5),
    )


def test_price_class_correlations(given):
    expect = given(
        property_ads=ads(
            "price energy_consumption ges",
            (10, "A", "D"),
            (20, "C", "D"),
            (30, "B", None),
        )
    )
    expect(
        "price_class_correlation",
        "measure_a measure_b pair_count correlation",
        ("price", "price_per_m2", 3, 1.0),
        *[(measure, "energy_score", 3, 0.5) for measure in ("price", "price_per_m2")],
        *[
            (measure, "ges_score", 2, None)
            for measure in ("price", "price_per_m2", "energy_score")
        ],
    )


def test_dwelling_price_history_time_on_market_and_inventory(given):
    observations = [
        (at(days=day), price, energy_class)
        for day, price, energy_class in (
            (0, 100, "C"),
            (1, 100, "C"),
            (2, 80, "G"),
            (40, 100, "C"),
        )
    ]
    expect = given(
        property_ads=ads("publication_date price energy_consumption", *observations)
    )
    versions = [(1, at(days=2), 2, None), (2, at(days=40), 1, 0.8), (3, None, 1, 1.25)]
    expect(
        "dwelling_price_history",
        "version_no valid_to sighting_count price_ratio",
        *versions,
    )
    expect(
        "time_on_market",
        "energy_class spell_count mean_days reduced_share relisted_count",
        ("C", 2, 1.0, 0.5, 1),
    )
    daily_stats = [
        (0, 1, 0, 10.0),
        (1, 0, 0, 10.0),
        *[(day, 0, 1, 8.0) for day in range(2, 32)],
        (40, 1, 0, 10.0),
    ]
    inventory = [(at(days=day).date(), 1, *metrics) for day, *metrics in daily_stats]
    expect(
        "daily_market_stock",
        "stock_day stock_count new_count poor_count median_unit_price",
        *inventory,
    )


def test_monthly_and_rolling_price_trends(given):
    prices = [
        (2024, 1, 100),
        (2024, 1, 300),
        (2024, 2, 100),
        (2024, 4, 100),
        (2025, 1, 500),
    ]
    expect = given(
        property_ads=ads(
            "publication_date price",
            *[(datetime(y, m, 1), price) for y, m, price in prices],
        )
    )
    expect(
        "monthly_price_trend",
        "month_start median_unit_price month_ratio year_ratio",
        (date(2024, 1, 1), 20.0, None, None),
        (date(2024, 2, 1), 10.0, 0.5, None),
        (date(2024, 4, 1), 10.0, None, None),
        (date(2025, 1, 1), 50.0, None, 2.5),
    )
    rolling_stats = [(1, 0, None), (2, 0, None), (3, 2, 0.5), (4, 1, 1.0), (5, 0, None)]
    expect("rolling_city_price", "ad_id market_count price_ratio", *rolling_stats)


def test_price_outliers_rankings_yields_and_rollups(given):
    sales = [("a", False, 10 * price) for price in range(1, 16)] + [
        ("b", False, 10 * p) for p in (16, 17, 18, 19, 31)
    ]
    expect = given(
        property_ads=ads(
            "city_insee_code is_rental price", *sales, *[("a", True, 1)] * 3
        )
    )
    expect(
        "price_outliers",
        "ad_id lower_quartile upper_quartile outlier_side",
        (20, 5.0, 15.0, "high"),
    )
    expect(
        "top_cities_per_department",
        "price_rank city_name median_unit_price",
        (1, "Bern", 18.0),
        (2, "Aby", 8.0),
    )
    expect(
        "rental_yield_by_city",
        "city_insee_code rental_count sale_count gross_yield",
        ("a", 3, 15, 0.15),
    )
    expect(
        "market_rollup",
        "geo_code ad_count city_count pooled_unit_price median_unit_price",
        ("a", 15, 1, 8.0, 8.0),
        ("b", 5, 1, 20.2, 18.0),
        *[(code, 20, 2, 11.05, 10.5) for code in ("07", "01", "all")],
        *[(code, 3, 1, 0.1, 0.1) for code in ("a", "07", "01", "all")],
    )


def test_market_zones_merge_diagonally_adjacent_cells(given):
    cells = [(1, 1)] * 3 + [(2, 2)] * 3 + [(3, 3)] * 2 + [(4, 4)] * 4
    expect = given(
        property_ads=ads("latitude longitude", *[(y / 64, x / 64) for y, x in cells])
    )
    expect(
        "market_zones",
        "anchor_y anchor_x cell_count ad_count",
        (1, 1, 2, 6),
        (4, 4, 1, 4),
    )


def test_message_log_metrics(given):
    sale = {
        "city_insee_code": "a",
        "price": 900,
        "area": 9,
        "rooms_count": 1,
        "building_type": 1,
    }
    log = messages(
        (SALES, at(0), json.dumps(sale)),
        (SALES, at(60), json.dumps(sale | {"price": "1"})),
        (SALES, at(90), "{"),
    )
    batches = reports(
        "analysis",
        "started_at ended_at accepted",
        (at(0), at(0.125), True),
        (at(61), at(64), False),
    )
    expect = given(
        ad_messages=log,
        run_reports=batches,
        property_ads=ads("inserted_at", (at(),), (at(days=1),)),
    )
    per_minute_stats = [
        (1, 0, None),
        (0, 2, "filter_conditions,invalid_json"),
        *[(0, 0, "no_records")] * 58,
    ]
    expect(
        "analysis_batch_reports",
        "accepted_count rejected_count discard_reason",
        *per_minute_stats,
    )
    causes = [("price", "implausible", 1), ("payload", "not_json", 1)]
    expect("rejection_causes", "field_name fault sole_cause_count", *causes)
    expect(
        "message_latency",
        "message_count waiting_count fast_count mean_seconds p95_seconds",
        (3, 1, 1, 2.0625, 4.0),
    )
    expect(
        "payload_field_profile",
        "field_name json_type topic_share",
        ("city_insee_code", "text", 1.0),
        *[("price", json_type, 0.5) for json_type in ("number", "text")],
        *[(name, "number", 1.0) for name in ("area", "rooms_count", "building_type")],
    )
    daily_stats = [(DAY, 3, 2, 1, 1 / 3), (NEXT_DAY, 0, 0, 0, None)]
    expect(
        "daily_flow_funnel",
        "flow_day sale_messages batch_count accepted_batches stored_per_message",
        *daily_stats,
    )


def test_batch_latency_and_discard_reasons(given):
    batches = [
        (1, True, "x"),
        (3, False, "x, y,x"),
        (-1, None, " ,"),
        (math.nan, False, "y"),
    ]
    expect = given(
        run_reports=reports(
            "analysis", "duration_in_seconds accepted discard_reason", *batches
        )
    )
    expect(
        "batch_latency_summary",
        "batch_count timed_count p50_seconds p95_seconds max_seconds",
        (4, 2, 2.0, 2.9, 3.0),
    )
    reasons = [("x", 0.25, 0.75), ("y", 0.5, 0.75), ("unknown", 0.25, 0.75)]
    expect("discard_breakdown", "reason reason_share day_error_rate", *reasons)


def test_fetch_health_and_volume_drops(given):
    runs = [
        ("p", item_count, seconds, bool(item_count))
        for item_count, seconds in (
            (10, 30),
            (30, 0),
            (None, 30),
            (20, 60),
            (9, 0),
            (8, 0),
        )
    ]
    expect = given(
        run_reports=reports(
            "fetching",
            "source_name item_processed_count duration_in_seconds success",
            *runs,
        )
    )
    expect(
        "fetch_health",
        "run_count success_rate item_count items_per_minute",
        (6, 5 / 6, 77, 15.0),
    )
    volumes = [
        (1, None, False),
        (2, None, False),
        (4, None, False),
        (5, 20.0, True),
        (6, 15.0, False),
    ]
    expect("fetch_volume_drops", "report_id usual_count is_drop", *volumes)


def test_scheduler_health_and_outages(given):
    runs = [
        (at(0), True, 5),
        (at(600), True, None),
        (at(900), False, 2),
        (at(days=1), True, 1),
    ]
    crawls = reports(
        "fetching", "ended_at item_processed_count", (at(600), 3), (at(601), 4)
    )
    expect = given(
        run_reports=reports(
            "scheduling", "started_at success scheduled_ads_count", *runs
        )
        + crawls
    )
    daily_stats = [(DAY, 3, 1, 1, 5, 7), (NEXT_DAY, 1, 0, 0, 1, 8)]
    expect(
        "scheduling_health",
        "report_day run_count failed_count idle_count largest_run scheduled_to_date",
        *daily_stats,
    )
    expect(
        "scheduler_outages",
        "outage_start outage_seconds failed_runs waiting_items",
        (at(600), 85_800.0, 1, 4),
    )
