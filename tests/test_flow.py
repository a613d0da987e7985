"""Test that repeated and concurrent runs of all stages on a shared warehouse neither lose nor duplicate records."""

import json
from random import Random

from dwellflow.operators.message_rules import validate_messages
from dwellflow.plans.api.changes import apply_ad_requests
from dwellflow.plans.api.plain_sql import APPLY_AD_REQUESTS
from dwellflow.plans.ingest.end_to_end import (
    register_end_to_end,
    run_flow_cycle,
    sources_to_dashboard,
)
from dwellflow.plans.ingest.messages import classify_messages
from dwellflow.plans.ingest.plain_sql import SOURCES_TO_DASHBOARD, STORED_REGISTER_SALES
from dwellflow.plans.market.plain_sql import REFRESH_MARKET_SUMMARY
from dwellflow.plans.market.summary import refresh_market_summary
from dwellflow.sources.schemas import FULL_REPORT_SCHEMA
from dwellflow.sources.warehouse import Warehouse
from dwellflow.streaming.analyzer import AnalyzerSink, analyze_ads_stream
from dwellflow.streaming.plain_sql import ANALYZED_ADS
from dwellflow.streaming.runner import StreamSettings
from dwellflow.streaming.shared_store import stream_shared_ad_store
from tests.awkward_tables import awkward_tables
from tests.support import (
    assert_same_rows,
    at,
    by_key,
    collect_rows,
    run_sql,
    stopped_at,
    write_file,
    write_tables,
)


def assert_summary_matches_full_rebuild(warehouse, scratch_dir):
    ads = collect_rows(warehouse.read("property_ads"))
    cities = collect_rows(warehouse.read("geo_cities"))
    folder = write_tables(scratch_dir, property_ads=ads, geo_cities=cities)
    expected = run_sql(
        folder, f"SELECT * EXCLUDE (new_ad_count) FROM ({REFRESH_MARKET_SUMMARY})"
    )
    assert_same_rows(warehouse.read("market_summary").drop("new_ad_count"), expected)


def test_flow_cycles_resume_after_failures_and_rerun_leaves_ads_unchanged(
    spark, sample_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    for table in ("producer_reports", "flow_cycles", "loaded_crawls"):
        with stopped_at(table):
            sources_to_dashboard(spark, sample_dir, warehouse.root)
    with stopped_at("ad_call_outcomes", after_writing=True):
        sources_to_dashboard(spark, sample_dir, warehouse.root)
    expected = run_sql(sample_dir, SOURCES_TO_DASHBOARD)
    assert_same_rows(sources_to_dashboard(spark, sample_dir, warehouse.root), expected)

    ads = by_key(warehouse.read("property_ads"), "ad_id")
    assert_same_rows(run_flow_cycle(spark, sample_dir, warehouse.root), expected)
    assert_same_rows(warehouse.read("property_ads"), list(ads.values()))
    assert_summary_matches_full_rebuild(warehouse, tmp_path / "copy")

    max_input_id = run_sql(sample_dir, "SELECT max(report_id) AS id FROM run_reports")[
        0
    ]["id"]
    reports = by_key(
        warehouse.read("run_reports", FULL_REPORT_SCHEMA).filter(
            f"report_id > {max_input_id}"
        ),
        "report_id",
    )
    assert max(reports) == max_input_id + len(reports)
    assert {report["report_kind"] for report in reports.values()} == {
        "fetching",
        "scheduling",
        "analysis",
    }
    message_ad_count = sum(
        row["ad_count"] for row in expected if row["origin"] in ("listing", "register")
    )
    assert (
        sum(report["accepted_count"] or 0 for report in reports.values())
        == message_ad_count
    )


def test_new_harvest_does_not_republish_previous_harvests(spark, sample_dir, tmp_path):
    responses = run_sql(sample_dir, "FROM register_responses")
    departments = run_sql(sample_dir, "FROM geo_departments")
    folder = write_tables(
        tmp_path,
        register_responses=responses[: len(responses) // 3],
        geo_departments=departments,
    )
    assert register_end_to_end(spark, folder, folder).count()
    write_file(folder, "register_responses", responses[len(responses) // 3 :])
    expected = run_sql(sample_dir, STORED_REGISTER_SALES)
    assert_same_rows(
        register_end_to_end(spark, folder, folder).select(*expected[0]), expected
    )


def test_summary_refresh_includes_api_requests_older_than_latest_stored_ad(
    spark, awkward_copy, tmp_path
):
    warehouse = Warehouse(spark, awkward_copy)
    for job in (
        analyze_ads_stream,
        refresh_market_summary,
        classify_messages,
        apply_ad_requests,
    ):
        job(spark, warehouse.root, warehouse.root)
    summary_df = refresh_market_summary(spark, warehouse.root, warehouse.root)
    assert_summary_matches_full_rebuild(warehouse, tmp_path / "copy")
    new_count, total_count = (
        summary_df.groupBy().sum("new_ad_count", "ad_count").first()
    )
    assert 0 < new_count < total_count / 4
    assert [part.kind for part in warehouse.live_parts("rejected_messages")] == ["add"]


def test_api_inserts_between_analyzer_batches_get_unique_ids(spark, tmp_path):
    sale = {
        "city_insee_code": "a",
        "price": 900,
        "area": 9,
        "rooms_count": 1,
        "building_type": 1,
    }
    body = json.dumps(sale | {"is_rental": True, "publication_date": 0})
    message = {
        "topic": "dvf-property-ads",
        "partition_id": 0,
        "msg_offset": 0,
        "sent_at": at(),
        "payload": body,
    }
    post_request = {
        "request_id": 1,
        "received_at": at(),
        "http_method": "POST",
        "resource_name": "property_ads",
    }
    folder = write_tables(
        tmp_path,
        ad_messages=[message],
        api_requests=[post_request | {"request_body": body}],
    )
    warehouse = Warehouse(spark, folder)
    sink = AnalyzerSink(warehouse)
    batch_df = validate_messages(warehouse.read("ad_messages"))
    sink(batch_df, "first")
    apply_ad_requests(spark, folder, folder)
    sink(batch_df, "second")
    assert sorted(by_key(warehouse.read("property_ads"), "ad_id")) == [1, 2, 3]


def test_shared_store_is_independent_of_message_and_request_order(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("dwellflow.sources.warehouse.PACKED_PARTS", 2)
    tables = awkward_tables()
    shuffled = {
        name: Random(5).sample(tables[name], len(tables[name]))
        for name in ("ad_messages", "api_requests")
    }
    folder = write_tables(
        tmp_path, **tables | {name: rows[0::3] for name, rows in shuffled.items()}
    )
    for name, rows in shuffled.items():
        write_file(folder, name, rows[1::3])
        write_file(folder, name, rows[2::3])
    with stopped_at("ad_call_outcomes", after_writing=True):
        stream_shared_ad_store(
            spark, folder, folder, stream=StreamSettings(batch_limit=1)
        )
    ads_df = stream_shared_ad_store(
        spark, folder, folder, stream=StreamSettings(batch_limit=1)
    )

    value_cols = "city_insee_code, building_type, is_rental, price, area, rooms_count"
    expected_sql = f"""SELECT if(last_change = 'created', 'call', ad_id::VARCHAR) AS key, {value_cols}
        FROM ({APPLY_AD_REQUESTS})
        UNION ALL SELECT concat_ws('/', topic, partition_id, msg_offset), {value_cols} FROM ({ANALYZED_ADS})"""
    keyed_df = ads_df.selectExpr(
        "if(origin = 'call', origin, origin_key) AS key", *value_cols.split(", ")
    )
    assert_same_rows(keyed_df, run_sql(awkward_dir, expected_sql))
    new_ads_by_id = by_key(ads_df.filter("origin <> 'stored'"), "ad_id")
    assert min(new_ads_by_id) > max(ad["ad_id"] for ad in tables["property_ads"])
    posts_df = (
        Warehouse(spark, folder)
        .read("ad_call_outcomes")
        .filter("outcome = 'done' AND http_method = 'POST'")
    )
    created_ads_df = ads_df.filter("origin = 'call'").selectExpr(
        "bigint(origin_key) AS request_id", "ad_id"
    )
    assert_same_rows(posts_df.select("request_id", "ad_id"), created_ads_df)
