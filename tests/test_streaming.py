"""Test that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

import json
from dataclasses import replace
from functools import cache
from random import Random

import numpy as np
import pytest

from dwellflow.plans.api.changes import apply_report_requests
from dwellflow.plans.market.dashboards import class_distribution
from dwellflow.plans.market.dwellings import remove_replayed_ads
from dwellflow.plans.monitoring.acceptance import imputed_class_bias
from dwellflow.sources.schemas import FULL_AD_SCHEMA
from dwellflow.sources.warehouse import Warehouse
from dwellflow.streaming import plain_sql
from dwellflow.streaming.ad_changes import stream_ad_changes
from dwellflow.streaming.analyzer import analyze_ads_stream
from dwellflow.streaming.crawl_watch import (
    stream_blocked_sources,
    stream_crawl_sessions,
)
from dwellflow.streaming.dashboards import (
    stream_class_prices,
    stream_crawl_velocity,
    stream_department_activity,
    stream_topic_throughput,
)
from dwellflow.streaming.matching import (
    stream_drop_resent_messages,
    stream_listing_sale_match,
)
from dwellflow.streaming.runner import AVAILABLE_NOW, StreamSettings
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

tables = cache(awkward_tables)


def run_incrementally_with_crash(spark, tmp_path, job, source, sink):
    """Run a job over three files of shuffled rows, crashing once right after a batch write to `sink` and restarting."""
    rows = Random(4).sample(tables()[source], len(tables()[source]))
    data_dir = write_tables(tmp_path / "in", **tables() | {source: rows[0::3]})
    output_dir = str(tmp_path / "out")
    job(spark, data_dir, output_dir)
    write_file(data_dir, source, rows[1::3])
    write_file(data_dir, source, rows[2::3])
    with stopped_at(sink, after_writing=True):
        job(spark, data_dir, output_dir, stream=StreamSettings(batch_limit=1))
    return job(
        spark, data_dir, output_dir, stream=StreamSettings(batch_limit=1)
    ), Warehouse(spark, output_dir)


@pytest.mark.parametrize(
    ("job", "source", "sink"),
    [
        (stream_topic_throughput, "ad_messages", "topic_throughput"),
        (stream_class_prices, "ad_messages", "class_prices"),
        (stream_department_activity, "ad_messages", "department_activity"),
        (stream_listing_sale_match, "ad_messages", "listing_sale_pairs"),
        (stream_crawl_velocity, "crawl_events", "crawl_velocity"),
        (stream_crawl_sessions, "crawl_events", "crawl_bursts"),
        (stream_blocked_sources, "run_reports", "blocked_sources"),
        (stream_ad_changes, "api_requests", "ad_change_log"),
    ],
)
def test_incremental_run_with_batch_replay_matches_sql(
    spark, awkward_dir, tmp_path, monkeypatch, job, source, sink
):
    monkeypatch.setattr("dwellflow.sources.warehouse.PACKED_PARTS", 2)
    result_df, _ = run_incrementally_with_crash(spark, tmp_path, job, source, sink)
    assert_same_rows(
        result_df, run_sql(awkward_dir, getattr(plain_sql, job.__name__.upper()))
    )


def test_analyzer_stores_each_message_exactly_once(spark, awkward_dir, tmp_path):
    ads_df, output = run_incrementally_with_crash(
        spark, tmp_path, analyze_ads_stream, "ad_messages", "property_ads"
    )
    expected = run_sql(awkward_dir, plain_sql.ANALYZED_ADS)
    assert_same_rows(ads_df.select(*expected[0]), expected)
    assert sorted(by_key(ads_df, "ad_id")) == list(range(1, len(expected) + 1))

    rejected_count = len(
        by_key(output.read("rejected_messages"), "topic", "partition_id", "msg_offset")
    )
    assert len(expected) + rejected_count == len(tables()["ad_messages"])
    reports = collect_rows(
        output.read(
            "run_reports",
            "accepted_count bigint, rejected_count bigint, accepted boolean",
        )
    )
    assert [report["accepted"] for report in reports] == [True] * 3
    assert sum(report["accepted_count"] for report in reports) == len(expected)
    assert sum(report["rejected_count"] for report in reports) == rejected_count

    stated_count = (
        class_distribution(spark, output.root, exclude_imputed=True)
        .groupBy()
        .sum("ad_count")
        .first()[0]
    )
    assert stated_count == sum(ad["listed_letters"] is not None for ad in expected)


def test_imputed_class_bias_matches_stored_ads(spark, awkward_dir):
    homes = (
        analyze_ads_stream(spark, awkward_dir)
        .where("building_type <= 2 AND price > 0 AND area > 0")
        .toPandas()
    )
    homes["mixed"] = np.log(homes.price / homes.area)
    homes["stated"] = homes.mixed.where(homes.listed_letters.notna())
    class_groups = homes.groupby(["is_rental", "energy_consumption"])[
        ["stated", "mixed"]
    ]
    counts = class_groups.count()
    mean_log_prices = class_groups.mean()

    result = by_key(
        imputed_class_bias(spark, awkward_dir), "is_rental", "energy_consumption"
    )
    assert result.keys() == set(counts.index)
    for (is_rental, energy_class), row in result.items():
        stated_count, ad_count = counts.loc[(is_rental, energy_class)]
        assert (row["stated_count"], row["drawn_count"]) == (
            stated_count,
            ad_count - stated_count,
        )
        expected_ratios = np.exp(
            mean_log_prices.loc[(is_rental, energy_class)]
            - mean_log_prices.loc[(is_rental, "D")]
        )
        actual_ratios = np.array([row["stated_ratio"], row["mixed_ratio"]], dtype=float)
        assert actual_ratios == pytest.approx(expected_ratios.to_numpy(), nan_ok=True)


def test_deduplicating_ads_preserves_imputed_flag(spark, awkward_dir, tmp_path):
    output = Warehouse(spark, str(tmp_path))
    stored_count = analyze_ads_stream(spark, awkward_dir, output.root).count()
    deduplicated_count = remove_replayed_ads(spark, output.root, output.root).count()
    assert (
        remove_replayed_ads(spark, output.root, output.root).count()
        == deduplicated_count
        < stored_count
    )
    ads_df = output.read("property_ads", FULL_AD_SCHEMA)
    assert (
        ads_df.where("is_imputed = (topic = 'dvf-property-ads')").count()
        == deduplicated_count
    )


def test_analyzer_matches_sql_on_sample_tables(spark, sample_dir):
    expected = run_sql(sample_dir, plain_sql.ANALYZED_ADS)
    assert_same_rows(
        analyze_ads_stream(spark, sample_dir).select(*expected[0]), expected
    )


def test_analyzer_reads_only_configured_topics_and_can_keep_sale_dates(spark, tmp_path):
    sale_payload = """{"city_insee_code": "a", "price": 900, "area": 9, "rooms_count": 1, "building_type": 1,
        "publication_date": "2025-03-30"}"""
    envelope = {"partition_id": 0, "sent_at": at()}
    data_dir = write_tables(
        tmp_path,
        ad_messages=[
            envelope | {"topic": "listed", "msg_offset": 0, "payload": "{}"},
            envelope | {"topic": "listed", "msg_offset": 1, "payload": None},
            envelope | {"topic": "elsewhere", "msg_offset": 0, "payload": "17"},
        ],
    )
    options = {
        "stream": StreamSettings(topics=["listed", "sold"]),
        "sales_topic": "sold",
        "keep_sale_dates": True,
    }
    analyze_ads_stream(spark, data_dir, data_dir, **options)
    (report,) = Warehouse(spark, data_dir).read("run_reports").collect()
    assert (report.success, report.accepted, report.discard_reason) == (
        True,
        False,
        "invalid_json,missing_fields",
    )

    write_file(
        data_dir,
        "ad_messages",
        [envelope | {"topic": "sold", "msg_offset": 0, "payload": sale_payload}],
    )
    analyze_ads_stream(spark, data_dir, data_dir, **options)
    (ad,) = Warehouse(spark, data_dir).read("property_ads").collect()
    assert (ad.is_rental, ad.publication_date.date()) == (True, at().date())


def test_deduplication_emits_each_distinct_message_once(spark, awkward_dir, tmp_path):
    deduplicated_df, output = run_incrementally_with_crash(
        spark, tmp_path, stream_drop_resent_messages, "ad_messages", "distinct_messages"
    )
    expected = run_sql(awkward_dir, plain_sql.DISTINCT_PAYLOADS)
    assert_same_rows(deduplicated_df.select(*expected[0]), expected)
    source_rows = tables()["ad_messages"]
    assert all(
        row in source_rows
        for row in collect_rows(
            output.read("distinct_messages").select(*source_rows[0])
        )
    )


def test_late_successful_run_retracts_alert(spark, tmp_path):
    def make_reports(*outcomes):
        base_report = {"report_kind": "fetching", "source_name": "alpha"}
        return [
            base_report | {"started_at": at(second), "success": success}
            for second, success in outcomes
        ]

    data_dir = write_tables(
        tmp_path,
        run_reports=make_reports((0, True), (10, False), (20, False), (30, False)),
    )
    assert [
        tuple(alert)
        for alert in stream_blocked_sources(spark, data_dir, data_dir).collect()
    ] == [("alpha", at(10), at(30), at(30), 3, None)]
    write_file(data_dir, "run_reports", make_reports((20, True)))
    assert stream_blocked_sources(spark, data_dir, data_dir).count() == 0


def test_late_event_merges_two_sessions(spark, tmp_path):
    def make_item_events(*seconds):
        return [
            {"source_id": "alpha", "event_kind": "item", "event_time": at(second)}
            for second in seconds
        ]

    data_dir = write_tables(tmp_path, crawl_events=make_item_events(0, 1200))
    assert stream_crawl_sessions(spark, data_dir, data_dir).count() == 2
    write_file(data_dir, "crawl_events", make_item_events(600))
    assert [
        tuple(session)
        for session in stream_crawl_sessions(spark, data_dir, data_dir).collect()
    ] == [("alpha", at(0), at(1200), 3, 0.15)]
    assert [
        session.item_count
        for session in Warehouse(spark, data_dir).read("crawl_bursts").collect()
    ] == [3]


def test_listing_sale_match_keeps_all_pairs_within_max_delay(
    spark, awkward_dir, tmp_path
):
    def run_with_max_delay(*args, stream=AVAILABLE_NOW):
        return stream_listing_sale_match(
            *args, stream=replace(stream, max_delay="1500 days")
        )

    pairs_df, _ = run_incrementally_with_crash(
        spark, tmp_path, run_with_max_delay, "ad_messages", "listing_sale_pairs"
    )
    assert_same_rows(
        pairs_df, run_sql(awkward_dir, plain_sql.STREAM_LISTING_SALE_MATCH)
    )


@pytest.mark.parametrize(
    "job",
    [stream_topic_throughput, stream_department_activity, stream_drop_resent_messages],
)
def test_drops_only_messages_later_than_max_delay(spark, tmp_path, job):
    def make_messages(*days):
        envelope = {"topic": "news", "partition_id": 0}
        return [
            envelope
            | {"msg_offset": n, "sent_at": at(days=n), "payload": f'{{"day": {n}}}'}
            for n in days
        ]

    data_dir = write_tables(tmp_path, ad_messages=make_messages(20))
    settings = StreamSettings(max_delay="4 days")
    job(spark, data_dir, data_dir, stream=settings)
    write_file(data_dir, "ad_messages", make_messages(1, 18))
    assert job(spark, data_dir, data_dir, stream=settings).count() == 2


def test_only_hot_location_keys_are_sharded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("dwellflow.streaming.matching.SAMPLE_ONE_IN", 1)
    monkeypatch.setattr("dwellflow.streaming.matching.SAMPLES_PER_SHARD", 1)
    home = {
        "city_insee_code": "a",
        "price": 9e4,
        "area": 9,
        "rooms_count": 1,
        "building_type": 1,
        "longitude": 1,
    }
    messages = [
        {
            "topic": "property-ads" if n % 7 else "dvf-property-ads",
            "partition_id": 0,
            "msg_offset": n,
            "sent_at": at(days=n / 3),
            "payload": json.dumps(
                home
                | {"latitude": 1 + n % 2 * (n % 40), "is_rent": False, "last_seen": 0}
            ),
        }
        for n in range(300)
    ]
    warehouse = Warehouse(spark, write_tables(tmp_path, ad_messages=messages[100:]))
    stream_listing_sale_match(spark, warehouse.root, warehouse.root)
    write_file(warehouse.root, "ad_messages", messages[:100])
    pairs_df = stream_listing_sale_match(spark, warehouse.root, warehouse.root)
    assert_same_rows(
        pairs_df, run_sql(warehouse.root, plain_sql.STREAM_LISTING_SALE_MATCH)
    )
    assert [
        (row.latitude, row.shards >= 4)
        for row in warehouse.read("busy_spots").collect()
    ] == [(1, True)]


def test_streams_process_overwritten_tables_like_appends(
    spark, sample_dir, awkward_dir, awkward_copy, tmp_path
):
    edited_dir = str(tmp_path / "edited")
    reports = collect_rows(apply_report_requests(spark, sample_dir, edited_dir))
    expected_alerts = run_sql(
        write_tables(tmp_path / "plain", run_reports=reports),
        plain_sql.STREAM_BLOCKED_SOURCES,
    )
    assert expected_alerts
    assert_same_rows(stream_blocked_sources(spark, edited_dir), expected_alerts)

    warehouse = Warehouse(spark, awkward_copy)
    requests_df = Warehouse(spark, awkward_dir).read("api_requests")
    for batch_filter in ("request_id % 3 < 2", "request_id % 3 > 0"):
        warehouse.replace("api_requests", requests_df.where(batch_filter))
        states_df = stream_ad_changes(spark, warehouse.root, warehouse.root)
    assert_same_rows(states_df, run_sql(awkward_dir, plain_sql.STREAM_AD_CHANGES))
