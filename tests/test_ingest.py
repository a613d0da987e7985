"""Test ingest job outputs, idempotency and failure recovery."""

import json
import math
import re
from collections import Counter

import pytest

from dwellflow.plans.ingest import plain_sql
from dwellflow.plans.ingest.crawls import store_crawl_runs
from dwellflow.plans.ingest.end_to_end import listings_end_to_end, register_end_to_end
from dwellflow.plans.ingest.messages import classify_messages, impute_sale_classes
from dwellflow.plans.ingest.register import produce_register_sales
from dwellflow.plans.ingest.replay import replay_rejected_messages
from dwellflow.plans.ingest.scheduling import schedule_new_ads
from dwellflow.sources.warehouse import Warehouse
from dwellflow.streaming.plain_sql import ANALYZED_ADS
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

SALES = "dvf-property-ads"
LISTINGS = "property-ads"
SALE = {
    "city_insee_code": "07001",
    "price": 250000,
    "area": 80,
    "rooms_count": 3,
    "building_type": 2,
}
LISTING = SALE | {
    "building_type": "HOUSE",
    "is_rent": False,
    "energy_consumption": "C",
    "ges": "D",
    "last_seen": "2024-02-01",
}

VALIDATION_CASES = [
    (SALES, {}, "accepted"),
    (SALES, {"price": 200}, "filter_conditions"),
    (SALES, {"price": "200.01"}, "accepted"),
    (SALES, {"price": 10_000_000}, "filter_conditions"),
    (SALES, {"price": math.nan}, "filter_conditions"),
    (SALES, {"area": 0}, "filter_conditions"),
    (SALES, {"area": math.nan}, "accepted"),
    (SALES, {"rooms_count": 0.9}, "filter_conditions"),
    (SALES, {"rooms_count": 3.7}, "accepted"),
    (SALES, {"rooms_count": "3.0"}, "filter_conditions"),
    (SALES, {"building_type": 3}, "filter_conditions"),
    (SALES, {"building_type": "HOUSE"}, "filter_conditions"),
    (SALES, {"city_insee_code": ""}, "filter_conditions"),
    (SALES, {"latitude": math.inf}, "accepted"),
    (SALES, {"latitude": "abc"}, "filter_conditions"),
    (LISTINGS, {"price": 1, "area": -5, "city_insee_code": ""}, "accepted"),
    (LISTINGS, {"ges": None, "price": "abc"}, "missing_fields"),
    (LISTINGS, {"ges": "c"}, "filter_conditions"),
    (LISTINGS, {"building_type": "house"}, "filter_conditions"),
    (LISTINGS, {"building_type": "9", "is_rent": "yes"}, "accepted"),
    (LISTINGS, {"is_rent": 2}, "filter_conditions"),
    (LISTINGS, {"last_seen": "", "publication_date": "2024-01-01"}, "accepted"),
    (
        LISTINGS,
        {"last_seen": "soon", "publication_date": "2024-01-01"},
        "filter_conditions",
    ),
    (LISTINGS, {"latitude": math.inf}, "filter_conditions"),
    (LISTINGS, {"city_insee_code": 7001}, "filter_conditions"),
]


def messages(payloads):
    return [
        {
            "topic": topic,
            "partition_id": offset % 3,
            "msg_offset": offset,
            "sent_at": at(),
            "payload": json.dumps(body),
        }
        for offset, (topic, body) in enumerate(payloads)
    ]


def test_message_validation_edge_cases(spark, tmp_path):
    records = messages(
        (topic, (SALE if topic == SALES else LISTING) | patch)
        for topic, patch, _ in VALIDATION_CASES
    )
    folder = write_tables(tmp_path, ad_messages=records)
    results = by_key(classify_messages(spark, folder, folder), "msg_offset")
    actual = [
        (topic, patch, results[offset]["verdict"])
        for offset, (topic, patch, _) in enumerate(VALIDATION_CASES)
    ]
    assert actual == VALIDATION_CASES

    rejected = by_key(Warehouse(spark, folder).read("classified_rejects"), "msg_offset")
    assert {offset: row["payload"] for offset, row in rejected.items()} == {
        offset: records[offset]["payload"]
        for offset, case in enumerate(VALIDATION_CASES)
        if case[2] != "accepted"
    }


def test_imputed_classes_cluster_by_city_and_are_independent_of_row_order(
    spark, tmp_path
):
    sale_count, city_count = 7_000, 1_400
    records = messages(
        [
            (SALES, {"city_insee_code": f"c{n % city_count}", "ges": "A"})
            for n in range(sale_count)
        ]
        + [(SALES, {})]
    )
    imputed = collect_rows(
        impute_sale_classes(
            spark, write_tables(tmp_path / "forward", ad_messages=records)
        )
    )
    assert_same_rows(
        impute_sale_classes(
            spark, write_tables(tmp_path / "backward", ad_messages=records[::-1])
        ),
        imputed,
    )

    (null_city_row,) = [row for row in imputed if row["city_insee_code"] is None]
    assert [
        null_city_row[name]
        for name in ("city_energy", "city_ges", "energy_consumption", "ges")
    ] == [None] * 4
    imputed.remove(null_city_row)
    city_classes = {
        (row["city_insee_code"], row["city_energy"], row["city_ges"]) for row in imputed
    }
    assert len(city_classes) == city_count
    uniform_share = pytest.approx(1 / 7, abs=2 / math.sqrt(city_count))
    assert (
        sum(energy == ges for _, energy, ges in city_classes) / city_count
        == uniform_share
    )
    for index, (sale_col, city_col) in enumerate(
        [("energy_consumption", "city_energy"), ("ges", "city_ges")], 1
    ):
        match_count = sum(row[sale_col] == row[city_col] for row in imputed)
        assert match_count / sale_count == pytest.approx(
            11 / 14, abs=2 / math.sqrt(sale_count)
        )
        class_counts = Counter(city[index] for city in city_classes)
        assert [class_counts[label] / city_count for label in "ABCDEFG"] == [
            uniform_share
        ] * 7


def test_store_crawl_runs_is_idempotent(spark, awkward_copy):
    warehouse = Warehouse(spark, awkward_copy)
    report_count = warehouse.read("run_reports").count()
    store_crawl_runs(spark, awkward_copy, awkward_copy)
    initial_ads = by_key(
        warehouse.read("raw_ads").select("doc_id", "source_id", "property_ad_data.*"),
        "doc_id",
    )
    store_crawl_runs(spark, awkward_copy, awkward_copy)

    assert_same_rows(
        warehouse.read("raw_ads").select("doc_id", "source_id", "property_ad_data.*"),
        list(initial_ads.values()),
    )
    sources = {row["source_id"] for row in initial_ads.values()}
    assert "beta" not in sources and {"uncrawled", None} <= sources
    assert warehouse.read("run_reports").count() == report_count + len(
        run_sql(awkward_copy, plain_sql.FETCH_RUN_REPORTS)
    )


def test_scheduler_rerun_publishes_nothing(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    sent_count = schedule_new_ads(spark, awkward_dir, warehouse.root).count()
    assert schedule_new_ads(spark, awkward_dir, warehouse.root).count() == 0

    source_status = run_sql(awkward_dir, plain_sql.SCHEDULER_SOURCE_STATUS)
    assert sorted(map(tuple, warehouse.read("schedule_marks").collect())) == sorted(
        (row["source_id"], row["new_mark"])
        for row in source_status
        if row["sent_count"]
    )
    assert sorted(
        row.scheduled_ads_count for row in warehouse.read("run_reports").collect()
    ) == [0, sent_count]
    assert {
        len(json.loads(row.payload)) for row in warehouse.read("ad_messages").collect()
    } == {13}
    assert_same_rows(
        warehouse.read("unschedulable_documents").select("doc_id"),
        run_sql(
            awkward_dir,
            "SELECT doc_id FROM raw_ads WHERE source_id IS NULL OR last_seen IS NULL",
        ),
    )


def test_scheduler_publishes_only_ads_newer_than_source_watermark(spark, tmp_path):
    def make_documents(*source_times):
        return [
            {"source_id": source, "last_seen": at(seconds)}
            for source, seconds in source_times
        ]

    folder = write_tables(tmp_path, raw_ads=make_documents(("slow", 1), ("fast", 100)))
    schedule_new_ads(spark, folder, folder)
    new_documents = make_documents(("slow", 1.000001), ("fast", 101))
    write_file(
        folder, "raw_ads", new_documents + make_documents(("slow", 1), ("fast", 50))
    )
    assert_same_rows(
        schedule_new_ads(spark, folder, folder).select("source_id", "last_seen"),
        new_documents,
    )


def test_listings_are_ingested_exactly_once_after_failure_at_each_stage(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    with stopped_at("schedule_marks"):
        listings_end_to_end(spark, awkward_dir, warehouse.root)
    assert [row.success for row in warehouse.read("run_reports").collect()] == [False]
    with stopped_at("property_ads"):
        listings_end_to_end(spark, awkward_dir, warehouse.root)
    ads_df = listings_end_to_end(spark, awkward_dir, warehouse.root)
    assert_same_rows(ads_df, run_sql(awkward_dir, plain_sql.LISTINGS_END_TO_END))


def test_register_sales_are_ingested_exactly_once_with_imputed_classes(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    with stopped_at("property_ads", after_writing=True):
        register_end_to_end(spark, awkward_dir, warehouse.root)
    ads_df = register_end_to_end(spark, awkward_dir, warehouse.root)

    expected = run_sql(awkward_dir, plain_sql.STORED_REGISTER_SALES)
    assert_same_rows(ads_df.select(*expected[0]), expected)
    for ad in ads_df.collect():
        assert "ABCDEFG"[ad.energy_consumption_score - 1] == ad.energy_consumption
        assert "ABCDEFG"[ad.ges_score - 1] == ad.ges
        assert ad.publication_date > at()
    sent_count = len(run_sql(awkward_dir, plain_sql.PRODUCE_REGISTER_SALES))
    assert [row.sent_count for row in warehouse.read("producer_reports").collect()] == [
        sent_count
    ]
    assert (
        warehouse.read("ad_messages").filter(f"topic = '{SALES}'").count() == sent_count
    )


def test_ad_type_codes_option_remaps_sale_building_types(spark, awkward_dir):
    key_cols = ("response_id", "record_no")
    default_sales = by_key(produce_register_sales(spark, awkward_dir), *key_cols)
    remapped_sales = by_key(
        produce_register_sales(spark, awkward_dir, ad_type_codes=True), *key_cols
    )
    code_pairs = {
        (default_sales[key]["building_type"], row["building_type"])
        for key, row in remapped_sales.items()
    }
    assert code_pairs == {(2, 1), (1, 2), (1, 9)}


def test_only_selected_harvests_are_published(spark, sample_dir):
    sql = f"""SELECT harvest_id, s.* FROM ({plain_sql.PRODUCE_REGISTER_SALES}) s
        JOIN register_responses USING (response_id) ORDER BY 1"""
    sales = run_sql(sample_dir, sql)
    first_harvest_id = sales[0]["harvest_id"]
    expected = [sale for sale in sales if sale.pop("harvest_id") == first_harvest_id]
    assert len(expected) < len(sales)
    assert_same_rows(
        produce_register_sales(spark, sample_dir, harvests=[first_harvest_id]), expected
    )


def test_oversized_unknown_fields_are_ignored(spark, tmp_path):
    extra_fields = [
        '"x": ' + "[" * 2000 + "]" * 2000,
        '"x": ' + "7" * 5000,
        f'"{"é" * 60_000}": 1, "y": "{"k" * 60_000}"',
        # Synthetic, intentionally malformed input.
        f'"{"k" * 60_000}\\q": 1',
        '"city_insee_code": ' + "[" * 2400 + "]" * 2400,
    ]
    records = [
        row | {"payload": f"{json.dumps(SALE)[:-1]}, {extra}}}"}
        for row, extra in zip(messages([(SALES, {})] * 5), extra_fields, strict=True)
    ]
    classified_df = classify_messages(
        spark, write_tables(tmp_path, ad_messages=records)
    ).orderBy("msg_offset")
    assert [row.verdict for row in classified_df.collect()] == ["accepted"] * 3 + [
        "invalid_json",
        "filter_conditions",
    ]


def test_many_deeply_nested_values_are_rejected_as_non_strings_without_error(
    spark, tmp_path
):
    # Synthetic city codes with intentionally extreme nesting.
    city_codes = ["[" * 2400 + "]" * 2400, '{"_": ' * 2400 + "1" + "}" * 2400] * 100
    records = [
        row | {"payload": f'{json.dumps(SALE)[:-1]}, "city_insee_code": {code}}}'}
        for row, code in zip(
            messages([(SALES, {})] * len(city_codes)), city_codes, strict=True
        )
    ]
    classified_df = classify_messages(
        spark, write_tables(tmp_path, ad_messages=records)
    )
    assert [row.verdict for row in classified_df.collect()] == [
        "filter_conditions"
    ] * len(city_codes)


def test_new_crawl_writes_and_schedules_only_its_own_source(spark, awkward_copy):
    warehouse = Warehouse(spark, awkward_copy)
    store_crawl_runs(spark, warehouse.root, warehouse.root)
    schedule_new_ads(spark, warehouse.root, warehouse.root)
    other_sources_df = warehouse.read("raw_ads").filter("NOT source_id <=> 'alpha'")
    unschedulable_df = warehouse.read("unschedulable_documents")

    item_event = {
        "source_id": "alpha",
        "run_id": 999,
        "event_kind": "item",
        "event_time": at(days=900),
        "ad_item": {"price": 5},
    }
    write_file(warehouse.root, "crawl_events", [item_event] * 2)
    assert (
        store_crawl_runs(spark, warehouse.root, warehouse.root).count()
        == other_sources_df.count() + 2
    )
    written_df = spark.read.parquet(warehouse.last_write("raw_ads").path)
    assert [row.source_id for row in written_df.collect()] == ["alpha"] * 3
    assert [
        row.price
        for row in schedule_new_ads(spark, warehouse.root, warehouse.root).collect()
    ] == [5, 5]
    assert (
        warehouse.read("unschedulable_documents").count()
        == unschedulable_df.count()
        > 0
    )
    assert (
        spark.read.parquet(warehouse.last_write("unschedulable_documents").path).count()
        == 0
    )


def repair_payload(payload: str | None) -> str | None:
    try:
        fields = dict(json.loads(payload).items())
    except (TypeError, ValueError, AttributeError):
        return payload
    for key, value in fields.items():
        if key in ("energy_consumption", "ges", "building_type") and isinstance(
            value, str
        ):
            fields[key] = value.strip(" ").encode().upper().decode()
        elif key in ("price", "area") and isinstance(value, str):
            fields[key] = value.replace(" ", "").replace(",", ".")
        elif key in ("last_seen", "publication_date") and isinstance(value, str):
            fields[key] = re.sub(r"^(\d\d)/(\d\d)/(\d{4})\Z", r"\3-\2-\1", value)
        elif key == "city_insee_code" and type(value) is int and 0 <= value <= 99_999:
            fields[key] = f"{value:05d}"
    return json.dumps(fields)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_replay_matches_validation_of_repaired_messages(
    spark, request, tmp_path, tables
):
    folder = request.getfixturevalue(tables)
    key_cols = ("topic", "partition_id", "msg_offset")
    rejected = run_sql(
        folder,
        f"FROM ad_messages ANTI JOIN ({ANALYZED_ADS}) USING ({', '.join(key_cols)})",
    )
    repaired_dir = write_tables(
        tmp_path,
        ad_messages=[
            row | {"payload": repair_payload(row["payload"])} for row in rejected
        ],
    )
    select_cols = ", ".join(
        [*key_cols, "city_insee_code, building_type, price, area, listed_letters"]
    )
    sql = f"SELECT {select_cols}, price IS NOT NULL AS is_recovered FROM ad_messages NATURAL LEFT JOIN ({ANALYZED_ADS})"
    assert_same_rows(
        replay_rejected_messages(spark, folder), expected := run_sql(repaired_dir, sql)
    )
    assert {row["is_recovered"] for row in expected} == {True, False}


def test_recovered_ad_is_stored_exactly_once(spark, tmp_path):
    malformed_fields = {
        "city_insee_code": 7001,
        "price": "1 250,5",
        "building_type": " house",
        "ges": "d ",
        "last_seen": "03/02/2024",
    }
    records = messages(
        [
            (LISTINGS, LISTING | malformed_fields),
            (LISTINGS, LISTING | {"city_insee_code": 7001.0}),
            (SALES, SALE),
        ]
    )
    warehouse = Warehouse(
        spark, write_tables(tmp_path, ad_messages=records, property_ads=[{"ad_id": 6}])
    )
    with stopped_at("property_ads"):
        replay_rejected_messages(spark, warehouse.root, warehouse.root)
    for _ in range(2):
        assert (
            replay_rejected_messages(spark, warehouse.root, warehouse.root).count() == 2
        )
    (ad,) = warehouse.read("property_ads").filter("ad_id <> 6").collect()
    assert (*ad[:5], ad.ges, str(ad.publication_date.date())) == (
        7,
        "07001",
        1,
        False,
        1250.5,
        "D",
        "2024-02-03",
    )
    unrecovered_df = (
        warehouse.read("replayed_messages")
        .filter("ad IS NULL")
        .select("verdict", "payload")
    )
    assert [tuple(row) for row in unrecovered_df.collect()] == [
        ("filter_conditions", records[1]["payload"])
    ]
