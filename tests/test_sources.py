"""Tests for reading and writing warehouse tables, message topics and CSV files."""

import shutil
from datetime import datetime
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import unix_micros

from dwellflow.functions.times import ntz_to_instant
from dwellflow.plans.geography.loading import seed_geography, upsert_city_edition
from dwellflow.plans.monitoring.messages import offset_audit
from dwellflow.session import checkpoint_folder, run_concurrently, create_local_df
from dwellflow.sources.exchange import export_rows, import_table
from dwellflow.sources.parts import Snapshot, with_tombstones
from dwellflow.sources.schemas import TABLES
from dwellflow.sources.sequence import IdSequence
from dwellflow.sources.topics import (
    FolderTopics,
    KafkaTopics,
    from_kafka_records,
    to_kafka_records,
)
from dwellflow.sources.warehouse import Warehouse
from dwellflow.streaming.runner import AVAILABLE_NOW, run_append_stream
from tests.awkward_tables import GEO_CSV_FILES
from tests.support import assert_same_rows, by_key, collect_rows, settings, write_file

MARKS, ADS = "schedule_marks", "property_ads"
PRICE_SCHEMA = "ad_id bigint, price double"


def marks(spark, *source_ids):
    return create_local_df(
        spark, [(source_id, None) for source_id in source_ids], TABLES[MARKS]
    )


def read_source_ids(store):
    return sorted(row.source_id for row in store.read(MARKS).collect())


def test_appends_extend_initial_extract_until_table_is_replaced(spark, tmp_path):
    write_file(tmp_path, MARKS, [{"source_id": "extract"}])
    store = Warehouse(spark, str(tmp_path))
    store.append(MARKS, marks(spark, "first"), "batch-1")
    replayed_df = store.append(MARKS, marks(spark, "replayed"), "batch-1")
    assert [row.source_id for row in replayed_df.collect()] == ["first"]
    assert read_source_ids(store) == ["extract", "first"]

    paths_before = set(tmp_path.rglob("*"))
    store.replace(MARKS, marks(spark, "whole"))
    store.append(MARKS, marks(spark, "later"))
    assert read_source_ids(store) == ["later", "whole"]
    assert paths_before <= set(tmp_path.rglob("*"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    store.replace(MARKS, marks(spark, "old"))
    with pytest.raises(PySparkException):
        store.replace(
            MARKS,
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('stop'), 'new') AS source_id"
            ),
        )
    assert read_source_ids(store) == ["old"]


def test_replace_all_commits_only_if_every_write_succeeds(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    store.replace(MARKS, marks(spark, "old"))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('stop'), 'new') AS source_id"
    )
    with pytest.raises(PySparkException):
        store.replace_all({MARKS: marks(spark, "new"), "other": failing_df})
    assert read_source_ids(store) == ["old"]


def test_rewrite_aborts_on_concurrent_append(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    store.append(MARKS, marks(spark, "old"))
    rewriter = store.watching(MARKS)
    stale_df = store.read(MARKS)
    store.append(MARKS, marks(spark, "meanwhile"))
    with pytest.raises(RuntimeError, match=MARKS):
        rewriter.replace_all({"other": stale_df, MARKS: stale_df})
    assert read_source_ids(store) == ["meanwhile", "old"] and not store.has("other")


def test_compaction_preserves_rows_columns_and_labels(spark, tmp_path):
    write_file(tmp_path, MARKS, [{"source_id": "extract"}])
    store = Warehouse(spark, str(tmp_path))
    store.append(
        MARKS, marks(spark, "noted").selectExpr("*", "'extra' AS note"), "batch-1"
    )
    store.compact(MARKS)
    assert [part.kind for part in store.live_parts(MARKS)] == ["full"] and store.holds(
        MARKS, "batch-1"
    )
    assert dict(store.read(MARKS, "source_id string, note string").collect()) == {
        "extract": None,
        "noted": "extra",
    }


def edit_prices(store, prices):
    """Upsert each ad's price, or delete the ad if its price is None."""
    changes_df = create_local_df(store.spark, prices.items(), PRICE_SCHEMA).coalesce(1)
    store.edit(ADS, with_tombstones(changes_df.dropna(), changes_df.select("ad_id")))


def test_upserts_deletes_and_compaction_match_reference_dict(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("dwellflow.sources.warehouse.PACKED_PARTS", 3)
    store, rng, expected = (
        Warehouse(spark, str(tmp_path)),
        Random(1),
        dict.fromkeys(range(6), 0.0),
    )
    write_file(tmp_path, ADS, [{"ad_id": ad_id, "price": 0} for ad_id in expected])
    for step in range(1, 14):
        changes = {
            ad_id: rng.choice([None, float(step), float(step)])
            for ad_id in rng.sample(range(14), 2)
        }
        edit_prices(store, changes)
        expected = {
            ad_id: price
            for ad_id, price in (expected | changes).items()
            if price is not None
        }
        if step == 7:
            version, previous = store.snapshot(ADS).version, expected
    assert sorted(map(tuple, store.read(ADS, PRICE_SCHEMA).collect())) == sorted(
        expected.items()
    )
    assert [part.number for part in store.live_parts(ADS)] == [0, 9, 12, 13]

    added, removed, unchanged = (
        set(map(tuple, df.collect()))
        for df in store.snapshot(ADS).changes_since(version, PRICE_SCHEMA)
    )
    assert (added, removed) == (
        expected.items() - previous.items(),
        previous.items() - expected.items(),
    )
    assert unchanged == previous.items() & expected.items()
    write_file(tmp_path, ADS, [{"ad_id": 99}])
    assert store.snapshot(ADS).changes_since(version, PRICE_SCHEMA) is None


def test_compaction_preserves_concurrent_write_with_same_part_number(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    for source_id in "ab":
        store.append(MARKS, marks(spark, source_id), source_id)
    store.compact(MARKS)
    shutil.copytree(
        tmp_path / MARKS / "0000000002-add-b", tmp_path / MARKS / "0000000002-add-late"
    )
    assert read_source_ids(store) == ["a", "b", "b"]


def test_stream_reads_initial_snapshot_then_each_write_once(spark, tmp_path):
    write_file(tmp_path, ADS, [{"ad_id": 0, "price": 0}])
    store = Warehouse(spark, str(tmp_path))

    def run_stream():
        df = run_append_stream(
            store.stream(ADS).select("ad_id", "price"),
            "copy",
            store.root,
            AVAILABLE_NOW,
        )
        return sorted(map(tuple, df.collect()))

    store.replace(
        ADS, create_local_df(spark, [(1, 1.0), (2, 1.0), (3, 1.0)], PRICE_SCHEMA)
    )
    edit_prices(store, {1: None, 2: 2.0})
    assert run_stream() == [(2, 2), (3, 1)]
    edit_prices(store, {4: 3.0})
    store.compact(ADS)
    assert run_stream() == [(2, 2), (3, 1), (4, 3)]


def test_concurrent_jobs_reserve_disjoint_id_ranges(spark, tmp_path):
    write_file(tmp_path, ADS, [{"ad_id": 41}])

    def reserve_ranges(job):
        sequence = IdSequence(Warehouse(spark, str(tmp_path)), ADS, "ad_id")
        return [sequence.reserve(3, f"{job}-{batch}") for batch in range(15)]

    start_ids = run_concurrently(
        spark, *[lambda job=job: reserve_ranges(job) for job in "abcd"]
    )
    assert sorted(sum(start_ids, [])) == list(range(42, 222, 3))
    retried = IdSequence(Warehouse(spark, str(tmp_path)), ADS, "ad_id")
    assert [
        retried.reserve(5, "again"),
        retried.reserve(5, "again"),
        retried.reserve(1, "next"),
    ] == [222, 222, 227]


def test_publish_scans_only_previous_batch(spark, tmp_path, monkeypatch):
    topics = FolderTopics(Warehouse(spark, str(tmp_path)))
    scanned_labels = []
    original_scan = Snapshot._scan

    def record_scan(snapshot, parts, schema):
        scanned_labels.extend(part.label for part in parts)
        return original_scan(snapshot, parts, schema)

    monkeypatch.setattr(Snapshot, "_scan", record_scan)
    for label in "abcd":
        topics.publish(
            "news", spark.range(3).selectExpr("string(id) AS payload"), label
        )
    assert scanned_labels == ["a", "b", "c"]


def test_append_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        Warehouse(spark, str(tmp_path)).append(
            MARKS, marks(spark, "any"), "../elsewhere"
        )


@pytest.mark.parametrize(
    ("table", "file_format"),
    [("raw_ads", "json"), ("geo_cities", "csv"), ("run_reports", "orc")],
)
def test_export_round_trips_and_import_is_idempotent(
    spark, awkward_dir, tmp_path, table, file_format
):
    original_df = Warehouse(spark, awkward_dir).read(table)
    options = {"path": str(tmp_path / "export")}
    export_rows(original_df, file_format, options)
    with pytest.raises(PySparkException, match="exists"):
        export_rows(original_df, file_format, options)

    store = Warehouse(spark, str(tmp_path / "tables"))
    for _ in range(2):
        import_table(store, table, file_format, options, "migration")
    assert_same_rows(
        store.read(table).selectExpr("hash(*) AS row"),
        original_df.selectExpr("hash(*) AS row"),
    )


def test_missing_table_raises_unless_missing_ok(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    assert store.read("raw_ads", missing_ok=True).count() == 0
    with pytest.raises(FileNotFoundError, match="raw_ads"):
        store.read("raw_ads")


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_published_offsets_are_contiguous_across_batches(spark, tmp_path):
    topics = FolderTopics(Warehouse(spark, str(tmp_path)))
    for label, count, partitions in (("a", 10, 2), ("b", 9, 3), ("b", 9, 3)):
        topics.publish(
            "news",
            spark.range(count, numPartitions=partitions).selectExpr(
                "string(id) AS payload"
            ),
            label,
        )
    audit = by_key(offset_audit(spark, str(tmp_path)), "partition_id")
    assert {
        key: (row["first_offset"], row["last_offset"], row["message_count"])
        for key, row in audit.items()
    } == {
        0: (0, 7, 8),
        1: (0, 7, 8),
        2: (0, 2, 3),
    }


def test_kafka_records_convert_to_messages_and_back(spark):
    records = to_kafka_records(
        "news", create_local_df(spark, [("é",)], "payload string"), "run-1"
    )
    assert records.first().headers[0].value == b"run-1"
    consumed = records.selectExpr(
        "topic",
        "binary(value) AS value",
        "3 AS partition",
        "9L AS offset",
        "timestamp_seconds(1743301800.5) AS timestamp",
    )
    assert tuple(from_kafka_records(consumed).first()) == (
        "news",
        3,
        9,
        datetime(2025, 3, 30, 2, 30, 0, 500000),
        "é",
    )


def test_ntz_to_instant_is_timezone_independent_during_dst(spark):
    df = create_local_df(
        spark, [(datetime(2025, 7, 1, 0, 0, 0, 1),)], "time timestamp_ntz"
    )
    assert (
        df.select(unix_micros(ntz_to_instant("time"))).first()[0]
        == 1_751_328_000_000_001
    )


def test_kafka_starting_offsets_default_to_latest_unless_overridden(spark):
    assert KafkaTopics(spark, "broker:9092").reader_options(None, None) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "dvf-property-ads,property-ads",
        "startingOffsets": "latest",
    }
    options = KafkaTopics(
        spark, "broker:9092", {"startingOffsets": "earliest"}
    ).reader_options(["news"], 50)
    assert (
        options.items()
        >= {
            "subscribe": "news",
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": "50",
        }.items()
    )


def test_seeding_from_csv_reports_rejected_lines(spark, awkward_dir, tmp_path):
    for name, lines in GEO_CSV_FILES.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    output_dir = str(tmp_path / "out")
    expected = seed_geography(spark, awkward_dir, output_dir)
    # Use tiny input splits so that line numbering within one file spans multiple tasks.
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        assert_same_rows(
            seed_geography(spark, awkward_dir, output_dir, csv_dir=str(tmp_path)),
            expected,
        )

    store = Warehouse(spark, output_dir)
    rejected_lines = by_key(
        store.read("refused_geo_lines").filter("file_name = 'regions.csv'"), "line_no"
    )
    rejection_reasons = {
        line_no: row["fault"] for line_no, row in rejected_lines.items()
    }
    assert rejection_reasons == {3: "repeated_code"} | dict.fromkeys(
        [4, 5, 7, 8], "bad_line"
    )
    loaded_counts = {
        row["file_name"]: row["loaded_count"]
        for row in collect_rows(store.read("geo_load_report"))
    }
    assert loaded_counts == {"regions.csv": 2, "departments.csv": 1, "cities.csv": 5}
    assert store.read("geo_departments").first()[:2] == ("7", "Seventh")


def test_city_edition_upsert_is_idempotent(spark, awkward_copy):
    first = upsert_city_edition(spark, awkward_copy, awkward_copy)
    second = upsert_city_edition(spark, awkward_copy, awkward_copy)
    assert {row.merge_action for row in first.collect()} == {
        "inserted",
        "updated",
        "unchanged",
        "retained",
    }
    assert {row.merge_action for row in second.collect()} == {"unchanged", "retained"}
    assert_same_rows(second.drop("merge_action"), first.drop("merge_action"))
