"""Tests that the CLI exposes every job and forwards its options."""

from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from dwellflow.catalog import discover_jobs
from dwellflow.cli import build_parser, build_job_kwargs, main
from dwellflow.plans.api.searches import AdFilter
from dwellflow.sources.warehouse import Warehouse
from dwellflow.streaming.runner import StreamSettings
from tests.support import assert_same_rows

JOBS = discover_jobs()


def options_for(command: str) -> dict:
    parsed_args = vars(build_parser(JOBS).parse_args(command.split()))
    return build_job_kwargs(JOBS[parsed_args["command"]], parsed_args)


def test_help_lists_every_job():
    assert all(
        name in build_parser(JOBS).format_help()
        for name in ["analyze_ads_stream", *JOBS]
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


@pytest.mark.parametrize(
    ("command", "options"),
    [
        ("search_ads tables", {}),
        (
            "search_ads tables --building-types 1 2 --no-is-rental --max-price 9e4",
            {
                "wanted": AdFilter(
                    building_types=[1, 2], is_rental=False, max_price=90_000
                )
            },
        ),
        (
            "analyze_ads_stream tables --output-dir out --topics a b --checkpoint-dir state --keep-sale-dates",
            {
                "output_dir": "out",
                "stream": StreamSettings("state", topics=["a", "b"]),
                "keep_sale_dates": True,
            },
        ),
    ],
)
def test_options_are_parsed_into_job_kwargs(command, options):
    assert options_for(command) == options


def test_result_is_printed_or_saved(spark, awkward_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr("dwellflow.cli.open_session", lambda master, settings: spark)
    main(["price_by_energy_class", awkward_dir])
    assert "unrated" in capsys.readouterr().out
    main(
        [
            "price_by_energy_class",
            awkward_dir,
            "--save-result",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 16


def test_table_export_import_round_trip(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("dwellflow.cli.open_session", lambda master, settings: spark)
    csv_args = [
        "geo_regions",
        "--format",
        "csv",
        "--option",
        f"path={tmp_path / 'export'}",
        "--option",
        "header=true",
    ]
    main(["export_table", awkward_dir, *csv_args])
    main(["import_table", str(tmp_path), *csv_args])
    assert_same_rows(
        *[
            Warehouse(spark, data_dir).read("geo_regions")
            for data_dir in (str(tmp_path), awkward_dir)
        ]
    )


@pytest.mark.parametrize(
    "job", ["listings_end_to_end", "register_end_to_end", "schedule_new_ads"]
)
def test_kafka_options_are_passed_to_connector(spark, awkward_dir, monkeypatch, job):
    captured_options = {}

    def stub_writer_options(writer, **options):
        captured_options.setdefault("writer", options)
        return writer.format("noop").mode("append")

    def stub_reader_options(reader, **options):
        captured_options["reader"] = options
        raise ConnectionError

    monkeypatch.setattr("dwellflow.cli.open_session", lambda master, settings: spark)
    monkeypatch.setattr(DataFrameWriter, "options", stub_writer_options)
    monkeypatch.setattr(DataStreamReader, "options", stub_reader_options)
    with suppress(ConnectionError):
        main(
            [
                job,
                awkward_dir,
                "--brokers",
                "b:9092",
                "--kafka-options",
                "kafka.linger.ms=20",
                "kafka.retries=5",
            ]
        )

    expected = {
        "kafka.bootstrap.servers": "b:9092",
        "kafka.linger.ms": "20",
        "kafka.retries": "5",
    }
    assert captured_options["writer"] == expected | {"kafka.acks": "all"}
    if job.endswith("end_to_end"):
        assert (
            captured_options["reader"].items()
            >= (expected | {"startingOffsets": "earliest"}).items()
        )
