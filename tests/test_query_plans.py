"""Check that physical plans scale to large tables: predicate pushdown, column pruning and minimal shuffles."""

import re

import pytest

from dwellflow.catalog import discover_jobs
from dwellflow.operators.message_rules import build_accepted_ads, validate_messages
from dwellflow.plans.api.searches import search_ads
from dwellflow.plans.market.dwellings import time_on_market
from dwellflow.plans.spatial.maps import map_point_sample
from dwellflow.sources.warehouse import Warehouse
from tests.support import at, settings


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


def find_table_scan(plan: str, table: str) -> str:
    (scan,) = [
        line for line in plan.splitlines() if "FileScan" in line and table in line
    ]
    return scan


def test_message_validation_runs_in_jvm_without_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(
        build_accepted_ads(
            validate_messages(Warehouse(spark, awkward_dir).read("ad_messages")), at()
        )
    )
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("from_json(StructField(items,ArrayType(StructType") == 1


def test_topic_filter_is_pushed_down_through_parser(spark, awkward_dir, plan_of):
    validated_df = validate_messages(Warehouse(spark, awkward_dir).read("ad_messages"))
    assert "EqualTo(topic,news)" in find_table_scan(
        plan_of(validated_df.filter("topic = 'news'")), "ad_messages"
    )


def test_search_filters_are_pushed_down(spark, awkward_dir, plan_of):
    filters = find_table_scan(
        plan_of(search_ads(spark, awkward_dir)), "property_ads"
    ).partition("PushedFilters")[2]
    assert all(
        f"({name}," in filters
        for name in ("building_type", "price", "area", "publication_date")
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("price_by_energy_class", {"is_rental", "price", "area", "energy_consumption"}),
        (
            "price_class_correlation",
            {"is_rental", "price", "area", "energy_consumption", "ges"},
        ),
        ("class_distribution", {"is_rental", "energy_consumption", "ges"}),
        ("department_map", {"city_insee_code", "is_rental", "price", "area", "ges"}),
    ],
)
def test_dashboards_scan_once_with_column_pruning_and_partial_aggregation(
    spark, awkward_dir, plan_of, job, columns
):
    plan = plan_of(discover_jobs()[job](spark, awkward_dir))
    scan = find_table_scan(plan, "property_ads")
    assert set(re.findall(r"(\w+):\w", scan.partition("ReadSchema")[2])) == columns
    assert "partial_count" in plan.partition(scan)[0].rpartition("Exchange")[2]


def test_map_sample_applies_window_group_limit_before_shuffle(
    spark, awkward_dir, plan_of
):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(map_point_sample(spark, awkward_dir))
    )


def test_time_on_market_shuffles_and_sorts_ads_once(spark, awkward_dir, plan_of):
    plan = plan_of(time_on_market(spark, awkward_dir)).partition("partial_count")[2]
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)
