"""Validate the shared operators against brute-force results, using skewed data and edge-case keys."""

import math
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dwellflow.operators.components import connected_components
from dwellflow.operators.ids import with_consecutive_ids
from dwellflow.operators.lineage import measure
from dwellflow.operators.ordering import (
    OrderedGroups,
    adjacent_value,
    greatest,
    least,
    nearest,
    with_row_number,
    total,
)
from dwellflow.operators.quantiles import (
    MEDIAN,
    exact_quantiles,
    interpolated_position,
    nearest_rank_position,
)
from dwellflow.operators.sizing import as_lookup, broadcast_if_small
from dwellflow.session import create_local_df
from dwellflow.sources.warehouse import Warehouse
from tests.support import assert_same_rows, by_key, collect_rows, settings


def skewed_rows(spark):
    rng = Random(3)
    rows = [
        (
            rng.choice(["hot"] * 8 + ["a", "b", None, f"lone-{step}"]),
            step,
            rng.choice([None, None, *range(9)]),
        )
        for step in rng.sample(range(10_000), 400)
    ]
    groups = defaultdict(list)
    for key, step, value in sorted(rows, key=lambda row: row[1]):
        groups[key].append((step, value))
    return create_local_df(spark, rows, "key string, step int, value int"), groups


def test_running_aggregates_span_slice_boundaries(spark, as_if_large):
    df, groups = skewed_rows(spark)
    ordered = OrderedGroups.of(df, ["key"], ["step"])
    assert ordered.has_hot_groups
    aggs = {
        "sum": total("value"),
        "max": greatest("value"),
        "min": least("value"),
        "near": nearest("value"),
    }
    scanned = ordered.scan(
        before={f"{name}_before": agg for name, agg in aggs.items()},
        after={f"{name}_after": agg for name, agg in aggs.items()},
    )
    result = by_key(scanned.trail("trail", "step", 70).rows, "step")

    for group_rows in groups.values():
        for index, (step, _) in enumerate(group_rows):
            for direction, window_rows in (
                ("before", group_rows[:index][::-1]),
                ("after", group_rows[index + 1 :]),
            ):
                values = [value for _, value in window_rows if value is not None]
                expected = [
                    sum(values),
                    max(values, default=None),
                    min(values, default=None),
                    next(iter(values), None),
                ]
                assert [
                    result[step][f"{name}_{direction}"] for name in aggs
                ] == expected
            assert result[step]["trail"] == [
                previous_step for previous_step, _ in group_rows[:index][-70:]
            ]


def test_lag_lead_and_group_aggregates_span_slice_boundaries(spark, as_if_large):
    df, groups = skewed_rows(spark)
    scanned = OrderedGroups.of(df, ["key"], ["step"]).scan(
        before={"previous": adjacent_value("step")},
        after={"following": adjacent_value("step")},
        overall={"sum": total("step"), "start": least("step")},
    )
    expected = []
    for group_rows in groups.values():
        steps = [step for step, _ in group_rows]
        expected += [
            {
                "previous": previous,
                "step": step,
                "following": following,
                "sum": sum(steps),
                "start": steps[0],
            }
            for previous, step, following in zip(
                [None, *steps], steps, [*steps[1:], None], strict=False
            )
        ]
    assert_same_rows(scanned.rows.drop("key", "value"), expected)


def test_hot_key_is_distributed_evenly_across_slices(spark, as_if_large):
    df = spark.range(40_000).selectExpr("if(id % 10 = 0, id, -1) AS key", "id")
    slice_sizes = (
        OrderedGroups.of(df, ["key"], ["id"]).sliced.groupBy("key", "_slice").count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 40_000 / 8


def test_row_numbers_are_correct_with_thousands_of_shuffle_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("dwellflow.operators.ordering.SAMPLE_ONE_IN", 1)
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        mismatched_df = with_row_number(
            spark.range(150_000), [], ["id"], "no", start=0
        ).filter("no <> id")
        assert mismatched_df.count() == 0


def test_row_numbers_and_ids_have_no_gaps(spark, as_if_large):
    df, _ = skewed_rows(spark)
    sorted_rows = sorted(
        collect_rows(with_row_number(df, [], ["step"], "no", start=10)),
        key=lambda row: row["step"],
    )
    assert [row["no"] for row in sorted_rows] == list(range(10, 410))
    assert sorted(
        by_key(with_consecutive_ids(df.repartition(30, "key"), "no", 2**40), "no")
    ) == list(range(2**40, 2**40 + 400))


def test_quantiles_are_exact_across_distributions(spark, as_if_large):
    rng = Random(5)
    groups = {
        "spread": [rng.lognormvariate(8, 1) for _ in range(501)],
        "packed": [1000 + rng.randrange(300) * 1e-11 for _ in range(400)],
        "one value dominates": [7.0] * 300 + [rng.uniform(0, 14) for _ in range(100)],
        "both signs": [
            rng.choice([-1e300, -2.5, -1e-300, -0.0, 0.0, 1e-300, 3.0, 1e300])
            for _ in range(60)
        ],
        "pair": [1.0, 1e9],
        None: [4.0],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("only nulls", None)]
    df = create_local_df(spark, rows, "key string, value double")
    quantiles = exact_quantiles(
        df,
        ["key"],
        "value",
        p50=MEDIAN,
        p99=interpolated_position(0.99),
        q1=nearest_rank_position(1, 4),
    )
    result = by_key(quantiles, "key")

    assert result.keys() == groups.keys()
    for key, values in groups.items():
        assert result[key]["value_count"] == len(values)
        assert result[key]["q1"] == sorted(values)[math.ceil(len(values) / 4) - 1]
        assert [result[key]["p50"], result[key]["p99"]] == pytest.approx(
            np.quantile(values, [0.5, 0.99]), rel=1e-14
        )


def test_connected_components_of_chain_star_pair_and_self_loop(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("dwellflow.operators.components.EDGES_IN_MEMORY", 50)
    chain = set(range(1_500))
    star = set(range(10_000, 10_400))
    edges = [(node, node + 1) for node in range(1_499)] + [
        (10_000, node) for node in star
    ]
    edges += [(-(2**63), 2**63 - 1), (2**63 - 1, -(2**63)), (-7, -7)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        labels = connected_components(
            create_local_df(spark, edges, "one bigint, other bigint")
        )

    nodes_by_component = defaultdict(set)
    for node, row in by_key(labels, "node").items():
        nodes_by_component[row["component"]].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {-7},
        {-(2**63), 2**63 - 1},
        star,
        chain,
    ]
    assert all(label in nodes for label, nodes in nodes_by_component.items())


@pytest.mark.parametrize("mark", [as_lookup, broadcast_if_small])
def test_join_side_is_broadcast_only_within_size_threshold(
    spark, awkward_dir, monkeypatch, capsys, mark
):
    store = Warehouse(spark, awkward_dir)

    def is_broadcast() -> bool:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            store.read("property_ads").join(
                mark(store.read("geo_cities")), "city_insee_code"
            ).explain()
        return "BroadcastHashJoin" in capsys.readouterr().out

    assert is_broadcast()
    monkeypatch.setattr("dwellflow.operators.sizing.BROADCAST_BYTES", 3)
    monkeypatch.setattr("dwellflow.operators.sizing.BROADCAST_FILE_BYTES", 100)
    assert not is_broadcast()


@pytest.mark.parametrize(
    "holder", ["text", "struct(1, text)", "array(NULL, struct(array(text)))"]
)
def test_size_estimate_accounts_for_long_strings(spark, holder):
    text_df = spark.range(3).selectExpr("if(id = 0, NULL, repeat('é', 50000)) AS text")
    _, metrics = measure(text_df.selectExpr(f"{holder} AS value"))
    assert metrics == {"rows": 3, "bytes": pytest.approx(200_000, abs=500)}
