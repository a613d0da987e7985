"""Test that hierarchical hash sharding respects weights and moves only the rows a layout change requires."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, collect_list, lit, sort_array

from dwellflow.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    count_shard_moves,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    with_clashing_columns,
)


@pytest.fixture
def many(spark):
    return spark.range(60_000).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(many):
    layout = [
        Shard(0, "eu", "a", 1),
        Shard(1, "eu", "a", 3),
        Shard(2, "eu", "b", 2),
        Shard(3, "us", "a", 4),
        Shard(4, "us", "b", 0),
    ]
    counts = dict(many.groupBy(shard_for_key(col("doc_id"), layout)).count().collect())
    assert counts == pytest.approx({0: 6000, 1: 18_000, 2: 12_000, 3: 24_000}, rel=0.04)


def test_adding_shard_in_new_region_moves_rows_only_to_new_shard(many):
    moves = count_shard_moves(
        many, build_uniform_layout(8), build_uniform_layout(9)
    ).collect()
    assert {move.to_shard for move in moves} == {8}
    assert sum(move.n_docs for move in moves) == pytest.approx(60_000 / 9, rel=0.05)


def test_rebalancing_is_limited_to_reweighted_subtrees(many):
    old_layout = build_uniform_layout(12)
    reweighted_layout = [
        replace(old_layout[0], weight=0.5),
        replace(old_layout[1], weight=1.5),
        *old_layout[2:],
    ]
    assert [
        move[:2]
        for move in count_shard_moves(many, old_layout, reweighted_layout).collect()
    ] == [(0, 1)]
    for source, target, _ in count_shard_moves(
        many, old_layout, [replace(old_layout[0], weight=3), *old_layout[1:]]
    ).collect():
        assert target == 0 or target < 2 <= source or target < 4 <= source
    assert count_shard_moves(many, old_layout, old_layout[::-1]).collect() == []


def test_slots_are_contiguous_and_independent_of_partitioning(many, as_if_large):
    assigned_df = assign_shards(many.filter("doc_id < 5000"), build_uniform_layout(8))
    slots_by_shard = (
        assigned_df.groupBy("shard").agg(sort_array(collect_list("slot"))).collect()
    )
    assert len(slots_by_shard) == 8 and all(
        slots == list(range(len(slots))) for _, slots in slots_by_shard
    )
    assert sorted_rows(assigned_df) == sorted_rows(
        assign_shards(
            many.filter("doc_id < 5000").repartition(5), build_uniform_layout(8)
        )
    )


def test_writes_edge_case_rows_without_data_loss(spark, tmp_path):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    write_shards(
        docs.withColumn("slot", lit("theirs")),
        str(tmp_path / "shards"),
        build_uniform_layout(3),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted_rows(written_df.drop("shard", "slot")) == sorted_rows(docs)
    assert written_df.select("shard", "slot").distinct().count() == len(EDGE_CASE_ROWS)
    assert written_df.filter("doc_id = 5").select("shard").distinct().count() == 1


def test_handles_empty_input_and_rejects_invalid_layouts(spark):
    assert assign_shards(documents(spark, []), build_uniform_layout(8)).collect() == []
    for layout in (
        [],
        [Shard(0, "a", "a", 0)],
        [Shard(0, "a", "a"), Shard(0, "b", "b")],
    ):
        with pytest.raises(ValueError, match="weight"):
            shard_for_key(col("doc_id"), layout)
