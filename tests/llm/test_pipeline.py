"""Test the pipeline end to end on injected bad records, and compare jobs with reference SQL."""

import duckdb
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from dwellflow.llm import plain_sql, queries
from dwellflow.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    reference_token_ids,
    generate_text,
    sorted_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows

BENCHMARK_ITEM = generate_text(77, 30)


def write_tables(spark, data_dir, rows) -> str:
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    with_clashing_columns(docs).write.parquet(str(data_dir / "documents.parquet"))
    create_local_df(
        spark, [(0, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    dirty_texts = {
        20: "spam and " * 50,
        21: generate_text(100, 120),
        22: edited(generate_text(101, 120), 1, 0),
        23: f"{generate_text(23, 40)} {BENCHMARK_ITEM} {generate_text(24, 40)}",
        # Synthetic email address.
        24: f"{generate_text(25, 60)} ann@example.org",
    }
    clean_texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(100, 130)}
    rows = EDGE_CASE_ROWS + [
        (doc_id, text, "en", "abc"[doc_id % 3])
        for doc_id, text in (dirty_texts | clean_texts).items()
    ]
    data_dir = write_tables(spark, tmp_path, rows)
    pieces = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")

    stage_dfs = [
        queries.read(spark, data_dir),
        *[
            spark.read.parquet(f"{data_dir}/out/{name}")
            for name, _ in corpus_pipeline.STAGES[:-1]
        ],
    ]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    dropped_ids_by_stage = [
        before.select("doc_id").exceptAll(after.select("doc_id"))
        for before, after in zip(stage_dfs, stage_dfs[1:], strict=False)
    ]
    assert [
        sorted(row.doc_id for row in ids.collect()) for ids in dropped_ids_by_stage
    ] == [[-(2**63), 1, 2, 3, 4, 6, 20], [5, 100, 101], [23], []]
    redacted_text = f"{generate_text(25, 60)} [EMAIL]"
    assert sorted_rows(
        stage_dfs[-1].filter("doc_id = 24").select("text", "n_chars")
    ) == [(redacted_text, len(redacted_text))]
    packed_ids = b"".join(
        piece.ids for piece in pieces.filter("doc_id = 24").orderBy("start").collect()
    )
    assert [packed_ids] == reference_token_ids(
        queries.PACKING_TOKENIZER, [redacted_text], queries.PACKING_END_ID
    )
    assert sorted_rows(pieces.filter("start = 0").select("doc_id")) == sorted_rows(
        stage_dfs[-1].select("doc_id")
    )


def test_every_stage_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize("job", [queries.near_duplicate_classes, queries.host_quality])
def test_jobs_match_reference_sql(spark, sample_dir, job):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = (
        connection.sql(getattr(plain_sql, job.__name__.upper()))
        .to_arrow_table()
        .to_pylist()
    )
    assert_same_rows(job(spark, sample_dir), expected)
