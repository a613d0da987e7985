"""Test that joins above the broadcast threshold spread hot keys across tasks, even keys with no lookup match."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from dwellflow.llm.host_rules import drop_low_quality
from dwellflow.llm.jaccard_join import cluster_near_duplicates
from dwellflow.llm.personal_data import redact_personal_data
from dwellflow.operators.lineage import materialize
from tests.llm.corpus import documents, generate_text
from tests.support import settings

HOT_ROWS = 400


@pytest.fixture(autouse=True)
def without_adaptive_skew_joins(spark, as_if_large):
    overrides = {
        "spark.sql.adaptive.skewJoin.enabled": "false",
        "spark.sql.adaptive.localShuffleReader.enabled": "false",
    }
    with settings(spark, overrides):
        yield


def evenly_partitioned_documents(spark, texts_and_hosts: list[tuple]) -> DataFrame:
    rows = [
        (doc_id, text, "en", host)
        for doc_id, (text, host) in enumerate(texts_and_hosts)
    ]
    return materialize(documents(spark, rows).repartition(24))


def assert_hot_rows_are_spread(result_df: DataFrame) -> None:
    partition_ids_df = materialize(
        result_df.select("doc_id", spark_partition_id().alias("task"), F.hash("*"))
    )
    sizes = [
        size
        for _, size in partition_ids_df.filter(col("doc_id") < HOT_ROWS)
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == HOT_ROWS and max(sizes) < 0.4 * HOT_ROWS


@pytest.mark.parametrize("host", ["huge", None])
def test_no_skew_from_large_unblocked_host(spark, host):
    rows = [(generate_text(seed, 60), host) for seed in range(HOT_ROWS)]
    rows += [("buy now", "farm")] * 50 + [
        (generate_text(seed, 60), "site") for seed in range(50)
    ]
    assert_hot_rows_are_spread(
        drop_low_quality(evenly_partitioned_documents(spark, rows))
    )


# The name and email addresses are synthetic.
@pytest.mark.parametrize("copied", ["nothing personal", "write to all@example.org"])
def test_no_skew_from_duplicates_without_identifying_terms(spark, copied):
    identifying_texts = [
        f"Zorvanek zv@clinic.example {hour}" for hour in ("dawn", "noon", "dusk")
    ]
    redacted_df = redact_personal_data(
        evenly_partitioned_documents(
            spark, [(text, "web") for text in [copied] * HOT_ROWS + identifying_texts]
        )
    )
    assert_hot_rows_are_spread(redacted_df)


def test_no_skew_from_texts_without_shingles(spark):
    texts = [None, " "] * (HOT_ROWS // 2) + [generate_text(1, 20)] * 2
    assert_hot_rows_are_spread(
        cluster_near_duplicates(
            evenly_partitioned_documents(spark, [(text, "web") for text in texts])
        )
    )
