"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage consumes the full output of the previous one. Outputs are checkpointed as Parquet in a shared directory, so
no stage is recomputed and a lost executor costs at most one stage's tasks. Edge cases are documented on each operator;
in short, null and empty texts are dropped in the first stage and duplicate rows in the second.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, zeroifnull

from dwellflow.llm.decontamination import drop_leaks
from dwellflow.llm.frames import unique_column_name
from dwellflow.llm.host_rules import drop_low_quality
from dwellflow.llm.jaccard_join import drop_near_duplicates
from dwellflow.llm.packing import pack_by_mixture
from dwellflow.llm.personal_data import redact_personal_data
from dwellflow.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    read,
)
from dwellflow.llm.tokens import tokenizer_path
from dwellflow.session import new_work_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from sources that mostly fail the quality rules."""
    return drop_low_quality(docs, host="source")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal data and the words that disclose it, keeping all rows and adjusting ``n_chars``."""
    original_length_col = unique_column_name(docs, "length_before")
    redacted_df = redact_personal_data(
        docs.withColumn(original_length_col, length("text"))
    )
    length_delta = zeroifnull(length("text") - col(original_length_col))
    return redacted_df.withColumn("n_chars", col("n_chars") + length_delta).drop(
        original_length_col
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments and pack them into sequences that each match the filtered corpus's source mix."""
    segments_df = pack_by_mixture(
        docs, tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_TOKENS
    )
    return segments_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed segments.

    Each stage writes to its own subdirectory of `output_dir`, by default a new directory in ``spark.checkpoint.dir``.
    """
    base_dir = output_dir or new_work_path(spark)
    df = read(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, df, sf_dir).write.parquet(f"{base_dir}/{name}")
        df = spark.read.parquet(f"{base_dir}/{name}")
    return df
