"""Queries that run each operator with its production settings and return one verifiable row per document or chunk.

The data directory contains ``documents.parquet``, plus ``benchmark.parquet`` and ``labels.parquet`` for two of the jobs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, sha2

from dwellflow.llm import spans
from dwellflow.llm.decontamination import find_leaks
from dwellflow.llm.frames import text_or_empty
from dwellflow.llm.host_rules import evaluate_documents
from dwellflow.llm.jaccard_join import cluster_near_duplicates
from dwellflow.llm.language_id import LanguageIdentifier
from dwellflow.llm.packing import pack_by_mixture
from dwellflow.llm.personal_data import ENTITY_KINDS, TERM_KIND, find_personal_data
from dwellflow.llm.quality_classifier import QualityClassifier
from dwellflow.llm.secret_scan import KNOWN_KINDS, RANDOM_KIND, find_secrets
from dwellflow.llm.sharding import assign_shards, build_uniform_layout, shard_for_key
from dwellflow.llm.token_files import read_token_files, write_token_files
from dwellflow.llm.tokens import tokenizer_path
from dwellflow.session import new_work_path

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
SEQUENCE_TOKENS = 2048
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2
SHARD_COUNT = 8
MIN_QUALITY_SCORE = 0.3


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def mixture_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences that each match the source mixture of the corpus."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_by_mixture(
        read(spark, data_dir), tokenizer, PACKING_END_ID, SEQUENCE_TOKENS
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and its position."""
    return find_leaks(read(spark, data_dir), read(spark, data_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents whose five-word shingle sets have Jaccard similarity >= 0.8."""
    return cluster_near_duplicates(
        read(spark, data_dir), shingle_words=5, threshold=0.8
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter results, using its source as the host."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_cols = ["base_failed", "kept", "host", "host_rate", "host_blocked"]
    return evaluate_documents(read(spark, data_dir), host="source").select(
        "doc_id", *metric_cols, *result_cols
    )


def tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards in two regions, and report their shard after adding a ninth in a third region."""
    text_bytes = text_or_empty().cast("binary")
    digests_df = read(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sharded_df = assign_shards(
        digests_df.withColumn("law", lit("key")), build_uniform_layout(SHARD_COUNT)
    )
    return sharded_df.withColumn(
        "grown_shard",
        shard_for_key(
            col("doc_id").cast("bigint"), build_uniform_layout(SHARD_COUNT + 1)
        ),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern matches, plus all spans."""
    return _build_span_report(
        find_secrets(read(spark, data_dir)), KNOWN_KINDS, RANDOM_KIND
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report personal data per document: entity counts and digest, plus all spans, including sensitive terms."""
    return _build_span_report(
        find_personal_data(read(spark, data_dir)), ENTITY_KINDS, TERM_KIND
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as range-coded token files, then read them back and return an index of their contents."""
    output_path = output_dir or new_work_path(spark)
    write_token_files(
        read(spark, data_dir),
        output_path,
        tokenizer_path(FILE_TOKENIZER, tokenizer_dir),
        FILE_END_ID,
    )
    return read_token_files(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read(spark, data_dir)
    is_held_out = _fold_index(4).eqNullSafe(2)
    predictions_df = LanguageIdentifier.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a fifth of them from training."""
    docs = read(spark, data_dir)
    is_held_out = _fold_index(5).eqNullSafe(0)
    train_labels_df = read(spark, data_dir, "labels").filter(~is_held_out)
    scored_df = QualityClassifier.fit(
        docs.filter(~is_held_out), train_labels_df
    ).predict(docs)
    predicted_label = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
    )


def _fold_index(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _build_span_report(
    findings_df: DataFrame, base_kinds: tuple[str, ...], extra_kind: str
) -> DataFrame:
    all_spans = col("spans")
    return findings_df.select(
        "doc_id",
        *[
            spans.count_by_kind(all_spans, kind).alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(
            spans.listed(F.filter(all_spans, lambda span: span.kind != extra_kind)), 256
        ).alias("base_sha256"),
        spans.listed(all_spans).alias("spans"),
        spans.count_by_kind(all_spans, extra_kind).alias(f"n_{extra_kind}"),
    )
