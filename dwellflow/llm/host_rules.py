"""Quality filters based on per-document rules and per-host failure rates.

Hosts with few documents have noisy failure rates, so each rate is shrunk towards the global mean using a beta prior
whose mean and strength are estimated from the corpus (empirical Bayes).
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    least,
    lit,
    lower,
    regexp_replace,
    try_parse_url,
)

from dwellflow.llm.frames import (
    skew_aware_lookup,
    prepare_python_tasks,
    unique_column_name,
)
from dwellflow.llm.text_statistics import STATISTICS, text_statistics
from dwellflow.operators.lineage import materialize, measure

# Bounds on the prior strength, in documents: one document is never enough to block a host, but hundreds can be.
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 200.0


@dataclass(frozen=True)
class HostRules:
    """Quality rules, written as SQL failure predicates on the ``counts`` struct (see `STATISTICS` for its fields)."""

    base: Mapping[str, str] = field(
        default_factory=lambda: {
            "short": "counts.n_words < 50",
            "repetitive": "100 * counts.n_repeat_words > 50 * counts.n_words",
        }
    )
    """Hard rules: a document that fails any of them is rejected."""
    signs: Mapping[str, str] = field(
        default_factory=lambda: {
            "symbols": "10 * counts.n_symbols > counts.n_words",
            "duplicate_lines": "10 * counts.n_dup_lines > 3 * counts.n_lines",
        }
    )
    """Soft rules: these only affect the host's failure rate, since valid documents like tables or lyrics fail too."""
    max_failure_rate: float = 0.5
    """A host is blocked if its smoothed fraction of documents failing any rule exceeds this threshold."""


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it cannot be parsed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def evaluate_hosts(
    docs: DataFrame, host: Column | str = "source", rules: HostRules = HostRules()
) -> DataFrame:
    """Compute quality metrics for each ``host``.

    Returns ``n_docs``, ``n_failed``, per-rule failure counts, the smoothed ``host_rate`` and ``host_blocked``.
    """
    return _compute_host_quality(_compute_document_statistics(docs, host), rules)


def evaluate_documents(
    docs: DataFrame, host: Column | str = "source", rules: HostRules = HostRules()
) -> DataFrame:
    """Evaluate each row against the base rules and its host's failure rate.

    Returns ``doc_id``, the text statistics, ``base_failed``, ``kept``, ``host``, ``host_rate`` and ``host_blocked``.

    A document is kept unless it fails a base rule or its host is blocked. Null or empty text fails the ``short`` rule,
    and duplicate rows are counted separately. Rows without a host have a null host rate and only use the base rules.
    """
    stats_df = materialize(_compute_document_statistics(docs, host))
    hosts_df = _compute_host_quality(stats_df, rules).selectExpr(
        "host AS key", "n_docs AS n_rows", "host_rate", "host_blocked"
    )
    base_failed = expr(_any_of(rules.base))
    is_blocked = coalesce("verdict.host_blocked", lit(False))
    return skew_aware_lookup(stats_df, col("host"), hosts_df, "verdict").select(
        "doc_id",
        *[f"counts.{name}" for name in STATISTICS],
        base_failed.alias("base_failed"),
        (~base_failed & ~is_blocked).alias("kept"),
        "host",
        "verdict.host_rate",
        is_blocked.alias("host_blocked"),
    )


def drop_low_quality(
    docs: DataFrame, host: Column | str = "source", rules: HostRules = HostRules()
) -> DataFrame:
    """Drop the rows rejected by `evaluate_documents`, preserving all input columns.

    Text statistics are computed twice, which is cheaper than shuffling the texts to join them with the results.
    """
    hosts_df = evaluate_hosts(docs, host, rules).selectExpr(
        "host AS key", "n_docs AS n_rows", "host_blocked"
    )
    blocked_col = unique_column_name(docs, "ban")
    stats_col = unique_column_name(docs, "counted")
    return (
        skew_aware_lookup(
            docs, _to_host_column(host), hosts_df, blocked_col, only="host_blocked"
        )
        .filter(isnull(blocked_col))
        .withColumn(stats_col, text_statistics(col("text")))
        .filter(f"NOT exists(array({stats_col}), counts -> {_any_of(rules.base)})")
        .drop(blocked_col, stats_col)
    )


def fit_beta_prior(
    host_count: int,
    doc_count: int,
    failure_count: int,
    sum_squared_sizes: float,
    weighted_sum_squares: float,
) -> tuple[float, float]:
    """Estimate the mean and strength of a beta prior on host failure rates, using Kleinman's method of moments.

    `sum_squared_sizes` is the sum of ``n_docs**2`` over all hosts, and `weighted_sum_squares` is the sum of
    ``n_docs * rate**2``. The more overdispersed the rates, the weaker the prior.
    """
    mean = failure_count / doc_count
    variance = mean * (1 - mean)
    size_factor = doc_count - sum_squared_sizes / doc_count - (host_count - 1)
    excess_dispersion = (
        weighted_sum_squares - doc_count * mean**2 - variance * (host_count - 1)
    )
    if excess_dispersion <= 0 or size_factor <= 0:
        return mean, MOST_STRENGTH
    return mean, min(
        max(variance * size_factor / excess_dispersion - 1, LEAST_STRENGTH),
        MOST_STRENGTH,
    )


def _to_host_column(host: Column | str) -> Column:
    return (col(host) if isinstance(host, str) else host).cast("string")


def _any_of(conditions: Mapping[str, str]) -> str:
    return " OR ".join(
        ["false", *[f"({condition})" for condition in conditions.values()]]
    )


def _compute_document_statistics(docs: DataFrame, host: Column | str) -> DataFrame:
    prepare_python_tasks(docs.sparkSession)
    return docs.select(
        "doc_id",
        _to_host_column(host).alias("host"),
        text_statistics(col("text")).alias("counts"),
    )


def _compute_host_quality(stats_df: DataFrame, rules: HostRules) -> DataFrame:
    conditions = {**rules.base, **rules.signs}
    failure_conditions = {"failed": _any_of(conditions), **conditions}
    failure_counts = [
        count_if(expr(sql)).alias(f"n_{name}")
        for name, sql in failure_conditions.items()
    ]
    hosts_df, metrics = measure(
        stats_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(count("*").alias("n_docs"), *failure_counts),
        docs="sum(n_docs)",
        failures="sum(n_failed)",
        sizes="sum(pow(n_docs, 2))",
        squares="sum(pow(n_failed, 2) / n_docs)",
    )
    moments = [
        metrics[name] for name in ("rows", "docs", "failures", "sizes", "squares")
    ]
    mean, strength = (
        fit_beta_prior(*moments) if metrics["rows"] else (0.0, MOST_STRENGTH)
    )
    smoothed_rate = (col("n_failed") + mean * strength) / (col("n_docs") + strength)
    # Check the observed rate too, so that in a low-quality corpus the prior alone cannot block a good host.
    is_blocked = (
        least(smoothed_rate, col("n_failed") / col("n_docs")) > rules.max_failure_rate
    )
    return hosts_df.withColumns(
        {"host_rate": smoothed_rate, "host_blocked": is_blocked}
    )
