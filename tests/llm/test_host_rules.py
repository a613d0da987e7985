"""Test text statistics against a pure-Python reference, and host blocking across host sizes."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from dwellflow.llm.host_rules import (
    fit_beta_prior,
    drop_low_quality,
    extract_host,
    evaluate_documents,
    evaluate_hosts,
)
from dwellflow.llm.text_statistics import count_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    sorted_rows,
    with_clashing_columns,
)

FRAGMENTS = [*" \n\r\t#|.!A7é😀\0", "\xa0", "a ", "b ", "a b\n", "w" * 70]


def reference_counts(text: str) -> dict[str, int]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    char_classes = {
        "symbols": r"#*$%&|<>",
        "capitals": "A-Z",
        "digits": "0-9",
        "stops": ".,",
        "marks": "!",
    }
    return {
        f"n_{name}": len(re.findall(f"[{chars}]", text))
        for name, chars in char_classes.items()
    } | {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + k
                for start, trigram in enumerate(trigrams)
                if trigrams.count(trigram) > 1
                for k in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
    }


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_text_statistics_match_reference_counts(texts):
    assert count_texts(pa.array(texts, pa.string())).to_pylist() == [
        reference_counts(text or "") for text in texts
    ]


def test_recovers_beta_prior_from_simulated_hosts():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 5000)
    failures = rng.binomial(sizes, rng.beta(3, 9, len(sizes)))
    prior = fit_beta_prior(
        len(sizes),
        sizes.sum(),
        failures.sum(),
        (sizes**2).sum(),
        (failures**2 / sizes).sum(),
    )
    assert prior == pytest.approx((0.25, 12), rel=0.1)


def test_high_failure_rate_blocks_host_only_with_enough_documents(spark, as_if_large):
    counts_by_host = {
        "farm": (10, 40),
        "unlucky": (1, 2),
        "huge": (380, 20),
        None: (2, 9),
    }
    counts_by_host |= {f"site{index}": (18, 2) for index in range(20)}
    rows = [
        (
            f"{host} {'good' if index < num_good else 'bad'}",
            generate_text(index, 60) if index < num_good else "buy now " * 40,
            host,
        )
        for host, (num_good, num_bad) in counts_by_host.items()
        for index in range(num_good + num_bad)
    ]
    docs = documents(
        spark,
        [(index, text, label, host) for index, (label, text, host) in enumerate(rows)],
    )
    hosts = {row.host: row for row in evaluate_hosts(docs).collect()}
    assert [host for host, row in hosts.items() if row.host_blocked] == ["farm"]
    assert (hosts["farm"].n_repetitive, hosts["farm"].n_short) == (40, 0)
    assert (
        hosts["huge"].host_rate
        < hosts["unlucky"].host_rate
        < 0.5
        < hosts["farm"].host_rate
        < 0.8
    )

    expected = sorted_rows(
        (index,)
        for index, row in enumerate(rows)
        if row[0].endswith("good") and row[2] != "farm"
    )
    assert (
        sorted_rows(evaluate_documents(docs).filter("kept").select("doc_id"))
        == expected
    )
    assert (
        sorted_rows(drop_low_quality(with_clashing_columns(docs)).select("doc_id"))
        == expected
    )


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(
        documents(
            spark,
            EDGE_CASE_ROWS
            + [(10 + n, generate_text(n, 50), "en", "abc"[n % 3]) for n in range(12)],
        )
    )
    evaluated_df = evaluate_documents(docs)
    assert sorted_rows(evaluated_df.filter("NOT kept").select("doc_id")) == sorted_rows(
        [(1,), (2,), (3,), (4,), (6,), (-(2**63),)]
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted_rows(filtered_df.select("doc_id")) == sorted_rows(
        evaluated_df.filter("kept").select("doc_id")
    )


def test_handles_empty_input(spark):
    assert (
        evaluate_documents(documents(spark, [])).collect()
        == drop_low_quality(documents(spark, [])).collect()
        == []
    )


def test_extracts_host_from_url(spark):
    urls = documents(spark, ["https://WWW.Example.org/a?b", "not a url", None])
    assert [row[0] for row in urls.select(extract_host(col("text"))).collect()] == [
        "example.org",
        None,
        None,
    ]
