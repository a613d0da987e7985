"""Test known secret patterns against Python regexes, and the randomness tests on randomly generated tokens.

All keys and passwords in this module are synthetic.
"""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from dwellflow.llm import randomness
from dwellflow.llm.secret_scan import (
    find_secrets,
    mask_secrets,
    compute_randomness_cutoffs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    executed_plan,
    generate_text,
    sorted_rows,
    with_clashing_columns,
)

FRAGMENTS = [
    *"\"' :=\n😀é",
    "token",
    "PassWord",
    "api_key",
    "APIKEY",
    "secret=",
    "token: ",
    "AKIA",
    "ABCDEF123456",
    "short",
    "0123456789abcdef",
    "ſecret",
]


def reference_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 16),
        ("hex", "[0-9a-f]+", 32),
    ):
        spans += [
            (kind, *match.span())
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


def random_tokens(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return [
        "".join(rng.choices(randomness.ENCODINGS[encoding], k=length))
        for _ in range(count)
    ]


def generate_identifiers(count: int) -> list[str]:
    return [
        apply_case(generate_text(seed, 5)).replace(" ", "")[:20]
        for seed in range(count)
        for apply_case in (str.title, str.upper, str)
    ]


def test_known_patterns_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(300)] + [
        "é token=abcdefgh " * 3000
    ]
    secrets_df = find_secrets(documents(spark, texts))
    for doc_id, spans in secrets_df.collect():
        assert [
            tuple(span) for span in spans if span.kind != "random"
        ] == reference_spans(texts[doc_id])
    assert not re.search("Python|Arrow|Exchange", executed_plan(secrets_df))


def test_flags_random_tokens_but_not_words(spark):
    keys = [
        token
        for encoding in randomness.ENCODINGS
        for length in (20, 44)
        for token in random_tokens(encoding, length, 40)
    ]
    non_secrets = [
        *generate_identifiers(100),
        "a" * 40,
        "ab12" * 10,
        "0123456789abcdef" * 2,
        "4111111111111111",
        "/usr/local/share/doc/readme",
    ]
    secrets_df = find_secrets(
        documents(spark, [f"é {token}." for token in keys + non_secrets])
    )
    flagged = dict(
        secrets_df.selectExpr("doc_id", "explode(spans) AS span")
        .where("span.kind = 'random'")
        .collect()
    )
    assert all(
        span[1:] == (2, 2 + len((keys + non_secrets)[index]))
        for index, span in flagged.items()
    )
    assert sum(index < len(keys) for index in flagged) >= 0.97 * len(keys)
    assert sum(index >= len(keys) for index in flagged) <= 0.03 * len(non_secrets)


def test_long_numbers_are_not_flagged_as_secrets(spark):
    numbers = [
        str(random.Random(seed).randrange(10**15, 10**16)) for seed in range(300)
    ]
    assert find_secrets(documents(spark, numbers)).where("size(spans) > 0").count() == 0


def test_p_values_of_random_tokens_are_approximately_uniform(spark):
    p_values = randomness.run_randomness_tests(
        col("text"), randomness.infer_encoding(col("text"))
    )
    p_values_df = documents(spark, random_tokens("base62", 120, 1500)).select(
        p_values.alias("p")
    )
    p_values_pdf = p_values_df.select(
        "p.*", randomness.combined(col("p")).alias("all")
    ).toPandas()
    assert (p_values_pdf < 0.1).mean().tolist() == pytest.approx([0.1] * 5, abs=0.035)
    assert p_values_pdf.mean().tolist() == pytest.approx([0.5] * 5, abs=0.04)


def test_each_randomness_test_detects_its_target_pattern(spark):
    token = random_tokens("base62", 120, 1)[0]
    texts = [
        token.translate(str.maketrans("abcdefghijkl", "m" * 12)),
        token.title() + "A" * 3,
        "".join(sorted(token)),
    ]
    p_few_symbols, p_skewed_case, p_sorted = (
        row[0]
        for row in documents(spark, texts)
        .select(randomness.run_randomness_tests(col("text"), lit("base62")))
        .collect()
    )
    assert (
        max(
            p_few_symbols.symbols, p_skewed_case.classes, p_sorted.runs, p_sorted.serial
        )
        < 1e-4
        < min(p_few_symbols.classes, p_sorted.symbols)
    )


def test_cutoff_is_stricter_for_length_strata_dominated_by_words(spark):
    texts = (
        random_tokens("base62", 20, 30)
        + random_tokens("base62", 60, 30)
        + generate_identifiers(200)
    )
    cutoffs = {
        row.stratum: row.cutoff
        for row in compute_randomness_cutoffs(documents(spark, texts)).collect()
    }
    assert cutoffs["base62/8"] < cutoffs["base62/11"]


def test_masks_secrets_and_preserves_edge_case_rows(spark):
    secret_row = (
        7,
        f"\ufeff😀 token = '{random_tokens('hex', 40, 1)[0]}'\ufeff end",
        "en",
        "a",
    )
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, secret_row, secret_row])
    )
    assert sorted_rows(
        find_secrets(docs).where("size(spans) > 0").select("doc_id")
    ) == [(7,), (7,)]
    masked_rows = [(7, "\ufeff😀 [SECRET]'\ufeff end", "en", "a")] * 2
    assert sorted_rows(mask_secrets(docs)) == sorted_rows(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS + masked_rows))
    )


def test_handles_empty_input(spark):
    assert find_secrets(documents(spark, [])).collect() == []
