"""Test PII entity detection against Python regexes, and disclosure risk against hand-computed cases.

All names, addresses and numbers in this module are synthetic.
"""

import math
import random
import re

from dwellflow.llm.personal_data import (
    DisclosureSettings,
    find_personal_data,
    redact_personal_data,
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
    *"@._-+ (\n😀a",
    "a@b.c",
    "1.",
    "25.",
    "256.",
    "007",
    "4111 1111 ",
    "1111-1111",
    "+1 (555) ",
    " 4242424242424242 ",
]


def reference_entities(text: str) -> list[tuple]:
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_sum = sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_entities_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=70)) for _ in range(400)] + [
        "1.2.3.4.5.6.7.8 a@b.c_d@e.f 0255.0.0.1"
    ]
    pii_df = find_personal_data(documents(spark, texts))
    seen_kinds = set()
    for doc_id, spans in pii_df.collect():
        assert [
            span[:3] for span in spans if span.kind != "term"
        ] == reference_entities(texts[doc_id])
        seen_kinds |= {span.kind for span in spans}
    assert seen_kinds >= {"email", "ip", "card", "phone"} and not re.search(
        "Python|Arrow", executed_plan(pii_df)
    )


def test_handles_long_character_runs_and_many_entities(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "x@" + "y." * 100_000 + "z",
        " ".join(f"é u{n}@x.org" for n in range(20_000)),
    ]
    redacted = [
        row.text
        for row in redact_personal_data(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert redacted == [*texts[:2], "[EMAIL]", " ".join(["é [EMAIL]"] * 20_000)]


def test_identifying_terms_are_generalised_or_redacted(spark, as_if_large):
    identifying_texts = [
        f"Dr Zorvanek of 75013 sees patients at {hour} via ZV@clinic.example"
        for hour in ("dawn", "noon", "dusk")
    ]
    unrelated_texts = [
        f"Dr {generate_text(seed, 2)} of 750{20 + seed} sees patients at dawn, noon, dusk via post"
        for seed in range(40)
    ]
    duplicate_texts = ["Quillby wrote from 10.1.2.3"] * 9
    redacted = dict(
        redact_personal_data(
            documents(spark, identifying_texts + unrelated_texts + duplicate_texts)
        )
        .select("doc_id", "text")
        .collect()
    )
    assert redacted[1] == "Dr [REDACTED] of 750* sees patients at noon via [EMAIL]"
    assert [redacted[index] for index in range(3, 52)] == unrelated_texts + [
        "Quillby wrote from [IP]"
    ] * 9


def test_disclosure_matches_pointwise_mutual_information(spark):
    rng = random.Random(1)
    words = generate_text(1, 60).split()
    texts = []
    for index in range(200):
        person = index % 12
        person_terms = rng.sample(words[5 * person : 5 * person + 5], 3)
        person_terms += [f"p{person}@x.org"] * (rng.random() < 0.2 + person / 14)
        texts.append(
            " ".join(
                person_terms + rng.sample(words, 1) + ["9.9.9.9"] * (index % 50 == 0)
            )
        )
    texts += texts[:30]
    token_sets = [set(text.split()) for text in texts]

    def discloses(term, entity):
        cooccurrences = [
            text
            for text, tokens in zip(texts, token_sets, strict=True)
            if {term, entity} <= tokens
        ]
        p_entity = sum(entity in tokens for tokens in token_sets) / len(token_sets)
        p_entity_given_term = len(cooccurrences) / sum(
            term in tokens for tokens in token_sets
        )
        return len(set(cooccurrences)) >= 3 and math.log(
            p_entity_given_term / p_entity
        ) >= -0.7 * math.log(p_entity)

    pii_rows = find_personal_data(
        documents(spark, texts), DisclosureSettings(max_share=0.7)
    ).collect()
    flagged = {
        (doc_id, texts[doc_id][span.start : span.end])
        for doc_id, spans in pii_rows
        for span in spans
        if span.kind == "term"
    }
    candidates = [
        (doc_id, term, entity)
        for doc_id, tokens in enumerate(token_sets)
        for term in tokens & set(words)
        for entity in tokens - set(words)
    ]
    assert flagged == {
        (doc_id, term) for doc_id, term, entity in candidates if discloses(term, entity)
    }
    assert 20 < len(flagged) < len(candidates)


def test_edge_case_rows_are_unchanged(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    assert sorted_rows(redact_personal_data(docs)) == sorted_rows(docs)
    assert sorted_rows(find_personal_data(docs)) == sorted_rows(
        (row[0], []) for row in EDGE_CASE_ROWS
    )


def test_handles_empty_input(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
