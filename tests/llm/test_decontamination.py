"""Test that decontamination detects benchmark items at any position without false positives."""

import numpy as np
import pytest

from dwellflow.llm.decontamination import (
    PASSAGE_WORDS,
    LeakSettings,
    drop_leaks,
    find_leaks,
)
from dwellflow.llm.simhash import MAX_VOTES, HammingIndex, RollingSimHash
from dwellflow.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    executed_plan,
    generate_text,
    sorted_rows,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [generate_text(500 + size, size) for size in (14, 23, 40, 59, 300)]


def benchmark(spark, rows):
    return create_local_df(
        spark,
        [
            row if isinstance(row, tuple) else (index, row)
            for index, row in enumerate(rows)
        ],
        "item_id bigint, text string",
    )


@pytest.mark.parametrize("radius", [0, 3, 11, 15])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=40, dtype=np.uint64)
    flip_masks = np.packbits(
        rng.random((4000, 64)) < rng.random((4000, 1)) * 0.4, axis=1
    ).view(np.uint64)[:, 0]
    queries = rng.choice(fingerprints, 4000) ^ flip_masks
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        HammingIndex(fingerprints, radius).search(queries), expected
    ) and len(expected[0])


def test_rolling_simhash_matches_per_window_reference():
    rng = np.random.default_rng(0)
    hashes = rng.integers(2**64, size=50, dtype=np.uint64)
    weights = rng.integers(1, 5, 50).astype(np.uint8)
    votes = [
        [int(weight) * (2 * (int(word_hash) >> bit & 1) - 1) for bit in range(64)]
        for word_hash, weight in zip(hashes, weights, strict=True)
    ]
    expected = [
        sum(
            1 << int(bit)
            for bit in np.flatnonzero(np.sum(votes[start : start + 9], axis=0) > 0)
        )
        for start in range(42)
    ]
    assert RollingSimHash(hashes, weights).fingerprints(9).tolist() == expected
    repeated_word_simhash = RollingSimHash(
        hashes[:1].repeat(MAX_VOTES // 4), np.full(MAX_VOTES // 4, 4, np.uint8)
    )
    assert set(repeated_word_simhash.fingerprints(30)) == {hashes[0]}


def test_finds_leaks_regardless_of_case_punctuation_and_position(spark):
    texts = [
        BENCHMARK_ITEMS[0],
        f"{generate_text(1, 33)} «{BENCHMARK_ITEMS[1].upper().replace(' ', ', ')}» {generate_text(2, 9)}",
        f"{generate_text(3, 150_000)}\n<p>{BENCHMARK_ITEMS[3]}</p>{BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[3]}",
        " ".join(BENCHMARK_ITEMS[4].split()[PASSAGE_WORDS : 2 * PASSAGE_WORDS]),
        " ".join(BENCHMARK_ITEMS[2].split()[:20]),
        " ".join(BENCHMARK_ITEMS[2].split()[20:]),
        " ".join(sorted(BENCHMARK_ITEMS[3].split())),
        *[generate_text(seed, 300) for seed in range(10, 60)],
    ]
    leaks_df = find_leaks(
        documents(spark, texts, partitions=1), benchmark(spark, BENCHMARK_ITEMS)
    )
    expected = [
        (0, 0, 0, 14),
        (1, 1, 33, 23),
        (2, 3, 150_001, 59),
        (2, 0, 150_061, 14),
        (3, 4, 0, PASSAGE_WORDS),
    ]
    assert sorted_rows(leaks_df) == sorted_rows(
        (doc_id, item_id, 1.0, start, length)
        for doc_id, item_id, start, length in expected
    )
    assert "Exchange" not in executed_plan(leaks_df)


def test_edited_copies_report_exact_jaccard_similarity(spark):
    """The benchmark is too small for any word to count as common, so all shingles have equal weight."""

    def to_trigrams(words):
        return set(zip(words, words[1:], words[2:], strict=False))

    def max_similarity(text):
        item_trigrams = to_trigrams(BENCHMARK_ITEMS[2].split())
        words = text.split()
        windows = [
            to_trigrams(words[start : start + 40]) for start in range(len(words) - 39)
        ]
        return max(
            len(item_trigrams & window) / len(item_trigrams | window)
            for window in windows
        )

    texts = [
        f"{generate_text(seed, 12)} {edited(BENCHMARK_ITEMS[2], seed % 9, seed)} {generate_text(-seed, 12)}"
        for seed in range(180)
    ]
    expected = {
        index: max_similarity(text)
        for index, text in enumerate(texts)
        if max_similarity(text) >= 0.5
    }
    docs = documents(spark, texts)
    benchmark_df = benchmark(spark, BENCHMARK_ITEMS[2:3])
    exhaustive_df = find_leaks(docs, benchmark_df, LeakSettings(radius=64)).select(
        "doc_id", "similarity"
    )
    assert dict(exhaustive_df.collect()) == pytest.approx(expected)
    detected_ids = {row.doc_id for row in find_leaks(docs, benchmark_df).collect()}
    assert detected_ids <= expected.keys() and len(detected_ids) >= 0.97 * len(expected)


def test_text_slightly_shorter_than_item_is_compared_in_full(spark):
    words = BENCHMARK_ITEMS[2].split()
    docs = documents(
        spark,
        [" ".join(words[2:]), " ".join(words[:20] + words[21:]), " ".join(words[:15])],
    )
    leaks_df = find_leaks(docs, benchmark(spark, BENCHMARK_ITEMS[2:3])).select(
        "doc_id", "similarity"
    )
    assert dict(leaks_df.collect()) == pytest.approx({0: 36 / 38, 1: 35 / 40})


def test_shared_template_is_not_flagged_regardless_of_block_size(spark):
    template = generate_text(7, 24)
    items = [f"{template} {generate_text(seed, 8)}" for seed in range(100, 140)]
    docs = documents(spark, [f"{template} {generate_text(8, 8)}", *items[:6]])
    for settings in (LeakSettings(), LeakSettings(block_passages=15)):
        leaks_df = find_leaks(docs, benchmark(spark, items), settings).select(
            "doc_id", "item_id"
        )
        assert sorted_rows(leaks_df) == [(item_id + 1, item_id) for item_id in range(6)]
        assert [
            row.doc_id
            for row in drop_leaks(docs, benchmark(spark, items), settings).collect()
        ] == [0]


def test_handles_edge_case_rows_and_benchmark_items(spark):
    benchmark_df = benchmark(
        spark,
        [
            None,
            "",
            "?!",
            (None, generate_text(1, 20)),
            (7, generate_text(2, 30)),
            (7, generate_text(2, 30)),
            (8, "one"),
        ],
    )
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    assert sorted_rows(find_leaks(docs, benchmark_df).select("doc_id", "item_id")) == [
        (4, 8),
        (5, 7),
        (5, 7),
        (None, None),
    ]
    decontaminated_df = drop_leaks(docs, benchmark_df)
    assert (
        decontaminated_df.columns == docs.columns
        and decontaminated_df.count() == len(EDGE_CASE_ROWS) - 4
    )


def test_handles_empty_inputs(spark):
    assert (
        find_leaks(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)).collect()
        == []
    )
    assert drop_leaks(
        documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)
