"""Test that sequence packing emits each token exactly once, fills windows and preserves the source mixture."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellflow.llm.mixture import MixtureSchedule
from dwellflow.llm.packing import assemble_sequences, pack_by_mixture
from dwellflow.llm.queries import PACKING_TOKENIZER
from dwellflow.llm.tokens import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    sorted_rows,
    with_clashing_columns,
)

MIXED_SOURCE_ROWS = [
    (index, generate_text(index, 20 + index % 90), "en", "aabc"[index % 4])
    for index in range(240)
]


def pack(docs, **options):
    return pack_by_mixture(docs, tokenizer_path(PACKING_TOKENIZER), end_id=1, **options)


def tokens_by_window(pieces) -> list[Counter]:
    windows = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (
            piece.offset == windows[piece.sequence_id].total()
            and len(piece.ids) == 4 * piece.length > 0
        )
        windows[piece.sequence_id][piece.source] += piece.length
    return [windows[sequence_id] for sequence_id in range(len(windows))]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3000), st.floats(0.01, 50)), min_size=1, max_size=9
    ),
    st.integers(1, 20),
)
def test_schedule_allocates_each_token_once_and_carries_over_deficits(queues, window):
    totals, weights = zip(*queues, strict=True)
    schedule = MixtureSchedule(totals, weights, window)
    spans = [schedule.turns(span) for span in range(schedule.span_count)]
    if spans:
        sizes = np.vstack([span.sizes for span in spans])
        cumulative_sizes = sizes.cumsum(axis=0)
        assert (
            sizes.min() >= 0
            and tuple(cumulative_sizes[-1]) == totals
            and set(sizes.sum(axis=1)[:-1]) <= {window}
        )
        assert np.array_equal(
            np.vstack([span.positions for span in spans]), cumulative_sizes - sizes
        )
        assert (
            np.abs(
                schedule._targets(cumulative_sizes.sum(axis=1)) - cumulative_sizes
            ).max()
            < 3
        )


def test_schedule_is_exact_for_trillions_of_tokens():
    totals = [10**13 + 1, 3 * 10**13 + 7, 5]
    schedule = MixtureSchedule(totals, totals, 2048)
    allocations = schedule.turns(schedule.span_count - 2)
    assert np.array_equal(
        allocations.positions[-1] + allocations.sizes[-1],
        schedule.served_before(schedule.span_count - 1),
    )
    assert np.abs(allocations.sizes - [512, 1536, 0]).max() <= 1


def test_packs_edge_case_rows_without_token_loss(spark):
    pieces = pack(with_clashing_columns(documents(spark, EDGE_CASE_ROWS))).collect()
    encoded_texts = reference_token_ids(
        PACKING_TOKENIZER, [row[1] for row in EDGE_CASE_ROWS], 1
    )
    expected, actual = Counter(), Counter()
    for row, ids in zip(EDGE_CASE_ROWS, encoded_texts, strict=True):
        expected.update(
            (row[0], len(ids) // 4, *token)
            for token in enumerate(memoryview(ids).cast("I"))
        )
    for piece in pieces:
        tokens = enumerate(memoryview(piece.ids).cast("I"), piece.start)
        actual.update((piece.doc_id, piece.doc_tokens, *token) for token in tokens)
    assert actual == expected
    assert {window.total() for window in tokens_by_window(pieces)[:-1]} == {2048}


def test_windows_match_corpus_mixture_regardless_of_partitioning(spark, as_if_large):
    pieces = pack(documents(spark, MIXED_SOURCE_ROWS), window=128).collect()
    windows = tokens_by_window(pieces)
    totals = sum(windows, Counter())
    for window in windows[:-1]:
        assert all(
            abs(window[source] - 128 * total / totals.total()) < 2
            for source, total in totals.items()
        )
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    try:
        assert sorted_rows(
            pack(documents(spark, MIXED_SOURCE_ROWS[::-1], partitions=1), window=128)
        ) == sorted_rows(pieces)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_weights_apply_until_source_is_exhausted(spark):
    windows = tokens_by_window(
        pack(
            documents(spark, MIXED_SOURCE_ROWS), window=100, weights={"b": 8}
        ).collect()
    )
    assert windows[0] == windows[70] == {"a": 10, "b": 80, "c": 10}
    assert {"a": 50, "c": 50} in windows and windows[-2] == {"a": 100}


def test_small_sources_share_a_queue(spark):
    windows = tokens_by_window(
        pack(
            documents(spark, MIXED_SOURCE_ROWS), window=100, weights={}, own_queues=1
        ).collect()
    )
    assert all(
        window["a"] == window["b"] + window["c"] == 50 for window in windows[:100]
    )


def test_assemble_sequences_concatenates_pieces_and_pads(spark):
    pieces = pack(documents(spark, MIXED_SOURCE_ROWS[:9]), window=64)
    sequences = (
        assemble_sequences(pieces, window=64, pad_id=3).orderBy("sequence_id").collect()
    )
    ids = b"".join(
        piece.ids for piece in pieces.orderBy("sequence_id", "offset").collect()
    )
    assert b"".join(row.ids for row in sequences) == ids + b"\3\0\0\0" * (
        -len(ids) // 4 % 64
    )
    assert all(
        sum(piece.length for piece in row.pieces) == row.n_tokens for row in sequences
    )


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert pack(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="positive"):
        pack(documents(spark, []), weights={"a": 0})
