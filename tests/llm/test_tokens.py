"""Tests that the cached tokenizer, range coder and token files reproduce the reference token IDs exactly."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from dwellflow.llm import range_coder
from dwellflow.llm.queries import FILE_TOKENIZER, PACKING_TOKENIZER
from dwellflow.llm.ragged import RaggedArray
from dwellflow.llm.token_files import (
    CorruptBlockError,
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from dwellflow.llm.tokens import Encoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    generate_text,
    sorted_rows,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\r.,'!(-aZé×ß1Σ漢😀",
    "  ",
    "\xa0",
    "\x85",
    "\u2003",
    "\u3000",
    "\u0301",
    "'s",
    "'ll",
    "word",
    "x" * 24,
]


@pytest.mark.parametrize("file_name", [FILE_TOKENIZER, PACKING_TOKENIZER])
def test_cached_piecewise_encoding_matches_full_text_encoding(file_name):
    encoder = Encoder(Path(tokenizer_path(file_name)).read_text(), slots=16)
    assert encoder._is_piecewise

    @settings(max_examples=600, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
                "".join
            ),
            max_size=6,
        )
    )
    def assert_same_ids(texts):
        actual = encoder.encode(pa.array(texts, pa.string()), 7)
        expected = encoder._whole(texts)
        assert [actual[row].tolist() for row in range(len(texts))] == [
            [*expected[row], 7] for row in range(len(texts))
        ]

    assert_same_ids()


def test_cross_word_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "new york": 1}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(";")
    assert Encoder(tokenizer.to_str(), slots=16).encode(
        pa.array(["new york;x"]), 9
    ).values.tolist() == [1, 0, 9]


@pytest.mark.parametrize(
    "count", [0, 1, 2, range_coder.LANE_LENGTH, range_coder.LANE_LENGTH + 1, 60_000]
)
@pytest.mark.parametrize("alphabet", [1, 3, range_coder.ID_LIMIT])
def test_range_coder_round_trips_random_ids(count, alphabet):
    ids = np.random.default_rng(count).integers(alphabet, size=count).astype(np.uint32)
    assert np.array_equal(range_coder.decode(range_coder.encode(ids)), ids)


@pytest.mark.parametrize("order", [0, 1, 2])
def test_range_coder_compresses_at_each_context_order(order):
    """The vocabulary has 64 IDs, but 90% of the tokens are determined by the preceding `order` tokens."""
    rng = np.random.default_rng(order)
    transitions = rng.integers(64, size=(64,) * order)
    ids = rng.integers(64, size=400_000)
    for index in np.flatnonzero(rng.random(len(ids)) < 0.9)[order:]:
        ids[index] = transitions[tuple(ids[index - order : index])]
    encoded = range_coder.encode(ids)
    assert 8 * len(encoded) / len(ids) < 1.6
    assert np.array_equal(range_coder.decode(encoded), ids)


def test_carry_propagates_through_all_ones_words():
    encoder = range_coder._RangeEncoder(lanes=1, steps=2)
    encoder._low[:] = (5 << 32) + 2**32 - 1
    encoder._shift_out(np.arange(1))
    encoder._shift_out(np.arange(1))
    encoder._carry[:] = True
    assert encoder.finish()[1].tolist() == [6, 0, 0, 0]


def test_range_coder_rejects_out_of_range_ids():
    with pytest.raises(ValueError, match="below"):
        range_coder.encode(np.array([range_coder.ID_LIMIT]))


def test_unpack_block_detects_corruption():
    block = pack_block(
        pa.array([None, 3]), RaggedArray.of([[1, 2], [9, 9, 2]], np.uint32)
    )
    assert unpack_block(block)[0].to_pylist() == [None, 3]
    # Simulate corruption by flipping one bit at each byte offset.
    flipped = [
        block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for offset in range(len(block))
    ]
    for corrupt_block in [*flipped, block[:-1], b""]:
        with pytest.raises(CorruptBlockError):
            unpack_block(corrupt_block)


def test_token_files_store_all_documents_in_id_order(spark, tmp_path, as_if_large):
    rows = EDGE_CASE_ROWS + [
        (900 - index, generate_text(index, 40), "en", "a") for index in range(200)
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        docs_df, output_dir, tokenizer_path(FILE_TOKENIZER), end_id=2, block_tokens=1000
    )
    stored = read_token_files(spark, output_dir).orderBy("start").collect()

    expected = zip(
        [row[0] for row in rows],
        reference_token_ids(FILE_TOKENIZER, [row[1] for row in rows], 2),
        strict=True,
    )
    assert sorted_rows((row.doc_id, row.ids) for row in stored) == sorted_rows(expected)
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in stored] == list(
        accumulate((len(row.ids) // 4 for row in stored[:-1]), initial=0)
    )
    assert len(list(Path(output_dir).glob("*.parquet"))) > 1
    expected_in_range = [row for row in stored if 2 <= (row.doc_id or 0) <= 750]
    assert (
        read_token_files(spark, output_dir, doc_ids=(2, 750)).orderBy("start").collect()
        == expected_in_range
    )


def test_token_files_round_trip_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path / "tokens"),
        tokenizer_path(FILE_TOKENIZER),
        end_id=2,
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
