"""Per-text statistics used by the quality rules and the quality classifier."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from dwellflow.llm.frames import map_texts
from dwellflow.llm.ragged import RaggedArray, run_starts
from dwellflow.llm.words import WHITESPACE, byte_isin, mix64, window_hashes, word_hashes

REPEAT_NGRAM_SIZE = 3

STATISTICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of three that occur more than once",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_capitals": "letters A-Z",
    "n_digits": "digits 0-9",
    "n_stops": "full stops and commas",
    "n_marks": "other ASCII punctuation",
}

_BYTES_BY_STATISTIC = {
    "n_marks": string.punctuation.encode(),
    "n_symbols": b"#*$%&|<>",
    "n_stops": b".,",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "spaces_and_continuations": WHITESPACE + bytes(range(0x80, 0xC0)),
}
# If a byte is listed in multiple classes, the last class takes precedence.
_BYTE_TO_CLASS = {
    byte: index
    for index, members in enumerate(_BYTES_BY_STATISTIC.values())
    for byte in members
}
_BYTE_CLASSES = np.array(
    [_BYTE_TO_CLASS.get(byte, len(_BYTES_BY_STATISTIC)) for byte in range(256)]
)


def text_statistics(text: Column) -> Column:
    """Return a struct of the bigint counts listed in `STATISTICS`. All counts are 0 for null text."""
    return map_texts(
        text, count_texts, ", ".join(f"{name} bigint" for name in STATISTICS)
    )


def count_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the `STATISTICS` counts for each text. Words and lines are compared by their 64-bit hashes."""
    text_bytes = RaggedArray.from_bytes(texts)
    words = word_hashes(text_bytes)
    lines = _non_blank_line_hashes(text_bytes)
    class_count = len(_BYTES_BY_STATISTIC) + 1
    histogram = np.bincount(
        text_bytes.owners * class_count + _BYTE_CLASSES[text_bytes.values],
        minlength=len(text_bytes) * class_count,
    )
    counts = dict(
        zip(_BYTES_BY_STATISTIC, histogram.reshape(-1, class_count).T, strict=False)
    )
    counts["word_chars"] = text_bytes.sizes - counts.pop("spaces_and_continuations")

    group_starts = run_starts(_salt_hashes_by_text(words.sorted()))
    top_word_counts = np.zeros(len(words), np.int64)
    np.maximum.at(
        top_word_counts,
        words.owners[group_starts],
        np.diff(group_starts, append=len(words.values)),
    )
    counts |= {
        "n_words": words.sizes,
        "n_dup_lines": lines.sizes - lines.distinct().sizes,
        "n_repeat_words": words.with_values(_is_in_repeated_ngram(words)).sums(),
        "n_lines": lines.sizes,
        "n_distinct_words": np.bincount(
            words.owners[group_starts], minlength=len(words)
        ),
        "n_top_word": top_word_counts,
    }
    return pa.record_batch(
        {name: counts[name] for name in STATISTICS}
    ).to_struct_array()


def _salt_hashes_by_text(hashes: RaggedArray) -> np.ndarray:
    """Add a per-text salt so that equal hashes from different texts no longer match."""
    return hashes.values + mix64(np.arange(len(hashes), dtype=np.uint64)).repeat(
        hashes.sizes
    )


def _non_blank_line_hashes(text_bytes: RaggedArray) -> RaggedArray:
    is_line_start = np.zeros(len(text_bytes.values) + 1, bool)
    is_line_start[1:] = is_newline = text_bytes.values == ord("\n")
    is_line_start[text_bytes.offsets] = True
    starts = np.flatnonzero(is_line_start[:-1] & ~is_newline)
    return word_hashes(text_bytes, b"\n").keep(
        ~np.logical_and.reduceat(byte_isin(text_bytes.values, WHITESPACE), starts)
    )


def _is_in_repeated_ngram(words: RaggedArray) -> np.ndarray:
    hashes, is_full_window = window_hashes(words, REPEAT_NGRAM_SIZE)
    starts = np.flatnonzero(is_full_window)
    ngram_hashes = _salt_hashes_by_text(words.with_values(hashes))[starts]
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeated_starts = starts[
        np.concatenate([order[duplicate_indices], order[duplicate_indices + 1]])
    ]
    is_covered = np.zeros(len(hashes), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return is_covered
