"""Detect exact and near-duplicate matches of benchmark items in a corpus, without shuffling the corpus."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    log2,
    pmod,
    xxhash64,
)

from dwellflow.llm.frames import (
    skew_aware_lookup,
    map_texts,
    prepare_python_tasks,
    row_key,
    unique_column_name,
)
from dwellflow.llm.ragged import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from dwellflow.llm.simhash import MAX_VOTES, HammingIndex, RollingSimHash
from dwellflow.llm.words import slice_batches, window_hashes, word_hashes
from dwellflow.operators.lineage import materialize, measure

PASSAGE_WORDS = 96
MAX_WEIGHT = 4

_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters + string.digits
)
_MATCHES_SCHEMA = "array<struct<item_id: bigint, similarity: double, first_word: bigint, n_words: bigint>>"
_VOTE_BATCH_SIZE = MAX_VOTES // MAX_WEIGHT - PASSAGE_WORDS
_SEARCH_BATCH_SIZE = 6 * _VOTE_BATCH_SIZE
_VERIFY_BATCH_SIZE = 4096
# Each shingle is encoded as a hash with its weight packed into the low bits.
_WEIGHT_BITS = 9
_SLOT_BITS = 21
# Zero-weight padding token, used when a window is longer than its text.
_PAD_HASH = 0

# (window size, window start offsets, index of the passage to compare each window with)
_CandidateWindows = tuple[int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LeakSettings:
    """Match thresholds and benchmark block size for leak detection."""

    radius: int = 15
    """Maximum Hamming distance between the 64-bit fingerprints of an item and a window."""
    shingle_words: int = 3
    min_similarity: float = 0.5
    """Minimum weighted Jaccard similarity of the shingle sets. The default tolerates one changed word in nine."""
    block_passages: int = 4096
    """Approximate number of passages per broadcast block. Each block requires one scan of the corpus."""


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the best matching window for each document and `benchmark` item (``item_id``, ``text``) it contains.

    Words are case-insensitive runs of letters and digits. A window of each item's length slides over every text.
    Windows whose SimHash is within the Hamming radius of the item's are verified using the exact weighted Jaccard
    similarity of their shingles. Words common to many items, such as those in a prompt template, are down-weighted.
    Items longer than `PASSAGE_WORDS` words are split into passages of that length with 50% overlap.

    Returns ``doc_id``, ``item_id``, ``similarity``, ``first_word`` and ``n_words``; ties go to the earliest window.
    Texts and items that are null, empty or have no words never match. A text shorter than an item, but at least half
    as long, is compared in full. Duplicate documents are each reported; duplicate items are reported once.
    """
    match_dfs = (
        docs.select("doc_id", inline(matches))
        for matches in _matches_by_block(benchmark, settings)
    )
    return reduce(DataFrame.unionByName, match_dfs)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows matched by `find_leaks`, preserving all input columns.

    The first benchmark block is applied as a filter. For later blocks, only the keys of matching rows are materialized.
    """
    first_block, *remaining_blocks = _matches_by_block(benchmark, settings)
    filtered_df = docs.filter(F.size(first_block) == 0)
    if not remaining_blocks:
        return filtered_df
    key_dfs = (
        materialize(docs.filter(F.size(matches) > 0).select(row_key().alias("key")))
        for matches in remaining_blocks
    )
    leak_keys_df = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("key")
        .agg(F.count("*").alias("n_rows"))
    )
    leak_col = unique_column_name(docs, "leak")
    return (
        skew_aware_lookup(filtered_df, row_key(), leak_keys_df, leak_col)
        .filter(isnull(leak_col))
        .drop(leak_col)
    )


def normalized_word_hashes(texts: pa.Array) -> RaggedArray:
    """Hash the words of each text, ignoring case and punctuation."""
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    normalized = pc.replace_substring_regex(casefolded, r"[^\x00-\x7f\pL\pM\pN]", " ")
    return word_hashes(RaggedArray.from_bytes(normalized), _SEPARATORS)


class WordWeights:
    """Inverse document frequency (IDF) weights over the benchmark passages, as integers from 1 to `MAX_WEIGHT`."""

    def __init__(self, common_words: dict[int, int]):
        common_words = common_words | {_PAD_HASH: 0}
        hashes = np.array(list(common_words), np.int64).view(np.uint64)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._weights = np.array(list(common_words.values()), np.uint8)[order]

    @classmethod
    def fit(cls, passages_df: DataFrame, passage_count: int) -> "WordWeights":
        """Compute IDF weights, collecting only the down-weighted words to the driver.

        Each such word appears in over an eighth of the passages, so there are fewer than 8 * `PASSAGE_WORDS` of them.
        """
        weight = floor(log2((passage_count + 2**MAX_WEIGHT) / col("count"))) + 1
        counts_df = (
            passages_df.select(explode(array_distinct("words")).alias("word"))
            .groupBy("word")
            .count()
        )
        return cls(
            dict(
                counts_df.filter(weight < MAX_WEIGHT)
                .select("word", greatest(weight - 1, lit(1)))
                .collect()
            )
        )

    def of(self, hashes: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._hashes[:-1], hashes)
        return np.where(
            self._hashes[positions] == hashes,
            self._weights[positions],
            np.uint8(MAX_WEIGHT),
        )


class PassageMatcher:
    """Matches one block of benchmark passages against texts. Indexes are built lazily in the process that uses them."""

    def __init__(
        self, passages: pa.Table, weights: WordWeights, settings: LeakSettings
    ):
        encoded_ids = (
            passages["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        self._item_ids = encoded_ids.dictionary
        self._items = encoded_ids.indices.to_numpy()
        words = passages["words"].combine_chunks()
        self._words = RaggedArray(
            words.flatten().to_numpy().view(np.uint64),
            sizes_to_offsets(words.value_lengths().to_numpy()),
        )
        self._weights, self._settings = weights, settings

    def hits(self, texts: pa.Array) -> pa.Array:
        """Return the list of matching items for each text, with the best window per item."""
        words = _pad_short_texts(normalized_word_hashes(texts))
        is_known = self._known_shingles[
            _slots(window_hashes(words, self._settings.shingle_words)[0])
        ]
        known_prefix_sums = sizes_to_offsets(is_known)
        matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for size, starts, passage_ids in _batch_candidates(
            self._promising(self._candidates(words), known_prefix_sums)
        ):
            word_indices = starts[:, None] + np.arange(size)
            similarity = self._similarity(
                words.values[word_indices],
                self._words.take(passage_ids).values.reshape(-1, size),
            )
            is_leak = similarity >= self._settings.min_similarity
            matches.append((starts[is_leak], passage_ids[is_leak], similarity[is_leak]))
        starts, passage_ids, similarity = map(
            np.concatenate, zip(*matches, strict=True)
        )

        doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
        pair_keys = doc_indices * len(self._item_ids) + self._items[passage_ids]
        order = np.lexsort((starts, -similarity, pair_keys))
        best_indices = order[run_starts(pair_keys[order])]
        fields = {
            "item_id": self._item_ids.take(self._items[passage_ids[best_indices]]),
            "similarity": similarity[best_indices],
            "first_word": starts[best_indices]
            - words.offsets[doc_indices[best_indices]],
            "n_words": self._words.sizes[passage_ids[best_indices]],
        }
        offsets = np.searchsorted(
            doc_indices[best_indices], np.arange(len(texts) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )

    @cached_property
    def _indexes(self) -> dict[int, tuple[np.ndarray, HammingIndex]]:
        """Mapping from passage length to the passages of that length and a Hamming index of their fingerprints."""
        indexes = {}
        for size in np.unique(self._words.sizes).tolist():
            passage_ids = np.flatnonzero(self._words.sizes == size)
            hashers = (
                RollingSimHash(self._words[i], self._weights.of(self._words[i]))
                for i in passage_ids
            )
            fingerprints = np.concatenate(
                [hasher.fingerprints(size) for hasher in hashers]
            )
            indexes[size] = passage_ids, HammingIndex(
                fingerprints, self._settings.radius
            )
        return indexes

    @cached_property
    def _known_shingles(self) -> np.ndarray:
        """Bitmap of the hash slots occupied by passage shingles."""
        bitmap = np.zeros(2**_SLOT_BITS, bool)
        bitmap[_slots(window_hashes(self._words, self._settings.shingle_words)[0])] = (
            True
        )
        return bitmap

    @cached_property
    def _fewest_shared(self) -> np.ndarray:
        """Lower bound on the number of full-width shingles a window must share with each passage to match it."""
        width = self._settings.shingle_words
        weights = [
            _sum_distinct_weights(self._shingles(self._words[i][None]))[0]
            for i in range(len(self._words))
        ]
        min_shared_weights = np.array(weights) * self._settings.min_similarity
        return np.floor(min_shared_weights / (width * MAX_WEIGHT)) * (
            self._words.sizes >= width
        )

    def _candidates(self, words: RaggedArray) -> Iterator[_CandidateWindows]:
        """Yield all windows whose fingerprint is within the Hamming radius of a passage fingerprint."""
        weights = self._weights.of(words.values)
        for batch_start in range(0, len(weights), _SEARCH_BATCH_SIZE):
            chunk_starts = range(
                batch_start,
                min(batch_start + _SEARCH_BATCH_SIZE, len(weights)),
                _VOTE_BATCH_SIZE,
            )
            fingerprints = {size: [] for size in self._indexes}
            for chunk in (
                slice(start, start + _VOTE_BATCH_SIZE + PASSAGE_WORDS)
                for start in chunk_starts
            ):
                hasher = RollingSimHash(words.values[chunk], weights[chunk])
                for size, parts in fingerprints.items():
                    parts.append(hasher.fingerprints(size)[:_VOTE_BATCH_SIZE])
            for size, (passage_ids, index) in self._indexes.items():
                window_indices, neighbors = index.search(
                    np.concatenate(fingerprints[size])
                )
                starts = batch_start + window_indices
                next_doc_indices = np.searchsorted(words.offsets, starts, "right")
                is_valid = starts + size <= words.offsets[next_doc_indices]
                is_valid &= (weights[starts + size - 1] > 0) | (
                    starts == words.offsets[next_doc_indices - 1]
                )
                yield size, starts[is_valid], passage_ids[neighbors[is_valid]]

    def _promising(
        self, candidates: Iterable[_CandidateWindows], known_prefix_sums: np.ndarray
    ) -> Iterator[_CandidateWindows]:
        """Prune candidates that share too few shingles with the whole block to match their paired passage."""
        for size, starts, passage_ids in candidates:
            known_counts = (
                known_prefix_sums[
                    starts + max(size - self._settings.shingle_words + 1, 0)
                ]
                - known_prefix_sums[starts]
            )
            can_match = known_counts >= self._fewest_shared[passage_ids]
            yield size, starts[can_match], passage_ids[can_match]

    def _similarity(self, windows: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """Compute the row-wise weighted Jaccard similarity between the shingle sets of two word-hash matrices."""
        left = self._shingles(windows)
        right = self._shingles(passages)
        union_weight = _sum_distinct_weights(np.hstack([left, right]))
        return (
            _sum_distinct_weights(left) + _sum_distinct_weights(right) - union_weight
        ) / union_weight

    def _shingles(self, words: np.ndarray) -> np.ndarray:
        """Pack each shingle's hash with its weight: the sum of its word weights, or zero if it includes padding."""
        row_count, size = words.shape
        width = min(size, self._settings.shingle_words)
        hashes, _ = window_hashes(
            RaggedArray(words.reshape(-1), np.arange(row_count + 1) * size), width
        )
        weights = (
            self._weights.of(words.reshape(-1)).reshape(words.shape).astype(np.uint64)
        )
        count = size - width + 1
        shingle_weights = sum(
            weights[:, shift : shift + count] for shift in range(width)
        ) * (weights[:, width - 1 :] > 0)
        return hashes.reshape(words.shape)[:, :count] << _WEIGHT_BITS | shingle_weights


def _pad_short_texts(words: RaggedArray) -> RaggedArray:
    """Pad short texts so they can be compared with passages up to twice their length."""
    pad_sizes = np.clip(PASSAGE_WORDS - words.sizes, 0, words.sizes)
    return RaggedArray(
        np.insert(words.values, words.offsets[1:].repeat(pad_sizes), _PAD_HASH),
        sizes_to_offsets(words.sizes + pad_sizes),
    )


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> (64 - _SLOT_BITS)).view(np.int64)


def _batch_candidates(
    candidates: Iterable[_CandidateWindows],
) -> Iterator[_CandidateWindows]:
    for size, starts, passage_ids in candidates:
        for batch_start in range(0, len(starts), _VERIFY_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _VERIFY_BATCH_SIZE)
            yield size, starts[batch_slice], passage_ids[batch_slice]


def _sum_distinct_weights(shingles: np.ndarray) -> np.ndarray:
    sorted_shingles = np.sort(shingles, axis=1)
    weights = (sorted_shingles & (2**_WEIGHT_BITS - 1)).view(np.int64)
    return weights[:, 0] + (
        weights[:, 1:] * (sorted_shingles[:, 1:] != sorted_shingles[:, :-1])
    ).sum(axis=1)


def _matches_by_block(benchmark: DataFrame, settings: LeakSettings) -> Iterator[Column]:
    """Broadcast each benchmark block and yield a column expression for its matches in ``text``."""
    spark = benchmark.sparkSession
    prepare_python_tasks(spark)
    items_df = benchmark.select(
        col("item_id").cast("bigint"), col("text").cast("string")
    )
    passages_df, metrics = measure(
        items_df.mapInArrow(
            _split_into_passages, "item_id bigint, words array<bigint>"
        ).distinct()
    )
    weights = WordWeights.fit(passages_df, metrics["rows"])
    block_count = max(1, -(-metrics["rows"] // settings.block_passages))
    for block in range(block_count):
        block_table = passages_df.filter(
            pmod(xxhash64("item_id", "words"), lit(block_count)) == block
        ).toArrow()
        matcher = spark.sparkContext.broadcast(
            PassageMatcher(block_table, weights, settings)
        )
        yield map_texts(
            col("text"),
            lambda texts, matcher=matcher: matcher.value.hits(texts),
            _MATCHES_SCHEMA,
        )


def _split_into_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = normalized_word_hashes(batch["text"])
        stride = PASSAGE_WORDS // 2
        max_starts = np.maximum(words.sizes - PASSAGE_WORDS, 0)
        counts = (words.sizes > 0) + -(-max_starts // stride)
        item_indices = np.repeat(np.arange(len(words)), counts)
        starts = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * stride,
            max_starts[item_indices],
        )
        passages = words.cut(
            words.offsets[item_indices] + starts,
            (words.sizes - max_starts)[item_indices],
        )
        word_lists = pa.ListArray.from_arrays(
            passages.offsets.astype(np.int32), passages.values.view(np.int64)
        )
        yield pa.record_batch(
            {"item_id": batch["item_id"].take(item_indices), "words": word_lists}
        )
