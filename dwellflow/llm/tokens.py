"""Encode text to token ids using a ``tokenizers`` file and a word-level cache.

Subword tokenizers never merge across word boundaries, so a text's token ids are the concatenation of its pre-tokens'
ids. Most pre-tokens in a corpus are repeats, and a cache lookup is many times faster than re-encoding.
"""

import os
import re
import string
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dwellflow.llm.ragged import RaggedArray
from dwellflow.llm.words import sliding_uint64_view, byte_isin, mix64

MAX_TOKENIZER_BYTES = 128 * 2**20
CACHE_SLOTS = 2**21

_KEY_BYTES = 24
# Cache keys are right-padded with 0xFF, which never occurs in UTF-8, so equal keys imply equal pre-tokens.
_KEY_PADDING = (
    np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view("<u8").T.copy()
)
_SIZE_BITS = 32
# UTF-8 lead bytes of control characters and all Unicode whitespace.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_PUNCTUATION = string.punctuation.encode()
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LATIN_WORD_PATTERN = re.compile(f" ?[{_LATIN_LETTERS}]+")
_PROBE_TEXT = "It's 12,5 % of the café,  isn't it?\n\n A b.c... d.e,f.\nSo\nit (is)!\n\xa0 ΟΔΟΣ. <s> \u0301x 漢字 ends. "


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a driver-local tokenizer file to the executors. The broadcast value exposes an ``encoder``."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return spark.sparkContext.broadcast(
        _BroadcastTokenizer(Path(path).read_text(encoding="utf-8"))
    )


@dataclass
class _BroadcastTokenizer:
    definition: str

    @cached_property
    def encoder(self) -> "Encoder":
        """The worker's encoder. Its cache is shared across tasks and freed when the worker releases the broadcast."""
        return Encoder(self.definition)


class Encoder:
    """Encodes full texts without adding special tokens. Special token strings in the input are treated as plain text.

    Falls back to uncached full-text encoding if splitting a probe text into pre-tokens changes its token ids.
    """

    def __init__(self, tokenizer_json: str, slots: int = CACHE_SLOTS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._subwords = self._tokenizer.model.tokenize
        # Each cache slot stores a pre-token's key followed by a reference to its token ids in the pool.
        self._slots = np.empty((slots, _KEY_BYTES // 8 + 1), np.uint64)
        self._pool = np.empty(4 * slots, np.uint32)
        self._forget()
        self.greatest_id = max(self._tokenizer.get_vocab().values())
        self._spelling = self._latin_spelling()
        self._is_piecewise = (
            self._spelling is not None
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
            and np.array_equal(
                self._piecewise(pa.array([_PROBE_TEXT])).values,
                self._whole([_PROBE_TEXT]).values,
            )
        )

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the token ids of each text with `end_id` appended."""
        ids = (
            self._piecewise(texts)
            if self._is_piecewise
            else self._whole(texts.fill_null("").to_pylist())
        )
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )

    def _whole(self, texts: list[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return RaggedArray.of([encoding.ids for encoding in encodings], np.uint32)

    def _latin_spelling(self) -> dict[int, str] | None:
        """Build a translation table from Latin letters and the space to their form in the subword model's input.

        Returns None if preprocessing splits a Latin word or does not map it character by character.
        """

        def preprocess(text: str) -> list[str]:
            normalizer = self._tokenizer.normalizer
            pre_tokenizer = self._tokenizer.pre_tokenizer
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                [pretoken for pretoken, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer
                else []
            )

        char_map = {
            ord(character): "".join(preprocess(character))
            for character in " " + _LATIN_LETTERS
        }
        probe_word = f" {_LATIN_LETTERS}{_LATIN_LETTERS[::-1]}"
        return (
            char_map
            if preprocess(probe_word) == [probe_word.translate(char_map)]
            else None
        )

    def _piece_ids(self, pretoken: str) -> list[int]:
        """Encode one pre-token. Latin words go directly to the subword model, which is more than twice as fast."""
        if _LATIN_WORD_PATTERN.fullmatch(pretoken):
            return [
                token.id for token in self._subwords(pretoken.translate(self._spelling))
            ]
        return self._tokenizer.encode(pretoken, add_special_tokens=False).ids

    def _piecewise(self, texts: pa.Array) -> RaggedArray:
        if self._pool_size > 4 * len(self._slots):
            self._forget()
        text_bytes = RaggedArray.from_bytes(texts)
        pretokens = _pretokenise(text_bytes)
        pool_refs = self._places(pretokens).view(np.int64)
        ids = pretokens.with_values(self._pool).cut(
            pool_refs >> _SIZE_BITS, pool_refs & (2**_SIZE_BITS - 1)
        )
        return RaggedArray(
            ids.values,
            ids.offsets[np.searchsorted(pretokens.offsets, text_bytes.offsets)],
        )

    def _places(self, pretokens: RaggedArray) -> np.ndarray:
        """Return each pre-token's pool offset and length, packed into one integer. Cache misses are encoded first."""
        chunks = sliding_uint64_view(pretokens.values, _KEY_BYTES)
        key_sizes = np.minimum(pretokens.sizes, _KEY_BYTES)
        keys = [
            chunks[8 * index :][pretokens.offsets[:-1]] | padding[key_sizes]
            for index, padding in enumerate(_KEY_PADDING)
        ]
        slots = (
            mix64(keys[0] + 31 * keys[1] + 8191 * keys[2]) % len(self._slots)
        ).view(np.int64)
        *cached_keys, pool_refs = self._slots.take(slots, axis=0).T
        is_cacheable = pretokens.sizes <= _KEY_BYTES
        misses = np.flatnonzero(
            ~(
                is_cacheable
                & (cached_keys[0] == keys[0])
                & (cached_keys[1] == keys[1])
                & (cached_keys[2] == keys[2])
            )
        )

        pool_refs = pool_refs.copy()
        distinct = pretokens.take(misses).to_bytes().dictionary_encode()
        words = (
            pretoken.decode(errors="replace")
            for pretoken in distinct.dictionary.to_numpy(zero_copy_only=False)
        )
        ids = RaggedArray.of(list(map(self._piece_ids, words)), np.uint32)
        pool_refs[misses] = self._add_to_pool(ids)[distinct.indices.to_numpy()]
        cacheable_misses = misses[is_cacheable[misses]]
        self._slots[slots[cacheable_misses]] = np.column_stack(
            [column[cacheable_misses] for column in (*keys, pool_refs)]
        )
        return pool_refs

    def _add_to_pool(self, ids: RaggedArray) -> np.ndarray:
        start, self._pool_size = self._pool_size, self._pool_size + len(ids.values)
        if self._pool_size > len(self._pool):
            self._pool = np.concatenate([self._pool[:start], ids.values])
        self._pool[start : self._pool_size] = ids.values
        return (ids.offsets[:-1] + start) << _SIZE_BITS | ids.sizes

    def _forget(self) -> None:
        self._slots.fill(2**64 - 1)
        self._pool_size = 0


def _pretokenise(texts: RaggedArray) -> RaggedArray:
    """Split before a word's leading space, before its trailing punctuation, and after an isolated newline."""
    text_bytes = texts.values
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_non_space = ~byte_isin(text_bytes, _WHITESPACE_LEAD_BYTES)
    is_boundary[:-2] = (text_bytes[:-1] == ord(" ")) & is_non_space[1:]
    is_boundary[2:-1] |= (
        is_non_space[:-2] & (text_bytes[1:-1] == ord("\n")) & is_non_space[2:]
    )
    punct_indices = np.flatnonzero(byte_isin(text_bytes[2:], _PUNCTUATION)) + 2
    second_last_bytes = text_bytes[punct_indices - 2]
    last_bytes = text_bytes[punct_indices - 1]
    # UTF-8 encodes U+00C0 to U+00FF as 0xC3 followed by the code point minus 0x40.
    last_characters = np.where(
        second_last_bytes == 0xC3, last_bytes + 0x40, last_bytes * (last_bytes < 0x80)
    )
    is_boundary[punct_indices] |= byte_isin(
        last_characters, _LATIN_LETTERS.encode("latin-1")
    )
    is_boundary[texts.offsets] = True
    return RaggedArray(text_bytes, np.flatnonzero(is_boundary))
