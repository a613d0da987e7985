"""Document-level language identification with a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, length

from dwellflow.llm.byte_network import ByteNetwork
from dwellflow.llm.frames import map_texts, prepare_python_tasks
from dwellflow.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges
from dwellflow.session import create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 2048


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters."""

    training_windows: int = 60_000
    """Maximum number of windows in the training sample, split roughly evenly across languages."""
    window_bytes: int = 64
    widths: tuple[int, ...] = (1, 2, 3, 4)
    filters_per_width: int = 16
    steps: int = 800
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier. Model size depends only on the settings and the number of languages."""

    languages: tuple[str, ...]
    network: ByteNetwork
    window_bytes: int

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, settings: NetworkSettings = NetworkSettings()
    ) -> "LanguageIdentifier":
        """Train on the ``text`` and ``lang`` columns, using windows hash-sampled from anywhere in the texts.

        Rows with a null language or no letters are ignored. If no rows remain, the model always predicts ``und``.
        """
        languages, sample = _sample_windows(labelled_df, settings)
        rng = np.random.default_rng(settings.seed)
        network = ByteNetwork(
            len(languages), settings.widths, settings.filters_per_width, rng
        )
        if len(sample):
            windows, byte_counts = _split_into_windows(
                sample["window"].combine_chunks(), settings.window_bytes
            )
            network.train(
                windows[byte_counts.offsets[:-1]],
                sample["label"].to_numpy(),
                settings.steps,
                rng,
            )
        return cls(languages, network, settings.window_bytes)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, predicted from the text only.

        Texts of any length are split into windows, and ``score`` is the language's byte-weighted mean probability.
        Ties are broken alphabetically. Null texts and texts with no letters get ``und`` with a score of 0.
        """
        prepare_python_tasks(docs.sparkSession)
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        prediction = map_texts(
            col("text"),
            lambda texts: model_bc.value.identify(texts),
            "lang_pred string, score double",
        )
        return docs.select("doc_id", prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and score for each text."""
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            windows, byte_counts = _split_into_windows(texts, self.window_bytes)
            np.add.at(
                scores[:, 1:],
                byte_counts.owners,
                self.network.probabilities(windows) * byte_counts.values[:, None],
            )
            has_letter = (
                pc.match_substring_regex(texts, r"\pL")
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            scores *= (has_letter / np.maximum(byte_counts.sums(), 1))[:, None]
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        return pa.record_batch(
            {"lang_pred": predictions, "score": np.minimum(scores.max(axis=1), 1)}
        ).to_struct_array()


def _split_into_windows(
    texts: pa.Array, window_size: int
) -> tuple[np.ndarray, RaggedArray]:
    """Return the lowercased texts as zero-padded byte windows, plus the unpadded window lengths grouped by text."""
    text_bytes = RaggedArray.from_bytes(pc.utf8_lower(texts))
    window_counts = -(-text_bytes.sizes // window_size)
    offsets = sizes_to_offsets(window_counts)
    windows = np.zeros((offsets[-1], window_size), np.uint8)
    windows.reshape(-1)[
        concat_ranges(offsets[:-1] * window_size, text_bytes.sizes)
    ] = text_bytes.values
    remaining = (
        text_bytes.sizes.repeat(window_counts)
        - concat_ranges(np.zeros_like(window_counts), window_counts) * window_size
    )
    return windows, RaggedArray(np.minimum(remaining, window_size), offsets)


def _sample_windows(
    labelled_df: DataFrame, settings: NetworkSettings
) -> tuple[tuple[str, ...], pa.Table]:
    """Return the sorted languages and a stratified sample of windows, with the language index as ``label``."""
    window_size = settings.window_bytes
    docs = labelled_df.select(
        "doc_id", col("lang").cast("string"), col("text").cast("string")
    )
    docs = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    docs = docs.withColumn("windows", ceil(length("text") / window_size).cast("int"))
    window_counts = (
        docs.groupBy("lang").sum("windows").orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(window_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    windows_per_lang = settings.training_windows / max(len(window_counts), 1)
    sampling_rates = [
        (label, lang, windows_per_lang / count)
        for label, (lang, count) in enumerate(window_counts)
    ]

    rank_expr = f"shiftrightunsigned(xxhash64({settings.seed}, doc_id, windows, place), 11) / {2**53}D / rate"
    indices_expr = f"filter(sequence(0, windows - 1), place -> {rank_expr} < 1)"
    window_expr = f"substr(text, place * {window_size} + 1, {window_size})"
    sample_df = (
        docs.join(
            broadcast(
                create_local_df(
                    docs.sparkSession,
                    sampling_rates,
                    "label int, lang string, rate double",
                )
            ),
            "lang",
        )
        .selectExpr(
            "label",
            f"inline(transform({indices_expr}, place -> struct({rank_expr} AS rank, {window_expr} AS window)))",
        )
        .orderBy("rank", "label", "window")
        .limit(settings.training_windows)
    )
    return tuple(lang for lang, _ in window_counts), sample_df.toArrow()
