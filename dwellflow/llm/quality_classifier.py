"""Quality scoring with Gaussian-kernel ridge regression on document statistics, calibrated to probabilities.

The kernel is approximated with random Fourier features (Rahimi and Recht, "Random features for large-scale kernel
machines", 2007). The regression then needs only fixed-size sums over the rows, so it can train on every labelled row.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    expr,
    greatest,
    lit,
    log1p,
    pmod,
    sqrt,
    xxhash64,
)

from dwellflow.llm.frames import prepare_python_tasks
from dwellflow.llm.text_statistics import STATISTICS, text_statistics
from dwellflow.operators.lineage import measure

# Target rows per partition. Each partition's partial sums take megabytes regardless of its row count.
SUMMED_ROWS = 100_000

_PER_WORD_STATISTICS = ("n_repeat_words", "n_distinct_words", "n_top_word", "n_lines")
_PER_CHARACTER_STATISTICS = (
    "n_words",
    "n_symbols",
    "n_capitals",
    "n_digits",
    "n_stops",
    "n_marks",
)
_INPUT_DIMENSIONS = len(STATISTICS)
_FEATURE_BATCH_SIZE = 4096
# Raw scores are centred on 0 and binned over [-1.5, 1.5] for calibration.
_BINS_PER_UNIT = 100


@dataclass(frozen=True)
class KernelSettings:
    features: int = 384
    bandwidth: float = 3.5
    """Gaussian kernel bandwidth, in standard deviations of the input statistics."""
    ridge: float = 0.05
    folds: int = 4
    """Number of cross-validation folds. Calibration uses each row's out-of-fold score."""
    seed: int = 0


class FourierFeatures:
    """A random feature map whose inner products approximate the Gaussian kernel on standardised inputs."""

    def __init__(
        self, means: np.ndarray, deviations: np.ndarray, settings: KernelSettings
    ):
        rng = np.random.default_rng(settings.seed)
        directions = (
            rng.normal(size=(len(means), settings.features // 2)) / settings.bandwidth
        )
        self._means = means
        self._directions = (
            directions / np.where(deviations > 1e-9, deviations, 1)[:, None]
        )
        self.count = 2 * directions.shape[1]

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        angles = (vectors - self._means) @ self._directions
        return np.hstack([np.cos(angles), np.sin(angles)]) * (2 / self.count) ** 0.5


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality classifier. Model size depends only on the settings."""

    features: FourierFeatures
    coefficients: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels_df: DataFrame,
        settings: KernelSettings = KernelSettings(),
    ) -> Self:
        """Train on the documents labelled in `labels_df` (``doc_id``, ``quality`` 0 or 1).

        Null labels and IDs are ignored, and multiple labels for one ID are averaged. If no document is labelled, the
        model always predicts 0.5.
        """
        prepare_python_tasks(docs.sparkSession)
        targets_df = (
            labels_df.groupBy("doc_id")
            .agg(avg(col("quality").cast("double")).alias("label"))
            .dropna()
        )
        fold = pmod(xxhash64(lit(settings.seed), "point"), lit(settings.folds))
        train_df, stats = measure(
            _build_input_vectors(docs)
            .join(targets_df, "doc_id")
            .select("point", "label", fold.alias("fold")),
            share="coalesce(avg(label), 0.5)",
            means=f"array({', '.join(f'coalesce(avg(point[{dim}]), 0)' for dim in range(_INPUT_DIMENSIONS))})",
            deviations=f"array({', '.join(f'coalesce(stddev_pop(point[{dim}]), 1)' for dim in range(_INPUT_DIMENSIONS))})",
        )
        features = FourierFeatures(
            np.array(stats["means"]), np.array(stats["deviations"]), settings
        )
        centred_df = train_df.withColumn("label", col("label") - stats["share"])
        equations = _normal_equations(
            centred_df.repartition(1 + stats["rows"] // SUMMED_ROWS), features, settings
        )
        cv_coefficients = np.array(
            [
                _solve_ridge(equations.sum(axis=0) - held_out, settings.ridge)
                for held_out in equations
            ]
        )
        bins = (
            _score_histogram(train_df, features, cv_coefficients)
            if stats["rows"]
            else ([0.0], [0.5], [1])
        )
        return cls(
            features,
            _solve_ridge(equations.sum(axis=0), settings.ridge),
            *map(np.array, fit_isotonic_regression(*bins)),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1 given the full text. Null is treated as empty."""
        prepare_python_tasks(docs.sparkSession)
        return _build_input_vectors(docs).select(
            "doc_id", arrow_udf(self._scores, "double")("point").alias("score")
        )

    def _scores(self, vectors: pa.Array) -> pa.Array:
        raw_scores = np.concatenate(
            [
                feature_matrix @ self.coefficients
                for _, feature_matrix in _iter_feature_batches(self.features, vectors)
            ]
        )
        return pa.array(
            np.clip(np.interp(raw_scores, self.raw_scores, self.probabilities), 0, 1)
        )


def fit_isotonic_regression(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[list[float], list[float]]:
    """Fit a non-decreasing function to the bins' mean labels with the pool adjacent violators algorithm (PAVA).

    Bins must be sorted by ascending score. Returns the scores and fitted values of the interpolation knots.
    """
    blocks = []
    for score, label, count in zip(scores, labels, counts, strict=True):
        min_score = score
        while blocks and blocks[-1][2] >= label:
            min_score, _, prev_label, prev_count = blocks.pop()
            label = (label * count + prev_label * prev_count) / (count + prev_count)
            count += prev_count
        blocks.append((min_score, score, label, count))
    knots = {
        score: label
        for min_score, max_score, label, _ in blocks
        for score in (min_score, max_score)
    }
    return list(knots), list(knots.values())


def _build_input_vectors(docs: DataFrame) -> DataFrame:
    """Build each text's input vector: log word count and count ratios, square-rooted to spread out small values."""
    counts_df = docs.select(
        "doc_id", text_statistics(col("text")).alias("counts")
    ).select("doc_id", "counts.*")

    def sqrt_ratio(numerator_col: str, denominator_col: str) -> Column:
        return sqrt(col(numerator_col) / greatest(denominator_col, lit(1)))

    ratios = [sqrt_ratio(name, "n_words") for name in _PER_WORD_STATISTICS] + [
        sqrt_ratio(name, "word_chars") for name in _PER_CHARACTER_STATISTICS
    ]
    vector = array(log1p("n_words"), sqrt_ratio("n_dup_lines", "n_lines"), *ratios)
    return counts_df.select("doc_id", vector.alias("point"))


def _iter_feature_batches(
    features: FourierFeatures, vectors: pa.Array
) -> Iterator[tuple[slice, np.ndarray]]:
    input_matrix = vectors.flatten().to_numpy().reshape(-1, _INPUT_DIMENSIONS)
    for start in range(0, len(input_matrix), _FEATURE_BATCH_SIZE):
        row_slice = slice(start, start + _FEATURE_BATCH_SIZE)
        yield row_slice, features(input_matrix[row_slice])


def _normal_equations(
    train_df: DataFrame, features: FourierFeatures, settings: KernelSettings
) -> np.ndarray:
    """Return each fold's normal equations as the augmented matrix ``[X^T X | X^T y]``.

    Partial sums are computed per partition and combined with a tree aggregation.
    """
    shape = (settings.folds, features.count, features.count + 1)
    sums_df = train_df.mapInArrow(
        partial(_partition_sums, features, shape), "sums binary"
    )
    sums_rdd = sums_df.rdd.map(lambda row: np.frombuffer(row.sums).reshape(shape))
    return np.zeros(shape) + sums_rdd.treeAggregate(0.0, np.add, np.add, depth=3)


def _partition_sums(
    features: FourierFeatures,
    shape: tuple[int, int, int],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(shape)
    for batch in batches:
        labels = batch["label"].to_numpy()
        folds = batch["fold"].to_numpy()
        for row_slice, feature_matrix in _iter_feature_batches(
            features, batch["point"]
        ):
            augmented = np.column_stack([feature_matrix, labels[row_slice]])
            for fold, fold_sums in enumerate(sums):
                fold_rows = augmented[folds[row_slice] == fold]
                fold_sums += fold_rows[:, :-1].T @ fold_rows
    if sums.any():
        yield pa.record_batch({"sums": [sums.tobytes()]})


def _solve_ridge(equations: np.ndarray, l2_penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + l2_penalty * np.eye(len(equations)), equations[:, -1]
    )


def _score_histogram(
    train_df: DataFrame, features: FourierFeatures, cv_coefficients: np.ndarray
) -> np.ndarray:
    """Bin the out-of-fold scores and return the mean raw score, mean label and row count of each bin."""

    def score_out_of_fold(vectors: pa.Array, folds: pa.Array) -> pa.Array:
        fold_scores = np.vstack(
            [
                feature_matrix @ cv_coefficients.T
                for _, feature_matrix in _iter_feature_batches(features, vectors)
            ]
        )
        return pa.array(fold_scores[np.arange(len(folds)), folds.to_numpy()])

    scored_df = train_df.select(
        "label", arrow_udf(score_out_of_fold, "double")("point", "fold").alias("raw")
    )
    bins = scored_df.groupBy(
        expr(f"floor(least(greatest(raw, -1.5), 1.5) * {_BINS_PER_UNIT})").alias("bin")
    )
    return np.array(sorted(bins.agg(avg("raw"), avg("label"), F.count("*")).collect()))[
        :, 1:
    ].T
