"""Test the language identifier and quality classifier for numerical correctness and held-out accuracy."""

import numpy as np
import pytest

from dwellflow.llm.byte_network import ByteNetwork
from dwellflow.llm.language_id import (
    LanguageIdentifier,
    NetworkSettings,
    _sample_windows,
)
from dwellflow.llm.quality_classifier import (
    FourierFeatures,
    KernelSettings,
    QualityClassifier,
    fit_isotonic_regression,
)
from dwellflow.llm.queries import language_predictions, quality_scores, read
from dwellflow.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    sorted_rows,
    with_clashing_columns,
)

GREEK_SYLLABLES = "κα λο μι ρεν τυ βα δορ".split()
FAST_SETTINGS = NetworkSettings(steps=60, training_windows=300)


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, (1, 3), 2, rng)
    windows = rng.integers(6, size=(5, 7)).astype(np.uint8)
    classes = rng.integers(3, size=5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), classes]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, classes), strict=True
    ):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        parameter[max_index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[max_index], abs=2e-3
        )


def test_language_id_held_out_accuracy(spark, sample_dir):
    predictions = (
        language_predictions(spark, sample_dir)
        .join(read(spark, sample_dir), "doc_id")
        .filter("held_out")
    )
    assert predictions.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.96


def test_language_prediction_uses_full_text(spark):
    rows = [(n, generate_text(n, 90), "xx", "a") for n in range(90)]
    rows += [
        (-n, generate_text(n, 90, GREEK_SYLLABLES), "el", "a") for n in range(1, 30)
    ]
    train_df = with_clashing_columns(
        documents(spark, [*rows, (None, None, "yy", None), (7, "abc", None, None)])
    )
    languages, sample = _sample_windows(train_df, FAST_SETTINGS)
    assert (
        languages == ("el", "xx")
        and len(sample) <= 300
        and 0.4 < np.mean(sample["label"]) < 0.6
    )

    texts = [
        f"{generate_text(1, 20_000)} {generate_text(2, 150_000, GREEK_SYLLABLES)}",
        generate_text(3, 4).upper(),
        None,
        "",
        "12 + 3 😀",
    ]
    predictions = (
        LanguageIdentifier.fit(train_df, FAST_SETTINGS)
        .predict(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == ["el", "xx", "und", "und", "und"]
    assert 0.8 < predictions[0].score < 0.95 and predictions[2].score == 0


def test_language_id_handles_edge_cases_and_empty_input(spark):
    edge_case_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    empty_df = documents(spark, [])
    identifier = LanguageIdentifier.fit(edge_case_df, FAST_SETTINGS)
    assert identifier.predict(edge_case_df).filter(
        "score BETWEEN 0 AND 1"
    ).count() == len(EDGE_CASE_ROWS)
    assert identifier.predict(empty_df).collect() == []
    assert sorted_rows(
        LanguageIdentifier.fit(empty_df).predict(edge_case_df)
    ) == sorted_rows((row[0], "und", 0.0) for row in EDGE_CASE_ROWS)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 4))
    features = FourierFeatures(
        np.zeros(4), np.ones(4), KernelSettings(features=20_000, bandwidth=2)
    )(points)
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8), abs=0.04
    )


def test_isotonic_regression_pools_adjacent_violators():
    knots = fit_isotonic_regression(
        [1, 2, 3, 4, 5], [0.1, 0.5, 0.75, 0.25, 0.9], [1, 1, 1, 3, 1]
    )
    assert knots == ([1, 2, 4, 5], [0.1, 0.4, 0.4, 0.9])


def test_quality_classifier_held_out_accuracy_and_brier_score(spark, sample_dir):
    scored_df = (
        quality_scores(spark, sample_dir)
        .join(read(spark, sample_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    accuracy, brier, variance = scored_df.selectExpr(
        "avg(int(predicted = quality))",
        "avg(pow(score - quality, 2))",
        "var_pop(quality)",
    ).first()
    assert accuracy >= 0.93 and brier < 0.5 * variance


def test_quality_classifier_fits_nonlinear_boundary_regardless_of_partitioning(
    spark, monkeypatch
):
    lengths = [(8, 90, 1000)[index % 3] + index % 7 for index in range(150)]
    texts = [generate_text(*seed_and_length) for seed_and_length in enumerate(lengths)]
    labels_df = labels(spark, [(doc_id, int(doc_id % 3 == 1)) for doc_id in range(120)])
    single_partition_model = QualityClassifier.fit(
        documents(spark, texts, partitions=1), labels_df
    )
    monkeypatch.setattr("dwellflow.llm.quality_classifier.SUMMED_ROWS", 15)
    multi_partition_model = QualityClassifier.fit(
        documents(spark, texts, partitions=6), labels_df
    )
    assert single_partition_model.coefficients == pytest.approx(
        multi_partition_model.coefficients, abs=1e-6
    )
    for doc_id, score in single_partition_model.predict(
        documents(spark, texts).filter("doc_id >= 120")
    ).collect():
        assert round(score) == (doc_id % 3 == 1)


def test_quality_classifier_handles_edge_cases_and_empty_input(spark):
    edge_case_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    empty_df = documents(spark, [])
    model = QualityClassifier.fit(
        edge_case_df,
        labels(spark, [(1, 0), (2, None), (None, 1), (5, 1), (5, 1), (5, 0), (99, 1)]),
    )
    assert model.predict(edge_case_df).filter("score BETWEEN 0 AND 1").count() == len(
        EDGE_CASE_ROWS
    )
    assert model.predict(empty_df).collect() == []
    assert {
        row.score
        for row in QualityClassifier.fit(empty_df, labels(spark, []))
        .predict(edge_case_df)
        .collect()
    } == {0.5}
    assert {
        row.score
        for row in QualityClassifier.fit(edge_case_df, labels(spark, [(4, 1)]))
        .predict(edge_case_df)
        .collect()
    } == {1.0}
