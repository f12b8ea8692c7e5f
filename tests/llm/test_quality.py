"""Test the quality classifier on held-out rows. Both clean and corrupted texts are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from bidhouse.llm import kernel_ridge
from bidhouse.llm.kernel_ridge import KernelRidgeConfig, fit_isotonic_curve
from bidhouse.llm.quality import fit_quality_model, score_documents, drop_low_quality
from bidhouse.llm.text_statistics import STATISTIC_NAMES, text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows, make_df, rows_of

TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(words[:3] * 30),
    lambda words: "!! ".join(words).upper(),
]


def is_high_quality(doc_id):
    return doc_id % 4 > 0


def make_text(doc_id):
    words = random_words(doc_id, Random(doc_id).randrange(20, 400))
    return (
        " ".join(words) + "."
        if is_high_quality(doc_id)
        else TEXT_CORRUPTIONS[doc_id % 3](words)
    )


def labels(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id long, quality int", rows))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, make_text(doc_id)) for doc_id in [*range(300), 1, 1]]
    rows += [(None, "x"), (300, None)]
    valid_labels = [(doc_id, int(is_high_quality(doc_id))) for doc_id in range(301)]
    edge_case_labels = [(1, 1), (2, None), (3, 7), (None, 0), (9999, 0)]
    return fit_quality_model(
        make_documents(spark, rows), labels(spark, valid_labels + edge_case_labels)
    )


def test_drops_only_low_quality_held_out_documents(spark, model):
    held_out_ids = range(1000, 1200)
    docs_df = make_documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in held_out_ids]
    )
    filtered_df = drop_low_quality(docs_df, model, 0.7)

    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id"),
        [[doc_id] for doc_id in held_out_ids if is_high_quality(doc_id)],
    )


def test_every_row_gets_a_probability_based_only_on_text(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (3, "one")]
    scores = rows_of(score_documents(make_documents(spark, rows), model))

    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    score_by_id = dict(scores)
    assert (score_by_id[0], score_by_id[None]) == pytest.approx(
        (score_by_id[1], score_by_id[3])
    )


@pytest.mark.parametrize(
    ("known", "score"), [([], 1.0), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)]
)
def test_too_few_labels_give_a_constant_score(spark, known, score):
    docs_df = make_documents(spark, [(1, "a b"), (2, "c")])
    fitted_model = fit_quality_model(docs_df, labels(spark, known))
    assert_rows(score_documents(docs_df, fitted_model), [(1, score), (2, score)])


def test_distributed_fit_matches_direct_ridge_solution_and_is_calibrated(
    spark, monkeypatch
):
    """Positive labels are concentrated inside a circle, a boundary no linear model can learn."""
    monkeypatch.setattr(kernel_ridge, "ROWS_PER_SUM", 500)
    rng = np.random.default_rng(0)
    points = rng.uniform(-1, 1, (3000, 2))
    targets = 1.0 * (rng.random(3000) < np.where(np.hypot(*points.T) < 0.7, 0.9, 0.2))
    train_df = make_df(
        spark, "inputs array<double>, label double", zip(points.tolist(), targets)
    )
    config = KernelRidgeConfig(bandwidth=0.7)
    fitted_model = config.fit(train_df.repartition(5), 2)

    features = fitted_model.features(points)
    penalties = np.diag([config.penalty] * config.n_features + [0])
    expected_weights = np.linalg.lstsq(
        features.T @ features + penalties, features.T @ targets
    )[0]
    assert fitted_model.weights == pytest.approx(expected_weights, abs=1e-4)
    probabilities = fitted_model.probabilities(np.array([[0.1, 0.2], [0.8, -0.7]]))
    assert probabilities == pytest.approx([0.9, 0.2], abs=0.06)


def test_isotonic_fit_pools_adjacent_violators():
    knots, values = fit_isotonic_curve([(3, 1, 4), (1, 0, 2), (2, 3, 4), (4, 5, 5)])
    assert (knots.tolist(), values.tolist()) == ([1, 2, 3, 4], [0, 0.5, 0.5, 1])


def test_text_statistics_match_known_values():
    actual = dict(zip(STATISTIC_NAMES, text_statistics(pa.array(["É A a\n#1\n#1"]))[0]))
    expected = {
        "letter_share": 3 / 11,
        "capital_share": 1 / 11,
        "symbol_share": 2 / 11,
        "doubled_word_share": 2 / 5,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
