"""A calibrated Gaussian-kernel classifier whose model size is independent of the training set.

The kernel is approximated with random Fourier features (Rahimi and Recht, 2007). Each partition
computes partial sums of the ridge regression's normal equations, which are aggregated and solved
once. Isotonic regression then maps scores to probabilities. It is fitted on leave-one-out scores,
which have a closed form for ridge regression, so no holdout set is needed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidhouse.llm.arrays import to_matrix
from bidhouse.llm.tasks import Batches, Outputs, map_batches

ROWS_PER_SUM = 20_000
# The ridge targets are 0 and 1. For calibration, scores are clipped to this range and binned.
LOWEST_SCORE = -0.5
HIGHEST_SCORE = 1.5
STEPS_PER_UNIT = 256


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel.

    The last feature is a constant 1 for the intercept.
    """

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, length_scales: np.ndarray, size: int, seed: int
    ) -> FourierFeatures:
        samples = np.random.default_rng(seed).standard_normal((len(centre), size // 2))
        return cls(centre, samples / length_scales[:, None])

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        angles = (inputs - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(inputs))])


@dataclass(frozen=True)
class KernelClassifier:
    """Ridge weights on Fourier features, with a monotonic score-to-probability calibration."""

    features: FourierFeatures
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return np.interp(self.features(inputs) @ self.weights, *self.curve)


@dataclass(frozen=True)
class KernelRidgeConfig:
    """Training hyperparameters.

    The kernel length scale is `bandwidth` times the spread of the standardised rows.
    """

    n_features: int = 256
    bandwidth: float = 1.5
    penalty: float = 0.3
    seed: int = 0

    def fit(self, train_df: DataFrame, width: int) -> KernelClassifier:
        """Fit on all rows, using columns `inputs` (arrays of length `width`) and `label` (0 or 1).

        `train_df` is scanned three times. If it is empty, the predicted probability is always 1.
        """
        input_cols = [F.col("inputs")[i] for i in range(width)]
        n_rows, means, stddevs = train_df.agg(
            F.count("*"),
            F.array(*(F.zeroifnull(F.avg(column)) for column in input_cols)),
            F.array(*(F.zeroifnull(F.stddev_pop(column)) for column in input_cols)),
        ).first()
        # Constant inputs get an infinite length scale so that they have no effect.
        length_scales = (
            np.where(np.array(stddevs) > 1e-9, stddevs, np.inf)
            * self.bandwidth
            * width**0.5
        )
        features = FourierFeatures.draw(
            np.array(means), length_scales, self.n_features, self.seed
        )
        size = features(np.zeros((0, width))).shape[1]

        train_df = train_df.coalesce(n_rows // ROWS_PER_SUM + 1)
        gram, moments = _build_normal_equations(train_df, features, size)
        penalties = np.diag([self.penalty] * (size - 1) + [1e-6])
        # Avoid `inv`: it can hang in threaded OpenBLAS after a fork, such as when Spark starts.
        inverse = np.linalg.pinv(gram + penalties, hermitian=True)
        weights = inverse @ moments
        score_bins = _leave_one_out_scores(train_df, features, inverse, weights)
        return KernelClassifier(
            features, weights, fit_isotonic_curve(score_bins or [(0.0, 1, 1)])
        )


def fit_isotonic_curve(
    steps: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool-adjacent-violators on (score, label sum, row count) bins and return the knots."""
    pools: list[tuple[float, float, float, int]] = []
    for score, positives, n_rows in sorted(steps):
        min_score = score
        while pools and pools[-1][2] * n_rows >= positives * pools[-1][3]:
            min_score, _, prev_positives, prev_n_rows = pools.pop()
            positives, n_rows = positives + prev_positives, n_rows + prev_n_rows
        pools.append((min_score, score, positives, n_rows))
    knots = {
        bound: positives / n_rows
        for *bounds, positives, n_rows in pools
        for bound in bounds
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def _build_normal_equations(
    train_df: DataFrame, features: FourierFeatures, size: int
) -> tuple[np.ndarray, np.ndarray]:
    def sum_partition(batches: Batches) -> Outputs:
        total = np.zeros((size, size + 1))
        for batch in batches:
            design_matrix = features(to_matrix(batch["inputs"], len(features.centre)))
            total += design_matrix.T @ np.column_stack(
                [design_matrix, batch["label"].to_numpy()]
            )
        yield np.arange(total.size), total.ravel()

    partial_sums = map_batches(train_df, sum_partition, "cell long, value double")
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    equations = np.zeros((size, size + 1))
    equations.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return equations[:, :-1], equations[:, -1]


def _leave_one_out_scores(
    train_df: DataFrame,
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Bin rows by leave-one-out score and return (score, label sum, row count) for each bin."""

    def score_batches(batches: Batches) -> Outputs:
        for batch in batches:
            design_matrix = features(to_matrix(batch["inputs"], len(features.centre)))
            labels = batch["label"].to_numpy()
            leverage = np.sum(design_matrix @ inverse * design_matrix, axis=1)
            loo_scores = (design_matrix @ weights - leverage * labels) / (1 - leverage)
            yield loo_scores.clip(LOWEST_SCORE, HIGHEST_SCORE), labels

    score_bin = F.round(F.col("score") * STEPS_PER_UNIT) / STEPS_PER_UNIT
    scores = map_batches(train_df, score_batches, "score double, label double")
    return [
        tuple(row)
        for row in scores.groupBy(score_bin).agg(F.sum("label"), F.count("*")).collect()
    ]
