"""Gradient-boosted trees for binary classification, trained and scored with SQL expressions only.

Features are binned, and rows with identical bins are pre-aggregated once. Each tree level then
takes one aggregation: a histogram of the logistic loss gradients, whose size depends only on the
number of nodes, features and bins (Chen and Guestrin, 2016). The model is a sum of nested IFs.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidhouse.sources.scratch import materialize, release

ROOT_NODE = 1
# The pre-aggregated rows are scanned for every level of every tree, so avoid small files.
ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model. The SQL expression `margin` maps the `bins` columns to positive log-odds."""

    bins: dict[str, Column]
    margin: str

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        scored = df.withColumns(self.bins).withColumn(
            output_col, _logistic(self.margin)
        )
        return scored.drop(*self.bins)


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. Boosting stops early if a tree has no split with gain above `least_gain`."""

    n_trees: int = 12
    depth: int = 3
    n_bins: int = 64
    learning_rate: float = 0.5
    penalty: float = 1.0
    least_gain: float = 0.5

    def fit(
        self, examples: DataFrame, features: Sequence[str], label: str
    ) -> BoostedTrees:
        """Train on all rows. Features must be finite or null. Empty input gives probability 0.5."""
        min_max = [
            F.array(F.min(name), F.max(name)).cast("array<double>") for name in features
        ]
        n_rows, n_positive, *ranges = examples.agg(
            F.count("*"), F.count_if(label), *min_max
        ).first()
        bins = {
            f"_bin_{name}": self._bin(name, *bounds)
            for name, bounds in zip(features, ranges)
        }
        counts = F.count("*").alias("rows"), F.count_if(label).alias("yes")
        bin_counts = examples.withColumns(bins).groupBy(*bins).agg(*counts)
        bin_counts = materialize(bin_counts.repartition(n_rows // ROWS_PER_FILE + 1))

        margin = _format_double(math.log((n_positive + 1) / (n_rows - n_positive + 1)))
        for _ in range(self.n_trees):
            if not (tree := self._grow(bin_counts, list(bins), margin)):
                break
            margin += f" + {tree}"
        release(bin_counts)
        return BoostedTrees(bins, margin)

    def _bin(self, feature: str, low: float | None, high: float | None) -> Column:
        if low == high:
            return F.lit(0)
        bin_index = F.floor((F.col(feature) - low) / (high - low) * self.n_bins)
        return F.least(F.greatest(bin_index, F.lit(0)), F.lit(self.n_bins - 1)).cast(
            "int"
        )

    def _grow(
        self, bin_counts: DataFrame, columns: list[str], margin: str
    ) -> str | None:
        """Return the next tree as SQL, or None if it has no split. Node n has children 2n, 2n+1."""
        splits: dict[int, str] = {}
        leaf_values: dict[int, float] = {}

        def to_sql(format_leaf: Callable[[int], str], node: int = ROOT_NODE) -> str:
            if node not in splits:
                return format_leaf(node)
            return f"IF({splits[node]}, {to_sql(format_leaf, 2 * node)}, {to_sql(format_leaf, 2 * node + 1)})"

        frontier = [ROOT_NODE]
        while frontier and frontier[0] < 2**self.depth:
            assigned = bin_counts.withColumn("node", F.expr(to_sql(str))).filter(
                F.col("node").isin(frontier)
            )
            for node, histogram in self._histograms(assigned, columns, margin).items():
                left = histogram.cumsum(axis=1)
                right = left[:, -1:] - left
                gains = (
                    self._worth(left) + self._worth(right) - self._worth(left[:, -1:])
                )
                if gains.max() > self.least_gain:
                    # Pick the first tied split; the tolerance absorbs summation-order rounding.
                    column, threshold = np.argwhere(gains >= gains.max() * (1 - 1e-9))[
                        0
                    ]
                    splits[node] = f"`{columns[column]}` <= {threshold}"
                    leaf_values[2 * node] = self._step(*left[column, threshold])
                    leaf_values[2 * node + 1] = self._step(*right[column, threshold])
            frontier = [
                2 * node + side
                for node in frontier
                if node in splits
                for side in (0, 1)
            ]
        return (
            to_sql(lambda node: _format_double(leaf_values[node])) if splits else None
        )

    def _histograms(
        self, bin_counts: DataFrame, columns: list[str], margin: str
    ) -> dict:
        """Return each node's gradient and Hessian sums by column and bin."""
        probability = F.col("chance")
        sums = (
            bin_counts.withColumn("chance", _logistic(margin))
            .select("*", F.posexplode(F.array(*columns)).alias("column", "bin"))
            .groupBy("node", "column", "bin")
            .agg(
                F.sum(probability * F.col("rows") - F.col("yes")),
                F.sum(probability * (1 - probability) * F.col("rows")),
            )
        )
        histograms = defaultdict(lambda: np.zeros((len(columns), self.n_bins, 2)))
        for node, column, bin_index, *grad_hess in sums.coalesce(1).collect():
            histograms[node][column, bin_index] = grad_hess
        return histograms

    def _worth(self, grad_hess: np.ndarray) -> np.ndarray:
        return grad_hess[..., 0] ** 2 / (grad_hess[..., 1] + self.penalty) / 2

    def _step(self, gradient: float, hessian: float) -> float:
        return -self.learning_rate * gradient / (hessian + self.penalty)


def _format_double(value: float) -> str:
    return f"{value:.9e}"


def _logistic(margin: str) -> Column:
    return 1 / (1 + F.exp(-F.expr(margin)))
