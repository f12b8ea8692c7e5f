"""Shingling, MinHash signatures and sequential Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Signatures store one byte per
minimum (b-bit MinHash; Li and König, 2010). Byte collisions only let more candidates through.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from bidhouse.llm.arrays import sizes_to_bounds, concat_ranges, run_bounds
from bidhouse.llm.words import hash_words

# 2**64 and 2**32 divided by the golden ratio: the standard multipliers for bit mixing.
GOLDEN_64 = np.uint64(0x9E3779B97F4A7C15)
GOLDEN_32 = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity and recall settings for near-duplicate detection.

    `miss_probability` applies at two stages. In banding, it bounds the probability that a pair
    exactly at `threshold` shares no band. In pruning, a candidate is dropped only once its
    posterior probability of reaching the threshold falls below `miss_probability` divided by the
    number of batches.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    miss_probability: float = 1e-6
    band_size: int = 5
    bands_per_batch: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold and miss_probability must lie strictly between 0 and 1"
            )

    @cached_property
    def bands(self) -> int:
        log_p_band_mismatch = math.log1p(-(self.threshold**self.band_size))
        return math.ceil(math.log(self.miss_probability) / log_p_band_mismatch)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than `shingle_words` produces a single shingle.
        """
        word_hashes, bounds = hash_words(texts)
        word_counts = np.diff(bounds)
        pad_width = self.shingle_words - 1
        # Zero-pad each text to complete short shingles and prevent shingles from spanning texts.
        starts = bounds[:-1] + pad_width * np.arange(len(word_counts))
        padded = np.zeros(
            len(word_hashes) + pad_width * (len(word_counts) + 1), np.uint64
        )
        padded[concat_ranges(starts, word_counts)] = word_hashes

        shingles = np.zeros(len(padded) - pad_width, np.uint64)
        for offset in range(self.shingle_words):
            shingles += padded[offset : offset + len(shingles)]
            shingles *= GOLDEN_64
            shingles ^= shingles >> 32
        ends = starts + np.maximum(word_counts - pad_width, word_counts > 0)
        sorted_shingles = (
            np.sort(shingles[start:end]) for start, end in zip(starts, ends)
        )
        return [hashes[run_bounds(hashes)[:-1]] for hashes in sorted_shingles]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of signature bytes per shingle set, ordered by band.

        The signature of an empty set is not meaningful.
        """
        bounds = sizes_to_bounds([len(shingles) for shingles in shingle_sets])
        non_empty = np.flatnonzero(np.diff(bounds))
        odd_hashes = np.concatenate(shingle_sets).astype(np.uint32) | 1
        starts = bounds[non_empty]
        min_hashes = np.zeros((len(self._permutations), len(shingle_sets)), np.uint32)
        for row, multiplier in zip(min_hashes, self._permutations):
            row[non_empty] = np.minimum.reduceat(odd_hashes * multiplier, starts)
        return ((min_hashes.T * GOLDEN_32) >> 24).astype(np.uint8)

    def survivors(
        self,
        signatures: np.ndarray,
        band: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate row pairs that pass the Bayesian test after every batch of bands.

        `band` holds the band in which each row collided with its candidates. Pairs that also
        share an earlier band are handled there instead, so they are emitted only once.
        """
        signatures = signatures.reshape(-1, self.bands, self.band_size)
        batch_starts = range(0, self.bands, self.bands_per_batch)
        batch_miss_prob = self.miss_probability / len(batch_starts)
        matches = np.zeros(len(left), np.int64)
        for start in batch_starts:
            end = min(start + self.bands_per_batch, self.bands)
            band_matches = (
                signatures[left, start:end] == signatures[right, start:end]
            ).sum(axis=2)
            matches += band_matches.sum(axis=1)
            collided_earlier = (band_matches == self.band_size) & (
                np.arange(start, end) < band[left, None]
            )
            keep_mask = matches >= fewest_matches(
                end * self.band_size, self.threshold, batch_miss_prob
            )
            keep_mask &= ~collided_earlier.any(axis=1)
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        return left, right

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether exact Jaccard similarity meets the threshold, using integer arithmetic."""
        n_shared = int(
            np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
        )
        numerator, denominator = self._threshold_ratio
        return denominator * n_shared >= numerator * (len(left) + len(right) - n_shared)

    @cached_property
    def _threshold_ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each of which permutes the odd 32-bit integers."""
        rng = np.random.default_rng(self.seed)
        return (
            rng.integers(1 << 32, size=self.bands * self.band_size, dtype=np.uint32) | 1
        )


@cache
def fewest_matches(compared: int, threshold: float, doubt: float) -> int:
    """Return the minimum number of matches among `compared` hashes needed to avoid pruning.

    A pair is pruned if the posterior probability of its similarity reaching `threshold` is below
    `doubt`. With a uniform prior, m matches among n hashes give the posterior
    Beta(m + 1, n - m + 1). Its mass above the threshold equals the probability of at most m
    successes in n + 1 Bernoulli trials with success probability `threshold`.
    """
    trials = compared + 1
    log_p = math.log(threshold)
    log_q = math.log1p(-threshold)
    pmf = (
        math.exp(math.log(math.comb(trials, m)) + m * log_p + (trials - m) * log_q)
        for m in range(compared)
    )
    return sum(cdf < doubt for cdf in accumulate(pmf))
