"""Grouping genetic algorithm for bin packing (Falkenauer, 1996), for a single island.

A packing maps each item to a bin index. Genes are whole bins: crossover injects well-filled bins
from one parent into the other, removes the existing bins that contain the injected items, and
reinserts the displaced items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNPLACED = -1
MAX_INJECTED_BINS = 4
BINS_REMOVED_PER_MUTATION = 6


@dataclass(frozen=True)
class Island:
    """Evolves packings of items with the given `sizes`, none of which may exceed `capacity`."""

    sizes: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population by best-fit decreasing with increasingly noisy ordering."""
        empty_packing = np.full(len(self.sizes), UNPLACED, np.int32)
        noise = self.random.standard_normal((count, len(self.sizes)))
        weights = self.sizes * (1 + np.linspace(0, 0.1, count)[:, None] * noise)
        return [
            self._best_fit(empty_packing, order)
            for order in np.argsort(-weights, kind="stable")
        ]

    def evolve(self, population: list[np.ndarray], n_children: int) -> list[np.ndarray]:
        """Replace the worst packing with each better child and return the population best first."""
        ranked = sorted(
            ((self.cost(p), p) for p in population), key=lambda entry: entry[0]
        )
        min_bins = self.lower_bound()
        for _ in range(n_children):
            if ranked[0][0][0] == min_bins:
                break
            recipient_rank, donor_rank = self.random.integers(
                len(ranked), size=(2, 2)
            ).min(axis=1)
            child = self.crossover(ranked[recipient_rank][1], ranked[donor_rank][1])
            cost = self.cost(child)
            if all(cost != other_cost for other_cost, _ in ranked):
                insort(ranked, (cost, child), key=lambda entry: entry[0])
                ranked.pop()
        return [packing for _, packing in ranked]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost favouring fewer bins, then uneven loads, as light bins may be emptied."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def lower_bound(self) -> int:
        """Return a lower bound on the number of bins (Martello and Toth, 1990)."""
        is_large = 2 * self.sizes > self.capacity
        small_sizes = np.sort(self.sizes[~is_large])
        residuals = np.sort(self.capacity - self.sizes[is_large])
        # Small items of size k or more only fit in bins with residual capacity of at least k.
        required = np.cumsum(small_sizes[::-1])[::-1]
        available = np.append(np.cumsum(residuals[::-1])[::-1], 0)[
            residuals.searchsorted(small_sizes)
        ]
        return len(residuals) + -(
            -int((required - available).max(initial=0)) // self.capacity
        )

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Combine two packings into a child, mutating it by removing some underfilled bins."""
        donor_loads = self._fills(donor)
        residuals = self.capacity - self._fills(recipient)
        well_filled = np.flatnonzero(donor_loads >= np.median(donor_loads))
        injected_bins = self.random.choice(
            well_filled, self.random.integers(MAX_INJECTED_BINS) + 1
        )
        is_injected = np.isin(donor, injected_bins)

        is_removed = np.zeros(len(residuals), bool)
        is_removed[recipient[is_injected]] = True
        sampling_keys = residuals / self.random.standard_exponential(len(residuals))
        is_removed[np.argsort(sampling_keys)[-BINS_REMOVED_PER_MUTATION:]] = True

        child = np.where(is_removed[recipient], UNPLACED, recipient)
        child[is_injected] = donor[is_injected] + len(residuals)
        self._exchange(child)
        return self._best_fit(child, self._unplaced(child))

    def _exchange(self, packing: np.ndarray) -> None:
        """Swap displaced items in place with smaller placed ones, which are easier to reinsert."""
        residuals = self.capacity - self._fills(packing)
        placed = np.flatnonzero(packing != UNPLACED)
        placed = placed[residuals[packing[placed]] > 0]
        sizes, bins = self.sizes[placed], packing[placed]
        for item in self._unplaced(packing):
            while True:
                gain = self.sizes[item] - sizes
                new_residuals = residuals[bins] - gain
                candidates = np.flatnonzero((gain > 0) & (new_residuals >= 0))
                if not len(candidates):
                    break
                best = candidates[new_residuals[candidates].argmin()]
                packing[item], packing[placed[best]] = bins[best], UNPLACED
                residuals[bins[best]], sizes[best] = (
                    new_residuals[best],
                    self.sizes[item],
                )
                placed[best], item = item, placed[best]

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin it fits in, then renumber the bins."""
        residuals = self.capacity - self._fills(packing)
        usable = np.flatnonzero((residuals > 0) & (residuals < self.capacity))
        open_bins = sorted(zip(residuals[usable].tolist(), usable.tolist()))
        n_bins = len(residuals)
        assignments = []
        for size in self.sizes[items].tolist():
            index = bisect_left(open_bins, (size, 0))
            if index < len(open_bins):
                residual, bin_id = open_bins.pop(index)
            else:
                residual = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            if residual > size:
                insort(open_bins, (residual - size, bin_id))
            assignments.append(bin_id)
        packing = packing.copy()
        packing[items] = assignments
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]

    def _unplaced(self, packing: np.ndarray) -> np.ndarray:
        """Return the indices of unplaced items, largest first."""
        items = np.flatnonzero(packing == UNPLACED)
        return items[np.argsort(-self.sizes[items], kind="stable")]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.sizes)[1:].astype(np.int64)
