"""Multiprobe p-stable locality-sensitive hashing (LSH) for maximum inner product search.

Each hash projects a vector onto a Gaussian direction and quantises the result into slots (Datar et
al., 2004). A bucket combines one slot from each of a table's hashes. A query also probes buckets
that differ by one slot in some hashes, nearest boundaries first (Lv et al., 2007).

Vectors are mapped onto a sphere by adding a coordinate that is 0 for queries. The maximum inner
product then corresponds to the minimum distance, regardless of norm (Neyshabur and Srebro, 2015).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

MOST_HASHES, MOST_PROBES = 40, 128
# Slot width as a multiple of the typical distance from a query to its k-th neighbour.
SLOT_WIDTH = 3.0
# Generating and probing a bucket key costs about as much as scoring this many candidates.
PROBE_COST = 40


@dataclass(frozen=True)
class HashTables:
    """LSH tables. `directions` has axes (table, hash, coordinate); `shifts` and `mixers` (table, hash).

    A bucket key is the 64-bit dot product of its slot indices and `mixers`.
    """

    directions: np.ndarray
    shifts: np.ndarray
    mixers: np.ndarray
    greatest_norm: float
    probes: int = MOST_PROBES

    @classmethod
    def draw(
        cls,
        shape: tuple[int, int],
        dimensions: int,
        width: float,
        greatest_norm: float,
        seed: int,
    ) -> HashTables:
        """Generate random hash tables. `shape` is (number of tables, hashes per table)."""
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((*shape, dimensions + 1)) / width
        multipliers = rng.integers(-(2**63), 2**63, shape)
        return cls(directions, rng.random(shape), multipliers, greatest_norm)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys, with shape (vectors, tables, 1)."""
        slots = np.floor(
            self._positions(augment_vectors(vectors, self.greatest_norm))
        ).astype(np.int64)
        return np.sum(slots * self.mixers, axis=2, keepdims=True)

    def probe_sequences(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe per query and table, most likely bucket first.

        Crossing a slot boundary costs the squared distance to it. Costs are additive across hashes,
        so pruning to the cheapest combinations after each hash still gives the exact result.
        """
        positions = self._positions(augment_queries(queries))
        slots = np.floor(positions).astype(np.int64)
        keys = np.sum(slots * self.mixers, axis=2, keepdims=True)
        costs = np.zeros(keys.shape)
        for hash_idx in range(self.mixers.shape[1]):
            slot_offset = (positions - slots)[..., hash_idx, None]
            multiplier = self.mixers[:, hash_idx, None]
            costs = np.concatenate(
                [costs, costs + slot_offset**2, costs + (1 - slot_offset) ** 2], axis=2
            )
            keys = np.concatenate([keys, keys - multiplier, keys + multiplier], axis=2)
            cheapest = np.argsort(costs, axis=2, kind="stable")[..., : self.probes]
            costs, keys = (
                np.take_along_axis(values, cheapest, 2) for values in (costs, keys)
            )
        return keys

    def _positions(self, augmented: np.ndarray) -> np.ndarray:
        return np.tensordot(augmented, self.directions, axes=(1, 2)) + self.shifts


def augment_vectors(vectors: np.ndarray, greatest_norm: float) -> np.ndarray:
    scaled = vectors / greatest_norm
    extra_coordinate = np.sqrt(
        np.maximum(1 - np.sum(scaled**2, axis=-1, keepdims=True), 0)
    )
    return np.concatenate([scaled, extra_coordinate], axis=-1)


def augment_queries(queries: np.ndarray) -> np.ndarray:
    return np.pad(
        queries / np.linalg.norm(queries, axis=1, keepdims=True), [(0, 0), (0, 1)]
    )


def tune_hash_tables(
    queries: np.ndarray,
    neighbours: np.ndarray,
    corpus_sample: np.ndarray,
    *,
    n_rows: int,
    greatest_norm: float,
    n_tables: int,
    recall: float,
    seed: int,
) -> HashTables:
    """Return the lowest-cost tables that reach the target `recall` of the queries' `neighbours`.

    `neighbours` has axes (query, rank, coordinate). `corpus_sample` is drawn from all `n_rows` and
    is used to estimate how many candidates the probes return. The fallback is a single hash with
    all its probes, whose slots are wide enough for near-perfect recall.
    """
    n_queries, k, dimensions = neighbours.shape
    kth_distances = np.linalg.norm(
        augment_vectors(neighbours[:, -1], greatest_norm) - augment_queries(queries),
        axis=1,
    )
    width = SLOT_WIDTH * max(np.quantile(kth_distances, recall), 1e-3)

    trials = []
    for n_hashes in (1, *range(2, MOST_HASHES + 1, 2)):
        tables = HashTables.draw(
            (n_tables, n_hashes), dimensions, width, greatest_norm, seed
        )
        probe_keys = tables.probe_sequences(queries)
        neighbour_keys = tables.buckets(neighbours.reshape(-1, dimensions)).reshape(
            n_queries, k, -1, 1
        )
        is_hit = (neighbour_keys == probe_keys[:, None]).any(axis=2)
        cumulative_recall = np.logical_or.accumulate(is_hit, axis=2).mean(axis=(0, 1))
        if trials and cumulative_recall[-1] < recall:
            break
        n_probes = int(cumulative_recall.searchsorted(recall)) + 1
        collision_rate = _mean_collisions(
            probe_keys[..., :n_probes], tables.buckets(corpus_sample)
        )
        trials.append(
            (
                PROBE_COST * n_tables * n_probes + collision_rate * n_rows,
                n_probes,
                tables,
            )
        )
    _, n_probes, tables = min(trials, key=lambda trial: trial[0])
    return replace(tables, probes=n_probes)


def _mean_collisions(probe_keys: np.ndarray, bucket_keys: np.ndarray) -> float:
    """Return the mean number of collisions per query-vector pair, summed over all tables."""
    n_collisions = 0
    for table_probes, sorted_keys in zip(
        probe_keys.swapaxes(0, 1), np.sort(bucket_keys[..., 0].T)
    ):
        n_collisions += np.sum(
            sorted_keys.searchsorted(table_probes, "right")
            - sorted_keys.searchsorted(table_probes)
        )
    return n_collisions / len(probe_keys) / len(bucket_keys)
