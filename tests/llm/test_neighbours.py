"""Compare LSH nearest-neighbour search with brute force on random vectors."""

import math
from itertools import product

import numpy as np
import pytest

from bidhouse.llm.neighbours import (
    SearchConfig,
    measure_recall,
    find_nearest_neighbours,
)
from bidhouse.llm.pstable import HashTables, augment_queries
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows, make_df, rows_of


def make_embeddings(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<float>", rows).repartition(3)
    )


def exact_neighbours(vectors, query_id, k):
    scores = [math.fsum(vectors[query_id] * vector) for vector in vectors]
    ranked = sorted(
        (-score, vec_id) for vec_id, score in enumerate(scores) if vec_id != query_id
    )
    return {vec_id: -neg_score for neg_score, vec_id in ranked[:k]}


@pytest.mark.parametrize("shape", ["uneven norms", "clusters", "a third are copies"])
def test_recall_is_high_and_scores_are_exact(spark, shape):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1500, 24))
    if shape == "uneven norms":
        vectors *= rng.lognormal(0, 0.7, (1500, 1))
    elif shape == "clusters":
        vectors += 6 * vectors[rng.integers(15, size=1500)]
    else:
        vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(np.float64)
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    neighbours_df = find_nearest_neighbours(
        embeddings_df, queries_df, SearchConfig(block_rows=200, sample_queries=40)
    )
    result = sorted(rows_of(neighbours_df))

    hits = 0
    for query_id in range(0, 1500, 20):
        matches = [row[1:] for row in result if row[0] == query_id]
        assert [rank for rank, _, _ in matches] == list(range(1, 21))
        assert matches == sorted(matches, key=lambda row: (-row[2], row[1]))
        assert all(
            score == pytest.approx(vectors[query_id] @ vectors[vec_id])
            for _, vec_id, score in matches
        )
        hits += len(
            {vec_id for _, vec_id, _ in matches}
            & exact_neighbours(vectors, query_id, 20).keys()
        )
    assert hits / 1500 >= 0.9
    assert measure_recall(
        neighbours_df, embeddings_df, queries_df, 20
    ) == pytest.approx(hits / 1500)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [1, 1, 1],
    ]
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [-1, 0]),
        (2, [2, 5]),
        (3, [2, -5]),
        (3, [1, 9]),
    ]
    embeddings_df = make_embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9, 9])]
    )

    assert_rows(
        find_nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
        ),
        [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)],
    )


def test_buckets_are_probed_in_distance_order():
    tables = HashTables.draw((1, 5), dimensions=3, width=1.0, greatest_norm=1.0, seed=0)
    query = np.array([[0.3, -0.4, 0.2]])
    slots, slot_offsets = np.divmod(
        tables.directions[0] @ augment_queries(query)[0] + tables.shifts[0], 1
    )

    def probe_distance(steps):
        return sum(
            {-1: offset, 0: 0, 1: 1 - offset}[step] ** 2
            for step, offset in zip(steps, slot_offsets)
        )

    perturbations = np.array(
        sorted(product([-1, 0, 1], repeat=5), key=probe_distance)[: tables.probes]
    )
    expected = (slots.astype(np.int64) + perturbations) @ tables.mixers[0]
    assert tables.probe_sequences(query)[0, 0].tolist() == expected.tolist()
