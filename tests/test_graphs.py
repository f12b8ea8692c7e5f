"""Compare connected components and PageRank with brute-force reference implementations."""

from collections import defaultdict
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np

from bidhouse.operators.components import connected_components
from bidhouse.operators.pagerank import pagerank
from bidhouse.sources.scratch import release, get_checkpoint_dir
from tests.support import assert_rows, make_df, rows_of


def test_connected_components_handles_long_chain_star_and_random_edges(spark):
    rng = Random(0)
    chain_edges = list(pairwise(rng.sample(range(300), 300)))
    star_edges = [(999, leaf) for leaf in range(600, 900)]
    random_edges = [(rng.randint(300, 599), rng.randint(300, 599)) for _ in range(130)]
    edges = [*chain_edges, *star_edges, *random_edges, *star_edges[:5], (1000, 1000)]

    expected = []
    for edge in map(set, edges):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]
    actual = defaultdict(list)
    for node, component in rows_of(
        connected_components(make_df(spark, "a int, b int", edges))
    ):
        actual[component].append(node)

    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_connected_components_cleans_up_intermediate_checkpoints(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.iterdir())
    components_df = connected_components(
        make_df(spark, "a int, b int", pairwise(range(6)))
    )

    assert len({component for _, component in rows_of(components_df)}) == 1
    release(components_df)
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_pagerank_handles_duplicate_edges_dangling_nodes_and_source_nodes(spark):
    rng = Random(0)
    edges = [(rng.randrange(30), rng.randint(20, 34), 1 + i % 5) for i in range(200)]
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})

    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(7):
        scores = 0.15 / len(nodes) + 0.85 * (scores / weights.sum(axis=1)) @ weights

    edges_df = make_df(spark, "source int, target int, weight int", edges)
    assert_rows(pagerank(edges_df, iterations=7), zip(nodes, scores))
