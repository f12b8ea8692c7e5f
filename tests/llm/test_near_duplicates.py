"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from bidhouse.llm import near_duplicates
from bidhouse.llm.minhash import MinHashConfig, fewest_matches
from bidhouse.llm.near_duplicates import (
    find_near_duplicate_groups,
    drop_near_duplicates,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_text, random_words
from tests.support import assert_rows

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_dedup(texts):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    groups = list(range(len(shingle_sets)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return [
        (i, len(shingle_sets[i]), group, i == group) for i, group in enumerate(groups)
    ]


def make_near_duplicate(base_words, num_edits, rng):
    words = list(base_words)
    for i in rng.sample(range(len(base_words)), num_edits):
        words[i] = f"typo{rng.random()}"
    return " ".join(words)


def test_groups_match_brute_force(spark):
    rng, words = Random(0), random_words(1, 400)
    variants = [
        make_near_duplicate(random_words(seed, 120), n, rng)
        for seed in range(12)
        for n in range(6)
    ]
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 12)]
    at_threshold = [" ".join(random_words(99, 104)[:count]) for count in (104, 79)]
    below_threshold = [" ".join(random_words(98, 104)[:count]) for count in (104, 78)]
    normalization_cases = ["A b\tC", "a  B c\n", "a b", "É x", "é x"]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        *chain,
        *at_threshold,
        *below_threshold,
        *normalization_cases,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)

    result = find_near_duplicate_groups(make_documents(spark, enumerate(texts)))
    assert_rows(result.select(*COLUMNS), brute_force_dedup(texts))


def test_finds_all_edges_in_multi_block_buckets(spark, monkeypatch):
    """Most documents share LSH buckets, but only a few pairs meet the similarity threshold."""
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 1)
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 8)
    rng = Random(1)
    texts = [
        make_near_duplicate(random_words(0, 80), rng.choice([1, 2, 2, 3]), rng)
        for _ in range(150)
    ]
    texts += [texts[3]] * 75

    expected = brute_force_dedup(texts)
    assert 5 < sum(is_kept for *_, is_kept in expected) < 100
    result = find_near_duplicate_groups(make_documents(spark, enumerate(texts)))
    assert_rows(result.select(*COLUMNS), expected)


def test_handles_null_and_duplicate_ids(spark):
    text = random_text(0, 50)
    other_text = random_text(1, 20)
    docs = make_documents(
        spark,
        [
            (None, text),
            (1, text),
            (1, text),
            (1, other_text),
            (2, text),
            (3, other_text),
        ],
    )

    assert_rows(
        find_near_duplicate_groups(docs).select(*COLUMNS, "n_rows"),
        [(1, 46, 1, True, 3), (2, 46, 1, False, 1), (3, 16, 3, True, 1)],
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_rows(
        deduped.select("doc_id", "text"), [(None, text), (1, text), (3, other_text)]
    )


@pytest.mark.parametrize(
    "labels, partners", [([1, 1, 3], {1: [3], 2: [3], 3: []}), ([1, 1, 1], {})]
)
def test_already_connected_pairs_skip_text_comparison(labels, partners):
    config = MinHashConfig()
    (signature,) = config.signatures(
        config.shingle_sets(pa.array([random_text(0, 50)]))
    )
    base_row = {
        "tile": 0,
        "side": 0,
        "band": 0,
        "text_hash": 0,
        "signature": signature.tobytes(),
    }
    rows = [
        {**base_row, "doc_id": i, "label": label} for i, label in enumerate(labels, 1)
    ]
    ((_, doc_ids, _, _, actual_partners),) = near_duplicates._prune_candidates(
        config, pa.RecordBatch.from_pylist(rows)
    )

    assert dict(zip(doc_ids.to_pylist(), actual_partners.to_pylist())) == partners


def test_bayesian_pruning_keeps_only_similar_pairs():
    config, pairs = MinHashConfig(), np.arange(300)

    def retention_rate(overlap):
        shift = (200 - overlap) // 2
        sources = [random_words(seed, 204) for seed in pairs.tolist()]
        texts = [
            " ".join(part)
            for source in sources
            for part in (source[shift:], source[:-shift])
        ]
        signatures = config.signatures(config.shingle_sets(pa.array(texts)))
        left, _ = config.survivors(
            signatures, np.zeros(len(texts)), 2 * pairs, 2 * pairs + 1
        )
        return len(left) / len(pairs)

    assert retention_rate(150) == 1
    assert retention_rate(90) == 0


def test_pruning_bound_matches_beta_posterior():
    similarity = np.linspace(0, 1, 200_001)

    def tail_probability(matches):
        density = similarity**matches * (1 - similarity) ** (40 - matches)
        return density[similarity >= 0.75].sum() / density.sum()

    bound = fewest_matches(40, 0.75, 1e-4)
    assert tail_probability(bound - 1) < 1e-4 <= tail_probability(bound)


def test_band_count_is_derived_from_miss_probability():
    assert (
        (1 - 0.75**5) ** MinHashConfig().bands
        <= 1e-6
        < (1 - 0.75**5) ** (MinHashConfig().bands - 1)
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        MinHashConfig(miss_probability=0)
