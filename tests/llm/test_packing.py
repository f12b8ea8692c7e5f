"""Test that sequence packing preserves tokens, respects capacity and outperforms best-fit."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from bidhouse.llm import packing
from bidhouse.llm.genetic import Island
from bidhouse.llm.packing import (
    EvolutionConfig,
    split_documents,
    pack,
    build_training_sequences,
)
from bidhouse.llm.queries import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    token_ids,
    with_conflicting_columns,
)
from tests.plan_metrics import measuring
from tests.support import assert_rows, make_df


def make_triplet_sizes(n_bins):
    """Generate triplets that exactly fill `n_bins` bins of size 1000, a hard case for best-fit."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second])


def count_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for chunk in packed_df.select("sequence_id", "offset", "length").collect():
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts and end <= capacity
    return len(sequences)


def test_packed_sequences_preserve_all_tokens(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 255,
        "a " * 256,
        *(random_text(seed, seed) for seed in range(90)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    chunks_df = split_documents(
        make_documents(spark, rows), get_tokenizer_path(), 256, 0, keep_ids=True
    )
    packed_df = pack(chunks_df, 256, EvolutionConfig(pool_size=200))

    expected = []
    for doc_id, text in rows:
        ids = np.array([*token_ids(text), 0], "<u4")
        for i, chunk in enumerate(np.split(ids, range(256, len(ids), 256))):
            expected.append(
                (doc_id, i, 256 * i, len(chunk), zlib.crc32(chunk), bytes(chunk))
            )
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert count_sequences(packed_df, 256) < sum(row[3] for row in expected) / 256 + 8

    recovered = []
    for row in build_training_sequences(packed_df).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        recovered += zip(row.doc_ids, map(bytes, chunks))
    assert sorted(recovered, key=repr) == sorted(
        ((row[0], row[5]) for row in expected), key=repr
    )


def test_island_model_outperforms_best_fit_decreasing(spark):
    sizes = make_triplet_sizes(40)
    island = Island(sizes, 1000, np.random.default_rng(0))
    chunks_df = with_conflicting_columns(make_df(spark, "length long", zip(sizes)))

    assert island.cost(island.founders(1)[0])[0] >= 45
    packed_df = pack(chunks_df, 1000)
    assert count_sequences(packed_df, 1000) <= 42
    assert_rows(packed_df.select("item", "pool", "rank").distinct(), [["other"] * 3])


def test_chunks_are_shuffled_once(spark):
    chunks_df = make_df(spark, "length long", [[5]] * 2000)
    with measuring(spark) as metrics:
        assert count_sequences(pack(chunks_df, 10), 10) == 1000

    assert sum(row_count >= 2000 for row_count in metrics.rows_of("Exchange")) == 1


def test_best_packing_migrates_to_next_island():
    sizes = sorted(make_triplet_sizes(9), reverse=True)
    last_island = pa.record_batch({"pool": [1], "island": [7], "sizes": [sizes]})
    ((_, island_ids, _, _, costs),) = packing._run_epoch(
        0, 1000, EvolutionConfig(), last_island
    )

    assert island_ids == (4, *[7] * EvolutionConfig().population)
    assert costs[0] == min(costs)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_crossover_produces_valid_packings(sizes):
    island = Island(np.array(sizes), 20, np.random.default_rng(0))
    bin_loads = np.bincount(island.crossover(*island.founders(2)), sizes)

    assert 0 < bin_loads.min() and bin_loads.max() <= 20
    assert sum(sizes) / 20 <= island.lower_bound() <= len(bin_loads)


def test_oversized_chunk_raises(spark):
    with pytest.raises(PythonException, match="exceeds the capacity"):
        pack(make_df(spark, "length long", [[11]]), 10).collect()
