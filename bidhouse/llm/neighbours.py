"""Approximate nearest neighbours by inner product, through multiprobe p-stable hash tables.

The buckets of each table are dealt into *cells* of about one block of rows. A vector goes to its
cell in every table, and a query only to the cells that hold a bucket which it probes. There it is
scored exactly against the members of those buckets. A cell that is too full, say with copies of one
vector, is cut into blocks. What the tables find is then merged and ranked.

The number of hashes and of probes is fitted on a bounded sample of the queries, whose true
neighbours among all rows are found by brute force.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidhouse.llm.arrays import to_list_array, to_matrix, concat_ranges, run_bounds
from bidhouse.llm.pstable import HashTables, tune_hash_tables
from bidhouse.llm.tasks import Batches, Outputs, iter_groups, map_batches, map_groups
from bidhouse.operators.joins import skew_join
from bidhouse.sources.scratch import materialize

# A query's best candidates from one cell or partition travel as one row.
SHORTLIST_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
ROWS_PER_BATCH = 512
SCORES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class SearchConfig:
    """The `k` nearest are sought, of which the share `recall` should be found.

    The tables are fitted on at most `sample_queries` queries and `sample_rows` rows.
    """

    k: int = 20
    recall: float = 0.96
    n_tables: int = 12
    sample_queries: int = 128
    sample_rows: int = 2048
    block_rows: int = 16_384
    seed: int = 0


def find_nearest_neighbours(
    rows: DataFrame, queries: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Each query's nearest rows: `query_id`, `rank` from 1, `vec_id` and the exact `score`.

    Both frames have `vec_id` and `embedding`; other columns are ignored. A query never finds the
    row of its own id, ties go to the smaller id, and `k` are returned if there are as many.
    These take no part: rows without an id, and vectors that are null or zero, hold a null or
    non-finite number, or differ in length from most rows. Of rows that share an id, the greatest
    vector counts. Without rows or queries the result is empty.
    """
    rows, queries, (dimensions, n_rows, greatest_norm) = _prepare_vectors(rows, queries)
    trial_ids, trials = _sample_vectors(queries, search.sample_queries, dimensions)
    if n_rows > search.k + 1 and len(trials):
        tables = tune_hash_tables(
            trials,
            _find_exact_neighbours(rows, trial_ids, trials, search.k),
            _sample_vectors(rows, search.sample_rows, dimensions)[1],
            n_rows=n_rows,
            greatest_norm=greatest_norm,
            n_tables=search.n_tables,
            recall=search.recall,
            seed=search.seed,
        )
    else:
        tables = HashTables.draw((1, 0), dimensions, 1.0, greatest_norm, search.seed)

    n_cells = math.ceil(2 * n_rows / search.block_rows) or 1
    residents = _assign_cells(rows, tables.buckets, dimensions, n_cells, is_query=False)
    visitors = _assign_cells(
        queries, tables.probe_sequences, dimensions, n_cells, is_query=True
    )
    visits = (
        materialize(residents.union(visitors))
        .select("*", F.inline("cells"))
        .drop("cells")
    )
    score = partial(_score_tiles, dimensions, search.k)
    found = map_groups(
        _assign_tiles(visits, search.block_rows),
        "tile",
        ["is_query"],
        score,
        SHORTLIST_SCHEMA,
    )
    return _merge_shortlists(
        found.union(_score_fallback_candidates(rows, queries, dimensions, search.k)),
        search.k,
    )


def measure_recall(
    found: DataFrame,
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    sample_queries: int = 1000,
) -> float:
    """The share of the true `k` nearest that is in `found`, by brute force for sampled queries."""
    rows, queries, (dimensions, _, _) = _prepare_vectors(rows, queries)
    truth = _brute_force_search(
        rows, *_sample_vectors(queries, sample_queries, dimensions, seed=1), k
    )
    hits = truth.join(found.withColumn("hit", F.lit(1)), ["query_id", "vec_id"], "left")
    return hits.agg(F.ifnull(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


class _TopKAccumulator:
    """Gathers scored candidates, and keeps each query's `k` best distinct ones."""

    def __init__(self, k: int) -> None:
        self._k = k
        self._parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._unsorted = 0

    def add(
        self, query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        self._parts.append((query_ids, vec_ids, scores))
        self._unsorted += len(scores)
        if self._unsorted > SCORES_PER_BATCH + len(self._parts[0][0]):
            self._reduce()

    def compare(
        self, queries: tuple, candidates: tuple, floors: np.ndarray
    ) -> np.ndarray:
        """Score (ids, vectors) with each other. Return the scores to beat, raised from `floors`."""
        (query_ids, left), (vec_ids, right) = queries, candidates
        # Unlike a matrix product, this sums in one order wherever a vector stands: copies tie.
        scores = np.einsum("qd,cd->qc", left, right)
        is_own = query_ids[:, None] == vec_ids
        scores[is_own] = -np.inf
        if len(vec_ids) > self._k:
            floors = np.maximum(floors, np.partition(scores, -self._k)[:, -self._k])
        query, candidate = np.nonzero((scores >= floors[:, None]) & ~is_own)
        self.add(query_ids[query], vec_ids[candidate], scores[query, candidate])
        return floors

    def shortlists(self) -> tuple:
        query_ids, vec_ids, scores = self._reduce()
        bounds = run_bounds(query_ids)
        return (
            query_ids[bounds[:-1]],
            to_list_array(vec_ids, bounds),
            to_list_array(scores, bounds),
        )

    def _reduce(self) -> tuple:
        query_ids, vec_ids, scores = map(np.concatenate, zip(*self._parts))
        order = np.lexsort((vec_ids, -scores, query_ids))
        order = order[
            np.union1d(run_bounds(query_ids[order]), run_bounds(vec_ids[order]))[:-1]
        ]
        bounds = run_bounds(query_ids[order])
        order = order[concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), self._k))]
        self._parts, self._unsorted = [
            (query_ids[order], vec_ids[order], scores[order])
        ], 0
        return self._parts[0]


def _prepare_vectors(
    rows: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame, tuple]:
    """The vectors that take part, and the rows' dimensions, number and greatest norm."""
    rows = materialize(_select_valid_vectors(rows))
    queries = materialize(_select_valid_vectors(queries))
    length = F.size("embedding").alias("length")
    shapes = rows.groupBy(length).agg(F.count("*").alias("n"), F.max(_l2_norm()))
    shape = shapes.orderBy(F.desc("n"), "length").first() or (1, 0, 1.0)
    return (
        rows.filter(length == shape[0]),
        queries.filter(length == shape[0]),
        tuple(shape),
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    # NaN is greater than infinity here, and a null component makes the norm null.
    sound = vectors.filter(_l2_norm().between(math.ulp(0), math.nextafter(math.inf, 0)))
    by_id = sound.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.max("embedding").alias("embedding")).dropna()


def _l2_norm() -> Column:
    return F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(x, 2))
    )


def _batch_to_numpy(
    rows: pa.RecordBatch, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), to_matrix(rows["embedding"], dimensions)


def _sample_vectors(
    rows: DataFrame, size: int, dimensions: int, seed: int = 0
) -> tuple:
    return _take_vectors(
        rows.orderBy(F.xxhash64("vec_id", F.lit(seed))), size, dimensions
    )


def _take_vectors(
    rows: DataFrame, size: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    chosen = sorted(rows.take(size))
    vectors = np.array([row.embedding for row in chosen], np.float64).reshape(
        -1, dimensions
    )
    return np.array([row.vec_id for row in chosen], np.int64), vectors


def _brute_force_search(
    rows: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> DataFrame:
    def scan(batches: Batches) -> Outputs:
        best = _TopKAccumulator(k)
        floors = np.full(len(queries), -np.inf)
        for block in _slice_batches(batches):
            floors = best.compare(
                (query_ids, queries), _batch_to_numpy(block, queries.shape[1]), floors
            )
        yield best.shortlists()

    return _merge_shortlists(map_batches(rows, scan, SHORTLIST_SCHEMA), k)


def _score_fallback_candidates(
    rows: DataFrame, queries: DataFrame, dimensions: int, k: int
) -> DataFrame:
    """Every query's scores with the longest vectors, which fill its list if its buckets do not."""
    longest = _take_vectors(
        rows.orderBy(F.desc(_l2_norm()), "vec_id"), k + 1, dimensions
    )

    def score(batches: Batches) -> Outputs:
        for block in _slice_batches(batches):
            best = _TopKAccumulator(k)
            best.compare(
                _batch_to_numpy(block, dimensions),
                longest,
                np.full(len(block), -np.inf),
            )
            yield best.shortlists()

    return map_batches(queries, score, SHORTLIST_SCHEMA)


def _find_exact_neighbours(
    rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int
) -> np.ndarray:
    """The vectors of the sampled queries' `k` nearest rows, by query and rank."""
    nearest = rows.join(
        F.broadcast(materialize(_brute_force_search(rows, ids, queries, k))), "vec_id"
    )
    in_order = sorted(nearest.select("query_id", "rank", "embedding").collect())
    return np.array([row.embedding for row in in_order]).reshape(len(queries), k, -1)


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            batch.slice(at, ROWS_PER_BATCH)
            for at in range(0, len(batch), ROWS_PER_BATCH)
        )


def _assign_cells(
    rows: DataFrame, keys_of: Callable, dimensions: int, n_cells: int, is_query: bool
) -> DataFrame:
    """Each vector with the `cells` that it goes to, and its buckets in each."""

    def assign(batches: Batches) -> Outputs:
        for block in _slice_batches(batches):
            keys = keys_of(_batch_to_numpy(block, dimensions)[1])
            all_cells = keys.shape[1] * n_cells
            # Numbering the cells anew for each vector lets one sort group by both.
            first_cells = np.arange(0, len(block) * all_cells, n_cells).reshape(
                len(block), -1, 1
            )
            visits = (first_cells + (keys >> 16) % n_cells).ravel()
            order = np.argsort(visits, kind="stable")
            bounds = run_bounds(visits[order])
            owners, cells = np.divmod(visits[order[bounds[:-1]]], all_cells)
            buckets = to_list_array(keys.ravel()[order], bounds)
            each = pa.StructArray.from_arrays([cells, buckets], ["cell", "buckets"])
            yield *block.columns, [is_query] * len(block), to_list_array(
                each, run_bounds(owners)
            )

    vector = rows.schema["embedding"].dataType.simpleString()
    cells = "array<struct<cell: long, buckets: array<long>>>"
    schema = f"vec_id long, embedding {vector}, is_query boolean, cells {cells}"
    return map_batches(rows, assign, schema)


def _assign_tiles(visits: DataFrame, block_rows: int) -> DataFrame:
    """A tile is where one block of a cell's rows meets one block of its queries."""
    is_query = F.col("is_query")
    layout = visits.groupBy("cell").agg(
        F.ceil(F.count_if(~is_query) / block_rows).alias("row_blocks"),
        F.ceil(F.count_if(is_query) / block_rows).alias("query_blocks"),
    )
    layout = materialize(layout.filter("row_blocks > 0 AND query_blocks > 0"))

    def blocks(count: str, is_own: Column) -> Column:
        own = F.array(F.pmod(F.xxhash64("vec_id"), count))
        return F.explode(
            F.when(is_own, own).otherwise(F.sequence(F.lit(0), F.col(count) - 1))
        )

    return (
        skew_join(visits, layout, ["cell"])
        .withColumn("row_block", blocks("row_blocks", ~is_query))
        .withColumn("query_block", blocks("query_blocks", is_query))
        .withColumn("tile", F.xxhash64("cell", "row_block", "query_block"))
        .select("tile", "is_query", "vec_id", "embedding", "buckets")
    )


def _score_tiles(dimensions: int, k: int, tiles: pa.RecordBatch) -> Outputs:
    for tile in iter_groups(tiles, "tile"):
        ids, vectors = _batch_to_numpy(tile, dimensions)
        keys = tile["buckets"].flatten().to_numpy()
        order = np.argsort(keys, kind="stable")
        owners = np.repeat(np.arange(len(tile)), tile["buckets"].value_lengths())[order]
        best = _TopKAccumulator(k)
        floors = np.full(len(tile), -np.inf)
        first_query = tile["is_query"].false_count
        for in_bucket in (owners[a:z] for a, z in pairwise(run_bounds(keys[order]))):
            n_members = in_bucket.searchsorted(first_query)
            if 0 < n_members < len(in_bucket):
                members = in_bucket[:n_members]
                step = SCORES_PER_BATCH // n_members + 1
                candidates = ids[members], vectors[members]
                for at in range(n_members, len(in_bucket), step):
                    asking = in_bucket[at : at + step]
                    queries = ids[asking], vectors[asking]
                    floors[asking] = best.compare(queries, candidates, floors[asking])
        yield best.shortlists()


def _merge_shortlists(shortlists: DataFrame, k: int) -> DataFrame:
    """Merge each query's shortlists. They are reduced as they arrive, however many there are."""

    def merge(batches: Batches) -> Outputs:
        best = _TopKAccumulator(k)
        for query_ids, vec_ids, scores in (batch.columns for batch in batches):
            owners = np.repeat(query_ids.to_numpy(), vec_ids.value_lengths())
            best.add(owners, vec_ids.flatten().to_numpy(), scores.flatten().to_numpy())
        yield best.shortlists()

    merged = map_batches(shortlists.repartition("query_id"), merge, SHORTLIST_SCHEMA)
    return merged.select("*", F.posexplode("vec_ids").alias("place", "vec_id")).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "vec_id",
        F.get("scores", "place").alias("score"),
    )
