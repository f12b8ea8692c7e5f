"""Bin-pack tokenised documents into as few training sequences as possible, with minimal splitting.

Pieces are hash-partitioned into pools of bounded size, which wastes less than one sequence per
pool. Each pool is solved by several islands of the grouping genetic algorithm in separate tasks.
Between epochs, a shuffle migrates each island's best packing to the next island in a ring. The
search shuffles only lengths, and the pieces themselves are shuffled once. All randomness is seeded,
so task retries are deterministic.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidhouse.llm.genetic import Island
from bidhouse.llm.tasks import Batches, Outputs, iter_groups, map_batches, map_groups
from bidhouse.llm.tokens import broadcast_tokenizer, encode_documents
from bidhouse.sources.scratch import materialize

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECES_PER_BATCH = 2048


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic search budget. An island stops early at a lower bound on the sequence count."""

    pool_size: int = 16_384
    islands: int = 4
    population: int = 6
    epochs: int = 3
    children_per_epoch: int = 30
    seed: int = 0


def split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    keep_ids: bool = False,
) -> DataFrame:
    """Tokenise each full document, append `end_id`, and split it only if it exceeds `capacity`.

    Returns one row per piece: `doc_id`, the `piece` index, its `start` in the document, `length`,
    `ids_crc32` and, with `keep_ids`, `ids`. The last two use little-endian uint32 encoding. Null
    text is treated as empty and yields only the end id. Every row is a document, even with a null
    or duplicate id. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Outputs:
        pieces = (
            (doc_id, piece, start, ids[start : start + capacity])
            for doc_id, ids in encode_documents(batches, tokenizer, end_id)
            for piece, start in enumerate(range(0, len(ids), capacity))
        )
        for rows in batched(pieces, PIECES_PER_BATCH):
            *position_columns, token_arrays = zip(*rows)
            columns = [
                *position_columns,
                list(map(len, token_arrays)),
                list(map(zlib.crc32, token_arrays)),
            ]
            yield (
                [*columns, [tokens.tobytes() for tokens in token_arrays]]
                if keep_ids
                else columns
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(
        texts,
        tokenize_and_split,
        f"{PIECES_SCHEMA}, ids binary" if keep_ids else PIECES_SCHEMA,
    )


def pack(
    pieces: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece from `split_documents` a `sequence_id` and a contiguous `offset` in it.

    Duplicate pieces are all packed, other columns pass through, and empty input produces no rows.
    """
    row_struct = F.struct(pieces["*"]).alias("whole")
    item_id = F.monotonically_increasing_id()
    items = materialize(pieces.select(row_struct, "length", item_id.alias("item")))
    n_pools = math.ceil(items.count() / evolution.pool_size) or 1
    pooled = items.withColumn("pool", F.pmod(F.xxhash64("item"), n_pools))
    binned = _with_bins(pooled, _find_best_packings(pooled, capacity, evolution))

    sequence_window = Window.partitionBy("pool", "bin").orderBy("rank")
    packed_row = (
        F.col("whole")
        .withField("sequence_id", F.col("bin").cast("long") * n_pools + F.col("pool"))
        .withField("offset", F.sum("length").over(sequence_window) - F.col("length"))
    )
    return binned.select(packed_row.alias("placed")).select("placed.*")


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, with piece offsets and doc ids. Requires `keep_ids`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.offset").alias("offsets"),
        F.col("pieces.doc_id").alias("doc_ids"),
    )


def _with_bins(pooled: DataFrame, packings: DataFrame) -> DataFrame:
    """Add each piece's `rank` by length within its pool, and its assigned `bin`.

    Pieces are matched to bins with windows that share one shuffle by pool. A join would add another.
    """
    bins = packings.select("pool", F.posexplode("packing").alias("rank", "bin"))
    longest_first = Window.partitionBy("pool").orderBy(
        F.desc_nulls_last("length"), "item"
    )
    return (
        pooled.unionByName(bins, allowMissingColumns=True)
        .withColumn("rank", F.coalesce("rank", F.row_number().over(longest_first) - 1))
        .withColumn("bin", F.max("bin").over(Window.partitionBy("pool", "rank")))
        .dropna(subset="item")
    )


def _find_best_packings(
    pooled: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return the best `packing` per `pool`: the bin of each piece, by descending piece length."""
    sizes = F.sort_array(F.collect_list(F.col("length").cast("int")), asc=False).alias(
        "sizes"
    )
    first_island = F.col("pool") * evolution.islands
    pools = pooled.groupBy("pool").agg(sizes)
    individuals = pools.select(
        "pool",
        F.explode(F.sequence(first_island, first_island + evolution.islands - 1)).alias(
            "island"
        ),
        "sizes",
        F.lit(None).cast("array<int>").alias("packing"),
    )
    schema = (
        "pool long, island long, sizes array<int>, packing array<int>, cost array<long>"
    )
    for epoch in range(evolution.epochs):
        epoch_fn = partial(_run_epoch, epoch, capacity, evolution)
        individuals = map_groups(individuals, "island", ["packing"], epoch_fn, schema)
    best_packing = F.min(F.struct("cost", "packing"))["packing"]
    return individuals.groupBy("pool").agg(best_packing.alias("packing"))


def _run_epoch(
    epoch: int, capacity: int, evolution: EvolutionConfig, rows: pa.RecordBatch
) -> Outputs:
    for island_rows in iter_groups(rows, "island"):
        pool_id, island_id = (
            island_rows["pool"][0].as_py(),
            island_rows["island"][0].as_py(),
        )
        sizes = island_rows["sizes"][0].values.to_numpy()
        if sizes[0] > capacity:
            raise ValueError(
                f"a piece of {sizes[0]} tokens exceeds the capacity of {capacity}"
            )
        island = Island(
            sizes, capacity, np.random.default_rng([evolution.seed, island_id, epoch])
        )
        if epoch:
            parents = list(island_rows["packing"].to_numpy(zero_copy_only=False))
        else:
            parents = island.founders(evolution.population)
        survivors = island.evolve(parents, evolution.children_per_epoch)[
            : evolution.population
        ]

        next_island_id = (
            pool_id * evolution.islands + (island_id + 1) % evolution.islands
        )
        assignments = [
            (next_island_id, survivors[0]),
            *((island_id, packing) for packing in survivors),
        ]
        yield zip(
            *(
                (pool_id, target_id, sizes, packing, island.cost(packing))
                for target_id, packing in assignments
            )
        )
