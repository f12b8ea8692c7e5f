"""Near-duplicate document grouping using MinHash LSH, Bayesian pruning and exact verification.

Documents with identical shingle sets are first deduplicated to one representative. Representatives
that share an LSH bucket are candidates. The full table of candidate pairs is never materialized:
buckets are split into *tiles* of bounded size, tasks compare signatures within each tile, and
texts are fetched only for the candidates that pass pruning.

A small bucket is a single tile. A large bucket is first split into small random tiles, which is
enough to connect a cluster of duplicates at linear cost. A second pass then covers every pair in
that bucket except those within its largest group, so every edge that could change a group is
tested.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from bidhouse.llm.arrays import (
    to_list_array,
    sizes_to_bounds,
    concat_ranges,
    run_bounds,
    chunk_bounds_by_weight,
)
from bidhouse.llm.frames import (
    broadcast_if_small,
    select_texts_with_id,
    bloom_prefilter,
    unique_column_name,
)
from bidhouse.llm.minhash import MinHashConfig
from bidhouse.llm.tasks import (
    Batches,
    Outputs,
    map_batches,
    map_groups,
    iter_text_slices,
)
from bidhouse.operators.components import connected_components
from bidhouse.operators.frames import top_per_group
from bidhouse.operators.joins import skew_join
from bidhouse.sources.scratch import materialize, release, replace_materialized

# These sizes only affect how comparisons are distributed across tasks.
SMALL_BUCKET = 32
BLOCK_WEIGHT = 512
SHINGLES_PER_WEIGHT = 1000
PAIRS_PER_BATCH = 1 << 16

# A document's side in a tile. LEFT is compared with RIGHT, and BOTH with BOTH.
LEFT, BOTH, RIGHT = -1, 0, 1

TEXT_KEY = ["doc_id", "text_hash"]


def find_near_duplicate_groups(
    docs: DataFrame, scheme: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns one row per `doc_id` with `n_shingles`, `component_id` (the smallest id in its group)
    and `kept` (true for the document with that id).

    Groups are the connected components of the similarity graph. Texts that are null or have no
    words match nothing, and texts are never truncated. Rows with a null id are excluded. Rows that
    share an id count as one document, represented by the text with the most shingles: `n_rows`
    counts those rows and `text_hash` identifies that text. Other columns are ignored, and empty
    input gives empty output.
    """
    texts = select_texts_with_id(docs).withColumn("text_hash", F.xxhash64("text"))
    sketches = materialize(_compute_sketches(texts, scheme))
    first_doc = F.min(F.struct("doc_id", "text_hash", "n_shingles", "signature"))
    representatives = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("set_hash")
        .agg(first_doc.alias("first"), F.count("*").alias("n_copies"))
        .select("set_hash", "n_copies", "first.*")
    )
    has_duplicate_ids = not sketches.filter("n_rows > 1").isEmpty()
    label_mappings = _run_linking_passes(
        representatives, partial(_with_text, texts, has_duplicate_ids), scheme
    )

    # Keep only the shingle sets that need a label lookup. In most corpora there are few.
    labelled = reduce(
        _relabel, label_mappings, representatives.withColumn("label", F.col("doc_id"))
    )
    duplicate_sets = labelled.filter("n_copies > 1 OR label != doc_id")
    labels = materialize(duplicate_sets.select("set_hash", "label"))
    release(representatives, *label_mappings)

    component_id = F.coalesce("label", "doc_id")
    return skew_join(sketches, labels, ["set_hash"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
        "n_rows",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows that share an id are deduplicated to one row with the representative text. All rows with
    a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, scheme)
    duplicates = materialize(groups.filter(~F.col("kept") | (F.col("n_rows") > 1)))
    key_col = unique_column_name(docs, "_document")
    rank_col = unique_column_name(docs, "_copy")

    def join_docs(
        rows: DataFrame, left_key: Column, right_key: Column, how: str
    ) -> DataFrame:
        return skew_join(
            docs.withColumn(key_col, left_key),
            rows.select(right_key.alias(key_col)),
            [key_col],
            how,
        )

    doc_id = F.col("doc_id").cast("long")
    unique_docs = join_docs(
        broadcast_if_small(duplicates), doc_id, doc_id, "left_anti"
    ).drop(key_col)
    repeated_ids = duplicates.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    text_key = F.array(doc_id, F.xxhash64(F.ifnull("text", F.lit(""))))
    matched_docs = join_docs(
        repeated_ids, text_key, F.array("doc_id", "text_hash"), "left_semi"
    )
    order_by = [F.to_json(F.struct(docs["*"]))]
    return unique_docs.union(
        top_per_group(matched_docs, [key_col], order_by, 1, rank_col).drop(
            key_col, rank_col
        )
    )


def _compute_sketches(texts: DataFrame, scheme: MinHashConfig) -> DataFrame:
    def sketch_batches(batches: Batches) -> Outputs:
        for batch in batches:
            for rows in (batch[chunk] for chunk in iter_text_slices(batch["text"])):
                shingle_sets = scheme.shingle_sets(rows["text"])
                yield (
                    rows["doc_id"],
                    [len(shingles) for shingles in shingle_sets],
                    rows["text_hash"],
                    [xxh3_128_digest(shingles) for shingles in shingle_sets],
                    [
                        signature.tobytes()
                        for signature in scheme.signatures(shingle_sets)
                    ],
                )

    schema = "doc_id long, n_shingles long, text_hash long, set_hash binary, signature binary"
    sketches = map_batches(texts, sketch_batches, schema)
    largest_sketch = F.max(F.struct(*sketches.columns[1:])).alias("fullest")
    sketches_by_id = sketches.groupBy("doc_id").agg(
        largest_sketch, F.count("*").alias("n_rows")
    )
    return sketches_by_id.select("doc_id", "n_rows", "fullest.*")


def _run_linking_passes(
    representatives: DataFrame, with_text: Callable, scheme: MinHashConfig
) -> list[DataFrame]:
    """Return one mapping per pass, from each linked `label` to the `smallest` in its component."""

    def run_pass(tiles: DataFrame) -> DataFrame:
        candidates = materialize(_find_candidates(tiles, representatives, scheme))
        groups = _find_connected_components(_build_edges(with_text(candidates), scheme))
        release(candidates)
        return groups

    members = _bucket_members(representatives, scheme)
    groups = run_pass(_random_tiles(members))
    large_bucket_members = replace_materialized(
        members, _relabel(members.filter(F.col("size") > SMALL_BUCKET), groups)
    )
    merged_groups = run_pass(_remaining_tiles(large_bucket_members))
    release(large_bucket_members)
    return [groups, merged_groups]


def _bucket_members(representatives: DataFrame, scheme: MinHashConfig) -> DataFrame:
    """Return one row per document and band with its bucket `size`, excluding singleton buckets."""
    band = F.col("band")
    band_size = F.lit(scheme.band_size)
    banded = representatives.withColumn(
        "band", F.explode(F.lit(list(range(scheme.bands))))
    ).select(
        F.xxhash64(
            band, F.substring("signature", band * band_size + 1, band_size)
        ).alias("bucket"),
        band,
        "doc_id",
        F.col("doc_id").alias("label"),
        F.ceil(F.col("n_shingles") / SHINGLES_PER_WEIGHT).alias("weight"),
    )
    buckets = materialize(
        banded.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return replace_materialized(
        buckets,
        skew_join(bloom_prefilter(banded, "bucket", buckets), buckets, ["bucket"]),
    )


def _random_tiles(members: DataFrame) -> DataFrame:
    block_id = _block(F.ceil(F.col("size") / SMALL_BUCKET))
    return members.withColumns(
        {"tile": F.xxhash64("bucket", block_id), "side": F.lit(BOTH)}
    )


def _remaining_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per pair of blocks in a bucket, skipping pairs within its largest group."""
    group_weights = members.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight")
    )
    layout = group_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "label"))["label"].alias("largest"),
        F.ceil(F.max("weight") / BLOCK_WEIGHT).alias("inner_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / BLOCK_WEIGHT).alias(
            "outer_blocks"
        ),
    )
    n_inner = F.col("inner_blocks")
    n_outer = F.col("outer_blocks")
    in_largest_group = F.col("label") == F.col("largest")
    block_id = F.when(in_largest_group, n_outer + _block(n_inner)).otherwise(
        _block(n_outer)
    )
    blocks_to_compare = F.sequence(
        F.lit(0), F.when(in_largest_group, n_outer).otherwise(n_outer + n_inner) - 1
    )
    multi_group_members = skew_join(members, layout.filter(n_outer > 0), ["bucket"])
    return multi_group_members.withColumn(
        "other", F.explode(blocks_to_compare)
    ).withColumns(
        {
            "tile": F.xxhash64(
                "bucket", F.least(block_id, "other"), F.greatest(block_id, "other")
            ),
            "side": F.signum(block_id - F.col("other")).cast("int"),
        }
    )


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_id"), n_blocks)


def _find_candidates(
    tiles: DataFrame, representatives: DataFrame, scheme: MinHashConfig
) -> DataFrame:
    """Return the documents in each tile that belong to a pair that passes Bayesian pruning.

    Pairs with the same label are already connected, so they are not tested and need no texts.
    """
    signatures = representatives.select("doc_id", "text_hash", "signature")
    joined = tiles.select("tile", "side", "band", "doc_id", "label").join(
        signatures, "doc_id"
    )
    schema = "tile long, doc_id long, text_hash long, label long, partners array<long>"
    return map_groups(
        joined, "tile", ["side", "doc_id"], partial(_prune_candidates, scheme), schema
    )


def _prune_candidates(scheme: MinHashConfig, tiles: pa.RecordBatch) -> Outputs:
    side, band, label = (tiles[name].to_numpy() for name in ("side", "band", "label"))
    signatures = b"".join(tiles["signature"].to_numpy(zero_copy_only=False))
    signatures = np.frombuffer(signatures, np.uint8)

    # Rows are sorted by side, so each row's candidates are the last rows of its tile.
    bounds = run_bounds(tiles["tile"].to_numpy())
    row_idx = np.arange(len(tiles))
    tile_end = np.repeat(bounds[1:], np.diff(bounds))
    n_right = np.repeat(np.add.reduceat(side == RIGHT, bounds[:-1]), np.diff(bounds))
    counts = np.select([side == LEFT, side == BOTH], [n_right, tile_end - row_idx - 1])

    candidate_pairs = []
    for chunk in (
        slice(*span)
        for span in pairwise(chunk_bounds_by_weight(counts, PAIRS_PER_BATCH))
    ):
        left = np.repeat(row_idx[chunk], counts[chunk])
        right = concat_ranges((tile_end - counts)[chunk], counts[chunk])
        labels_differ = label[left] != label[right]
        candidate_pairs.append(
            scheme.survivors(
                signatures, band, left[labels_differ], right[labels_differ]
            )
        )
    left, right = map(np.concatenate, zip(*candidate_pairs))

    candidate_idx = np.flatnonzero(np.bincount(np.concatenate([left, right])))
    partner_bounds = sizes_to_bounds(
        np.bincount(left, minlength=len(tiles))[candidate_idx]
    )
    candidate_docs = tiles.select(["tile", "doc_id", "text_hash", "label"]).take(
        candidate_idx
    )
    yield *candidate_docs.columns, to_list_array(
        tiles["doc_id"].take(right), partner_bounds
    )


def _with_text(texts: DataFrame, ids_repeat: bool, survivors: DataFrame) -> DataFrame:
    """Join each candidate to exactly one text row.

    Deduplicating the texts requires a sort, so it is skipped unless there are duplicate ids.
    """
    candidate_texts = bloom_prefilter(texts, "doc_id", survivors)
    return survivors.join(
        candidate_texts.dropDuplicates(TEXT_KEY) if ids_repeat else candidate_texts,
        TEXT_KEY,
    )


def _build_edges(survivors: DataFrame, scheme: MinHashConfig) -> DataFrame:
    """Return edges that connect the labels of candidate pairs that pass exact verification."""
    return map_groups(
        survivors,
        "tile",
        ["doc_id"],
        partial(_verify_candidates, scheme),
        "a long, b long",
    )


def _verify_candidates(scheme: MinHashConfig, tiles: pa.RecordBatch) -> Outputs:
    doc_ids = tiles["doc_id"].to_pylist()
    texts = tiles["text"]
    shingle_sets = (
        shingles
        for chunk in iter_text_slices(texts)
        for shingles in scheme.shingle_sets(texts[chunk])
    )
    shingles_by_id = dict(zip(doc_ids, shingle_sets))
    labels = dict(zip(doc_ids, tiles["label"].to_pylist()))
    parents: dict[int, int] = {}

    def find_root(label: int) -> int:
        while label in parents:
            parent = parents[label]
            parents[label] = parents.get(parent, parent)
            label = parent
        return label

    for doc_id, candidate_ids in zip(
        doc_ids, tiles["partners"].to_numpy(zero_copy_only=False)
    ):
        for candidate_id in candidate_ids.tolist():
            roots = find_root(labels[doc_id]), find_root(labels[candidate_id])
            if roots[0] != roots[1] and scheme.are_similar(
                shingles_by_id[doc_id], shingles_by_id[candidate_id]
            ):
                parents[max(roots)] = min(roots)
    yield list(parents), [find_root(label) for label in parents]


def _find_connected_components(edges: DataFrame) -> DataFrame:
    nodes = connected_components(edges)
    min_labels = nodes.groupBy("component").agg(F.min("node").alias("smallest"))
    labelled_nodes = skew_join(nodes, min_labels, ["component"])
    return replace_materialized(
        nodes, labelled_nodes.select(F.col("node").alias("label"), "smallest")
    )


def _relabel(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each row's `label` with the smallest label in its group."""
    joined = skew_join(rows, groups, ["label"], "left")
    return joined.withColumn("label", F.coalesce("smallest", "label")).drop("smallest")
