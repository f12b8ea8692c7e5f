"""Store a corpus as compressed token ids, in document order and with random access.

The store is a directory of Parquet files, so Spark's commit protocol handles executor failures
and any file system is supported. Each row holds one shard in the `grammar` format along with its
document id range, which lets scans prune shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidhouse.llm.frames import select_texts_with_id
from bidhouse.llm.grammar import Shard, serialize_shard
from bidhouse.llm.tasks import Batches, Outputs, map_batches
from bidhouse.llm.tokens import ID_TYPE, broadcast_tokenizer, encode_documents

SHARD_SCHEMA = "part int, start_in_part long, n_tokens long, first_doc_id long, last_doc_id long, data binary"
# Shards are large and already compressed, so the writer must check its size after every row.
WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
FULL_ID_RANGE = (-(2**63), 2**63 - 1)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 20,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the ids in ascending `doc_id` order.

    `path` must not exist. A shard is closed at the first document boundary at or past
    `shard_tokens`, so documents are never split. Null text is treated as empty and produces only
    `end_id`. Rows with a null id are dropped. Rows with duplicate ids are all stored, ordered by
    text hash. Other columns are ignored, and empty input produces an empty store.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_shards(batches: Batches) -> Outputs:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for shard in _group_into_shards(
            encode_documents(batches, tokenizer, end_id), shard_tokens
        ):
            doc_ids, documents = zip(*shard)
            n_tokens = sum(map(len, documents))
            row = (
                partition_id,
                offset,
                n_tokens,
                doc_ids[0],
                doc_ids[-1],
                serialize_shard(doc_ids, documents),
            )
            yield [[value] for value in row]
            offset += n_tokens

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        select_texts_with_id(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_batches(sorted_docs, encode_shards, SHARD_SCHEMA).write.options(
        **WRITE_OPTIONS
    ).parquet(path)


def read_token_store(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] = FULL_ID_RANGE
) -> DataFrame:
    """Return `doc_id`, `start` and `ids` for each document in `doc_id_range` (inclusive).

    `start` is the document's global token offset in the store. `ids` is a binary column of
    little-endian unsigned 32-bit integers and includes the end-of-document token.
    """
    first_id, last_id = doc_id_range
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # This has only one row per writer task, regardless of the size of the store.
    partitions = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    partitions = F.broadcast(
        partitions.select("part", partition_offset.alias("part_start"))
    )

    def decode_shards(batches: Batches) -> Outputs:
        for batch in batches:
            for offset, data in zip(*batch.columns):
                shard = Shard(data.as_py())
                low = shard.doc_ids.searchsorted(first_id)
                high = shard.doc_ids.searchsorted(last_id, "right")
                bounds = shard.bounds[low : high + 1]
                ids = _to_binary_array(
                    shard.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                )
                yield shard.doc_ids[low:high], offset.as_py() + bounds[:-1], ids

    matching_shards = shards.filter(
        (F.col("last_doc_id") >= first_id) & (F.col("first_doc_id") <= last_id)
    )
    with_offsets = matching_shards.join(partitions, "part").selectExpr(
        "part_start + start_in_part", "data"
    )
    return map_batches(
        with_offsets, decode_shards, "doc_id long, start long, ids binary"
    )


def _group_into_shards(
    documents: Iterable[tuple], shard_tokens: int
) -> Iterator[list[tuple]]:
    shard, n_tokens = [], 0
    for doc_id, ids in documents:
        shard.append((doc_id, ids))
        n_tokens += len(ids)
        if n_tokens >= shard_tokens:
            yield shard
            shard, n_tokens = [], 0
    if shard:
        yield shard


def _to_binary_array(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds * ID_TYPE.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
