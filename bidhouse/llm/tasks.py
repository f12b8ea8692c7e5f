"""Helpers for running this package's NumPy and Arrow code in Spark tasks on bounded-size batches."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from bidhouse.llm.arrays import run_bounds, chunk_bounds_by_weight
from bidhouse.session import shuffle_partitions
from bidhouse.sources.files import HadoopFileSystem
from bidhouse.sources.scratch import create_scratch_folder

Batches = Iterable[pa.RecordBatch]
# Each output batch is a sequence of columns (lists, NumPy or Arrow arrays) in schema order.
Outputs = Iterator[Sequence]

PACKAGE_DIR = Path(__file__).parents[1]
PACKAGE_ARCHIVE = f"{PACKAGE_DIR.name}-code.zip"

# Each batch has several off-heap copies across the JVM and Python. Spark's default is 64 MB.
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"

_ship_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless already configured, and ship the package to executors."""
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, BATCH_SIZE)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if any(path.endswith(PACKAGE_ARCHIVE) for path in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(PACKAGE_DIR.parent))
        path = f"{create_scratch_folder(spark)}/{PACKAGE_ARCHIVE}"
        fs = HadoopFileSystem(spark, path)
        fs.create(path, buffer.getvalue())
        sc.addPyFile(fs.qualified(path))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Outputs], schema: str
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    func: Callable[[pa.RecordBatch], Outputs],
    schema: str,
) -> DataFrame:
    """Apply `func` to sorted batches of complete groups. `key` must be numeric and non-null.

    A batch may hold many groups to avoid per-group call overhead. The caller must bound the group
    size. Partitions are never coalesced, since even a few rows can be expensive to process.
    """

    def process_partition(batches: Batches) -> Outputs:
        for batch in _align_batches_to_groups(batches, key):
            yield from func(batch)

    repartitioned = df.repartition(shuffle_partitions(df.sparkSession), key)
    return map_batches(
        repartitioned.sortWithinPartitions(key, *order_by), process_partition, schema
    )


def iter_groups(batch: pa.RecordBatch, key: str) -> Batches:
    """Iterate over the individual groups in a batch supplied by `map_groups`."""
    return (
        batch[start:end] for start, end in pairwise(run_bounds(batch[key].to_numpy()))
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., Sequence], return_type: str
) -> Callable[..., Column]:
    """Wrap `func`, which takes Arrow arrays, as a UDF that returns `return_type`."""
    prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return F.arrow_udf(lambda *arrays: pa.array(func(*arrays), arrow_type), return_type)


def iter_text_slices(texts: pa.Array, target_bytes: int = 1 << 20) -> Iterator[slice]:
    """Yield row slices holding about `target_bytes` of text each. Longer texts are never split.

    Arrow's memory pool would retain several times the memory freed while processing a slice. It is
    released between slices because the long-lived worker uses memory on top of the executor heap.
    """
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in pairwise(chunk_bounds_by_weight(byte_lengths, target_bytes)):
        yield slice(start, end)
        pa.default_memory_pool().release_unused()


def _align_batches_to_groups(batches: Batches, key: str) -> Batches:
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_group_start = int(run_bounds(rows[key].to_numpy())[-2])
        if last_group_start:
            yield rows[:last_group_start]
        pending = [rows[last_group_start:]]
    yield from pending
