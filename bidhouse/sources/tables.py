"""Versioned Parquet tables with atomic writes.

Every write is a *load*: a new folder that is committed once Spark writes its `_SUCCESS` marker.

    <table folder>/v00000002/00000000-export/       the initial load of version 2
    <table folder>/v00000002/00000001-2024-06-08/   a load appended to it

A table consists of the committed loads of its latest version, which its catalog entry points to.
Writes never overwrite or delete files, so a failed write leaves the table unchanged and running
queries are unaffected. Each load is labeled with the run, delivery or micro-batch that wrote it,
so a restarted job can skip completed work. Only one job at a time may write to a table.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidhouse.operators.joins import estimate_size_bytes
from bidhouse.session import shuffle_partitions
from bidhouse.sources.catalog import BucketSpec, CatalogEntry
from bidhouse.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

LOAD_COLUMN = "_load"
REWRITTEN = "rewritten"
EARLIER_LABELS = "_labels"
BUCKET_COUNT_PREFIX = "_buckets-"
ROW_COUNT_PREFIX = "_rows-"
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
BYTES_PER_BUCKET = 64 << 20

# Version folders created by this application. These are the only ones it may delete.
_own_versions: set[str] = set()


@dataclass(frozen=True)
class Load:
    """A single write to a table."""

    version_folder: str
    number: int
    label: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[\w.-]+", self.label):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.', '-': {self.label!r}"
            )

    @classmethod
    def of_marker(cls, path: str) -> Load:
        version_folder, name, _ = path.rsplit("/", 2)
        number, label = name.split("-", 1)
        return cls(version_folder, int(number), label)

    @property
    def folder(self) -> str:
        return f"{self.version_folder}/{self.number:08d}-{self.label}"


class Table:
    """A table stored in `folder`. Writes register it in the catalog if `entry` has a database."""

    def __init__(
        self, spark: SparkSession, folder: str, entry: CatalogEntry | None = None
    ) -> None:
        self.spark = spark
        self.entry = entry
        self._files = HadoopFileSystem(spark, folder)
        self.folder = self._files.qualified(folder)
        self._known_schema: tuple[Load, StructType] | None = None
        self._registered: tuple[str, StructType] | None = None
        self._counts_rows = False

    def counting(self) -> Table:
        """Enable row count recording for subsequent writes and return the table."""
        self._counts_rows = True
        return self

    def loads(self) -> list[Load]:
        """Return the committed loads of the current version, oldest first."""
        for version in reversed(self._versions()):
            if markers := self._files.glob(f"{version}/*/_SUCCESS"):
                return [Load.of_marker(marker) for marker in markers]
        return []

    def exists(self) -> bool:
        return bool(self.loads())

    def labels(self) -> set[str]:
        """Return the labels of all loads in the table, including those merged by a rewrite."""
        loads = self.loads()
        labels = {load.label for load in loads}
        if REWRITTEN in labels:
            labels.update(
                self._files.read(f"{loads[0].version_folder}/{EARLIER_LABELS}").split()
            )
        return labels - {REWRITTEN}

    def has(self, label: str) -> bool:
        return label in self.labels()

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._scan(self.loads())

    def size(self) -> DataFrame:
        """Return one row with the current `row_count`, null if the table does not exist."""
        if (row_count := self.recorded_rows()) is not None:
            return self.spark.sql(f"VALUES ({row_count}L) AS size (row_count)")
        if self.exists():
            return self.read().agg(F.count("*").alias("row_count"))
        return self.spark.sql("SELECT CAST(NULL AS bigint) AS row_count")

    def recorded_rows(self, label: str | None = None) -> int | None:
        """Return the recorded row count of the table or one label, or None if any is missing."""
        loads = [load for load in self.loads() if label in (None, load.label)]
        markers = [
            self._files.glob(f"{load.folder}/{ROW_COUNT_PREFIX}*") for load in loads
        ]
        if not (markers and all(markers)):
            return None
        return sum(int(marker.rpartition("-")[2]) for (marker,) in markers)

    def read_load(self, label: str) -> DataFrame:
        """Read the rows written with the given label."""
        return self._scan(
            [load for load in self._loads_apart(label) if load.label == label]
        )

    def read_without(self, label: str) -> DataFrame:
        """Read the table excluding the load with this label, which need not exist yet."""
        return self._scan(
            [load for load in self._loads_apart(label) if load.label != label]
        )

    def next_version(self, label: str) -> Load:
        """Return the initial load of the next version, skipping versions left by failed writes."""
        versions = self._versions()
        version = int(versions[-1].rsplit("/v", 1)[1]) + 1 if versions else 1
        return Load(f"{self.folder}/v{version:08d}", 0, label)

    def replace(self, df: DataFrame, label: str = "all") -> DataFrame:
        """Replace the table's contents with `df` and return the stored rows."""
        return self._begin(df, self.next_version(label))

    def rewrite(self, df: DataFrame) -> DataFrame:
        """Rewrite the table from `df`, its existing rows in a new layout, preserving its labels."""
        load = self.next_version(REWRITTEN)
        self._files.create(
            f"{load.version_folder}/{EARLIER_LABELS}", "\n".join(self.labels())
        )
        return self._begin(df, load)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append `df`, unless a load with this label already exists."""
        label = label or uuid4().hex
        loads = self.loads()
        if not loads:
            self.replace(df, label)
            return
        if not self.has(label):
            # Catalog readers scan the entire version folder, so stage the load outside it.
            load = Load(loads[-1].version_folder, loads[-1].number + 1, label)
            staging_folder = f"{self.folder}/_unfinished-{uuid4().hex}"
            self._write(df, load, staging_folder)
            self._files.move(staging_folder, load.folder)
        self.register()

    def register(self) -> None:
        """Point the catalog entry at the current version."""
        if not (self.entry and self.entry.database):
            return
        latest_load = self.loads()[-1]
        target = (latest_load.version_folder, self._schema(latest_load))
        if target == self._registered:
            self.entry.refresh(self.spark)
        else:
            self.entry.point_at(self.spark, *target, self._buckets(latest_load))
            self._registered = target

    def superseded(self) -> list[str]:
        """Return unreferenced folders: non-current versions and uncommitted staging folders."""
        current = {load.version_folder for load in self.loads()}
        stale_versions = [
            version for version in self._versions() if version not in current
        ]
        return stale_versions + self._files.glob(f"{self.folder}/_unfinished-*")

    def discard_own_versions(self) -> None:
        """Delete only the superseded versions that this application wrote."""
        for version in _own_versions.intersection(self.superseded()):
            self._files.remove(version)

    def _versions(self) -> list[str]:
        return self._files.glob(f"{self.folder}/v{'[0-9]' * 8}")

    def _begin(self, df: DataFrame, first_load: Load) -> DataFrame:
        _own_versions.add(first_load.version_folder)
        self._write(df, first_load, first_load.folder)
        self.register()
        return self.read()

    def _loads_apart(self, label: str) -> list[Load]:
        """Return the table's loads, raising if a rewrite merged this label's rows with others."""
        loads = self.loads()
        if all(load.label != label for load in loads) and self.has(label):
            raise ValueError(f"{self.folder} was rewritten after its load {label}")
        return loads

    def _write(self, df: DataFrame, load: Load, folder: str) -> None:
        log.info("writing %s", load.folder)
        if buckets := self._buckets(load):
            buckets.write(df, folder, **MARK_SUCCESS)
        elif self._counts_rows:
            # Count in the write stage, the only stage where Spark counts a retried task once.
            observation = Observation()
            observed_df = df.observe(observation, F.count("*").alias("rows"))
            observed_df.write.options(**MARK_SUCCESS).parquet(folder)
            self._files.create(f"{folder}/{ROW_COUNT_PREFIX}{observation.get['rows']}")
        else:
            df.write.options(**MARK_SUCCESS).parquet(folder)
        self._known_schema = (load, df.schema.toNullable())

    def _buckets(self, load: Load) -> BucketSpec | None:
        return None

    def _schema(self, load: Load) -> StructType:
        if not self._known_schema or self._known_schema[0] != load:
            self._known_schema = (load, self.spark.read.parquet(load.folder).schema)
        return self._known_schema[1]

    def _scan(self, loads: Sequence[Load]) -> DataFrame:
        """Read the given loads using the schema of the table's latest load."""
        current_loads = self.loads()
        if not current_loads:
            raise FileNotFoundError(f"no complete table in {self.folder}")
        reader = self.spark.read.schema(self._schema(current_loads[-1]))
        if not loads:
            return reader.parquet(current_loads[-1].folder).limit(0)
        return reader.parquet(*(load.folder for load in loads))


class SparseTable(Table):
    """A table for the output of a highly selective filter on a large input.

    Writing the rows directly would produce one small file per input split. They are instead
    rebalanced to the target partition size of adaptive query execution.
    """

    def _write(self, df: DataFrame, load: Load, folder: str) -> None:
        output_df = df if load.label == REWRITTEN else df.hint("rebalance")
        super()._write(output_df, load, folder)


class KeyedTable(Table):
    """A merge-on-read table in which each load supersedes earlier rows with the same keys.

    An upsert therefore writes only changed rows. After `max_changes` upserts the table is
    compacted to keep reads cheap. Keys must not be null.

    All loads of a version share the same bucketing on the first key, so reads and key lookups
    do not shuffle the table. Each version's bucket count is based on its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        entry: CatalogEntry | None = None,
        max_changes: int = 32,
    ) -> None:
        super().__init__(spark, folder, entry)
        self.keys = list(keys)
        self.max_changes = max_changes

    def read(self) -> DataFrame:
        loads = self.loads()
        df = self._changes(loads)
        return (self._newest(df) if loads[1:] else df).drop(LOAD_COLUMN)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose first key appears in `keys_df`."""
        df = self._changes(self.loads()).join(keys_df, self.keys[0], "left_semi")
        return self._newest(df).drop(LOAD_COLUMN)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert `df` by key, unless a load with this label already exists."""
        super().append(df, label)
        if len(self.loads()) > self.max_changes:
            self.rewrite(self.read())

    append = upsert

    def _newest(self, df: DataFrame) -> DataFrame:
        is_latest = F.max(LOAD_COLUMN).over(Window.partitionBy(*self.keys)) == F.col(
            LOAD_COLUMN
        )
        return df.withColumn("_newest", is_latest).filter("_newest").drop("_newest")

    def _changes(self, loads: Sequence[Load]) -> DataFrame:
        """Read the full changelog across all loads, preserving bucketing."""
        if not (buckets := loads and self._buckets(loads[-1])):
            return self._scan(loads)
        return buckets.read(
            self.spark, loads[-1].version_folder, self._schema(loads[-1])
        )

    def _buckets(self, load: Load) -> BucketSpec | None:
        markers = self._files.glob(f"{load.version_folder}/{BUCKET_COUNT_PREFIX}*")
        return (
            BucketSpec(self.keys[0], int(markers[0].rpartition("-")[2]))
            if markers
            else None
        )

    def _schema(self, load: Load) -> StructType:
        """Read the schema from the version's marker, since empty buckets have no data files."""
        if not (buckets := self._buckets(load)):
            return super()._schema(load)
        marker = f"{load.version_folder}/{BUCKET_COUNT_PREFIX}{buckets.count}"
        return StructType.fromJson(json.loads(self._files.read(marker)))

    def _begin(self, df: DataFrame, first_load: Load) -> DataFrame:
        cores = self.spark.sparkContext.defaultParallelism
        target_buckets = max(cores, estimate_size_bytes(df) // BYTES_PER_BUCKET)
        count = min(target_buckets, shuffle_partitions(self.spark))
        schema = df.withColumn(LOAD_COLUMN, F.lit(0)).schema.toNullable()
        self._files.create(
            f"{first_load.version_folder}/{BUCKET_COUNT_PREFIX}{count}", schema.json()
        )
        return super()._begin(df, first_load)

    def _write(self, df: DataFrame, load: Load, folder: str) -> None:
        super()._write(df.withColumn(LOAD_COLUMN, F.lit(load.number)), load, folder)
