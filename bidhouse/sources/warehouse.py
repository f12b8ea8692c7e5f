"""Storage layout of a warehouse under its root location."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession

from bidhouse.sources.catalog import CatalogEntry, LatestRowsEntry, has_metastore
from bidhouse.sources.files import HadoopFileSystem
from bidhouse.sources.scratch import create_scratch_folder
from bidhouse.sources.tables import LOAD_COLUMN, KeyedTable, SparseTable, Table

SOURCE_LAYER = "source"
LAYERS = (SOURCE_LAYER, "bronze", "quarantine", "silver", "gold")

# Tables are named <layer>_<subject>, except for generated dimensions, which are stored in gold,
# and user-defined checked datasets, which are stored in silver under their full name.
DIMENSION_PREFIX = "dim"
CHECKED_PREFIX = "checked"


def split_name(name: str) -> tuple[str, str]:
    """Split a table name into layer and subject, e.g. `silver_buyers` into silver and buyers."""
    prefix, _, subject = name.partition("_")
    if prefix == CHECKED_PREFIX:
        return "silver", name
    return ("gold" if prefix == DIMENSION_PREFIX else prefix), subject


class Warehouse:
    """A root location and the catalog database in which its tables are registered.

    The first `database` specified is persisted. Until then, the name is derived from the root to
    avoid collisions between warehouses. Without a `root`, the warehouse uses scratch storage and
    is deleted when the application exits, so it is not registered in a persistent metastore.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ) -> None:
        location = root or create_scratch_folder(spark)
        self.spark = spark
        self.files = HadoopFileSystem(spark, location)
        self.root = self.files.qualified(location)
        self.database = (
            None if not root and has_metastore(spark) else self._database(database)
        )
        self._database_folder = f"{self.root}/catalog"

    def folder(self, layer: str, subject: str) -> str:
        """Return `<root>/source/<subject>` for sources, else `<root>/<layer>/<layer>/<subject>`."""
        if layer not in LAYERS:
            raise ValueError(
                f"unknown layer {layer!r}; the layers are {', '.join(LAYERS)}"
            )
        path_parts = [layer] if layer == SOURCE_LAYER else [layer, layer]
        return "/".join([self.root, *path_parts, subject])

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/checkpoints/{stream_name}"

    def table(self, name: str, comment: str = "") -> Table:
        """Return a handle to the named table, which need not exist yet."""
        layer, subject = split_name(name)
        entry = CatalogEntry(self.database, self._database_folder, name, comment, layer)
        table_cls = SparseTable if layer == "quarantine" else Table
        return table_cls(self.spark, self.folder(layer, subject), entry)

    def keyed_table(
        self, name: str, keys: Sequence[str], comment: str = ""
    ) -> KeyedTable:
        """Return a handle to the named table, maintained by upserts on `keys`."""
        layer, subject = split_name(name)
        entry = LatestRowsEntry(
            self.database,
            self._database_folder,
            name,
            comment,
            layer,
            tuple(keys),
            LOAD_COLUMN,
        )
        return KeyedTable(self.spark, self.folder(layer, subject), keys, entry)

    def superseded(self) -> list[str]:
        """Return the folders no table references. They are safe to delete while no job runs."""
        patterns = [
            self.folder(layer, "*") for layer in LAYERS if layer != SOURCE_LAYER
        ]
        folders = [
            folder for pattern in patterns for folder in self.files.glob(pattern)
        ]
        return [
            path
            for folder in folders
            for path in Table(self.spark, folder).superseded()
        ]

    def _database(self, requested_name: str | None) -> str:
        marker = f"{self.root}/_database-"
        persisted_names = [
            path.removeprefix(marker) for path in self.files.glob(f"{marker}*")
        ]
        if requested_name and not persisted_names:
            self.files.create(marker + requested_name)
        elif requested_name and requested_name not in persisted_names:
            raise ValueError(
                f"{self.root} is published in the database {persisted_names[0]}"
            )
        default_name = f"bidhouse_{hashlib.sha256(self.root.encode()).hexdigest():.12}"
        return requested_name or next(iter(persisted_names), default_name)
