"""Catalog entries that make warehouse tables queryable by name in SQL."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def has_metastore(spark: SparkSession) -> bool:
    """Return whether the session's catalog is backed by a persistent metastore."""
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on `column`, so that joins and windows on it avoid a shuffle.

    Spark reads and writes buckets only through its catalog, so the folder is temporarily
    registered as a uniquely named external table. Dropping that table keeps the files.
    """

    column: str
    count: int

    def write(self, rows: DataFrame, folder: str, **options: bool) -> None:
        writer = rows.repartition(self.count, self.column).write.bucketBy(
            self.count, self.column
        )
        with _temp_table_name(rows.sparkSession) as name:
            writer.sortBy(self.column).saveAsTable(
                name, "parquet", path=folder, **options
            )

    def read(self, spark: SparkSession, location: str, schema: StructType) -> DataFrame:
        with _temp_table_name(spark) as name:
            spark.sql(_external_table_ddl(name, location, schema, self))
            return spark.table(name)


@dataclass(frozen=True)
class CatalogEntry:
    """A table's catalog metadata: name, comment and layer (the `quality` table property)."""

    database: str | None
    database_folder: str
    name: str
    comment: str
    quality: str

    @property
    def identifier(self) -> str:
        return f"{quoted(self.database)}.{quoted(self.name)}"

    @property
    def _description(self) -> str:
        comment = _sql_literal(self.comment)
        quality = _sql_literal(self.quality)
        return f"COMMENT {comment} TBLPROPERTIES (quality = {quality})"

    def point_at(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        buckets: BucketSpec | None = None,
    ) -> None:
        """Create or update the external table over the Parquet files under `location`."""
        if spark.catalog.tableExists(self.identifier):
            # Dropping a managed table would delete files that this library does not own.
            if spark.catalog.getTable(self.identifier).tableType != "EXTERNAL":
                raise ValueError(
                    f"{self.identifier} exists and is not an external table"
                )
            existing_schema = spark.table(self.identifier).schema
            if existing_schema.simpleString() == schema.simpleString() and not buckets:
                spark.sql(f"ALTER TABLE {self.identifier} SET LOCATION ?", [location])
                return
            spark.sql(f"DROP TABLE {self.identifier}")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION ?",
            [self.database_folder],
        )
        spark.sql(
            f"{_external_table_ddl(self.identifier, location, schema, buckets)} {self._description}"
        )

    def refresh(self, spark: SparkSession) -> None:
        """Refresh the session's cached table metadata to pick up newly added files."""
        spark.catalog.refreshTable(self.identifier)


@dataclass(frozen=True)
class LatestRowsEntry(CatalogEntry):
    """A changelog table named `<name>_changes`, plus a view of the latest rows for each key."""

    keys: tuple[str, ...]
    order: str

    @property
    def changes(self) -> CatalogEntry:
        name = f"{self.name}_changes"
        return CatalogEntry(
            self.database, self.database_folder, name, self.comment, self.quality
        )

    def point_at(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        buckets: BucketSpec | None = None,
    ) -> None:
        self.changes.point_at(spark, location, schema, buckets)
        columns = ", ".join(quoted(name) for name in schema.names if name != self.order)
        keys = ", ".join(map(quoted, self.keys))
        spark.sql(f"""
            CREATE OR REPLACE VIEW {self.identifier} {self._description}
            AS SELECT {columns}
            FROM (
                SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY {quoted(self.order)} DESC) _age
                FROM {self.changes.identifier}
            )
            WHERE _age = 1
            """)

    def refresh(self, spark: SparkSession) -> None:
        self.changes.refresh(spark)


def _external_table_ddl(
    name: str, location: str, schema: StructType, buckets: BucketSpec | None
) -> str:
    bucket_clause = (
        buckets
        and f"CLUSTERED BY ({quoted(buckets.column)}) INTO {buckets.count} BUCKETS"
    )
    return f"""
        CREATE TABLE {name} ({schema.toDDL()})
        USING parquet OPTIONS (recursiveFileLookup = true)
        {bucket_clause or ""} LOCATION {_sql_literal(location)}
    """


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"bidhouse_buckets_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _sql_literal(text: str) -> str:
    """Escape text as a SQL string literal, since CREATE VIEW does not accept parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
