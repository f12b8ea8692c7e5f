"""Read feeds as streams and write streams to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from bidhouse.sources.feeds import Feed
from bidhouse.sources.files import HadoopFileSystem
from bidhouse.sources.tables import Table
from bidhouse.sources.warehouse import Warehouse

# Approximate input cap per micro-batch, which limits the backlog reprocessed after a failure.
BATCH_BYTES = 256 * 2**30

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader. By default Spark would ignore files over a week old."""
    return spark.readStream.options(maxBytesPerTrigger=BATCH_BYTES, maxFileAge="36500d")


def stream_export(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the feed's export files as a stream."""
    return feed.with_nulls(
        _stream_table(spark, data_dir, feed.export_table, feed.schema)
    )


def stream_deliveries(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the feed's delivery files as a stream."""
    stream_df = _stream_table(
        spark, data_dir, feed.deliveries_table, feed.deliveries_schema
    )
    return feed.with_nulls(stream_df)


def _stream_table(
    spark: SparkSession, data_dir: str, table: str, schema: str
) -> DataFrame:
    if not HadoopFileSystem(spark, data_dir).exists(f"{data_dir}/{table}.parquet"):
        raise FileNotFoundError(f"there is no {table}.parquet in {data_dir}")
    # A glob pattern lets the table be either a single file or a growing directory.
    return file_stream(spark).schema(schema).parquet(f"{data_dir}/{{{table}}}.parquet")


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that writes each micro-batch under a label.

    On restart, Spark replays the unfinished micro-batch with the same rows and batch id. Tables
    ignore a label they already have, so no row is lost or duplicated. The checkpoint is named
    after `table`, the main table that `store` writes to.
    """

    rows: DataFrame
    store: Callable[[DataFrame, str], None]
    table: Table
    warehouse: Warehouse

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Poll for new files every `interval`, or process the available files and stop if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", self._checkpoint())
            .foreachBatch(
                lambda batch_df, batch_id: self.store(batch_df, f"batch-{batch_id}")
            )
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(self.rows.sparkSession):
            return writer.start()

    def drain(self) -> None:
        """Process all input since the last run. Output tables are created even if there is none."""
        query = self.start()
        query.awaitTermination()
        if not any(progress.numInputRows for progress in query.recentProgress):
            self.store(
                self.rows.sparkSession.createDataFrame([], self.rows.schema), "empty"
            )

    def _checkpoint(self) -> str:
        """Return the checkpoint directory after checking that it is in sync with the table.

        Resetting only one of the two would skip rows.
        """
        fs = self.warehouse.files
        path = self.warehouse.checkpoint(self.table.entry.name)
        if self.table.has("batch-0"):
            in_sync = fs.exists(path)
        else:
            in_sync = not fs.glob(f"{path}/commits/[0-9]*")
        if not in_sync:
            raise RuntimeError(
                f"{self.table.folder} and {path} must be kept or removed together"
            )
        return path


def build_table_sink_job(
    stream_df: DataFrame, table: Table, warehouse: Warehouse
) -> StreamJob:
    """Build a job that appends a stream to a table, or upserts it if the table is keyed."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if table.has(label):
            # Already written, but a stateful stream must evaluate the batch to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, label)

    return StreamJob(stream_df, write_batch, table, warehouse)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started in this context, unless a provider is already configured."""
    if spark.conf.get(STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)
