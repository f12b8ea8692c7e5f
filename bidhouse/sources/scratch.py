"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from bidhouse.session import is_local
from bidhouse.sources.files import HadoopFileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="bidhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder in the checkpoint directory, deleted when the application exits."""
    folder = f"{get_checkpoint_dir(spark)}/bidhouse-{uuid4().hex}"
    HadoopFileSystem(spark, folder).make_temporary_folder(folder)
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics, so later joins
    broadcast the result only if it is under the session's broadcast threshold.
    """
    spark = frame.sparkSession
    folder = create_scratch_folder(spark)
    frame.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(frame.schema).parquet(f"{folder}/rows")
    _folder_by_df[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames returned by `materialize`. They must not be read again."""
    for df in dfs:
        folder = _folder_by_df.pop(df)
        HadoopFileSystem(df.sparkSession, folder).remove_temporary_folder(folder)


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next state of an iteration, then release the previous state."""
    next_df = materialize(next_df)
    release(previous_df)
    return next_df
