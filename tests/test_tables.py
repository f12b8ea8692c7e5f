"""Test atomic writes, idempotent loads and catalog consistency for stored tables."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from bidhouse.sources.scratch import materialize, get_checkpoint_dir
from bidhouse.sources.warehouse import Warehouse
from tests.support import assert_rows


def read_from_catalog(table):
    return table.spark.table(table.entry.identifier)


def failing_rows(spark):
    """Return a DataFrame whose last task fails after the others have written their files."""
    id_expr = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("made-up failure")
    )
    return spark.range(100, numPartitions=4).select(id_expr.alias("id"))


def test_table_has_layer_path_comment_and_quality_property(spark, warehouse):
    table = warehouse.table("silver_things", "Sam's \\ things")
    table.replace(spark.range(1))

    assert table.folder == f"{warehouse.root}/silver/silver/things"
    assert (
        spark.catalog.getTable(table.entry.identifier).description == "Sam's \\ things"
    )
    properties_df = spark.sql(f"SHOW TBLPROPERTIES {table.entry.identifier} (quality)")
    assert_rows(properties_df, [("quality", "silver")])


def test_warehouse_persists_database_name(spark, tmp_path):
    Warehouse(spark, str(tmp_path), "market")

    assert Warehouse(spark, str(tmp_path)).database == "market"
    with pytest.raises(ValueError, match="market"):
        Warehouse(spark, str(tmp_path), "other")


def test_scratch_tables_are_not_registered_in_metastore(spark, monkeypatch):
    monkeypatch.setattr(
        "bidhouse.sources.warehouse.has_metastore", lambda session: True
    )
    database_count = spark.sql("SHOW DATABASES").count()

    assert_rows(Warehouse(spark).table("silver_things").replace(spark.range(1)), [[0]])
    assert spark.sql("SHOW DATABASES").count() == database_count


def test_replace_preserves_snapshot_for_existing_readers(spark, warehouse):
    table = warehouse.table("silver_things")
    snapshot_df = table.replace(spark.range(2))
    table.replace(spark.range(5, 6))
    assert_rows(read_from_catalog(table), [[5]])

    table.replace(spark.range(1).withColumn("odd name, this", F.lit("x")))
    assert_rows(read_from_catalog(table), [(0, "x")])
    assert_rows(snapshot_df, [[0], [1]])


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, warehouse, write
):
    table = warehouse.table("silver_things")
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="made-up failure"):
        getattr(table, write)(failing_rows(spark), "monday")

    assert not table.has("monday")
    assert_rows(table.read(), [[0]])
    assert_rows(read_from_catalog(table), [[0]])
    getattr(table, write)(spark.range(7, 8), "monday")
    assert_rows(table.read_load("monday"), [[7]])


def test_append_is_idempotent_per_label_even_after_rewrite(spark, warehouse):
    table = warehouse.table("silver_things")
    for label in ("monday", "tuesday", "monday"):
        table.append(spark.range(1), label)
    assert_rows(read_from_catalog(table), [[0], [0]])

    table.rewrite(table.read().coalesce(1))
    table.append(spark.range(1), "tuesday")
    assert_rows(read_from_catalog(table), [[0], [0]])
    with pytest.raises(ValueError, match="rewritten"):
        table.read_without("tuesday")

    table.replace(spark.range(0))
    assert not table.has("monday")


def test_table_is_readable_without_superseded_directories(spark, warehouse, tmp_path):
    table = warehouse.table("silver_things")
    table.append(spark.range(2), "monday")
    table.rewrite(table.read())
    (superseded_dir,) = warehouse.superseded()
    Path(urlparse(superseded_dir).path).rename(tmp_path / "archived")

    assert table.labels() == {"monday"}
    assert_rows(read_from_catalog(table), [[0], [1]])


def test_managed_table_with_same_name_is_not_dropped(spark, warehouse):
    warehouse.table("silver_others").replace(spark.range(1))
    table = warehouse.table("silver_things")
    spark.range(3).write.saveAsTable(table.entry.identifier)

    with pytest.raises(ValueError, match="not an external table"):
        table.replace(spark.range(1))
    assert read_from_catalog(table).count() == 3


def test_quarantine_write_coalesces_small_partitions(spark, warehouse):
    rejected_df = spark.range(1000, numPartitions=20).filter("id % 50 = 0")
    assert (
        len(warehouse.table("quarantine_things").replace(rejected_df).inputFiles()) == 1
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_checkpoint_dir(spark) == checkpoint_dir
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
