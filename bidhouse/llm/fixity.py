"""Audit the fixity of replicated WARC files using Merkle trees.

One tree is built per replica of a file. Its leaves are the record digests, and each node hashes the
ordered digests in an offset range. Roots are compared first, then only the children of mismatched
nodes, level by level, so the comparison cost is proportional to the amount of corruption.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidhouse.operators.frames import union_labelled
from bidhouse.sources.scratch import materialize

RECORD_COLUMNS = ("file", "offset", "length", "target_uri", "digest")


def audit_replicas(
    replicas: Mapping[str, DataFrame], leaf_bytes: int = 1 << 15, fan_out: int = 16
) -> DataFrame:
    """Compare named replicas, as returned by `read_warc`, and report the discrepancies in each.

    A record is valid if a majority of replicas contain it; the first replica breaks ties. Returns
    `file`, `replica`, `finding`, `offset`, `length`, `target_uri` and `restore_from`. Findings are:

    - `intact`: the whole file has the same root hash in all replicas.
    - `corrupt`: the bytes at this offset are not a valid record.
    - `missing`: a valid record is absent; `offset` is its location in the `restore_from` replica.
    - `moved`: a valid record is at a different offset than in most of its copies.

    A modified record is therefore both corrupt and missing, and an absent or empty file has all its
    records reported missing. Identical records within a file are matched in order. Rows with a null
    file or offset are ignored, as are extra columns. Rows are deduplicated, and a null digest is
    treated as the digest of empty content. Empty input returns no rows.
    """
    if leaf_bytes < 1 or fan_out < 2:
        raise ValueError(
            "a tree needs leaves of at least one byte and a fan-out of at least two"
        )
    projected = {name: df.select(*RECORD_COLUMNS) for name, df in replicas.items()}
    records = (
        union_labelled("replica", projected)
        .dropna(subset=["file", "offset"])
        .distinct()
    )
    records = materialize(
        records.withColumn("digest", F.ifnull("digest", _sha256(F.lit(""))))
    )

    # Level 0 holds the records. A node at level n + 1 covers `spans[n]` positions of level n.
    spans = [leaf_bytes]
    max_position = (records.agg(F.max("offset")).first()[0] or 0) // leaf_bytes
    while max_position > 0:
        spans = [*spans, fan_out]
        max_position = max_position // fan_out
    levels = [records.withColumn("position", F.col("offset"))]
    for span in spans:
        levels.append(materialize(_build_parent_nodes(levels[-1], span)))

    roots = suspects = levels.pop()
    for children, span in zip(reversed(levels), reversed(spans)):
        mismatched = materialize(_find_mismatched_nodes(suspects, len(replicas))).toDF(
            "file", "parent"
        )
        keyed_children = children.withColumn("parent", _parent_position(span))
        suspects = keyed_children.join(mismatched, ["file", "parent"], "left_semi")

    intact = roots.join(
        _find_mismatched_nodes(roots, len(replicas)), "file", "left_anti"
    ).select(
        "file",
        "replica",
        F.lit("intact").alias("finding"),
        F.lit(0).alias("offset"),
        "length",
    )
    return _findings(suspects, list(replicas)).unionByName(
        intact, allowMissingColumns=True
    )


def _sha256(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


def _parent_position(span: int) -> Column:
    return F.expr(f"position div {span}")


def _build_parent_nodes(nodes: DataFrame, span: int) -> DataFrame:
    child = F.concat_ws(":", "position", "length", F.hex("digest"))
    sorted_children = F.sort_array(
        F.collect_list(F.struct("position", child.alias("child")))
    )["child"]
    parents = nodes.groupBy(
        "file", "replica", _parent_position(span).alias("parent")
    ).agg(
        _sha256(F.array_join(sorted_children, ",")).alias("digest"),
        F.sum("length").alias("length"),
    )
    return parents.withColumnRenamed("parent", "position")


def _find_mismatched_nodes(nodes: DataFrame, n_replicas: int) -> DataFrame:
    replicas_match = (F.count("*") == n_replicas) & (F.min("digest") == F.max("digest"))
    compared = nodes.groupBy("file", "position").agg(replicas_match.alias("agreed"))
    return compared.filter(~F.col("agreed")).drop("agreed")


def _findings(suspects: DataFrame, names: Sequence[str]) -> DataFrame:
    """Classify the records under mismatched leaves by majority vote across replicas."""
    duplicate_window = Window.partitionBy(
        "file", "replica", "digest", "length"
    ).orderBy("offset")
    priority = F.array_position(F.lit(names), F.col("replica")).alias("priority")
    votes = (
        suspects.withColumn("occurrence", F.row_number().over(duplicate_window))
        .groupBy("file", "digest", "length", "occurrence")
        .agg(
            F.sort_array(F.collect_list(F.struct(priority, "replica", "offset"))).alias(
                "copies"
            ),
            F.min("target_uri").alias("target_uri"),
        )
    )
    copies = F.col("copies")

    def count_offset_mismatches(copy: Column) -> Column:
        return F.size(F.filter(copies, lambda other: other["offset"] != copy["offset"]))

    ranked = F.transform(
        copies, lambda copy: F.struct(count_offset_mismatches(copy), copy.alias("copy"))
    )
    has_majority = 2 * F.size(copies) + (copies[0]["priority"] == 1).cast("int") > len(
        names
    )
    per_replica = votes.withColumn("replica", F.explode(F.lit(names))).withColumns(
        {
            "model": F.when(has_majority, F.array_min(ranked)["copy"]),
            "own": F.get(
                F.filter(copies, lambda copy: copy["replica"] == F.col("replica")), 0
            ),
        }
    )
    expected, actual = F.col("model"), F.col("own")
    finding = (
        F.when(expected.isNull(), "corrupt")
        .when(actual.isNull(), "missing")
        .otherwise("moved")
    )
    return per_replica.filter(~actual["offset"].eqNullSafe(expected["offset"])).select(
        "file",
        "replica",
        finding.alias("finding"),
        F.coalesce(actual["offset"], expected["offset"]).alias("offset"),
        "length",
        "target_uri",
        F.when(actual.isNull(), expected["replica"]).alias("restore_from"),
    )
