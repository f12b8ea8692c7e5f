"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the output of the previous one, and all but the last preserve the input columns,
including any extra ones. Every stage processes full texts, treats null text as empty, and returns
no rows for empty input. `sf_dir` is the directory containing the Parquet tables `documents`,
`labels` and `benchmark`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidhouse.llm.decontamination import drop_contaminated
from bidhouse.llm.line_dedup import drop_duplicate_lines
from bidhouse.llm.near_duplicates import drop_near_duplicates
from bidhouse.llm.quality import drop_low_quality
from bidhouse.llm.queries import (
    QUALITY_THRESHOLD,
    pack_documents,
    train_quality_model,
    read_table,
)
from bidhouse.sources.scratch import materialize, replace_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    The classifier is trained on the labelled documents in `sf_dir`. Each row is scored on its text
    alone, so null or duplicate ids have no effect.
    """
    return drop_low_quality(docs, train_quality_model(spark, sf_dir), QUALITY_THRESHOLD)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every three-line window that occurred earlier, and recompute `n_chars`.

    A document that loses all its lines is dropped. Null ids sort first. Rows with the same id and
    text count as one document and are left for the next stage to deduplicate.
    """
    deduped = drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group.

    Rows that share an id are reduced to one. Rows with a null id or no words are never grouped.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text.

    Each row is checked on its text alone, so null or duplicate ids have no effect.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every piece of every row into a training sequence, regardless of the row's id."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    first_stage, *remaining_stages = (stage for _, stage in STAGES)
    docs = materialize(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for stage in remaining_stages:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs
