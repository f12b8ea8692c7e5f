"""Document quality scoring with a kernel classifier trained on text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidhouse.llm.arrays import to_list_array
from bidhouse.llm.frames import select_texts_with_id, bloom_prefilter
from bidhouse.llm.kernel_ridge import KernelClassifier, KernelRidgeConfig
from bidhouse.llm.tasks import Batches, Outputs, make_arrow_udf, map_batches
from bidhouse.llm.text_statistics import STATISTIC_NAMES, text_statistics
from bidhouse.operators.joins import skew_join
from bidhouse.sources.scratch import materialize, release


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: KernelRidgeConfig = KernelRidgeConfig()
) -> KernelClassifier:
    """Train a classifier on the documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    Other labels and null ids are ignored. Multiple labels for an id are averaged, and duplicate
    documents count as separate examples. With no training data, every text scores 1.
    """
    doc_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy(
        F.col("doc_id").cast("long")
    )
    doc_labels = materialize(doc_labels.agg(F.avg("quality")).toDF("doc_id", "label"))

    def extract_features(batches: Batches) -> Outputs:
        for batch in batches:
            stats = text_statistics(batch["text"])
            yield batch["doc_id"], to_list_array(
                stats.ravel(), np.arange(len(stats) + 1) * stats.shape[1]
            )

    # Extract features before the join to avoid shuffling the full text.
    texts = bloom_prefilter(select_texts_with_id(docs), "doc_id", doc_labels)
    features = map_batches(texts, extract_features, "doc_id long, inputs array<double>")
    examples = materialize(skew_join(features, doc_labels, ["doc_id"]).drop("doc_id"))
    model = config.fit(examples, len(STATISTIC_NAMES))
    release(doc_labels, examples)
    return model


def score_documents(docs: DataFrame, model: KernelClassifier) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its quality is 1.

    The score depends only on the full text, with null treated as empty. Null and duplicate ids
    pass through, other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", _score_column(docs.sparkSession, model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: KernelClassifier, threshold: float
) -> DataFrame:
    """Filter `docs` to the rows that score at least `threshold`, keeping all columns."""
    return docs.filter(_score_column(docs.sparkSession, model) >= threshold)


def _score_column(spark: SparkSession, model: KernelClassifier) -> Column:
    def score(texts: pa.Array) -> np.ndarray:
        return model.probabilities(text_statistics(texts))

    return make_arrow_udf(spark, score, "double")("text")
