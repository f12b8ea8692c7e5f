"""Corpus jobs with production settings. Each reads Parquet tables from a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidhouse.llm.decontamination import detect_contamination
from bidhouse.llm.kernel_ridge import KernelClassifier
from bidhouse.llm.line_dedup import deduplicate_lines
from bidhouse.llm.near_duplicates import find_near_duplicate_groups
from bidhouse.llm.neighbours import find_nearest_neighbours
from bidhouse.llm.packing import split_documents, pack
from bidhouse.llm.quality import fit_quality_model, score_documents
from bidhouse.llm.site_templates import extract_main_text
from bidhouse.llm.token_store import read_token_store, write_token_store
from bidhouse.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from bidhouse.sources.scratch import create_scratch_folder

TOKENIZER_NAME = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
PACKED_END_ID, STORED_END_ID = 0, 2
QUALITY_THRESHOLD = 0.7
QUERY_STRIDE = 20
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 75% five-word shingle similarity, marking one per group as kept."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into as few training sequences as possible."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. `held_out` flags the 25% excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, train_quality_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write all documents as compressed token ids, then read back their counts and checksums.

    If `store` is omitted, the files go to a scratch folder that lasts until the application ends.
    """
    store = store or f"{create_scratch_folder(spark)}/tokens"
    docs = read_table(spark, data_dir, "documents")
    write_token_store(docs, store, get_tokenizer_path(), STORED_END_ID)
    return read_token_store(spark, store).select(
        "doc_id",
        "start",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to decision trees trained on the rules."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarise the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of three or more lines across the corpus, keeping the first occurrence."""
    return deduplicate_lines(read_table(spark, data_dir, "documents")).drop("removed")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_NAME}"


def pack_documents(docs: DataFrame) -> DataFrame:
    """Split `docs` into pieces and assign them to training sequences of the production length."""
    pieces = split_documents(docs, get_tokenizer_path(), SEQUENCE_TOKENS, PACKED_END_ID)
    return pack(pieces, SEQUENCE_TOKENS)


def train_quality_model(spark: SparkSession, data_dir: str) -> KernelClassifier:
    """Train the classifier on the documents and labels in `data_dir`, excluding the holdout set."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
