"""Corpus-wide passage deduplication using sliding windows of lines.

Only 128-bit window hashes are shuffled to find duplicates. First occurrences are found with an
aggregation and joined back with a skew join, so a passage can be arbitrarily frequent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidhouse.functions.hints import pushdown_barrier
from bidhouse.llm.frames import broadcast_if_small, unique_column_name
from bidhouse.operators.joins import skew_join
from bidhouse.sources.scratch import materialize, release


def deduplicate_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove duplicate passages and report what was removed.

    Returns `doc_id`, the remaining `text`, `n_lines`, `n_removed` and the `removed` spans for each
    input row.

    Lines are split on line feeds and compared exactly. Any `window_size` consecutive lines that
    occurred earlier, ordered by `doc_id` and then position, are removed, even within one document.
    Overlapping windows are merged into zero-based, end-exclusive spans of line numbers.

    All-blank windows are never duplicates, and texts with fewer than `window_size` lines have no
    windows. Null and empty texts have no lines, and null text stays null. Null ids sort first.
    Rows with the same id and text count as one document and get the same result; other rows that
    share an id are ordered by text hash. Texts are not truncated, other columns are ignored, and
    empty input gives empty output.
    """
    texts = docs.select("doc_id", "text")
    return _with_dedup_result(texts, window_size, "outcome").select(
        "doc_id", "outcome.*"
    )


def drop_duplicate_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Deduplicate `text` as in `deduplicate_lines`, preserving all columns of `docs`.

    Documents that lose all their lines are dropped. Documents that had no lines are kept.
    """
    result_col = unique_column_name(docs, "_outcome")
    result = F.col(result_col)
    should_keep = (result["n_removed"] == 0) | (result["n_removed"] < result["n_lines"])
    retained_docs = _with_dedup_result(docs, window_size, result_col).filter(
        should_keep
    )
    return retained_docs.withColumn("text", result["text"]).drop(result_col)


def _with_dedup_result(docs: DataFrame, window_size: int, result_col: str) -> DataFrame:
    key_col = unique_column_name(docs, "_document")
    spans_col = unique_column_name(docs, "_spans")
    keyed_docs = docs.withColumn(
        key_col, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    duplicate_spans = _find_duplicate_spans(
        keyed_docs.select(F.col(key_col).alias("document"), "text"), window_size
    )
    joined = skew_join(
        keyed_docs, duplicate_spans.toDF(key_col, spans_col), [key_col], "left"
    )
    result = _bind(_split_lines(), lambda lines: _remove_spans(lines, F.col(spans_col)))
    return joined.withColumn(result_col, pushdown_barrier(result)).drop(
        key_col, spans_col
    )


def _find_duplicate_spans(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the merged line spans to remove from each `document` that has duplicate windows."""
    hashes = _bind(_split_lines(), lambda lines: _window_hashes(lines, window_size))
    exploded = texts.select("document", F.posexplode(hashes).alias("start", "hash"))
    windows = materialize(
        exploded.select("hash.*", F.struct("document", "start").alias("place"))
    )
    duplicate_hashes = materialize(
        windows.dropna(subset="high")
        .groupBy("high", "low")
        .agg(F.min("place").alias("first"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    duplicates = skew_join(windows, duplicate_hashes, ["high", "low"]).filter(
        F.col("place") != F.col("first")
    )
    starts_by_doc = duplicates.groupBy("place.document").agg(
        F.sort_array(F.collect_set("place.start")).alias("starts")
    )
    spans = _merge_windows(F.col("starts"), window_size).alias("spans")
    duplicate_spans = materialize(starts_by_doc.select("document", spans))
    release(windows, duplicate_hashes)
    return broadcast_if_small(duplicate_spans, 32 * F.size("spans"))


def _split_lines() -> Column:
    return F.when(F.col("text") != "", F.split("text", "\n")).otherwise(F.array())


def _window_hashes(lines: Column, window_size: int) -> Column:
    """Return the hash of each sliding window of lines, with null for all-blank windows."""

    def hash_window(window: Column) -> Column:
        hash_parts = F.xxhash64(window).alias("high"), F.xxhash64(
            F.lit(1), window
        ).alias("low")
        has_text = F.exists(window, lambda line: F.trim(line, F.lit(" \t\r")) != "")
        return F.when(has_text, F.struct(*hash_parts))

    starts = F.sequence(F.lit(1), F.size(lines) - window_size + 1)
    hashes = F.transform(
        starts, lambda start: hash_window(F.slice(lines, start, window_size))
    )
    return F.when(F.size(lines) >= window_size, hashes)


def _merge_windows(starts: Column, window_size: int) -> Column:
    """Merge overlapping or adjacent windows into spans. `starts` must be sorted ascending."""

    def has_gap(prev_start: Column, next_start: Column) -> Column:
        return F.ifnull(next_start - prev_start > window_size, F.lit(True))

    first_starts = F.filter(
        starts, lambda start, i: has_gap(F.get(starts, i - 1), start)
    )
    last_starts = F.filter(
        starts, lambda start, i: has_gap(start, F.get(starts, i + 1))
    )
    return F.zip_with(
        first_starts,
        last_starts,
        lambda first, last: F.struct(
            first.alias("start"), (last + window_size).alias("end")
        ),
    )


def _remove_spans(lines: Column, spans: Column) -> Column:
    gap_starts = F.array_prepend(spans["end"], 0)
    gap_ends = F.array_append(spans["start"], F.size(lines))
    retained_slices = F.zip_with(
        gap_starts, gap_ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    removed = F.ifnull(spans, F.array())
    n_removed = F.aggregate(
        removed, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return F.struct(
        F.ifnull(F.array_join(F.flatten(retained_slices), "\n"), "text").alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        n_removed.cast("long").alias("n_removed"),
        removed.alias("removed"),
    )


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it inside a loop."""
    return F.transform(F.array(value), func)[0]
