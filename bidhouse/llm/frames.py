"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bloom filter size in 64-bit words, which is also the maximum number of rows it broadcasts.
BLOOM_FILTER_WORDS = 1 << 19
BROADCAST_BYTES = 32 << 20
ROW_OVERHEAD_BYTES = 96


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping null ids and replacing null text with empty strings."""
    texts = docs.select(
        F.col("doc_id").cast("long"), F.ifnull("text", F.lit("")).alias("text")
    )
    return texts.dropna(subset="doc_id")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is not a substring of any existing column name."""
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, variable_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast hint if a lookup table's estimated in-memory size fits `BROADCAST_BYTES`.

    Spark's own threshold uses compressed file sizes and ignores that the alternative is to shuffle
    the full corpus text. Larger tables fall back to that shuffle.
    """
    estimated_bytes = (
        df.agg(F.sum(F.lit(variable_bytes) + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    return F.broadcast(df) if estimated_bytes <= BROADCAST_BYTES else df


def bloom_prefilter(rows: DataFrame, key: str, lookup_keys: DataFrame) -> DataFrame:
    """Keep rows whose `key` is in `lookup_keys`, plus false positives, without shuffling `rows`.

    The lookup keys are hashed into a fixed-size bitmap. Apply this before a join to keep rows that
    cannot match out of the shuffle. The false positive rate rises as the bitmap fills.
    """
    bit_index = F.pmod(F.xxhash64(key), BLOOM_FILTER_WORDS * 64)
    word_index = F.shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    bitmap = lookup_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.getbit("_bits", bit_offset) == 1)
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")
