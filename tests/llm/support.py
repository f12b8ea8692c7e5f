"""Synthetic documents for the corpus tests, including edge cases every operator must handle."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidhouse.llm.queries import get_tokenizer_path
from tests.support import make_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
VOCABULARY = [
    a + b + c for a in SYLLABLES for b in ["", *SYLLABLES] for c in ["", *SYLLABLES]
]

# Names of the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    score kept label tile host path found outcome start length ids offset item pool rank cell file
    template n_words position replica row _word _bits _document _lookup__document _spans _outcome
    _found _text _copy a.b
""".split()


def random_words(seed: int, count: int) -> list[str]:
    return Random(seed).choices(VOCABULARY, k=count)


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Ünï 中文 📦 a\u00a0b e\u0301 J\u030c ΟΔΟΣ it's <|endoftext|> x\x00y\x1c z 3.14",
    "\n".join(random_text(seed, 12) for seed in range(900, 3400)),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (id, text) rows plus columns with conflicting names."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        F.lit("other").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def token_ids(text: str | None, path: str | None = None) -> list[int]:
    """Return reference token ids by encoding the full text directly with the tokenizer."""
    return (
        _tokenizer(path or get_tokenizer_path())
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)
