"""Finding benchmark passages in a corpus with an Aho-Corasick automaton.

Texts are normalised to their words: runs of digits, letters and non-ASCII characters, with A-Z
lower-cased. One automaton holds every window of the benchmark, so a text is scanned once however
many items there are, and the corpus is not shuffled. A benchmark too large for one automaton is
split by item, and each further part costs a scan and adds its findings to those of the first.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidhouse.llm.frames import unique_column_name
from bidhouse.llm.tasks import make_arrow_udf
from bidhouse.operators.frames import union_all
from bidhouse.operators.joins import skew_join
from bidhouse.sources.scratch import materialize

BenchmarkItems = tuple[tuple[str | None, bytes], ...]
Span = tuple[int, int, int, int]

SPANS_SCHEMA = "array<struct<start_word: long, end_word: long, start: long, end: long>>"
FINDINGS_SCHEMA = (
    f"struct<n_words: long, item_ids: array<string>, spans: {SPANS_SCHEMA}>"
)

ASCII_WORD_BYTES = (string.ascii_letters + string.digits).encode()
NORMALIZATION_TABLE = bytes(
    b if b > 127 or b in ASCII_WORD_BYTES else 32 for b in range(256)
).lower()


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if `percent` of its words, and at least one, lie in windows.

    A window is `window` consecutive words of one of an item's `fields`, such as its question or
    its answer, or all words of a shorter field. An automaton gets about `max_states` states, of
    some 80 bytes each.
    """

    window: int = 13
    percent: float = 5
    fields: Sequence[str] = ("text",)
    max_states: int = 4_000_000

    def is_met(self, findings: Column) -> Column:
        n_hit = _count_span_words(findings["spans"])
        return (n_hit > 0) & (100 * n_hit >= self.percent * findings["n_words"])


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Per row: `doc_id`, `n_words`, `n_hit`, `contaminated`, `item_ids` and `spans`.

    `item_ids` are those of the items found, sorted as text. `spans` are the stretches of hit words,
    counted in words and in characters of the original text, from 0 and with the end excluded.

    Each row is judged alone and on its whole text, so null and repeated ids pass through. Null text
    has no words, in a document as in an item. An item without an id marks words but is not listed.
    Other columns are ignored. No documents give no rows, and no items give no hits.
    """
    found = _with_findings(docs.select("doc_id", "text"), benchmark, rule, "found")
    return found.select(
        "doc_id",
        "found.n_words",
        _count_span_words(F.col("found.spans")).alias("n_hit"),
        rule.is_met(F.col("found")).alias("contaminated"),
        "found.item_ids",
        "found.spans",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """The rows of `docs`, in all its columns, that `contamination` does not flag."""
    name = unique_column_name(docs, "_found")
    return (
        _with_findings(docs, benchmark, rule, name)
        .filter(~rule.is_met(F.col(name)))
        .drop(name)
    )


def _with_findings(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule, name: str
) -> DataFrame:
    def findings(
        items: BenchmarkItems, earlier: Column = F.lit(None).cast(FINDINGS_SCHEMA)
    ) -> Column:
        scan = make_arrow_udf(
            docs.sparkSession,
            _ContaminationScanner(items, rule.window),
            FINDINGS_SCHEMA,
        )
        # Declared thus, the scan is not repeated for each filter on its result.
        return scan.asNondeterministic()(F.col("text").cast("binary"), earlier)

    first, *others = _parts(benchmark, rule)
    if not others:
        return docs.withColumn(name, findings(first))

    key = unique_column_name(docs, "_text")
    keyed = docs.withColumn(key, F.sha2("text", 256))
    hits = union_all(
        keyed.select(key, findings(items).alias("found")) for items in others
    )
    gathered = F.struct(
        F.max("found.n_words"),
        F.flatten(F.collect_set("found.item_ids")),
        F.flatten(F.collect_set("found.spans")),
    ).cast(FINDINGS_SCHEMA)
    earlier = (
        hits.filter(F.size("found.spans") > 0).groupBy(key).agg(gathered.alias(name))
    )
    joined = skew_join(keyed, materialize(earlier), [key], "left").drop(key)
    return joined.withColumn(name, findings(first, F.col(name)))


def _parts(benchmark: DataFrame, rule: ContaminationRule) -> list[BenchmarkItems]:
    """The items, in as few parts as keep each automaton within its size."""
    texts = F.array(
        *(F.col(field).cast("string").cast("binary") for field in rule.fields)
    )
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(texts).alias("text")
    )
    items = items.dropna(subset="text").distinct()
    most_states = rule.window * (items.agg(F.sum(F.length("text"))).first()[0] or 1)
    count = math.ceil(most_states / rule.max_states)
    parts = (
        items.filter(F.pmod(F.xxhash64("text"), count) == part) for part in range(count)
    )
    return [
        tuple((item_id, bytes(text)) for item_id, text in part.collect())
        for part in parts
    ]


def _count_span_words(spans: Column) -> Column:
    none = F.lit(0).cast("long")
    return F.aggregate(
        spans, none, lambda n, span: n + span["end_word"] - span["start_word"]
    )


@dataclass(frozen=True)
class _ContaminationScanner:
    """Gives the findings for batches of texts. Its automaton lasts as long as the task."""

    items: BenchmarkItems
    window: int

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        return _build_automaton(self.items, self.window)

    def __call__(self, texts: pa.Array, earlier: pa.Array) -> list[tuple]:
        results = []
        for text, before in zip(texts, earlier.to_pylist()):
            n_words, item_ids, spans = _find_matches(
                self.automaton, text.as_py() or b""
            )
            if before:
                item_ids.update(before["item_ids"])
                spans.extend(tuple(span.values()) for span in before["spans"])
            results.append((n_words, sorted(item_ids - {None}), _merge_spans(spans)))
        return results


def _build_automaton(items: BenchmarkItems, window: int) -> ahocorasick.Automaton:
    """Every window, with its number of words and the ids of the items that have it."""
    automaton = ahocorasick.Automaton()
    for item_id, text in items:
        words = text.translate(NORMALIZATION_TABLE).split()
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            pattern = _pad_with_spaces(words[start : start + size]).decode("latin-1")
            if pattern not in automaton:
                automaton.add_word(pattern, (size, set()))
            automaton.get(pattern)[1].add(item_id)
    automaton.make_automaton()
    return automaton


def _find_matches(
    automaton: ahocorasick.Automaton, text: bytes
) -> tuple[int, set, list[Span]]:
    """A text's number of words, the items in it, and the span of each occurrence of a window."""
    blanked = text.translate(NORMALIZATION_TABLE)
    words = blanked.split()
    normal = _pad_with_spaces(words)
    matches = list(automaton.iter(normal.decode("latin-1"))) if len(automaton) else []
    if not matches:
        return len(words), set(), []

    spaces = np.flatnonzero(np.frombuffer(normal, np.uint8) == 32)
    ends = spaces.searchsorted([last_byte for last_byte, _ in matches])
    starts = ends - [size for _, (size, _) in matches]
    edges = _word_offsets(blanked)
    spans = np.column_stack([starts, ends, edges[starts, 0], edges[ends - 1, 1]])
    item_ids = set().union(*(owners for _, (_, owners) in matches))
    return len(words), item_ids, list(map(tuple, spans.tolist()))


def _pad_with_spaces(words: list[bytes]) -> bytes:
    """The words with a space on both sides of each, so that only whole words match."""
    return b" " + b" ".join(words) + b" "


def _word_offsets(blanked: bytes) -> np.ndarray:
    """The characters at which each word starts and ends. Blanking has moved no byte."""
    codes = np.frombuffer(blanked, np.uint8)
    characters = codes[codes & 0xC0 != 0x80]
    return np.flatnonzero(
        np.diff(characters != 32, prepend=False, append=False)
    ).reshape(-1, 2)


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start_word, end_word, start, end in sorted(spans):
        if merged and start_word <= merged[-1][1]:
            start_word, reached_word, start, reached = merged.pop()
            end_word = max(end_word, reached_word)
            end = max(end, reached)
        merged.append((start_word, end_word, start, end))
    return merged
