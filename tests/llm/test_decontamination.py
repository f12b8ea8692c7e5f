"""Test contamination detection against a brute-force search, using synthetic benchmark items."""

import re

import pytest

from bidhouse.llm.decontamination import (
    ContaminationRule,
    detect_contamination,
    drop_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows, make_df

ITEMS = [
    (2, random_text(2, 30)),
    (10, random_text(2, 20)),
    (10, random_text(2, 20)),
    (11, "What is 2+2?"),
    (12, "Élan"),
    (13, None),
    (14, "?!"),
    (None, "nameless item"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    random_text(2, 30),
    random_text(2, 12),
    " -- ".join(random_words(2, 30)[5:18]),
    f"{random_text(3, 247)} {random_text(2, 13)}",
    f"{random_text(3, 248)} {random_text(2, 13)}",
    f"{EDGE_CASE_TEXTS[-1]} {random_text(2, 14)}",
    "WHAT_is 2 2, what is 2 22",
    "élan Élan xÉlan",
    "a nameless item",
]


def make_benchmark(spark, items=ITEMS):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", items))


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_contamination(text):
    doc_words = split_words(text)
    hits = set()
    item_ids = set()
    for item_id, item_text in ITEMS:
        item_words = split_words(item_text)
        n = min(13, len(item_words))
        ngrams = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)}
        for i in range(len(doc_words) if n else 0):
            if tuple(doc_words[i : i + n]) in ngrams:
                hits.update(range(i, i + n))
                item_ids.add(item_id)
    sorted_ids = sorted(map(str, item_ids - {None}))
    return (
        len(doc_words),
        len(hits),
        bool(hits) and 20 * len(hits) >= len(doc_words),
        sorted_ids,
    )


@pytest.mark.parametrize("max_states", [10**6, 1500])
def test_matches_brute_force_with_single_or_multiple_automata(spark, max_states):
    rows = [*enumerate(TEXTS), (6, TEXTS[6]), (None, TEXTS[6])]
    docs = make_documents(spark, rows)
    rule = ContaminationRule(max_states=max_states)
    expected = [(doc_id, *expected_contamination(text)) for doc_id, text in rows]

    assert_rows(
        detect_contamination(docs, make_benchmark(spark), rule).drop("spans"), expected
    )
    clean_df = drop_contaminated(docs, make_benchmark(spark), rule)
    assert clean_df.columns == docs.columns
    assert_rows(clean_df.select("doc_id"), [row[:1] for row in expected if not row[3]])


def test_question_and_answer_spans_index_into_original_text(spark):
    benchmark = make_df(
        spark, "item_id int, question string, answer string", [(1, "née who?", "Bo")]
    )
    text = "📦 Ünï:  Née,\nWHO was it? (bo)"
    rule = ContaminationRule(fields=("question", "answer"))

    result = detect_contamination(
        make_documents(spark, [(1, text)]), benchmark, rule
    ).first()
    assert [text[span.start : span.end] for span in result.spans] == ["Née,\nWHO", "bo"]
    assert [(span.start_word, span.end_word) for span in result.spans] == [
        (2, 4),
        (6, 7),
    ]


def test_empty_benchmark_yields_no_matches(spark):
    result = detect_contamination(
        make_documents(spark, [(1, "a b")]), make_benchmark(spark, [])
    )
    assert_rows(result, [(1, 2, 0, False, [], [])])
