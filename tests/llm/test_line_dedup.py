"""Test line deduplication against hand-written cases and a single-pass reference implementation."""

from random import Random

from pyspark.sql import functions as F

from bidhouse.llm.line_dedup import deduplicate_lines, drop_duplicate_lines
from tests.llm.support import EDGE_CASE_TEXTS, make_documents
from tests.support import assert_rows, final_plan


def reference_line_dedup(texts):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n") if text else [], set()
        for start in range(len(lines) - 2):
            window = tuple(lines[start : start + 3])
            if window in seen and "".join(window).strip(" \t\r"):
                removed_indices.update(range(start, start + 3))
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results.append(
            (doc_id, text and deduped_text, len(lines), len(removed_indices))
        )
    return results


def make_multiline_rows(*rows):
    return [(doc_id, "\n".join(letters)) for doc_id, letters in rows]


def test_overlapping_windows_merge_into_spans(spark):
    docs = make_documents(
        spark, make_multiline_rows((2, "xabcdyyabcab"), (1, "abcd"), (3, "ab"))
    )
    spans = F.transform("removed", lambda span: F.array(span["start"], span["end"]))
    assert_rows(
        deduplicate_lines(docs).select("doc_id", F.replace("text", F.lit("\n")), spans),
        [(1, "abcd", []), (2, "xyyab", [[1, 5], [7, 10]]), (3, "ab", [])],
    )


def test_matches_reference_without_python_udfs(spark):
    rng = Random(0)
    lines = ["a", "b", "c", "A", "a ", "", " ", "d", "e"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(30))) for _ in range(80)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "\n\n\n\n", "\n\n\n\n"]
    result = deduplicate_lines(make_documents(spark, enumerate(texts))).drop("removed")

    assert_rows(result, reference_line_dedup(texts))
    assert "Python" not in final_plan(result)


def test_drops_emptied_documents_and_handles_null_and_duplicate_ids(spark):
    rows = make_multiline_rows(
        (None, "abc"), (1, "abc"), (2, "defg"), (2, "defg"), (3, "defh"), (4, "")
    )
    docs = make_documents(spark, [*rows, (5, None)])
    deduped = drop_duplicate_lines(docs)

    assert deduped.columns == docs.columns
    assert_rows(
        deduped.select("doc_id", "text"),
        [
            *make_multiline_rows(
                (None, "abc"), (2, "defg"), (2, "defg"), (3, "h"), (4, "")
            ),
            (5, None),
        ],
    )
