"""End-to-end tests of the corpus jobs and pipeline on sample, synthetic and empty data."""

import html
import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from bidhouse.llm import queries
from bidhouse.llm.cli import JOBS, main
from tests.llm.support import EDGE_CASE_TEXTS, make_documents
from tests.support import DEFINITIONS, assert_rows, rows_of, sample_data_dir

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")


def sample(table, scale="sf0.001"):
    return pq.read_table(f"{sample_data_dir(scale)}/{table}.parquet")


@pytest.mark.parametrize("name", sorted(JOBS.keys() & DEFINITIONS.keys()))
def test_job_matches_reference_sql(spark, name):
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in TABLES:
            connection.register(table, sample(table, "sf0.01"))
        expected = pa.table(connection.sql(DEFINITIONS[name]))
    result = JOBS[name](spark, sample_data_dir("sf0.01"))

    assert result.columns == expected.column_names
    assert_rows(result, rows_of(expected))


def test_empty_tables_yield_no_rows(spark, tmp_path):
    for table in TABLES:
        pq.write_table(sample(table)[:0], tmp_path / f"{table}.parquet")
    jobs = [corpus_pipeline.run, *JOBS.values()]
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert not any(pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs))


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    result = queries.document_quality(spark, sample_data_dir("sf0.01")).toArrow()
    predictions = {
        doc_id: pred for doc_id, is_held_out, _, pred in rows_of(result) if is_held_out
    }
    labels = sample("labels", "sf0.01").to_pylist()
    held_out = [row for row in labels if row["doc_id"] in predictions]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in held_out
    ) > 0.9 * len(held_out)

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(sample("documents", "sf0.01"), tmp_path / "documents.parquet")
    assert_rows(queries.document_quality(spark, str(tmp_path)), rows_of(result))


def test_page_texts_extracts_article_text(spark, tmp_path):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    main(
        [
            "run",
            "page_texts",
            sample_data_dir("sf0.1"),
            "--output",
            str(tmp_path / "texts"),
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "texts")).select("page_id", "text"),
        [
            (page["page_id"], extract_article(page["html"]))
            for page in sample("pages", "sf0.1").to_pylist()
        ],
    )


def test_stages_handle_edge_cases_and_preserve_extra_columns(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, None)]
    docs = make_documents(spark, rows).selectExpr("*", "CAST(NULL AS long) AS n_chars")
    quality_df, line_dedup_df, near_dedup_df, clean_df, packed_df = (
        stage(spark, docs, sample_data_dir("sf0.001"))
        for _, stage in corpus_pipeline.STAGES
    )

    assert all(
        df.dtypes == docs.dtypes
        for df in (quality_df, line_dedup_df, near_dedup_df, clean_df)
    )
    assert set(rows_of(quality_df)) <= set(rows_of(docs))
    assert_rows(
        line_dedup_df.select("doc_id", "text", "n_chars"),
        [(doc_id, text, None if text is None else len(text)) for doc_id, text in rows],
    )
    assert_rows(near_dedup_df, set(rows_of(docs)))
    assert_rows(clean_df, rows_of(docs))
    assert_rows(
        packed_df.filter("piece = 0").select("doc_id"), [row[:1] for row in rows]
    )
