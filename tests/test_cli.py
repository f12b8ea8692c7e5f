"""Test the CLI in-process using the shared test SparkSession."""

from itertools import count
from pathlib import Path

import pytest

from bidhouse.cli import EXIT_REFUSED, main
from bidhouse.jobs import JOBS
from tests.support import assert_rows, write_file, write_sources


@pytest.fixture
def root(spark, tmp_path):
    write_sources(tmp_path)
    yield str(tmp_path)
    spark.catalog.setCurrentDatabase("default")


@pytest.fixture
def result_of(spark, tmp_path):
    run_ids = count()

    def run_cli(*args):
        output_path = str(tmp_path / f"output-{next(run_ids)}")
        assert main([*args, "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    return run_cli


def test_builds_and_queries_warehouse(root, result_of):
    assert result_of("refresh", root).count() == 15
    assert result_of("calendar", root, "--as-of", "2023-01-01").count() == 1461
    assert (
        result_of("cluster", root, "gold_transactions", "date_transaction").count() == 2
    )
    assert_rows(
        result_of("quarantine", root),
        [
            ("buyers", "valid_email", 1, 1),
            ("transactions", "valid_transactioner", 1, 1),
        ],
    )
    from_clause = (
        "FROM gold_transactions JOIN dim_calendar ON date_transaction = calendar_date"
    )
    assert_rows(
        result_of("sql", root, f"SELECT calendar_day {from_clause}"), [["Monday"]] * 2
    )
    assert_rows(
        result_of("run", "transaction_reconciliation", root), [(4, 1, 1, 2, 1, 1, 2)]
    )


def test_table_validation_failure_sets_exit_code(root, tmp_path):
    write_file(tmp_path / "source/sales/more.csv", "salesid,sales_type", "S-1,Direct")
    assert main(["refresh", root, "--feeds", "sales"]) == EXIT_REFUSED
    assert main(["run", "silver_sales", root]) == EXIT_REFUSED


def test_job_accepts_rules_from_command_line(root, result_of):
    result_of("ingest", root, "transactions")
    rule_args = [
        "--rule",
        "high",
        "transaction > 5",
        "--rule",
        "dated",
        "datetime IS NOT NULL",
    ]
    quarantined_df = result_of("run", "rule_set_split", root, *rule_args)
    assert_rows(
        quarantined_df.select("sales_id", "broken_rules"), [(404, "dated,high")]
    )


def test_audits_and_ingests_source_files(root, tmp_path, result_of):
    write_file(
        tmp_path / "source/buyers/odd.csv", "ID,name", "", "3,Cy", "4,Di,di,di@,web"
    )

    assert_rows(
        result_of("audit-files", root).filter("NOT header_ok"),
        [("buyers", "odd.csv", False, 2, 1, 1, 1)],
    )
    assert result_of("ingest", root, "buyers").count() == 4


def test_ingesting_exported_table_preserves_column_names(root, result_of):
    result_of("refresh", root, "--feeds", "sales")
    main(["export", root, "silver_sales"])
    ingested_df = result_of(
        "ingest", root, "sales", "--layer", "silver", "--dialect", "lossless"
    )

    assert ingested_df.columns == ["sales_id", "sales_type", "sales_days"]
    assert_rows(ingested_df, [("1", "Sale 7 days", "7"), ("2", "Direct", None)])


def test_watch_ingests_each_file_exactly_once(root, tmp_path, warehouse):
    main(["watch", root, "buyers"])
    write_file(tmp_path / "source/buyers/later.csv", "id", "3", "3")
    main(["watch", root, "buyers"])
    main(["watch", root, "buyers"])

    assert_rows(
        warehouse.table("bronze_buyers").read().select("file_name", "id"),
        [
            ("first.csv", "1"),
            ("first.csv", "2"),
            ("later.csv", "3"),
            ("later.csv", "3"),
        ],
    )


def test_refresh_reuses_streamed_bronze_table_without_rewriting_it(
    root, result_of, capsys
):
    for _ in range(2):
        main(["watch", root, "buyers"])
        report_df = result_of("refresh", root, "--from-bronze", "--feeds", "buyers")
    rebuilt_layers = ("quarantine", "silver", "gold")
    assert_rows(
        report_df.select("layer", "reused", "row_count"),
        [("bronze", True, 2), *((layer, False, 1) for layer in rebuilt_layers)],
    )

    main(["superseded", root])
    assert capsys.readouterr().out.split() == [
        *(f"file:{root}/{layer}/{layer}/buyers/v00000001" for layer in rebuilt_layers),
        f"file:{root}/gold/gold/calendar/v00000001",
    ]


def test_usage_errors_exit_with_message(root):
    with pytest.raises(SystemExit, match="run refresh first"):
        main(["sql", root, "SELECT 1"])
    with pytest.raises(SystemExit, match="takes no root"):
        main(["run", "sale_outcomes", root, "--root", root])


def test_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []
