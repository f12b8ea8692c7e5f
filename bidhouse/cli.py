"""Build, inspect and report on a marketplace warehouse."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from bidhouse.audits.rejections import count_quarantine_violations
from bidhouse.audits.source_data import audit_source_folders
from bidhouse.incremental.update import update_warehouse
from bidhouse.jobs import JOBS
from bidhouse.operators.rules import RuleViolationError, RuleSet
from bidhouse.plans.bronze import CsvSource, export_csv, ingest
from bidhouse.plans.calendar import publish_calendar
from bidhouse.plans.datasets import DATASETS, register_datasets
from bidhouse.plans.erasure import erase_buyers
from bidhouse.plans.layout import recluster
from bidhouse.plans.onboarding import FeedDeclaration, onboard
from bidhouse.plans.refresh import refresh_warehouse
from bidhouse.plans.screening import publish_validated
from bidhouse.session import build_session
from bidhouse.sources.csv_files import LOSSLESS_DIALECT, SOURCE_DIALECT
from bidhouse.sources.feeds import FEEDS
from bidhouse.sources.warehouse import LAYERS, SOURCE_LAYER, Warehouse
from bidhouse.streaming.layers import ingest_files

log = logging.getLogger("bidhouse")

DIALECTS = {"source": SOURCE_DIALECT, "lossless": LOSSLESS_DIALECT}
JOB_OPTIONS = ("root", "as_of", "cutoff", "seed", "rules")
PREVIEW_ROWS = 40
EXIT_REFUSED, EXIT_OLD_VERSIONS = 3, 4


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except RuleViolationError as violation:
        log.error("nothing is published: %s", violation)
        return EXIT_REFUSED
    except (FileExistsError, FileNotFoundError) as error:
        raise SystemExit(str(error)) from error


def _refresh(options: Namespace) -> int:
    """Rebuild all layers from the CSV source folders and regenerate the calendar."""
    csv_source = CsvSource(SOURCE_LAYER, DIALECTS[options.dialect], options.by_header)
    source = None if options.from_bronze else csv_source
    report = refresh_warehouse(
        build_session(),
        options.root,
        source,
        options.resume,
        options.database,
        options.feeds,
        options.as_of,
    )
    _write_or_show(report, options)
    return 0 if report.filter("NOT published").isEmpty() else EXIT_REFUSED


def _update(options: Namespace) -> int:
    """Incrementally update all layers with source files added since the last refresh or update."""
    source = CsvSource(SOURCE_LAYER, DIALECTS[options.dialect], options.by_header)
    report = update_warehouse(build_session(), options.root, source)
    _write_or_show(report, options)
    return 0 if report.filter("NOT up_to_date").isEmpty() else EXIT_REFUSED


def _onboard(options: Namespace) -> None:
    """Build the bronze, quarantine and silver tables for a new feed from its declaration."""
    feed = FeedDeclaration.from_json(options.declaration.read_text(encoding="utf-8"))
    valid_df, _ = onboard(
        _warehouse(options), feed, CsvSource(dialect=DIALECTS[options.dialect])
    )
    _write_or_show(valid_df, options)


def _publish(options: Namespace) -> None:
    """Publish a copy of a table only if every row passes the given rules."""
    warehouse = _warehouse(options)
    rules = RuleSet(dict(options.rules))
    df = warehouse.table(options.table).read()
    _write_or_show(publish_validated(warehouse, options.name, df, rules), options)


def _erase(options: Namespace) -> int:
    """Erase buyers from all layers if their last transaction was before the cutoff date."""
    report = erase_buyers(build_session(), options.root, options.cutoff)
    _write_or_show(report, options)
    return 0 if report.filter("old_versions > 0").isEmpty() else EXIT_OLD_VERSIONS


def _ingest(options: Namespace) -> None:
    """Overwrite a bronze table with the CSV files in a layer's folder."""
    source = CsvSource(options.layer, DIALECTS[options.dialect], options.by_header)
    _write_or_show(ingest(_warehouse(options), options.subject, source), options)


def _export(options: Namespace) -> None:
    """Export a table to its layer's folder as CSV files in the lossless dialect."""
    warehouse = _warehouse(options)
    export_csv(warehouse, options.table, warehouse.table(options.table).read())


def _watch(options: Namespace) -> None:
    """Append new CSV files from a feed's source folder to its bronze table."""
    job = ingest_files(FEEDS[options.feed], _warehouse(options))
    job.start(options.every).awaitTermination()


def _calendar(options: Namespace) -> None:
    """Rebuild the calendar dimension."""
    _write_or_show(publish_calendar(_warehouse(options), options.as_of), options)


def _cluster(options: Namespace) -> None:
    """Rewrite a table clustered by the given columns."""
    _write_or_show(
        recluster(_warehouse(options).table(options.table), options.columns), options
    )


def _superseded(options: Namespace) -> None:
    """List old versions and incomplete writes, which are safe to delete when no job is running."""
    for folder in _warehouse(options).superseded():
        print(folder)


def _quarantine(options: Namespace) -> None:
    """Count the stored quarantine rows that violate each rule."""
    _write_or_show(count_quarantine_violations(_warehouse(options)), options)


def _audit_files(options: Namespace) -> None:
    """Check the source folders for header changes and field count mismatches."""
    _write_or_show(audit_source_folders(_warehouse(options)), options)


def _sql(options: Namespace) -> None:
    """Run a Spark SQL query over the warehouse's datasets."""
    warehouse = _warehouse(options)
    if not register_datasets(warehouse):
        raise FileNotFoundError(f"{options.root} holds no dataset; run refresh first")
    warehouse.spark.catalog.setCurrentDatabase(warehouse.database)
    _write_or_show(warehouse.spark.sql(options.query), options)


def _run(options: Namespace) -> None:
    """Run a job on a folder of feed exports or on a warehouse."""
    job = JOBS[options.job]
    parameters = inspect.signature(job).parameters
    kwargs = {
        name: value
        for name in JOB_OPTIONS
        if (value := getattr(options, name)) is not None
    }
    if unsupported := kwargs.keys() - parameters.keys():
        raise SystemExit(f"{options.job} takes no {', '.join(sorted(unsupported))}")
    if "rules" in kwargs:
        kwargs["rules"] = RuleSet(dict(kwargs["rules"]))
    if "strict" in parameters:
        kwargs["strict"] = True
    _write_or_show(job(build_session(), options.data_dir, **kwargs), options)


def _jobs(options: Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.root, options.database)


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(PREVIEW_ROWS, truncate=40)


def _build_parser() -> ArgumentParser:
    output_args = ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="store the result in this new folder, as Parquet"
    )
    location_args = ArgumentParser(add_help=False)
    location_args.add_argument("root", help="the warehouse's root location")
    location_args.add_argument(
        "--database", help="the catalog database in which to publish tables"
    )
    warehouse_args = ArgumentParser(
        add_help=False, parents=[location_args, output_args]
    )
    csv_args = ArgumentParser(add_help=False, parents=[warehouse_args])
    csv_args.add_argument("--dialect", choices=DIALECTS, default="source")
    csv_args.add_argument(
        "--by-header", action="store_true", help="let each file name its columns"
    )

    parser = ArgumentParser(prog="bidhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    refresh_cmd = add_command("refresh", _refresh, csv_args)
    refresh_cmd.add_argument(
        "--resume", action="store_true", help="finish a refresh that was stopped"
    )
    refresh_cmd.add_argument(
        "--from-bronze", action="store_true", help="do not ingest again"
    )
    refresh_cmd.add_argument("--feeds", nargs="+", choices=FEEDS, default=list(FEEDS))
    refresh_cmd.add_argument(
        "--as-of", type=date.fromisoformat, help="the calendar's today"
    )
    add_command("update", _update, csv_args)
    add_command("onboard", _onboard, csv_args).add_argument(
        "declaration", type=Path, help="a JSON file"
    )
    rule_kwargs = {
        "dest": "rules",
        "action": "append",
        "nargs": 2,
        "metavar": ("NAME", "SQL"),
    }
    publish_cmd = add_command("publish", _publish, warehouse_args)
    publish_cmd.add_argument("table", help="the stored table to check")
    publish_cmd.add_argument(
        "name", help="the table to replace, such as checked_offers"
    )
    publish_cmd.add_argument("--rule", required=True, **rule_kwargs)
    add_command("erase", _erase, warehouse_args).add_argument(
        "cutoff", type=date.fromisoformat
    )
    ingest_cmd = add_command("ingest", _ingest, csv_args)
    ingest_cmd.add_argument("subject", help="the folder's name, such as buyers")
    ingest_cmd.add_argument("--layer", choices=LAYERS, default=SOURCE_LAYER)
    add_command("export", _export, location_args).add_argument(
        "table", choices=DATASETS, metavar="table"
    )
    watch_cmd = add_command("watch", _watch, location_args)
    watch_cmd.add_argument("feed", choices=FEEDS)
    watch_cmd.add_argument(
        "--every", help="keep polling at this interval, such as '5 minutes'"
    )
    calendar_cmd = add_command("calendar", _calendar, warehouse_args)
    calendar_cmd.add_argument(
        "--as-of", type=date.fromisoformat, help="today, if not given"
    )
    cluster_cmd = add_command("cluster", _cluster, warehouse_args)
    cluster_cmd.add_argument("table")
    cluster_cmd.add_argument("columns", nargs="+")
    add_command("superseded", _superseded, location_args)
    add_command("quarantine", _quarantine, warehouse_args)
    add_command("audit-files", _audit_files, warehouse_args)
    add_command("sql", _sql, warehouse_args).add_argument("query")
    run_cmd = add_command("run", _run, output_args)
    run_cmd.add_argument("job", choices=JOBS, metavar="job")
    run_cmd.add_argument("data_dir")
    run_cmd.add_argument(
        "--root", help="the warehouse in which the job keeps its tables"
    )
    run_cmd.add_argument(
        "--as-of", type=date.fromisoformat, help="the day that counts as today"
    )
    run_cmd.add_argument(
        "--cutoff", type=date.fromisoformat, help="a model learns from earlier days"
    )
    run_cmd.add_argument("--seed", type=int, help="decides which sample is drawn")
    run_cmd.add_argument("--rule", **rule_kwargs)
    add_command("jobs", _jobs)
    return parser
