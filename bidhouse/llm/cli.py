"""Run a corpus job on a data folder, or audit the replicas of a web archive."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from bidhouse.llm import queries
from bidhouse.llm.fixity import audit_replicas
from bidhouse.llm.warc import read_warc
from bidhouse.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.url_verdicts,
        queries.page_texts,
        queries.document_quality,
        queries.repeated_lines,
        queries.near_duplicates,
        queries.benchmark_overlap,
        queries.packed_sequences,
        queries.stored_tokens,
        queries.embedding_neighbours,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session()
    if args.command == "run":
        result = JOBS[args.job](spark, args.data_dir)
    else:
        replicas = {
            folder: read_warc(spark, folder, args.version) for folder in args.folders
        }
        result = audit_replicas(replicas)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _build_parser() -> ArgumentParser:
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="store the result in this new folder, as Parquet"
    )
    parser = ArgumentParser(prog="bidhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=JOBS)
    run_parser.add_argument("data_dir")
    audit_parser = subparsers.add_parser(
        "audit", parents=[output_parser], help="compare folders of WARC files"
    )
    audit_parser.add_argument(
        "folders", nargs="+", help="the replicas, the most trusted first"
    )
    audit_parser.add_argument(
        "--version", choices=["1.0", "1.1"], default="1.1", help="of the format"
    )
    return parser
