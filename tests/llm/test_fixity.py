"""Test WARC reading, writing and replica audits. All corruption is synthetic."""

import gzip
import hashlib
import re
from datetime import datetime, timezone

import pytest

from bidhouse.llm import fixity
from bidhouse.llm.cli import main
from bidhouse.llm.fixity import audit_replicas
from bidhouse.llm.warc import read_warc, build_response_records, write_warc
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_rows, make_df, settings

CAPTURED = datetime(2024, 6, 1, tzinfo=timezone.utc)
RECORDS = [
    b"WARC/1.1\r\nWARC-Target-URI: http://a.example/%03d\r\n\r\n\xff\x00\xc3body\r\n\r\n"
    % i
    for i in range(200)
]
SIZE = len(RECORDS[0])


def run_audit(spark, tmp_path, **replicas):
    for replica, files in replicas.items():
        for name, records in files.items():
            path = tmp_path / replica / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(b"".join(records))
    replica_dfs = {name: read_warc(spark, str(tmp_path / name)) for name in replicas}
    findings = audit_replicas(replica_dfs, leaf_bytes=4 * SIZE, fan_out=8)
    return findings.select("file", "replica", "finding", "offset", "restore_from")


def with_corrupted_record(index):
    return [
        *RECORDS[:index],
        RECORDS[index].replace(b"\xff", b"\xfe"),
        *RECORDS[index + 1 :],
    ]


def test_written_files_are_valid_and_round_trip_with_offsets(spark, tmp_path):
    rows = [
        (i, f"http://a.example/{i}", html) for i, html in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, None, "x"), (7, "a b\r\n", "y"), (7, "a b\r\n", "y")]
    pages = with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows).coalesce(1)
    )
    write_warc(
        build_response_records(pages, CAPTURED, records_per_file=4),
        str(tmp_path / "a b"),
    )

    expected, bodies = [], []
    for path in sorted(tmp_path.glob("a b/file=*/*.gz")):
        data = gzip.decompress(path.read_bytes())
        offset = 0
        while offset < len(data):
            header = re.match(
                rb"WARC/1.1\r\n.*?Content-Length: (\d+)\r\n\r\n", data[offset:], re.S
            )
            record = data[offset : offset + header.end() + int(header[1]) + 4]
            bodies.append(
                record.split(b"\r\n\r\n", 2)[2].removesuffix(b"\r\n\r\n").decode()
            )
            digest = hashlib.sha256(record).digest()
            expected.append((path.parent.name[5:], offset, len(record), digest, record))
            offset += len(record)
    assert bodies == [html or "" for _, _, html in rows]
    assert_rows(read_warc(spark, str(tmp_path / "a b")).drop("target_uri"), expected)


def test_input_splits_preserve_bytes_and_offsets(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join([b"junk", *RECORDS]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        assert_rows(
            read_warc(spark, str(tmp_path)).select("offset", "record"),
            [
                (0, b"junk"),
                *((4 + SIZE * i, record) for i, record in enumerate(RECORDS)),
            ],
        )


def test_majority_vote_locates_corruption_in_each_replica(spark, tmp_path):
    findings = run_audit(
        spark,
        tmp_path,
        a={
            "x.warc": with_corrupted_record(3),
            "2024/y.warc": RECORDS,
            "z.warc": RECORDS[:1],
        },
        b={
            "x.warc": with_corrupted_record(150),
            "2024/y.warc": RECORDS,
            "z.warc": RECORDS[:1],
        },
        c={"x.warc": RECORDS[:198] + RECORDS[199:], "2024/y.warc": RECORDS},
    )
    assert_rows(
        findings,
        [
            ("x.warc", "a", "corrupt", 3 * SIZE, None),
            ("x.warc", "a", "missing", 3 * SIZE, "b"),
            ("x.warc", "b", "corrupt", 150 * SIZE, None),
            ("x.warc", "b", "missing", 150 * SIZE, "a"),
            ("x.warc", "c", "missing", 198 * SIZE, "a"),
            ("x.warc", "c", "moved", 198 * SIZE, None),
            ("z.warc", "c", "missing", 0, "a"),
            *(("2024/y.warc", replica, "intact", 0, None) for replica in "abc"),
        ],
    )


def test_traverses_only_corrupt_branch_and_first_replica_breaks_ties(
    spark, tmp_path, monkeypatch
):
    original_findings = fixity._findings
    suspect_counts = []

    def findings_spy(suspects, names):
        suspect_counts.append(suspects.count())
        return original_findings(suspects, names)

    monkeypatch.setattr(fixity, "_findings", findings_spy)
    findings = run_audit(
        spark, tmp_path, a={"x": RECORDS}, b={"x": with_corrupted_record(9)}
    )

    assert suspect_counts == [2 * 4]
    assert_rows(
        findings.select("replica", "finding"), [("b", "corrupt"), ("b", "missing")]
    )


def test_handles_null_and_duplicate_rows_and_rejects_invalid_fan_out(spark):
    schema = "file string, offset long, length long, target_uri string, digest binary"
    valid_rows = [("x", 0, 5, None, None), ("x", 5, None, "u", b"1")]
    dirty_rows = [
        *valid_rows,
        *valid_rows,
        (None, 0, 1, "u", b"2"),
        ("x", None, 1, "u", b"3"),
    ]
    replicas = {
        "a": make_df(spark, schema, valid_rows),
        "b": with_conflicting_columns(make_df(spark, schema, dirty_rows)),
    }

    assert_rows(audit_replicas(replicas).select("finding"), [["intact"]] * 2)
    with pytest.raises(ValueError, match="fan-out"):
        audit_replicas(replicas, fan_out=1)


def test_empty_input_writes_empty_archive_with_no_findings(spark, tmp_path):
    pages = make_df(spark, "page_id long, url string, html string", [])
    replica_dirs = [str(tmp_path / name) for name in "ab"]
    for replica_dir in replica_dirs:
        write_warc(build_response_records(pages, CAPTURED), replica_dir)

    main(["audit", *replica_dirs, "--output", str(tmp_path / "findings")])
    assert spark.read.parquet(str(tmp_path / "findings")).isEmpty()
