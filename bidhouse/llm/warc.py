"""Write web pages as WARC files (ISO 28500) and read records from arbitrary WARC files."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidhouse.sources.files import HadoopFileSystem

RECORD_HEADER_TEMPLATE = (
    "WARC/1.1\r\n"
    "WARC-Type: response\r\n"
    "WARC-Record-ID: <urn:uuid:%s>\r\n"
    "WARC-Date: %s\r\n"
    "WARC-Target-URI: %s\r\n"
    "Content-Type: application/http; msgtype=response\r\n"
    "Content-Length: %d\r\n\r\n"
)
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_TERMINATOR = "\r\n\r\n"


def build_response_records(
    pages: DataFrame, captured_at: datetime, records_per_file: int = 20_000
) -> DataFrame:
    """Return each page's `page_id`, WARC response `record` and output `file` number.

    Each file holds consecutive pages from one partition, which avoids a shuffle. Null `html` is
    treated as empty, and a null `url` becomes `about:blank`. Duplicate rows produce identical
    records. Other columns are ignored.
    """
    url = F.ifnull(F.regexp_replace("url", r"\s", "%20"), F.lit("about:blank"))
    content_block = F.concat(F.lit(HTTP_HEADER), F.ifnull("html", F.lit("")))
    date = F.lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}")
    id_hash = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), url, date))
    uuid = F.regexp_replace(
        id_hash, "(.{8})(.{4}).(...).(...)(.{12})", "$1-$2-3$3-8$4-$5"
    )
    header = F.format_string(
        RECORD_HEADER_TEMPLATE, uuid, date, url, F.octet_length(content_block)
    )

    with_row_ids = pages.select(
        "page_id", "url", "html", F.monotonically_increasing_id().alias("row")
    )
    index_in_partition = F.col("row").bitwiseAND(2**33 - 1)
    return with_row_ids.select(
        "page_id",
        (F.col("row") - index_in_partition % records_per_file).alias("file"),
        F.concat(header, content_block, F.lit(RECORD_TERMINATOR)).alias("record"),
    )


def write_warc(records: DataFrame, directory: str, compress: bool = True) -> None:
    """Write the output of `build_response_records` to a new directory, partitioned by `file`."""
    # Strip the trailing newline, because the text writer appends one to each row.
    lines = records.select("file", F.left("record", F.length("record") - 1))
    writer = lines.write.partitionBy("file").option("zlib.compress.level", "BEST_SPEED")
    writer.text(directory, compression="gzip" if compress else "none", lineSep="\n")


def read_warc(spark: SparkSession, directory: str, version: str = "1.1") -> DataFrame:
    """Read WARC records recursively as `file`, `offset`, `length`, `target_uri`, `digest` (SHA-256)
    and `record`. The raw bytes in `record` are shuffled only if that column is used.

    `file` is the path relative to `directory`, or the name assigned by `write_warc`. Offsets are in
    uncompressed bytes. Records are delimited by their version line rather than their declared
    length, so every byte of a corrupt file belongs to exactly one record and uncompressed files are
    splittable. Bytes before the first version line also count as a record, as does a record
    embedded in another.
    """
    delimiter = f"WARC/{version}\r\n"
    chunks = spark.read.text(
        directory, lineSep=delimiter, recursiveFileLookup=True
    ).select(
        _file_name(spark, directory).alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        (F.octet_length("value") + len(delimiter)).cast("long").alias("size"),
        _target_uri(F.col("value")).alias("target_uri"),
        F.concat(F.lit(delimiter), "value").cast("binary").alias("record"),
    )
    chunks = chunks.withColumn("digest", F.unhex(F.sha2("record", 256)))

    # A file's first chunk precedes the first version line, so it has no delimiter of its own.
    file_window = Window.partitionBy("file").orderBy("split", "row")
    with_offsets = chunks.withColumn(
        "end", F.sum("size").over(file_window) - len(delimiter)
    ).filter("end > 0")
    length = F.least("size", "end")
    return with_offsets.select(
        "file",
        (F.col("end") - length).alias("offset"),
        length.alias("length"),
        "target_uri",
        "digest",
        F.substr("record", -length).alias("record"),
    )


def _file_name(spark: SparkSession, directory: str) -> Column:
    depth = len(
        [
            part
            for part in HadoopFileSystem(spark, directory)
            .qualified(directory)
            .split("/")
            if part
        ]
    )
    relative_path = F.regexp_replace(
        "_metadata.file_path", f"^([^/]+/+){{{depth}}}", ""
    )
    return F.regexp_replace(relative_path, "^file=([^/]+)/part-[^/]+$", "$1")


def _target_uri(record: Column) -> Column:
    header = F.substring_index(record, RECORD_TERMINATOR, 1)
    return F.nullif(
        F.regexp_extract(header, r"(?im)^WARC-Target-URI:[ \t]*(\S*)", 1), F.lit("")
    )
