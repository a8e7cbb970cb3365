"""Build WARC records (ISO 28500) from pages, and read and write WARC files as DataFrames.

A record has two binary columns. `head` holds the exact bytes before the payload: the WARC header
and, for HTTP records, the HTTP header. `payload` holds the content. A serialised revisit record
contains only its headers, though its row may include the payload it refers to.
"""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    when,
)

from searchtide.llm.frames import with_group_extreme

RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder date, since pages have no fetch timestamp.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_RECORDS_PER_BATCH = 256


def with_warc_headers(
    page_metadata: DataFrame, min_revisit_bytes: int, date: str
) -> DataFrame:
    """Add `head` and `is_revisit` to rows (`page_id`, `url`, `length`, `sha1`, `digest`).

    Among duplicate payloads of at least `min_revisit_bytes`, the page with the highest id becomes
    the response and the rest become revisit records. Rows with a null id are responses, as are all
    duplicates of a response row.
    """
    rows = with_group_extreme(page_metadata, "digest", F.max, "page_id", "owner")
    revisit_condition = (col("length") >= min_revisit_bytes) & (
        col("page_id") < col("owner")
    )
    rows = rows.withColumn("is_revisit", coalesce(revisit_condition, lit(False)))
    is_revisit = col("is_revisit")
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("length"),
        },
    )
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _build_record_id("page_id"),
            "WARC-Date": lit(date),
            "WARC-Target-URI": coalesce(_escape_url("url"), lit("about:blank")),
            "WARC-Payload-Digest": concat(lit("sha1:"), lower(F.hex("sha1"))),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _build_record_id("owner")),
            "Content-Type": lit("application/http;msgtype=response"),
            "Content-Length": length(http_header)
            + when(is_revisit, 0).otherwise(col("length")),
        },
    )
    return rows.withColumn("head", concat(warc_header, http_header).cast("binary"))


def header_field(head: Column | str, name: str) -> Column:
    """Extract the value of the first header field called `name`, or null if it is missing."""
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    head = col(head) if isinstance(head, str) else head
    return nullif(regexp_extract(head.cast("string"), pattern, 1), lit(""))


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a `with_warc_headers` record id, or null for other formats."""
    return regexp_extract(record_id, r"^<urn:x-page:(-?\d+):", 1).try_cast("long")


def write_warc_files(records: DataFrame, path: str, compress: bool = True) -> None:
    """Write the complete records in `record` to a new directory, one WARC file per partition.

    Each compressed file is a single gzip stream and must be read from the beginning.
    """
    without_terminator = expr(
        f"string(substring(record, 1, length(record) - {len(RECORD_END)}))"
    )
    records.select(without_terminator).write.text(
        path, "gzip" if compress else "none", RECORD_END
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `head` and `payload` from plain or gzipped WARC files, including multi-member gzip.

    Each task holds one file in memory at a time, still compressed. A malformed or truncated record
    fails the job.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (file.as_py() for batch in batches for file in batch["content"]):
            stream = io.BytesIO(content)
            records = parse_records(
                gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream
            )
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                yield pa.record_batch(list(map(list, zip(*chunk))), ["head", "payload"])

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, "head binary, payload binary")


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield (head, payload) pairs, framing records by Content-Length rather than by delimiter."""
    while first_line := stream.readline():
        lines = [first_line]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"Not a WARC header: {header[:200]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError(
                f"A record does not end where its header says: {header[:200]!r}"
            )
        http_header, separator, payload = block.partition(b"\r\n\r\n")
        yield (
            (header + http_header + separator, payload)
            if _HTTP_CONTENT_TYPE_PATTERN.search(header)
            else (header, block)
        )


def _build_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header with one line per non-null field."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _build_record_id(page_id: str) -> Column:
    id_expr = f"coalesce(string({page_id}), 'none')"
    return expr(
        f"concat('<urn:x-page:', {id_expr}, ':', lower(hex(substring(digest, 1, 8))), '>')"
    )


def _escape_url(url: str) -> Column:
    """Percent-encode tabs, line breaks and spaces in a URL to prevent header injection."""
    escaped = col(url)
    for character in "\t\n\r ":
        escaped = replace(escaped, lit(character), lit(f"%{ord(character):02X}"))
    return escaped
