"""A content-addressed archive of WARC records.

An archive consists of two Parquet tables. `payloads` stores deduplicated, compressed payloads keyed
by SHA-256. `heads` stores each record's exact header bytes and payload digest. Joining the two
reconstructs each record byte for byte.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, concat, expr, length, lit, sha1

from searchtide.llm.frames import read_table
from searchtide.llm.warc import (
    RECORD_END,
    UNKNOWN_DATE,
    header_field,
    with_warc_headers,
    parse_page_id,
)
from searchtide.operators.lineage import staging
from searchtide.operators.lookup import lookup
from searchtide.sinks.folders import create_scratch_folder

_HEADERS_SCHEMA = "head binary, digest binary, omits_payload boolean"
_PAYLOADS_SCHEMA = "digest binary, compressed binary"
_DIGEST_EXPR = "unhex(sha2(payload, 256)) AS digest"
_DECOMPRESSED_SCHEMA = "head binary, omits_payload boolean, payload binary"
# Fraction of headers sampled to detect skewed digests. Affects the query plan, not the result.
_SAMPLE_FRACTION = 0.01

DECOMPRESSED_BYTES_PER_BATCH = 1 << 23


def archive_records(records: DataFrame, path: str) -> None:
    """Write `records` (`head`, `payload`), such as `read_warc_files` output, to a new archive.

    A null head or payload is treated as empty. Duplicate records are preserved. Other columns are
    ignored, and empty input produces an empty archive.
    """
    normalised = records.selectExpr(
        "coalesce(head, X'') AS head", "coalesce(payload, X'') AS payload"
    )
    _write(
        normalised.selectExpr("head", _DIGEST_EXPR, "false AS omits_payload"),
        normalised,
        path,
    )


def archive_pages(
    pages: DataFrame, path: str, min_revisit_bytes: int = 1000, date: str = UNKNOWN_DATE
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new archive.

    The payload is the UTF-8 encoded HTML, or empty if null. Among duplicate payloads of at least
    `min_revisit_bytes`, the page with the highest id becomes the response and the rest become
    revisit records. Rows with a null id are responses, a null URL becomes `about:blank`, and
    duplicate rows produce duplicate records. Other columns are ignored, and empty input produces an
    empty archive.
    """
    rows = pages.selectExpr("page_id", "url", "binary(coalesce(html, '')) AS payload")
    page_metadata = rows.selectExpr(
        "page_id",
        "url",
        "length(payload) AS length",
        "unhex(sha1(payload)) AS sha1",
        _DIGEST_EXPR,
    )
    with staging(pages.sparkSession) as stage:
        headers = with_warc_headers(stage(page_metadata), min_revisit_bytes, date)
        _write(
            headers.selectExpr("head", "digest", "is_revisit AS omits_payload"),
            rows,
            path,
        )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each archived record's `head`, full `payload` and original bytes (`record`).

    Each payload is verified against its digest; a corrupt or missing payload fails the job. Headers
    with a skewed digest are spread over several tasks.
    """
    headers = spark.read.schema(_HEADERS_SCHEMA).parquet(f"{path}/heads")
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{path}/payloads")
    digest_sample = headers.select("digest").sample(_SAMPLE_FRACTION, seed=0)
    joined = lookup(
        headers, payloads, ["digest"], small=False, skew_of=digest_sample, weight="1"
    )
    rows = joined.mapInArrow(unpack_payloads, _DECOMPRESSED_SCHEMA)
    record = concat(
        "head", expr("if(omits_payload, X'', payload)"), lit(RECORD_END.encode())
    )
    return rows.select("head", "payload", record.alias("record"))


def unpack_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace `digest` and `compressed` with the verified `payload`, batching by decompressed size.

    A small input batch can expand to gigabytes if many rows share a highly compressible payload.
    """
    decompress = zstandard.ZstdDecompressor().decompress

    @lru_cache(1)
    def decompress_and_verify(digest: bytes, compressed: bytes | None) -> bytes:
        content = compressed and decompress(compressed)
        if content is None or hashlib.sha256(content).digest() != digest:
            raise ValueError(f"The payload {digest.hex()} is missing or damaged")
        return content

    for batch in batches:
        remaining = batch.drop_columns(["digest", "compressed"])
        buffer = []
        buffer_bytes = 0
        for payload in map(
            decompress_and_verify,
            batch["digest"].to_pylist(),
            batch["compressed"].to_pylist(),
        ):
            buffer.append(payload)
            buffer_bytes += len(payload)
            if buffer_bytes >= DECOMPRESSED_BYTES_PER_BATCH or len(buffer) == len(
                remaining
            ):
                yield remaining[: len(buffer)].append_column(
                    "payload", pa.array(buffer, pa.binary())
                )
                remaining = remaining[len(buffer) :]
                buffer = []
                buffer_bytes = 0


def archived_pages(
    spark: SparkSession, sf_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read the archive back, and return metadata for each record read."""
    archive_dir = archive_dir or create_scratch_folder(spark).path
    archive_pages(read_table(spark, sf_dir, "pages"), archive_dir)
    return read_archive(spark, archive_dir).select(
        parse_page_id(header_field("head", "WARC-Record-ID")).alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        header_field("head", "WARC-Type").alias("record_type"),
        parse_page_id(header_field("head", "WARC-Refers-To")).alias("refers_to"),
        length("record").cast("long").alias("record_bytes"),
    )


def _write(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write payloads before headers so that a header never references a missing payload.

    Payloads are compressed before the shuffle and deduplicated both before and after it.
    """
    compressed = payloads.select(
        arrow_udf(_hash_and_compress, _PAYLOADS_SCHEMA)("payload").alias("stored")
    )
    deduplicated = compressed.select("stored.*").dropDuplicates(["digest"])
    deduplicated.write.parquet(f"{path}/payloads", compression="none")
    headers.write.parquet(f"{path}/heads", compression="zstd")


def _hash_and_compress(payloads: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor().compress
    contents = (payload.as_py() for payload in payloads)
    rows = [
        (hashlib.sha256(content).digest(), compress(content)) for content in contents
    ]
    return pa.array(rows, pa.struct({"digest": pa.binary(), "compressed": pa.binary()}))
