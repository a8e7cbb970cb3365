"""Tests that archives and WARC files round-trip records byte for byte and reject corrupt data."""

import gzip
import hashlib
import io
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from searchtide.llm.warc import parse_records, read_warc_files, write_warc_files
from searchtide.llm.web_archive import (
    DECOMPRESSED_BYTES_PER_BATCH,
    archive_pages,
    archive_records,
    archived_pages,
    read_archive,
    unpack_payloads,
)
from tests.llm import plain

PAGES_SCHEMA = "page_id long, url string, html string"


def build_expected_metadata(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            (n for n, _, other_html in rows if other_html == html and n is not None),
            default=None,
        )
        is_revisit = (
            len(payload) >= 1000 and page_id is not None and page_id < canonical_id
        )
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_reference


def make_warc_record(headers, block):
    return b"WARC/1.0\r\n%bcontent-LENGTH:  %d\r\n\r\n%b\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


def test_sample_page_metadata_matches_reference(spark, sample_dir, sample_rows):
    expected = build_expected_metadata(sample_rows("pages", "page_id", "url", "html"))
    actual = archived_pages(spark, sample_dir).collect()
    assert Counter(row[:5] for row in actual) == Counter(expected)


def test_revisits_and_edge_case_pages_round_trip(spark, no_broadcast, tmp_path):
    htmls = [
        *["é" * 500] * 3,
        *["x" * 999] * 2,
        None,
        "",
        "\r\n\r\nWARC/1.1\r\n",
        "y" * 3_000_000,
    ]
    rows = [(n - 1, f"http://a.example/{n}", html) for n, html in enumerate(htmls)]
    # The last URL is crafted to simulate WARC header injection.
    rows += [
        rows[0],
        rows[2],
        (None, None, htmls[0]),
        (20, "u\r\nWARC-Refers-To: x", "z"),
    ]
    pages = plain.table(spark, rows, PAGES_SCHEMA, ["digest", "payload"])
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    archive_dir = str(tmp_path / "archive")
    warc_dir = str(tmp_path / "files")
    actual = archived_pages(spark, str(tmp_path), archive_dir).collect()
    assert Counter(row[:5] for row in actual) == Counter(build_expected_metadata(rows))
    assert spark.read.parquet(f"{archive_dir}/payloads").count() == 6

    write_warc_files(read_archive(spark, archive_dir), warc_dir)
    archived_rows = read_archive(spark, archive_dir).collect()
    expected = [
        (row.head, b"" if b"Type: revisit" in row.head else row.payload)
        for row in archived_rows
    ]
    assert sorted(read_warc_files(spark, warc_dir).collect()) == sorted(expected)


def test_external_warc_records_round_trip_exactly(spark, tmp_path):
    response_headers = b"Content-Type: application/http; msgtype=response\r\nX-Odd: \xff\r\n\tfolded\r\n"
    binary_payload = bytes(range(256))
    records = [
        make_warc_record(b"WARC-Type: warcinfo\r\n", b""),
        make_warc_record(b"WARC-Type: resource\r\n", binary_payload),
    ]
    records += [
        make_warc_record(response_headers, b"HTTP/1.0 200 OK\r\n\r\n" + binary_payload)
    ] * 2 + [make_warc_record(response_headers, b"cut off")]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive_dir = str(tmp_path / "archive")
    warc_dir = tmp_path / "files"
    archive_records(
        read_warc_files(spark, str(tmp_path / "crawl.warc.gz")), archive_dir
    )
    assert spark.read.parquet(f"{archive_dir}/payloads").count() == 2
    restored = (
        read_archive(spark, archive_dir).coalesce(1).sortWithinPartitions("record")
    )
    write_warc_files(restored, str(warc_dir), compress=False)
    assert [file.read_bytes() for file in warc_dir.glob("part-*")] == [
        b"".join(sorted(records))
    ]


@pytest.mark.parametrize(
    "broken", [b"HTTP/1.1 200\r\n\r\n", make_warc_record(b"", b"payload")[:-6]]
)
def test_rejects_malformed_records(broken):
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(broken)))


def test_detects_corrupt_payload(spark, tmp_path):
    archive_pages(plain.table(spark, [(1, "u", "page")], PAGES_SCHEMA), str(tmp_path))
    # Corrupt the archive by storing different content under the page's digest.
    digest = hashlib.sha256(b"page").digest()
    corrupt_data = {"digest": [digest], "compressed": [zstandard.compress(b"other")]}
    pq.write_table(pa.table(corrupt_data), tmp_path / "payloads" / "forged.parquet")
    with pytest.raises(Exception, match="missing or damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_records_sharing_a_large_payload_are_unpacked_in_bounded_batches():
    payloads = [b"first", *[b"page " * 200_000] * 40, b""]
    input_data = {
        "head": [b"%d" % number for number in range(len(payloads))],
        "digest": [hashlib.sha256(payload).digest() for payload in payloads],
        "compressed": [zstandard.compress(payload) for payload in payloads],
    }
    batches = list(unpack_payloads([pa.record_batch(input_data)]))
    assert max(batch.nbytes for batch in batches) < DECOMPRESSED_BYTES_PER_BATCH + len(
        payloads[1]
    )
    unpacked = pa.Table.from_batches(batches).to_pydict()
    assert unpacked == {"head": input_data["head"], "payload": payloads}


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    archive_pages(plain.table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="already exists"):
        archive_pages(plain.table(spark, [], PAGES_SCHEMA), str(tmp_path))
