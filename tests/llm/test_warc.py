"""Tests for WARC round trips, compatibility with other writers, and corrupt record handling."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
from datetime import datetime
from pathlib import Path

import pytest

from shelfpulse.llm import warc
from shelfpulse.llm.warc import list_captures, read_warc, write_warc
from shelfpulse.llm.warc_records import pack_record, read_records
from tests.llm.support import EDGE_CASE_TEXTS, pages, generate_text
from tests.support import assert_same_rows

CRAWL_TIME = datetime(2026, 1, 2, 3, 4, 5)
HTML = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    generate_text(1, 150_000),
    *["<p>same</p>"] * 30,
]
ROWS = [(n, f"https://example.org/{n}", html) for n, html in enumerate(HTML)] + [
    (-1, "http://example.org/é x\r\nWARC-Type: forged", "odd address"),
    (None, None, "<p>same</p>"),
    (90, None, "twice"),
    (90, None, "twice"),
]
VALID_RECORD = pack_record(
    {"WARC-Type": "resource"}, random.Random(1).randbytes(100_000)
)


def make_gzip_member(headers: str, block: bytes) -> bytes:
    return gzip.compress(
        f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


# Deliberately corrupt records, keyed by a substring of the expected error message.
DAMAGED = {
    "where its Content-Length says": make_gzip_member("Content-Length: 2", b"abc"),
    "does not end where": make_gzip_member("Content-Length: 4", b"abc"),
    "no Content-Length": make_gzip_member("Content-Length: -1", b""),
    "warc-block-digest does not match": make_gzip_member(
        "Content-Length: 3\r\nWARC-Block-Digest: sha1:AAAA", b"abc"
    ),
    "warc-payload-digest does not match": make_gzip_member(
        "Content-Length: 3\r\nWARC-Payload-Digest: sha1:AAAA", b"abc"
    ),
    "not a WARC record": gzip.compress(b"plain\r\n\r\ntext"),
    "headers do not end": gzip.compress(b"WARC/1.1\r\nContent-Length: 0\r\n"),
    "incorrect data check": VALID_RECORD[:-6] + b"\xff\xfe" + VALID_RECORD[-4:],
    "incorrect header check": b"not compressed",
}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    archive_dir = str(tmp_path_factory.mktemp("warc") / "a crawl")
    write_warc(pages(spark, ROWS), archive_dir, CRAWL_TIME)
    return archive_dir


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, archive):
    expected = []
    for row_index, (page_id, _, html) in enumerate(ROWS):
        payload = (html or "").encode()
        original = max(
            (i, n)
            for n, (i, _, other) in enumerate(ROWS)
            if (other or "") == (html or "") and i is not None
        )
        capture_fields = (
            ("response", None) if original[1] == row_index else ("revisit", original[0])
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), f"sha1:{digest}", *capture_fields))
    captures_df = list_captures(read_warc(spark, archive))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id",
    )
    assert_same_rows(captures_df.select(*columns).collect(), expected)


@pytest.mark.parametrize("streamed", [True, False])
def test_payloads_round_trip(spark, archive, monkeypatch, streamed):
    monkeypatch.setattr(warc, "can_stream", lambda *_: streamed)
    records = read_warc(spark, archive).collect()
    assert {
        row.payload.decode() for row in records if row.record_type == "response"
    } == {row[2] or "" for row in ROWS}
    assert {
        "about:blank",
        "http://example.org/%C3%A9%20x%0D%0AWARC-Type:%20forged",
    } <= {row.url for row in records}
    assert len({row.record_id for row in records}) == len(ROWS)


def test_index_points_to_standalone_gzip_members(spark, archive):
    index = spark.read.parquet(f"{archive}/index").collect()
    assert len(index) == len(ROWS)
    for _, file_name, offset, length in index:
        record = gzip.decompress(
            Path(archive, "archives", file_name).read_bytes()[offset : offset + length]
        )
        headers, _, body = record.partition(b"\r\n\r\n")
        assert headers.startswith(b"WARC/1.1\r\n") and headers.endswith(
            b"Content-Length: %d" % (len(body) - 4)
        )
        assert b"WARC-Date: 2026-01-02T03:04:05Z" in headers


def test_payloads_below_size_threshold_are_not_deduplicated(spark, output):
    write_warc(
        pages(spark, [(1, "", "ab"), (2, "", "ab"), (3, "", "abc"), (4, "", "abc")]),
        output,
        CRAWL_TIME,
        3,
    )
    record_types = dict(
        read_warc(spark, output).select("page_id", "record_type").collect()
    )
    assert record_types == {1: "response", 2: "response", 3: "revisit", 4: "response"}


def test_reads_back_very_long_url(spark, output):
    write_warc(
        pages(spark, [(1, "short", "same"), (2, "é" * 3_000_000, "same")]),
        output,
        CRAWL_TIME,
    )
    records_df = read_warc(spark, output).selectExpr(
        "page_id", "record_type", "length(url)"
    )
    assert_same_rows(
        records_df.collect(), [(1, "revisit", 5), (2, "response", 18_000_000)]
    )


def test_parses_headers_across_decompressed_chunk_boundaries():
    padded = [
        pack_record({"Note": "x" * length}, b"abc") for length in range(65_400, 65_540)
    ]
    assert [
        record.payload for record in read_records(io.BytesIO(b"".join(padded)))
    ] == [b"abc"] * len(padded)


def test_parses_alternative_header_and_digest_formats():
    digest = hashlib.sha256(b"abc").hexdigest()
    headers = f"content-length: 3\r\nNote: folded\r\n\tline\r\nWARC-Block-Digest: SHA-256:{digest}"
    [record] = read_records(io.BytesIO(make_gzip_member(headers, b"abc")))
    assert (record.error, record.payload, record.headers["note"]) == (
        None,
        b"abc",
        "folded line",
    )


@pytest.mark.parametrize("problem", DAMAGED)
def test_reading_resumes_after_corrupt_record(problem):
    before, corrupt, after = read_records(
        io.BytesIO(VALID_RECORD + DAMAGED[problem] + VALID_RECORD)
    )
    assert problem in corrupt.error and (corrupt.offset, corrupt.length) == (
        len(VALID_RECORD),
        len(DAMAGED[problem]),
    )
    assert before.error is None and after[2:] == before[2:]


def test_truncated_file_raises_in_strict_mode_and_reports_error_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:500])
    errors = [
        row.error for row in read_warc(spark, str(tmp_path), strict=False).collect()
    ]
    assert errors == [None, "the file ends inside a gzip member"]
    with pytest.raises(Exception, match=f"offset {len(VALID_RECORD)}"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input(spark, output):
    write_warc(pages(spark, []), output, CRAWL_TIME)
    assert list_captures(read_warc(spark, output)).count() == 0
