"""Write pages to WARC files and read WARC files into DataFrames.

Spark distributes the files across tasks, and each task streams its files sequentially, so only a few records are in
memory at a time. Pages are deduplicated by payload: the one with the largest ``page_id`` is written as the
``response`` record, and the others as ``revisit`` records that refer to it.

A null ``html`` is an empty payload. A null ``url`` is written as ``about:blank``, and characters that are not allowed
in a URL are percent-encoded. Every row produces a record. A null ``page_id`` is omitted from its record and sorts
before any other; among duplicate rows, only one becomes the response.
"""

from __future__ import annotations

import io
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfpulse.llm.batches import Batches, rebatch_by_bytes
from shelfpulse.llm.files import (
    can_stream,
    create_file,
    open_file,
    require_empty_folder,
)
from shelfpulse.llm.rows import with_row_key, utf8_of
from shelfpulse.llm.warc_records import WarcError, digest, pack_record, read_records
from shelfpulse.operators.joins import broadcast_if_small, lookup_join
from shelfpulse.workspace import Scratch

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_SCHEMA = "file string, offset long, length long, headers map<string, string>, payload binary, error string"
_BATCH_BYTES = 4 << 20


def _with_originals(
    rows: DataFrame, min_revisit_bytes: int, scratch: Scratch
) -> DataFrame:
    """Add the ``original`` page to each page with a duplicate payload. Matches on SHA-256, as SHA-1 can collide."""
    url = F.col("url").cast("string").cast("binary").alias("url")
    pages = rows.select("row_key", "page_id", url, utf8_of("html").alias("payload"))
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    by_content = pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    content_stats = by_content.agg(
        F.count("*").alias("pages"),
        F.max(F.struct("page_id", "row_key", "url")).alias("original"),
    )
    originals = broadcast_if_small(
        scratch.store(content_stats.where("pages > 1").drop("pages"))
    )
    original_if_duplicate = F.when(
        F.col("original.row_key") != F.col("row_key"), F.col("original")
    )
    return (
        lookup_join(pages, originals, "content")
        .withColumn("original", original_if_duplicate)
        .drop("content")
    )


def _pack_page(page: dict, collection: uuid.UUID, date: str) -> bytes:
    def build_id_and_uri(row: dict) -> tuple[str, str]:
        target_uri = quote(row["url"] or b"about:blank", safe=string.punctuation)
        return f"<{uuid.uuid5(collection, str(row['row_key'])).urn}>", target_uri

    record_id, target_uri = build_id_and_uri(page)
    headers = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest(page["payload"]),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if not page["original"]:
        return pack_record(headers, http_header + page["payload"])
    headers["WARC-Refers-To"], headers["WARC-Refers-To-Target-URI"] = build_id_and_uri(
        page["original"]
    )
    return pack_record(
        {**headers, "WARC-Refers-To-Date": date, "WARC-Profile": _REVISIT_PROFILE},
        http_header,
    )


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write one record per page to an empty ``folder``. Payloads under ``min_revisit_bytes`` are not deduplicated.

    Each task writes one ``archives/*.warc.gz``. The Parquet table ``index`` is committed last and holds the ``file``,
    ``offset`` and ``length`` of each page's record. A timezone-naive ``captured_at`` is treated as UTC.
    """
    uri = require_empty_folder(pages.sparkSession, folder)
    captured_at_utc = (
        captured_at.astimezone(timezone.utc) if captured_at.tzinfo else captured_at
    )
    date = f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"
    collection = uuid.uuid4()

    def write_partition(batches: Batches) -> Batches:
        sized_batches = rebatch_by_bytes(batches, "payload", _BATCH_BYTES)
        if (first_batch := next(sized_batches, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        with create_file(f"{uri}/archives", file_name) as archive:
            for batch in chain([first_batch], sized_batches):
                index_rows = []
                for page in batch.to_pylist():
                    member = _pack_page(page, collection, date)
                    index_rows.append(
                        {
                            "file": file_name,
                            "offset": archive.tell(),
                            "length": len(member),
                        }
                    )
                    archive.write(member)
                yield pa.RecordBatch.from_pylist(index_rows).add_column(
                    0, "page_id", batch["page_id"]
                )

    scratch = Scratch(pages.sparkSession, "warc")
    records = _with_originals(
        with_row_key(pages, "page_id", "url", "html"), min_revisit_bytes, scratch
    )
    # Sort so that every task attempt writes identical bytes and the index is valid whichever attempt finishes last.
    records = records.sortWithinPartitions("row_key")
    records.mapInArrow(
        write_partition, "page_id long, file string, offset long, length long"
    ).write.parquet(f"{folder}/index")


def _read_file_batches(
    name: str, stream: BinaryIO, strict: bool
) -> Iterator[list[dict]]:
    rows, batch_bytes = [], 0
    for record in read_records(stream):
        if strict and record.error:
            raise WarcError(f"{name}, offset {record.offset}: {record.error}")
        rows.append({"file": name, **record._asdict()})
        batch_bytes += record.length + len(record.payload or b"")
        if batch_bytes >= _BATCH_BYTES:
            yield rows
            rows, batch_bytes = [], 0
    yield rows


def read_warc(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``path`` into one row per record, verifying framing and digests.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_digest``, ``refers_to``, then
    ``file``, ``offset``, ``length``, all ``headers``, ``payload`` and ``error``. A corrupt record fails the job, or,
    if not ``strict``, becomes a row with only its location and ``error``. If tasks cannot open the storage directly,
    Spark loads each file whole, still compressed.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)

    def read_partition(batches: Batches) -> Batches:
        for file in (row for batch in batches for row in batch.to_pylist()):
            with (
                io.BytesIO(file["content"])
                if "content" in file
                else open_file(file["file_path"])
            ) as stream:
                for rows in _read_file_batches(file["file_path"], stream, strict):
                    yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    content_cols = [] if can_stream(spark, path) else ["content"]
    get_header = F.col("headers").getItem
    return (
        files.select("_metadata.file_path", *content_cols)
        .mapInArrow(read_partition, schema)
        .select(
            get_header("warc-record-id").alias("record_id"),
            get_header("warc-type").alias("record_type"),
            get_header("warc-page-id").try_cast("long").alias("page_id"),
            get_header("warc-target-uri").alias("url"),
            get_header("warc-payload-digest").alias("payload_digest"),
            get_header("warc-refers-to").alias("refers_to"),
            "*",
        )
    )


def list_captures(records: DataFrame) -> DataFrame:
    """Return the response and revisit records without payloads, resolving each revisit to its response.

    A revisit takes that response's ``payload_bytes``, and its page id as ``original_page_id``. Both are null if the
    response is missing or has a different digest.
    """
    columns = [
        "record_id",
        "record_type",
        "page_id",
        "url",
        "payload_digest",
        "refers_to",
    ]
    captures = records.where(F.col("record_type").isin("response", "revisit"))
    captures = captures.select(
        *columns, F.length("payload").cast("long").alias("payload_bytes")
    )
    captures = Scratch(records.sparkSession, "warc-captures").store(captures)
    responses, revisits = (
        captures.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.groupBy(
        F.col("record_id").alias("refers_to"), "payload_digest"
    )
    originals = originals.agg(
        F.max("payload_bytes").alias("payload_bytes"),
        F.max("page_id").alias("original_page_id"),
    )
    resolved_revisits = lookup_join(
        revisits.drop("payload_bytes"), originals, ["refers_to", "payload_digest"]
    )
    return resolved_revisits.unionByName(responses, allowMissingColumns=True)
