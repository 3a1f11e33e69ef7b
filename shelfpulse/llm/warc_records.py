"""Serialize and parse WARC 1.1 (ISO 28500) records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_WARC_MAGIC = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_INFLATE_BYTES = 1 << 16


class WarcError(ValueError):
    """Raised when a WARC record is corrupt."""


class Record(NamedTuple):
    """A record and its byte range. Header names are lowercase. A corrupt record has an ``error`` and no content."""

    offset: int
    length: int
    headers: dict[str, str]
    payload: bytes | None
    error: str | None = None


def digest(data: bytes, algorithm: str = "sha1") -> str:
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, data).digest()).decode()}"


def pack_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, omitting None headers and adding the content length and block digest."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
        )
        + compressor.flush()
    )


class _GzipMemberReader:
    """Incrementally decompresses consecutive gzip members from a stream."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._unread = b""

    def offset(self) -> int:
        return self._stream.tell() - len(self._unread)

    def has_input(self) -> bool:
        self._unread = self._unread or self._stream.read(_READ_BYTES)
        return bool(self._unread)

    def next_member(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            if not self.has_input():
                raise WarcError("the file ends inside a gzip member")
            chunk = decompressor.decompress(self._unread, _INFLATE_BYTES)
            self._unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            yield chunk

    def resume_after(self, offset: int) -> None:
        """Seek to the next gzip magic number after ``offset``, which may be the start of a member."""
        self._stream.seek(offset + 1)
        self._unread = b""
        while chunk := self._stream.read(_READ_BYTES):
            self._unread = self._unread[1 - len(_GZIP_MAGIC) :] + chunk
            if _GZIP_MAGIC in self._unread:
                self._unread = self._unread[self._unread.index(_GZIP_MAGIC) :]
                return
        self._unread = b""


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    _, *lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise WarcError("the record has no Content-Length")
    return headers


def _split_headers(chunks: Iterator[bytes]) -> tuple[bytearray, bytearray]:
    """Return a member's raw headers, of any length, and the bytes decompressed past them. Scans each byte once."""
    data = bytearray()
    for chunk in chunks:
        search_start = max(0, len(data) + 1 - len(_BLANK_LINE))
        data += chunk
        if not _WARC_MAGIC.startswith(data[: len(_WARC_MAGIC)]):
            raise WarcError("the member is not a WARC record")
        if (end := data.find(_BLANK_LINE, search_start)) >= 0:
            return data[:end], data[end + len(_BLANK_LINE) :]
    raise WarcError("the record's headers do not end")


def _parse_member(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Parse a member into its headers and block. Decompression stops once the declared length is exceeded."""
    raw_headers, data = _split_headers(chunks)
    headers = _parse_headers(raw_headers)
    content_length = int(headers["content-length"])
    for chunk in chunks:
        data += chunk
        if len(data) > content_length + len(_BLANK_LINE):
            break
    if data[content_length:] != _BLANK_LINE:
        raise WarcError("the record does not end where its Content-Length says")
    return headers, bytes(memoryview(data)[:content_length])


def _verify(headers: dict[str, str], field: str, data: bytes) -> None:
    """Check ``data`` against the digest in header ``field``, if present. Accepts base32 or hexadecimal digests."""
    if field not in headers:
        return
    algorithm, _, expected = headers[field].lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise WarcError(f"{field} uses an unknown algorithm")
    actual = hashlib.new(algorithm, data).digest()
    if expected.rstrip("=") not in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    ):
        raise WarcError(f"{field} does not match")


def _extract_verified_payload(headers: dict[str, str], block: bytes) -> bytes | None:
    """Verify digests and return the payload, or None for a revisit, whose payload digest describes the original."""
    _verify(headers, "warc-block-digest", block)
    if headers.get("warc-type") == "revisit":
        return None
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = re.split(rb"\r?\n\r?\n|\Z", block, maxsplit=1)[1] if is_http else block
    if "warc-truncated" not in headers:
        _verify(headers, "warc-payload-digest", payload)
    return payload


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records in order, holding one in memory at a time. After a corrupt record, resume at the next one."""
    reader = _GzipMemberReader(stream)
    while reader.has_input():
        offset = reader.offset()
        try:
            headers, block = _parse_member(reader.next_member())
            fields = headers, _extract_verified_payload(headers, block)
        except (WarcError, zlib.error) as error:
            reader.resume_after(offset)
            fields = {}, None, str(error)
        yield Record(offset, reader.offset() - offset, *fields)
