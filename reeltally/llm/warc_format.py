"""Encode and parse WARC 1.1 records of HTTP responses, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 1
_READ_BYTES = 2**16


@dataclass(frozen=True)
class Fetch:
    """A single page download. ``seconds`` is its Unix timestamp."""

    page_id: int | None
    url: str | None
    seconds: int

    def uri(self) -> str:
        """Return the URL, percent-encoded for use in a header."""
        return quote(self.url or NO_URL, safe="%/:?#[]@!$&'()*+,;=")

    def date(self) -> str:
        """Return the fetch time as an ISO 8601 UTC timestamp."""
        return (
            f"{(datetime(1970, 1, 1) + timedelta(seconds=self.seconds)).isoformat()}Z"
        )

    def record_id(self, digest: str) -> str:
        """Return a deterministic id, so a revisit can reference the record without reading it."""
        name = f"{self.uri()} {self.seconds} {self.page_id} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


@dataclass(frozen=True)
class Record:
    """A parsed WARC record with lowercased header names."""

    offset: int
    stored_bytes: int
    headers: Mapping[str, str]
    http_headers: Mapping[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of the payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(fetch: Fetch, payload: bytes, original: Fetch | None = None) -> bytes:
    """Encode a response record, or a revisit (HTTP headers only) if ``original`` is given."""
    digest = payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": fetch.record_id(digest),
        "WARC-Date": fetch.date(),
        "WARC-Target-URI": fetch.uri(),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": fetch.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.uri(),
            "WARC-Refers-To-Date": original.date(),
            "Refers-To-Page-ID": original.page_id,
        }
    record = _encode_headers("WARC/1.1", headers) + block + _BLANK_LINE
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an archive, raising an error if it is corrupt or truncated."""
    offset = 0
    for stored_bytes, raw in _gzip_members(stream):
        headers, body = _parse_headers(raw)
        length = int(headers.get("content-length", 0))
        if not raw.startswith(b"WARC/") or body[length:] != _BLANK_LINE:
            raise ValueError(f"no whole WARC record at offset {offset}")
        is_http = headers.get("content-type", "").startswith("application/http")
        http_headers, payload = (
            _parse_headers(body[:length]) if is_http else ({}, body[:length])
        )
        yield Record(offset, stored_bytes, headers, http_headers, payload)
        offset += stored_bytes


def _gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    pending = b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        consumed = 0
        while not decompressor.eof:
            if not (pending := pending or stream.read(_READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            chunks.append(decompressor.decompress(pending))
            consumed += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        yield consumed, b"".join(chunks)


def _encode_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(raw: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = raw.partition(_BLANK_LINE)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body
