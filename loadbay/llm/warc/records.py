"""Encode and decode individual WARC records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "http_head": pa.string(),
        "fields": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "digest_matches": pa.bool_(),
    }
)
FIELDS_CONTENT_TYPE = "application/warc-fields"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 1
_READ_BYTES = 2**20
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_LINE_FOLD = re.compile(r"\r?\n[ \t]+")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class MalformedArchive(ValueError):
    """Raised when an archive is truncated or has invalid data where a record should start."""


def base32_sha1(content: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize one field per line, skipping nulls and percent-encoding control characters."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "".join(
        f"{_CONTROL_CHARACTER.sub(_percent_encode, line)}\r\n" for line in lines
    ).encode()


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it."""
    header_bytes = encode_fields({**headers, "Content-Length": len(block)})
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_bytes, block), _GZIP_LEVEL, mtime=0
    )


def decode_records(file: BinaryIO, include_payload: bool) -> Iterator[dict]:
    """Yield the records of a plain or gzipped archive, with the columns of ``RECORD_SCHEMA``.

    Payloads are streamed in chunks and only buffered in full when requested.
    """
    stream = io.BufferedReader(file, _READ_BYTES)
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), _READ_BYTES)
    while line := stream.readline(_READ_BYTES):
        if line.startswith(b"WARC/"):
            yield _decode_record(stream, include_payload)
        elif line.strip():
            raise MalformedArchive(f"expected a record, found {line[:40]!r}")


def _decode_record(stream: BinaryIO, include_payload: bool) -> dict:
    header_lines = []
    while (line := stream.readline(_READ_BYTES)).strip(b"\r\n"):
        header_lines.append(line)
    fields = _parse_fields(b"".join(header_lines))
    headers = dict(fields)
    if not headers.get("content-length", "").isdecimal():
        raise MalformedArchive(f"record {headers.get('warc-record-id')} has no length")
    chunks = _pieces(stream, int(headers["content-length"]))
    content_type = headers.get("content-type", "")
    first_chunk = next(chunks, b"")
    http_head = None
    if content_type.startswith("application/http"):
        head, *rest = _BLANK_LINE.split(first_chunk, 1)
        http_head = head.decode(errors="replace")
        first_chunk = b"".join(rest)
    has_fields = content_type.startswith(FIELDS_CONTENT_TYPE)
    digest = hashlib.sha1(first_chunk)
    size = len(first_chunk)
    payload_chunks = [first_chunk]
    for chunk in chunks:
        digest.update(chunk)
        size += len(chunk)
        if include_payload or has_fields:
            payload_chunks.append(chunk)
    computed = base64.b32encode(digest.digest()).decode()
    algorithm, _, declared = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    record = {
        "record_id": _strip_angle_brackets(headers.get("warc-record-id")),
        "type": headers.get("warc-type", "").lower(),
        "target_uri": _strip_angle_brackets(headers.get("warc-target-uri")),
        "date": headers.get("warc-date"),
        "concurrent_to": [
            _strip_angle_brackets(value)
            for name, value in fields
            if name == "warc-concurrent-to"
        ],
        "refers_to": _strip_angle_brackets(headers.get("warc-refers-to")),
        "http_head": http_head,
        "fields": _parse_fields(b"".join(payload_chunks)) if has_fields else None,
    }
    if record["type"] == "revisit":
        return record | {"payload_digest": declared or None}
    digest_matches = (
        declared in (computed, digest.hexdigest().upper())
        if algorithm == "SHA1"
        else None
    )
    return record | {
        "payload_bytes": size,
        "payload_digest": computed,
        "digest_matches": digest_matches,
        "payload": b"".join(payload_chunks) if include_payload else None,
    }


def _pieces(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length:
        chunk = stream.read(min(length, _READ_BYTES))
        if not chunk:
            raise MalformedArchive(f"the last record lacks {length} bytes")
        length -= len(chunk)
        yield chunk


def _parse_fields(raw_fields: bytes) -> list[tuple[str, str]]:
    """Parse fields into (lowercase name, value) pairs, allowing repeated names and folded lines."""
    unfolded = _LINE_FOLD.sub(" ", raw_fields.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return [
        (name.lower(), value.strip(" \t\r")) for name, colon, value in parts if colon
    ]


def _strip_angle_brackets(uri: str | None) -> str | None:
    return uri[1:-1] if uri and uri.startswith("<") and uri.endswith(">") else uri


def _percent_encode(character: re.Match) -> str:
    return f"%{ord(character[0]):02X}"
