"""Write pages as WARC files, and read arbitrary WARC files into a DataFrame of records."""

from __future__ import annotations

import re
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from gzip import BadGzipFile
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    sha2,
    struct,
)

from loadbay.llm import shards
from loadbay.llm.warc import records
from loadbay.operators.skew import sized_lookup
from loadbay.sources.files import Files

PAGE_ID_FIELD = "page-id"
FILE_BYTES = 2**30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HOST_AND_TARGET = re.compile(r"(?:[^:/?#]+://)?([^/?#]*)/?([^#]*)")
_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), "n_pages": pa.int64(), "n_bytes": pa.int64()}
)
_LOCATION_SCHEMA = pa.schema(
    {"file": pa.string(), "position": pa.int64(), "error": pa.string()}
)
_BATCH_BYTES = 2**23
_BYTES_PER_RECORD = 2**11
_PAGES_PER_BATCH = 256


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write each row of ``page_id``, ``url`` and ``html`` as a capture in a new directory.

    A capture is a response record with the UTF-8 html, plus concurrent request and metadata
    records; the latter holds the page id. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id stores the payload, and the others get a revisit
    record instead of a response. Only hashes are shuffled to find the duplicates.

    A null html becomes an empty payload. A null url or id is omitted from the records. Null ids
    sort last, and the url breaks ties. Rows that match on all three columns get the same record
    ids, so they form one capture. Other columns are ignored, and empty input produces no files.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    page = struct(isnull("page_id").alias("no_id"), "page_id", "url")
    hashed_df = pages_df.select(
        page.alias("page"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    originals_df = (
        hashed_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )

    def write_partition(
        batches: Iterator[pa.RecordBatch], prefix: str
    ) -> Iterator[dict]:
        captures = (
            _encode_capture(date=date, **row)
            for batch in batches
            for offset in range(0, len(batch), _PAGES_PER_BATCH)
            for row in batch.slice(offset, _PAGES_PER_BATCH).to_pylist()
        )
        for file_index, first_capture in enumerate(captures):
            path = f"{prefix}-{file_index:05d}.warc.gz"
            yield _write_file(path, chain([first_capture], captures), date, file_bytes)

    shards.write_shards(
        sized_lookup(hashed_df, originals_df, "content"),
        output_dir,
        write_partition,
        _MANIFEST_SCHEMA,
    )


def read_warc(
    spark: SparkSession, input_dir: str, with_payload: bool = False, strict: bool = True
) -> DataFrame:
    """Read a directory of archives into one row per record, with its ``file`` and ``position``.

    Reads the files in the manifest or, without one, all ``*.warc`` and ``*.warc.gz`` files
    recursively. The payload is the raw content after the ``http_head``. Its size and unprefixed
    base32 SHA-1 are computed, and ``digest_matches`` compares that digest with the header. A
    revisit has no payload and reports its declared digest.

    A corrupt file raises an error. If ``strict`` is false, it instead yields the records before
    the corruption, followed by one row with only an ``error``.
    """
    payload_fields = [pa.field("payload", pa.binary())] if with_payload else []
    schema = pa.schema([*records.RECORD_SCHEMA, *_LOCATION_SCHEMA, *payload_fields])

    def read_archive(entry: dict) -> Iterator[pa.RecordBatch]:
        batch, batch_bytes = [], 0
        for position, record in enumerate(
            _read_file(entry["file"], with_payload, strict)
        ):
            batch.append(record | {"file": entry["file"], "position": position})
            batch_bytes += _BYTES_PER_RECORD + len(record.get("payload") or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(batch, schema)
                batch, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(batch, schema)

    return shards.read_shards(_list_archives(spark, input_dir), read_archive, schema)


def _list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    if Files(spark, input_dir).exists(f"{input_dir}/{shards.MANIFEST}"):
        return shards.read_manifest(spark, input_dir).select("file")
    files_df = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files_df.select(col("path").alias("file"))


def _read_file(path: str, with_payload: bool, strict: bool) -> Iterator[dict]:
    with shards.open_shard(path) as file:
        try:
            yield from records.decode_records(file, with_payload)
        except (records.MalformedArchive, BadGzipFile, EOFError, zlib.error) as error:
            if strict:
                raise records.MalformedArchive(f"{path}: {error}") from error
            yield {"error": str(error)}


def _write_file(
    path: str, captures: Iterator[bytes], date: str, file_bytes: int
) -> dict:
    """Write captures until the file reaches ``file_bytes``, and return its manifest entry."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(path),
        "WARC-Date": date,
        "WARC-Filename": path.rpartition("/")[2],
        "Content-Type": records.FIELDS_CONTENT_TYPE,
    }
    warcinfo = records.encode_fields(
        {"software": "loadbay", "format": "WARC File Format 1.1"}
    )
    with shards.create_shard(path) as stream:
        n_pages, n_bytes = 0, stream.write(records.encode_record(headers, warcinfo))
        for capture in captures:
            n_pages, n_bytes = n_pages + 1, n_bytes + stream.write(capture)
            if n_bytes >= file_bytes:
                break
    return {"file": path, "n_pages": n_pages, "n_bytes": n_bytes}


def _record_id(*key_parts: object) -> str:
    """Return a deterministic record id that is stable across tasks and retries."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_capture(
    page: dict, payload: bytes, content: str, original: dict | None, date: str
) -> bytes:
    main_id = _record_id(page, content)

    def build_record(
        record_type: str, content_type: str, block: bytes, extra: dict
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Date": date,
            "WARC-Target-URI": page["url"],
        }
        return records.encode_record(
            headers | extra | {"Content-Type": content_type}, block
        )

    def build_companion(record_type: str, content_type: str, block: bytes) -> bytes:
        ids = {
            "WARC-Record-ID": _record_id(main_id, record_type),
            "WARC-Concurrent-To": main_id,
        }
        return build_record(record_type, content_type, block, ids)

    main_type, body = "response", payload
    main_headers = {
        "WARC-Record-ID": main_id,
        "WARC-Payload-Digest": f"sha1:{records.base32_sha1(body)}",
    }
    if original not in (None, page):
        main_type, body = "revisit", b""
        main_headers["WARC-Profile"] = _REVISIT_PROFILE
        main_headers["WARC-Refers-To"] = _record_id(original, content)
        main_headers["WARC-Refers-To-Target-URI"] = original["url"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    response = b"HTTP/1.1 200 OK\r\n%b\r\n%b" % (
        records.encode_fields(http_headers),
        body,
    )
    metadata_block = records.encode_fields({PAGE_ID_FIELD: page["page_id"]})
    return (
        build_record(
            main_type, "application/http; msgtype=response", response, main_headers
        )
        + build_companion(
            "request",
            "application/http; msgtype=request",
            _build_http_get(page["url"] or ""),
        )
        + build_companion("metadata", records.FIELDS_CONTENT_TYPE, metadata_block)
    )


def _build_http_get(url: str) -> bytes:
    host, target = _HOST_AND_TARGET.match(url).groups()
    encoded_target = quote(target, safe=string.punctuation).encode()
    return b"GET /%b HTTP/1.1\r\n%b\r\n" % (
        encoded_target,
        records.encode_fields({"Host": host}),
    )
