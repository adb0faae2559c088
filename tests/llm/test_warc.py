"""Tests for WARC round trips and capture assembly from other crawlers' record layouts. All pages are synthetic."""

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, col, isnotnull, size

from loadbay.llm.warc.archives import read_warc, write_warc
from loadbay.llm.warc.captures import assemble_captures, metadata_field
from tests.builders import create_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns

NESTED_WARC_BODY = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n é😀\x00"
LARGE_BODY = "<p>long</p>" * 300_000


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_type, record_id, *concurrent_to, block=b"", more=""):
    link_headers = "".join(
        f"WARC-Concurrent-To: <{linked_id}>\r\n" for linked_id in concurrent_to
    )
    id_header = f"warc-record-id:\r\n  <{record_id}>\r\n" if record_id else ""
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\n{id_header}{link_headers}{more}Content-Length: {len(block)}\r\n"
    return header.encode() + b"\r\n" + block + b"\r\n\r\n"


def page_id(metadata_col):
    return metadata_field(col(metadata_col), "page-id").cast("long")


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_case_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    edge_cases = [
        (1, "http://a.test/x y?é", NESTED_WARC_BODY),
        (2, None, None),
        (3, "u\r\nWARC-Type: x", ""),
    ]
    edge_cases += [
        (None, "n", NESTED_WARC_BODY),
        (None, None, "alone"),
        (4, "long", LARGE_BODY),
        (4, "same id", "other"),
    ]
    duplicates = [(n, f"copy{n}", "popular") for n in range(10, 40)]
    folder = str(tmp_path / "archives")
    write_warc(
        pages(spark, [*edge_cases, edge_cases[0], *duplicates]), folder, file_bytes=4000
    )
    captures = assemble_captures(read_warc(spark, folder, with_payload=True))
    payload_record = coalesce("original.main", "main")
    result_df = captures.select(
        page_id("metadata"),
        "main.type",
        page_id("original.metadata"),
        payload_record.payload_digest,
    )
    expected = [
        (1, None, NESTED_WARC_BODY),
        (2, None, ""),
        (3, 2, ""),
        (None, 1, NESTED_WARC_BODY),
        (4, None, LARGE_BODY),
    ]
    expected += [(None, None, "alone"), (4, None, "other"), (10, None, "popular")]
    expected += [(n, 10, "popular") for n in range(11, 40)]
    assert_rows(
        result_df,
        [
            (key, "revisit" if ref_id else "response", ref_id, digest(html.encode()))
            for key, ref_id, html in expected
        ],
    )
    payloads = captures.where("main.digest_matches").select("main.payload")
    assert_rows(payloads, [(html.encode(),) for html in {row[2] for row in expected}])
    assert_rows(
        captures.select(size("requests"), size("metadata")).distinct(), [(1, 1)]
    )


def test_each_record_is_a_gzip_member_with_standard_headers(spark, tmp_path):
    captured_at = datetime(2021, 1, 2, tzinfo=UTC)
    write_warc(
        pages(spark, [(1, "https://a.test/b?c#d", "é")]),
        str(tmp_path / "w"),
        captured_at,
    )
    (path,) = (tmp_path / "w").glob("*.warc.gz")
    remaining, members = path.read_bytes(), []
    while remaining:
        members.append(
            (decompressor := zlib.decompressobj(wbits=31))
            .decompress(remaining)
            .decode()
        )
        remaining = decompressor.unused_data
    for record_type, member in zip(
        ["warcinfo", "response", "request", "metadata"], members, strict=True
    ):
        header, _, block = member.partition("\r\n\r\n")
        assert header.startswith(
            f"WARC/1.1\r\nWARC-Type: {record_type}\r\n"
        ) and block.endswith("\r\n\r\n")
        assert header.endswith(f"Content-Length: {len(block.encode()) - 4}")
        assert (
            "WARC-Date: 2021-01-02T00:00:00Z" in header
            and "WARC-Record-ID: <urn:uuid:" in header
        )
    assert "GET /b?c HTTP/1.1\r\nHost: a.test\r\n" in members[2]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_joins_records_across_files_regardless_of_reference_direction(spark, tmp_path):
    plain_records = [record("request", "a-req", "a"), record("response", "b", "b-req")]
    plain_records += [record("warcinfo", "about")]
    plain_records += [
        record("metadata", "b-far", "b-meta"),
        record("request", "lost", "nobody"),
    ]
    plain_records += [
        record("revisit", "c", more="WARC-Refers-To: <gone>\r\n"),
        record("resource", None),
    ]
    gzip_records = [
        record("response", "a", "a-req"),
        record("request", "b-req"),
        plain_records[0],
    ]
    gzip_records += [
        record("metadata", "b-meta", "b-req"),
        record("metadata", "both", "b", "a"),
    ]
    gzip_records += [record("revisit", "d", "a", more="WARC-Refers-To: <a>\r\n")]
    (tmp_path / "one file.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    captures = assemble_captures(read_warc(spark, str(tmp_path))).selectExpr(
        "substring_index(capture_id, '/', -1)",
        "main.type",
        "requests.record_id AS requests",
        "metadata.record_id AS metadata",
        "original.capture_id",
    )
    assert collect_sorted_rows(captures) == [
        ("a", "response", ["a-req"], ["both"], None),
        ("b", "response", ["b-req"], ["b-far", "b-meta"], None),
        ("c", "revisit", [], [], None),
        ("d", "revisit", [], [], "a"),
        ("lost", None, ["lost"], [], None),
        ("one file.warc#6", "resource", [], [], None),
    ]


def test_oversized_capture_is_split_across_rows(spark, tmp_path):
    metadata_ids = [f"note{n}" for n in range(300)]
    records = [
        record("response", "a"),
        record("revisit", "b", more="WARC-Refers-To: <a>\r\n"),
    ]
    records += [record("metadata", record_id, "a") for record_id in metadata_ids * 2]
    records += [record("request", "b-req", "b")] * 300
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    captures = assemble_captures(read_warc(spark, str(tmp_path)), per_row=100)
    *parts, revisit = captures.orderBy("capture_id", "part").collect()
    assert [(row.part, row.main is None) for row in parts] == [
        (0, False),
        (1, True),
        (2, True),
    ]
    assert sorted(entry.record_id for row in parts for entry in row.metadata) == sorted(
        metadata_ids
    )
    assert max(len(row.metadata) for row in parts) < 130
    assert (revisit.part, len(revisit.requests), revisit.original.main) == (
        0,
        1,
        parts[0].main,
    )


def test_corrupt_archive_raises_if_strict_else_returns_preceding_records_and_error(
    spark, tmp_path
):
    # The corruption is injected deliberately for this test.
    bad_digest_header = f"WARC-Payload-Digest: sha1:{digest(b'other')}\r\n"
    complete_record = record("resource", "a", block=b"text", more=bad_digest_header)
    (tmp_path / "cut.warc").write_bytes(
        complete_record + record("resource", "b", block=b"0123456789")[:-9]
    )
    (tmp_path / "noise.warc.gz").write_bytes(b"\x1f\x8bnot gzip at all")
    with pytest.raises(PySparkException, match="MalformedArchive"):
        read_warc(spark, str(tmp_path)).collect()
    records_df = read_warc(spark, str(tmp_path), strict=False)
    expected = [("a", False, False), (None, None, True), (None, None, True)]
    assert_rows(
        records_df.select("record_id", "digest_matches", isnotnull("error")), expected
    )


def test_empty_input_produces_no_captures(spark, tmp_path):
    write_warc(pages(spark, []), folder := str(tmp_path / "w"))
    assert_rows(assemble_captures(read_warc(spark, folder)).select("capture_id"), [])
