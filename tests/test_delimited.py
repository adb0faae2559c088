"""Tests for reading delimited files from disk, using synthetic malformed lines."""

import gzip
from datetime import date

from loadbay.sources.delimited import (
    CsvLayout,
    read_delimited,
    rejected_lines,
    valid_rows,
    write_lines,
)
from tests.builders import create_df
from tests.compare import assert_rows

LAYOUT = CsvLayout(
    {"id": "int", "name": "string", "day": "date"}, ";", True, {"name": 8}
)
DAY = date(2021, 1, 2)


def test_each_line_is_classified_as_header_valid_or_rejected(spark, tmp_path):
    outcomes = {
        '1;"a;""b""";2021-01-02\r': (1, 'a;"b"', DAY),
        ';;"2021-01-02"': (None, "", DAY),
        '3;"open;2021-01-02': "fields",
        '4; ñ"😀 ;2021-01-02': (4, ' ñ"😀 ', DAY),
        '5;"a"b;2021-01-02': "fields",
        "": "fields",
        "7;a;2021-01-02;": "fields",
        "id;name;day": "date",
        " 9;much too long;2021-01-02": "integer",
        "10;much too long;2021-01-02": "length",
    }
    content = "\n".join(["0;a header;2021-01-02", *outcomes]).encode()
    (tmp_path / "plain a+b [2].csv").write_bytes(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(content))
    lines = [
        (name, line_number, text, outcome)
        for name in ("plain a+b [2].csv", "packed.csv.gz")
        for line_number, (text, outcome) in enumerate(outcomes.items(), start=2)
    ]
    parsed_df = read_delimited(spark, str(tmp_path), LAYOUT)
    expected_valid = [
        (name, n, *row) for name, n, _, row in lines if isinstance(row, tuple)
    ]
    expected_rejected = [
        (name, n, reason, text)
        for name, n, text, reason in lines
        if isinstance(reason, str)
    ]
    assert_rows(valid_rows(parsed_df), expected_valid)
    assert_rows(rejected_lines(parsed_df), expected_rejected)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{n};x;2021-01-02\n" for n in range(1, 200))
        )
    valid_df = valid_rows(read_delimited(spark, f"{tmp_path}/*.csv", LAYOUT))
    expected = [(name, n, n) for name in ("a.csv", "b.csv") for n in range(2, 200)]
    assert_rows(valid_df.select("archivo", "linea", "id"), expected)


def test_large_export_round_trips_through_part_files(spark, tmp_path, as_on_a_cluster):
    lines = [("día 1/50%.csv", n, f"{n};x;2021-01-02") for n in range(300, 0, -1)]
    write_lines(
        create_df(spark, "archivo string, linea bigint, texto string", lines),
        f"{tmp_path}/in",
    )
    assert len(list(tmp_path.rglob("part-*"))) > 2
    valid_df = valid_rows(read_delimited(spark, f"{tmp_path}/in", LAYOUT))
    assert_rows(
        valid_df.select("archivo", "linea", "id"),
        [(name, n, n) for name, n, _ in lines[:-1]],
    )


def test_very_long_quoted_line_is_fully_validated(spark, tmp_path):
    (tmp_path / "a.csv").write_text('header\n1;"' + 'a;""' * 50_000 + '";2021-01-02\n')
    rejected_df = rejected_lines(read_delimited(spark, str(tmp_path), LAYOUT))
    assert_rows(rejected_df.select("linea", "reason"), [(2, "length")])


def test_returns_no_rows_when_no_files_match(spark, tmp_path):
    assert_rows(read_delimited(spark, f"{tmp_path}/missing*", LAYOUT), [])
