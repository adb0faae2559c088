"""Strict parsing of delimited text exports against a declared layout.

Spark's CSV reader skips empty lines, tolerates malformed quotes and does not report line numbers
for failures. A load must account for every line, so files are read as text in parallel splits, then
tokenized and cast with built-in expressions. A malformed line never affects the next one.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    transform,
    url_decode,
    when,
    zeroifnull,
)

from loadbay.functions.logic import any_of, prevent_inlining
from loadbay.functions.parsing import parse_date, parse_integer
from loadbay.functions.text import strip_carriage_returns
from loadbay.sources.files import Files
from loadbay.sources.scratch import materialize
from loadbay.sources.tables import empty_table

FILE = "archivo"
LINE = "linea"
TEXT = "texto"
REASON = "reason"
HEADER_LINE = 1
QUOTED_FIELD = '"[^"]*+(?:""[^"]*+)*+"'


@dataclass(frozen=True)
class CsvLayout:
    """Layout of a delimited line: ordered column names and types (date, integer or string).

    With ``quoted``, a field that starts with a double quote extends to its closing quote, and
    embedded quotes are escaped by doubling. Fields are not trimmed.
    """

    columns: Mapping[str, str]
    separator: str
    quoted: bool = False
    max_lengths: Mapping[str, int] = field(default_factory=dict)


def parse_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each line's ``texto`` into typed columns, adding a ``reason`` if the line is invalid.

    The reason is the first failed check among ``fields``, ``date``, ``integer`` and ``length``.
    Dates are required, empty integers become null, and empty strings are preserved.
    """
    raw_fields = {
        name: get("_fields", index) for index, name in enumerate(layout.columns)
    }
    typed_fields = {}
    wrong_field_count = ~array_size("_fields").eqNullSafe(len(layout.columns))
    errors = {"fields": [wrong_field_count], "date": [], "integer": [], "length": []}
    for name, dtype in layout.columns.items():
        if dtype == "string":
            typed_fields[name] = raw_fields[name]
        elif dtype == "date":
            typed_fields[name] = parse_date(raw_fields[name])
            errors["date"].append(isnull(name))
        else:
            typed_fields[name] = parse_integer(raw_fields[name], dtype)
            errors["integer"].append(isnull(name) & (raw_fields[name] != ""))
    errors["length"] = [
        length(name) > limit for name, limit in layout.max_lengths.items()
    ]
    reason = coalesce(
        *[when(any_of(checks), name) for name, checks in errors.items() if checks]
    )
    return (
        lines.withColumn(
            "_fields", prevent_inlining(_split(strip_carriage_returns(TEXT), layout))
        )
        .withColumns(typed_fields)
        .withColumn(REASON, prevent_inlining(reason))
        .drop("_fields")
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid lines as typed rows, with their file and line number."""
    return parsed.where(isnull(REASON)).drop(REASON, TEXT)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw text of invalid lines, with their file, line number and rejection reason."""
    return parsed.where(isnotnull(REASON)).select(FILE, LINE, REASON, TEXT)


def read_delimited(spark: SparkSession, pattern: str, layout: CsvLayout) -> DataFrame:
    """Parse all UTF-8 exports under a path or glob pattern, skipping header lines.

    An export is a file, or an ``archivo=<name>`` directory of ordered part files. Files are read
    once, in parallel; line numbers are derived from the cumulative line count of preceding splits.
    """
    paths = Files(spark, pattern).matching(pattern)
    if not paths:
        empty_df = empty_table(spark, {FILE: "string", LINE: "bigint", TEXT: "string"})
        return parse_lines(empty_df, layout)
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _offset",
        "monotonically_increasing_id() AS _position",
        f"value AS {TEXT}",
    )
    parsed = parse_lines(lines, layout)
    # Positions depend on how the files were split, so materialize them before any downstream use.
    parsed = materialize(parsed.withColumn(TEXT, when(isnotnull(REASON), col(TEXT))))
    with_offsets = parsed.join(
        materialize(_compute_split_offsets(parsed)), ["_path", "_offset"]
    )
    numbered = with_offsets.selectExpr(
        FILE, f"_position + _shift AS {LINE}", TEXT, *layout.columns, REASON
    )
    return numbered.where(col(LINE) != HEADER_LINE)


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write archived lines (``archivo``, ``linea``, ``texto``) back out as export files.

    A large export is written as ordered part files, one per task. If its header was not archived,
    an empty line is written instead.
    """
    is_header = col(LINE) == HEADER_LINE
    headers = lines.groupBy(FILE).agg(
        F.max(when(is_header, col(TEXT)).otherwise("")).alias(TEXT)
    )
    body = lines.where(~is_header).select(FILE, LINE, TEXT)
    ordered = body.unionByName(headers, allowMissingColumns=True).orderBy(FILE, LINE)
    ordered.select(FILE, TEXT).write.partitionBy(FILE).text(folder, lineSep="\n")


def _split(line: Column, layout: CsvLayout) -> Column:
    """Split a line into an array of fields, or return null if its quoting is malformed."""
    separator = re.escape(layout.separator)
    simple_split = split(line, separator)
    if not layout.quoted:
        return simple_split
    field_pattern = f'({QUOTED_FIELD}|(?!")[^{separator}]*+){separator}'
    terminated_line = concat(line, lit(layout.separator))

    def unquote(text: Column) -> Column:
        unescaped = replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
        return when(text.startswith('"'), unescaped).otherwise(text)

    fields = transform(
        regexp_extract_all(terminated_line, lit(field_pattern), 1), unquote
    )
    return when(~line.contains('"'), simple_split).when(
        terminated_line.rlike(rf"\A(?:{field_pattern})*+\z"), fields
    )


def _compute_split_offsets(parsed: DataFrame) -> DataFrame:
    """Return each file split's export name and the offset from row position to line number."""
    splits = parsed.groupBy("_path", "_offset").agg(
        F.min("_position").alias("first_position"), count("*").alias("n_lines")
    )
    export_path = regexp_replace("_path", f"(/{FILE}=[^/]*)/[^/]*$", "$1")
    # Sort by path length first, since part numbers can exceed their five-digit padding.
    preceding_splits = (
        Window.partitionBy(export_path)
        .orderBy(length("_path"), "_path", "_offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    basename = _percent_decode(substring_index(export_path, "/", -1))
    is_multipart = export_path != col("_path")
    first_line = zeroifnull(F.sum("n_lines").over(preceding_splits)) + 1
    return splits.select(
        "_path",
        "_offset",
        when(is_multipart, _percent_decode(substring_index(basename, "=", -1)))
        .otherwise(basename)
        .alias(FILE),
        (first_line - col("first_position")).alias("_shift"),
    )


def _percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path. Unlike in form encoding, a plus sign is kept as a literal."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
