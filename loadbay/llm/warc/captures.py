"""Assemble WARC records into captures using their ``WARC-Concurrent-To`` identifiers.

A capture is one fetch: a main record (response, resource or revisit) with its companion request
and metadata records. Crawlers differ in which record references which, and a capture can span
several files, so records are joined by id and never by their position in a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from loadbay.operators.joins import lookup
from loadbay.operators.skew import salted_lookup, sized_lookup
from loadbay.sources.scratch import materialize

MAIN_TYPES = ("response", "resource", "revisit")
COMPANION_TYPES = ("request", "metadata")
COMPANIONS_PER_ROW = 1000


def capture_members(records_df: DataFrame) -> DataFrame:
    """Map the ``record_id`` of each companion linked to a main record to its ``capture_id``.

    A companion belongs to a main record if either references the other. Otherwise, it inherits the
    capture of a linked companion, transitively. The lowest id breaks ties.
    """
    nodes_df = records_df.where(col("type").isin(*MAIN_TYPES, *COMPANION_TYPES))
    is_main = col("type").isin(*MAIN_TYPES)
    target_id = explode("concurrent_to").alias("to")
    references_df = nodes_df.select("record_id", is_main.alias("main"), target_id)
    targets_df = nodes_df.select(
        col("record_id").alias("to"), is_main.alias("to_main")
    ).distinct()
    edges_df = materialize(
        salted_lookup(references_df, targets_df, "to", "inner")
        .selectExpr(
            "stack(2, record_id, main, to, to_main, to, to_main, record_id, main)"
            " AS (record_id, main, other, other_is_main)"
        )
        .where("NOT main")
    )
    direct_edges_df = edges_df.where("other_is_main").withColumnRenamed(
        "other", "capture_id"
    )
    members_df = frontier_df = _min_capture_per_record(direct_edges_df)
    pending_df = edges_df.where("NOT other_is_main").select("record_id", "other")
    while not pending_df.isEmpty() and not frontier_df.isEmpty():
        pending_df = materialize(
            lookup(pending_df, frontier_df, "record_id", "left_anti")
        )
        adjacent_df = salted_lookup(
            pending_df, frontier_df.toDF("other", "capture_id"), "other", "inner"
        )
        frontier_df = materialize(_min_capture_per_record(adjacent_df))
        members_df = members_df.union(frontier_df)
    return members_df


def assemble_captures(
    records_df: DataFrame, per_row: int = COMPANIONS_PER_ROW
) -> DataFrame:
    """Group the output of ``read_warc`` into one nested row per capture.

    Each row has the ``capture_id``, the ``main`` record, and its ``requests`` and ``metadata``
    sorted by id. For a revisit, ``original`` holds the same fields for the referenced capture, or
    null if it is missing from the archives.

    A companion without a main record forms its own capture, as does a record without an id.
    Identical records are deduplicated. Other record types, such as ``warcinfo``, are dropped.

    A capture with more than ``per_row`` companions is split into rows of about that many, numbered
    by ``part``, so that all are kept without one task collecting them all. Part 0, the only part
    of an unsplit capture, has the main record and is used as a revisit's ``original``.
    """
    keyed_df = materialize(
        records_df.where(col("type").isin(*MAIN_TYPES, *COMPANION_TYPES)).withColumn(
            "record_id", coalesce("record_id", concat_ws("#", "file", "position"))
        )
    )
    members_df = _split_large_captures(materialize(capture_members(keyed_df)), per_row)

    def record_if_type(*types: str) -> Column:
        return when(col("record.type").isin(*types), col("record"))

    record = struct(
        *[name for name in keyed_df.columns if name not in ("file", "position")]
    )
    joined_df = salted_lookup(
        keyed_df.select("record_id", record.alias("record")), members_df, "record_id"
    )
    capture_id = coalesce("capture_id", "record_id").alias("capture_id")
    captures_df = materialize(
        joined_df.groupBy(capture_id, zeroifnull("part").alias("part")).agg(
            array_min(collect_set(record_if_type(*MAIN_TYPES))).alias("main"),
            sort_array(collect_set(record_if_type("request"))).alias("requests"),
            sort_array(collect_set(record_if_type("metadata"))).alias("metadata"),
        )
    )
    return _with_originals(captures_df)


def metadata_field(metadata: Column, name: str) -> Column:
    """Return a field's first value in a capture's metadata records. ``name`` must be lowercase."""
    fields = flatten(array_compact(metadata.fields))
    return get(F.filter(fields, lambda field: field["name"] == name), 0).value


def _min_capture_per_record(candidates_df: DataFrame) -> DataFrame:
    return candidates_df.groupBy("record_id").agg(
        F.min("capture_id").alias("capture_id")
    )


def _split_large_captures(members_df: DataFrame, per_row: int) -> DataFrame:
    """Assign members of oversized captures to a ``part`` by hash. It is null for all others."""
    oversized_df = (
        members_df.groupBy("capture_id").count().where(col("count") > per_row)
    )
    if oversized_df.isEmpty():
        return members_df.withColumn("part", lit(None).cast("long"))
    part = pmod(xxhash64("record_id"), ceil(col("count") / per_row))
    return (
        sized_lookup(members_df, oversized_df, "capture_id")
        .withColumn("part", part)
        .drop("count")
    )


def _with_originals(captures_df: DataFrame) -> DataFrame:
    """Add each revisit's ``original``, joining only the distinct captures that are referenced."""
    refers_to = when(col("main.type") == "revisit", col("main.refers_to"))
    revisited_ids_df = (
        captures_df.select(refers_to.alias("capture_id")).dropna().distinct()
    )
    first_parts_df = captures_df.where("part = 0")
    originals_df = sized_lookup(
        first_parts_df, revisited_ids_df, "capture_id", "left_semi"
    ).select(
        col("capture_id").alias("refers_to"),
        struct(*captures_df.columns).alias("original"),
    )
    keyed_df = captures_df.withColumn("refers_to", refers_to)
    return sized_lookup(keyed_df, originals_df, "refers_to").drop("refers_to")
