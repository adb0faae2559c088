"""Exact nearest-neighbour matching by edit distance or coordinates, using equi-joins."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    floor,
    hypot,
    isnull,
    levenshtein,
    lit,
    struct,
    substring,
    transform,
    when,
)

from loadbay.operators.joins import lookup

# Grid cell sizes in degrees. The last one covers any pair of three-digit coordinates.
CELL_SIZES = (0.25, 2.0, 16.0, 4096.0)


def match_nearest_spelling(
    probes: DataFrame,
    reference: DataFrame,
    columns: Sequence[str],
    label: str,
    max_distance: int,
) -> DataFrame:
    """Add the ``label`` and ``distance`` of the closest reference string to each distinct probe.

    The distance is the sum of the text columns' Levenshtein distances. Ties go to the lowest label,
    and both outputs are null if there is no match within ``max_distance``.

    Each reference string is split into ``max_distance + 1`` segments, so ``max_distance`` edits
    must leave one intact and near its original offset (Li et al., "Pass-Join", VLDB 2011). Only
    strings that share such a segment are compared, and no match is missed.
    """
    n_segments = max_distance + 1
    text = concat_ws("|", *columns)

    def build_segment_key(
        length: Column, segment_id: Column, shift: Column | int
    ) -> Column:
        """Build a segment's join key for the given reference length, offset by ``shift``."""
        start, end = (
            floor(boundary * length / n_segments).cast("int")
            for boundary in (segment_id, segment_id + 1)
        )
        segment = substring(text, start + shift + 1, end - start)
        return struct(
            length.alias("length"), segment_id.alias("part"), segment.alias("text")
        )

    inverted_index = reference.withColumn(
        "_part", explode(lit(list(range(n_segments))))
    ).select(
        build_segment_key(F.length(text), col("_part"), 0).alias("_piece"),
        struct(label, *columns).alias("_known"),
    )
    length_diff, segment_id, shift = (col("_placement")[i] for i in range(3))
    exploded = probes.withColumn(
        "_placement", explode(lit(_get_segment_alignments(max_distance)))
    )
    distance = reduce(
        operator.add, [levenshtein(name, f"_known.{name}") for name in columns]
    )
    candidate = struct(distance.alias("distance"), col(f"_known.{label}").alias(label))
    return (
        exploded.withColumn(
            "_piece", build_segment_key(F.length(text) - length_diff, segment_id, shift)
        )
        .join(inverted_index, "_piece", "left")
        .groupBy(*probes.columns)
        .agg(F.min(when(distance <= max_distance, candidate)).alias("_best"))
        .select(*probes.columns, f"_best.{label}", "_best.distance")
    )


def match_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    coord_cols: tuple[str, str],
    label: str,
    output_col: str,
) -> DataFrame:
    """Add the ``label`` of each point's nearest site, by Euclidean distance in degrees.

    Ties go to the lowest label. Each site is indexed in its grid cell and the eight adjacent cells,
    so the best match within one cell size is guaranteed to be the nearest. Unmatched points fall
    back to a coarser grid. ``sites`` should be a gazetteer of only thousands of places, because
    the coarsest cells contain all of them.
    """
    x, y = (col(axis).cast("double") for axis in coord_cols)

    def build_cell_key(
        size: Column, dx: Column | int = 0, dy: Column | int = 0
    ) -> Column:
        return array(size, floor(x / size) + dx, floor(y / size) + dy)

    def with_distance(site: Column) -> Column:
        distance = hypot(x - site["x"], y - site["y"])
        return struct(distance.alias("distance"), site["label"].alias("label"))

    site = struct(x.alias("x"), y.alias("y"), col(label).alias("label"))
    grid_index = (
        sites.withColumn("_size", explode(lit(list(CELL_SIZES))))
        .withColumn("_east", explode(lit([-1, 0, 1])))
        .withColumn("_north", explode(lit([-1, 0, 1])))
        .groupBy(
            build_cell_key(col("_size"), col("_east"), col("_north")).alias("_cell")
        )
        .agg(collect_list(site).alias("_sites"))
    )
    nearest = array_min(transform("_sites", with_distance))
    result = points.withColumn(output_col, lit(None).cast(sites.schema[label].dataType))
    for size in CELL_SIZES:
        with_cell = result.withColumn(
            "_cell", when(isnull(output_col), build_cell_key(lit(size)))
        )
        confirmed_label = when(col("_best.distance") <= size, col("_best.label"))
        result = (
            lookup(with_cell, grid_index, "_cell")
            .withColumn("_best", nearest)
            .withColumn(output_col, coalesce(output_col, confirmed_label))
            .select(*result.columns)
        )
    return result


def _get_segment_alignments(max_distance: int) -> list[list[int]]:
    """List each feasible [probe length minus reference length, intact segment, segment shift]."""
    offsets = range(-max_distance, max_distance + 1)
    return [
        [length_diff, segment_id, shift]
        for length_diff in offsets
        for segment_id in range(max_distance + 1)
        for shift in offsets
        if abs(shift) <= segment_id
        and abs(length_diff - shift) <= max_distance - segment_id
    ]
