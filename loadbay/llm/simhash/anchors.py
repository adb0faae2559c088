"""Hamming-distance similarity join on 64-bit fingerprints, using covering-code anchor points.

Every bit string lies within the covering radius of some codeword, its home anchor. Any string
within the distance threshold of it is then within radius plus threshold of that anchor. Each
fingerprint is therefore replicated to all anchors in that range and compared with each anchor's
home fingerprints (Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using
MapReduce", 2014).

A single code over all 64 bits would need many thousands of replicas per fingerprint, so the bits
are split into blocks with one code each: in at least one block, a matching pair differs by no more
than that block's share of the threshold. For a distance of 4, three blocks give 44 replicas across
400,000 anchors, and two blocks give 343 replicas across 270 million. The number of fingerprints
determines which is cheaper; both find the same matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from loadbay.llm.arrays import find_group_indices, ranges, slice_by_size
from loadbay.llm.workers import prepare_workers
from loadbay.operators.skew import sized_lookup
from loadbay.sources.scratch import materialize

BITS = 64
# Anchors with more replicas are split into tiles of about this many home fingerprints and replicas.
TILE_SIDE = 16_384
# Shuffling one replica costs about as much as this many comparisons.
COMPARISONS_PER_VISIT = 150

_COMPARISONS_PER_BATCH = 2**19


@dataclass(frozen=True)
class CoveringCode:
    """A Hamming code with covering radius 1, lengthened to fill one of several equal blocks."""

    blocks: int
    max_distance: int

    @classmethod
    def cheapest(cls, n_fingerprints: int, max_distance: int) -> CoveringCode:
        """Return the code with the lowest combined shuffle and comparison cost."""
        codes = [
            cls(blocks, max_distance)
            for blocks in range(2, max(max_distance // 2, 1) + 2)
        ]
        return min(codes, key=lambda code: code._cost(n_fingerprints))

    @property
    def length(self) -> int:
        """The number of bits per block."""
        return BITS // self.blocks

    @property
    def checks(self) -> int:
        """The number of parity checks. Every syndrome must correspond to a single-bit flip."""
        return (self.length + 1).bit_length() - 1

    @property
    def reach(self) -> int:
        """The search radius: the covering radius plus one block's share of the threshold."""
        return 1 + self.max_distance // self.blocks

    def flips(self) -> list[list[int]]:
        """Return each syndrome's XOR masks to the codewords in the search radius, nearest first."""
        masks = [[] for _ in range(2**self.checks)]
        for weight in range(self.reach + 1):
            for bits in combinations(range(self.length), weight):
                syndrome = reduce(xor, map(self._syndrome_of_bit, bits), 0)
                masks[syndrome].append(sum(1 << bit for bit in bits))
        return masks

    def visits(self, fingerprints_df: DataFrame) -> DataFrame:
        """Replicate each ``fingerprint`` to every ``anchor`` in range, flagging its ``home``."""
        block_values = [
            shiftrightunsigned("fingerprint", block * self.length).bitwiseAND(
                2**self.length - 1
            )
            for block in range(self.blocks)
        ]
        mask_literals = (
            ", ".join(f"{mask}L" for mask in masks) for masks in self.flips()
        )
        flip_masks = array(*[expr(f"array({literals})") for literals in mask_literals])
        codeword = col("part").bitwiseXOR(col("flip"))
        return (
            fingerprints_df.select(
                "fingerprint", posexplode(array(*block_values)).alias("block", "part")
            )
            .select(
                "*",
                posexplode(flip_masks[self._syndrome(col("part"))]).alias(
                    "place", "flip"
                ),
            )
            .select(
                (codeword * self.blocks + col("block")).alias("anchor"),
                "fingerprint",
                (col("place") == 0).alias("home"),
            )
        )

    def _syndrome_of_bit(self, bit: int) -> int:
        return (bit + 1) % 2**self.checks

    def _syndrome(self, block_value: Column) -> Column:
        def compute_parity(check: int) -> Column:
            bits = (
                bit
                for bit in range(self.length)
                if self._syndrome_of_bit(bit) >> check & 1
            )
            return bit_count(
                block_value.bitwiseAND(sum(1 << bit for bit in bits))
            ).bitwiseAND(1)

        return sum(compute_parity(check) * 2**check for check in range(self.checks))

    def _cost(self, n_fingerprints: int) -> float:
        ball_volume = sum(
            math.comb(self.length, weight) for weight in range(self.reach + 1)
        )
        home_rows_per_anchor = n_fingerprints / 2 ** (self.length - self.checks)
        return (
            self.blocks
            * ball_volume
            / 2**self.checks
            * (COMPARISONS_PER_VISIT + home_rows_per_anchor)
        )


def find_similarity_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    blocks: int | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all matching pairs.

    The input must be a materialized table of distinct ``fingerprint`` values. Each task reduces its
    matches to a spanning forest, so a dense cluster's edge count is linear in its size.
    """
    prepare_workers(fingerprints_df.sparkSession)
    if blocks:
        code = CoveringCode(blocks, max_distance)
    else:
        code = CoveringCode.cheapest(fingerprints_df.count(), max_distance)
    return (
        _assign_tiles(code.visits(fingerprints_df), tile_side)
        .repartition("anchor", "tile")
        .sortWithinPartitions("anchor", "tile")
        .select("anchor", "tile", "fingerprint", col("home").cast("long"))
        .mapInArrow(
            partial(_compare_within_tiles, max_distance=max_distance),
            "a bigint, b bigint",
        )
        .distinct()
    )


def _assign_tiles(replicas_df: DataFrame, tile_side: int) -> DataFrame:
    """Add a ``tile`` column, splitting skewed anchors into grids where each pair shares a tile."""
    skewed_df = materialize(
        replicas_df.groupBy("anchor")
        .agg(
            ceil(count_if("home") / tile_side).alias("n_rows"),
            ceil(count("*") / tile_side).alias("n_columns"),
        )
        .where("n_columns > 1")
    )
    if skewed_df.isEmpty():
        return replicas_df.withColumn("tile", lit(0).cast("long"))
    n_rows = greatest("n_rows", lit(1))
    n_columns = col("n_columns")
    grid_row = pmod(xxhash64("fingerprint"), n_rows)
    grid_column = pmod(xxhash64("fingerprint", "anchor"), n_columns)
    column_tiles = sequence(
        grid_column, grid_column + (n_rows - 1) * n_columns, n_columns
    )
    row_tiles = sequence(grid_row * n_columns, (grid_row + 1) * n_columns - 1)
    tiles = (
        when(n_columns.isNull(), array(lit(0)))
        .when(col("home"), array_union(column_tiles, row_tiles))
        .otherwise(column_tiles)
    )
    in_own_row = coalesce(floor(col("tile") / n_columns) == grid_row, lit(True))
    tiled_df = sized_lookup(replicas_df, skewed_df, "anchor").withColumn(
        "tile", explode(tiles)
    )
    return tiled_df.select(
        "anchor", "tile", "fingerprint", (col("home") & in_own_row).alias("home")
    )


def _compare_within_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's home fingerprints with all fingerprints in that tile."""
    for (_, _, fingerprints, is_home), bounds in _rebatch_by_tile(batches):
        home_indices = np.flatnonzero(is_home)
        tile_indices = find_group_indices(bounds, home_indices)
        tile_starts = bounds[tile_indices]
        tile_sizes = np.diff(bounds)[tile_indices]
        edges = np.empty((2, 0), np.int64)
        for home_slice in slice_by_size(tile_sizes, _COMPARISONS_PER_BATCH):
            left = np.repeat(
                fingerprints[home_indices[home_slice]], tile_sizes[home_slice]
            )
            right = fingerprints[
                ranges(tile_starts[home_slice], tile_sizes[home_slice])
            ]
            distances = np.bitwise_count((left ^ right).view(np.uint64))
            is_match = (distances <= max_distance) & (left < right)
            edges = _to_star_edges(
                np.hstack([edges, [left[is_match], right[is_match]]])
            )
        yield pa.record_batch(list(edges), names=["a", "b"])


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Align sorted batches to tile boundaries, yielding a column matrix and the tile offsets."""
    carryover = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        bounds = np.flatnonzero(
            np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
        )
        carryover = rows[:, bounds[-1] :]
        yield rows[:, : bounds[-1]], bounds
    yield carryover, np.array([0, carryover.shape[1]])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce the edges to one from each node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    star_edges = np.stack([nodes, nodes[roots]])
    return star_edges[:, star_edges[0] != star_edges[1]]
