"""Cluster and deduplicate documents by the Hamming distance between their SimHash fingerprints."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lower, lpad
from xxhash import xxh64_intdigest

from loadbay.llm.arrays import bounds_of, find_group_indices
from loadbay.llm.documents import document_key, select_documents, exclude_documents
from loadbay.llm.simhash.anchors import find_similarity_edges
from loadbay.llm.words import WHITESPACE_SPLIT_TABLE, Words
from loadbay.llm.workers import apply_text_udf
from loadbay.operators.clusters import connected_components
from loadbay.operators.joins import unique_column_name
from loadbay.operators.skew import sized_lookup
from loadbay.sources.scratch import materialize

_SHINGLES_PER_BATCH = 2**16
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float32)


@dataclass(frozen=True)
class SimHash:
    """Settings for SimHash fingerprinting (Charikar, 2002) and near-duplicate matching.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in
    more than half of the XXH64 hashes of the text's shingles, including duplicates. A text shorter
    than a shingle is treated as one shingle. Null and blank texts have fingerprint zero.

    Attributes:
        shingle: The number of words per shingle.
        max_distance: The maximum Hamming distance at which two fingerprints match.
    """

    shingle: int = 4
    max_distance: int = 4
    seed: int = 42

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Compute the fingerprint of each text as a signed 64-bit integer."""
        words = Words.of(texts, WHITESPACE_SPLIT_TABLE)
        shingle_counts = np.maximum(
            words.counts - self.shingle + 1, np.minimum(words.counts, 1)
        )
        bounds = bounds_of(shingle_counts)
        bit_counts = np.zeros((len(texts), 64))
        for start in range(0, bounds[-1], _SHINGLES_PER_BATCH):
            shingle_indices = np.arange(
                start, min(start + _SHINGLES_PER_BATCH, bounds[-1])
            )
            text_indices = find_group_indices(bounds, shingle_indices)
            word_starts = shingle_indices + (words.bounds - bounds)[text_indices]
            word_ends = np.minimum(
                word_starts + self.shingle, words.bounds[text_indices + 1]
            )
            hashes = map(
                xxh64_intdigest,
                words.phrases(word_starts, word_ends),
                repeat(self.seed),
            )
            bit_counts[text_indices[0] : text_indices[-1] + 1] += _count_set_bits(
                np.fromiter(hashes, "<u8"), text_indices - text_indices[0]
            )
        majority_bits = np.packbits(
            2 * bit_counts > shingle_counts[:, None], bitorder="little"
        )
        return pa.array(majority_bits.view("<i8"))


def near_duplicate_groups(
    docs_df: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each input row.

    ``component_id`` is the smallest ID in the row's connected component, including its own; it is
    null only if all of those IDs are null. Duplicate rows are preserved, and empty input produces
    empty output. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _with_canonical_keys(docs_df, simhash).select(
        "key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        coalesce("leader", "key").doc_id.alias("component_id"),
    )


def drop_near_duplicates(docs_df: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep one row, with all its columns, from each of the ``near_duplicate_groups``.

    The row with the smallest ID is kept, with nulls ordered last and ties broken by a hash of the
    text. Among rows with identical ID and text, an arbitrary one is kept. Null and blank texts form
    a single group.
    """
    clustered_df = _with_canonical_keys(docs_df, simhash).where("leader IS NOT NULL")
    key_counts_df = clustered_df.groupBy("key", expr("key = leader AS leads")).count()
    duplicates_df = materialize(key_counts_df.where("NOT leads OR count > 1"))
    unique_df = exclude_documents(docs_df, duplicates_df.select("key"))
    repeated_canonical_df = duplicates_df.where("leads")
    if repeated_canonical_df.isEmpty():
        return unique_df
    key_col = unique_column_name(docs_df, "key")
    canonical_df = select_documents(
        docs_df, repeated_canonical_df.select("key")
    ).withColumn(key_col, document_key())
    return unique_df.union(canonical_df.dropDuplicates([key_col]).drop(key_col))


def _with_canonical_keys(docs_df: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and cluster's smallest key (null for singletons).

    Identical fingerprints are aggregated map-side, so duplicates never reach the similarity join.
    """
    fingerprint = apply_text_udf(docs_df.sparkSession, simhash.fingerprints, "bigint")
    fingerprints_df = materialize(
        docs_df.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("n_rows")
        )
    )
    edges_df = find_similarity_edges(
        distinct_df.select("fingerprint"), simhash.max_distance
    )
    clusters_df = connected_components(edges_df).selectExpr(
        "node AS fingerprint", "cluster_id"
    )
    duplicates_df = materialize(
        sized_lookup(distinct_df, clusters_df, "fingerprint")
        .where("cluster_id IS NOT NULL OR n_rows > 1")
        .withColumn("cluster_id", coalesce("cluster_id", "fingerprint"))
    )
    canonical_keys_df = duplicates_df.groupBy("cluster_id").agg(
        F.min("first").alias("leader")
    )
    lookup_df = sized_lookup(duplicates_df, canonical_keys_df, "cluster_id").select(
        "fingerprint", "leader"
    )
    return sized_lookup(fingerprints_df, lookup_df, "fingerprint")


def _count_set_bits(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Count the hashes with each bit set, per text, using a histogram for each byte position."""
    bin_offsets = text_indices * 256
    n_bins = (text_indices[-1] + 1) * 256
    byte_columns = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(bin_offsets + column, minlength=n_bins).reshape(-1, 256)
        for column in byte_columns
    )
    return np.hstack(
        [histogram.astype(np.float32) @ _BITS_OF_BYTE for histogram in histograms]
    )
