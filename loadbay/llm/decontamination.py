"""Detect benchmark passages in training documents by winnowing.

Both sides hash their word k-grams and keep the minimum hash of each sliding window as a fingerprint
(Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003).
Two texts that share a full window select the same fingerprint in it, so joining on fingerprints
finds every shared span of that length. Each fingerprint stores a few context words on either side,
and each match is extended by comparing those words directly. The result is therefore exact despite
hash collisions, and the full text is never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    least,
    lit,
    reverse,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    zeroifnull,
    zip_with,
)

from loadbay.functions.bitmaps import (
    bitmap_bit_mask,
    bitmap_union_agg,
    bitmap_word_index,
)
from loadbay.llm.arrays import find_group_indices, mixed
from loadbay.llm.documents import document_key, exclude_documents
from loadbay.llm.words import PUNCTUATION_SPLIT_TABLE, Words
from loadbay.llm.workers import apply_text_udf
from loadbay.operators.skew import sized_lookup
from loadbay.sources.scratch import materialize

# Caps the bitmap filter at 16 MB. An oversized benchmark only adds false positives to the join.
MAX_FILTER_BITS = 27

_WINNOWED_SCHEMA = """struct<n_words: bigint, fingerprints: array<struct<
    width: bigint, hash: bigint, position: bigint, before: string, gram: string, after: string>>>"""


@dataclass(frozen=True)
class OverlapRules:
    """Settings for benchmark overlap detection.

    Attributes:
        window: The number of consecutive words a document must share with a benchmark item for
            them to count as hits. A shorter, non-empty item must match in full.
        gram: The number of words per hashed k-gram. Affects performance but never the result.
        one_in: A document is contaminated when at least ``1 / one_in`` of its words are hits.
    """

    window: int = 13
    gram: int = 8
    one_in: int = 20


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Measure the overlap between each document's ``text`` and the ``text`` of benchmark items.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, ``n_words``,
    ``n_hit``, the sorted matching ``item_ids``, the possibly overlapping ``spans`` of matched word
    positions, and ``contaminated``. Other columns are ignored. Null and empty texts have no words,
    and an empty benchmark matches nothing. Duplicate items count once, and an item with a null
    ``item_id`` contributes hits but is not listed.
    """
    winnowed, overlaps = _find_overlaps(docs, benchmark, rules)
    return sized_lookup(winnowed.drop("fingerprints"), overlaps, "key").select(
        "key.doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flags as contaminated, preserving all columns.

    Item ids are not needed here, so a passage shared by many items is joined only once.
    """
    items_without_ids = benchmark.select(
        lit(None).cast("long").alias("item_id"), "text"
    )
    _, overlaps = _find_overlaps(docs, items_without_ids, rules)
    return exclude_documents(docs, overlaps.where("contaminated").select("key"))


@dataclass(frozen=True)
class _BitmapFilter:
    """A bitmap of benchmark hashes, used to prune non-matching fingerprints before the join."""

    bitmaps: np.ndarray
    bits: int

    @classmethod
    def of(cls, fingerprints: DataFrame, count: int) -> _BitmapFilter:
        bits = min(count.bit_length() + 12, MAX_FILTER_BITS)
        slots = fingerprints.select(shiftrightunsigned("hash", 64 - bits).alias("slot"))
        bitmap_words = (
            slots.groupBy(bitmap_word_index("slot"))
            .agg(bitmap_union_agg(bitmap_bit_mask("slot")))
            .toArrow()
        )
        bitmaps = np.zeros(2**bits // 64, np.int64)
        bitmaps[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
        return cls(bitmaps, bits)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the benchmark."""
        slots = (hashes >> np.uint64(64 - self.bits)).view(np.int64)
        return np.flatnonzero(self.bitmaps[slots >> 6] >> (slots & 63) & 1)


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules
) -> tuple[DataFrame, DataFrame]:
    """Return the winnowed rows and the overlap of each distinct document that has a match."""
    spark = docs.sparkSession
    winnowed_item = apply_text_udf(
        spark, lambda texts: _winnow_items(texts, rules), _WINNOWED_SCHEMA
    )
    nested_items = materialize(
        benchmark.select("item_id", winnowed_item.fingerprints.alias("fingerprints"))
    )
    items = nested_items.select("item_id", inline("fingerprints")).drop("position")
    count, widths = items.agg(F.count("*"), collect_set("width")).first()
    bitmap_filter = spark.sparkContext.broadcast(_BitmapFilter.of(items, count))

    def winnow_docs(texts: pa.Array) -> pa.Array:
        words = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
        return _winnow(
            words, widths or [rules.window], rules.gram, bitmap_filter.value.passing
        )

    nested_docs = docs.select(
        document_key().alias("key"),
        apply_text_udf(spark, winnow_docs, _WINNOWED_SCHEMA).alias("of"),
    )
    winnowed = materialize(nested_docs.select("key", "of.*"))
    fingerprints = winnowed.select("key", "n_words", inline("fingerprints"))
    return winnowed, _aggregate_overlaps(
        _extend_hits(fingerprints, items.distinct(), rules), rules
    )


def _extend_hits(
    fingerprints: DataFrame, items: DataFrame, rules: OverlapRules
) -> DataFrame:
    """Extend fingerprint matches in both directions and keep those whose ``span`` fills a window."""

    def common_prefix_length(doc_words: Column, item_words: Column) -> Column:
        matches = zip_with(
            doc_words, item_words, lambda x, y: x.eqNullSafe(y) & (x != "")
        )
        return array_position(array_append(matches, False), False) - 1

    renamed_items = items.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    left = common_prefix_length(
        reverse(split("before", " ")), reverse(split("item_before", " "))
    )
    right = common_prefix_length(split("after", " "), split("item_after", " "))
    end = col("position") + least("width", lit(rules.gram)) + right
    return (
        sized_lookup(fingerprints, renamed_items, ["width", "hash", "gram"], "inner")
        .withColumn(
            "span", struct((col("position") - left).alias("start"), end.alias("end"))
        )
        .where("span.end - span.start >= width")
    )


def _aggregate_overlaps(hits: DataFrame, rules: OverlapRules) -> DataFrame:
    """Aggregate hits by document. Each document has at most a few distinct spans per word."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        new_words = max_end - greatest(acc.reach, span.start)
        return struct(max_end.alias("reach"), (acc.words + new_words).alias("words"))

    initial = expr("named_struct('reach', 0L, 'words', 0L)")
    return (
        hits.groupBy("key", "n_words")
        .agg(
            sort_array(collect_set("span")).alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("n_hit", aggregate("spans", initial, merge_span).words)
        .withColumn("contaminated", col("n_hit") * rules.one_in >= col("n_words"))
        .drop("n_words")
    )


def _winnow_items(texts: pa.Array, rules: OverlapRules) -> pa.Array:
    """Winnow each benchmark item, capping the window width at the item's length."""
    words = Words.of(texts, PUNCTUATION_SPLIT_TABLE)
    item_widths = np.clip(words.counts, 1, rules.window)
    widths = np.unique(item_widths).tolist()
    return _winnow(
        words, widths, rules.gram, lambda hashes: np.arange(len(hashes)), item_widths
    )


def _winnow(
    words: Words,
    widths: Sequence[int],
    max_gram_size: int,
    select_candidates: Callable[[np.ndarray], np.ndarray],
    text_widths: np.ndarray | None = None,
) -> pa.Array:
    """Fingerprint each text at every window width, or only at its ``text_widths`` entry if given."""
    word_hashes, batches = words.hashes(), []
    hashes = np.zeros_like(word_hashes)
    for gram_size in range(1, min(max(widths), max_gram_size) + 1):
        next_word_hashes = word_hashes[gram_size - 1 :]
        hashes = mixed(hashes[: len(next_word_hashes)], next_word_hashes)
        matching_widths = [
            width for width in widths if min(width, max_gram_size) == gram_size
        ]
        if not matching_widths:
            continue
        candidates = select_candidates(hashes)
        for width in matching_widths:
            starts = _window_minima(hashes, candidates, words.bounds, gram_size, width)
            if text_widths is not None:
                starts = starts[
                    text_widths[find_group_indices(words.bounds, starts)] == width
                ]
            batches.append(
                np.stack(
                    [starts, np.full_like(starts, width), hashes[starts].view(np.int64)]
                )
            )
    fingerprints = np.concatenate(batches, axis=1)
    return _with_context(
        words, *fingerprints[:, np.argsort(fingerprints[0])], max_gram_size
    )


def _window_minima(
    hashes: np.ndarray,
    candidates: np.ndarray,
    offsets: np.ndarray,
    gram_size: int,
    width: int,
) -> np.ndarray:
    """Return the candidate positions with the minimum hash in any window of a text, keeping ties."""
    text_idx = find_group_indices(offsets, candidates)
    first = offsets[text_idx]
    last = offsets[text_idx + 1] - gram_size
    run_lengths = np.zeros(len(candidates), np.int64)
    for direction in (-1, 1):
        is_minimum = candidates <= last
        for distance in range(1, width - gram_size + 1):
            neighbours = candidates + direction * distance
            is_minimum &= (first <= neighbours) & (neighbours <= last)
            is_minimum &= hashes.take(neighbours, mode="clip") >= hashes[candidates]
            run_lengths += is_minimum
    return candidates[(candidates <= last) & (run_lengths >= width - gram_size)]


def _with_context(
    words: Words,
    starts: np.ndarray,
    widths: np.ndarray,
    hashes: np.ndarray,
    max_gram_size: int,
) -> pa.Array:
    """Group fingerprints by text, adding the context words of every window that contains them."""
    text_idx = find_group_indices(words.bounds, starts)
    ends = starts + np.minimum(widths, max_gram_size)
    context_starts = np.maximum(ends - widths, words.bounds[text_idx])
    context_ends = np.minimum(starts + widths, words.bounds[text_idx + 1])
    spans = [(context_starts, starts), (starts, ends), (ends, context_ends)]
    context = [pa.array(words.phrases(*span), pa.string()) for span in spans]
    fingerprints = pa.StructArray.from_arrays(
        [widths, hashes, starts - words.bounds[text_idx], *context],
        ["width", "hash", "position", "before", "gram", "after"],
    )
    nested = pa.ListArray.from_arrays(
        np.searchsorted(starts, words.bounds), fingerprints
    )
    return pa.StructArray.from_arrays(
        [words.counts, nested], ["n_words", "fingerprints"]
    )
