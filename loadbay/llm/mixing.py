"""Mix sources to target weights by hash-based sampling, using only DataFrame operations.

Each document has a deterministic sample hash (``draw``) of its id and text. A source is repeated
for as many full epochs as its target allows, and the remainder is filled with documents whose hash
is below a threshold. Thresholds come from size histograms by source and hash bucket, refining only
the boundary bucket. Documents are never sorted, and source skew does not affect histogram size.
Because the hashes are deterministic, the mix for a smaller budget is a subset of the mix for any
larger one::

    mix = Mix.plan(docs_df, named_weights({"web": 1, "books": 4}), shares=[0.1, 1.0])
    mix.apply(docs_df, share=0.1)
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from loadbay.functions.numbers import total
from loadbay.operators.counts import union_all
from loadbay.operators.joins import unique_column_name
from loadbay.operators.ordering import number_rows
from loadbay.operators.skew import sized_lookup
from loadbay.operators.windows import OrderedGroups, group_total, running_total
from loadbay.sources.scratch import materialize

SAMPLE_HASH_BITS = 60
BUCKET_BITS = 10

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def word_count(text_col: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")))


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = number_rows(
            sources_df, [col("source").asc_nulls_last()], "rank", start=0
        )
        weight = array(*map(lit, weights))[col("rank") % len(weights)]
        return ranked_df.withColumn("weight", weight).drop("rank")

    return add_weights


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0
) -> WeightFunction:
    """Assign weights by source name. Null and unlisted sources get ``default_weight``."""

    def add_weights(sources_df: DataFrame) -> DataFrame:
        weight_map = create_map(
            *[lit(part) for entry in weights.items() for part in entry]
        )
        weight = coalesce(
            try_element_at(weight_map, col("source")), lit(default_weight)
        )
        return sources_df.withColumn("weight", weight)

    return add_weights


@dataclass(frozen=True)
class Mix:
    """A sampling plan that gives each document's copy count for one or more budgets.

    Documents are never split, so a source deviates from its target by at most half a document. A
    null source is treated like any other, null text has size 0, and sources with no size or weight
    are excluded. Rows with the same id, text and source all count and get the same number of
    copies, as if they were one longer document. Empty input produces an empty mix.

    Attributes:
        measured: The ``doc_id``, ``source``, ``size`` and sample hash (``draw``) of each document.
        rules: One row per ``source`` and ``share``, with ``source_size``, ``target``, the number of
            full ``epochs``, and the hash ``threshold`` below which a document gets an extra copy.
    """

    measured: DataFrame
    rules: DataFrame
    shares: Sequence[float]
    seed: int

    @classmethod
    def plan(
        cls,
        docs_df: DataFrame,
        weight_fn: WeightFunction,
        shares: Sequence[float] = (1.0,),
        max_epochs: int = 3,
        size: Column | None = None,
        seed: int = 0,
    ) -> Mix:
        """Compute document sizes once and find the sampling thresholds for all budgets.

        Args:
            shares: The budgets, each as a fraction of the total corpus size.
            max_epochs: Caps each target at this multiple of its source size. The excess is
                redistributed to the other sources by weight.
            size: The document size, such as a column of token counts. Defaults to the word count.
        """
        size = word_count() if size is None else zeroifnull(size)
        doc_sizes_df = materialize(
            docs_df.select(
                "doc_id", "source", size.cast("long").alias("size"), _sample_hash(seed)
            )
        )
        sources_df = materialize(
            doc_sizes_df.groupBy("source").agg(total("size").alias("source_size"))
        )
        targets_df = materialize(
            _allocate_source_targets(
                weight_fn(sources_df), sorted(set(shares)), max_epochs
            )
        )
        rules_df = targets_df.join(
            _find_sampling_thresholds(doc_sizes_df, targets_df),
            ["origin", "share"],
            "left",
        )
        return cls(
            doc_sizes_df, rules_df.drop("origin").fillna({"threshold": 0}), shares, seed
        )

    def report(self, share: float = 1.0) -> DataFrame:
        """Return the sampling statistics for each document.

        Includes ``size``, ``source_size``, ``target``, the sampled size (``taken``) and ``copies``.
        """
        joined_df = self._with_rule(self.measured, share, "rule")
        copies = _copy_count(col("rule"), col("draw"))
        return joined_df.select(
            "doc_id",
            "size",
            "rule.source_size",
            "rule.target",
            (copies * col("size")).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def apply(self, docs_df: DataFrame, share: float = 1.0) -> DataFrame:
        """Return the sampled documents with all their columns, one row per planned copy."""
        rule_col = unique_column_name(docs_df, "rule")
        repeats = array_repeat(
            lit(0), _copy_count(col(rule_col), _sample_hash(self.seed))
        )
        return (
            self._with_rule(docs_df, share, rule_col)
            .withColumn(rule_col, explode(repeats))
            .drop(rule_col)
        )

    def _with_rule(self, df: DataFrame, share: float, rule_col: str) -> DataFrame:
        if share not in self.shares:
            raise ValueError(
                f"the mix was planned for the shares {self.shares}, not for {share}"
            )
        join_key = unique_column_name(df, "origin")
        rule = struct("source_size", "target", "epochs", "threshold").alias(rule_col)
        rules_df = self.rules.where(col("share") == share).select(
            _origin().alias(join_key), rule
        )
        return sized_lookup(
            df.withColumn(join_key, _origin()), rules_df, join_key, "inner"
        ).drop(join_key)


def _sample_hash(seed: int) -> Column:
    doc_hash = xxhash64(lit(str(seed)), "doc_id", "text")
    return shiftrightunsigned(doc_hash, 64 - SAMPLE_HASH_BITS).alias("draw")


def _origin() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _copy_count(rule: Column, sample_hash: Column) -> Column:
    return rule.epochs + (sample_hash < rule.threshold).cast("int")


def _allocate_source_targets(
    sources_df: DataFrame, shares: Sequence[float], max_epochs: int
) -> DataFrame:
    """Allocate each budget across sources by water-filling.

    A source's target is its weight times a common level, capped at its limit. Sources saturate in
    order of limit / weight. Assuming that exactly the preceding sources are saturated gives one
    candidate level per source. Each candidate is a lower bound, and the true level is the maximum.
    """
    limit = col("source_size") * max_epochs
    weight = col("weight").cast("decimal(28,12)")
    corpus_size = sources_df.agg(total("source_size")).first()[0]
    ordered_sources = OrderedGroups.of(
        sources_df.where(weight > 0), [], [limit / weight]
    ).with_columns(
        limits=running_total(limit),
        weights=running_total(weight),
        all_weights=group_total(weight),
    )
    allocated_size = col("limits") - limit
    remaining_weight = (col("all_weights") - col("weights") + weight).cast("double")
    candidate_levels = [
        (lit(float(share) * corpus_size) - allocated_size) / remaining_weight
        for share in shares
    ]
    levels = ordered_sources.rows.agg(*map(F.max, candidate_levels)).first()
    budgets = [
        struct(lit(float(share)).alias("share"), lit(level or 0.0).alias("level"))
        for share, level in zip(shares, levels)
    ]
    target = least(limit.cast("double"), col("level") * greatest(weight, lit(0)))
    epochs = zeroifnull(floor(try_divide(target, "source_size"))).cast("int")
    return sources_df.select("*", inline(array(*budgets))).select(
        _origin(),
        "source",
        "share",
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
    )


def _find_sampling_thresholds(
    doc_sizes_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Find the hash ``threshold`` for each ``origin`` and ``share`` that needs a partial epoch.

    Each pass scans about a thousandth of the documents scanned by the previous one.
    """
    searches_df = targets_df.selectExpr(
        "origin", "share", "0L AS prefix", "target - epochs * source_size AS wanted"
    ).where("wanted > 0")
    candidates_df = doc_sizes_df.where("size > 0").select(_origin(), "size", "draw")
    threshold_dfs = []
    for shift in range(SAMPLE_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries_df = materialize(
            _find_boundary_buckets(candidates_df, searches_df, shift)
        )
        threshold_dfs.append(boundaries_df.where("threshold IS NOT NULL"))
        searches_df = boundaries_df.where("threshold IS NULL").drop("threshold")
        if searches_df.isEmpty():
            break
        buckets_df = searches_df.select("origin", "prefix").distinct()
        bucketed_df = candidates_df.withColumn("prefix", shiftright("draw", shift))
        candidates_df = materialize(
            sized_lookup(bucketed_df, buckets_df, buckets_df.columns, "inner").drop(
                "prefix"
            )
        )
    return union_all(threshold_dfs).select("origin", "share", "threshold")


def _find_boundary_buckets(
    candidates_df: DataFrame, searches_df: DataFrame, shift: int
) -> DataFrame:
    """Narrow each search to the bucket where the cumulative size reaches ``wanted``.

    A bucket with a single distinct hash ends the search. It is included in the sample if that
    brings the total closer to the target.
    """
    histogram_df = (
        candidates_df.groupBy("origin", shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("mass"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        .withColumn("prefix", shiftright("bucket", BUCKET_BITS))
    )
    cumulative_size = F.sum("mass").over(
        Window.partitionBy("origin", "share").orderBy("bucket")
    )
    return (
        histogram_df.join(searches_df, ["origin", "prefix"])
        .withColumn("wanted", col("wanted") - (cumulative_size - col("mass")))
        .where("wanted > 0 AND wanted <= mass")
        .selectExpr(
            "origin",
            "share",
            "bucket AS prefix",
            "wanted",
            "CASE WHEN low = high THEN low + int(2 * wanted >= mass) END AS threshold",
        )
    )
