"""Find the statistically significant toxic passages in a text and use them to score the text.

A passage is a maximal-scoring segment of the words' log-odds. By chance alone, a clean text of n
words has about ``K n exp(-λ S)`` segments that score S or more, so its best score follows an
extreme-value distribution (Karlin and Altschul, 1990). K and λ are fitted on clean documents. A
passage's p-value therefore accounts for text length: a few insults are significant in a short
comment, while long clean text neither dilutes a toxic passage nor produces false positives::

    model = ToxicityModel.train(docs_df, labels_df)
    model.score(docs_df).select("doc_id", "score", "passages")
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    size,
    struct,
    transform,
    when,
)

from loadbay.functions.numbers import total
from loadbay.llm.saved import load_arrays, save_arrays
from loadbay.llm.toxicity import lexicon as lexicons
from loadbay.llm.toxicity.lexicon import Lexicon, LexiconRules
from loadbay.llm.toxicity.segments import find_maximal_segments
from loadbay.llm.workers import apply_text_udf, sanitize_text
from loadbay.operators.counts import union_all
from loadbay.operators.joins import unique_column_name
from loadbay.operators.skew import sized_lookup
from loadbay.sources.scratch import materialize

# Pseudo-count of segments that keeps λ near 1, its value for true log-odds, on small samples.
PRIOR_SEGMENTS = 20
# Prior for the logistic calibration: a probability of 0.5 at this p-value, with this slope.
PRIOR_P_VALUE, PRIOR_SLOPE = 1e-3, 4.0

_EVIDENCE_STEPS = 100
_NEWTON_STEPS = 50
_SEGMENT_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}
)
_SEARCH_RESULT_SCHEMA = "struct<n_words: bigint, segments: array<struct<start: bigint, end: bigint, log_odds: double>>>"


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """The null distribution of segment scores in clean text.

    Attributes:
        rate: The number of segments per word. All of them score at least ``floor``.
        decay: λ, the exponential decay rate of the score distribution.
        significance: The maximum p-value of a reported passage.
    """

    rate: float
    floor: float
    decay: float
    significance: float

    @classmethod
    def fit(
        cls, clean_df: DataFrame, floor: float, significance: float
    ) -> ExtremeValueDistribution:
        """Estimate the parameters from the ``found`` segments of weighted clean documents."""
        excess = aggregate(
            "found.segments.log_odds", lit(0.0), lambda acc, x: acc + x - floor
        )
        stats = (col("found.n_words"), size("found.segments"), excess)
        n_words, n_segments, total_excess = map(
            float, clean_df.agg(*map(_weighted_sum, stats)).first()
        )
        decay = (n_segments + PRIOR_SEGMENTS) / (total_excess + PRIOR_SEGMENTS)
        return cls((n_segments + 1) / (n_words + 1), floor, decay, significance)

    def passages(self, result: Column) -> Column:
        """Return the significant segments of a search result, each with its ``p_value``."""
        with_p_values = transform(
            result.segments,
            lambda seg: seg.withField(
                "p_value", exp(-self._surprise(seg, result.n_words))
            ),
        )
        return F.filter(with_p_values, lambda seg: seg.p_value <= self.significance)

    def evidence(self, result: Column) -> Column:
        """Return log1p of the passages' summed -ln p, falling back to the best segment's -ln p."""
        surprisals = transform(
            result.segments, lambda seg: self._surprise(seg, result.n_words)
        )
        significant = F.filter(surprisals, lambda x: x >= -math.log(self.significance))
        total_surprisal = aggregate(significant, lit(0.0), lambda acc, x: acc + x)
        return log1p(greatest(total_surprisal, array_max(surprisals)))

    def _surprise(self, segment: Column, n_words: Column) -> Column:
        """Return -ln p, where p is the probability that equally long clean text scores as high."""
        log_expected = log(n_words * self.rate) - self.decay * (
            segment.log_odds - self.floor
        )
        p_value = -expm1(-exp(log_expected))
        return -when(p_value > 1e-12, log(p_value)).otherwise(log_expected)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its null distribution, and a logistic calibration from evidence to probability."""

    lexicon: Broadcast[Lexicon]
    chance: ExtremeValueDistribution
    intercept: float
    slope: float

    @classmethod
    def train(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        rules: LexiconRules = LexiconRules(),
        significance: float = 0.01,
    ) -> ToxicityModel:
        """Train on the ``text`` of every document whose ``doc_id`` has a ``toxic`` label of 0 or 1.

        Null labels and ids are ignored, and an id with several labels uses the highest. If either
        class has no examples, the model finds no passages and classifies nothing as toxic.
        """
        spark = docs_df.sparkSession
        labels_by_doc = labels_df.where(col("toxic").cast("int").isin(0, 1)).groupBy(
            "doc_id"
        )
        examples_df = sized_lookup(
            docs_df.select("doc_id", sanitize_text("text").alias("text")),
            labels_by_doc.agg(F.max("toxic").cast("int").alias("toxic")),
            "doc_id",
            "inner",
        )
        weighted_df = lexicons.with_weights(examples_df.drop("doc_id"))
        lexicon = spark.sparkContext.broadcast(Lexicon.learn(weighted_df, rules))
        segments_df = materialize(
            union_all(
                weighted_df.where(col("toxic") == label).select(
                    "toxic",
                    "weight",
                    _find_segments(spark, lexicon, label).alias("found"),
                )
                for label in (0, 1)
            )
        )
        null_dist = ExtremeValueDistribution.fit(
            segments_df.where("toxic = 0"), rules.min_log_odds, significance
        )
        # Evidence is on a log scale, so the histogram has at most a few thousand rows to collect.
        bucket = (
            F.round(null_dist.evidence(col("found")) * _EVIDENCE_STEPS)
            / _EVIDENCE_STEPS
        )
        histogram = (
            segments_df.groupBy(bucket, "toxic").agg(_weighted_sum(lit(1))).collect()
        )
        return cls(
            lexicon,
            null_dist,
            *_fit_logistic(histogram if len(lexicon.value.tokens) else []),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by ``save``."""
        arrays = load_arrays(spark, path)
        lexicon = Lexicon(arrays["tokens"], arrays["scores"], arrays["ordinary"].item())
        null_dist = ExtremeValueDistribution(*arrays["chance"].tolist())
        return cls(
            spark.sparkContext.broadcast(lexicon), null_dist, *arrays["curve"].tolist()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file, for reuse on unlabeled corpora."""
        params = {"chance": astuple(self.chance), "curve": (self.intercept, self.slope)}
        save_arrays(spark, path, **vars(self.lexicon.value), **params)

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add or replace the ``score`` and ``passages`` columns, without a shuffle.

        The score is the probability that the whole ``text`` is toxic, and depends on nothing else.
        A passage has the word positions ``start`` and ``end``, its ``log_odds`` and its
        ``p_value``. Null and empty texts get no passages and the lowest possible score.
        """
        temp_name = unique_column_name(docs_df, "found")
        result = col(temp_name)
        logit = self.intercept + self.slope * self.chance.evidence(result)
        output_cols = {
            "score": 1 / (1 + exp(-logit)),
            "passages": self.chance.passages(result),
        }
        segments_df = docs_df.withColumn(
            temp_name, _find_segments(docs_df.sparkSession, self.lexicon)
        )
        return segments_df.withColumns(output_cols).drop(temp_name)

    def drop_toxic(self, docs_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, with all columns unchanged."""
        scored_df = self.score(docs_df.select(struct("*").alias("row"), "text"))
        return scored_df.where(col("score") < threshold).select("row.*")


def _weighted_sum(amount: Column) -> Column:
    """Compute a weighted sum over documents, using decimals so it is independent of row order."""
    return total(
        (amount * (col("weight") / lexicons.WEIGHT_PARTS)).cast("decimal(28,10)")
    )


def _find_segments(
    spark: SparkSession, lexicon: Broadcast[Lexicon], held_out_label: int | None = None
) -> Column:
    def search_batch(texts: pa.Array) -> pa.Array:
        words = lexicons.split_words(texts)
        scores = lexicon.value.word_scores(words, held_out_label)
        segments = [
            find_maximal_segments(doc) for doc in np.split(scores, words.bounds[1:-1])
        ]
        columns = [words.counts, pa.array(segments, pa.list_(_SEGMENT_TYPE))]
        return pa.StructArray.from_arrays(columns, ["n_words", "segments"])

    return apply_text_udf(spark, search_batch, _SEARCH_RESULT_SCHEMA)


def _fit_logistic(histogram: list[tuple]) -> tuple[float, float]:
    """Fit a logistic intercept and slope to (evidence, label, weight) rows by damped Newton steps.

    A weak prior keeps them finite when the evidence separates the classes perfectly.
    """
    evidence, labels, weights = np.array(sorted(histogram), np.float64).reshape(-1, 3).T
    centre = math.log1p(-math.log(PRIOR_P_VALUE))
    features = np.stack([np.ones_like(evidence), evidence - centre])
    prior = np.array([0, PRIOR_SLOPE])
    l2_penalty = 0.25
    coefs = prior
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(coefs @ features / 2)) / 2
        gradient = features @ (weights * (labels - probs)) - l2_penalty * (
            coefs - prior
        )
        hessian = features * (
            weights * probs * (1 - probs)
        ) @ features.T + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs + step / max(np.abs(step).max(), 1)
    return float(coefs[0] - coefs[1] * centre), float(coefs[1])
