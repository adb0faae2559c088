"""Learn each token's log-odds of appearing in toxic versus clean documents.

Each word yields several tokens, itself and its stems, so an unseen inflection can fall back to a
stem's score. A token counts once per document, and near-duplicate documents together count as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    log,
    sqrt,
    when,
)

from loadbay.functions.numbers import total
from loadbay.llm.arrays import uint64_at_offsets, mixed, slice_by_size
from loadbay.llm.words import PUNCTUATION_SPLIT_TABLE, Words
from loadbay.llm.workers import apply_text_udf
from loadbay.operators.skew import sized_lookup
from loadbay.sources.scratch import materialize

STEM_BYTES = (4, 5, 6)
# Cap on the out-of-vocabulary score: segments only end if ordinary text scores below zero.
MAX_ORDINARY_SCORE = -0.02

# Fixed-point scale for document weights, so that their sums are exact.
WEIGHT_PARTS = 2**20
_BYTES_PER_BATCH = 2**22
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"


@dataclass(frozen=True)
class LexiconRules:
    """Criteria for including a token in the lexicon. Excluded tokens share a default score.

    Attributes:
        prior: Each token's Dirichlet pseudo-count, split between the classes in proportion to size.
        min_log_odds: The minimum absolute score.
        min_z: The minimum z-score, the ratio of the absolute score to its standard error.
        max_tokens: Size limit of the broadcast model (32 bytes per token). Top z-scores are kept.
    """

    prior: float = 2.0
    min_log_odds: float = 2.0
    min_z: float = 2.5
    max_tokens: int = 500_000


@dataclass(frozen=True)
class Lexicon:
    """Token hashes in ascending order, their scores, and the out-of-vocabulary score.

    ``scores`` has three rows: one clean example left out, one toxic example left out, and all data.
    The first two give leave-one-out scores for training documents. NaN marks an excluded token.
    """

    tokens: np.ndarray
    scores: np.ndarray
    ordinary: float = MAX_ORDINARY_SCORE

    @classmethod
    def learn(cls, weighted_df: DataFrame, rules: LexiconRules) -> Lexicon:
        """Fit a lexicon on the output of ``with_weights``. It is empty if a class is missing."""
        counts_df = (
            weighted_df.mapInArrow(
                _count_tokens, "token bigint, toxic bigint, clean bigint"
            )
            .groupBy("token")
            .agg(
                *[
                    (F.sum(label) / WEIGHT_PARTS).alias(label)
                    for label in ("toxic", "clean")
                ]
            )
        )
        counts_df = materialize(counts_df)
        class_totals = counts_df.agg(total("toxic"), total("clean")).first()
        if not all(class_totals):
            return cls(np.empty(0, np.int64), np.empty((3, 0)))
        toxic, clean = col("toxic"), col("clean")
        toxic_loo, clean_loo = (greatest(count - 1, lit(0)) for count in (toxic, clean))
        count_pairs = [(toxic, clean_loo), (toxic_loo, clean), (toxic, clean)]
        scores, z_scores = zip(
            *[_log_odds(*pair, class_totals, rules) for pair in count_pairs]
        )
        selected = (
            counts_df.where(coalesce(*scores).isNotNull())
            .orderBy(z_scores[-1].desc(), "token")
            .limit(rules.max_tokens)
            .select("*", array(*scores).alias("scores"))
            .toArrow()
            .sort_by("token")
        )
        score_matrix = pc.list_flatten(selected["scores"]).to_numpy().reshape(-1, 3).T
        toxic_oov_rate, clean_oov_rate = (
            1
            - selected[label].to_numpy()[~np.isnan(score_matrix[-1])].sum()
            / (size + rules.prior)
            for label, size in zip(("toxic", "clean"), class_totals)
        )
        oov_score = min(math.log(toxic_oov_rate / clean_oov_rate), MAX_ORDINARY_SCORE)
        return cls(selected["token"].to_numpy(), score_matrix, oov_score)

    def word_scores(
        self, words: Words, held_out_label: int | None = None
    ) -> np.ndarray:
        """Score each word, falling back to its longest known stem and then to the default score."""
        word_ids, token_hashes = _tokens(words)
        scores = np.full(token_hashes.shape[1], self.ordinary)
        log_odds = np.append(
            self.scores[-1 if held_out_label is None else held_out_label], np.nan
        )
        for hashes in token_hashes if len(self.tokens) else ():
            idx = np.searchsorted(self.tokens, hashes)
            in_lexicon = (self.tokens.take(idx, mode="clip") == hashes) & ~np.isnan(
                log_odds[idx]
            )
            scores[in_lexicon] = log_odds[idx[in_lexicon]]
        return scores[word_ids]


def split_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters and digits, in any script."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    return Words.of(normalized, PUNCTUATION_SPLIT_TABLE)


def with_weights(examples_df: DataFrame) -> DataFrame:
    """Materialize ``text`` and ``toxic`` rows and add a ``weight`` that discounts near-duplicates.

    Rows with the same label and word-trigram MinHash, as most near-duplicates have, split the
    weight of one document. Otherwise, a heavily duplicated toxic document would inflate the scores
    of all its rare words.
    """
    min_hash = apply_text_udf(examples_df.sparkSession, _min_trigram_hashes, "bigint")
    hashed_df = materialize(examples_df.withColumn("family", min_hash))
    sizes_df = hashed_df.groupBy("family", "toxic").count().where("count > 1")
    weight = ceil(WEIGHT_PARTS / coalesce("count", lit(1))).alias("weight")
    return sized_lookup(hashed_df, sizes_df, ["family", "toxic"]).select(
        "text", "toxic", weight
    )


def _min_trigram_hashes(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    min_hashes = np.zeros(len(texts), np.uint64)
    for i, hashes in enumerate(np.split(words.hashes(), words.bounds[1:-1])):
        padded = np.pad(hashes, (0, 3 - len(hashes))) if len(hashes) < 3 else hashes
        min_hashes[i] = mixed(mixed(padded[:-2] * 3, padded[1:-1]), padded[2:]).min()
    return pa.array(min_hashes.view(np.int64))


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return dictionary-encoded word ids and a token hash matrix with a column per distinct word.

    Rows are ordered from the shortest stem to the whole word. If a word is too short for a stem,
    its whole-word hash is used instead.
    """
    encoded = pc.dictionary_encode(pa.array(words.hashes()))
    word_ids = encoded.indices.to_numpy()
    hashes = encoded.dictionary.to_numpy()
    positions = np.empty(len(hashes), np.int64)
    positions[word_ids] = np.arange(len(word_ids))
    starts = words.starts[positions]
    prefixes = uint64_at_offsets(words.data)[starts]
    lengths = words.starts[positions + 1] - starts - 1
    stem_hashes = [
        np.where(
            lengths >= n, mixed(prefixes << np.uint64(64 - 8 * n), np.uint64(n)), hashes
        )
        for n in STEM_BYTES
    ]
    return word_ids, np.stack([*stem_hashes, hashes]).view(np.int64)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each token's weighted toxic and clean document frequencies for each batch slice."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _BYTES_PER_BATCH
        ):
            words = split_words(batch["text"][rows])
            labels, weights = (
                batch[name][rows].to_numpy() for name in ("toxic", "weight")
            )
            word_ids, hashes = _tokens(words)
            tokens = pc.dictionary_encode(pa.array(hashes.ravel()))
            doc_idx, word_idx = _distinct_pairs(
                np.repeat(np.arange(len(labels)), words.counts), word_ids
            )
            tokens_by_word = tokens.indices.to_numpy().reshape(hashes.shape)
            doc_idx, token_idx = _distinct_pairs(doc_idx, tokens_by_word[:, word_idx])
            counts = [
                np.bincount(token_idx, (weights * (labels == label))[doc_idx]).astype(
                    np.int64
                )
                for label in (1, 0)
            ]
            yield pa.record_batch(
                [tokens.dictionary, *counts], names=["token", "toxic", "clean"]
            )


def _distinct_pairs(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(high << 32 | low, axis=None)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 2**32 - 1


def _log_odds(
    toxic: Column, clean: Column, totals: tuple[float, float], rules: LexiconRules
) -> tuple[Column, Column]:
    """Return a token's smoothed log-odds (null if below either threshold) and its z-score."""
    toxic, clean = (
        n + rules.prior * size / sum(totals) for n, size in zip((toxic, clean), totals)
    )
    score = log(toxic / totals[0]) - log(clean / totals[1])
    z_score = F.abs(score) / sqrt(1 / toxic + 1 / clean)
    return (
        when((F.abs(score) >= rules.min_log_odds) & (z_score >= rules.min_z), score),
        z_score,
    )
