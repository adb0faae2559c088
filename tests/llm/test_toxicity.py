"""Tests for maximal segments against brute force and the toxicity model on held-out texts. Insults are synthetic."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from loadbay.llm.toxicity.model import ToxicityModel
from loadbay.llm.toxicity.segments import find_maximal_segments
from tests.builders import create_df
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
)

INSULTS = ["grumblock", "snarfwit", "ÖRGLING", "blorpish", "blorpest"]


def brute_force_segments(scores, offset=0):
    """Find maximal segments by taking the highest-scoring one (shortest on ties) and recursing on both sides."""
    spans = [(i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    best_span = max(
        spans, key=lambda s: (sum(scores[slice(*s)]), s[0] - s[1]), default=None
    )
    if best_span is None or (score := sum(scores[slice(*best_span)])) <= 0:
        return []
    start, end = best_span
    left_segments = brute_force_segments(scores[:start], offset)
    right_segments = brute_force_segments(scores[end:], offset + end)
    return [*left_segments, (offset + start, offset + end, score), *right_segments]


@settings(deadline=None, max_examples=500, database=None, derandomize=True)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == brute_force_segments(
        scores
    )


def make_toxic_text(seed, n_words=60):
    rng = Random(seed)
    words = generate_text(seed, n_words).split()
    for _ in range(3):
        words.insert(rng.randrange(n_words), rng.choice(INSULTS))
    return " ".join(words)


def make_labels_df(spark, rows):
    return create_df(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    """Train on a corpus with edge-case rows and labels, where a third are near-duplicates of one toxic text."""
    rows = [
        (n, make_toxic_text(n) if n % 10 == 0 else generate_text(n, 60))
        for n in range(1000)
    ]
    near_duplicates = [
        (n, f"{make_toxic_text(5000, 200)} pelican harbour {n}")
        for n in range(1000, 1500)
    ]
    labels = [
        (doc_id, int(doc_id % 10 == 0 or doc_id >= 1000))
        for doc_id, _ in rows + near_duplicates
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (10, 0),
        (-7, 1),
        (-6, 0),
        (-3, 0),
    ]
    docs = documents(spark, rows + near_duplicates + EDGE_CASE_ROWS)
    return ToxicityModel.train(docs, make_labels_df(spark, labels + edge_case_labels))


def score_texts(model, spark, texts):
    scored_df = model.score(documents(spark, enumerate(texts)))
    return [
        row[1:] for row in collect_sorted_rows(scored_df["doc_id", "score", "passages"])
    ]


def test_classifies_held_out_texts_correctly(spark, model):
    texts = [
        make_toxic_text(n) if n % 2 else generate_text(n, 60) for n in range(2000, 2200)
    ]
    assert [score >= 0.5 for score, _ in score_texts(model, spark, texts)] == [
        False,
        True,
    ] * 100


def test_finds_all_toxic_passages_in_long_text_without_false_positives(spark, model):
    filler = generate_text(1, 100_000)
    passage = "Snarfwit, you örgling — «grumblock»! blorpish"
    (clean_score, clean_spans), (toxic_score, toxic_spans) = score_texts(
        model, spark, [filler, f"{filler} {passage} " * 2]
    )
    assert clean_score < 0.5 <= toxic_score and clean_spans == []
    offsets = [(span["start"], span["end"]) for span in toxic_spans]
    assert offsets == [(100_000, 100_005), (200_005, 200_010)]


def test_same_toxic_word_scores_lower_in_longer_text(spark, model):
    short_result, long_result = score_texts(
        model, spark, [f"{generate_text(1, size)} snarfwit" for size in (10, 50_000)]
    )
    assert (
        short_result[0] > long_result[0]
        and len(short_result[1]) == 1
        and long_result[1] == []
    )


def test_generalizes_across_inflections_without_overfitting_to_duplicates(spark, model):
    (inflected_score, _), (benign_score, _) = score_texts(
        model, spark, ["blorped blorpy", "pelican harbour"]
    )
    assert benign_score < 0.5 <= inflected_score


def test_drop_toxic_keeps_edge_case_rows_and_preserves_columns(spark, model):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (-2, make_toxic_text(1)), (None, make_toxic_text(2))]
    )
    docs = docs.withColumn("score", lit("mine"))
    non_toxic_df = model.drop_toxic(docs)
    assert_rows(non_toxic_df["doc_id", "text"], EDGE_CASE_ROWS)
    assert_columns_preserved(non_toxic_df, docs)


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, path := str(tmp_path / "toxicity.npz"))
    texts = [make_toxic_text(1), generate_text(1, 60)]
    loaded_model = ToxicityModel.load(spark, path)
    assert score_texts(loaded_model, spark, texts) == score_texts(model, spark, texts)


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_predicts_non_toxic_when_training_labels_lack_a_class(spark, labels):
    docs = documents(spark, [(1, make_toxic_text(1))])
    untrained_model = ToxicityModel.train(docs, make_labels_df(spark, labels))
    assert 0 < untrained_model.score(docs).first().score < 0.5
    assert_rows(untrained_model.score(docs.limit(0)).select("score"), [])
