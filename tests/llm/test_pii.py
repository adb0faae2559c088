"""Tests for PII regex patterns, the semi-CRF and the tagger. All names, addresses, numbers and keys are synthetic."""

import math
import time
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadbay.llm.pii.patterns import Span, find_pattern_spans
from loadbay.llm.pii.semi_crf import Candidates, SemiCrf
from loadbay.llm.pii.surrogates import SurrogateGenerator
from loadbay.llm.pii.tagger import Tagger
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

FUZZ_FRAGMENTS = [
    *"@.-_+ ()\na1é",
    "b.c",
    "255",
    "256",
    "007",
    "4111 1111",
    "11111111",
    "1.2.3.4",
    "+49",
]
MAX_LENGTH, N_KINDS = 3, 2


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(500)]
    return Tagger.for_corpus(documents(spark, rows + EDGE_CASE_ROWS))


@settings(deadline=None, max_examples=500, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=30).map("".join))
def test_tagger_pattern_spans_match_reference_regexes(tagger, text):
    (spans,) = tagger.spans_of(pa.array([text])).to_pylist()
    actual = [
        (span["kind"], span["start"], span["end"])
        for span in spans
        if span["by_pattern"]
    ]
    assert actual == brute_force.pattern_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "@", "a@", "+1", "1 ", "@a.b"])
def test_pattern_matching_runs_in_linear_time(unit):
    start_time = time.thread_time()
    list(find_pattern_spans(unit * 200_000))
    assert time.thread_time() - start_time < 5


@dataclass
class OneHotSpanChains:
    """CRF chains in which each candidate span has a unique one-hot feature."""

    bounds: np.ndarray

    def candidates(self, nodes):
        chain_starts = self.bounds[
            np.searchsorted(self.bounds, nodes, side="right") - 1
        ]
        within_chain = nodes[:, None] - np.arange(MAX_LENGTH) >= chain_starts[:, None]
        ends, lookbacks = np.nonzero(
            within_chain & ~np.isin(nodes + 1, self.bounds)[:, None]
        )
        return Candidates(
            ends, lookbacks, (nodes[ends] * MAX_LENGTH + lookbacks)[:, None]
        )


def enumerate_segmentations(crf, node, end, prev_label=0):
    """Yield (score, entities) for every segmentation of a chain from `node` to `end`."""
    if node == end:
        yield 0.0, []
        return
    entities = [
        (last, kind) for last in range(node, end - 1)[:MAX_LENGTH] for kind in (1, 2)
    ]
    for last, kind in [(node, 0), *entities]:
        segment_score = (
            crf.weights[last * MAX_LENGTH + last - node, kind - 1] if kind else 0
        )
        for suffix_score, suffix_entities in enumerate_segmentations(
            crf, last + 1, end, kind
        ):
            entity = [[node, last, kind]] if kind else []
            yield crf.transitions[
                prev_label, kind
            ] + segment_score + suffix_score, entity + suffix_entities


@pytest.mark.parametrize("seed", range(5))
def test_crf_decoding_and_gradient_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    chains = OneHotSpanChains(np.array([0, 6, 7, 11]))
    weights = rng.normal(size=(11 * MAX_LENGTH, N_KINDS)) * 2
    crf = SemiCrf(weights, rng.normal(size=(N_KINDS + 1, N_KINDS + 1)), MAX_LENGTH)
    best_entities = []
    expected_gradient = np.zeros_like(weights)
    for start, end in zip(chains.bounds, chains.bounds[1:]):
        paths = list(enumerate_segmentations(crf, start, end))
        best_entities += max(paths)[1]
        normalizer = sum(math.exp(score) for score, _ in paths)
        for coefficient, entities in [
            (1, max(paths)[1]),
            *((-math.exp(s) / normalizer, e) for s, e in paths),
        ]:
            for first, last, kind in entities:
                expected_gradient[
                    last * MAX_LENGTH + last - first, kind - 1
                ] += coefficient
    assert sorted(crf.decode(chains).tolist()) == best_entities
    candidates = chains.candidates(np.arange(11))
    segment_gradient, _ = crf.gradient(
        chains.bounds, candidates, np.array(best_entities).reshape(-1, 3)
    )
    assert segment_gradient == pytest.approx(
        expected_gradient[candidates.features[:, 0]]
    )


def test_exact_span_precision_and_recall_on_held_out_lines(tagger):
    lines, gold_spans = zip(
        *SurrogateGenerator([generate_text(-9, 3000)], seed=1).lines(1000)
    )
    expected, predicted = (
        {
            (line_index, span)
            for line_index, spans in enumerate(spans_by_line)
            for span in spans
        }
        for spans_by_line in (gold_spans, tagger.decode(lines))
    )
    assert len(expected & predicted) >= 0.98 * max(len(expected), len(predicted))


@pytest.mark.parametrize(
    ("line", "kind", "value"),
    [
        (
            "you can write to {} if it fails",
            "email",
            "jo.bloggs [at] example [dot] org",
        ),
        ("please call {} before noon", "phone", "(202) 555-0143"),
        ("the letter from Mrs. {} came late", "name", "Quillfeather"),
        ("it was signed by {}, the clerk", "name", "Maria Oddwhistle"),
        ("she lives at {} with a cat", "address", "12 Larkspur Lane"),
        ("pay into {} today", "iban", "DE00 1234 5678 0000 1111 22"),
        ("mistyped card {} was refused", "card", "4111 1111 1111 1112"),
        ("requests from {} were slow", "ip", "2001:db8::ff00"),
        ('set token = "{}" and restart', "secret", "0123456789abcdef" * 2 + "01234567"),
    ],
)
def test_crf_detects_pii_missed_by_patterns(tagger, line, kind, value):
    start = line.index("{}")
    assert list(find_pattern_spans(line.format(value))) == []
    assert tagger.decode([line.format(value)]) == [
        [Span(kind, start, start + len(value))]
    ]


def test_ordinary_numbers_and_capitalized_words_are_not_tagged(tagger):
    lines = [
        "Released under the GNU General Public License, version 3.",
        "In 2019 about 1,250,000 visitors paid $12.50 each at 10:30.",
        "See chapter 4.2 on page 117 of The Silent Harbour.",
    ]
    assert tagger.decode(lines) == [[], [], []]


def test_learns_custom_entity_kind_from_annotated_lines():
    examples = [
        (f"badge K-{n} seen in room {n}", [Span("badge", 6, 11)])
        for n in range(100, 300)
    ]
    predicted = Tagger.train(examples, epochs=5).decode(
        ["the badge K-999 was in room 555"]
    )
    assert predicted == [[Span("badge", 10, 15)]]


def test_tags_and_redacts_long_text_using_code_point_offsets(spark, tagger):
    text = f"😀\n{generate_text(1, 200_000)} {'1, ' * 3000}to a@b.example\nor call (202) 555-0143"
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, text)])
    tagged = collect_sorted_rows(
        tagger.tag(docs).where("size(spans) > 0")["doc_id", "spans"]
    )
    actual = [
        (doc_id, text[span["start"] : span["end"]])
        for doc_id, spans in tagged
        for span in spans
    ]
    assert actual == [(1, "a@b.example"), (1, "(202) 555-0143")]
    redacted = text.replace("a@b.example", "<EMAIL>").replace(
        "(202) 555-0143", "<PHONE>"
    )
    assert_rows(tagger.redact(docs)["doc_id", "text"], [*EDGE_CASE_ROWS, (1, redacted)])


def test_save_and_load_preserves_predictions(spark, tagger, tmp_path):
    tagger.save(spark, path := str(tmp_path / "tagger.npz"))
    lines = [line for line, _ in SurrogateGenerator([], seed=2).lines(50)]
    assert Tagger.load(spark, path).decode(lines) == tagger.decode(lines)


def test_tagger_trains_on_empty_corpus(spark):
    docs = documents(spark, [])
    assert_rows(Tagger.for_corpus(docs, max_examples=100).tag(docs).select("spans"), [])
