"""Detect and redact PII in documents::

tagger = Tagger.for_corpus(docs)
tagger.tag(docs), tagger.redact(docs)
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, isnotnull, length, lit, substring, when

from loadbay.functions.randomness import uniform
from loadbay.llm.arrays import bounds_of, find_group_indices, slice_by_size
from loadbay.llm.pii.lattice import TRIGGER_PATTERN, FEATURE_BITS, MAX_TOKENS, Lattice
from loadbay.llm.pii.patterns import PATTERN_KINDS, Span, find_pattern_spans
from loadbay.llm.pii.semi_crf import SemiCrf
from loadbay.llm.pii.surrogates import Example, SurrogateGenerator
from loadbay.llm.saved import load_arrays, save_arrays
from loadbay.llm.workers import apply_text_udf

MAX_EXAMPLES = 4000
EPOCHS = 2

_EXCERPT_CHARACTERS = 100
_LINES_PER_UPDATE = 50
_CHARACTERS_PER_BATCH = 2**16
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)


@dataclass(frozen=True)
class Tagger:
    """A trained CRF and the PII kinds its labels map to. The model takes 1 MB per kind."""

    field: SemiCrf
    kinds: tuple[str, ...]

    @classmethod
    def train(cls, examples: Iterable[Example], epochs: int = EPOCHS) -> Tagger:
        """Train on annotated lines. Spans that are not lattice candidates are ignored."""
        examples = list(examples)
        annotated_kinds = sorted({span.kind for _, spans in examples for span in spans})
        kinds = tuple(dict.fromkeys([*PATTERN_KINDS, *annotated_kinds]))
        crf = SemiCrf.untrained(2**FEATURE_BITS, len(kinds), MAX_TOKENS)
        crf.fit(
            [
                _build_labelled_lattice(batch, kinds)
                for batch in batched(examples, _LINES_PER_UPDATE)
            ],
            epochs,
        )
        return cls(crf, kinds)

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
    ) -> Tagger:
        """Train without annotations by inserting synthetic PII into text sampled from the corpus.

        The sample is limited to 100 characters from each of at most ``max_examples`` texts.
        """
        sample_key = uniform(seed, "text")
        max_offset = length("text") - _EXCERPT_CHARACTERS
        start = (uniform(f"{seed}/start", "text") * greatest(max_offset, lit(0))).cast(
            "int"
        ) + 1
        # Downsample first so that each task does not return a full sample of its own.
        sampled_docs = docs.where(
            isnotnull("text") & (sample_key * docs.count() < 2 * max_examples)
        )
        excerpts = sampled_docs.select(
            sample_key.alias("draw"), substring("text", start, _EXCERPT_CHARACTERS)
        )
        sample = excerpts.distinct().orderBy("draw").limit(max_examples).collect()
        return cls.train(
            SurrogateGenerator([excerpt for _, excerpt in sample], seed).lines(
                max_examples
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Tagger:
        """Load a tagger written by ``save``."""
        arrays = load_arrays(spark, path)
        crf = SemiCrf(
            arrays["weights"], arrays["transitions"], arrays["max_length"].item()
        )
        return cls(crf, tuple(arrays["kinds"].tolist()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the tagger to a new file so that later runs can skip training."""
        save_arrays(spark, path, **vars(self.field), kinds=self.kinds)

    def tag(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``spans`` column with the PII in each row's full text. Does not shuffle.

        Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a
        ``by_pattern`` flag. All pattern matches are kept, plus the CRF spans that overlap none of
        them. Spans are sorted by start, then kind. Null and empty texts have no spans.
        """
        broadcast_tagger = docs.sparkSession.sparkContext.broadcast(self)
        spans = apply_text_udf(
            docs.sparkSession,
            lambda texts: broadcast_tagger.value.spans_of(texts),
            _SPANS_SCHEMA,
        )
        return docs.withColumn("spans", spans)

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a tag such as ``<EMAIL>``, preserving nulls."""
        broadcast_tagger = docs.sparkSession.sparkContext.broadcast(self)

        def redact_batch(texts: pa.Array) -> pa.Array:
            spans = broadcast_tagger.value.spans_of(texts).to_pylist()
            return pa.array(map(_mask_spans, texts.to_pylist(), spans), pa.string())

        redacted_text = apply_text_udf(docs.sparkSession, redact_batch, "string")
        return docs.withColumn("text", when(isnotnull("text"), redacted_text))

    def spans_of(self, texts: pa.Array) -> pa.Array:
        """Return each text's spans. Lines without a trigger cannot contain any and are skipped."""
        trigger_lines = list(_iter_trigger_lines(texts))
        lines = [line for _, _, line in trigger_lines]
        batches = slice_by_size([len(line) for line in lines], _CHARACTERS_PER_BATCH)
        predictions = (
            spans for batch in batches for spans in self.decode(lines[batch])
        )
        spans_by_text = [[] for _ in range(len(texts))]
        for (text_index, offset, line), crf_spans in zip(trigger_lines, predictions):
            spans_by_text[text_index] += [
                (span.kind, offset + span.start, offset + span.end, by_pattern)
                for span, by_pattern in self._with_patterns(line, crf_spans)
            ]
        return pa.array(spans_by_text, pa.list_(_SPAN_TYPE))

    def decode(self, lines: Sequence[str]) -> list[list[Span]]:
        """Return the spans that the CRF alone predicts for each line."""
        lattice = Lattice(lines)
        offsets = bounds_of([len(line) + 1 for line in lines])
        start_nodes, end_nodes, labels = self.field.decode(lattice).T
        line = find_group_indices(offsets, lattice.starts[start_nodes])
        starts = lattice.starts[start_nodes] - offsets[line]
        ends = lattice.ends[end_nodes] - offsets[line]
        spans_by_line = [[] for _ in lines]
        for line_index, start, end, label in sorted(
            np.stack([line, starts, ends, labels], 1).tolist()
        ):
            spans_by_line[line_index].append(Span(self.kinds[label - 1], start, end))
        return spans_by_line

    def _with_patterns(
        self, line: str, crf_spans: Sequence[Span]
    ) -> list[tuple[Span, bool]]:
        pattern_mask, spans = bytearray(len(line)), []
        for span in find_pattern_spans(line):
            pattern_mask[span.start : span.end] = b"\1" * (span.end - span.start)
            spans.append((span, True))
        spans += [
            (span, False)
            for span in crf_spans
            if 1 not in pattern_mask[span.start : span.end]
        ]
        return sorted(
            spans, key=lambda item: (item[0].start, self.kinds.index(item[0].kind))
        )


def _mask_spans(text: str, spans: Sequence[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def _iter_trigger_lines(texts: pa.Array) -> Iterator[tuple[int, int, str]]:
    """Yield (text index, offset in text, line) for each line that matches ``TRIGGER_PATTERN``."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    bounds = lines_by_text.offsets.to_numpy()
    match_indices = np.flatnonzero(
        pc.match_substring_regex(lines, TRIGGER_PATTERN).to_numpy(zero_copy_only=False)
    )
    starts = bounds_of(pc.utf8_length(lines).to_numpy() + 1)
    text_indices = find_group_indices(bounds, match_indices)
    offsets = starts[match_indices] - starts[bounds[text_indices]]
    return zip(
        text_indices.tolist(), offsets.tolist(), lines.take(match_indices).to_pylist()
    )


def _build_labelled_lattice(
    examples: Sequence[Example], kinds: Sequence[str]
) -> tuple[Lattice, np.ndarray]:
    """Return the examples' lattice and their gold spans as (first node, last node, label) rows."""
    lattice = Lattice([line for line, _ in examples])
    offsets = bounds_of([len(line) + 1 for line, _ in examples]).tolist()
    labels = {
        (offset + span.start, offset + span.end): kinds.index(span.kind) + 1
        for offset, (_, spans) in zip(offsets, examples)
        for span in spans
    }
    end_nodes, back_offsets = lattice.spans(np.arange(lattice.bounds[-1]))
    char_ranges = zip(
        lattice.starts[end_nodes - back_offsets].tolist(),
        lattice.ends[end_nodes].tolist(),
    )
    labelled_spans = np.stack(
        [
            end_nodes - back_offsets,
            end_nodes,
            [labels.get(key, 0) for key in char_ranges],
        ],
        1,
    )
    return lattice, labelled_spans[labelled_spans[:, 2] > 0].astype(np.int64)
