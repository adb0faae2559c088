"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004), vectorised across chains.

A chain of tokens is split into labelled segments. An entity is a segment of bounded length, scored
by span-level features; every other token is a single-token segment labelled ``OUTSIDE``. Adjacent
labels add a transition score, and one dynamic programme over end positions, lengths and labels
infers entity boundaries and kinds jointly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np

from loadbay.llm.arrays import bounds_of, ranges, slice_by_size

OUTSIDE = 0
LEARNING_RATE = 0.3

_LOG_ZERO = -1e30
_NODES_PER_BATCH = 4096


class Candidates(NamedTuple):
    """Candidate entity spans. Each has the index of its end node among the given nodes, the offset
    back to its start node (length - 1), and a row of feature indices."""

    ends: np.ndarray
    backs: np.ndarray
    features: np.ndarray


class Chains(Protocol):
    """Concatenated chains of nodes. The last node of a chain is never part of a candidate."""

    bounds: np.ndarray

    def candidates(self, nodes: np.ndarray) -> Candidates:
        """Return the candidate spans that end at the given nodes."""


@dataclass(frozen=True)
class SemiCrf:
    """A semi-CRF with a weight per (feature, entity label) pair and per label transition."""

    weights: np.ndarray
    transitions: np.ndarray
    max_length: int

    @classmethod
    def untrained(cls, n_features: int, n_kinds: int, max_length: int) -> SemiCrf:
        """Create a zero-initialised CRF with entity labels from 1 to ``n_kinds``."""
        transitions = np.zeros((n_kinds + 1, n_kinds + 1))
        return cls(np.zeros((n_features, n_kinds), np.float32), transitions, max_length)

    def fit(self, batches: Sequence[tuple[Chains, np.ndarray]], epochs: int) -> None:
        """Maximise the likelihood of the gold entities (in ``decode`` format) with AdaGrad."""
        prepared_batches = [
            (chains, chains.candidates(np.arange(chains.bounds[-1])), gold_spans)
            for chains, gold_spans in batches
        ]
        weight_grad_sq, transition_grad_sq = (
            np.full_like(v, 0.1) for v in (self.weights, self.transitions)
        )
        for chains, candidates, gold_spans in prepared_batches * epochs:
            segment_grad, transition_grad = self.gradient(
                chains.bounds, candidates, gold_spans
            )
            feature_ids, inverse = np.unique(candidates.features, return_inverse=True)
            features_per_span = candidates.features.shape[1]
            weight_grad = np.stack(
                [
                    np.bincount(inverse.ravel(), np.repeat(grad, features_per_span))
                    for grad in segment_grad.T
                ],
                1,
            )
            weight_grad_sq[feature_ids] += weight_grad**2
            self.weights[feature_ids] += (
                LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq[feature_ids])
            )
            transition_grad_sq += transition_grad**2
            self.transitions[:] += (
                LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq)
            )

    def decode(self, chains: Chains) -> np.ndarray:
        """Run Viterbi decoding and return the entities as (first node, last node, label) rows."""
        shape = (chains.bounds[-1], len(self.transitions))
        start_scores = np.tile(self.transitions[OUTSIDE], (shape[0], 1))
        end_scores = np.zeros(shape)
        prev_labels = np.zeros(shape, np.uint8)
        back_offsets = np.zeros(shape, np.uint8)
        for position, (nodes, scores) in enumerate(self._scored_steps(chains)):
            if position:
                path_scores = end_scores[nodes - 1, :, None] + self.transitions
                start_scores[nodes], prev_labels[nodes] = path_scores.max(
                    axis=1
                ), path_scores.argmax(axis=1)
            span_scores = start_scores[self._starts(nodes)] + scores
            end_scores[nodes], back_offsets[nodes] = span_scores.max(
                axis=1
            ), span_scores.argmax(axis=1)
        chain_starts = chains.bounds[:-1]
        ends = chains.bounds[1:] - 1
        labels = np.full(len(chain_starts), OUTSIDE)
        entities = [np.empty((0, 3), np.int64)]
        while len(ends):
            starts = ends - back_offsets[ends, labels]
            entities.append(np.stack([starts, ends, labels], axis=1)[labels != OUTSIDE])
            active = starts > chain_starts
            chain_starts = chain_starts[active]
            ends = starts[active] - 1
            labels = prev_labels[starts, labels][active]
        return np.concatenate(entities)

    def gradient(
        self, bounds: np.ndarray, candidates: Candidates, gold_spans: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected counts per (candidate, entity label) and transition."""
        segment_counts, transition_counts = self._marginals(
            bounds, self._scores(bounds[-1], candidates)
        )
        segment_counts = -segment_counts
        transition_counts = -transition_counts
        starts, ends, span_labels = gold_spans.T
        segment_counts[ends, ends - starts, span_labels] += 1
        labels = np.full(bounds[-1], OUTSIDE)
        is_start = np.ones(bounds[-1], bool)
        labels[ranges(starts, ends - starts + 1)] = np.repeat(
            span_labels, ends - starts + 1
        )
        is_start[ranges(starts + 1, ends - starts)] = False
        np.add.at(
            transition_counts, (np.roll(labels, 1)[is_start], labels[is_start]), 1
        )
        return segment_counts[candidates.ends, candidates.backs, 1:], transition_counts

    def _marginals(
        self, bounds: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute segment marginals and expected transition counts with forward-backward."""
        steps = _nodes_by_step(bounds)
        start_scores = np.zeros_like(scores[:, 0])
        end_scores = np.zeros_like(scores[:, 0])
        initial_scores = np.where(
            np.arange(len(self.transitions)) == OUTSIDE, 0, _LOG_ZERO
        )
        step_probs = []
        for position, nodes in enumerate(steps):
            prev_scores = (
                end_scores[nodes - 1]
                if position
                else np.tile(initial_scores, (len(nodes), 1))
            )
            start_scores[nodes], label_probs = _logsumexp_and_softmax(
                prev_scores[:, :, None] + self.transitions
            )
            end_scores[nodes], length_probs = _logsumexp_and_softmax(
                start_scores[self._starts(nodes)] + scores[nodes]
            )
            step_probs.append((nodes, label_probs, length_probs))
        offsets = np.arange(self.max_length)
        end_probs = np.zeros_like(end_scores)
        segment_probs = np.zeros((len(scores) + self.max_length, *scores.shape[1:]))
        transition_counts = np.zeros_like(self.transitions)
        end_probs[bounds[1:] - 1, OUTSIDE] = 1
        for nodes, label_probs, length_probs in reversed(step_probs):
            segment_probs[nodes] = end_probs[nodes, None] * length_probs
            transition_probs = (
                segment_probs[nodes[:, None] + offsets, offsets].sum(axis=1)[:, None]
                * label_probs
            )
            transition_counts += transition_probs.sum(axis=0)
            end_probs[nodes - 1] = transition_probs.sum(axis=2)
        return segment_probs, transition_counts

    def _starts(self, nodes: np.ndarray) -> np.ndarray:
        return np.maximum(nodes[:, None] - np.arange(self.max_length), 0)

    def _scores(self, n_nodes: int, candidates: Candidates) -> np.ndarray:
        """Return segment scores indexed by end node, length - 1 and label."""
        scores = np.full((n_nodes, self.max_length, len(self.transitions)), _LOG_ZERO)
        scores[:, 0, OUTSIDE] = 0
        span_scores = sum(
            self.weights.take(feature, axis=0) for feature in candidates.features.T
        )
        scores[candidates.ends, candidates.backs, 1:] = span_scores
        return scores

    def _scored_steps(self, chains: Chains) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each step's nodes and scores, scoring in batches to bound memory on long chains."""
        steps = _nodes_by_step(chains.bounds)
        sizes = [len(nodes) for nodes in steps]
        for batch in slice_by_size(sizes, _NODES_PER_BATCH):
            nodes = np.concatenate(steps[batch])
            scores = self._scores(len(nodes), chains.candidates(nodes))
            yield from zip(
                steps[batch], np.split(scores, bounds_of(sizes[batch])[1:-1])
            )


def _nodes_by_step(bounds: np.ndarray) -> list[np.ndarray]:
    """Group the nodes of all chains by their position within the chain."""
    sizes = np.diff(bounds)
    positions = ranges(np.zeros_like(sizes), sizes)
    return np.split(
        np.argsort(positions, kind="stable"), bounds_of(np.bincount(positions))[1:-1]
    )


def _logsumexp_and_softmax(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp and softmax along axis 1."""
    max_logits = logits.max(axis=1, keepdims=True)
    exp_logits = np.exp(logits - max_logits)
    totals = exp_logits.sum(axis=1, keepdims=True)
    return (max_logits + np.log(totals))[:, 0], exp_logits / totals
