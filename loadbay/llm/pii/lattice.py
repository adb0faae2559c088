"""Generate candidate PII spans and span-level features from lines of text.

A candidate is up to ``MAX_TOKENS`` consecutive tokens on one line that include a
``TRIGGER_PATTERN`` match: a digit, a literal or spelled-out email symbol, or a possible name. All
other text is treated as non-PII, which keeps ordinary prose cheap to process.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np

from loadbay.llm.arrays import bounds_of, find_group_indices, mixed
from loadbay.llm.pii import gazetteer
from loadbay.llm.pii.patterns import extract_digits, luhn_sum
from loadbay.llm.pii.semi_crf import Candidates

MAX_TOKENS = 16
FEATURE_BITS = 18

# Uses only syntax supported by both Python and RE2.
TRIGGER_PATTERN = (
    r"[0-9@]+|[\[(]at[\])]|dot (?:com|net|org|edu|de|es|fr)|AKIA"
    rf"|(?:[A-ZÀ-Þ][a-zß-ÿ]+|(?:{'|'.join(gazetteer.TITLES)})\.) [A-ZÀ-Þ][a-zß-ÿ]"
)

_TRIGGER = re.compile(TRIGGER_PATTERN)
_TOKEN = re.compile(r"[^\W_]+|\S|\n")
_CONTEXT_TOKENS = 3
_WORD_CLASSES = {
    **dict.fromkeys(gazetteer.GIVEN_NAMES, "given name"),
    **dict.fromkeys(gazetteer.TITLES, "title"),
    **dict.fromkeys(gazetteer.STREET_SUFFIXES + gazetteer.STREET_PREFIXES, "street"),
    **{word: word for word in ("at", "dot")},
}


class Lattice:
    """A token lattice over newline-joined lines. Tokens near a trigger are the CRF chain nodes.

    Attributes:
        starts: The start offset of each node in the joined text.
        ends: The end offset of each node.
        bounds: The index of each chain's first node, followed by the total node count.
    """

    def __init__(self, lines: Sequence[str]):
        text = "\n".join([*lines, "\n" * _CONTEXT_TOKENS])
        token_rows = (
            token.span() + _extract_token_features(token[0])
            for token in _TOKEN.finditer(text)
        )
        tokens = np.fromiter(token_rows, (np.int64, 2 + len(_TokenFeatures._fields)))
        (
            starts,
            ends,
            self._word,
            self._shape,
            self._kind,
            n_digits,
            is_word,
            *luhn_sums,
        ) = tokens.T
        self._glued = starts == np.roll(ends, 1)
        is_trigger = np.zeros(len(tokens), bool)
        is_trigger[
            find_group_indices(
                starts, [match.end() - 1 for match in _TRIGGER.finditer(text)]
            )
        ] = True
        is_newline, is_at, is_dot = (
            self._is(*words) for words in (["\n"], ["@", "at"], ["dot"])
        )
        is_plain_word = (is_word > 0) & ~is_at & ~is_dot
        self._cues, self._breaks, self._digits = map(
            bounds_of, (is_trigger, is_newline, n_digits)
        )
        self._counted = [
            bounds_of(counts) for counts in (n_digits, is_word, is_at, is_dot)
        ]
        self._gaps = bounds_of(~self._glued)
        self._word_pairs = bounds_of(is_plain_word & np.roll(is_plain_word, 1))
        # Which digits the Luhn check doubles depends on the digit count's parity at the span end.
        is_odd = self._digits[1:] % 2 == 1
        self._luhn = np.stack(
            [
                bounds_of(np.where(is_odd == parity, *luhn_sums))
                for parity in (False, True)
            ]
        )

        indices = np.arange(len(tokens))
        lookahead_counts = self._cues.take(indices + MAX_TOKENS, mode="clip")
        self._tokens = np.flatnonzero(
            lookahead_counts > self._cues.take(indices - MAX_TOKENS, mode="clip")
        )
        is_chain_end = is_newline[self._tokens] | (
            np.diff(self._tokens, append=-1) != 1
        )
        self.bounds = np.append(0, np.flatnonzero(is_chain_end) + 1)
        self.starts, self.ends = starts[self._tokens], ends[self._tokens]

    def spans(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the candidate spans that end at any of ``nodes``.

        Returns each span's end as an index into ``nodes``, and the offset back to its first token.
        """
        ends = self._tokens[nodes, None] + 1
        starts = ends - 1 - np.arange(MAX_TOKENS)
        has_trigger = self._cues[ends] > self._cues.take(starts, mode="clip")
        is_single_line = self._breaks[ends] == self._breaks.take(starts, mode="clip")
        return np.nonzero((starts >= 0) & has_trigger & is_single_line)

    def candidates(self, nodes: np.ndarray) -> Candidates:
        """Return the candidates from ``spans`` with their hashed features."""
        ends, offsets = self.spans(nodes)
        lookback = np.maximum(self._tokens[nodes, None] - np.arange(MAX_TOKENS), 0)
        span_hashes = [
            self._outlines(hashes, lookback)[ends, offsets]
            for hashes in (self._shape, self._kind)
        ]
        n_chars = self.ends[nodes[ends]] - self.starts[nodes[ends] - offsets]
        features = self._features(
            lookback[ends, offsets], lookback[ends, 0], *span_hashes, n_chars
        )
        weight_indices = [
            _slots(feature_id, values) for feature_id, values in enumerate(features)
        ]
        return Candidates(ends, offsets, np.stack(weight_indices).T)

    def _is(self, *words: str) -> np.ndarray:
        return np.isin(
            self._word, [_extract_token_features(word).word for word in words]
        )

    def _outlines(self, token_hashes: np.ndarray, lookback: np.ndarray) -> np.ndarray:
        """Hash each span's sequence of token shapes or kinds, including the spacing between them."""
        hashes = token_hashes[lookback].view(np.uint64)
        for offset in range(1, MAX_TOKENS):
            hash_with_spacing = (
                2 * hashes[:, offset] + self._glued[lookback[:, offset - 1]]
            )
            hashes[:, offset] = mixed(hashes[:, offset - 1] * 3, hash_with_spacing)
        return hashes

    def _features(
        self,
        first: np.ndarray,
        last: np.ndarray,
        shape_hashes: np.ndarray,
        kind_hashes: np.ndarray,
        n_chars: np.ndarray,
    ) -> list[tuple[np.ndarray, ...]]:
        """Return the span features, each as a tuple of component arrays to hash together."""
        word = self._word
        shape = self._shape
        kind = self._kind
        no_space_before = self._glued
        n_digits, n_words, n_ats, n_dots = (
            cumsum[last + 1] - cumsum[first] for cumsum in self._counted
        )
        n_gaps, n_word_pairs = (
            cumsum[last + 1] - cumsum[first + 1]
            for cumsum in (self._gaps, self._word_pairs)
        )
        email_features = n_ats, n_dots > 0, n_word_pairs > 0
        parity = self._digits[last + 1] % 2
        passes_luhn = (
            self._luhn[parity, last + 1] - self._luhn[parity, first]
        ) % 10 == 0
        return [
            (shape_hashes,),
            (kind_hashes,),
            (last - first,),
            (n_words, n_gaps),
            email_features,
            (*email_features, word[last]),
            (*email_features, kind[first], kind[last]),
            (np.minimum(n_digits, 30), n_words > 0),
            (np.minimum(n_digits, 20), passes_luhn & (n_digits >= 12)),
            (np.minimum(n_chars // 4, 10), kind[first], n_gaps > 0),
            (word[first],),
            (word[last],),
            (shape[first], no_space_before[first]),
            (shape[last], no_space_before[last + 1]),
            (shape[first], shape[last]),
            *[
                (word[first - offset], kind[first])
                for offset in range(1, _CONTEXT_TOKENS + 1)
            ],
            (shape[first - 1], no_space_before[first], kind[first]),
            (shape[last + 1], no_space_before[last + 1], kind[last]),
            (
                shape[first - 2],
                kind[first - 1],
                no_space_before[first - 1],
                no_space_before[first],
                kind[first],
            ),
            (
                kind[last + 2],
                kind[last + 1],
                no_space_before[last + 1],
                no_space_before[last + 2],
                kind[last],
            ),
            (word[first] == word[last], kind_hashes),
        ]


def _slots(feature_id: int, values: tuple[np.ndarray, ...]) -> np.ndarray:
    """Hash a feature's values to row indices in the weight table."""
    seeds = np.full(len(values[0]), feature_id << 40, np.uint64)
    hashes = reduce(mixed, (value.astype(np.uint64) for value in values), seeds)
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


class _TokenFeatures(NamedTuple):
    """Three progressively coarser hashes of a token, and its contributions to span-level counts."""

    word: int
    shape: int
    kind: int
    n_digits: int
    is_word: bool
    luhn_sum: int
    shifted_luhn_sum: int


@lru_cache(maxsize=2**16)
def _extract_token_features(token: str) -> _TokenFeatures:
    digits = extract_digits(token)
    if token.isdecimal():
        kind, shape = "number", f"{min(len(token), 20)} digits"
    elif token.isalpha():
        kind = "lower" if token.islower() else "upper" if token.isupper() else "capital"
        is_street = token.istitle() and token.endswith(gazetteer.STREET_ENDINGS)
        default_shape = (
            "named street" if is_street else f"long {kind}" if len(token) > 19 else kind
        )
        shape = _WORD_CLASSES.get(token, default_shape)
    elif token.isalnum():
        kind = "long code" if len(token) > 14 else "code"
        shape = f"{kind} {token[:2].isalpha() and token[2:4].isdecimal() and token.isupper()}"
    else:
        kind = shape = token
    word = f"{shape} {token.startswith('0')}" if digits else token.lower()
    hashes = (zlib.crc32(feature.encode()) for feature in (word, shape, kind))
    return _TokenFeatures(
        *hashes, len(digits), token.isalpha(), luhn_sum(digits), luhn_sum(digits + "0")
    )
