"""Compile a BPE merge table into a deterministic transducer from bytes to token counts.

A token sequence is a valid BPE tokenization if and only if every adjacent pair is the tokenization
of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Valid sequences
are therefore recognized by a finite automaton that tracks only the last token. That automaton picks
token boundaries nondeterministically, and subset construction determinizes it: each state holds
every candidate token, along with the number of preceding tokens not yet emitted.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

_LEFT, _RIGHT = 0, 1
_SUCCESSOR_CACHE_SIZE = 2**17


class TokenCandidate(NamedTuple):
    """A partially matched token.

    Attributes:
        read: The prefix consumed so far.
        endings: A bitmask of the longer tokens with this prefix that may follow the previous token.
        owed: The number of preceding tokens not yet emitted.
    """

    read: bytes
    endings: int
    owed: int


class MergeState(NamedTuple):
    """The ``last`` token and pending count (``owed``) if the piece ends here, plus candidates."""

    last: bytes = b""
    owed: int = 0
    guesses: tuple[TokenCandidate, ...] = ()


class MergeTransducer:
    """Counts the tokens in one piece of text, byte by byte and without backtracking."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self._parts = {left + right: (left, right) for left, right in merges}
        self._rank = {token: rank for rank, token in enumerate(self._parts)}
        if len(self._parts) < len(merges):
            raise ValueError("two merges make the same token")
        self._merges_after = defaultdict(list)
        reachable = {bytes([byte]) for byte in range(256)}
        for rank, (left, right) in enumerate(merges):
            if max(self._rank.get(left, -1), self._rank.get(right, -1)) > rank:
                raise ValueError("a merge uses a token that only a later merge makes")
            if (
                left in reachable
                and right in reachable
                and not self._preempted(left, right)
            ):
                reachable.add(left + right)
                self._merges_after[left, right[0]].append((rank, right))
        self._tokens = sorted(reachable)
        self._extensions = cache(self._extensions)
        self._torn = cache(self._torn)
        self._successors = lru_cache(_SUCCESSOR_CACHE_SIZE)(self._successors)

    def step(self, state: MergeState, byte: int) -> tuple[MergeState, int]:
        """Consume one byte and return the next state and the number of tokens to emit."""
        symbol = bytes([byte])
        candidates = [(symbol, self._successors(state.last, byte), state.owed)]
        for prefix, mask, pending in state.guesses:
            next_prefix = prefix + symbol
            start, count = self._extensions(next_prefix)
            shift = start - self._extensions(prefix)[0]
            candidates.append((next_prefix, mask >> shift & (1 << count) - 1, pending))
        partial_matches = []
        for prefix, mask, pending in candidates:
            # Tokenization is unique, so exactly one candidate completes a token.
            if mask & 1 and self._tokens[self._extensions(prefix)[0]] == prefix:
                last_token, total, mask = prefix, pending + 1, mask - 1
            if mask:
                partial_matches.append((prefix, mask, pending))
        n_emitted = min([total, *(pending for _, _, pending in partial_matches)])
        next_candidates = tuple(
            TokenCandidate(prefix, mask, pending - n_emitted)
            for prefix, mask, pending in partial_matches
        )
        return MergeState(last_token, total - n_emitted, next_candidates), n_emitted

    def _extensions(self, prefix: bytes) -> tuple[int, int]:
        """Return the start index and count of the sorted tokens that begin with ``prefix``."""
        start = bisect_left(self._tokens, prefix)
        end = bisect_left(
            self._tokens, True, start, key=lambda token: not token.startswith(prefix)
        )
        return start, end - start

    def _edge(self, token: bytes, side: int) -> Iterator[tuple[bytes, float]]:
        """Yield each subtoken along one side of the merge tree, with the rank that consumes it."""
        parent_rank = math.inf
        while token in self._parts:
            yield token, parent_rank
            token, parent_rank = self._parts[token][side], self._rank[token]
        yield token, parent_rank

    def _crossing(self, token: bytes, byte: int) -> Iterator[tuple[int, bytes]]:
        """Yield the rank and right operand of each merge that could cross a token's end."""
        for subtoken, parent_rank in self._edge(token, _RIGHT):
            merges = self._merges_after.get((subtoken, byte), ())
            yield from ((rank, right) for rank, right in merges if rank < parent_rank)

    def _preempted(self, left: bytes, right: bytes) -> bool:
        """Return whether a known merge applies across two tokens before both are complete."""
        parent_ranks = dict(self._edge(right, _LEFT))
        return any(
            rank <= parent_ranks.get(subtoken, -1)
            for rank, subtoken in self._crossing(left, right[0])
        )

    def _torn(self, rank: int, subtoken: bytes) -> int:
        """Return a bitmask of the tokens that still start with ``subtoken`` at merge ``rank``."""
        start, count = self._extensions(subtoken)
        conflict_mask = sum(
            1 << index
            for index, token in enumerate(self._tokens[start : start + count])
            if rank <= dict(self._edge(token, _LEFT)).get(subtoken, -1)
        )
        return conflict_mask << start - self._extensions(subtoken[:1])[0]

    def _successors(self, token: bytes, byte: int) -> int:
        """Return a bitmask of the tokens that start with ``byte`` and may follow ``token``."""
        allowed_mask = (1 << self._extensions(bytes([byte]))[1]) - 1
        for rank, subtoken in self._crossing(token, byte):
            allowed_mask &= ~self._torn(rank, subtoken)
        return allowed_mask
