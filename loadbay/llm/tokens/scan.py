"""Run a counting transducer over all chunks of a byte string in parallel.

Each chunk defines a map from its entry state to its exit state and emitted count. Composition of
these maps is associative, so a prefix scan computes the actual state and cumulative count at the
end of every chunk in a logarithmic number of steps (Mytkowicz, Musuvathi and Schulte,
"Data-Parallel Finite-State Machines", 2014).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable

import numpy as np

# The table uses 1 KiB per state and is reset once it exceeds this many states.
MAX_STATES = 2**17

_COUNT_BITS = 11
_UNKNOWN = 0


class TransitionTable:
    """An array-backed transducer that compiles each transition lazily on first use.

    Each entry packs the emitted count in its low ``_COUNT_BITS`` bits and the next state id above.
    """

    START = 1

    def __init__(
        self,
        start: Hashable,
        step_fn: Callable[[Hashable, int], tuple[Hashable, int]],
        max_states: int = MAX_STATES,
    ):
        self._start = start
        self._step = step_fn
        self._max_states = max_states
        self._clear()

    def make_room(self, state_id: int) -> int:
        """Reset the table if it is full, and return the given state's possibly reassigned id."""
        if len(self._states) <= self._max_states:
            return state_id
        state = self._states[state_id]
        self._clear()
        return self._number(state)

    def run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep from their entry states. Return exit states and counts."""
        counts = np.zeros(len(states), np.int64)
        for column in np.ascontiguousarray(chunks.T):
            indices = states << 8 | column
            entries = self._entries.take(indices)
            if not entries.all():
                self._compile(np.unique(indices[entries == _UNKNOWN]))
                entries = self._entries.take(indices)
            counts += entries & 2**_COUNT_BITS - 1
            states = entries >> _COUNT_BITS
        return states.astype(np.int64), counts

    def _clear(self) -> None:
        self._states, self._numbers = [None], {}
        self._entries = np.zeros(256 * 2, np.uint32)
        self._number(self._start)

    def _number(self, state: Hashable) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if 256 * len(self._states) > len(self._entries):
                self._entries.resize(256 * (len(self._states) + 4096), refcheck=False)
        return state_id

    def _compile(self, indices: np.ndarray) -> None:
        for index in indices.tolist():
            state, emitted = self._step(self._states[index >> 8], index & 255)
            if emitted >> _COUNT_BITS:
                raise OverflowError(f"one transition emits {emitted} tokens")
            entry = self._number(state) << _COUNT_BITS | emitted
            self._entries[index] = entry


def scan_chunks(
    table: TransitionTable, chunks: np.ndarray, entry_state: int
) -> tuple[np.ndarray, int]:
    """Return the cumulative count at the end of each consecutive chunk, and the final state.

    Each iteration extends every known prefix by one map, doubling the number of known prefixes,
    and composes every map with its successor, doubling the number of chunks that a map covers.
    """
    exit_states, counts, successors = _build_state_maps(table, chunks, entry_state)
    path = np.zeros(1, np.int64)
    prefix_counts = np.zeros(1, np.int64)
    span_counts = counts
    while len(path) < len(chunks):
        prefix_counts = np.append(prefix_counts, prefix_counts + span_counts[path])
        path = np.append(path, successors[path])
        span_counts = span_counts + span_counts[successors]
        successors = successors[successors]
    path = path[: len(chunks)]
    return prefix_counts[: len(chunks)] + counts[path], int(exit_states[path[-1]])


def _build_state_maps(
    table: TransitionTable, chunks: np.ndarray, entry_state: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build each chunk's state map over the possible exit states of the previous chunk.

    Every chunk is run from the start state, then from its predecessor's exit states, until no new
    exit state appears. Tokenizer states converge quickly, so this takes about two runs per chunk.

    Returns:
        For each (chunk, entry state) pair, its exit state, its count, and the index of the pair
        that follows it. The first pair is the first chunk with ``entry_state``.
    """
    pending = np.arange(len(chunks)) << 32 | table.START
    pending[0] = entry_state
    keys = exit_states = counts = np.empty(0, np.int64)
    while len(pending):
        new_exit_states, emitted = table.run(chunks[pending >> 32], pending & 2**32 - 1)
        keys = np.append(keys, pending)
        exit_states = np.append(exit_states, new_exit_states)
        counts = np.append(counts, emitted)
        targets = (keys >> 32) + 1 << 32 | exit_states
        order = np.argsort(keys, kind="stable")
        successors = order.take(np.searchsorted(keys[order], targets), mode="clip")
        pending = np.unique(
            targets[(keys[successors] != targets) & (targets >> 32 < len(chunks))]
        )
    return exit_states, counts, successors
