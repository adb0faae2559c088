"""Vectorized word tokenization that avoids creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from loadbay.llm.arrays import bounds_of, hash_prefix_suffix

_SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


# Byte translation tables that lowercase A-Z and map word separators to spaces.
WHITESPACE_SPLIT_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class Words:
    """A tokenized slice of texts, with words indexed consecutively across all texts.

    Attributes:
        data: All words in UTF-8, each followed by one space.
        starts: The byte offset of each word in ``data``, followed by the length of ``data``.
        bounds: The index of each text's first word, followed by the total word count.
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split_table: bytes) -> Words:
        """Tokenize non-null texts with ``WHITESPACE_SPLIT_TABLE`` or ``PUNCTUATION_SPLIT_TABLE``."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        normalized = np.frombuffer(
            b" ".join([*encoded, b""]).translate(split_table), np.uint8
        )
        in_word = normalized != _SPACE
        prev_in_word = np.roll(in_word, 1)
        edges = np.flatnonzero(in_word != prev_in_word)
        starts, ends = edges[0::2], edges[1::2]
        bounds = np.searchsorted(starts, bounds_of([len(text) + 1 for text in encoded]))
        return cls(
            normalized[in_word | prev_in_word].tobytes(),
            bounds_of(ends - starts + 1),
            bounds,
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def phrases(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> list[bytes]:
        """Return the space-joined words in each ``[start, end)`` range of word indices."""
        data = self.data
        start_offsets = self.starts[start_indices]
        end_offsets = np.maximum(self.starts[end_indices] - 1, start_offsets)
        return [
            data[start:end]
            for start, end in zip(start_offsets.tolist(), end_offsets.tolist())
        ]

    def hashes(self) -> np.ndarray:
        """Return a uint64 hash of each word. Words of up to 16 bytes are read as two integers."""
        starts = self.starts[:-1]
        sizes = np.diff(self.starts) - 1
        hashes = hash_prefix_suffix(self.data, starts, sizes)
        long_indices = np.flatnonzero(sizes > 16)
        hashes[long_indices] = [
            xxh64_intdigest(word)
            for word in self.phrases(long_indices, long_indices + 1)
        ]
        return hashes
