"""Encode texts with a word-level cache, calling the ``tokenizers`` library only on cache misses."""

from __future__ import annotations

import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loadbay.llm.arrays import bounds_of, hash_prefix_suffix
from loadbay.llm.workers import iter_text_slices

# The cache is cleared once its words and token IDs exceed this size.
MAX_CACHE_BYTES = 40 * 2**20
# Each word hashes to one of 2**SLOT_BITS slots. A word evicted by a collision is encoded again.
SLOT_BITS = 22

_ID_DTYPE = np.dtype(np.uint32)
# The library uses about 100 bytes of memory per token in a call.
_BYTES_PER_CALL = 2**14
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


class Encoder:
    """A caching byte-level BPE encoder that exactly matches ``tokenizers`` without BOS/EOS tokens.

    Such a tokenizer always splits at a space followed by ordinary text, and at a line feed or
    punctuation after a letter or digit. Texts are split into words at those boundaries, and the
    token IDs of the words are concatenated.
    """

    def __init__(
        self,
        definition: str,
        max_bytes: int = MAX_CACHE_BYTES,
        slot_bits: int = SLOT_BITS,
    ):
        self._tokenizer = Tokenizer.from_str(definition)
        self._max_bytes = max_bytes
        self._slot_bits = slot_bits
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        token_sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        token_sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self.vocabulary_size = max(token_sizes) + 1
        self._token_bytes = np.bincount(
            list(token_sizes), list(token_sizes.values())
        ).astype(np.int32)
        delimiters = set(string.punctuation + " \n").difference(
            *map(str, added_tokens.values())
        )
        self._may_cut_before = bytes(chr(byte) in delimiters for byte in range(256))
        added_lead_bytes = [
            token.content.encode()[0] for token in added_tokens.values()
        ]
        self._begins_text = ~np.isin(
            np.arange(256), _WHITESPACE_LEAD_BYTES + added_lead_bytes
        )
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token IDs of each non-null text, followed by ``end_id``."""
        if self._words.n_bytes + self._ids.n_bytes > self._max_bytes:
            self._forget()
        utf8_texts = texts.cast(pa.large_binary()).to_pylist()
        data = b"".join(utf8_texts)
        text_bounds = bounds_of([len(text) for text in utf8_texts])
        word_bounds = self._word_bounds(data, text_bounds)
        id_bytes, id_bounds = _from_binary_array(
            self._ids.take(self._numbers(data, word_bounds))
        )
        token_offsets = (
            id_bounds[np.searchsorted(word_bounds, text_bounds)] // _ID_DTYPE.itemsize
        )
        ids = np.insert(np.frombuffer(id_bytes, _ID_DTYPE), token_offsets[1:], end_id)
        return pa.ListArray.from_arrays(
            token_offsets + np.arange(len(token_offsets)), ids
        )

    def _forget(self) -> None:
        """Clear the cache. Free slots point to an empty sentinel word that no text contains."""
        self._words, self._ids = _ByteStrings(), _ByteStrings()
        self._slots = np.zeros(2**self._slot_bits, np.int32)

    def _word_bounds(self, data: bytes, text_bounds: np.ndarray) -> np.ndarray:
        padded = data + b" "
        byte_values = np.frombuffer(padded, np.uint8)
        is_boundary = np.frombuffer(padded.translate(self._may_cut_before), bool).copy()
        positions = np.flatnonzero(is_boundary[:-1])
        is_last = np.isin(positions + 1, text_bounds, kind="table")
        precedes_text = self._begins_text[byte_values[positions + 1]] & ~is_last
        follows_alnum = _IS_ALPHANUMERIC[byte_values[positions - 1]]
        is_boundary[positions] = np.where(
            byte_values[positions] == ord(" "), precedes_text, follows_alnum
        )
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _numbers(self, data: bytes, bounds: np.ndarray) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words."""
        words = _to_binary_array(data, bounds)
        hashes = hash_prefix_suffix(data, bounds[:-1], np.diff(bounds))
        slots = (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)
        cache_indices = self._slots[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(cache_indices), words)
        ).to_numpy()
        new_words = pc.dictionary_encode(words.take(misses))
        cache_indices[misses] = len(self._words) + new_words.indices.to_numpy()
        for batch in iter_text_slices(new_words.dictionary, _BYTES_PER_CALL):
            ids = self._ask_library(*_from_binary_array(batch))
            self._words.extend(*_from_binary_array(batch))
            self._ids.extend(*ids)
        self._slots[slots[misses]] = cache_indices[misses]
        return cache_indices

    def _ask_library(self, data: bytes, bounds: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode words as a few long strings, then recover per-word offsets from token lengths.

        A word can be appended to any other if its first two bytes form a word boundary.
        """
        byte_values = np.frombuffer(data + b"  ", np.uint8)
        can_concat = np.diff(bounds, append=0) > 1
        can_concat &= (
            (bounds > 0)
            & (byte_values[bounds] == ord(" "))
            & self._begins_text[byte_values[bounds + 1]]
        )
        strings = (
            _to_binary_array(data, bounds[~can_concat]).cast(pa.string()).to_pylist()
        )
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, _ID_DTYPE)
        offsets = np.searchsorted(bounds_of(self._token_bytes[ids]), bounds)
        return ids.tobytes(), offsets * _ID_DTYPE.itemsize


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached across tasks in each worker."""
    return Encoder(definition)


class _ByteStrings:
    """An append-only list of byte strings whose first element is the empty string."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    @property
    def n_bytes(self) -> int:
        return len(self._data) + len(self._bounds) * self._bounds.itemsize

    def extend(self, data: bytes, bounds: np.ndarray) -> None:
        self._bounds.extend((bounds[1:] + len(self._data)).tolist())
        self._data += data

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        return _to_binary_array(self._data, np.frombuffer(self._bounds, np.int32)).take(
            indices
        )


def _to_binary_array(data: bytes, bounds: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy Arrow binary array over ``data``, using ``bounds`` as its offsets."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _from_binary_array(strings: pa.BinaryArray) -> tuple[bytes, np.ndarray]:
    """Return a binary array's data and offsets; the inverse of ``_to_binary_array``."""
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int32)[strings.offset :][: len(strings) + 1]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]
