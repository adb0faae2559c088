"""Indexing and hashing helpers for ragged arrays: variable-length groups in one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.typing import ArrayLike

# Fibonacci hashing constant: the odd number nearest 2**64 / golden ratio, which mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def bounds_of(sizes: ArrayLike) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = bounds_of(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_group_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the group that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def slice_by_size(sizes: ArrayLike, limit: int) -> Iterator[slice]:
    """Yield slices of groups with total size at most ``limit``; an oversized group gets its own."""
    offsets, start = bounds_of(sizes), 0
    while start < len(offsets) - 1:
        end = max(int(find_group_indices(offsets, offsets[start] + limit)), start + 1)
        yield slice(start, end)
        start = end


def uint64_at_offsets(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def mixed(hashes: np.ndarray, values: np.ndarray | np.uint64) -> np.ndarray:
    """Mix one more value into each unsigned 64-bit hash."""
    state = (hashes ^ values) * _HASH_MULTIPLIER
    state ^= state >> np.uint64(32)
    return state * _HASH_MULTIPLIER


def hash_prefix_suffix(
    data: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Hash each non-empty byte range using its length and its first and last eight bytes."""
    blocks = uint64_at_offsets(data)
    sizes_unsigned = sizes.view(np.uint64)
    unused_bits = (8 * np.maximum(8 - sizes, 0)).view(np.uint64)
    hashes = mixed(blocks[starts] << unused_bits, sizes_unsigned * _HASH_MULTIPLIER)
    long_idx = np.flatnonzero(sizes > 8)
    hashes[long_idx] = mixed(
        hashes[long_idx], blocks[starts[long_idx] + sizes[long_idx] - 8]
    )
    return hashes
