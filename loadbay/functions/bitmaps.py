"""Bitmap sets of integer ids, packed 64 to a row.

Ids are mostly sequential. Grouping them by ``bitmap_word_index`` and aggregating their
``bitmap_bit_mask`` with ``bit_or`` therefore compresses a set losslessly by up to 64 times, within
each task and before any shuffle. Sparse ids take one row each.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_or, bitwise_not, expr, shiftright, zeroifnull

_POSITION_BITS = 6
IDS_PER_WORD = 2**_POSITION_BITS


def bitmap_word_index(column: str) -> Column:
    """Return the index of the 64-bit word that an id belongs to."""
    return shiftright(column, _POSITION_BITS)


def bitmap_bit_mask(column: str) -> Column:
    """Return a mask with only this id's bit set."""
    return expr(f"shiftleft(1L, int(`{column}` & {IDS_PER_WORD - 1}))")


def bitmap_union_agg(bitmap: Column | str) -> Column:
    """Aggregate the bitmaps in a group into their union; never null."""
    return zeroifnull(bit_or(bitmap))


def bitmap_difference(bitmap: Column, other: Column) -> Column:
    """Return the bits set in ``bitmap`` but not in ``other``."""
    return bitmap.bitwiseAND(bitwise_not(other))
