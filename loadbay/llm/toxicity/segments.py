"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class _Segment(NamedTuple):
    """A segment with the cumulative sums before and after it.

    ``lower`` is the index of the nearest earlier segment that starts at a lower sum, or -1.
    """

    start: int
    end: int
    before: float
    after: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the (start, end, sum) of every maximal-scoring segment, ordered by position.

    These are the highest-scoring segment and, recursively, the highest on either side of it. The
    loop only visits positive scores.
    """
    cumsum = np.append(0, np.cumsum(scores))
    positive_idx = np.flatnonzero(scores > 0)
    segments: list[_Segment] = []
    candidates = zip(
        positive_idx.tolist(),
        cumsum[positive_idx].tolist(),
        cumsum[positive_idx + 1].tolist(),
    )
    for start, sum_before, sum_after in candidates:
        end, lower_idx = start + 1, len(segments) - 1
        while True:
            while lower_idx >= 0 and segments[lower_idx].before >= sum_before:
                lower_idx = segments[lower_idx].lower
            if lower_idx < 0 or segments[lower_idx].after >= sum_after:
                break
            to_merge = segments[lower_idx]
            del segments[lower_idx:]
            start = to_merge.start
            sum_before = to_merge.before
            lower_idx = to_merge.lower
        segments.append(_Segment(start, end, sum_before, sum_after, lower_idx))
    return [(seg.start, seg.end, seg.after - seg.before) for seg in segments]
