"""A single shard of an impact-ordered index, with score-at-a-time query evaluation.

Every non-zero component of a vector is a posting, and its quantised value is its impact. Postings
with the same dimension and impact form a segment, and segments are stored by descending magnitude
(Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts", 2006). A search adds whole
segments to its accumulators in that order. Cauchy-Schwarz bounds each row's score error from
unprocessed postings and rounding, and the search terminates early once that bound prunes all but a
few candidates. The remaining candidates are rescored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

IMPACT_LEVELS = 63
# A query terminates once it has at most this many times k candidates left.
RESCORED_PER_RESULT = 4
# Pruning is attempted each time the sum of squared unprocessed impacts shrinks by this factor.
SHRINK_BETWEEN_PROOFS = 16

# Allows for float32 rounding error in the bounds, relative to the largest possible score.
_TOLERANCE = 1e-5
_CELLS_PER_BATCH = 2**22
# Accumulation is memory-bound, so use the narrowest dtype that can hold the sums.
_ACCUMULATOR_DTYPES = (np.int16, np.int32, np.int64)


@dataclass(frozen=True)
class ImpactIndex:
    """An impact-ordered vector index. All fields are flat arrays, so a shard fits in one table row.

    Attributes:
        ids: The id of each row, in ascending order.
        components: The vectors, flattened in row-major order.
        postings: The concatenated row indices of all segments.
        dimensions: Each segment's dimension.
        impacts: Each segment's signed value, in the same units as the components.
        ends: Each segment's exclusive end offset in ``postings``.
    """

    ids: np.ndarray
    components: np.ndarray
    postings: np.ndarray
    dimensions: np.ndarray
    impacts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> ImpactIndex:
        """Build an index over the rows of an integer matrix."""
        id_order = np.argsort(ids, kind="stable")
        ids, vectors = ids[id_order], vectors[id_order]
        step = max(-(-int(np.abs(vectors).max(initial=0)) // IMPACT_LEVELS), 1)
        levels = np.rint(vectors / step).astype(np.int8)
        dimensions, rows = np.nonzero(levels.T)
        levels = levels[rows, dimensions]
        order = np.lexsort((levels, -np.abs(levels)))
        dimensions = dimensions[order]
        rows = rows[order]
        levels = levels[order].astype(np.int64)
        last_indices = np.flatnonzero(
            np.diff(dimensions, append=-1) | np.diff(levels, append=0)
        )
        return cls(
            ids,
            vectors.ravel(),
            rows,
            dimensions[last_indices],
            levels[last_indices] * step,
            last_indices + 1,
        )

    @classmethod
    def from_row(cls, table: pa.Table) -> ImpactIndex:
        """Deserialise an index from the output of ``to_row``."""
        return cls(*[table[field.name][0].values.to_numpy() for field in fields(cls)])

    def to_row(self) -> pa.Table:
        """Serialise the index as a single-row table with one array column per field."""
        return pa.table(
            {name: [values.astype(np.int64)] for name, values in vars(self).items()}
        )

    @property
    def vectors(self) -> np.ndarray:
        """The indexed vectors, one per row."""
        return self.components.reshape(len(self.ids), -1)

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query indices, ids, scores) for each query's top k rows, excluding its own id."""
        n_dims = self.vectors.shape[1]
        queries = np.pad(queries, [(0, 0), (0, max(n_dims - queries.shape[1], 0))])[
            :, :n_dims
        ]
        batch_size = max(_CELLS_PER_BATCH // len(self.ids), 1)
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            query_indices, rows = self.possible_members(
                query_ids[batch], queries[batch], k
            )
            query_indices, ids, scores = self._best(
                queries[batch], query_indices, rows, k
            )
            yield start + query_indices, ids, scores

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, row) index pairs covering each query's top k, including ties."""
        residuals = self.vectors.astype(np.float64)
        query_norms = np.linalg.norm(queries, axis=1)
        max_norm = np.linalg.norm(residuals, axis=1).max()
        # Rounding at most doubles a component, so this also bounds the partial sums.
        score_bound = 2 * max(max_norm, 1) * max(query_norms.max(), 1)
        if score_bound >= 2**63:
            raise OverflowError(
                "inner products of these vectors may not fit in 64 bits"
            )
        acc_dtype = next(
            dtype for dtype in _ACCUMULATOR_DTYPES if score_bound <= np.iinfo(dtype).max
        )
        weights = np.ascontiguousarray(queries.T, acc_dtype)
        accumulators = np.zeros((len(self.ids), len(queries)), acc_dtype)
        active = np.arange(len(queries))
        candidate_pairs = []
        stages = self._stages()
        for stage in stages:
            for dimension, impact, rows in self._segments(stage):
                accumulators[rows] += impact * weights[dimension]
                residuals[rows, dimension] -= impact
            residual_norms = np.linalg.norm(residuals, axis=1) + _TOLERANCE * max_norm
            is_candidate = self._not_beaten(
                accumulators, query_norms[active], residual_norms, query_ids[active], k
            )
            is_done = (is_candidate.sum(axis=1) <= RESCORED_PER_RESULT * k) | (
                stage is stages[-1]
            )
            query_indices, rows = np.nonzero(is_candidate[is_done])
            candidate_pairs.append(np.stack([active[is_done][query_indices], rows]))
            if is_done.all():
                break
            active = active[~is_done]
            accumulators = accumulators.compress(~is_done, axis=1)
            weights = weights.compress(~is_done, axis=1)
        return tuple(np.hstack(candidate_pairs))

    def _stages(self) -> list[np.ndarray]:
        """Split the segment indices into stages, each followed by a pruning attempt."""
        squares = np.diff(self.ends, prepend=0) * self.impacts.astype(np.float64) ** 2
        suffix_sums = np.cumsum(squares[::-1])[::-1]
        stage_ids = np.floor(
            np.log(suffix_sums[:1] / suffix_sums) / np.log(SHRINK_BETWEEN_PROOFS)
        )
        return np.split(np.arange(len(squares)), np.flatnonzero(np.diff(stage_ids)) + 1)

    def _segments(
        self, segment_indices: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        starts = np.append(0, self.ends)
        segments = np.stack(
            [self.dimensions, self.impacts, starts[:-1], self.ends], axis=1
        )
        for dimension, impact, start, end in segments[segment_indices].tolist():
            yield dimension, impact, self.postings[start:end]

    def _not_beaten(
        self,
        accumulators: np.ndarray,
        query_norms: np.ndarray,
        residual_norms: np.ndarray,
        query_ids: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Flag, per query, the rows whose upper bound reaches the k-th highest lower bound."""
        estimates = np.ascontiguousarray(accumulators.T, np.float32)
        is_not_self = query_ids[:, None] != self.ids
        estimates[~is_not_self] = -np.inf
        margins = np.outer(
            query_norms.astype(np.float32), residual_norms.astype(np.float32)
        )
        kth_index = max(len(self.ids) - k, 0)
        lower_bounds = estimates - margins
        lower_bounds.partition(kth_index, axis=1)
        return (estimates + margins >= lower_bounds[:, [kth_index]]) & is_not_self

    def _best(
        self, queries: np.ndarray, query_indices: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rescore candidates exactly and keep each query's top k, breaking ties by smaller id."""
        scores = np.empty(len(rows), np.int64)
        batch_size = _CELLS_PER_BATCH // max(queries.shape[1], 1) + 1
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = np.einsum(
                "ij,ij->i", queries[query_indices[batch]], self.vectors[rows[batch]]
            )
        order = np.lexsort((rows, -scores, query_indices))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        top_k = order[ranks < k]
        return query_indices[top_k], self.ids[rows[top_k]], scores[top_k]
