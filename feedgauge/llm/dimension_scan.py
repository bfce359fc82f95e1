"""NumPy routines for ``neighbours``: fitting inverted lists and scanning them with ADSampling (Gao and Long, 2023).

After a random rotation, the squared distance over the first ``d`` of ``D`` dimensions, times ``D / d``, estimates the
full squared distance. A candidate is pruned as soon as that estimate rejects the hypothesis that it is within the
current distance bound.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 10
_TRIAL_QUERIES = 300
_ROWS_PER_BATCH = 1024
_VALUES_PER_BATCH = 1 << 21
_DENSITY_THRESHOLD = 1 / 16
# Approximate rounding error from rotating a vector, relative to its norm. This error must not affect tie-breaking.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Quantiser:
    """A rotation, each inverted list's centroid in rotated coordinates, and the number of lists to probe per query."""

    rotation: np.ndarray
    centres: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, k: int, recall: float, seed: int
    ) -> "Quantiser":
        """Run Lloyd's k-means, then choose the fewest probes that reach the target ``recall`` on the sample."""
        rng = np.random.default_rng(seed)
        rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2)).Q
        points = rng.permutation(np.unique(sample, axis=0)) @ rotation
        centroids = points[:num_lists]
        for _ in range(_KMEANS_ITERATIONS):
            _, assignments, sizes = np.unique(
                assign_nearest_centroids(points, centroids),
                return_inverse=True,
                return_counts=True,
            )
            centroids = (
                np.column_stack(
                    [np.bincount(assignments, column) for column in points.T]
                )
                / sizes[:, None]
            )

        queries = points[:_TRIAL_QUERIES]
        neighbours = np.array(
            [
                np.argsort(_relative_squared_distances(query, points))[1 : k + 1].copy()
                for query in queries
            ]
        )
        neighbour_lists = assign_nearest_centroids(points, centroids)[neighbours]
        probe_ranks = np.take_along_axis(
            rank_centroids(queries, centroids).argsort(axis=1), neighbour_lists, axis=1
        )
        return cls(
            rotation,
            centroids,
            (
                int(np.quantile(probe_ranks, recall, method="higher")) + 1
                if probe_ranks.size
                else 1
            ),
        )


def assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    batches = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [
            _relative_squared_distances(batch, centroids).argmin(axis=1)
            for batch in batches
        ]
    )


def rank_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return all centroid indices for each point, nearest first."""
    return np.argsort(
        _relative_squared_distances(points, centroids), axis=1, kind="stable"
    )


def _relative_squared_distances(
    points: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return squared distances to the candidates, minus each point's squared norm."""
    return np.einsum("ij,ij->i", candidates, candidates) - 2 * points @ candidates.T


@dataclass(frozen=True)
class QueryBatch:
    """Queries that scan a shard together: their ids, original and rotated vectors, and current distance bounds."""

    ids: np.ndarray
    vectors: np.ndarray
    rotated: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Shard:
    """A partition of an inverted list: ids, original vectors, and rotated vectors in consecutive column blocks."""

    ids: np.ndarray
    vectors: np.ndarray
    blocks: Sequence[np.ndarray]

    def survivors(
        self,
        row_slice: slice,
        rotated: np.ndarray,
        bounds: np.ndarray,
        confidence: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query and row indices of the pairs in ``row_slice`` not pruned by the query's distance bound."""
        limits = bounds + _ROUNDING_TOLERANCE * np.linalg.norm(rotated, axis=1)
        candidates = np.arange(len(self.ids))[row_slice]
        query_indices, rows = np.indices((len(rotated), len(candidates))).reshape(2, -1)
        partial_sums = np.zeros(len(rows))
        dims_scanned = 0
        for block in self.blocks:
            partial_sums += _paired_squared_distances(
                rotated[:, dims_scanned : dims_scanned + block.shape[1]],
                block[row_slice],
                query_indices,
                rows,
            )
            dims_scanned += block.shape[1]
            scale = min(
                1,
                np.sqrt(dims_scanned / rotated.shape[1])
                * (1 + confidence / np.sqrt(dims_scanned)),
            )
            unpruned = np.flatnonzero(
                partial_sums
                <= np.square(limits * (scale + _ROUNDING_TOLERANCE))[query_indices]
            )
            query_indices = query_indices[unpruned]
            rows = rows[unpruned]
            partial_sums = partial_sums[unpruned]
        return query_indices, candidates[rows]

    def nearest(
        self, queries: QueryBatch, k: int, confidence: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query id, neighbour id and exact distance for up to ``k`` nearest unpruned candidates per query.

        Self-matches are excluded. Rows are scanned in growing batches, each tightening the bounds for the next.
        """
        result_queries = np.zeros(0, np.intp)
        ids = self.ids[:0]
        distances = np.zeros(0)
        bounds = queries.bounds.copy()
        max_batch_size = max(1, _VALUES_PER_BATCH // queries.vectors.size)
        start = 0
        batch_size = (
            max_batch_size if np.isfinite(bounds).all() else min(4 * k, max_batch_size)
        )
        while start < len(self.ids):
            query_indices, rows = self.survivors(
                slice(start, start + batch_size), queries.rotated, bounds, confidence
            )
            is_not_self = self.ids[rows] != queries.ids[query_indices]
            query_indices = query_indices[is_not_self]
            rows = rows[is_not_self]
            exact_distances = np.linalg.norm(
                self.vectors[rows] - queries.vectors[query_indices], axis=1
            )
            result_queries, ids, distances = map(
                np.append,
                (result_queries, ids, distances),
                (query_indices, self.ids[rows], exact_distances),
            )

            order = np.lexsort((ids, distances, result_queries))
            ranks = np.arange(len(order)) - np.searchsorted(
                result_queries[order], result_queries[order]
            )
            top_k = order[ranks < k]
            kth = order[ranks == k - 1]
            np.minimum.at(bounds, result_queries[kth], distances[kth])
            result_queries = result_queries[top_k]
            ids = ids[top_k]
            distances = distances[top_k]
            start = start + batch_size
            batch_size = min(2 * batch_size, max_batch_size)
        return queries.ids[result_queries], ids, distances


def _paired_squared_distances(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Return the squared distance for each pair ``left[left_indices], right[right_indices]``.

    When many pairs remain, a matrix product is cheaper than gathering their rows. Its result is biased downward so
    that floating-point cancellation never prunes a candidate.
    """
    if len(left_indices) < _DENSITY_THRESHOLD * len(left) * len(right):
        return np.square(left[left_indices] - right[right_indices]).sum(axis=1)
    squared_norm_sums = np.add.outer(
        *(
            (1 - _ROUNDING_TOLERANCE) * np.square(side).sum(axis=1)
            for side in (left, right)
        )
    )
    return (squared_norm_sums - 2 * left @ right.T)[left_indices, right_indices]
