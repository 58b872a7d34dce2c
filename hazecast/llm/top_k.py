"""Exact top-k inner product search using only sequential access to sorted lists.

Each tile sorts its rows once per dimension. The lists are scanned in descending order while tracking
lower and upper bounds on each row's score. Both bounds use the values seen so far; unseen dimensions
use the list's minimum (lower) or the last value read (upper). The scan stops when no row outside the
top k can still qualify. See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware".
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, size

from hazecast.llm.vector_tiles import (
    as_matrix,
    top_k_per_query,
    search_in_tiles,
    filter_valid_vectors,
    most_common_dimension,
)
from hazecast.storage.scratch import staged

# Scan depths, as fractions of the list length, at which the stopping condition is checked.
_SCAN_DEPTH_FRACTIONS = (1 / 64, 1 / 8, 1 / 2, 3 / 4, 7 / 8, 31 / 32, 1)
_QUERY_BATCH_SIZE = 256


def top_inner_products(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    tile: tuple[int, int] = (4096, 4096),
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id`` and an integer ``score``.

    Each component x is quantized to floor(``scale`` * x). Self-matches are excluded, ties are broken by
    the smaller id, and all rows are returned if there are fewer than ``k``. Only valid vectors of the most
    common dimension are used. If either input is empty, so is the result. A 64-bit overflow raises an error.
    """

    def search_tile(
        tile_vectors: pa.Table, tile_queries: pa.Table
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        sorted_lists = SortedLists(np.floor(scale * as_matrix(tile_vectors["vector"])))
        weights = np.floor(scale * as_matrix(tile_queries["vector"]))
        vec_ids = tile_vectors["vec_id"].to_numpy()
        query_ids = tile_queries["vec_id"].to_numpy()
        results = []
        for start in range(0, len(tile_queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            candidates, _ = sorted_lists.read_until_settled(
                weights[batch], query_ids[batch, None] == vec_ids, k
            )
            results += [
                sorted_lists.resolve(row_indices, query, k)
                for row_indices, query in zip(candidates, weights[batch], strict=True)
            ]
        return results

    vectors = staged(filter_valid_vectors(embeddings))
    has_expected_dim = size("vector") == most_common_dimension(vectors)
    matches = search_in_tiles(
        vectors.filter(has_expected_dim),
        staged(filter_valid_vectors(queries).filter(has_expected_dim)),
        search_tile,
        "bigint",
        tile,
    )
    return top_k_per_query(matches, desc("score"), k)


class SortedLists:
    """Two descending lists per matrix dimension: the values, and their negations for negative query weights."""

    def __init__(self, matrix: np.ndarray) -> None:
        self.matrix = matrix
        ascending = np.argsort(matrix.T, axis=1)
        values = np.take_along_axis(matrix.T, ascending, axis=1)
        self.rows = np.vstack((ascending[:, ::-1], ascending))
        self.values = np.vstack((values[:, ::-1], -values))

    def read_until_settled(
        self, queries: np.ndarray, excluded: np.ndarray, k: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each query's top-k candidate rows and the scan depth at which it stopped.

        All queries share one pass over the lists. ``excluded`` masks the rows each query must not return.
        More than ``k`` candidates remain only if they are still tied when the lists are exhausted.
        """
        weights = np.hstack((np.maximum(queries, 0), np.maximum(-queries, 0)))
        # Integer sums below 2**53 are exact. Above that, this tolerance covers the rounding error.
        tolerance = (
            weights
            @ np.abs(self.values[:, [0, -1]]).max(axis=1)
            * weights.shape[1]
            * 2.0**-51
        )
        n_rows = len(self.matrix)
        known_values = np.repeat(self.values[:, -1:], n_rows, axis=1)
        candidates = [None] * len(queries)
        depths = np.zeros(len(queries), int)
        pending, prev_depth = np.arange(len(queries)), 0

        for depth in sorted(
            {math.ceil(fraction * n_rows) for fraction in _SCAN_DEPTH_FRACTIONS}
        ):
            np.put_along_axis(
                known_values,
                self.rows[:, prev_depth:depth],
                self.values[:, prev_depth:depth],
                axis=1,
            )
            prev_depth = depth
            lower = weights[pending] @ known_values
            upper = weights[pending] @ np.maximum(
                known_values, self.values[:, depth - 1 : depth]
            )
            lower[excluded[pending]] = -np.inf
            lower.partition(max(n_rows - k, 0), axis=1)
            threshold = lower[:, max(n_rows - k, 0)] - tolerance[pending]
            is_candidate = (upper >= threshold[:, None]) & ~excluded[pending]

            is_done = (np.count_nonzero(is_candidate, axis=1) <= k) | (depth == n_rows)
            for query_idx, mask in zip(
                pending[is_done], is_candidate[is_done], strict=True
            ):
                candidates[query_idx], depths[query_idx] = np.flatnonzero(mask), depth
            pending = pending[~is_done]
            if not len(pending):
                break
        return candidates, depths

    def resolve(
        self, row_indices: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the candidate rows in exact integer arithmetic and return the top ``k`` with their scores."""
        values = self.matrix[row_indices]
        if (np.abs(values) @ np.abs(query) >= 2.0**63).any():
            raise OverflowError(
                "an inner product does not fit 64 bits; use a smaller scale"
            )
        scores = values.astype(np.int64) @ query.astype(np.int64)
        top_k = np.lexsort((row_indices, -scores))[:k]
        return row_indices[top_k], scores[top_k]
