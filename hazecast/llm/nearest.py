"""Approximate nearest neighbour search using randomly rotated one-bit quantization.

Each vector is centred, normalized, randomly rotated and stored as one sign bit per dimension,
with two scalars that correct the inner product estimate. The estimate has a known error bound,
so the exact distance is computed only for vectors whose lower bound could still place them in
the top k. See Gao and Long, "RaBitQ" (SIGMOD 2024).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, exists, posexplode, size

from hazecast.llm.vector_tiles import (
    as_matrix,
    top_k_per_query,
    search_in_tiles,
    filter_valid_vectors,
    most_common_dimension,
)
from hazecast.storage.scratch import staged

_QUERY_BITS = 4


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer with a centroid (``centre``) and a random ``rotation`` into a multiple of 64 dimensions."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centroid: np.ndarray, seed: int) -> "Quantizer":
        """Create a quantizer for the given centroid with a uniformly sampled rotation."""
        n_bits = 64 * math.ceil(len(centroid) / 64)
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((n_bits, n_bits))
        )
        return cls(centroid, (q * np.sign(np.diag(r)))[: len(centroid)])

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's rotated unit direction and distance from the centroid."""
        rotated = (vectors - self.centre) @ self.rotation
        radii = np.linalg.norm(rotated, axis=1)
        # A vector equal to the centroid has no direction, so use an arbitrary one.
        rotated[radii == 0] = 1
        return rotated / np.linalg.norm(rotated, axis=1, keepdims=True), radii

    def encode(self, vectors: np.ndarray) -> "Codes":
        """Quantize each row of a matrix into a binary code."""
        directions, radii = self.directions(vectors)
        return Codes(
            _pack_bits(directions > 0),
            radii,
            np.abs(directions).sum(axis=1) / math.sqrt(directions.shape[1]),
        )


@dataclass(frozen=True)
class Codes:
    """Packed sign ``bits``, distances from the centroid, and cosine similarities between directions and their codes."""

    bits: np.ndarray
    radii: np.ndarray
    alignments: np.ndarray

    def cosines(self, direction: np.ndarray) -> np.ndarray:
        """Return unbiased estimates of each vector's cosine similarity to ``direction``, using popcounts."""
        min_value = direction.min()
        step = np.ptp(direction) / (2**_QUERY_BITS - 1) or 1.0
        levels = np.rint((direction - min_value) / step).astype(np.uint8)
        masked_sums = min_value * np.bitwise_count(self.bits).sum(axis=1)
        for bit_plane in range(_QUERY_BITS):
            masked_sums += (
                step
                * 2**bit_plane
                * np.bitwise_count(self.bits & _pack_bits(levels >> bit_plane & 1)).sum(
                    axis=1
                )
            )
        total = min_value * len(direction) + step * levels.sum()
        return (2 * masked_sums - total) / math.sqrt(len(direction)) / self.alignments

    def standard_errors(self) -> np.ndarray:
        """Return an upper bound on the standard error of each vector's cosine estimates."""
        return np.sqrt(
            np.maximum(self.alignments**-2 - 1, 0) / (64 * self.bits.shape[1] - 1)
        )


@dataclass(frozen=True)
class BitIndex:
    """Vector index storing each ``vec_id`` and ``vector`` with its ``code``, ``radius`` and ``alignment``."""

    quantizer: Quantizer
    rows: DataFrame

    @classmethod
    def build(cls, embeddings: DataFrame, seed: int = 0) -> "BitIndex":
        """Index all valid, non-zero vectors that have the most common dimension."""
        vectors = staged(_drop_zero_vectors(filter_valid_vectors(embeddings)))
        dimension = most_common_dimension(vectors)
        vectors = vectors.filter(size("vector") == dimension)
        means = dict(
            vectors.select(posexplode("vector")).groupBy("pos").avg("col").collect()
        )
        # Rounding to float32 masks differences in summation order across tasks, keeping reruns reproducible.
        quantizer = Quantizer.around(
            np.float32([means.get(position, 0) for position in range(dimension)]), seed
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                codes = quantizer.encode(as_matrix(batch["vector"]))
                words = codes.bits.view(np.int64)
                code = pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * words.shape[1], words.ravel()
                )
                names = [*batch.schema.names, "code", "radius", "alignment"]
                yield pa.record_batch(
                    [
                        *batch.columns,
                        code,
                        pa.array(codes.radii),
                        pa.array(codes.alignments),
                    ],
                    names,
                )

        schema = "vec_id bigint, vector array<double>, code array<bigint>, radius double, alignment double"
        return cls(quantizer, staged(vectors.mapInArrow(encode_batches, schema)))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        confidence: float = 2.2,
        tile: tuple[int, int] = (16_384, 4096),
    ) -> DataFrame:
        """Find each query's approximate ``k`` nearest neighbours.

        Returns ``query_id``, ``rank``, ``vec_id`` and the exact Euclidean distance as ``score``.
        ``confidence`` is the width of the error bound in standard errors; higher values improve recall
        at the cost of more reranking. A query never matches its own id, and ties go to the smaller id.
        If there are fewer than ``k`` rows, all are returned. An empty index yields no results, nor do
        queries that would not qualify for indexing.
        """
        quantizer = self.quantizer

        def search_tile(
            index_tile: pa.Table, query_tile: pa.Table
        ) -> list[tuple[np.ndarray, np.ndarray]]:
            ids = index_tile["vec_id"].to_numpy()
            vectors = as_matrix(index_tile["vector"])
            codes = Codes(
                as_matrix(index_tile["code"]).view(np.uint64),
                index_tile["radius"].to_numpy(),
                index_tile["alignment"].to_numpy(),
            )
            error_bounds = confidence * codes.standard_errors()
            query_vectors = as_matrix(query_tile["vector"])
            results = []
            for query_id, query_vector, direction, radius in zip(
                query_tile["vec_id"].to_numpy(),
                query_vectors,
                *quantizer.directions(query_vectors),
                strict=True,
            ):
                lower_bounds = (
                    codes.radii**2
                    + radius**2
                    - 2
                    * codes.radii
                    * radius
                    * (codes.cosines(direction) + error_bounds)
                )
                results.append(
                    rerank(
                        vectors,
                        query_vector,
                        lower_bounds,
                        np.flatnonzero(ids != query_id),
                        k,
                    )
                )
            return results

        valid_queries = staged(
            _drop_zero_vectors(filter_valid_vectors(queries)).filter(
                size("vector") == len(quantizer.centre)
            )
        )
        return top_k_per_query(
            search_in_tiles(self.rows, valid_queries, search_tile, "double", tile),
            asc("score"),
            k,
        )


def rerank(
    vectors: np.ndarray,
    query_vector: np.ndarray,
    lower_bounds: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact distances of the ``k`` nearest vectors, given lower bounds on squared distance.

    The ``candidates`` indices with the smallest bounds are evaluated first, in batches that double in
    size. After each batch, candidates whose bound exceeds the current k-th squared distance are pruned.
    """
    top_indices = candidates[:0]
    distances = np.empty(0)
    batch_size = 4 * k
    while len(candidates):
        if len(candidates) > batch_size:
            candidates = candidates[
                np.argpartition(lower_bounds[candidates], batch_size)
            ]
        batch = candidates[:batch_size]
        candidates = candidates[batch_size:]
        top_indices = np.concatenate((top_indices, batch))
        distances = np.concatenate(
            (distances, np.linalg.norm(vectors[batch] - query_vector, axis=1))
        )
        nearest = np.lexsort((top_indices, distances))[:k]
        top_indices = top_indices[nearest]
        distances = distances[nearest]
        candidates = candidates[
            lower_bounds[candidates] <= distances[-1] ** 2 * (1 + 1e-9)
        ]
        batch_size *= 2
    return top_indices, distances


def _drop_zero_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(exists("vector", lambda component: component != 0))


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)
