"""Tiled vector search: compare all queries with all vectors, one size-bounded pair of blocks at a time."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    forall,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.operators.dedup import keep_first


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (cast to doubles) for the rows that are valid for search.

    A valid row has a non-null id and a non-empty ``embedding`` with only finite components. Rows are
    deduplicated by id, keeping the vector that sorts first.
    """
    vectors = embeddings.select(
        col("vec_id").cast("bigint").alias("vec_id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    valid_vectors = vectors.where(
        col("vec_id").isNotNull() & (F.size("vector") > 0) & is_finite
    )
    return keep_first(valid_vectors, ["vec_id"], ["vector"])


def most_common_dimension(vectors: DataFrame) -> int:
    """Return the most common vector dimension (the smallest on ties), or 1 for an empty DataFrame."""
    return vectors.agg(mode(F.size("vector"), deterministic=True)).first()[0] or 1


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def search_in_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], list[tuple[np.ndarray, np.ndarray]]],
    score_type: str,
    tile: tuple[int, int],
) -> DataFrame:
    """Run ``search`` on each tile and return the matches as ``query_id``, ``vec_id`` and ``score``.

    ``tile`` is the approximate number of vectors and queries per tile. ``search`` receives the vectors
    sorted by id and returns the positions and scores of each query's top matches. Both sides are
    hash-partitioned into blocks by id, so neither is broadcast and duplicate vectors spread across blocks.
    """
    n_blocks = {
        name: max(math.ceil(df.count() / size), 1)
        for name, df, size in zip(
            ("row_block", "query_block"), (vectors, queries), tile, strict=True
        )
    }
    schema = StructType.fromDDL(f"query_id bigint, vec_id bigint, score {score_type}")
    arrow_schema = to_arrow_schema(schema)

    def assign_tiles(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        block = pmod(F.hash("vec_id"), lit(n_blocks[block_col])).alias(block_col)
        other_blocks = explode(
            sequence(lit(0), lit(n_blocks[other_block_col] - 1))
        ).alias(other_block_col)
        return df.select(
            *(col(name).alias(name) for name in df.columns), block, other_blocks
        )

    def search_tile(tile_vectors: pa.Table, tile_queries: pa.Table) -> pa.Table:
        if not len(tile_vectors) or not len(tile_queries):
            return arrow_schema.empty_table()
        tile_vectors = tile_vectors.sort_by("vec_id")
        positions, scores = zip(*search(tile_vectors, tile_queries), strict=True)
        query_ids = np.repeat(
            tile_queries["vec_id"].to_numpy(), list(map(len, positions))
        )
        return pa.table(
            [
                query_ids,
                tile_vectors["vec_id"].take(np.concatenate(positions)),
                np.concatenate(scores),
            ],
            arrow_schema,
        )

    vector_tiles = assign_tiles(vectors, "row_block", "query_block").groupBy(*n_blocks)
    query_tiles = assign_tiles(queries, "query_block", "row_block").groupBy(*n_blocks)
    return vector_tiles.cogroup(query_tiles).applyInArrow(search_tile, schema)


def top_k_per_query(matches: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return each query's top ``k`` matches across tiles with a 1-based ``rank``, breaking ties by smaller ``vec_id``."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order_by, "vec_id"))
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
