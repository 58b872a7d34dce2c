"""An exact Jaccard self-join on word shingles, using count-vector R-trees.

A single tree over all sets cannot be distributed, so sets are first assigned to blocks by prefix
filtering: with shingles sorted rarest first, two similar sets must share a shingle in their
prefixes. For each shared prefix shingle, a set joins the block of the smallest set id with that
shingle in its prefix. This misses no similar pair and leaves most sets in no block at all. Blocks
are split into tiles of bounded size, in which an R-tree finds the candidates to verify.

Shingles are compared by 64-bit hashes.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hazecast.llm.components import connected_components
from hazecast.llm.corpus import ROW_KEY_TYPE, join_results, row_key
from hazecast.llm.count_tree import CountTree
from hazecast.llm.hashing import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    run_starts,
    small_slices,
    word_hashes,
)
from hazecast.llm.key_counts import SHARD_BYTES, CorpusCounts, map_with_corpus_counts
from hazecast.operators.dedup import keep_first
from hazecast.storage.scratch import leaves_only_result, staged

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 75
TILE_SHINGLES = 2_000_000

# Fixed cost per set, in shingles, used when sizing tiles. It also bounds the number of sets in a tile.
_SET_OVERHEAD = 1000


def shingle_sets(
    rows: pa.Table, shingle_words: int = SHINGLE_WORDS
) -> Iterator[np.ndarray]:
    """Yield the sorted distinct shingle hashes of each ASCII-lowercased ``text``. A short text forms one shingle."""
    padding = shingle_words - 1
    for batch in small_slices(rows):
        words, offsets = word_hashes(pc.ascii_lower(batch["text"]))
        # Zero-pad each text so that one with too few words still fills a shingle.
        padded = np.insert(words, np.repeat(offsets[1:], padding), 0)
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for word_idx in range(shingle_words):
            hashes = (
                hashes * GOLDEN_RATIO_64 + padded[word_idx : word_idx + len(hashes)]
            )
        hashes = mix64(hashes)
        for text_idx, (begin, end) in enumerate(pairwise(offsets.tolist())):
            padded_begin = begin + padding * text_idx
            shingles = np.sort(
                hashes[
                    padded_begin : padded_begin
                    + max(end - begin - padding, min(end - begin, 1))
                ]
            )
            yield shingles[run_starts(shingles)]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    tile_shingles: int = TILE_SHINGLES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents are connected if the Jaccard similarity of their shingles is at least ``min_percent``.
    Null texts and texts without words match nothing, and long texts are not truncated. Rows that share
    an id share the edges of all their texts, rows with a null id are dropped, and empty input gives
    empty output. Tile and shard sizes affect only memory use and speed.
    """
    groups = _compute_groups(
        docs, shingle_words, min_percent, tile_shingles, shard_bytes
    )
    return (
        docs.select(row_key())
        .join(groups, "row_key")
        .select("row_key.doc_id", "n_shingles", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``: the one with the smallest id, with all its columns."""
    groups = _compute_groups(
        docs, shingle_words, min_percent, TILE_SHINGLES, SHARD_BYTES
    )
    deduped = keep_first(
        groups.filter(col("row_key.doc_id") == col("component_id")),
        ["component_id"],
        ["row_key"],
    )
    joined, result_col = join_results(
        docs, deduped.select("row_key", "component_id"), once=True
    )
    return joined.filter(col(result_col).component_id.isNotNull()).drop(result_col)


@leaves_only_result
def _compute_groups(
    docs: DataFrame,
    shingle_words: int,
    min_percent: int,
    tile_shingles: int,
    shard_bytes: int,
) -> DataFrame:
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    profiles = staged(
        _build_shingle_profiles(docs, shingle_words, min_percent, shard_bytes),
        release_shuffles=True,
    )
    doc_id = col("row_key.doc_id")

    # Deduplicate identical sets before the self-join, keeping the smallest id.
    candidates = (
        profiles.filter(col("digest").isNotNull())
        .withColumn("set_id", doc_id)
        .drop("row_key")
    )
    sets = staged(keep_first(candidates, ["digest"], ["set_id"]), release_shuffles=True)
    digests = candidates.select("digest", col("set_id").alias("copy_id"))
    exact_edges = digests.join(sets, "digest").select("copy_id", "set_id")

    members = _assign_blocks(sets, tile_shingles)
    roots = connected_components(
        staged(exact_edges).union(
            _find_similarity_edges(_build_initial_tiles(members), sets, min_percent)
        )
    )
    oversized = members.filter(col("n_tiles") > 1)
    if not oversized.isEmpty():
        new_edges = _find_similarity_edges(
            _build_residual_tiles(oversized, roots, tile_shingles), sets, min_percent
        )
        roots = connected_components(roots.union(new_edges))
    with_roots = (
        profiles.select("row_key", "n_shingles")
        .distinct()
        .join(roots, doc_id == col("node"), "left")
    )
    return with_roots.select(
        "row_key", "n_shingles", coalesce("root", doc_id).alias("component_id")
    )


def _build_shingle_profiles(
    docs: DataFrame, shingle_words: int, min_percent: int, shard_bytes: int
) -> DataFrame:
    """Return each document's ``n_shingles`` and, if it can have a match, its ``shingles``, ``digest`` and ``prefix``.

    The prefix holds the document's rarest shingles, excluding those found in no other document. Its
    length is chosen so that a set containing none of them cannot reach the similarity threshold.
    """

    def extract_keys(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate(list(shingle_sets(shard, shingle_words)))
        return keys, np.zeros(len(keys), np.uint32)

    def build_profile(shingles: np.ndarray, doc_freqs: np.ndarray) -> tuple:
        prefix_length = len(shingles) * (100 - min_percent) // 100 + 1
        n_unique = np.count_nonzero(doc_freqs == 1)
        if not len(shingles) or n_unique >= prefix_length:
            return None, None, None
        prefix = shingles[np.argsort(doc_freqs, kind="stable")[n_unique:prefix_length]]
        return (
            hashlib.blake2b(shingles, digest_size=16).digest(),
            shingles.tobytes(),
            prefix.view(np.int64),
        )

    def profile_shard(shard: pa.Table, counts: CorpusCounts) -> pa.Table:
        sets = list(shingle_sets(shard, shingle_words))
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        doc_freqs = np.split(
            counts.look_up(np.concatenate(sets))[0], lengths_to_offsets(sizes)[1:-1]
        )
        types = {
            "digest": pa.binary(),
            "shingles": pa.binary(),
            "prefix": pa.list_(pa.int64()),
        }
        columns = map(
            pa.array,
            zip(*map(build_profile, sets, doc_freqs), strict=True),
            types.values(),
        )
        return pa.table(
            [shard["row_key"], sizes, *columns], ["row_key", "n_shingles", *types]
        )

    schema = f"row_key {ROW_KEY_TYPE}, n_shingles bigint, digest binary, shingles binary, prefix array<bigint>"
    return map_with_corpus_counts(
        docs, extract_keys, profile_shard, schema, shard_bytes
    )


def _assign_blocks(sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Return each ``block`` with its member sets and required ``n_tiles``. Any two similar sets share a block."""
    postings = sets.select("set_id", "n_shingles", explode("prefix").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("set_id").alias("block"), count("*").alias("n_sets")
    )
    shingle_blocks = staged(shingle_stats.filter(col("n_sets") > 1))
    members = staged(
        postings.join(shingle_blocks, "shingle")
        .select("block", "set_id", "n_shingles")
        .distinct()
    )
    tile_counts = members.groupBy("block").agg(
        _required_tile_count(tile_shingles).alias("n_tiles")
    )
    return members.join(
        staged(tile_counts.filter(col("n_tiles") > 1)), "block", "left"
    ).fillna({"n_tiles": 1})


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Use one tile per block, or hash-partition an oversized block twice so large near-duplicate groups connect."""
    n_tiles = col("n_tiles")
    salts = when(n_tiles > 1, lit([0, 1])).otherwise(lit([0]))
    tile = array(
        "block", col("cut").cast("bigint"), pmod(xxhash64("cut", "set_id"), n_tiles)
    ).alias("tile")
    labelled = members.withColumns({"label": col("set_id"), "is_probe": lit(True)})
    return labelled.withColumn("cut", explode(salts)).select(
        tile, "set_id", "label", "is_probe"
    )


def _build_residual_tiles(
    members: DataFrame, roots: DataFrame, tile_shingles: int
) -> DataFrame:
    """Build tiles that compare every set outside its block's largest component with all sets in the block.

    This covers every pair that the initial tiles separated and that could still merge two components.
    """
    with_roots = members.join(roots, col("set_id") == col("node"), "left")
    labelled = staged(
        with_roots.select(*members.columns, coalesce("root", "set_id").alias("label"))
    )
    label_counts = labelled.groupBy("block", "label").count()
    top_labels = staged(
        label_counts.groupBy("block").agg(
            max_by("label", struct("count", "label")).alias("core")
        )
    )
    probes = labelled.join(top_labels, "block").filter(col("label") != col("core"))
    tile_counts = staged(
        probes.groupBy("block").agg(
            _required_tile_count(tile_shingles).alias("n_stray_tiles")
        )
    )

    def to_tiles(
        df: DataFrame, partition_col: str, replica_col: str, is_probe: bool
    ) -> DataFrame:
        hashed = df.join(tile_counts, "block").withColumn(
            partition_col, pmod(xxhash64("set_id"), col(partition_col))
        )
        replicated = hashed.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        tile = array("block", "n_stray_tiles", "n_tiles").alias("tile")
        return replicated.select(
            tile, "set_id", "label", lit(is_probe).alias("is_probe")
        )

    return to_tiles(probes, "n_stray_tiles", "n_tiles", True).union(
        to_tiles(labelled, "n_tiles", "n_stray_tiles", False)
    )


def _required_tile_count(tile_shingles: int) -> Column:
    return ceil(F.sum(col("n_shingles") + _SET_OVERHEAD) / tile_shingles)


def _find_similarity_edges(
    tiles: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return spanning edges between the labels of similar sets in each tile: at most one per set, never all pairs."""

    def merge_labels(tile: pa.Table) -> pa.Table:
        tree = CountTree(
            [
                np.frombuffer(shingles, np.uint64)
                for shingles in tile["shingles"].to_pylist()
            ]
        )
        labels = tile["label"].to_numpy()
        merged = tree.connect(
            labels, np.flatnonzero(tile["is_probe"].to_numpy()), min_percent
        )
        return pa.table(
            {"label": labels[labels != merged], "merged_into": merged[labels != merged]}
        )

    with_shingles = tiles.join(sets.select("set_id", "shingles"), "set_id")
    return with_shingles.groupBy("tile").applyInArrow(
        merge_labels, "label bigint, merged_into bigint"
    )
