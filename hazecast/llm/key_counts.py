"""Corpus-wide counts of hashed keys, made available to every shard of the corpus.

A text has one key per word or per few bytes, which is too many to shuffle as rows. Instead, each
shard pre-aggregates its keys and packs them into one row per bucket. Each bucket sums the counts
and returns only the keys that occur more than once. Even a hot key therefore costs just one entry
per shard.

Only 32 bits of each key are shuffled along with its bucket number, so about one key in 7,000
collides with another. Equal keys always get equal results, and counts are never underestimated.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from hazecast.llm.corpus import row_key, sanitized_text
from hazecast.llm.hashing import run_starts, text_bytes
from hazecast.llm.tasks import release_memory
from hazecast.storage.scratch import staged

SHARD_BYTES = 4 << 20

_ROW_BYTES = 32
_PACKED_SCHEMA = "shard int, bucket int, keys binary, counts binary, tags binary"


@dataclass(frozen=True)
class CorpusCounts:
    """Corpus-wide counts and minimum tags for the repeated keys of one shard."""

    n_buckets: int
    slots: np.ndarray
    counts: np.ndarray
    tags: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's corpus-wide count and, if it occurs more than once, its minimum tag."""
        indices = (
            pc.index_in(_slots(keys, self.n_buckets), pa.array(self.slots))
            .fill_null(-1)
            .to_numpy()
        )
        return (
            np.append(self.counts, np.uint32(1))[indices],
            np.append(self.tags, np.uint32(0))[indices],
        )


def map_with_corpus_counts(
    docs: DataFrame,
    key_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    map_fn: Callable[[pa.Table, CorpusCounts], pa.Table],
    schema: str,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Apply ``map_fn`` to each shard, a table of the ``row_key`` and ``text`` of documents with a non-null id.

    ``key_fn`` returns a shard's uniformly distributed 64-bit keys and a 32-bit tag per occurrence. Both
    functions reuse a single shuffle of the texts, which spreads duplicate texts across shards by id.
    Rows with the same id and text may be deduplicated, but appear at least once.
    """
    texts, total_bytes = _prepare_shard_input(docs, shard_bytes)
    n_shards = max(math.ceil(total_bytes / shard_bytes), 1)

    def count_keys(shard: pa.Table) -> pa.Table:
        release_memory()
        keys, tags = key_fn(shard)
        slots = _slots(keys, n_shards)
        order = np.argsort(slots)
        slots = slots[order]
        starts = run_starts(slots)
        entries = (
            slots[starts],
            np.diff(starts, append=len(slots)),
            np.minimum.reduceat(tags[order], starts),
        )
        buckets, packed = _pack(slots[starts] >> 32, *entries)
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(buckets)),
                "bucket": buckets,
                **packed,
            }
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        shard_ids, keys, counts, tags = _unpack(bucket, "shard")
        order = np.argsort(keys)
        starts = run_starts(keys[order])
        shards_per_key = np.diff(starts, append=len(keys))
        totals = np.minimum(
            np.add.reduceat(counts[order], starts, dtype=np.int64), 2**32 - 1
        )
        counts[order] = np.repeat(totals, shards_per_key)
        tags[order] = np.repeat(
            np.minimum.reduceat(tags[order], starts), shards_per_key
        )
        is_repeated = counts > 1
        shards, packed = _pack(
            shard_ids[is_repeated],
            keys[is_repeated],
            counts[is_repeated],
            tags[is_repeated],
        )
        return pa.table(
            {
                "shard": shards,
                "bucket": pa.repeat(bucket["bucket"][0], len(shards)),
                **packed,
            }
        )

    def map_shard(shard: pa.Table, packed_counts: pa.Table) -> pa.Table:
        buckets, keys, counts, tags = _unpack(packed_counts, "bucket")
        return map_fn(
            shard,
            CorpusCounts(
                n_shards, buckets.astype(np.uint64) << 32 | keys, counts, tags
            ),
        )

    shards = texts.withColumn(
        "shard", pmod(xxhash64("row_key"), lit(n_shards)).cast("int")
    ).groupBy("shard")
    summed = (
        shards.applyInArrow(count_keys, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(sum_counts, _PACKED_SCHEMA)
    )
    return shards.cogroup(summed.groupBy("shard")).applyInArrow(map_shard, schema)


def _prepare_shard_input(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return the ``row_key`` and ``text`` of documents with a non-null id, and their total size in bytes.

    Identical rows always hash to the same shard, so they are deduplicated if they would overflow it.
    """
    texts = docs.filter(col("doc_id").isNotNull()).select(
        row_key(), sanitized_text().alias("text")
    )
    row_bytes = octet_length("text") + _ROW_BYTES
    sizes = texts.groupBy("row_key").agg(
        F.max(row_bytes).alias("once"), F.sum(row_bytes).alias("in_all")
    )
    is_skewed = col("in_all") - col("once") > shard_bytes
    retained_bytes = when(is_skewed, col("once")).otherwise(col("in_all"))
    total_bytes, n_skewed = sizes.agg(
        zeroifnull(F.sum(retained_bytes)), count_if(is_skewed)
    ).first()
    if n_skewed:
        skewed_keys = staged(sizes.filter(is_skewed).select("row_key"))
        deduped = texts.join(skewed_keys, "row_key", "left_semi").distinct()
        texts = texts.join(skewed_keys, "row_key", "left_anti").union(deduped)
    return texts, total_bytes


def _slots(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace each key's high 32 bits with its bucket number, keeping the low 32 bits."""
    return ((keys >> 32) * np.uint64(n_buckets) & np.uint64(0xFFFFFFFF00000000)) | (
        keys & np.uint64(0xFFFFFFFF)
    )


def _pack(
    addresses: np.ndarray, *columns: np.ndarray
) -> tuple[pa.Array, dict[str, pa.Array]]:
    """Pack each run of entries with the same address (a shard or bucket id) into one row of binary columns."""
    starts = run_starts(addresses)
    offsets = pa.py_buffer((4 * np.append(starts, len(addresses))).astype(np.int32))
    packed = (
        pa.Array.from_buffers(
            pa.binary(),
            len(starts),
            [None, offsets, pa.py_buffer(column.astype("<u4"))],
        )
        for column in columns
    )
    return pa.array(addresses[starts].astype(np.int32)), dict(
        zip(("keys", "counts", "tags"), packed, strict=True)
    )


def _unpack(rows: pa.Table, address: str) -> list[np.ndarray]:
    columns = [text_bytes(rows[name]) for name in ("keys", "counts", "tags")]
    addresses = np.repeat(rows[address].to_numpy(), np.diff(columns[0][1]) // 4)
    return [addresses, *(data.copy().view("<u4") for data, _ in columns)]
