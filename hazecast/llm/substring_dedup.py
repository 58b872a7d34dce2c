"""Exact substring deduplication: remove long substrings that also occur in an earlier document.

Candidate passages are partitioned into size-bounded collections so that identical windows are co-located.
Each task builds its collection's suffix array column by column. Identical windows form a run of adjacent
suffixes with a long enough common prefix, and only the occurrences in the run's earliest document are kept.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    get,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from hazecast.functions.building import let
from hazecast.llm.collection_bwt import MAX_TEXT_BYTES, suffix_array
from hazecast.llm.corpus import join_results, concat_binary, sanitized_text
from hazecast.llm.hashing import text_bytes
from hazecast.llm.key_counts import SHARD_BYTES
from hazecast.llm.passages import MAX_WINDOWS, find_candidate_passages
from hazecast.storage.scratch import leaves_only_result, get_shared_folder, staged

MIN_BYTES = 50
COLLECTION_BYTES = 1 << 20


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    collection_bytes: int = COLLECTION_BYTES,
    shard_bytes: int = SHARD_BYTES,
    work_dir: str | None = None,
) -> DataFrame:
    """Add ``removed``, each text's maximal duplicate UTF-8 byte ranges (``start``, ``end``), and the ``kept`` bytes.

    A byte is removed if it lies in a window of ``min_bytes`` bytes that also occurs in the original
    text of a document with a smaller id. A range may split a multi-byte character. Repeats within
    the same id are kept, and rows with a null id neither lose bytes nor cause removals. Null texts
    are treated as empty, long texts are never truncated, and no rows are dropped.
    ``collection_bytes`` and ``shard_bytes`` affect only memory use and speed. Temporary suffix array
    files are written under the URI ``work_dir``, which defaults to the cluster's shared folder.
    """
    if not 8 <= min_bytes <= MAX_TEXT_BYTES - MAX_WINDOWS + 1:
        raise ValueError(
            f"min_bytes must be from 8 to {MAX_TEXT_BYTES - MAX_WINDOWS + 1}"
        )
    runs = _find_runs_to_remove(
        docs,
        min_bytes,
        collection_bytes,
        shard_bytes,
        work_dir or get_shared_folder(docs.sparkSession),
    )
    joined, result_col = join_results(docs, runs)
    removed = coalesce(col(result_col).removed, array())

    def remove_runs(data: Column) -> Column:
        starts = array_prepend(removed["end"], 0)
        ends = array_append(removed["start"], length(data))
        return concat_binary(
            zip_with(
                starts, ends, lambda start, end: substring(data, start + 1, end - start)
            )
        )

    return joined.withColumns(
        {"removed": removed, "kept": let(sanitized_text().cast("binary"), remove_runs)}
    ).drop(result_col)


@leaves_only_result
def _find_runs_to_remove(
    docs: DataFrame, window: int, collection_bytes: int, shard_bytes: int, work_dir: str
) -> DataFrame:
    passages = staged(
        find_candidate_passages(docs, window, shard_bytes), release_shuffles=True
    )
    # Deduplicate passages so each enters a collection once, with its smallest doc_id as the owner.
    distinct_passages = passages.groupBy("home", "passage").agg(
        F.min("row_key.doc_id").alias("owner")
    )
    collections = _assign_collections(
        staged(distinct_passages, release_shuffles=True), collection_bytes
    )
    local_repeats = staged(
        _with_local_repeats(collections, window, work_dir), release_shuffles=True
    )

    full_span = array(_span(lit(0), length("passage")))
    spans = (
        when(col("row_key.doc_id") > col("owner"), full_span)
        .otherwise(col("repeats"))
        .alias("repeats")
    )
    matches = passages.join(local_repeats, "passage").select("row_key", "start", spans)
    salted_passages = local_repeats.filter("is_parted")
    if not salted_passages.isEmpty():
        matches = matches.union(
            passages.join(
                staged(_find_cross_collection_repeats(salted_passages, window)),
                "passage",
            ).select(*matches.columns)
        )

    exploded_spans = matches.select(
        "row_key", "start", explode("repeats").alias("span")
    )
    starts, ends = (
        sort_array(collect_list(col("start") + col("span")[field]))
        for field in ("start", "end")
    )
    span_bounds = exploded_spans.groupBy("row_key").agg(
        starts.alias("starts"), ends.alias("ends")
    )
    return span_bounds.select(
        "row_key", _merge_spans(col("starts"), col("ends")).alias("removed")
    )


def _assign_collections(passages: DataFrame, collection_bytes: int) -> DataFrame:
    """Add each passage's ``collection``. Oversized ``home`` keys are salted across several and flagged ``is_parted``."""
    n_parts = ceil(F.sum(length("passage")) / collection_bytes)
    n_collections = passages.agg(n_parts).first()[0] or 1
    skewed_keys = staged(
        passages.groupBy("home")
        .agg(n_parts.alias("n_parts"))
        .filter(col("n_parts") > 1)
    )
    salt = pmod(xxhash64("passage"), col("n_parts"))
    collection = pmod(xxhash64("home", salt), lit(n_collections)).alias("collection")
    is_salted = col("n_parts").isNotNull().alias("is_parted")
    return passages.join(skewed_keys, "home", "left").select(
        collection, "home", "passage", "owner", is_salted
    )


def _with_local_repeats(
    collections: DataFrame, window: int, work_dir: str
) -> DataFrame:
    """Add each passage's ``repeats``: spans whose windows also occur under a smaller ``owner`` in its collection."""

    def find_repeats(collection: pa.Table) -> pa.Table:
        data, offsets = text_bytes(
            pc.if_else(_has_multiple_owners(collection), collection["passage"], b"")
        )
        suffix_starts, lcp = suffix_array(data, offsets, work_dir)
        owners = np.repeat(collection["owner"].to_numpy(), np.diff(offsets))[
            suffix_starts
        ]
        group_starts = np.flatnonzero(lcp < window)
        is_repeat = np.zeros(len(data), bool)
        is_repeat[suffix_starts] = owners > np.repeat(
            np.minimum.reduceat(owners, group_starts),
            np.diff(group_starts, append=len(suffix_starts)),
        )

        starts, ends = (
            np.flatnonzero(np.diff(is_repeat, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        list_offsets = np.searchsorted(starts, offsets)
        passage_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
        span_bounds = [
            (bound - passage_starts).astype(np.int32)
            for bound in (starts, ends + window - 1)
        ]
        repeats = pa.ListArray.from_arrays(
            list_offsets, pa.StructArray.from_arrays(span_bounds, ["start", "end"])
        )
        return collection.drop_columns(["collection", "home"]).append_column(
            "repeats", repeats
        )

    schema = "passage binary, owner bigint, is_parted boolean, repeats array<struct<start: int, end: int>>"
    return collections.groupBy("collection").applyInArrow(find_repeats, schema)


def _has_multiple_owners(collection: pa.Table) -> pa.ChunkedArray:
    """Flag passages whose ``home`` key has multiple owners. Identical windows share a key, so only these have repeats."""
    owner_ranges = collection.group_by("home", use_threads=False).aggregate(
        [("owner", "min"), ("owner", "max")]
    )
    return pc.is_in(
        collection["home"],
        owner_ranges["home"].filter(
            pc.less(owner_ranges["owner_min"], owner_ranges["owner_max"])
        ),
    )


def _find_cross_collection_repeats(
    salted_passages: DataFrame, window: int
) -> DataFrame:
    """Find the remaining ``repeats`` of salted keys: windows that occur first in their collection but not globally."""

    def is_first_in_collection(offset: Column) -> Column:
        return ~exists(
            "repeats", lambda span: offset.between(span.start, span.end - window)
        )

    offsets = F.filter(
        sequence(lit(0), length("passage") - window), is_first_in_collection
    )
    windows = salted_passages.select(
        "passage", "owner", explode(offsets).alias("offset")
    )
    windows = windows.withColumn(
        "window", substring("passage", col("offset") + 1, window)
    )
    owner_ranges = windows.groupBy("window").agg(
        F.min("owner").alias("first"), F.max("owner").alias("last")
    )
    shared_windows = staged(owner_ranges.filter(col("first") < col("last")))
    duplicates = windows.join(shared_windows, "window").filter(
        col("owner") > col("first")
    )
    return duplicates.groupBy("passage").agg(
        collect_list(_span(col("offset"), col("offset") + window)).alias("repeats")
    )


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans. ``starts`` and ``ends`` must each be sorted in ascending order."""
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    return zip_with(merged_starts, merged_ends, _span)


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))
