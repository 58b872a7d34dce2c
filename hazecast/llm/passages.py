"""Extract potentially duplicated passages, keyed so that identical windows fall into the same group.

A window's anchor is its minimizer: the minimum hash over its substrings of up to 24 bytes. Identical
windows share an anchor and adjacent windows usually do, so a text reduces to a short list of runs
with one anchor each. A run whose anchor is unique in the corpus cannot be a duplicate. Every other
anchor is assigned a grouping key, ``home``, which identifies a small region of one of the texts
containing it. Adjacent runs with the same grouping key are merged into a passage.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazecast.llm.corpus import ROW_KEY_TYPE
from hazecast.llm.hashing import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    run_starts,
    text_bytes,
)
from hazecast.llm.key_counts import CorpusCounts, map_with_corpus_counts

MAX_WINDOWS = 96

_REGION_BYTES = 64
_CHUNK_BYTES = 1 << 15


@dataclass(frozen=True)
class WindowRuns:
    """Keyed runs of consecutive windows whose byte offsets in a shard lie in ``[starts, ends)``."""

    text_nos: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray


def find_candidate_passages(
    docs: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return ``row_key``, ``start``, ``home`` and ``passage`` for candidates of at most ``MAX_WINDOWS`` windows.

    Every occurrence of a repeated ``window``-byte substring is in a passage, always with the same ``home``.
    """

    def extract_keys(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(shard["text"])
        runs = anchor_runs(data, offsets, window)
        doc_hashes = mix64(
            pc.struct_field(shard["row_key"], "doc_id").to_numpy().view(np.uint64)
        )
        regions = (runs.starts - offsets[runs.text_nos]) // _REGION_BYTES
        return runs.keys, doc_hashes.astype(np.uint32)[runs.text_nos] + regions.astype(
            np.uint32
        )

    def extract_passages(shard: pa.Table, counts: CorpusCounts) -> pa.Table:
        data, offsets = text_bytes(shard["text"])
        runs = anchor_runs(data, offsets, window)
        occurrences, group_keys = counts.look_up(runs.keys)
        is_repeated = occurrences > 1
        passages = _merge_and_split_runs(
            WindowRuns(
                runs.text_nos[is_repeated],
                runs.starts[is_repeated],
                runs.ends[is_repeated],
                group_keys[is_repeated],
            )
        )
        raw_bytes = data.tobytes()
        spans = zip(
            passages.starts.tolist(), (passages.ends + window - 1).tolist(), strict=True
        )
        return pa.table(
            {
                "row_key": shard["row_key"].take(passages.text_nos),
                "start": (passages.starts - offsets[passages.text_nos]).astype(
                    np.int32
                ),
                "home": passages.keys.view(np.int32),
                "passage": pa.array(
                    [raw_bytes[start:end] for start, end in spans], pa.binary()
                ),
            }
        )

    schema = f"row_key {ROW_KEY_TYPE}, start int, home int, passage binary"
    return map_with_corpus_counts(
        docs, extract_keys, extract_passages, schema, shard_bytes
    )


def anchor_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> WindowRuns:
    """Group windows into runs keyed by anchor, excluding windows that cross a text boundary."""
    boundaries, anchors = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_BYTES):
        chunk_anchors = _compute_anchors(
            data[chunk_start : chunk_start + _CHUNK_BYTES + window - 1], window
        )
        starts = run_starts(chunk_anchors)
        boundaries.append(chunk_start + starts)
        anchors.append(chunk_anchors[starts])
    boundaries, anchors = np.concatenate(boundaries), np.concatenate(anchors)
    # Merge runs that span a chunk boundary so they count as one occurrence.
    boundaries, anchors = (
        values[run_starts(anchors)] for values in (boundaries, anchors)
    )

    text_indices = np.flatnonzero(np.diff(offsets) >= window)
    range_starts = offsets[text_indices]
    range_ends = offsets[text_indices + 1] - window + 1
    first_runs = np.searchsorted(boundaries, range_starts, side="right") - 1
    parent_indices, run_indices = _expand_counts(
        np.searchsorted(boundaries, range_ends) - first_runs
    )
    run_indices += first_runs[parent_indices]
    starts = np.maximum(boundaries[run_indices], range_starts[parent_indices])
    ends = np.minimum(
        np.append(boundaries, len(data))[run_indices + 1], range_ends[parent_indices]
    )
    return WindowRuns(
        text_indices[parent_indices], starts, ends, mix64(anchors[run_indices])
    )


def _compute_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor (minimum substring hash) of every sliding window over ``data``."""
    substring_length = 8 * min(max(window // 16, 1), 3)
    words = sliding_uint64(data) * GOLDEN_RATIO_64
    n_hashes = len(data) - substring_length + 1
    hashes = words[:n_hashes]
    for shift in range(8, substring_length, 8):
        hashes = (hashes ^ (hashes >> 29)) * GOLDEN_RATIO_64 + words[
            shift : shift + n_hashes
        ]
    n_covered = 1
    while n_covered <= window - substring_length:
        step = min(n_covered, window - substring_length + 1 - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _merge_and_split_runs(runs: WindowRuns) -> WindowRuns:
    """Merge adjacent runs with the same key, then split them into segments of at most ``MAX_WINDOWS`` windows."""
    is_group_start = np.ones(len(runs.keys), bool)
    is_group_start[1:] = (runs.starts[1:] != runs.ends[:-1]) | (
        runs.keys[1:] != runs.keys[:-1]
    )
    group_starts = np.flatnonzero(is_group_start)
    ends = np.maximum.reduceat(runs.ends, group_starts)
    parent_indices, segment_indices = _expand_counts(
        -((runs.starts[group_starts] - ends) // MAX_WINDOWS)
    )
    first_runs = group_starts[parent_indices]
    starts = runs.starts[first_runs] + MAX_WINDOWS * segment_indices
    return WindowRuns(
        runs.text_nos[first_runs],
        starts,
        np.minimum(starts + MAX_WINDOWS, ends[parent_indices]),
        runs.keys[first_runs],
    )


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-parent item counts into each item's parent index and position within that parent."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(counts)[parent_indices],
    )
