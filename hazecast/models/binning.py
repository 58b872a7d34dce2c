"""Quantile binning for tree models: learn split thresholds and encode each numeric predictor as a one-byte bin."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.domain import LABEL, NUMERIC_PREDICTORS
from hazecast.models.encoding import SLOT_COLUMNS, stack_columns
from hazecast.models.packing import unpack_rows
from hazecast.storage.scratch import checkpoint_eagerly

N_BINS = 32

# Values with the same sign, exponent and top ten mantissa bits share a bucket, which bounds the histogram size.
_IGNORED_BITS = 42
_BATCHES_PER_BLOCK = 16
_BLOCK_TYPES = {
    "bins": "uint8",
    "slots": "int32",
    "labels": "uint8",
    "places": "uint64",
}


@dataclass(frozen=True)
class BinnedRows:
    """Checkpointed blocks of training rows and their bin thresholds, reusable across tree shapes and weights."""

    thresholds: Sequence[np.ndarray]
    blocks: DataFrame

    @classmethod
    def of(cls, packed: DataFrame) -> "BinnedRows":
        """Bin packed training rows in two passes over the data."""
        thresholds = learn_thresholds(packed)
        return cls(thresholds, checkpoint_eagerly(pack_blocks(packed, thresholds)))


def learn_thresholds(packed: DataFrame) -> list[np.ndarray]:
    """Return each numeric predictor's ascending thresholds, which define at most ``N_BINS`` bins of similar row count."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batched(unpack_rows(batches), _BATCHES_PER_BLOCK):
            for slot, column in enumerate(
                pa.Table.from_batches(group).select(NUMERIC_PREDICTORS).columns
            ):
                values = np.sort(column.to_numpy() + 0.0)
                buckets = values.view(np.int64) >> _IGNORED_BITS
                starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
                ends = np.append(starts[1:], len(values))
                bucket_stats = (
                    np.full(len(starts), slot),
                    buckets[starts],
                    values[starts],
                    values[ends - 1],
                    ends - starts,
                )
                yield pa.record_batch(
                    list(bucket_stats), ["slot", "bucket", "low", "high", "n"]
                )

    schema = "slot bigint, bucket bigint, low double, high double, n bigint"
    buckets = packed.mapInArrow(build_histograms, schema).groupBy("slot", "bucket")
    histograms = buckets.agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")
    )
    slots, *stats = stack_columns(
        histograms.toArrow().sort_by("low"), ("slot", "low", "high", "n")
    )
    return [
        _compute_bin_edges(*(stat[slots == slot] for stat in stats))
        for slot in range(len(NUMERIC_PREDICTORS))
    ]


def _compute_bin_edges(
    lows: np.ndarray, highs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    midpoints = highs[:-1] / 2 + lows[1:] / 2
    if len(midpoints) < N_BINS:
        return midpoints
    cumulative_counts = np.cumsum(counts[:-1])
    target_counts = np.arange(1, N_BINS) * counts.sum() / N_BINS
    return midpoints[
        np.unique(
            np.interp(target_counts, cumulative_counts, np.arange(len(midpoints)))
            .round()
            .astype(int)
        )
    ]


def pack_blocks(packed: DataFrame, thresholds: Sequence[np.ndarray]) -> DataFrame:
    """Bin the training rows and pack them into binary blocks, so later passes avoid per-row conversion."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batched(unpack_rows(batches), _BATCHES_PER_BLOCK):
            table = pa.Table.from_batches(group)
            columns = zip(thresholds, NUMERIC_PREDICTORS, strict=True)
            bins = np.stack(
                [
                    np.searchsorted(bin_edges, table[name].to_numpy()).astype(np.uint8)
                    for bin_edges, name in columns
                ]
            )
            arrays = (
                bins,
                stack_columns(table, SLOT_COLUMNS),
                table[LABEL].to_numpy(),
                table["place"].to_numpy(),
            )
            fields = zip(_BLOCK_TYPES.items(), arrays, strict=True)
            yield pa.record_batch(
                {
                    name: [array.astype(dtype).tobytes()]
                    for (name, dtype), array in fields
                }
            )

    return packed.mapInArrow(
        pack_batches, ", ".join(f"{name} binary" for name in _BLOCK_TYPES)
    )


def unpack_block(batch: pa.RecordBatch, block_idx: int) -> tuple[np.ndarray, ...]:
    """Decode a block into its ``bins`` and indicator ``slots`` (one row per predictor), ``labels`` and ``places``."""
    bins, slots, labels, places = (
        np.frombuffer(batch[name][block_idx].as_py(), dtype)
        for name, dtype in _BLOCK_TYPES.items()
    )
    return bins.reshape(-1, len(labels)), slots.reshape(-1, len(labels)), labels, places
