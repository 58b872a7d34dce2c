"""Vectorised helpers for tasks that process the bytes of many texts at once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowTexts = pa.Array | pa.ChunkedArray
ArrowRows = pa.Table | pa.RecordBatch

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_SLICE_BYTES = 1 << 17


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def small_slices(
    rows: ArrowRows, max_bytes: int = _SLICE_BYTES, max_rows: int = 4096
) -> Iterator[ArrowRows]:
    """Yield consecutive slices whose ``text`` fits in the CPU cache. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(rows["text"]).to_numpy())
    start = 0
    while start < len(rows):
        n_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right")
            - 1
            - start
        )
        length = min(max(int(n_within_limit), 1), max_rows)
        yield rows.slice(start, length)
        start += length


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated items with these lengths, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def text_bytes(texts: ArrowTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte of ``data`` and of ``padding`` trailing zero bytes."""
    padded = np.concatenate((data, np.zeros(padding + 8, np.uint8)))
    return np.ndarray((len(data) + padding,), "<u8", padded, strides=(1,))


def word_hashes(texts: ArrowTexts) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return a 64-bit hash per word and the offsets of each text's words."""
    data, offsets = text_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    # A word's hash is the sum over its eight-byte chunks, each mixed with its distance from the word's end.
    n_chunks = (ends - starts + 7) >> 3
    chunk_offsets = lengths_to_offsets(n_chunks)
    positions = np.repeat(starts - 8 * chunk_offsets[:-1], n_chunks) + 8 * np.arange(
        chunk_offsets[-1]
    )
    remaining_bytes = (np.repeat(ends, n_chunks) - positions).astype(np.uint64)
    chunks = sliding_uint64(data)[positions] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    prefix_sums = np.cumsum(mix64(chunks ^ (remaining_bytes * GOLDEN_RATIO_64)))[
        chunk_offsets[1:] - 1
    ]
    return np.diff(prefix_sums, prepend=np.uint64(0)), np.searchsorted(starts, offsets)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
