"""Suffix array construction for a collection of short texts, column by column with sequential file I/O.

Columns are processed from last to first. For every text that is long enough, each step inserts the
suffix starting at that column into the Burrows-Wheeler transform (BWT) of the suffixes inserted so
far. Short texts are therefore added late, and their cells are not copied through steps that insert
nothing for them.

The BWT and the longest common prefix (LCP) lengths of adjacent suffixes are stored in a file. Each
step reads that file once, sequentially, while writing the next one, and computes the next insert
positions in the same pass. See Bauer, Cox, Rosone and Sciortino, "Lightweight LCP Construction for
Next-Generation Sequencing Datasets".

Each cell of the file is 16 bits. The high byte is the suffix's LCP with the previous suffix, and the
low byte is the symbol that precedes the suffix in its text.
"""

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np

from hazecast.llm.hashing import lengths_to_offsets
from hazecast.llm.tasks import open_store

MAX_TEXT_BYTES = 255
BLOCK_CELLS = 1 << 17

# Sentinel that precedes the first byte of a text. This byte never occurs in valid UTF-8.
_START_SYMBOL = 0xFF
_SYMBOLS = np.arange(256, dtype=np.uint8)
_NO_TEXT_ID = -1


@dataclass(frozen=True)
class BwtUpdates:
    """Ascending ``rows`` to write in the next file, their LCPs (``common``) and the inserts' text ids (``texts``)."""

    rows: np.ndarray
    common: np.ndarray
    texts: np.ndarray


def suffix_array(
    data: np.ndarray, offsets: np.ndarray, work_dir: str, block_cells: int = BLOCK_CELLS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions in ``data`` of all non-empty suffixes, in sorted order, and the LCP array.

    Suffixes do not cross text boundaries, and ties are broken by text order. Intermediate files are
    written to a new directory under the URI ``work_dir``, which is deleted afterwards.
    """
    lengths = np.diff(offsets)
    n_texts = len(offsets) - 1
    if lengths.max() > MAX_TEXT_BYTES:
        raise ValueError(f"texts must be cut to {MAX_TEXT_BYTES} bytes")
    scanner, n_cells = _BwtScanner(), 0
    with _Files(work_dir) as files:
        for column in range(lengths.max(), -1, -1):
            active_ids = np.flatnonzero(lengths >= column)
            updates = scanner.changes(
                active_ids, np.flatnonzero(lengths[active_ids] == column)
            )
            is_new = updates.texts != _NO_TEXT_ID
            new_rows, ids = updates.rows[is_new], updates.texts[is_new]
            symbols = (
                data[offsets[ids] + column - 1]
                if column
                else np.full(len(ids), _START_SYMBOL, np.uint8)
            )
            n_cells += len(ids)
            scanner = _BwtScanner()
            with files.rewritten() as (reader, writer):
                for start in range(0, n_cells, block_cells):
                    size = min(block_cells, n_cells - start)
                    insert_slice = slice(
                        *np.searchsorted(new_rows, (start, start + size))
                    )
                    update_slice = slice(
                        *np.searchsorted(updates.rows, (start, start + size))
                    )
                    insert_idx, update_idx = (
                        new_rows[insert_slice] - start,
                        updates.rows[update_slice] - start,
                    )

                    cells, is_old = np.empty(size, np.uint16), np.ones(size, bool)
                    is_old[insert_idx] = False
                    cells[is_old] = np.frombuffer(
                        reader.read(2 * (size - len(insert_idx))), np.uint16
                    )
                    cells[insert_idx] = symbols[insert_slice]
                    cells[update_idx] = (
                        cells[update_idx] & 0xFF | updates.common[update_slice] << 8
                    )
                    writer.write(cells.data)
                    scanner.read(cells, is_old, insert_idx, ids[insert_slice])
        with files.current() as final_file:
            cells = np.frombuffer(final_file.read(2 * n_cells), np.uint16)
    return (
        _recover_suffix_array(cells.astype(np.uint8), offsets)[n_texts:],
        (cells >> 8)[n_texts:],
    )


class _BwtScanner:
    """Computes the next step's updates from the blocks of a file, keeping constant state per symbol.

    By the LF mapping, the n-th occurrence of a symbol corresponds to the n-th suffix that starts with
    it. That suffix's LCP is one more than the minimum LCP since the symbol's previous occurrence.
    """

    def __init__(self) -> None:
        self.occurrences = np.zeros(256, np.int64)
        self.least_since = np.full(256, -1, np.int16)
        self.found = [
            tuple(
                np.empty(0, dtype) for dtype in (np.uint8, np.int64, np.int16, np.int32)
            )
        ]

    def read(
        self,
        cells: np.ndarray,
        is_old: np.ndarray,
        insert_idx: np.ndarray,
        text_ids: np.ndarray,
    ) -> None:
        """Process one block, whose new suffixes are at ``insert_idx`` and belong to ``text_ids``."""
        symbols = cells.astype(np.uint8)
        order = np.argsort(symbols, kind="stable")
        bounds = np.searchsorted(symbols, _SYMBOLS, sorter=order)
        present = np.flatnonzero(np.diff(bounds))

        # An insert also changes the LCP of the symbol's next occurrence, which may be the first in the next block.
        is_new = ~is_old.take(order[: bounds[_START_SYMBOL]])
        is_affected = is_new.copy()
        is_affected[1:] |= is_new[:-1]
        is_affected[bounds[present]] = True
        affected = np.flatnonzero(is_affected)
        rows = order[affected]
        row_symbols = symbols[rows]
        is_first = affected == bounds[row_symbols]

        gap_starts = np.where(is_first, 0, order[affected - 1] + 1)
        tail_starts = order[bounds[present + 1] - 1] + 1
        ends = np.concatenate((rows + 1, np.full(len(present), len(cells) + 1)))
        min_lcp, tails = np.split(
            _range_min_lcp(cells, np.concatenate((gap_starts, tail_starts)), ends),
            [len(rows)],
        )
        min_lcp[is_first] = np.minimum(min_lcp[is_first], self.least_since[present])

        id_by_row = np.empty(len(cells), np.int32)
        id_by_row[insert_idx] = text_ids
        ranks = self.occurrences[row_symbols] + affected - bounds[row_symbols]
        self.found.append(
            (
                row_symbols,
                ranks,
                min_lcp + 1,
                np.where(is_new[affected], id_by_row[rows], _NO_TEXT_ID),
            )
        )
        self.occurrences[:_START_SYMBOL] += np.diff(bounds)
        np.minimum(self.least_since, int(cells.min() >> 8), out=self.least_since)
        self.least_since[present] = tails

    def changes(self, active_ids: np.ndarray, new_rows: np.ndarray) -> BwtUpdates:
        """Return the inserts and LCP updates for the next step.

        The first rows are the empty suffixes of the texts in ``active_ids``; those at ``new_rows`` are inserts.
        """
        symbols, ranks, lcp, text_ids = map(
            np.concatenate, zip(*self.found, strict=True)
        )
        order = np.argsort(symbols, kind="stable")
        rows = len(active_ids) + lengths_to_offsets(self.occurrences)[symbols] + ranks
        return BwtUpdates(
            np.concatenate((new_rows, rows[order])),
            np.concatenate(
                (np.zeros(len(new_rows), np.uint16), lcp[order].astype(np.uint16))
            ),
            np.concatenate((active_ids[new_rows], text_ids[order])),
        )


def _range_min_lcp(
    cells: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum LCP in each range of cells. The cell just past the block counts as the maximum value."""
    # Sort descending so that reduceat does no work on the gaps between ranges.
    order = np.argsort(-starts)
    bounds = np.column_stack((starts[order], ends[order])).ravel()
    min_lcp = np.empty(len(starts), np.int16)
    min_lcp[order] = (
        np.minimum.reduceat(np.append(cells, np.uint16([0xFFFF, 0xFFFF])), bounds)[::2]
        >> 8
    )
    return min_lcp


def _recover_suffix_array(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each row's suffix start position by following the final BWT's LF mapping backwards through each text."""
    n_texts = len(offsets) - 1
    lf_mapping = np.empty(len(symbols), np.int32)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(
        n_texts, n_texts + len(symbols), dtype=np.int32
    )
    starts = np.empty(len(symbols), np.int32)
    rows, positions = np.arange(n_texts), offsets[1:]
    while len(rows):
        starts[rows] = positions
        has_previous = symbols[rows] != _START_SYMBOL
        rows = lf_mapping[rows[has_previous]]
        positions = positions[has_previous] - 1
    return starts


class _Files:
    """Manages the numbered intermediate files of one build in a dedicated temporary directory."""

    def __init__(self, work_dir: str) -> None:
        self.store, parent = open_store(work_dir)
        self.folder = f"{parent}/{uuid.uuid4().hex}"
        self.n_written = 0

    def __enter__(self) -> "_Files":
        self.store.create_dir(self.folder)
        return self

    def __exit__(self, *_: object) -> None:
        self.store.delete_dir(self.folder)

    def current(self) -> io.RawIOBase:
        """Open the latest file for reading, or return an empty stream if none has been written yet."""
        return (
            self.store.open_input_stream(f"{self.folder}/{self.n_written}")
            if self.n_written
            else io.BytesIO()
        )

    @contextmanager
    def rewritten(self) -> Iterator[tuple[io.RawIOBase, io.RawIOBase]]:
        """Yield a reader for the latest file and a writer for the next one, which replaces it on exit."""
        with self.current() as reader, self.store.open_output_stream(
            f"{self.folder}/{self.n_written + 1}"
        ) as writer:
            yield reader, writer
        if self.n_written:
            self.store.delete_file(f"{self.folder}/{self.n_written}")
        self.n_written += 1
