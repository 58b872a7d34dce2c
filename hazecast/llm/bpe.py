"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

``aggregate`` applies merges to a word's bytes in rank order, looking up pairs in a literal rank map.
Frequent words are encoded once and stored in a size-bounded lookup table (the lexicon) that every task
reads from shared storage. Rare words are encoded inline, so neither texts nor tokens are ever
shuffled. Python is only used to split texts into words and look them up in the lexicon.
"""

import base64
import json
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    crc32,
    desc,
    flatten,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftleft,
    size,
    struct,
    substring,
    transform,
    when,
)

from hazecast.functions.building import ColumnOrName, as_column, let
from hazecast.llm.corpus import sanitized_text
from hazecast.llm.hashing import small_slices
from hazecast.llm.tasks import (
    BATCH_BYTES,
    open_store,
    configure_arrow_batch_size,
    release_memory,
)
from hazecast.llm.word_split import split_words
from hazecast.session import get_shuffle_partitions
from hazecast.storage.scratch import leaves_only_result, staged

MAX_LEXICON_WORDS = 1_000_000

# Maximum word length in the lexicon. An entry, including its ids, takes at most 170 bytes and typically 40.
_LEXICON_WORD_BYTES = 32
_LEXICON_FILES = 16
_BLOCK_BYTES = 2 * BATCH_BYTES
# Spark map lookups are linear scans, so the rank map is bucketed by CRC32 into an array of small maps.
_RANK_BUCKETS = 1 << 14
_WINDOW_BYTES = 128
_OVERLAP_TOKENS = 8
_NO_RANK = 1 << 30
_PRINTED_FIELDS = 12

type Lookup = Callable[[Column], Column]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary that maps each token to its rank, which is also its token id."""

    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        entries = (line.split() for line in Path(path).read_bytes().splitlines())
        return cls(
            {
                base64.b64decode(entry[0]): int(entry[1])
                for entry in entries
                if len(entry) == 2
            }
        )

    @cached_property
    def _rank_map(self) -> Column:
        buckets = [{} for _ in range(_RANK_BUCKETS)]
        for token, rank in self.ranks.items():
            if token:
                buckets[zlib.crc32(token) % _RANK_BUCKETS][token.hex().upper()] = rank
        return _large_literal(buckets, "array<map<string, int>>")

    def encode_word(self, word: Column) -> Column:
        """Encode a binary word as token ids: a single id if it is in the vocabulary, otherwise by BPE merges."""

        def encode(word_bytes: Column, rank_map: Column) -> Column:
            def get_rank(piece: Column) -> Column:
                return let(
                    piece,
                    lambda key: rank_map[crc32(key).bitwiseAND(_RANK_BUCKETS - 1)][
                        F.hex(key)
                    ],
                )

            exact_match_ids = let(
                get_rank(word_bytes), lambda rank: when(rank.isNotNull(), array(rank))
            )
            windowed = when(
                length(word_bytes) > 2 * _WINDOW_BYTES,
                _merge_byte_pairs_windowed(word_bytes, get_rank),
            )
            boundaries = coalesce(
                windowed,
                _merge_byte_pairs(word_bytes, lit(0), length(word_bytes), get_rank),
            )
            return coalesce(
                exact_match_ids,
                let(
                    boundaries,
                    lambda offsets: _lookup_token_ids(word_bytes, offsets, get_rank),
                ),
            )

        return _with_literal(word, self._rank_map, encode)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of token ids to bytes. Null input returns null, and unknown ids are skipped."""
        return _decode_ids(ids, {rank: token for token, rank in self.ranks.items()})

    def packed(self, ids: ColumnOrName) -> Column:
        """Pack token ids as little-endian uint32 values, the format that trainers read."""
        return _decode_ids(
            ids, {rank: rank.to_bytes(4, "little") for rank in self.ranks.values()}
        )


def with_token_ids(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_words: int = MAX_LEXICON_WORDS
) -> DataFrame:
    """Add a ``token_ids`` column that encodes each full text. On rank ties, the leftmost pair merges first.

    Null and empty texts produce no ids, words and texts may be any length, and there are no special tokens.
    All rows are preserved, including those with a null or duplicate id. ``lexicon_words`` only affects performance.
    """
    configure_arrow_batch_size(docs.sparkSession)
    lexicon_files = frequent_words(docs, vocabulary, lexicon_words).inputFiles()

    @arrow_udf("array<struct<rare_word: binary, known_ids: array<int>>>")
    def look_up_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = _read_lexicon(lexicon_files)
        for texts in batches:
            release_memory()
            blocks = small_slices(pa.table({"text": texts}), _BLOCK_BYTES, len(texts))
            yield from (
                _lookup_lexicon_segments(split_words(block), lexicon)
                for block in blocks
            )

    def encode_segment(segment: Column) -> Column:
        combined_ids = concat(
            vocabulary.encode_word(segment.rare_word), segment.known_ids
        )
        return when(segment.rare_word.isNull(), segment.known_ids).otherwise(
            combined_ids
        )

    return docs.withColumn(
        "token_ids", flatten(transform(look_up_words(sanitized_text()), encode_segment))
    )


@leaves_only_result
def frequent_words(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int
) -> DataFrame:
    """Return ``word`` and ``ids`` for up to ``max_words`` of the most frequent words that occur more than once."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in small_slices(batch, _BLOCK_BYTES, len(batch)):
                yield pa.record_batch(
                    split_words(block).flatten().value_counts().flatten(), ["word", "n"]
                )

    words_df = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_words, "word binary, n bigint"
    )
    counts_df = (
        words_df.filter(length("word") <= _LEXICON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    repeated_df = staged(counts_df.filter(col("n") > 1), release_shuffles=True)
    histogram = (
        repeated_df.groupBy("n")
        .agg(count("*").alias("n_words"))
        .orderBy(desc("n"))
        .take(max_words)
    )
    n_top_bins = sum(
        total <= max_words for total in accumulate(row.n_words for row in histogram)
    )
    frequent_df = repeated_df.filter(
        col("n") >= histogram[n_top_bins - 1].n if n_top_bins else lit(False)
    )
    repartitioned_df = frequent_df.repartition(
        min(get_shuffle_partitions(docs.sparkSession), _LEXICON_FILES)
    )
    return repartitioned_df.select(
        "word", vocabulary.encode_word(col("word")).alias("ids")
    )


def _read_lexicon(files: list[str]) -> pa.Table:
    tables = (
        pq.ParquetFile(path, filesystem=fs).read(use_threads=False)
        for fs, path in map(open_store, files)
    )
    return pa.concat_tables(tables).combine_chunks()


def _lookup_lexicon_segments(texts: pa.ListArray, lexicon: pa.Table) -> pa.ListArray:
    """Group each text's words into segments: an optional rare word, then the ids of a run of lexicon words."""
    words = texts.flatten()
    dict_encoded = words.dictionary_encode()
    dict_indices = (
        pc.index_in(lexicon["word"], dict_encoded.dictionary).fill_null(-1).to_numpy()
    )
    lexicon_indices = np.full(len(dict_encoded.dictionary) + 1, -1, np.int32)
    lexicon_indices[dict_indices] = np.arange(len(dict_indices))
    distinct_word_ids = (
        lexicon["ids"]
        .take(pa.array(lexicon_indices[:-1], mask=lexicon_indices[:-1] < 0))
        .combine_chunks()
    )
    ids = distinct_word_ids.take(dict_encoded.indices)
    is_rare = lexicon_indices.take(dict_encoded.indices.to_numpy()) < 0

    is_boundary = np.append(is_rare, True)
    is_boundary[texts.offsets.to_numpy()] = True
    boundaries = np.flatnonzero(is_boundary)
    rare_words = words.take(pa.array(boundaries[:-1], mask=~is_rare[boundaries[:-1]]))
    known_ids = pa.ListArray.from_arrays(ids.offsets.take(boundaries), ids.values)
    segments = pa.StructArray.from_arrays(
        [rare_words, known_ids], ["rare_word", "known_ids"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, texts.offsets.to_numpy()), segments
    )


def _decode_ids(ids: ColumnOrName, bytes_by_id: Mapping[int, bytes]) -> Column:
    """Map each id to its bytes and concatenate them. The casts to and from string preserve all bytes."""
    encoded = [
        base64.b64encode(bytes_by_id.get(rank, b"")).decode()
        for rank in range(max(bytes_by_id) + 1)
    ]
    lookup_table = _large_literal(encoded, "array<binary>").cast("array<string>")
    pieces = _with_literal(
        as_column(ids),
        lookup_table,
        lambda token_ids, table: transform(token_ids, lambda x: get(table, x)),
    )
    return array_join(pieces, "").cast("binary")


def _large_literal(value: list, data_type: str) -> Column:
    """Pass a large constant as a single JSON string, which the optimizer constant-folds into a literal."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def _with_literal(
    value: Column, literal: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Return ``body(value, literal)`` while keeping the literal out of query plan strings.

    Spark regenerates, logs and retains the plan string at every adaptive query execution (AQE) step,
    which costs megabytes each time for a vocabulary. Only the first fields of a struct are printed,
    so the literal is placed after padding fields.
    """
    fields = [
        value.alias("value"),
        *[lit(0)] * _PRINTED_FIELDS,
        literal.alias("literal"),
    ]
    return let(struct(*fields), lambda bound: body(bound["value"], bound["literal"]))


def _merge_byte_pairs(
    word_bytes: Column, start_offset: Column, end_offset: Column, get_rank: Lookup
) -> Column:
    """Apply all BPE merges from ``start_offset`` to ``end_offset`` and return the token boundary offsets.

    Each part is packed into a bigint: the rank of its merge with the next part in the high bits, and
    its offset in the low bits. The minimum is therefore the next merge, which only updates that part
    and the previous one. An empty sentinel part at each end avoids special cases at the edges.
    """

    def pack_part(start: Column, pair_end: Column) -> Column:
        rank = coalesce(
            get_rank(substring(word_bytes, start + 1, pair_end - start)), lit(_NO_RANK)
        )
        return shiftleft(rank.cast("bigint"), 32) + start

    def unpack_offset(part: Column) -> Column:
        return part.bitwiseAND(0xFFFFFFFF).cast("int")

    def merge_best_pair(parts: Column, _: Column) -> Column:
        def merge_at(right_index: Column) -> Column:
            def get_start(shift: int) -> Column:
                return unpack_offset(get(parts, right_index + shift))

            updated = array(
                pack_part(get_start(-2), get_start(1)),
                pack_part(get_start(-1), get_start(2)),
            )
            merged = concat(
                F.slice(parts, 1, right_index - 2),
                updated,
                F.slice(parts, right_index + 2, size(parts)),
            )
            return when(parts[right_index - 1] < _NO_RANK << 32, merged).otherwise(
                parts
            )

        return let(array_position(parts, array_min(parts)).cast("int"), merge_at)

    byte_parts = transform(
        sequence(start_offset, end_offset),
        lambda start: pack_part(start, when(start + 2 <= end_offset, start + 2)),
    )
    parts = concat(array(lit(_NO_RANK << 32) + end_offset), byte_parts)
    iterations = array_repeat(lit(0), end_offset - start_offset - 1)
    return aggregate(
        iterations,
        parts,
        merge_best_pair,
        lambda acc: transform(F.slice(acc, 2, size(acc)), unpack_offset),
    )


def _merge_byte_pairs_windowed(word_bytes: Column, get_rank: Lookup) -> Column:
    """Compute token boundaries for a long word in overlapping windows, or null if they cannot be verified.

    A token sequence is a word's encoding if and only if every adjacent pair is the encoding of its own
    bytes. Each window therefore re-merges the last few tokens of the previous one, and the result is
    verified if the first of those tokens is unchanged.
    """

    def merge_next_window(boundaries: Column, window_start: Column) -> Column:
        n_finalized = greatest(size(boundaries) - 1 - _OVERLAP_TOKENS, lit(0))
        window_boundaries = _merge_byte_pairs(
            word_bytes,
            boundaries[n_finalized],
            least(window_start + _WINDOW_BYTES, length(word_bytes)),
            get_rank,
        )

        def append_if_verified(new_boundaries: Column) -> Column:
            is_verified = (n_finalized == 0) | (
                new_boundaries[1] == get(boundaries, n_finalized + 1)
            )
            return when(
                is_verified, concat(F.slice(boundaries, 1, n_finalized), new_boundaries)
            )

        return when(boundaries.isNotNull(), let(window_boundaries, append_if_verified))

    return aggregate(
        sequence(lit(0), length(word_bytes) - 1, lit(_WINDOW_BYTES)),
        array(lit(0)),
        merge_next_window,
    )


def _lookup_token_ids(
    word_bytes: Column, boundaries: Column, get_rank: Lookup
) -> Column:
    ends = F.slice(boundaries, 2, size(boundaries))
    return transform(
        ends,
        lambda end, i: get_rank(
            substring(word_bytes, boundaries[i] + 1, end - boundaries[i])
        ),
    )
