"""Secret detection using a trigram inverted index.

The index is sharded by document. Each row holds up to 256 documents and the posting lists of all their
trigrams, so common trigrams never become hot keys and fetching a candidate's text needs no join.
The index can be scanned as it is built, without a shuffle, or saved and scanned later with new rules.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_union,
    coalesce,
    col,
    inline,
    lit,
    struct,
    transform,
)

from hazecast.functions.arrays import find_indices
from hazecast.functions.building import let
from hazecast.llm.corpus import document_id, sanitized_text
from hazecast.llm.hashing import run_starts, small_slices, text_bytes
from hazecast.llm.trigram_queries import MATCH_ALL, AllOf, Query, build_trigram_query

_SHARD_DOCUMENTS = 256
_SHARD_BYTES = 1 << 19
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that reports leftmost non-overlapping matches whose ``group`` is at least ``min_length`` long.

    Patterns use Python syntax. Character classes and case-insensitive matching are ASCII-only.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f][0-9a-f]{15,}"),
)
# Published credential formats that can be detected without a preceding key name.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*"),
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[\sA-Za-z0-9+/=]*+-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("url", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start offset and then by rule order.

    A span covers the full match. Null and empty texts have no spans, long texts are never truncated,
    and rows with a null or duplicate id are scanned normally. Empty input returns an empty result.
    """
    return scan_index(build_index(docs), rules)


def build_index(docs: DataFrame) -> DataFrame:
    """Build shards of ``doc_ids``, ``texts`` and ``postings``, a map from trigram to positions in those arrays."""

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in small_slices(batch, _SHARD_BYTES, _SHARD_DOCUMENTS):
                list_columns = [
                    pa.ListArray.from_arrays([0, len(shard)], column)
                    for column in shard.columns
                ]
                yield pa.record_batch(
                    [*list_columns, _build_postings(shard["text"])],
                    ["doc_ids", "texts", "postings"],
                )

    schema = (
        "doc_ids array<bigint>, texts array<string>, postings map<int, array<smallint>>"
    )
    return docs.select(document_id(), sanitized_text().alias("text")).mapInArrow(
        build_shards, schema
    )


def candidates(index: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return every ``doc_id`` and ``text`` with ``rule_nos``, the indices of the rules whose trigram query it matches."""
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    positions_by_rule = let(
        col("postings"),
        lambda postings: array(
            *(_candidate_positions(query, postings) for query in queries)
        ),
    )

    def build_doc_struct(doc_id: Column, position: Column) -> Column:
        rule_indices = find_indices(
            "admitted",
            lambda positions, _: positions.isNull()
            | array_contains(positions, position),
        )
        return struct(
            doc_id.alias("doc_id"),
            col("texts")[position].alias("text"),
            rule_indices.alias("rule_nos"),
        )

    shards = index.select(
        "doc_ids",
        "texts",
        positions_by_rule.cast("array<array<int>>").alias("admitted"),
    )
    return shards.select(inline(transform("doc_ids", build_doc_struct)))


def scan_index(
    index: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Run each rule on its candidate documents only. Returns the same result as ``find_secrets``."""
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]

    def find_spans(text: str, rule_indices: list[int]) -> list[tuple[str, int, int]]:
        matches = sorted(
            (match.start(), rule_idx, match.end())
            for rule_idx in rule_indices
            for match in patterns[rule_idx].finditer(text)
            if len(match[rules[rule_idx].group] or "") >= rules[rule_idx].min_length
        )
        return [(rules[rule_idx].kind, start, end) for start, rule_idx, end in matches]

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = map(
                find_spans,
                (text.as_py() for text in batch["text"]),
                batch["rule_nos"].to_pylist(),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": pa.array(list(spans), _SPANS_TYPE)}
            )

    schema = "doc_id bigint, spans array<struct<kind: string, start: int, end: int>>"
    return candidates(index, rules).mapInArrow(verify_candidates, schema)


def _build_postings(texts: pa.Array) -> pa.MapArray:
    """Build a shard's postings map. The two trigrams that cross into the next text can only add false positives."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    positions = np.repeat(np.arange(len(texts), dtype=np.uint8), np.diff(offsets))
    # Pack the trigram (high bytes) and document position (low byte) into a uint32, so one sort gives posting order.
    entries = np.sort(
        np.column_stack((positions[:-2], data[2:], data[1:-1], data[:-2]))
        .view("<u4")
        .ravel()
    )
    entries = entries[run_starts(entries)]
    starts = run_starts(entries >> 8)
    posting_lists = pa.ListArray.from_arrays(
        np.append(starts, len(entries)), (entries & 0xFF).astype(np.int16)
    )
    return pa.MapArray.from_arrays(
        [0, len(starts)], (entries[starts] >> 8).astype(np.int32), posting_lists
    )


def _candidate_positions(query: Query, postings: Column) -> Column:
    """Return the positions of the shard's documents that match a query. Null means all documents."""
    if query == MATCH_ALL:
        return lit(None)
    if isinstance(query, bytes):
        return coalesce(postings[int.from_bytes(query)], array())
    combine = array_intersect if isinstance(query, AllOf) else array_union
    return reduce(
        combine, (_candidate_positions(subquery, postings) for subquery in query.parts)
    )
