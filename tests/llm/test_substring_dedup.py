"""Test the suffix array against a naive sort, and substring deduplication against a brute-force sliding window."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm.collection_bwt import suffix_array
from hazecast.llm.hashing import lengths_to_offsets
from hazecast.llm.queries import repeated_substring_removal
from hazecast.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import edge_case_rows, documents, random_words
from tests.support import load_table


def brute_force_substring_dedup(input_rows, window_size: int = 50) -> list[tuple]:
    """Return the document id, removed byte ranges and remaining bytes for each row."""
    encoded_rows = [(row[0], (row[1] or "").encode()) for row in input_rows]
    first_doc_by_window = {}
    results = []
    for doc_id, data in sorted(encoded_rows, key=lambda row: (row[0] is None, row)):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1 if doc_id is not None else 0):
            if (
                first_doc_by_window.setdefault(
                    data[start : start + window_size], doc_id
                )
                < doc_id
            ):
                removal_mask[start : start + window_size] = b"\1" * window_size
        removed_ranges = tuple(
            match.span() for match in re.finditer(b"\1+", removal_mask)
        )
        results.append(
            (
                doc_id,
                removed_ranges,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask, strict=True)
                    if not is_removed
                ),
            )
        )
    return results


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(1)
    shared_text = random_words(rng, 150)

    def sample_excerpt() -> str:
        start = rng.randrange(len(shared_text))
        return shared_text[start : start + rng.choice((30, 45, 60, 200, 600))]

    texts = [
        " ".join(rng.choice((sample_excerpt(), random_words(rng, 6))) for _ in range(4))
        for _ in range(300)
    ]
    texts += [
        "x" * 49,
        "x" * 49,
        "y" * 50,
        "y" * 50,
        "ab" * 400,
        "ba" * 30,
        "q" * 50 + "é",
        "q" * 50 + "è",
        "z" * 25,
        "z" * 25,
    ]
    edge_cases = edge_case_rows()
    texts += [edge_cases[-1][1][-3000:], edge_cases[6][1]]
    return [*zip(rng.sample(range(1000), len(texts)), texts, strict=True), *edge_cases]


@pytest.mark.parametrize(
    "options", [{}, {"min_bytes": 20, "collection_bytes": 1500, "shard_bytes": 50_000}]
)
def test_removal_matches_brute_force_with_and_without_partition_splitting(
    spark, corpus, options
):
    actual = remove_repeated_substrings(documents(spark, corpus), **options).collect()
    expected = Counter(
        brute_force_substring_dedup(corpus, options.get("min_bytes", 50))
    )
    assert (
        Counter(
            (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept))
            for row in actual
        )
        == expected
    )


@pytest.mark.parametrize("given_rows", [[], [(1, None), (2, "short")]])
def test_removes_nothing_when_no_text_reaches_window_size(spark, given_rows):
    actual = remove_repeated_substrings(documents(spark, given_rows)).collect()
    assert sorted(
        (row.doc_id, (), bytes(row.kept)) for row in actual
    ) == brute_force_substring_dedup(given_rows)


def test_query_hashes_remaining_bytes(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in load_table(sample_dir, "documents")}
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(kept_bytes),
            len(removed_ranges),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, removed_ranges, kept_bytes in brute_force_substring_dedup(
            texts.items()
        )
    ]
    assert (
        sorted(map(tuple, repeated_substring_removal(spark, sample_dir).collect()))
        == expected
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text("ab\0é", max_size=9).map(str.encode), min_size=1, max_size=8),
    st.sampled_from([3, 7, 1000]),
)
def test_suffix_array_matches_naive_suffix_sort(tmp_path_factory, texts, block_cells):
    work_dir = tmp_path_factory.mktemp("columns")
    offsets = lengths_to_offsets(list(map(len, texts)))
    starts, lcp_array = suffix_array(
        np.frombuffer(b"".join(texts), np.uint8),
        offsets,
        work_dir.as_uri(),
        block_cells,
    )
    suffixes = sorted(
        (text[pos:], offsets[index] + pos)
        for index, text in enumerate(texts)
        for pos in range(len(text))
    )
    assert list(starts) == [start for _, start in suffixes]
    assert list(lcp_array) == [
        len(os.path.commonprefix(pair))
        for pair in pairwise([b"", *(text for text, _ in suffixes)])
    ]
    assert not any(work_dir.iterdir())


def test_keeps_first_copy_when_all_documents_are_duplicates(spark):
    text = random_words(random.Random(5), 60)
    deduplicated_df = remove_repeated_substrings(
        documents(spark, [(1, text), (2, text), (3, text)])
    )
    assert {
        row.doc_id: row.kept.decode()
        for row in deduplicated_df.select("doc_id", "kept").collect()
    } == {1: text, 2: "", 3: ""}
