"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from hazecast.llm.components import connected_components
from hazecast.llm.count_tree import CountTree
from hazecast.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from hazecast.llm.queries import near_duplicate_components
from tests.llm.corpora import edge_case_rows, documents, random_words
from tests.support import load_table, table


def shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def brute_force_groups(input_rows) -> Counter:
    shingle_sets = [
        (row[0], shingles(row[1])) for row in input_rows if row[0] is not None
    ]
    groups = defaultdict(set, {doc_id: {doc_id} for doc_id, _ in shingle_sets})
    for (left_id, left_set), (right_id, right_set) in combinations(shingle_sets, 2):
        min_size, max_size = sorted((len(left_set), len(right_set)))
        if (
            min_size
            and 4 * min_size >= 3 * max_size
            and 7 * len(left_set & right_set) >= 3 * (min_size + max_size)
        ):
            groups.update(
                dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
            )
    return Counter(
        (doc_id, len(shingle_set), min(groups[doc_id]))
        for doc_id, shingle_set in shingle_sets
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(1)

    def replace_random_tokens(text: str, n_edits: int) -> str:
        tokens = text.split()
        for _ in range(n_edits):
            tokens[rng.randrange(len(tokens))] = random_words(rng, 1)
        return " ".join(tokens)

    article = random_words(rng, 100)
    shared_prefix = random_words(rng, 14)
    token_stream = random_words(rng, 400).split()
    boundary_tokens = random_words(rng, 12).split()
    texts = [replace_random_tokens(article, rng.randrange(6)) for _ in range(150)]
    texts += [
        f"{shared_prefix} {random_words(rng, rng.randrange(6))}" for _ in range(60)
    ]
    texts += [" ".join(token_stream[start : start + 60]) for start in range(0, 340, 7)]
    texts += [
        " ".join(boundary_tokens),
        " ".join(boundary_tokens[:10]),
        " ".join(boundary_tokens[:8]),
        "One two",
        "one\tTWO ",
        "two one",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
    ]
    edge_cases = edge_case_rows()
    texts.append(replace_random_tokens(edge_cases[-1][1], 100))
    return [*zip(rng.sample(range(1000), len(texts)), texts, strict=True), *edge_cases]


@pytest.mark.parametrize(
    "sizes", [{}, {"tile_shingles": 15_000, "shard_bytes": 100_000}]
)
def test_groups_match_brute_force_with_and_without_block_splitting(
    spark, corpus, sizes
):
    actual = near_duplicate_groups(documents(spark, corpus), **sizes).collect()
    assert Counter(map(tuple, actual)) == brute_force_groups(corpus)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = documents(
        spark,
        [
            (2, "same text"),
            (1, "Same text"),
            (1, "Same text"),
            (3, ""),
            (4, ""),
            (4, "x"),
            (None, "y"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3, 4]
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    input_rows = [
        (row["doc_id"], row["text"]) for row in load_table(sample_dir, "documents")
    ]
    assert Counter(
        map(tuple, near_duplicate_components(spark, sample_dir).collect())
    ) == brute_force_groups(input_rows)


def test_count_tree_prunes_unrelated_sets_and_keeps_similar_sets():
    rng = np.random.default_rng(2)
    hash_sets = [
        np.unique(rng.integers(2**63, size=rng.integers(100, 300), dtype=np.uint64))
        for _ in range(700)
    ]
    tree = CountTree([*hash_sets, hash_sets[0][len(hash_sets[0]) // 4 :]])
    assert sorted(tree.candidates(0, np.ones(701, bool), 75)) == [0, 700]


def test_connected_components_maps_long_chain_to_min_node(spark):
    nodes = random.Random(3).sample(range(5, 500), 40)
    edges_df = table(
        spark,
        "one bigint, other bigint",
        [*zip(nodes, nodes[1:], strict=False), (1, 2), (2, 1), (3, 3)],
    )
    assert dict(connected_components(edges_df).collect()) == {2: 1} | dict.fromkeys(
        sorted(nodes)[1:], min(nodes)
    )
