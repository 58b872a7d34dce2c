"""Test that exact duplicates of one row (id included, a third of the table) neither skew a task nor change results."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from hazecast.llm.jaccard import near_duplicate_groups
from hazecast.llm.key_counts import map_with_corpus_counts
from hazecast.llm.mixing import cyclic_weights, sample_copy_counts
from hazecast.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import documents, random_words

SHARD_BYTES = 8000
N_REPEATS = 150
REPEATED_TEXT = random_words(random.Random(3), 40)
UNIQUE_ROWS = [
    (doc_id, random_words(random.Random(doc_id), 20)) for doc_id in range(10, 310)
]
ROWS = [*[(1, REPEATED_TEXT)] * N_REPEATS, (2, f"{REPEATED_TEXT} more"), *UNIQUE_ROWS]


def test_duplicate_rows_do_not_skew_shards(spark):
    def extract_keys(shard):
        return np.zeros(1, np.uint64), np.zeros(1, np.uint32)

    def measure_shard(shard, _):
        return pa.table({"n_rows": [len(shard)], "n_bytes": [shard["text"].nbytes]})

    schema = "n_rows bigint, n_bytes bigint"
    shard_stats = map_with_corpus_counts(
        documents(spark, ROWS), extract_keys, measure_shard, schema, SHARD_BYTES
    ).collect()
    assert sum(shard.n_rows for shard in shard_stats) == len(set(ROWS))
    assert max(shard.n_bytes for shard in shard_stats) < 2 * SHARD_BYTES


def test_assigns_group_to_every_duplicate_row(spark):
    groups = near_duplicate_groups(
        documents(spark, ROWS), shard_bytes=SHARD_BYTES
    ).collect()
    expected = [
        *[(1, 36, 1)] * N_REPEATS,
        (2, 37, 1),
        *((doc_id, 16, doc_id) for doc_id, _ in UNIQUE_ROWS),
    ]
    assert Counter(map(tuple, groups)) == Counter(expected)


def test_removes_repeated_substrings_from_later_documents_only(spark):
    deduplicated_df = remove_repeated_substrings(
        documents(spark, ROWS), shard_bytes=SHARD_BYTES
    )
    actual = Counter(
        (row.doc_id, row.kept.decode())
        for row in deduplicated_df.select("doc_id", "kept").collect()
    )
    assert actual == Counter(
        [*[(1, REPEATED_TEXT)] * N_REPEATS, (2, " more"), *UNIQUE_ROWS]
    )


def test_rows_differing_only_in_null_position_are_sampled_separately(spark):
    docs_df = documents(spark, [*[(1, "web", None)] * 3, (1, None, "web")])
    draws = (
        sample_copy_counts(docs_df, cyclic_weights(docs_df))
        .select("source", "size", "copies")
        .collect()
    )
    assert Counter(map(tuple, draws)) == {(None, 1, 1): 3, ("web", 0, 0): 1}
