"""Test that targets are proportional to weights up to each source's cap, and that sampling approximates them."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from hazecast.llm.mixing import (
    cyclic_weights,
    sample_copy_counts,
    mix_sources,
    with_source_targets,
)
from hazecast.llm.queries import source_mix
from tests.llm.corpora import edge_case_rows, documents, random_words
from tests.support import load_table, session_settings, table


def compute_reference_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def assert_valid_draws(draws, input_rows) -> None:
    source_sizes = Counter()
    draws_by_source = defaultdict(list)
    for _, text, source in input_rows:
        source_sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    for row in draws:
        draws_by_source[row.source].append(row)
    assert Counter(row.doc_id for row in draws) == Counter(row[0] for row in input_rows)
    for source, target in compute_reference_targets(source_sizes).items():
        source_draws, rate = draws_by_source[source], target / (
            source_sizes[source] or 1
        )
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_draws
        )
        assert all(
            row.copies in ((math.floor(rate), math.ceil(rate)) if row.size else (0,))
            for row in source_draws
        )
        assert abs(sum(row.size * row.copies for row in source_draws) - target) <= max(
            row.size for row in source_draws
        )


def test_sampling_is_independent_of_partitioning_with_skew_and_edge_cases(spark):
    rng = random.Random(1)
    input_rows = [
        (doc_id, random_words(rng, rng.randint(1, 60)), rng.choice("aaaaabcdZé"))
        for doc_id in range(3000)
    ]
    input_rows += [*edge_case_rows(), (5000, "", "wordless")]
    docs_df = documents(spark, input_rows)
    weights_df = cyclic_weights(docs_df)
    draws = sample_copy_counts(docs_df, weights_df).collect()
    assert_valid_draws(draws, input_rows)

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mixed_df = mix_sources(docs_df.repartition(5), weights_df)
        assert mixed_df.columns == docs_df.columns
        copy_counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    assert copy_counts == Counter(
        row.doc_id for row in draws for _ in range(row.copies)
    )


def test_redistributes_excess_of_capped_source_by_weight(spark):
    sizes_df = table(
        spark,
        "source string, source_size bigint",
        [("a", 10), ("b", 90), (None, 800), ("unlisted", 100)],
    )
    weights_df = table(
        spark,
        "source string, weight double",
        [("a", 2.0), ("b", 1.0), (None, 1.0), ("absent", 9.0)],
    )
    targets = {
        row.source: row.target
        for row in with_source_targets(sizes_df, weights_df).collect()
    }
    assert targets == {"a": 30, "b": 270, None: 700, "unlisted": 0}


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    assert mix_sources(docs_df, cyclic_weights(docs_df)).count() == 0


def test_query_returns_valid_draws_for_sample_data(spark, sample_dir):
    draws = source_mix(spark, sample_dir).collect()
    assert_valid_draws(
        draws,
        [
            (row["doc_id"], row["text"], row["source"])
            for row in load_table(sample_dir, "documents")
        ],
    )
    assert all(row.taken == row.size * row.copies <= 3 * row.size for row in draws)
