"""Test that a line is removed if and only if it appears on at least `min_sites` distinct sites."""

from collections import Counter

from pyspark.sql.functions import col

from hazecast.llm.line_dedup import (
    hash_lines,
    remove_boilerplate_lines,
    find_boilerplate_lines,
)
from hazecast.llm.queries import documents_without_boilerplate
from hazecast.llm.queries_sql import DOCUMENTS_WITHOUT_BOILERPLATE
from tests.llm.corpora import edge_case_rows, documents, run_corpus_sql
from tests.support import assert_same_rows

PAGES = [
    (1, "Accept cookies\nfirst story\n\nlocal menu", "a"),
    (2, "second story\r\n  Accept cookies\r\n\ntwo sites", "b"),
    (3, "Accept cookies\nAccept cookies", None),
    (3, "Accept cookies\nAccept cookies", None),
    (3, "\ntwo sites\nAccept cookies", "a"),
    (None, "Accept cookies\nlocal menu", "a"),
    (4, "local menu\n" * 50 + "Accept cookies\n" * 30_000 + "end", "a"),
]
EXPECTED_CLEANED_PAGES = [
    (1, "first story\n\nlocal menu", 1),
    (2, "second story\r\n\ntwo sites", 1),
    (3, "", 2),
    (3, "", 2),
    (3, "\ntwo sites", 1),
    (None, "local menu", 1),
    (4, "local menu\n" * 50 + "end", 30_000),
]


def run_line_dedup(spark, input_rows, **options) -> Counter:
    result_df = remove_boilerplate_lines(
        documents(spark, input_rows), min_sites=3, **options
    )
    return Counter(
        map(
            tuple,
            result_df.filter(col("site") == "extra")
            .select("doc_id", "text", "n_removed_lines")
            .collect(),
        )
    )


def test_removes_only_lines_that_reach_min_sites(spark):
    unchanged_rows = [(doc_id, text, 0) for doc_id, text, _ in edge_case_rows()]
    assert run_line_dedup(spark, PAGES + edge_case_rows()) == Counter(
        EXPECTED_CLEANED_PAGES + unchanged_rows
    )
    assert not run_line_dedup(spark, [])


def test_keep_first_preserves_boilerplate_in_first_document(spark):
    assert run_line_dedup(spark, PAGES, keep_first=True) == Counter(
        [(1, PAGES[0][1], 0), *EXPECTED_CLEANED_PAGES[1:]]
    )


def test_uses_exact_counts_for_estimates_near_threshold(spark):
    site_counts = (20, *range(195, 206), 900)
    pages = [
        (
            site,
            "\n".join(f"line {n_sites}" for n_sites in site_counts if site < n_sites),
            str(site),
        )
        for site in range(900)
    ]
    actual = find_boilerplate_lines(
        hash_lines(documents(spark, pages)), min_sites=200, sketch_bits=7
    ).collect()
    assert sorted(row.n_sites for row in actual if row.is_exact) == list(
        range(200, 206)
    )
    assert [row.n_sites > 600 for row in actual if not row.is_exact] == [True]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, DOCUMENTS_WITHOUT_BOILERPLATE)
    assert any(row["n_removed_lines"] for row in expected)
    assert_same_rows(documents_without_boilerplate(spark, sample_dir), expected)
