"""Test the corpus pipeline end to end on sample data and stage by stage on edge-case rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from hazecast.llm.queries import load_default_vocabulary
from hazecast.sources.inputs import table_path
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import staged
from tests.llm.corpora import edge_case_rows, documents, random_words
from tests.llm.test_bpe import build_reference_encoder
from tests.llm.test_jaccard import brute_force_groups
from tests.support import SimulatedCrash, load_table, crash_at_commit, table


def test_resumes_after_crash_and_applies_every_stage(spark, sample_dir, tmp_path):
    with crash_at_commit("near_duplicates", after=True), pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    tokenized = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).collect()
    assert len(list((tmp_path / "quality_filter").iterdir())) == 1
    output = OutputFolder(spark, str(tmp_path))
    filtered, line_deduped, near_deduped, mixed = (
        output.read(name).collect() for name, _ in corpus_pipeline.STAGES[:-1]
    )

    retained_ids = {row.doc_id for row in filtered}
    label_matches = [
        (row["doc_id"] in retained_ids) == row["quality"]
        for row in load_table(sample_dir, "labels")
    ]
    assert sum(label_matches) > 0.97 * len(label_matches)
    assert sum(row.n_chars for row in line_deduped) < sum(
        row.n_chars for row in filtered
    )
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        {root for _, _, root in brute_force_groups(line_deduped)}
    )
    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3

    encode = build_reference_encoder(load_default_vocabulary())
    assert sorted((row.doc_id, row.token_ids) for row in tokenized) == sorted(
        (row.doc_id, encode(row.text)) for row in mixed
    )
    assert all(row.round_trips for row in tokenized)


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    rng = random.Random(1)
    input_rows = [
        *((i, "Shared banner", f"site{i}") for i in range(12)),
        (20, random_words(rng, 9), "odd"),
    ]
    input_rows += edge_case_rows(2000)
    # The first two labels train the classifier to accept everything. The last two are held out and must not affect training.
    labels_df = table(
        spark, "doc_id bigint, quality int", [(0, 1), (1, 1), (20, 0), (9003, 0)]
    )
    labels_df.write.parquet(table_path(str(tmp_path), "labels"))
    docs_df = staged(documents(spark, input_rows))
    input_ids = Counter(row[0] for row in input_rows)

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, str(tmp_path))
        assert (
            name == "tokenize"
            or tuple(result_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        )
        ids_by_stage[name] = Counter(row.doc_id for row in result_df.collect())
    assert ids_by_stage["quality_filter"] == ids_by_stage["tokenize"] == input_ids
    assert ids_by_stage["line_dedup"] == input_ids - Counter(range(1, 12))
    assert ids_by_stage["near_duplicates"] == Counter(
        set(input_ids) - {None, *range(1, 12)}
    )
    assert ids_by_stage["source_mix"][0] == 3 and not {9000, 9001, 9002} & set(
        ids_by_stage["source_mix"]
    )
