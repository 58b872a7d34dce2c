"""Test that the quality classifier is accurate on held-out documents and that scores depend only on the text."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from hazecast.llm.quality import (
    TrainingConfig,
    fit_quality_model,
    hashed_features,
    filter_by_quality_score,
    with_quality_score,
)
from hazecast.llm.queries import quality_scores
from tests.llm.corpora import edge_case_rows, documents, random_words
from tests.support import load_table, table

FAST_TRAINING = TrainingConfig(max_documents=150, n_shards=2, min_steps_per_pass=400)


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in load_table(sample_dir, "labels")}
    scored_rows = quality_scores(spark, sample_dir).collect()
    assert len(scored_rows) == len(load_table(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored_rows
                    if row.held_out and labels.get(row.doc_id) == label
                ]
            )
            > 0.9
        )


def test_model_is_independent_of_partitioning_with_edge_case_rows_and_labels(spark):
    rng = random.Random(1)
    # Every other text is deliberately corrupted for the test.
    texts = [
        random_words(rng, 40).replace(" ", " " if doc_id % 2 else "### ")
        for doc_id in range(240)
    ]
    long_spam_text = random_words(rng, 500) + " spam###" * 30_000
    input_rows = [
        *enumerate(texts),
        (300, texts[201]),
        (301, long_spam_text),
        *edge_case_rows(),
    ]
    edge_case_labels = [
        (0, 0),
        (9000, None),
        (9001, 7),
        (9003, 1),
        (None, 1),
        (777_777, 0),
    ]
    labels_df = table(
        spark,
        "doc_id bigint, quality int",
        [(doc_id, doc_id % 2) for doc_id in range(200)] + edge_case_labels,
    )
    docs_df = documents(spark, input_rows)
    model = fit_quality_model(docs_df, labels_df, FAST_TRAINING)
    assert np.array_equal(
        model.weights,
        fit_quality_model(
            docs_df.repartition(3), labels_df.repartition(2), FAST_TRAINING
        ).weights,
    )

    scored_rows = with_quality_score(docs_df, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        row[0] for row in input_rows
    )
    assert all((scores[doc_id] >= 0.7) == doc_id % 2 for doc_id in range(200, 240))
    assert (
        scores[300] == scores[201]
        and scores[9000] == scores[9001]
        and scores[301] < 0.3
    )
    filtered_rows = filter_by_quality_score(docs_df, model).collect()
    assert Counter(row.doc_id for row in filtered_rows) == Counter(
        row.doc_id for row in scored_rows if row.score >= 0.7
    )
    assert {row.score for row in filtered_rows} == {"extra"}


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(
        documents(spark, []),
        table(spark, "doc_id bigint, quality int", []),
        FAST_TRAINING,
    )
    assert with_quality_score(documents(spark, []), model).collect() == []
    assert list(model.scores(pa.table({"text": ["", "anything"]}))) == [0.5, 0.5]


def test_features_do_not_cross_document_boundaries():
    texts = ["one two", "", "two", "two two é", " ", "x" * 30]
    for text, features in zip(
        texts, hashed_features(pa.table({"text": texts})), strict=True
    ):
        assert np.array_equal(
            features, next(hashed_features(pa.table({"text": [text]})))
        )
