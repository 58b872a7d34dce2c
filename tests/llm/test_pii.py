"""Test that base PII spans match reference regexes and that the tree model detects spans the regexes miss."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hazecast.llm.pii import PiiModel, redact_pii, with_pii_spans
from hazecast.llm.pii_candidates import propose
from hazecast.llm.pii_examples import generate_synthetic_examples
from hazecast.llm.queries import personal_data_findings
from tests.llm.corpora import edge_case_rows, documents
from tests.support import load_table

# All addresses and numbers below are synthetic test data.
REDACTIONS = {
    "😀 jo.doe@mail.example.com_b@c.org from 10.0.0.255": "😀 <email><email> from <ip>",
    "4111 1111 1111 1111 or +1 (555) 555-0100.": "<card> or <phone>.",
    "write to jo [at] example [dot] com today": "write to <email> today",
    "card 4111-1111-1111-1111 12/30": "card <card> 12/30",
    "call (555) 555-0100 now": "call <phone> now",
    "phone: 5555550100": "phone: <phone>",
    "invoice: 5555550100": "invoice: 5555550100",
    "seen 192[.]0[.]2[.]7 and fe80::1a2b:3c4": "seen <ip> and <ip>",
    "2024-05-06 at 10:11:12 sold 8273645510293841": "2024-05-06 at 10:11:12 sold 8273645510293841",
    "a" * 300_000 + " x@example.org": "a" * 300_000 + " <email>",
}


def find_reference_spans(text: str) -> list[tuple]:
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(digit << index % 2, 10))
                for index, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    )
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark) -> PiiModel:
    return PiiModel.fit(generate_synthetic_examples(spark))


FRAGMENTS = [
    "a",
    "@",
    "b.c",
    "_",
    ".",
    " ",
    "-",
    "+",
    "(",
    "1",
    "0000",
    "256",
    "1.2",
    "4111111111111111",
    "é",
    "٣",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=24).map("".join))
def test_base_candidates_equal_validated_leftmost_regex_matches(text):
    assert [
        (kind, start, end) for kind, start, end, is_base, _ in propose(text) if is_base
    ] == find_reference_spans(text)


def test_redaction_uses_format_and_context_and_preserves_all_rows(spark, model):
    input_rows = [
        *enumerate(REDACTIONS),
        (0, next(iter(REDACTIONS))),
        (None, "call (555) 555-0100 now"),
        *edge_case_rows(),
    ]
    actual = redact_pii(documents(spark, input_rows), model).collect()
    expected = Counter((row[0], REDACTIONS.get(row[1], row[1])) for row in input_rows)
    assert Counter((row.doc_id, row.text) for row in actual) == expected
    assert {row.kind for row in actual} == {"extra"}
    assert redact_pii(documents(spark, []), model).count() == 0


def test_model_outperforms_base_spans_on_unseen_examples(spark, model):
    examples_df = generate_synthetic_examples(spark, 1500, seed=1).withColumn(
        "truth", col("spans")
    )
    predictions = with_pii_spans(examples_df, model).collect()
    true_spans = {(row.doc_id, *span) for row in predictions for span in row.truth}
    predicted_spans = {
        (row.doc_id, *span[:3]): span.is_base
        for row in predictions
        for span in row.spans
    }
    true_positives = true_spans & set(predicted_spans)
    assert (
        len(true_positives) / len(predicted_spans) > 0.95
        and len(true_positives) / len(true_spans) > 0.95
    )
    assert sum(predicted_spans[span] for span in true_positives) / len(true_spans) < 0.5
    assert all(
        span.is_base
        for row in with_pii_spans(examples_df, model, {}).collect()
        for span in row.spans
    )


def test_query_hashes_base_spans_and_reports_no_spans_for_clean_documents(
    spark, sample_dir, model, monkeypatch
):
    monkeypatch.setattr(PiiModel, "fit", lambda _: model)
    expected = {
        row["doc_id"]: find_reference_spans(row["text"])
        for row in load_table(sample_dir, "documents")
    }
    actual = personal_data_findings(spark, sample_dir).collect()
    assert len(actual) == len(expected)
    for row in actual:
        serialized_spans = [":".join(map(str, span)) for span in expected[row.doc_id]]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(
            serialized_spans
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            serialized_spans
        ) == bool(row.spans)
