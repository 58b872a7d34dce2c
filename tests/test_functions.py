"""Example-based tests for column expressions, plus property-based tests against pure-Python references."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from hazecast.domain import Period
from hazecast.functions.arrays import split_at_indices, find_indices
from hazecast.functions.dates import (
    calendar_features,
    date_from_parts,
    iso_date,
    month_text,
)
from hazecast.functions.delimited import skip_preamble, csv_grid, has_excess_fields
from hazecast.functions.geometry import dms_to_degrees
from hazecast.functions.readings import index_reading, is_borrowed, parse_rain_columns
from hazecast.functions.text import WHITE_SPACE, number, trimmed, whole_number
from tests import brute_force
from tests.support import table

few_large_examples = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def apply_to_texts(spark, function, texts):
    df = table(spark, "text string", [(text,) for text in texts])
    return [row[0] for row in df.select(function("text")).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            trimmed,
            {
                f"{WHITE_SPACE}a b{WHITE_SPACE}": "a b",
                "~a ": "~a",
                "東 ": "東",
                " ": "",
                "": "",
                None: None,
            },
        ),
        (number, {" 4 ": 4.0, "-.5": -0.5, "+1.E2": 100.0, "4\n": 4.0}),
        (
            number,
            dict.fromkeys(
                [
                    "nan",
                    "Infinity",
                    "2f",
                    "1d",
                    "0x10",
                    "10+",
                    "3.5#",
                    "1e999",
                    "٣",
                    ".",
                    "",
                    None,
                ]
            ),
        ),
        (
            whole_number,
            {
                "07": 7,
                "7.0": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
                "7.5": None,
                "1e1": 10,
            },
        ),
        (
            iso_date,
            {
                " 2024-02-29\t": date(2024, 2, 29),
                "0001-01-01": date(1, 1, 1),
                "1582-10-10": date(1582, 10, 10),
            },
        ),
        (
            iso_date,
            dict.fromkeys(
                [
                    "2023-02-29",
                    "2023-7",
                    "2023-7-01",
                    "0000-01-01",
                    "2023-01-01T00",
                    "",
                    None,
                ]
            ),
        ),
        (index_reading, {"5*": 5.0, "3 *": 3.0, "10+": None, "-*": None, "None": None}),
        (
            lambda token: index_reading(token, off_scale=11),
            {"10+": 11.0, " 10+* ": 11.0, "10": 10.0, "9+": None},
        ),
        (is_borrowed, {"*": True, "-*": True, "5": False, None: False}),
        (
            dms_to_degrees,
            {
                "10-30-0": 10.5,
                "10-30-0-9": 10.5,
                "10-30": None,
                "-10-30-0": None,
                "10-30-0-x": None,
            },
        ),
        (
            lambda text: month_text(iso_date(text)),
            {"2023-01-31": "202301", "0987-12-01": "098712"},
        ),
    ],
)
def test_column_function_returns_expected_values(spark, function, cases):
    assert apply_to_texts(spark, function, cases) == list(cases.values())


@few_large_examples
@given(
    st.lists(
        st.text("0123456789+-.eEf \t\N{IDEOGRAPHIC SPACE}", max_size=6),
        min_size=100,
        max_size=200,
    )
)
def test_number_parsing_matches_python_reference(spark, texts):
    assert apply_to_texts(spark, number, texts) == list(map(brute_force.number, texts))
    assert apply_to_texts(spark, whole_number, texts) == list(
        map(brute_force.whole, texts)
    )


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\r\n\\東', max_size=5), min_size=1, max_size=4),
        min_size=30,
        max_size=60,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert apply_to_texts(spark, csv_grid, [buffer.getvalue()]) == [records]


def test_long_quoted_fields_do_not_overflow_regex_stack(spark):
    field = 'x"\n' * 100_000
    text = 'a,"' + field.replace('"', '""') + '"\n'
    assert apply_to_texts(spark, csv_grid, [text]) == [[["a", field]]]


def test_skip_preamble_counts_blank_lines(spark):
    cases = {
        "東\r\n\nhead\r\nline\r": "head\nline\r",
        "one\ntwo\n": "",
        "one\ntwo": "",
        "": "",
        None: None,
    }
    assert apply_to_texts(spark, lambda text: skip_preamble(text, 2), cases) == list(
        cases.values()
    )


@pytest.mark.parametrize("n_fields", [2, 50_000])
def test_has_excess_fields_ignores_quoted_commas(spark, n_fields):
    full_line = ",".join(['"a,""b"'] * n_fields)
    cases = {
        f"h\n{full_line}\n{full_line}": False,
        f"h\n\n{full_line},": True,
        f"{full_line},\nshort": False,
    }
    assert apply_to_texts(
        spark, lambda text: has_excess_fields(text, lit(n_fields)), cases
    ) == list(cases.values())


def test_splits_array_at_matching_indices(spark):
    df = spark.range(1).select(lit([0, 1, 2, 0, 0, 1]).alias("items"))
    indexed_df = df.withColumn(
        "starts", find_indices("items", lambda item, _: item == 0)
    )
    assert indexed_df.select(split_at_indices("items", "starts")).first()[0] == [
        [0, 1, 2],
        [0],
        [0, 1],
    ]


def test_date_from_parts_returns_null_for_invalid_dates(spark):
    parts_df = table(
        spark,
        "y int, m int, d int",
        [(2024, 2, 29), (2023, 2, 30), (2023, 2, None), (0, 1, 1), (2**30, 1, 1)],
    )
    date_rows = parts_df.select(date_from_parts(*map(col, "ymd"))).collect()
    assert [row[0] for row in date_rows] == [date(2024, 2, 29), None, None, None, None]


def test_calendar_features_support_weekday_numbers_and_names(spark):
    dates_df = table(spark, "d date", [(date(2025, 9, 7),), (date(2025, 9, 8),)])
    assert dates_df.select(*calendar_features("d").values()).collect() == [
        (2025, 9, 7, 6, 1),
        (2025, 9, 8, 0, 0),
    ]
    weekday_name = calendar_features("d", weekday_names=True)["day_of_week"]
    assert dates_df.select(weekday_name).collect() == [("Sunday",), ("Monday",)]


def test_parses_rain_tokens(spark):
    def make_parser(**options):
        return lambda token: struct(*parse_rain_columns(token, **options).values())

    tokens = ["Trace", "Tr", "0", "2.5", "trace", None]
    assert apply_to_texts(spark, make_parser(), tokens) == [
        (0.025, 1, 1),
        (0.025, 1, 1),
        (0, 0, 0),
        (2.5, 0, 1),
        (0, 0, 0),
        (0, 0, 0),
    ]
    assert apply_to_texts(spark, make_parser(unreadable_mm=None), ["***"]) == [
        (None, 0, None)
    ]


def test_period_includes_partial_months_and_rejects_start_after_end():
    assert Period(date(2023, 11, 30), date(2024, 1, 1)).months() == [
        "202311",
        "202312",
        "202401",
    ]
    with pytest.raises(ValueError, match="after its end"):
        Period(date(2024, 1, 2), date(2024, 1, 1))
