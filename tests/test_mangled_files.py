"""Fuzz tests comparing the file readers with pure-Python references on hundreds of randomly corrupted synthetic files."""

import random

import pytest

from hazecast.jobs import all_jobs
from tests.brute_force import BruteForce
from tests.odd_rows import BOM, NOON, TOKENS, make_report_file, make_report_text
from tests.support import assert_same_rows, write_tables

DATES = ["2023-01-01", "2023-01-02", " 2023-01-02", "2023-02-30", " ", '"2023-01-03"']
EDGE_CASE_HOURS = [
    "Daily Max",
    " Daily Max",
    "",
    "x",
    "2.5",
    "2.0",
    '"3"',
    "-2147483648",
    "2147483647",
]
QUOTED_TOKENS = ['"4"', '"5,6"', '""', '"a""b"', '"7*"']


def mangled(rng: random.Random, fields: list[str]) -> str:
    """Join the fields into a CSV line that is occasionally blank, truncated or one field too long."""
    (length,) = rng.choices(
        [len(fields), 0, rng.randrange(len(fields)), len(fields) + 1], [200, 8, 12, 1]
    )
    return ",".join([*fields, ""][:length])


def random_report(rng: random.Random) -> str:
    header = [
        "Date",
        "Hour",
        *rng.choices(
            ["Quay", " Quay", "Ridge", '"Pier, East"', "東"], k=rng.randint(0, 3)
        ),
    ]
    if rng.random() < 0.3:
        rng.shuffle(header)
    lines, hour = [], 0
    for _ in range(rng.randint(0, 25)):
        date_text = rng.choice(DATES) if rng.random() < 0.2 else ""
        hour = rng.randint(1, 30) if date_text or rng.random() < 0.1 else hour + 1
        time_fields = {
            "Date": date_text,
            "Hour": (
                rng.choice(EDGE_CASE_HOURS) if rng.random() < 0.15 else f"{hour:02d}"
            ),
        }
        lines.append(
            mangled(
                rng,
                [
                    time_fields.get(name, rng.choice(TOKENS + QUOTED_TOKENS))
                    for name in header
                ],
            )
        )
    return rng.choice(["", BOM]) + make_report_text(
        ",".join(header), *lines, line_end=rng.choice(["\n", "\r\n"])
    )


def random_series(rng: random.Random) -> str:
    n_fields = rng.choice([7, 8, 8, 9, 9])
    lines = []
    for _ in range(rng.randint(0, 12)):
        day = rng.choices([str(rng.randint(1, 9)), '"5"', "", "31"], [40, 2, 2, 1])[0]
        value = rng.choice(["1.5", "3", " 4", "Trace", "***", "", *QUOTED_TOKENS])
        lines.append(
            mangled(
                rng, ["2023", "2", day, "", '"a,b"', "", "LT", value, "C"][:n_fields]
            )
        )
    return rng.choice(["\n", "\r\n"]).join(
        ['"Title', "", "a,b,c,d,e,f,g,h,i,j,k", ",".join("h" * n_fields), *lines]
    )


@pytest.fixture(scope="module")
def mangled_dir(tmp_path_factory) -> str:
    rng = random.Random(7)
    reports = [
        make_report_file(
            i,
            f"net {i // 3}",
            f"20230{i % 3 + 1}_Eng.csv",
            random_report(rng).replace("Ridge", f"R{i}"),
        )
        for i in range(300)
    ]
    series = [
        {"url": str(i), "fetched_at": NOON, "body": random_series(rng)}
        for i in range(300)
    ]
    stations = [
        {
            "entry_no": i,
            **{
                url_col: str(rng.randrange(310))
                for url_col in ("max_url", "mean_url", "min_url")
            },
        }
        for i in range(2000)
    ]
    tables = {
        "report_files": reports,
        "series_files": series,
        "temp_stations": stations,
    }
    return write_tables(tmp_path_factory.mktemp("mangled"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        "report_cells",
        "report_summary_check",
        "report_ingest_log",
        "hourly_readings",
        "series_lines",
        "series_source_log",
        "temperature_daily",
    ],
)
def test_job_matches_brute_force(spark, mangled_dir, name):
    expected = getattr(BruteForce(mangled_dir), name)
    assert len(expected) > 10
    assert_same_rows(all_jobs()[name](spark, mangled_dir), expected)
