"""Helpers for building input tables and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hazecast.sources.inputs import SCHEMAS, table_path
from hazecast.storage.tables import StoredTable

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are filled with nulls."""
    fields = (field.split() for field in SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def load_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        rows(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    assert sorted(actual[0]) == sorted(
        expected[0]
    ), f"columns {list(actual[0])} instead of {list(expected[0])}"
    float_cols = {
        name
        for name in expected[0]
        if any(isinstance(row[name], float) for row in (*actual, *expected))
    }
    columns = sorted(expected[0], key=lambda name: name in float_cols)

    def sort_key(row: dict) -> list[tuple]:
        return [
            (
                ()
                if row[name] is None
                else (round(row[name], 6) if name in float_cols else row[name],)
            )
            for name in columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        if actual_row != expected_row:
            mismatched_cols = [
                name
                for name in columns
                if not _is_close(actual_row[name], expected_row[name], tolerance)
            ]
            assert (
                not mismatched_cols
            ), f"{mismatched_cols} differ:\n{actual_row}\n{expected_row}"


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    """Temporarily override Spark SQL settings within a ``with`` block."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def table(spark: SparkSession, schema: str, values: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in values]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_shuffle_sizes(
    spark: SparkSession, action: Callable[[], object], broadcast_limit: str = "-1"
) -> list[int]:
    """Run ``action`` and return the row count of each shuffle write. Automatic broadcast joins are off by default."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
        ):
            action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Long-running sessions evict skipped stages immediately, so their stage info may be missing.
    executed_stages = [
        stage
        for stage in sorted(stages)
        if (info := tracker.getStageInfo(stage)) and info.numCompletedTasks
    ]
    return [
        size
        for stage in executed_stages
        if (size := store.lastStageAttempt(stage).shuffleWriteRecords())
    ]


def area_under_roc(labels, scores) -> float:
    """Compute the exact ROC AUC: the fraction of positive-negative pairs ranked correctly, with ties counting half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def crash_at_commit(table_name: str, after: bool = False):
    """Return a patch that raises ``SimulatedCrash`` just before the table's commit, or just after if ``after`` is set."""
    original_commit = StoredTable._commit

    def crashing_commit(self, *args):
        is_target = str(self.path).endswith(f"/{table_name}")
        if after or not is_target:
            original_commit(self, *args)
        if is_target:
            raise SimulatedCrash

    return patch.object(StoredTable, "_commit", crashing_commit)
