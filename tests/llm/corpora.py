"""Builders for small test corpora, including edge-case rows."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazecast.sources.inputs import table_path

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row_key _key _found _position spans kind start score size copies line line_no site shard bucket label "
    "word count token_ids removed kept component_id n_shingles vector rank query_id weight target a.b"
).split()


def random_words(rng: random.Random, count: int) -> str:
    return " ".join(
        "".join(rng.choices("abcdeéfghijklmnoöprstu", k=rng.randint(2, 9)))
        for _ in range(count)
    )


def edge_case_rows(long_text_words: int = 40_000) -> list[tuple]:
    """Return (id, text, source) rows with nulls in each field, blank and very long texts, and duplicate rows and IDs."""
    rng = random.Random(7)
    duplicate_row = (9003, random_words(rng, 30), "odd")
    return [
        (9000, None, "odd"),
        (9001, "", None),
        (9002, " \t\n\r\n ", "odd"),
        duplicate_row,
        duplicate_row,
        (9003, random_words(rng, 12), None),
        (None, random_words(rng, 20), "odd"),
        (None, None, None),
        (-5, "😀 日本語\u3000x\x00y\u00a0z", "ödd"),
        (2**62, random_words(rng, long_text_words), "odd"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text[, source]) rows, with extra columns to expose name collisions."""
    full_rows = [
        (
            row[0],
            row[1],
            None,
            row[2] if len(row) > 2 else "web",
            len(row[1]) if row[1] else None,
        )
        for row in rows
    ]
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=True)) for row in full_rows]
    return _with_clashing_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))
    )


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return _with_clashing_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, schema))
    )


def invalid_vectors(dim: int) -> list[tuple]:
    tail = [1.0] * (dim - 1)
    malformed = [
        None,
        [],
        [None, *tail],
        [float("nan"), *tail],
        [float("-inf"), *tail],
        tail,
    ]
    return [
        (None, [1.0, *tail]),
        *((100_000 + 100 * i, vector) for i, vector in enumerate(malformed)),
    ]


def run_corpus_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def _with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(2).withColumns(dict.fromkeys(CLASHING_NAMES, lit("extra")))
