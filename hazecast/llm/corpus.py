"""Corpus tables and the conventions shared by all text operators.

Documents have ``doc_id`` and ``text`` columns. Null text is treated as empty, and invalid UTF-8
bytes are treated as U+FFFD. Other columns may have any name: operators pass them through or ignore
them, and a column added by an operator overwrites an existing column of the same name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from hazecast.operators.columns import unique_column_name
from hazecast.operators.dedup import keep_first
from hazecast.sources.inputs import table_path

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint not null>"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels`` or ``embeddings`` table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitized_text() -> Column:
    """Return the ``text`` column as valid, non-null UTF-8."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def row_key(*extra_cols: str) -> Column:
    """Build a key from the id, text and ``extra_cols`` that distinguishes documents with null or duplicate ids."""
    # xxhash64 skips nulls, so include explicit null flags in the hash.
    text_hash = xxhash64("text", *extra_cols, *map(isnull, extra_cols))
    return struct(document_id(), text_hash.alias("text_hash")).alias("row_key")


def join_results(
    docs: DataFrame, results: DataFrame, *extra_cols: str, once: bool = False
) -> tuple[DataFrame, str]:
    """Left-join ``results``, which has one row per ``row_key(*extra_cols)``, onto the documents.

    Returns the documents with one added column, and that column's unique name. The column is a
    struct of the results, or null for an unmatched document. If ``once`` is set, the documents are
    deduplicated by key.
    """
    key = unique_column_name(docs, "_key")
    result_col = unique_column_name(docs, "_found")
    lookup = results.select(
        col("row_key").alias(key),
        struct(*results.drop("row_key").columns).alias(result_col),
    )
    keyed = docs.withColumn(key, row_key(*extra_cols))
    return (keep_first(keyed, [key], [key]) if once else keyed).join(
        lookup, key, "left"
    ).drop(key), result_col


def concat_binary(chunks: Column) -> Column:
    """Concatenate an array of binary values. Casting between binary and string preserves all bytes."""
    return array_join(chunks.cast("array<string>"), "").cast("binary")
