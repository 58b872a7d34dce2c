"""Pipeline that turns raw documents into a deduplicated, mixed and tokenized training corpus.

Each stage consumes the full output of the previous stage, and all but the last return the
``documents`` schema. Every stage accepts null or empty texts, null or duplicate ids and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from hazecast.llm import bpe, jaccard, line_dedup, mixing, quality
from hazecast.llm.corpus import WORD_PATTERN, read_corpus_table, sanitized_text
from hazecast.llm.queries import load_default_vocabulary, train_quality_model
from hazecast.sources.inputs import fingerprint, repartition_small_scan
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import staging_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in ``sf_dir`` and drop the documents it rejects."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return quality.filter_by_quality_score(
        repartition_small_scan(docs, "doc_id"), train_quality_model(docs, sf_dir)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources from all but their first document, and drop documents left empty."""
    cleaned_df = line_dedup.remove_boilerplate_lines(
        docs.select(*DOCUMENT_COLUMNS), keep_first=True
    )
    is_unchanged = col("n_removed_lines") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = cleaned_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id per cluster. Rows with a null id are dropped."""
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to cyclic weights of 1, 2, 3. Documents without words are dropped."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute ``token_ids`` for every row, including duplicates, and flag whether they decode back to the text."""
    vocabulary = load_default_vocabulary()
    encoded_df = bpe.with_token_ids(
        repartition_small_scan(docs.select(*DOCUMENT_COLUMNS), "doc_id"), vocabulary
    )
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    round_trips = (
        vocabulary.decode("token_ids") == sanitized_text().cast("binary")
    ).alias("round_trips")
    return encoded_df.select(
        "doc_id", "lang", "source", "token_ids", n_tokens, round_trips
    )


STAGES = [
    ("quality_filter", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet under the stage's name.

    A rerun with the same ``output_dir`` resumes after the last completed stage, unless the input has changed.
    """
    output = OutputFolder(
        spark,
        output_dir,
        fingerprint(spark, sf_dir, "documents", "labels") if output_dir else None,
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with staging_scope():
            docs = (
                output.read(name)
                if output.is_finished(name)
                else output.save(name, stage(spark, docs, sf_dir))
            )
    return docs
