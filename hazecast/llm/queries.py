"""Queries that run each operator on a full table in a data directory, with digests for comparing runs."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, octet_length, sha2, size

from hazecast.llm import (
    bpe,
    jaccard,
    line_dedup,
    mixing,
    pii,
    quality,
    secret_scan,
    substring_dedup,
    top_k,
)
from hazecast.llm.corpus import read_corpus_table, sanitized_text
from hazecast.llm.nearest import BitIndex
from hazecast.llm.pii_candidates import PII_KINDS
from hazecast.llm.pii_examples import generate_synthetic_examples
from hazecast.llm.spans import format_spans
from hazecast.sources.inputs import repartition_small_scan

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
QUERY_STRIDE = 100


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with counts and a digest of the base rule matches."""
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    findings = secret_scan.find_secrets(_read_documents(spark, data_dir))
    return _summarize_spans(
        findings, F.filter("spans", lambda span: span.kind.isin(kinds)), kinds
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the base spans."""
    findings = pii.with_pii_spans(
        _read_documents(spark, data_dir),
        pii.PiiModel.fit(generate_synthetic_examples(spark)),
    )
    return _summarize_spans(
        findings, F.filter("spans", lambda span: span.is_base), PII_KINDS
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, which appear in many sources, from each document."""
    cleaned = line_dedup.remove_boilerplate_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return cleaned.select("doc_id", "source", "n_removed_lines", "text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours by Euclidean distance for every 100th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return BitIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def top_scoring_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 matches by integer inner product for every 100th embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return top_k.top_inner_products(
        embeddings, embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix with cyclic source weights 1, 2, 3."""
    docs = _read_documents(spark, data_dir)
    copy_counts = mixing.sample_copy_counts(docs, mixing.cyclic_weights(docs))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    vocabulary = load_default_vocabulary(tokenizer_dir)
    encoded = bpe.with_token_ids(_read_documents(spark, data_dir), vocabulary)
    return encoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(vocabulary.packed("token_ids"), 256).alias("ids_sha256"),
        sha2(vocabulary.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained without the 25% holdout set."""
    model = train_quality_model(
        read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    scored = quality.with_quality_score(_read_documents(spark, data_dir), model)
    predicted = (col("score") >= quality.MIN_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning removal counts and a digest of what remains."""
    deduplicated = substring_dedup.remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_bytes = octet_length(sanitized_text()).cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set reserved for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    return quality.fit_quality_model(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def _summarize_spans(
    findings: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(col("base")), 256).alias("base_sha256")
    with_base_spans = findings.select("doc_id", "spans", base_spans.alias("base"))
    return with_base_spans.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(col("spans")).alias("spans"),
    )
