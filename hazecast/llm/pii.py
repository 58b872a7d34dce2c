"""PII detection and redaction using candidate spans and gradient-boosted trees.

Generators produce candidate spans, which may overlap. Well-formed email addresses, IPv4 addresses,
card numbers and international phone numbers are base spans and are always redacted. The remaining
candidates are scored on format and context features, and are redacted if their calibrated
probability meets a threshold.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    create_map,
    desc,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from hazecast.llm.corpus import ROW_KEY_TYPE, join_results, row_key, sanitized_text
from hazecast.llm.pii_candidates import PII_KINDS, propose
from hazecast.llm.spans import redact_spans
from hazecast.storage.scratch import checkpoint_eagerly, staging_scope

# Minimum calibrated probability for redaction. Phone is stricter because many non-PII numbers look like phone numbers.
THRESHOLDS = {"email": 0.7, "ip": 0.7, "card": 0.7, "phone": 0.85}

_FITTING_TASKS = 2
_CANDIDATE_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_base": pa.bool_(),
        "values": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class PiiModel:
    """A gradient-boosted tree classifier with isotonic probability calibration."""

    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    @classmethod
    def fit(
        cls,
        annotated_docs: DataFrame,
        max_candidates: int = 100_000,
        n_trees: int = 12,
        seed: int = 0,
    ) -> "PiiModel":
        """Train on documents with ground-truth ``spans``, using at most ``max_candidates`` candidates.

        Three quarters of the documents are used to train the trees and the rest for calibration.
        """
        ground_truth = (
            annotated_docs.select(row_key(), inline("spans"))
            .select("row_key", "kind", "start", "end")
            .distinct()
        )
        row_hash = xxhash64("row_key", lit(seed))
        labelled = find_candidate_spans(annotated_docs).join(
            ground_truth.withColumn("label", lit(1)), ground_truth.columns, "left"
        )
        sample = (
            labelled.fillna({"label": 0})
            .orderBy(row_hash, *ground_truth.columns)
            .limit(max_candidates)
        )
        with staging_scope():
            sample = checkpoint_eagerly(
                sample.repartition(_FITTING_TASKS).sortWithinPartitions(
                    *ground_truth.columns
                )
            )
            is_calibration = pmod(row_hash, lit(4)) == 0
            trees = GBTClassifier(
                maxIter=n_trees, maxDepth=5, stepSize=0.4, seed=seed
            ).fit(sample.filter(~is_calibration))
            isotonic = IsotonicRegression(
                featuresCol="probability", featureIndex=1, predictionCol="chance"
            )
            return cls(
                trees, isotonic.fit(trees.transform(sample.filter(is_calibration)))
            )

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add a ``chance`` column with the calibrated probability that each candidate is PII."""
        return self.calibration.transform(self.trees.transform(candidates)).select(
            *candidates.columns, "chance"
        )


def find_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return ``row_key``, ``kind``, ``start``, ``end``, ``is_base`` and ``features`` for each candidate span."""

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array(
                (list(propose(text.as_py())) for text in batch["text"]),
                pa.list_(_CANDIDATE_TYPE),
            )
            keys = batch["row_key"].take(spans.value_parent_indices())
            yield pa.record_batch(
                [keys, *spans.flatten().flatten()], ["row_key", *_CANDIDATE_TYPE.names]
            )

    schema = f"row_key {ROW_KEY_TYPE}, kind string, start int, end int, is_base boolean, values array<double>"
    candidates = docs.select(row_key(), sanitized_text().alias("text")).mapInArrow(
        generate_candidates, schema
    )
    return candidates.withColumn("features", array_to_vector("values")).drop("values")


def with_pii_spans(
    docs: DataFrame, model: PiiModel, thresholds: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Add ``spans`` with ``kind``, ``start``, ``end``, ``is_base`` and ``chance``, sorted by kind and start.

    Thresholds are inclusive, and a kind without a threshold yields only base spans. A model-detected
    span is dropped if it is contained in another span. Null and empty texts have no spans, and long
    texts are never truncated. All rows are preserved, including those with null or duplicate ids.
    """
    threshold_map = create_map(
        *(
            lit(item)
            for kind in PII_KINDS
            for item in (kind, thresholds.get(kind, float("inf")))
        )
    )
    is_pii = col("is_base") | (col("chance") >= threshold_map[col("kind")])
    # Spans from duplicate rows are deduplicated map-side, so the window function sees each only once.
    detected = (
        model.score(find_candidate_spans(docs))
        .filter(is_pii)
        .drop("features")
        .distinct()
    )

    span_window = Window.partitionBy("row_key").orderBy(
        "start", desc("end"), desc("is_base"), "kind"
    )
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    filtered = detected.withColumn("reach", zeroifnull(max_prev_end)).filter(
        col("is_base") | (col("end") > col("reach"))
    )

    span = struct("kind", "start", "end", "is_base", "chance").alias("span")
    sorted_spans = sort_array(
        collect_set(struct(array_position(lit(list(PII_KINDS)), col("kind")), span))
    )
    joined, result_col = join_results(
        docs, filtered.groupBy("row_key").agg(sorted_spans["span"].alias("spans"))
    )
    return joined.withColumn("spans", coalesce(col(result_col).spans, array())).drop(
        result_col
    )


def redact_pii(
    docs: DataFrame, model: PiiModel, thresholds: Mapping[str, float] = THRESHOLDS
) -> DataFrame:
    """Apply ``with_pii_spans`` and replace each span with a placeholder such as ``<email>``. Null texts stay null."""
    redacted_text = when(
        col("text").isNotNull(), redact_spans(sanitized_text(), col("spans"))
    )
    return with_pii_spans(docs, model, thresholds).withColumn("text", redacted_text)
