"""Mixing sources to target weights by systematic sampling.

Within each source, expected copy counts are cumulatively summed from one random offset, and a
document is sampled once for every integer that its interval crosses. Each document therefore gets
its expected count rounded up or down. Documents are ordered by size, so a source deviates from its
target by less than the size of its largest document.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from hazecast.llm.corpus import WORD_PATTERN, join_results, row_key, sanitized_text
from hazecast.operators.ordering import with_rank, with_running_totals
from hazecast.storage.scratch import leaves_only_result, staged

# Decimal sums are exact in any order, so the sample does not depend on the partitioning.
_DECIMAL_TYPE = "decimal(18, 12)"


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` over the sources in code point order, nulls last."""
    ranked = with_rank(
        docs.select("source").distinct(), "source_no", [asc_nulls_last("source")]
    )
    weight = lit([float(value) for value in cycle])[
        ((col("source_no") - 1) % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def with_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Add a ``target`` to each ``source`` and ``source_size``, allocated from ``share`` times the total size.

    Targets are proportional to the weights but capped at ``max_epochs`` times the source's size. The
    excess is redistributed to the other sources by weight. Sources without a positive weight get 0.
    """
    source_weights = weights.groupBy(col("source").alias("weighted")).agg(
        F.sum("weight").alias("weight")
    )
    sources = staged(
        sizes.join(source_weights, col("source").eqNullSafe(col("weighted")), "left")
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)

    # Water-filling: sources reach their caps in order of cap / weight. Assuming the wrong sources are capped
    # can only underestimate the remaining words per unit of weight, so the true value is the maximum.
    sum_cols = {"limits": cap, "weights": weight}
    cumulative = with_running_totals(
        sources.filter(weight > 0), sum_cols, [cap / weight, "source"]
    )
    remaining_words = budget - (col("limits.so_far") - cap)
    remaining_weight = col("weights.total") - col("weights.so_far") + weight
    words_per_weight = (
        cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = when(weight > 0, least(cap, weight * words_per_weight)).otherwise(0.0)
    return sources.select("source", "source_size", target.alias("target"))


def sample_copy_counts(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies``.

    Null is treated as a separate source. Null texts and texts without words have size 0 and no copies,
    and texts are never truncated. Ties in size are broken by a seeded hash. Rows with the same id, text
    and source are all counted, and are sampled as one unit. Empty input gives empty output.
    """
    joined = docs.select(row_key("source")).join(
        _compute_copy_counts(docs, weights, share, max_epochs, seed), "row_key"
    )
    return joined.select(
        "row_key.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus: each row, with all its columns, repeated according to ``sample_copy_counts``."""
    sampled = _compute_copy_counts(docs, weights, share, max_epochs, seed).filter(
        col("copies") > 0
    )
    joined, result_col = join_results(
        docs, sampled.select("row_key", "copies"), "source"
    )
    return joined.withColumn(
        result_col, explode(sequence(lit(1), col(result_col).copies))
    ).drop(result_col)


@leaves_only_result
def _compute_copy_counts(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: int, seed: int
) -> DataFrame:
    size = (
        regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("bigint").alias("size")
    )
    unique_docs = staged(
        docs.groupBy(row_key("source"), "source", size).agg(count("*").alias("n_rows"))
    )
    n_words = col("size") * col("n_rows")
    sizes = unique_docs.groupBy("source").agg(F.sum(n_words).alias("source_size"))
    targets = staged(
        with_source_targets(sizes, weights, share, max_epochs).withColumnRenamed(
            "source", "planned"
        )
    )
    with_targets = unique_docs.join(
        targets, col("source").eqNullSafe(col("planned"))
    ).drop("planned")

    expected = (
        when(col("size") > 0, col("target") / col("source_size"))
        .otherwise(0)
        .cast(_DECIMAL_TYPE)
    )
    sort_keys = [n_words, xxhash64("row_key", lit(seed)), "row_key"]
    cumulative = with_running_totals(
        with_targets, {"expected": expected}, sort_keys, by=["source"]
    )
    offset = (pmod(xxhash64("source", lit(seed)), lit(10**9)) / 10**9).cast(
        _DECIMAL_TYPE
    )
    upper = offset + col("expected.so_far")
    return cumulative.withColumn(
        "copies", (floor(upper) - floor(upper - expected)).cast("int")
    ).drop("expected")
