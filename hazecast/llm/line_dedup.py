"""Removal of boilerplate lines that occur on many sites, such as banners, footers and licence notices.

Each line's distinct site count is estimated with a HyperLogLog sketch. Sketches are merged map-side
before the shuffle, so even a line on a third of all pages costs only one small row per task. Exact
counts are computed only for lines whose estimate is within the error margin of the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from hazecast.functions.building import exact_column, let
from hazecast.functions.text import trimmed
from hazecast.llm.corpus import join_results, row_key, sanitized_text
from hazecast.storage.scratch import leaves_only_result, staged

MIN_SITES = 10
SKETCH_BITS = 10

# Estimates more than this many standard errors from the threshold skip the exact count.
_STANDARD_ERRORS = 6


def hash_lines(docs: DataFrame, site: str = "source") -> DataFrame:
    """Return the ``row_key``, ``site``, ``line_no`` and ``line_hash`` of every non-blank line.

    Lines are split on LF and trimmed of surrounding whitespace before hashing. Sites are hashed as well.
    """
    exploded_lines = posexplode(split(sanitized_text(), "\n")).alias("line_no", "line")
    lines = docs.select(
        row_key(), xxhash64(exact_column(site)).alias("site"), exploded_lines
    )
    return (
        lines.filter(trimmed("line") != "")
        .withColumn("line_hash", xxhash64(trimmed("line")))
        .drop("line")
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``line_hash``, ``n_sites``, ``is_exact`` and ``first_doc_id`` of lines on at least ``min_sites`` sites."""
    margin = min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    stats = lines.groupBy("line_hash").agg(
        estimate.alias("n_sites"), F.min("row_key.doc_id").alias("first_doc_id")
    )
    candidates = staged(stats.filter(col("n_sites") >= math.floor(min_sites - margin)))

    is_borderline = col("n_sites") <= math.ceil(min_sites + margin)
    exact_counts = (
        lines.join(candidates.filter(is_borderline), "line_hash")
        .groupBy("line_hash", "first_doc_id")
        .agg(count_distinct("site").alias("n_sites"), lit(True).alias("is_exact"))
        .filter(col("n_sites") >= min_sites)
    )
    return (
        candidates.filter(~is_borderline)
        .withColumn("is_exact", lit(False))
        .unionByName(exact_counts)
    )


def remove_boilerplate_lines(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites from ``text``, and add ``n_removed_lines``.

    With ``keep_first``, such a line is kept in the document with the smallest id, so one copy of a
    widely syndicated article remains. Repeats within a site do not count, all null sites count as one
    site, and blank lines are kept. Null and empty texts are unchanged, long texts are not truncated,
    and all rows are preserved, including those with a null or duplicate id.
    """
    joined, result_col = join_results(
        docs, _find_lines_to_remove(docs, site, min_sites, keep_first, sketch_bits)
    )
    line_nos = col(result_col).line_nos

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = when(line_nos.isNull(), col("text")).otherwise(
        let(split(sanitized_text(), "\n"), rebuild_text)
    )
    n_removed = zeroifnull(array_size(line_nos)).cast("bigint")
    return joined.withColumns({"text": text, "n_removed_lines": n_removed}).drop(
        result_col
    )


@leaves_only_result
def _find_lines_to_remove(
    docs: DataFrame, site: str, min_sites: int, keep_first: bool, sketch_bits: int
) -> DataFrame:
    lines = staged(hash_lines(docs, site))
    # Both sides are staged tables, so Spark can broadcast a small side or otherwise split skewed join keys.
    matches = lines.join(
        staged(find_boilerplate_lines(lines, min_sites, sketch_bits)), "line_hash"
    )
    if keep_first:
        matches = matches.filter(~col("row_key.doc_id").eqNullSafe(col("first_doc_id")))
    return matches.groupBy("row_key").agg(collect_set("line_no").alias("line_nos"))
