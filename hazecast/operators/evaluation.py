"""Evaluate multiple binary classifiers at once from a DataFrame of scored rows.

Rows are aggregated to counts before the shuffle. Labels must be 0 or 1 and scores must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bround,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    floor,
    inline,
    least,
    lit,
    percentile_approx,
    struct,
    transform,
    try_divide,
    when,
)

from hazecast.operators.columns import existing_columns
from hazecast.operators.ordering import with_running_totals
from hazecast.storage.scratch import staged

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
METRICS = ("accuracy", "precision", "recall", "f1")
ERROR_TYPES = ("correct", "false_negative", "false_positive")

# Avoids division by zero when min-max scaling constant scores.
_RANGE_PADDING = 1e-8


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def confusion_counts(label_col: str, score_col: str, threshold: float) -> list[Column]:
    """Return the ``tn``, ``fp``, ``fn`` and ``tp`` aggregates. A score equal to the threshold predicts 1."""
    actual = col(label_col) == 1
    predicted = col(score_col) >= threshold
    conditions = (
        ~actual & ~predicted,
        ~actual & predicted,
        actual & ~predicted,
        actual & predicted,
    )
    return [
        count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_COLUMNS, conditions, strict=True)
    ]


def with_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add accuracy and the positive class's precision, recall and F1 to confusion matrix counts."""
    tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)
    return confusion_df.withColumns(
        {
            "accuracy": safe_divide(tp + tn, tn + fp + fn + tp),
            **_class_metrics(tp, fp, fn),
        }
    )


def threshold_metrics(
    scored_df: DataFrame,
    by: Sequence[str],
    label_col: str,
    score_col: str,
    thresholds: Sequence[float],
) -> DataFrame:
    """Compute confusion matrix counts and metrics per group and ``threshold`` in a single pass."""
    counts = (
        struct(lit(t).alias("threshold"), *confusion_counts(label_col, score_col, t))
        for t in thresholds
    )
    counts_df = scored_df.groupBy(*by).agg(array(*counts).alias("counts"))
    return with_metrics(counts_df.select(*by, inline("counts")))


def metrics_at_every_score(
    scored_df: DataFrame, by: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    """Like ``threshold_metrics``, using each distinct score in a group as a ``threshold``."""
    score_counts_df = scored_df.groupBy(*by, col(score_col).alias("threshold")).agg(
        *_class_counts(label_col)
    )
    count_cols = {"negatives": col("n_negative"), "positives": col("n_positive")}
    cumulative_df = with_running_totals(
        score_counts_df, count_cols, [desc("threshold")], by
    )
    fp = col("negatives.so_far")
    tp = col("positives.so_far")
    confusion_cols = {
        "tn": col("negatives.total") - fp,
        "fp": fp,
        "fn": col("positives.total") - tp,
        "tp": tp,
    }
    return with_metrics(
        cumulative_df.withColumns(confusion_cols).select(
            *by, "threshold", *CONFUSION_COLUMNS
        )
    )


def calibration(
    scored_df: DataFrame, by: Sequence[str], label_col: str, prob_col: str, bins: int
) -> DataFrame:
    """Compare the mean predicted probability with the observed positive rate in equal-width probability bins."""
    bin_no = least(floor(col(prob_col) * bins) + 1, lit(bins)).cast("int")
    return scored_df.groupBy(*by, bin_no.alias("bin_no")).agg(
        count("*").alias("n_forecasts"),
        avg(prob_col).alias("mean_prob"),
        avg(label_col).alias("positive_rate"),
        avg(F.pow(col(prob_col) - col(label_col), 2)).alias("brier_score"),
    )


def round_metrics(metrics_df: DataFrame, digits: int = 4) -> DataFrame:
    """Round any metric columns present, using half-even rounding."""
    metric_cols = existing_columns(metrics_df, (*METRICS, "roc_auc"))
    return metrics_df.withColumns({name: bround(name, digits) for name in metric_cols})


def classification_report(metrics_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Report precision, recall, F1 and support for each class present, plus macro and weighted averages."""
    tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)
    negative = _class_metrics(tn, fn, fp)
    positive = _class_metrics(tp, fp, fn)
    has_negative = (tn + fp + fn > 0).cast("int")
    has_positive = (tp + fp + fn > 0).cast("int")
    total = tn + fp + fn + tp

    def build_report_row(
        name: str, weight_0: Column, weight_1: Column, support: Column
    ) -> Column:
        weight = weight_0 + weight_1
        scores = (
            safe_divide(
                weight_0 * negative[key] + weight_1 * positive[key], weight
            ).alias(key)
            for key in positive
        )
        return when(
            weight > 0,
            struct(lit(name).alias("report_row"), *scores, support.alias("support")),
        )

    report_rows = array(
        build_report_row("0", has_negative, lit(0), tn + fp),
        build_report_row("1", lit(0), has_positive, tp + fn),
        build_report_row("macro avg", has_negative, has_positive, total),
        build_report_row("weighted avg", tn + fp, tp + fn, total),
    )
    return metrics_df.select(*by, inline(array_compact(report_rows)), "accuracy")


def roc_auc(
    scored_df: DataFrame, by: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    """Compute the exact ROC AUC per group. Ties count as half, and the AUC is null if a class is missing."""
    score_counts_df = scored_df.groupBy(*by, score_col).agg(*_class_counts(label_col))
    cumulative_df = with_running_totals(
        score_counts_df, {"negatives": col("n_negative")}, [score_col], by
    )
    return cumulative_df.groupBy(*by).agg(
        F.sum("n_positive").alias("n_positive"),
        F.sum("n_negative").alias("n_negative"),
        _auc_aggregate("negatives.so_far"),
    )


def approx_roc_auc(
    df: DataFrame,
    by: Sequence[str],
    label_col: str,
    score_col: str,
    max_error: float = 0.004,
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``max_error``, in one pass and without sorting the input.

    Each class is summarised by evenly spaced quantiles from a mergeable sketch, and the AUC is computed
    from the two summaries. Quantile spacing and sketch error each shift a class's distribution by at most
    a quarter of ``max_error``. Unlike with fixed bins, this bound holds however tightly the scores cluster.
    """
    n_points = round(2 / max_error)
    midpoints = F.expr(
        f"array({', '.join(f'{(i + 0.5) / n_points}D' for i in range(n_points))})"
    )

    def class_quantiles(label: int) -> Column:
        quantiles = percentile_approx(
            when(col(label_col) == label, col(score_col)), midpoints, 2 * n_points
        )
        labelled = transform(
            quantiles, lambda q: struct(q.alias(score_col), lit(label).alias(label_col))
        )
        return coalesce(labelled, array())

    summaries_df = df.groupBy(*by).agg(
        struct(*_class_counts(label_col)).alias("sizes"),
        concat(class_quantiles(0), class_quantiles(1)).alias("points"),
    )
    quantiles_df = summaries_df.select(*by, "sizes", inline("points"))
    counts_df = quantiles_df.groupBy(*by, "sizes", score_col).agg(
        *_class_counts(label_col)
    )
    # Each group now has at most 2 * n_points rows, so a plain window is safe.
    cumulative_df = counts_df.withColumn(
        "negatives_so_far",
        F.sum("n_negative").over(Window.partitionBy(*by).orderBy(score_col)),
    )
    return (
        cumulative_df.groupBy(*by, "sizes")
        .agg(_auc_aggregate("negatives_so_far"))
        .select(*by, "sizes.*", "roc_auc")
    )


def with_min_max_scores(
    df: DataFrame, by: Sequence[str], margin_col: str, output_col: str
) -> DataFrame:
    """Add a column that min-max scales unbounded scores to [0, 1] within each group."""
    ranges_df = df.groupBy(*by).agg(
        F.min(margin_col).alias("_low"), F.max(margin_col).alias("_high")
    )
    scaled_score = (col(margin_col) - col("_low")) / (
        col("_high") - col("_low") + _RANGE_PADDING
    )
    return df.join(staged(ranges_df), list(by), "left").select(
        *df.columns, scaled_score.alias(output_col)
    )


def error_type(label_col: str, prediction_col: str) -> Column:
    """Classify each prediction as ``correct``, ``false_negative`` or ``false_positive``."""
    actual = col(label_col)
    predicted = col(prediction_col)
    return (
        when(actual > predicted, "false_negative")
        .when(actual < predicted, "false_positive")
        .otherwise("correct")
    )


def error_counts(
    errors_df: DataFrame, dimensions: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Cross-tabulate ``error_type`` against the non-null string values (``group_value``) of each ``dimension``."""
    dimensions_df = errors_df.select(
        *by, "error_type", *(expr.alias(name) for name, expr in dimensions.items())
    )
    return (
        dimensions_df.unpivot(
            [*by, "error_type"], list(dimensions), "dimension", "group_value"
        )
        .filter(col("group_value").isNotNull())
        .groupBy(*by, "dimension", "group_value")
        .agg(*(count_if(col("error_type") == name).alias(name) for name in ERROR_TYPES))
    )


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def _class_counts(label_col: str) -> list[Column]:
    return [
        count_if(col(label_col) == 1).alias("n_positive"),
        count_if(col(label_col) == 0).alias("n_negative"),
    ]


def _auc_aggregate(cumulative_negatives_col: str) -> Column:
    """Aggregate per-score class counts into ROC AUC. Uses doubles because the products can overflow 64-bit integers."""
    positives = col("n_positive").cast("double")
    negatives = col("n_negative")
    negatives_below = col(cumulative_negatives_col) - negatives / 2
    return try_divide(
        F.sum(positives * negatives_below), F.sum(positives) * F.sum(negatives)
    ).alias("roc_auc")
