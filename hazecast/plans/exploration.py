"""Exploratory profiling of the model-ready data. A single run produces the source tables for all charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazecast.domain import (
    CATEGORICAL_PREDICTORS,
    DAILY_AQHI_COLUMNS,
    HISTORY_COLUMNS,
    HOUR_COUNT_COLUMNS,
    LABEL,
    MISSING_FLAGS,
    TARGET,
    WEATHER_MEASURES,
)
from hazecast.jobs import job
from hazecast.operators import distributions, quality
from hazecast.operators.association import correlation_matrix, compare_column_equality
from hazecast.operators.columns import existing_columns
from hazecast.plans.datasets import history_features
from hazecast.plans.gap_filling import build_model_ready, label_rate_by_flag
from hazecast.plans.profiling import (
    summarise_districts,
    summarise_months,
    summarise_stations,
)
from hazecast.session import run_concurrently
from hazecast.sources.inputs import repartition_small_scan
from hazecast.sources.records import read_records
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import staged

BOX_PLOT_COLUMNS = (*DAILY_AQHI_COLUMNS, *HISTORY_COLUMNS, *WEATHER_MEASURES)
PROFILE_COLUMNS = (*BOX_PLOT_COLUMNS, *HOUR_COUNT_COLUMNS, *MISSING_FLAGS)


def write_profile(output: OutputFolder, model_ready: DataFrame) -> DataFrame:
    """Write all profiles of a materialised model-ready table and return the numeric column profile.

    Profile columns absent from the table are skipped, e.g. if it was built without history features.
    """
    columns = existing_columns(model_ready, PROFILE_COLUMNS)
    run_concurrently(
        output.spark,
        lambda: output.save(
            "correlations",
            correlation_matrix(repartition_small_scan(model_ready), [*columns, LABEL]),
        ),
        lambda: _write_distributions(output, model_ready, columns),
        lambda: _write_summaries(output, model_ready),
    )
    label_pairs = output.read("correlations").filter(col("column_b") == LABEL)
    label_corr = label_pairs.select(
        col("column_a").alias("column_name"), col("correlation").alias("label_corr")
    )
    counts = output.read("reports/nulls").select("column_name", "n_values", "n_null")
    return counts.join(output.read("columns").drop("n_values"), "column_name").join(
        label_corr, "column_name"
    )


def _write_distributions(
    output: OutputFolder, model_ready: DataFrame, columns: list[str]
) -> None:
    value_counts = distributions.count_values(model_ready, columns, by=[LABEL])
    output.write_all(
        tables={"columns": lambda: distributions.describe(value_counts, columns)},
        exports={
            "histograms": lambda: distributions.histogram(value_counts),
            "box_stats": lambda: distributions.box_stats(
                value_counts.filter(col("column_name").isin(*BOX_PLOT_COLUMNS)), [LABEL]
            ),
        },
    )


def _write_summaries(output: OutputFolder, model_ready: DataFrame) -> None:
    output.write_all(
        exports={
            "station_summary": lambda: summarise_stations(model_ready),
            "district_summary": lambda: summarise_districts(model_ready),
            "monthly_summary": lambda: summarise_months(model_ready),
            "label_shares": lambda: quality.compute_value_shares(model_ready, [LABEL]),
            "label_rate_by_flag": lambda: label_rate_by_flag(model_ready),
            "text_columns": lambda: quality.describe_text(
                model_ready, CATEGORICAL_PREDICTORS
            ),
            "reports/size": lambda: quality.table_summary(
                model_ready, "obs_date", "station"
            ),
            "reports/nulls": lambda: quality.profile_nulls(model_ready),
            "reports/repeats": lambda: quality.count_duplicates(
                model_ready, {"whole_row": model_ready.drop(*HISTORY_COLUMNS).columns}
            ),
        }
    )
    if TARGET in model_ready.columns:
        output.export(
            "reports/target_against_label",
            compare_column_equality(model_ready, [TARGET, LABEL]),
        )


@job
def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the imputed daily records with their history features, and save the source tables for all charts."""
    history, imputed = run_concurrently(
        spark,
        lambda: staged(
            history_features(spark, data_dir).select("row_id", *HISTORY_COLUMNS)
        ),
        lambda: build_model_ready(read_records(spark, data_dir)),
    )
    model_ready = staged(imputed.join(history, "row_id", "left").drop("row_id"))
    return write_profile(OutputFolder(spark, output_dir), model_ready)
