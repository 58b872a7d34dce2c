"""CSV export of the study's tables, with control totals for downstream reconciliation."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from hazecast.domain import (
    DAY_KEY,
    LABEL,
    NUMERIC_PREDICTORS,
    SPLIT_DATE,
    STUDY_PERIOD,
    Period,
)
from hazecast.jobs import job
from hazecast.models.encoding import SPLITS, FeatureEncoder, filter_split
from hazecast.models.training import DEFAULT_SETTINGS, TrainingSettings, TrainingSet
from hazecast.models.trees import TreeModel
from hazecast.operators.columns import with_tag_columns, union_all
from hazecast.operators.quality import control_totals
from hazecast.plans import weather
from hazecast.plans.datasets import build_split_tables
from hazecast.plans.forecasts import with_error_types
from hazecast.plans.study import StudyPipeline
from hazecast.sources.series import TEMP_KIND, WEATHER_KINDS


@job
def study_csv_handover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    split_date: date = SPLIT_DATE,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the study's tables to ``handover/`` and return their control totals.

    The exports cover station-days with locations, weather, the train and test sets, and the random
    forest's errors. Encoded predictors are written in long format, with one row per non-zero feature.
    Very large exports are gzipped.
    """
    study = StudyPipeline(spark, data_dir, output_dir, period)
    dataset = study.dataset(split_date)
    encoder = FeatureEncoder.fit(dataset)
    output = study.output.restamped(split_date, settings).subfolder("handover")
    daily_weather = {
        kind.name: study.output.read(kind.table(weather.DAILY))
        for kind in WEATHER_KINDS
    }
    tables = {
        "located_days": study.output.read("located_daily"),
        **{
            name: df.drop(*weather.source_line_columns(TEMP_KIND))
            for name, df in daily_weather.items()
        },
        **{split: filter_split(dataset, split).drop("split") for split in SPLITS},
    }
    n_rows = _estimate_row_counts(tables)
    tables["errors"] = partial(_compute_forest_errors, dataset, encoder, settings)
    encoded_tables = build_split_tables(
        dataset, encoder, [*DAY_KEY, "index_right"], long_form=True
    )
    output.write_all(exports=tables | encoded_tables, n_rows=n_rows)
    totals = union_all(
        with_tag_columns(control_totals(output.read(name)), table_name=name)
        for name in tables
    )
    # A forest retrained downstream would predict differently, so model output columns are counted but not totalled.
    is_data_column = ~col("column_name").isin("prob", "pred", "error_type")
    comparable_totals = {
        name: when(is_data_column, col(name)) for name in ("n_distinct", "total")
    }
    output.export("control_totals", totals.withColumns(comparable_totals))
    return output.read("control_totals")


def _estimate_row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Count the rows of the materialised tables, and estimate those of the exports derived from the train and test sets."""
    n_rows = {name: table.count() for name, table in tables.items()}
    rows_per_day = {
        "encoded": len(NUMERIC_PREDICTORS),
        "predictors": len(NUMERIC_PREDICTORS),
        "labels": 1,
    }
    estimates = {
        f"{split}_{suffix}": n_rows[split] * multiplier
        for split in SPLITS
        for suffix, multiplier in rows_per_day.items()
    }
    return n_rows | estimates | {"errors": n_rows["test"]}


def _compute_forest_errors(
    dataset: DataFrame, encoder: FeatureEncoder, settings: TrainingSettings
) -> DataFrame:
    """Score the test set with a class-balanced random forest. Return no rows if the training set lacks a class."""
    test = filter_split(dataset, "test").drop("split")
    training = TrainingSet.prepare(dataset, encoder=encoder)
    if training is None:
        return with_error_types(
            test.limit(0).withColumn("prob", lit(None).cast("double")), LABEL
        )
    return with_error_types(
        TreeModel.fit_forest(training, True, settings).score(test), LABEL
    )
