"""Operational forecast of each station's next-day risk, using a saved model."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, desc, when

from hazecast.domain import DAY_KEY, DEFAULT_THRESHOLD, SPLIT_DATE
from hazecast.functions.readings import threshold_flag
from hazecast.jobs import job
from hazecast.models.logistic import LogisticModel
from hazecast.models.training import TrainingSet
from hazecast.operators.columns import empty_table
from hazecast.operators.dedup import keep_first
from hazecast.operators.imputation import MedianCascade
from hazecast.plans.daily import has_full_history
from hazecast.plans.datasets import build_history, build_dataset_from_history
from hazecast.plans.gap_filling import (
    MEDIAN_IMPUTED_COLUMNS,
    MEDIAN_GROUPINGS,
    impute_weather,
    fit_weather_medians,
)
from hazecast.sources.records import filter_labelled, read_records
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import staged

_FORECAST_SCHEMA = "station string, obs_date date, forecast_date date, status string, prob double, pred int"


@dataclass(frozen=True)
class Forecaster:
    """Fitted state for inference: the weather imputation medians and the classifier, which has its own medians."""

    weather_medians: MedianCascade
    classifier: LogisticModel

    def save(self, folder: OutputFolder) -> None:
        """Write the weather medians and the classifier as tables under ``model/``."""
        folder.write_all(
            {
                "model/weather_medians": self.weather_medians.to_table(),
                "model/classifier": self.classifier.to_table(),
            }
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> "Forecaster":
        """Load a forecaster written by ``save``, in the same or a later Spark application."""
        medians = MedianCascade.from_table(
            folder.read("model/weather_medians"),
            MEDIAN_IMPUTED_COLUMNS,
            MEDIAN_GROUPINGS,
        )
        return cls(medians, LogisticModel.from_table(folder.read("model/classifier")))

    def forecast(self, records: DataFrame) -> DataFrame:
        """Score each station's latest day without refitting. Days with incomplete history get a null prediction."""
        return self.forecast_days(build_history(records))

    def forecast_days(self, history: DataFrame) -> DataFrame:
        """Forecast like ``forecast``, but from the precomputed output of ``build_history``."""
        latest = keep_first(history, ["station"], [desc("obs_date")])
        prob = when(has_full_history(), col("prob"))
        return self.classifier.score(
            impute_weather(latest, self.weather_medians)
        ).select(
            *DAY_KEY,
            date_add("obs_date", 1).alias("forecast_date"),
            when(has_full_history(), "scored").otherwise("no_history").alias("status"),
            prob.alias("prob"),
            threshold_flag(prob, DEFAULT_THRESHOLD).alias("pred"),
        )


@job
def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_date: date = SPLIT_DATE,
) -> DataFrame:
    """Fit, save and reload the balanced logistic model, then write each station's next-day forecast."""
    records = read_records(spark, data_dir)
    medians = fit_weather_medians(filter_labelled(records))
    history = staged(build_history(records), release_shuffles=True)
    training = TrainingSet.prepare(
        staged(
            build_dataset_from_history(history, split_date, medians),
            release_shuffles=True,
        )
    )
    if training is None:
        return empty_table(spark, _FORECAST_SCHEMA)
    output = OutputFolder(spark, output_dir)
    Forecaster(medians, LogisticModel.fit(training, balanced=True)).save(output)
    return output.save("forecasts", Forecaster.load(output).forecast_days(history))
