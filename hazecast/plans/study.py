"""End-to-end study pipeline from raw files. Each stage is persisted before the next one reads it.

Rerunning with the same output folder resumes the pipeline: stages completed with the same inputs and
parameters are reused, while partially written stages are not visible to readers and are recomputed.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from hazecast.domain import (
    CATEGORICAL_PREDICTORS,
    DAY_KEY,
    SPLIT_DATE,
    STUDY_PERIOD,
    Period,
)
from hazecast.jobs import job
from hazecast.models.encoding import FeatureEncoder
from hazecast.models.training import DEFAULT_SETTINGS, TrainingSettings
from hazecast.operators.columns import require_columns, with_tag_columns
from hazecast.plans import districts, master, weather
from hazecast.plans.daily import aggregate_daily, build_sorted_features
from hazecast.plans.datasets import DATASET_COLUMNS, model_rows, write_splits
from hazecast.plans.exploration import write_profile
from hazecast.plans.gap_filling import build_model_ready, export_model_ready
from hazecast.plans.hourly import HOURLY_COLUMNS, INGEST_AUDIT_OUTPUTS, MonthlyReports
from hazecast.plans.modelling import run_experiment
from hazecast.session import run_concurrently
from hazecast.sources.inputs import check_table, fingerprint, read_table
from hazecast.sources.series import WEATHER_KINDS
from hazecast.storage.output import OutputFolder

RAW_TABLES = (
    "report_files",
    "air_stations",
    "district_shapes",
    "series_files",
    *(kind.catalogue for kind in WEATHER_KINDS),
)


class StudyPipeline:
    """The stages of one pipeline run. Each method updates its own tables and their upstream dependencies.

    ``10+`` is parsed as ``off_scale``, which defaults to null. ``overrides`` maps each listed ``station``
    to the district feature ``index_right``, taking precedence over the catalogue. Changing either
    recomputes only the stages that depend on it.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        period: Period,
        off_scale: float | None = None,
        overrides: DataFrame | None = None,
    ) -> None:
        input_fingerprint, *_ = run_concurrently(
            spark,
            partial(fingerprint, spark, data_dir, *RAW_TABLES),
            *(partial(check_table, spark, data_dir, name) for name in RAW_TABLES),
        )
        self.spark = spark
        self.data_dir = data_dir
        self.period = period
        self.off_scale = off_scale
        self.overrides = (
            None
            if overrides is None
            else districts.resolve_overrides(overrides, data_dir)
        )
        overrides_hash = (
            None
            if overrides is None
            else self.overrides.agg(bit_xor(xxhash64("*"))).first()[0]
        )
        self._sources = OutputFolder(
            spark, output_dir, stamp=f"{period.start}..{period.end} {input_fingerprint}"
        )
        self._readings, self._places = self._sources.restamped(
            off_scale
        ), self._sources.restamped(overrides_hash)
        self.output = self._sources.restamped(off_scale, overrides_hash)

    def hourly(self) -> DataFrame:
        """Write ``hourly`` from the reports, and list the months that produced no data."""
        if not (
            self._readings.is_finished("hourly")
            and self._sources.is_finished(*INGEST_AUDIT_OUTPUTS)
        ):
            monthly_reports = self._parse_reports()
            save_hourly = partial(
                self._readings.save,
                "hourly",
                partial(monthly_reports.hourly, self.off_scale),
            )
            run_concurrently(
                self.spark,
                save_hourly,
                partial(monthly_reports.write_findings, self._sources),
            )
        return require_columns(
            self.output.read("hourly"), HOURLY_COLUMNS, "the hourly table"
        )

    def daily(self, keep_hourly: bool = True) -> DataFrame:
        """Write ``daily``. If ``keep_hourly`` is false, the hourly table (by far the largest) is not persisted."""
        stored_hourly_df = self.hourly() if keep_hourly else None

        def build_features() -> DataFrame:
            hourly_df = (
                self._parse_reports().hourly(self.off_scale)
                if stored_hourly_df is None
                else stored_hourly_df
            )
            return build_sorted_features(aggregate_daily(hourly_df))

        return self._readings.save("daily", build_features)

    def station_maps(self) -> None:
        """Write the overrides and the station-to-district mappings for the air and weather catalogues."""
        weather_map_names = (kind.station_map for kind in WEATHER_KINDS)
        if self._places.is_finished("air_station_map") and self._sources.is_finished(
            *weather_map_names
        ):
            return
        if self.overrides is not None:
            self._places.export("overrides", self.overrides)
        grid = districts.build_district_grid(self.spark, self.data_dir)
        air_stations_df = districts.locate_air_stations(
            self._read("air_stations"), grid
        )
        run_concurrently(
            self.spark,
            partial(
                self._places.save,
                "air_station_map",
                districts.map_stations_to_districts(air_stations_df, self.overrides),
            ),
            partial(
                self._sources.write_all,
                districts.station_maps(self.spark, self.data_dir, grid),
            ),
        )

    def master(self, keep_hourly: bool = True, also: Sequence[str] = ()) -> DataFrame:
        """Write ``located_daily`` and ``master``, and report stations with no district and duplicate input keys.

        Weather is always written by district. ``also`` lists additional weather outputs to write.
        """
        weather_outputs = [weather.BY_DISTRICT, *also]
        daily_df, _ = run_concurrently(
            self.spark,
            partial(self.daily, keep_hourly),
            partial(
                weather.write_weather,
                self._sources,
                self.data_dir,
                WEATHER_KINDS,
                weather_outputs,
                self.period,
                self.station_maps,
            ),
        )
        weather_dfs = {
            kind.name: self.output.read(kind.table(weather.BY_DISTRICT))
            for kind in WEATHER_KINDS
        }
        air_df = self.output.save(
            "located_daily",
            districts.with_districts(daily_df, self.output.read("air_station_map")),
        )
        self.output.write_all(
            tables={"master": lambda: master.build_master(air_df, weather_dfs)},
            exports={
                "reports/input_repeats": lambda: master.count_duplicate_input_keys(
                    air_df, weather_dfs
                ),
                "reports/unlocated_stations": districts.find_unmatched_stations(air_df),
            },
        )
        return require_columns(
            self.output.read("master"), master.MASTER_COLUMNS, "the master table"
        )

    def model_ready(self) -> DataFrame:
        """Write ``model_ready``: the master table with missing weather values flagged and imputed."""
        return self._from_model_ready(lambda df: df)

    def profile(self) -> DataFrame:
        """Write the exploratory tables for ``model_ready`` to ``profile/`` and return the column profile."""
        return write_profile(self.output.subfolder("profile"), self.model_ready())

    def dataset(self, split_date: date) -> DataFrame:
        """Write ``dataset``: the label and predictors of the days with full history, split into train and test."""
        return self._from_model_ready(partial(self._write_dataset, split_date))

    def risk_report(
        self, split_date: date, categorical: Sequence[str], settings: TrainingSettings
    ) -> DataFrame:
        """Write the training and test sets and the experiment results, and return the model ranking."""
        return self._from_model_ready(
            partial(self._write_risk_report, split_date, categorical, settings)
        )

    def _from_model_ready(
        self, next_stage: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Write ``model_ready`` and apply ``next_stage`` to it. Exports run concurrently, as no stage reads them."""
        master_df = self.master(also=[weather.DAILY])

        def impute_and_run_next_stage() -> DataFrame:
            model_ready_df = self.output.save(
                "model_ready", lambda: build_model_ready(master_df)
            )
            return run_concurrently(
                self.spark,
                partial(next_stage, model_ready_df),
                partial(export_model_ready, self.output, model_ready_df),
            )[0]

        return run_concurrently(
            self.spark,
            impute_and_run_next_stage,
            partial(master.export_master, self.output, master_df),
        )[0]

    def _write_dataset(self, split_date: date, model_ready_df: DataFrame) -> DataFrame:
        dataset_df = require_columns(
            model_rows(model_ready_df, split_date),
            ("index_right", *DATASET_COLUMNS),
            "model rows",
        )
        return self.output.restamped(split_date).save("dataset", dataset_df)

    def _write_risk_report(
        self,
        split_date: date,
        categorical: Sequence[str],
        settings: TrainingSettings,
        model_ready_df: DataFrame,
    ) -> DataFrame:
        dataset_df = self._write_dataset(split_date, model_ready_df)
        encoder = FeatureEncoder.fit(dataset_df, categorical)
        output = self.output.restamped(split_date, sorted(categorical))
        ranking_df, _ = run_concurrently(
            self.spark,
            partial(
                run_experiment,
                output.restamped(settings),
                dataset_df,
                encoder,
                settings,
            ),
            partial(
                write_splits, output, dataset_df, encoder, [*DAY_KEY, "index_right"]
            ),
        )
        return ranking_df

    def _parse_reports(self) -> MonthlyReports:
        return MonthlyReports(self._read("report_files"), self.period)

    def _read(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table_name)


@job
def master_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    off_scale: float | None = None,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Join each labelled station-day from the reports to its district's rain, wind and temperature."""
    pipeline = StudyPipeline(spark, data_dir, output_dir, period, off_scale, overrides)
    master_df = pipeline.master(keep_hourly=False)
    master.export_master(pipeline.output, master_df)
    return master_df


@job
def master_merge_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    off_scale: float | None = None,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Count the duplicate keys in each input to the weather join, and the duplicates in its result."""
    pipeline = StudyPipeline(spark, data_dir, output_dir, period, off_scale, overrides)
    master.export_master(pipeline.output, pipeline.master(keep_hourly=False))
    before_df = pipeline.output.read("reports/input_repeats")
    after_df = pipeline.output.read("reports/master_repeats")
    return with_tag_columns(before_df, stage="before").unionByName(
        with_tag_columns(after_df, stage="after")
    )


@job
def raw_to_model_ready(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    off_scale: float | None = None,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Run or resume all data stages, from raw files to the model-ready table with imputed weather."""
    return StudyPipeline(
        spark, data_dir, output_dir, period, off_scale, overrides
    ).model_ready()


@job
def raw_to_exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    off_scale: float | None = None,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Run or resume all data stages, then write the profiling tables used for the exploratory charts."""
    return StudyPipeline(
        spark, data_dir, output_dir, period, off_scale, overrides
    ).profile()


@job
def raw_to_risk_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    split_date: date = SPLIT_DATE,
    categorical: Sequence[str] = CATEGORICAL_PREDICTORS,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    off_scale: float | None = None,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Run or resume the full pipeline, from raw files to the ranked comparison of six classifiers."""
    pipeline = StudyPipeline(spark, data_dir, output_dir, period, off_scale, overrides)
    return pipeline.risk_report(split_date, categorical, settings)
