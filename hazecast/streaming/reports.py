"""Streaming ingestion that updates the hourly table as report files arrive or are superseded."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, trunc
from pyspark.sql.streaming import DataStreamWriter

from hazecast.domain import DAY_KEY, HOUR_KEY, STUDY_PERIOD, Period
from hazecast.jobs import job
from hazecast.operators.columns import empty_table
from hazecast.operators.dedup import keep_first
from hazecast.plans.hourly import RUN_COLUMNS, explode_runs_to_hours, deduplicate_runs
from hazecast.session import run_concurrently
from hazecast.sources import reports
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import staged
from hazecast.streaming.inbox import (
    FILES_PER_BATCH,
    run_available_now,
    build_merge_writer,
    replay_table,
)

_MONTH_KEY = list(reports.MONTH_KEY)
_FILE_COLUMNS = [*_MONTH_KEY, "file_id", "file_name"]
_FILE_NAME_KEY = [*_MONTH_KEY, "file_name"]
_RUN_KEY = [*DAY_KEY, *_FILE_NAME_KEY, "column_no", "line_no"]
_FILES_IN_USE_SCHEMA = "folder string, yyyymm string, file_id bigint, file_name string, readable boolean, obs_date date"
_FILE_YEAR_EXPR = "left(yyyymm, 4)"
_READING_MONTH_EXPR = "year(obs_date) * 100 + month(obs_date)"
_RUNS_PER_TASK = 20_000


class ReportIngest:
    """Merges micro-batches of report files into three stored tables.

    ``files_in_use`` tracks the current highest-priority file per folder and month, with one row for each
    month in which it has readings. ``runs`` retains every run parsed from these files, so cells dropped as
    duplicates can be restored when the file that took precedence is superseded. ``hourly`` holds the first
    cell of each hour.

    Each file is parsed once, and only station-days that gain or lose rows in a batch are deduplicated and
    rewritten. Readings are shuffled as runs and exploded to hourly rows only in the task that writes them.
    """

    def __init__(self, output: OutputFolder, period: Period) -> None:
        self._period = period
        self._spark = output.spark
        self._in_use = output.partitioned_table("files_in_use", _FILE_YEAR_EXPR)
        self._runs = output.keyed_table("runs", _READING_MONTH_EXPR, _RUN_KEY)
        self._hourly = output.keyed_table(
            "hourly", _READING_MONTH_EXPR, HOUR_KEY, rebalance=False
        )
        self._quarantine = output.partitioned_table(
            "quarantine/reports", _FILE_YEAR_EXPR
        )

    def merge(self, files: DataFrame) -> None:
        """Merge one micro-batch. ``files_in_use`` is written last, so a replayed batch selects the same files."""
        active_files = (
            self._in_use.read()
            if self._in_use.last_commit()
            else empty_table(self._spark, _FILES_IN_USE_SCHEMA)
        )
        new_runs = staged(
            reports.read_runs(
                reports.open_files(self._new_winners(files, active_files))
            )
        )
        winners = staged(
            new_runs.select(
                *_FILE_COLUMNS, "readable", trunc("obs_date", "month").alias("obs_date")
            ).distinct()
        )
        run_concurrently(
            self._spark,
            lambda: self._merge_hours(new_runs, winners, active_files),
            lambda: self._set_aside(winners),
        )
        self._in_use.upsert(winners, partial(_replace_superseded_rows, winners))

    def compact(self) -> None:
        """Rebuild the ``hourly`` partitions that have deltas from ``runs``. Call only when no batch is incomplete."""

        def rebuild_hourly_rows(months: Collection[str]) -> DataFrame:
            return _deduplicate_hours(
                self._runs.rows_for(
                    staged(self._in_use.read().select(*_FILE_NAME_KEY)), months
                )
            )

        if self._hourly.last_commit():
            self._hourly.compact(rows_of=rebuild_hourly_rows)

    def _merge_hours(
        self, new_runs: DataFrame, winners: DataFrame, active_files: DataFrame
    ) -> None:
        superseded_files = active_files.join(winners, _MONTH_KEY, "left_semi")
        affected_months = self._runs.partitions_of(
            winners.unionByName(superseded_files)
        )
        added_runs = new_runs.filter(isnotnull("station")).select(*RUN_COLUMNS)
        self._runs.append(added_runs)
        superseded_runs = staged(
            self._runs.rows_for(
                superseded_files.select(*_FILE_NAME_KEY), affected_months
            )
        )
        affected_days = (
            added_runs.unionByName(superseded_runs).select(*DAY_KEY).distinct()
        )
        candidate_runs = self._runs.rows_for(affected_days, affected_months).join(
            _replace_superseded_rows(winners, active_files, winners),
            _FILE_NAME_KEY,
            "left_semi",
        )
        removed_hours = reports.explode_runs(
            _repartition_by_month(superseded_runs, superseded_runs.count())
        )
        self._hourly.append(_deduplicate_hours(candidate_runs), removed_hours)

    def _new_winners(self, files: DataFrame, active_files: DataFrame) -> DataFrame:
        """Return the incoming files that have the highest priority for their folder and month."""
        incoming_files = reports.match_files_to_months(files, self._period).select(
            *_FILE_COLUMNS, "file_bytes"
        )
        existing_files = active_files.select(*_FILE_COLUMNS, lit(False).alias("is_new"))
        candidate_files = existing_files.unionByName(
            incoming_files.select(*_FILE_COLUMNS, lit(True).alias("is_new"))
        )
        selected_files = keep_first(
            candidate_files, _MONTH_KEY, [*reports.file_priority_order(), "is_new"]
        )
        return incoming_files.join(
            selected_files.filter("is_new"), _FILE_COLUMNS, "left_semi"
        )

    def _set_aside(self, winners: DataFrame) -> None:
        unreadable_files = winners.filter(~col("readable")).select(*_FILE_COLUMNS)
        self._quarantine.upsert(
            unreadable_files, lambda stored, new: stored.unionByName(new).distinct()
        )


def _deduplicate_hours(runs: DataFrame) -> DataFrame:
    """Return the first reading per station and hour in ``runs``, range-partitioned by month."""
    staged_runs = staged(runs)
    return explode_runs_to_hours(
        _repartition_by_month(deduplicate_runs(staged_runs), staged_runs.count())
    )


def _repartition_by_month(runs: DataFrame, n_runs: int) -> DataFrame:
    """Range-partition runs so that each task covers few months and can sort its hourly rows in memory.

    ``n_runs`` is the approximate row count, used to choose the number of partitions.
    """
    partitioned_runs = runs.repartitionByRange(
        n_runs // _RUNS_PER_TASK + 1, expr(_READING_MONTH_EXPR), "station"
    )
    return partitioned_runs.sortWithinPartitions(*HOUR_KEY)


def _replace_superseded_rows(
    winners: DataFrame, stored: DataFrame, new: DataFrame
) -> DataFrame:
    """Drop the ``stored`` rows whose folder and month appear in ``winners``, then union with ``new``."""
    return stored.join(winners, _MONTH_KEY, "left_anti").unionByName(new)


def build_report_writer(
    files: DataFrame, output: OutputFolder, period: Period = STUDY_PERIOD
) -> DataStreamWriter:
    """Build a writer that keeps ``hourly`` consistent with a batch run over all files received so far."""
    return build_merge_writer(
        output, "reports", files, ReportIngest(output, period).merge
    )


@job
def stream_report_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream report files into the hourly table, replacing a draft when a higher-priority file arrives."""
    output = OutputFolder(spark, output_dir)
    files = replay_table(
        output, data_dir, "report_files", "arrived_at", files_per_batch
    )
    run_available_now(build_report_writer(files, output, period))
    ReportIngest(output, period).compact()
    return output.read("hourly")
