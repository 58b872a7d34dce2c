"""Ingestion of a period's report files into one reading per station and hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when, zeroifnull

from hazecast.domain import DAY_KEY, HOUR_KEY, Period
from hazecast.functions.readings import parse_aqhi_columns
from hazecast.operators.dedup import keep_first
from hazecast.session import get_shuffle_partitions
from hazecast.sources import reports
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import checkpoint_eagerly, staged

HOURLY_COLUMNS = (*HOUR_KEY, "aqhi", "has_asterisk", "folder", "source_file", "yyyymm")
# Deduplication order: where reports overlap, the first cell in this order is kept for each station-hour.
CELL_ORDER = ("yyyymm", "folder", "column_no", "line_no")
RUN_COLUMNS = (*HOUR_KEY, *CELL_ORDER, "file_name", "n_hours", "tokens")
INGEST_AUDIT_OUTPUTS = (
    "reports/ingest_log",
    "reports/missing_months",
    "quarantine/reports",
)


def deduplicate_runs(staged_runs: DataFrame) -> DataFrame:
    """Deduplicate materialised runs that may overlap, so that each station-hour appears once.

    Most station-days have a single run, which passes through unchanged. Only the others are exploded
    and deduplicated by hour, and each retained hour becomes a single-hour run.
    """
    # A struct join key is null-safe, so station-days with a null date still match.
    runs = staged_runs.filter(isnotnull("station")).select(
        struct(*DAY_KEY).alias("day"), *RUN_COLUMNS
    )
    multi_run_days = runs.groupBy(*DAY_KEY).count().filter(col("count") > 1)
    multi_run_keys = staged(multi_run_days.select(struct(*DAY_KEY).alias("day")))

    # Among runs covering identical hours (e.g. from duplicate files), only the first can contribute any rows.
    candidate_runs = keep_first(
        runs.join(multi_run_keys, "day", "left_semi"),
        [*HOUR_KEY, "n_hours"],
        CELL_ORDER,
    )
    deduplicated_hours = keep_first(
        reports.explode_runs(candidate_runs), HOUR_KEY, CELL_ORDER
    )
    single_hour_runs = deduplicated_hours.withColumnRenamed(
        "token", "tokens"
    ).withColumn("n_hours", lit(1))
    return (
        runs.join(multi_run_keys, "day", "left_anti")
        .unionByName(single_hour_runs)
        .drop("day")
    )


def explode_runs_to_hours(runs: DataFrame, off_scale: float | None = None) -> DataFrame:
    """Explode deduplicated runs into one parsed reading per hour, preserving the order of the runs."""
    cells = reports.explode_runs(runs).withColumns(
        parse_aqhi_columns("token", off_scale)
    )
    return cells.withColumnRenamed("file_name", "source_file").select(*HOURLY_COLUMNS)


def ingest_log(runs: DataFrame, expected_months: DataFrame) -> DataFrame:
    """Return the ingest status of each expected folder and month: ``ok``, ``unreadable`` or ``missing_file``."""
    n_rows = when(col("readable"), zeroifnull(F.sum("n_hours"))).alias("n_rows")
    per_file = runs.groupBy(
        *reports.MONTH_KEY, "file_name", "n_candidates", "encoding", "readable"
    ).agg(n_rows)
    status = (
        when(isnull("file_name"), "missing_file")
        .when(col("readable"), "ok")
        .otherwise("unreadable")
    )
    return (
        expected_months.join(per_file, list(reports.MONTH_KEY), "left")
        .withColumns({"status": status, "n_candidates": zeroifnull("n_candidates")})
        .select(
            *reports.MONTH_KEY,
            "status",
            "file_name",
            "n_candidates",
            "encoding",
            "n_rows"
        )
    )


class MonthlyReports:
    """The report files selected for the months of a period, parsed once on construction."""

    def __init__(self, files: DataFrame, period: Period) -> None:
        self._expected = reports.expected_months(files, period)
        self._runs = staged(
            reports.read_runs(reports.open_selected_files(files, period)).drop(
                "file_id", "arrived_at"
            )
        )

    def hourly(self, off_scale: float | None = None) -> DataFrame:
        """Return one reading per station, date and hour."""
        return explode_runs_to_hours(deduplicate_runs(self._runs), off_scale)

    def sorted_hourly(self, off_scale: float | None = None) -> DataFrame:
        """Return the readings sorted by station, date and hour. Only runs are sorted, as their hours are already in order."""
        partitioned_runs = deduplicate_runs(self._runs).repartitionByRange(
            get_shuffle_partitions(self._runs.sparkSession), *HOUR_KEY
        )
        return explode_runs_to_hours(
            partitioned_runs.sortWithinPartitions(*HOUR_KEY), off_scale
        )

    def write_findings(self, output: OutputFolder) -> None:
        """Export the ``INGEST_AUDIT_OUTPUTS``: the ingest log, the missing months and the quarantined files."""
        log = checkpoint_eagerly(ingest_log(self._runs, self._expected))
        missing = log.filter(col("status") == "missing_file").select(*reports.MONTH_KEY)
        unreadable = log.filter(col("status") == "unreadable").select(
            *reports.MONTH_KEY, "file_name", "encoding"
        )
        output.write_all(
            exports=dict(
                zip(INGEST_AUDIT_OUTPUTS, (log, missing, unreadable), strict=True)
            )
        )
