"""Jobs that load daily weather data from catalogued station series and supplied weather sheets."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
)

from hazecast.domain import DISTRICT_COLUMNS, STUDY_PERIOD, Period
from hazecast.functions.dates import calendar_features
from hazecast.functions.readings import parse_rain_columns
from hazecast.functions.text import number
from hazecast.jobs import job
from hazecast.operators.columns import trim_columns, union_all
from hazecast.operators.dedup import keep_first_with_aggregates, keep_first
from hazecast.plans.districts import build_district_grid, station_maps
from hazecast.session import run_concurrently
from hazecast.sources import series, sheets
from hazecast.sources.inputs import read_table
from hazecast.sources.series import (
    RAIN_KIND,
    TEMP_KIND,
    WEATHER_KINDS,
    WIND_KIND,
    WeatherKind,
)
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import checkpoint_eagerly, staged

DISTRICT_DAY_KEY = ("district", "obs_date")
# Output table variants available for each weather kind.
DAILY = "daily"
BY_DISTRICT = "by_district"
BY_ENTRY = "by_entry"

_SITE_KEY = ("kind", "site")


def source_line_columns(kind: WeatherKind) -> list[str]:
    """Return the names of the columns that hold each measure's source line number."""
    return (
        ["line_no"]
        if len(kind.links) == 1
        else [f"{measure}_line_no" for measure in kind.links]
    )


def source_priority_order(kind: WeatherKind) -> list[str]:
    """Return the sort columns for deduplicating by district and date; the first row is kept."""
    return ["entry_no", *source_line_columns(kind)]


def load_lines(
    spark: SparkSession, data_dir: str, kinds: Sequence[WeatherKind]
) -> DataFrame:
    """Load the lines of every series linked from the catalogues of ``kinds`` in a single scan."""
    links = union_all(
        series.get_catalogue_links(read_table(spark, data_dir, kind.catalogue), kind)
        for kind in kinds
    )
    return series.read_linked_lines(links, read_table(spark, data_dir, "series_files"))


class WeatherSeries:
    """Weather series for the given kinds and period, parsed once at construction."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        kinds: Sequence[WeatherKind],
        period: Period,
    ) -> None:
        lines = series.with_entry_status(load_lines(spark, data_dir, kinds))
        in_period = col("obs_date").between(period.start, period.end)
        # For stations that fail validation, keep only the placeholder row of each link.
        self._lines = staged(
            lines.filter(
                when(col("status") == "ok", in_period).otherwise(isnull("line_no"))
            )
        )
        # Joining multiple series requires a shuffle, so materialize the result once for all downstream tables.
        self._aligned = {
            kind.name: staged(self._aligned_measures(kind))
            for kind in kinds
            if len(kind.links) > 1
        }

    def failures(self, kind: WeatherKind) -> DataFrame:
        """Return the stations that failed validation, with the ``reason``."""
        return _filter_failures(
            self._rows_of(kind, kind.main_measure).select(
                "entry_no", "station_name", "status"
            )
        )

    def days(self, kind: WeatherKind) -> DataFrame:
        """Return the ``source_priority_order`` columns, name, date and daily measures of valid stations."""
        if kind is RAIN_KIND:
            measures = parse_rain_columns("value_text")
            daily = self._lines_of(kind, kind.main_measure).withColumns(measures)
        elif kind.name in self._aligned:
            measures = kind.links
            daily = self._aligned[kind.name]
        else:
            measures = kind.links
            daily = self._aligned_measures(kind)
        return daily.select(
            *source_priority_order(kind), "station_name", "obs_date", *measures
        )

    def located_days(self, kind: WeatherKind, station_map: DataFrame) -> DataFrame:
        """Left-join ``days`` to the station map, producing one row per match, and add calendar features."""
        daily, join_key = self.days(kind), kind.located_by
        id_columns = [*source_priority_order(kind), "station_name", "obs_date"]
        calendar = calendar_features("obs_date", weekday_names=True)
        joined = daily.join(
            station_map.select(join_key, *DISTRICT_COLUMNS), join_key, "left"
        ).withColumns(calendar)
        return joined.select(
            *id_columns, *calendar, *daily.drop(*id_columns).columns, *DISTRICT_COLUMNS
        )

    def district_days(self, kind: WeatherKind, station_map: DataFrame) -> DataFrame:
        """Deduplicate ``located_days`` by trimmed district and date, counting the source rows in ``n_rows``.

        Stations with the same name share all their districts. To limit join fan-out for keys that map to
        multiple districts, both sides are pre-aggregated and their counts are multiplied after the join.
        """
        key = kind.located_by
        order = source_priority_order(kind)
        daily = self._measures(kind)
        districts = (
            trim_columns(station_map, "district")
            .groupBy(key, "district")
            .agg(count("*").alias("n_places"))
        )
        fanout_keys = staged(
            districts.groupBy(key).count().filter(col("count") > 1).select(key)
        )
        n_days = count("*").alias("n_days")
        deduped = keep_first_with_aggregates(
            daily.join(fanout_keys, key, "left_semi"), [key, "obs_date"], order, n_days
        )
        per_site = (
            daily.join(fanout_keys, key, "left_anti")
            .withColumn("n_days", lit(1))
            .unionByName(deduped)
        )
        n_rows = F.sum(col("n_days") * coalesce("n_places", lit(1))).alias("n_rows")
        per_district = keep_first_with_aggregates(
            per_site.join(districts, key, "left"), DISTRICT_DAY_KEY, order, n_rows
        )
        return per_district.drop("n_days", "n_places")

    def entry_days(self, kind: WeatherKind) -> DataFrame:
        """Deduplicate ``days`` by catalogue entry and date, keeping the earliest source line."""
        return keep_first(
            self._measures(kind), ["entry_no", "obs_date"], source_line_columns(kind)
        )

    def _measures(self, kind: WeatherKind) -> DataFrame:
        return self.days(kind).withColumnRenamed("rain_mm_imputed", "rain_mm")

    def _rows_of(self, kind: WeatherKind, measure: str) -> DataFrame:
        return self._lines.filter(
            (col("kind") == kind.name) & (col("measure") == measure)
        )

    def _lines_of(self, kind: WeatherKind, measure: str) -> DataFrame:
        return self._rows_of(kind, measure).filter(col("status") == "ok")

    def _aligned_measures(self, kind: WeatherKind) -> DataFrame:
        """Inner-join each entry's series on date, keeping only days on which every measure is numeric."""
        join_key = ["entry_no", "obs_date"]
        measure_dfs = (
            self._lines_of(kind, measure)
            .select(
                *join_key,
                "station_name",
                col("line_no").alias(line_col),
                number("value_text").alias(measure),
            )
            .filter(isnotnull(measure))
            for measure, line_col in zip(
                kind.links, source_line_columns(kind), strict=True
            )
        )
        return reduce(
            lambda left, right: left.join(
                right.drop("station_name").hint("merge"), join_key
            ),
            measure_dfs,
        )


def write_weather(
    output: OutputFolder,
    data_dir: str,
    kinds: Sequence[WeatherKind],
    forms: Sequence[str],
    period: Period,
    write_maps: Callable[[], None],
) -> None:
    """Write the table variants in ``forms`` and the quarantine export for each weather kind.

    ``write_maps`` must write the kinds' station maps to ``output``. It runs concurrently with series parsing.
    """
    pending = [
        kind
        for kind in kinds
        if not output.is_finished(*map(kind.table, forms), kind.quarantine)
    ]
    if not pending:
        write_maps()
        return
    _, weather = run_concurrently(
        output.spark,
        write_maps,
        partial(WeatherSeries, output.spark, data_dir, pending, period),
    )

    def build_table(kind: WeatherKind, form: str) -> DataFrame:
        if form == BY_ENTRY:
            return weather.entry_days(kind)
        return {DAILY: weather.located_days, BY_DISTRICT: weather.district_days}[form](
            kind, output.read(kind.station_map)
        )

    output.write_all(
        tables={
            kind.table(form): partial(build_table, kind, form)
            for kind in pending
            for form in forms
        },
        exports={kind.quarantine: weather.failures(kind) for kind in pending},
    )


def _filter_failures(statuses: DataFrame) -> DataFrame:
    return statuses.filter(col("status") != "ok").withColumnRenamed("status", "reason")


def _run_weather_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    kind: WeatherKind,
    period: Period,
) -> DataFrame:
    output = OutputFolder(spark, output_dir)

    def write_station_map() -> None:
        output.write_all(
            station_maps(spark, data_dir, build_district_grid(spark, data_dir), [kind])
        )

    write_weather(output, data_dir, [kind], [DAILY], period, write_station_map)
    return output.read(kind.table(DAILY))


@job
def rainfall_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Load all rainfall series into one daily table with districts.

    Trace rainfall is imputed as 0.025 mm and any other text as no rain. An invalid date drops only that line.
    """
    return _run_weather_job(spark, data_dir, output_dir, RAIN_KIND, period)


@job
def wind_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Load all mean wind speed series into one daily table with districts.

    Lines without a numeric value are skipped. A value with an invalid date quarantines the station.
    """
    return _run_weather_job(spark, data_dir, output_dir, WIND_KIND, period)


@job
def temperature_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Join each station's mean, maximum and minimum temperature into one daily table with districts.

    Days missing any of the three values and stations missing any of the three series are excluded.
    """
    return _run_weather_job(spark, data_dir, output_dir, TEMP_KIND, period).drop(
        *source_line_columns(TEMP_KIND)
    )


@job
def series_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every downloaded series into one row per line with its raw date and value fields."""
    return series.read_lines(read_table(spark, data_dir, "series_files"))


@job
def series_source_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the load status of every weather station's series and quarantine the stations that fail."""
    output = OutputFolder(spark, output_dir)
    source_log = output.save(
        "source_log",
        series.get_entry_statuses(load_lines(spark, data_dir, WEATHER_KINDS)),
    )
    output.export(
        "quarantine/weather_stations", _filter_failures(source_log.drop("n_lines"))
    )
    return source_log


@job
def district_weather_sources(
    spark: SparkSession, data_dir: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Report the station selected for each district and day, and the value range across the district's stations."""
    site_districts, weather = run_concurrently(
        spark,
        lambda: staged(_load_site_districts(spark, data_dir)),
        lambda: WeatherSeries(spark, data_dir, WEATHER_KINDS, period),
    )
    # Stations with the same name share districts, so pre-aggregate to one row per day to limit join fan-out.
    per_site = keep_first_with_aggregates(
        union_all(
            _select_primary_values(weather.days(kind), kind) for kind in WEATHER_KINDS
        ),
        [*_SITE_KEY, "obs_date"],
        ["entry_no", "line_no"],
        count_distinct("entry_no").alias("n"),
        F.min("chosen_value").alias("low"),
        F.max("chosen_value").alias("high"),
    )
    per_district = keep_first_with_aggregates(
        per_site.join(site_districts, list(_SITE_KEY)),
        ["kind", *DISTRICT_DAY_KEY],
        ["entry_no"],
        F.sum("n").alias("n_entries"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
    )
    return per_district.drop("site", "line_no", "n", "low", "high")


def _site(kind: WeatherKind) -> list[Column]:
    """Return the ``kind`` and ``site`` columns, the district join key common to all weather kinds."""
    return [
        lit(kind.name).alias("kind"),
        col(kind.located_by).cast("string").alias("site"),
    ]


def _load_site_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    points = union_all(
        read_table(spark, data_dir, kind.catalogue).select(
            *_site(kind), "longitude", "latitude"
        )
        for kind in WEATHER_KINDS
    )
    matches = build_district_grid(spark, data_dir).matches(
        points, _SITE_KEY, "longitude", "latitude"
    )
    return trim_columns(
        matches.select(*_SITE_KEY, "district").dropna(), "district"
    ).distinct()


def _select_primary_values(daily: DataFrame, kind: WeatherKind) -> DataFrame:
    renamed = daily.withColumnsRenamed(
        {source_line_columns(kind)[0]: "line_no", kind.main_measure: "chosen_value"}
    )
    return renamed.select(
        *_site(kind), "obs_date", "entry_no", "line_no", "station_name", "chosen_value"
    )


def _quarantine_rejects(output: OutputFolder, validated: DataFrame) -> DataFrame:
    validated = checkpoint_eagerly(validated)
    output.export(
        "quarantine/sheets",
        _filter_failures(validated.select("sheet_id", "file_name", "kind", "status")),
    )
    return validated


@job
def weather_sheet_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate supplied weather sheets before they are merged, and quarantine those that fail."""
    statuses = sheets.check_sheets(read_table(spark, data_dir, "weather_sheets")).drop(
        "positions", "records"
    )
    validated = _quarantine_rejects(OutputFolder(spark, output_dir), statuses)
    return validated.select("sheet_id", "encoding", "status", "n_records")


@job
def weather_sheet_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the valid weather sheets into ``sheet_weather``, regardless of encoding and column order."""
    output = OutputFolder(spark, output_dir)
    validated = _quarantine_rejects(
        output, sheets.check_sheets(read_table(spark, data_dir, "weather_sheets"))
    )
    return output.save("sheet_weather", sheets.read_records(validated))
