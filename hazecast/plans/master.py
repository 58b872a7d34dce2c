"""Build and audit the master table, which joins station-days to district weather."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from hazecast.domain import (
    CALENDAR_COLUMNS,
    DAILY_AQHI_COLUMNS,
    DAY_KEY,
    DISTRICT_COLUMNS,
    HISTORY_COLUMNS,
    HOUR_COUNT_COLUMNS,
    LABEL,
    RAIN_COLUMNS,
    TARGET,
    TEMPERATURE_COLUMNS,
    WIND_COLUMNS,
)
from hazecast.operators.columns import require_columns, trim_columns, union_all
from hazecast.operators.quality import (
    count_duplicates,
    profile_nulls,
    compute_value_shares,
)
from hazecast.plans.daily import filter_rows_with_target
from hazecast.plans.weather import DISTRICT_DAY_KEY
from hazecast.sources.series import WEATHER_KINDS, WeatherKind
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import staged

AIR_COLUMNS = (
    *DAY_KEY,
    *DAILY_AQHI_COLUMNS,
    *HOUR_COUNT_COLUMNS,
    *HISTORY_COLUMNS,
    TARGET,
    LABEL,
    *CALENDAR_COLUMNS,
    *DISTRICT_COLUMNS,
)
WEATHER_COLUMNS = {
    "rain": RAIN_COLUMNS,
    "wind": WIND_COLUMNS,
    "temp": TEMPERATURE_COLUMNS,
}
MASTER_COLUMNS = (*AIR_COLUMNS, *RAIN_COLUMNS, *WIND_COLUMNS, *TEMPERATURE_COLUMNS)

_AIR_KEY = (*DISTRICT_DAY_KEY, "station")


def build_master(air: DataFrame, weather_by_kind: Mapping[str, DataFrame]) -> DataFrame:
    """Left join each labelled station-day to its district's rain, wind and temperature.

    Each table in ``weather_by_kind`` has one row per district and day, so the joins preserve the row count.
    Its values come from the district's first station in catalogue order with a row that day, never an average.
    All three joins use the same join key, so the station-days are shuffled only once.
    """
    master = filter_rows_with_target(_prepare_air_input(air)).withColumn(
        TARGET, col(TARGET).try_cast("int")
    )
    for kind in WEATHER_KINDS:
        master = master.join(
            _prepare_weather_input(weather_by_kind, kind).drop("n_rows"),
            list(DISTRICT_DAY_KEY),
            "left",
        )
    return master.select(*MASTER_COLUMNS)


def count_duplicate_input_keys(
    air: DataFrame, weather_by_kind: Mapping[str, DataFrame]
) -> DataFrame:
    """Count duplicate keys in each join input. Duplicate weather rows are not used in the join."""
    duplicate_counts = [count_duplicates(_prepare_air_input(air), {"air": _AIR_KEY})]
    for kind in WEATHER_KINDS:
        duplicate_counts.append(
            count_duplicates(
                _prepare_weather_input(weather_by_kind, kind),
                {kind.name: DISTRICT_DAY_KEY},
                weight="n_rows",
            )
        )
    return union_all(duplicate_counts)


def count_duplicate_rows(master: DataFrame) -> DataFrame:
    """Count duplicate rows and keys in the persisted table. Only rows that share a key are compared on all columns."""
    key = struct(*_AIR_KEY)
    n_rows = lit(master.count()).cast("bigint")
    duplicate_keys = staged(
        master.groupBy(*_AIR_KEY)
        .count()
        .filter(col("count") > 1)
        .select(key.alias("_repeated"))
    )
    duplicate_key_rows = staged(
        master.join(duplicate_keys, key == col("_repeated"), "left_semi")
    )
    counts = count_duplicates(
        duplicate_key_rows, {"whole_row": master.columns, "key": _AIR_KEY}
    )
    return counts.withColumns(
        {"n_rows": n_rows, "n_distinct": n_rows - col("n_duplicates")}
    )


def export_master(output: OutputFolder, master: DataFrame) -> None:
    """Export the persisted table as CSV, with reports on duplicates, null rates and value frequencies."""
    targets = [TARGET, LABEL]
    output.write_all(
        exports={
            "master_csv": master,
            "reports/master_repeats": lambda: count_duplicate_rows(master),
            "reports/master_nulls": lambda: profile_nulls(master),
            "reports/master_counts": lambda: compute_value_shares(
                master, [*targets, "district", "station"], targets
            ),
        },
        n_rows={"master_csv": master.count()},
    )


def _prepare_air_input(air: DataFrame) -> DataFrame:
    return trim_columns(
        require_columns(air, AIR_COLUMNS, "the located daily table"), "district"
    )


def _prepare_weather_input(
    weather_by_kind: Mapping[str, DataFrame], kind: WeatherKind
) -> DataFrame:
    required = (*DISTRICT_DAY_KEY, "n_rows", *WEATHER_COLUMNS[kind.name])
    return require_columns(
        weather_by_kind[kind.name], required, f"the {kind.name} table by district"
    )
