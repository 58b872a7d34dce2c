"""Aggregate hourly readings from any source into station-days with history features and labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr

from hazecast.domain import (
    DAY_KEY,
    HIGH_RISK_INDEX,
    HISTORY_COLUMNS,
    HOURS_PER_DAY,
    LABEL,
    LAG_OFFSETS,
    TARGET,
    ROLLING_MEAN_WINDOWS,
)
from hazecast.functions.dates import calendar_features
from hazecast.functions.readings import threshold_flag
from hazecast.operators.timeseries import with_lags, with_rolling_means

_DAILY_MAX_SERIES_ARGS = {
    "value": "daily_max_aqhi",
    "series": "station",
    "day": "obs_date",
}


def daily_aggregates() -> list[Column]:
    """Return the daily aggregate expressions. ``starred_hours`` counts flagged hours even if the reading is null."""
    return [
        F.max("aqhi").alias("daily_max_aqhi"),
        avg("aqhi").alias("daily_mean_aqhi"),
        count("aqhi").alias("hourly_count"),
        count_if("has_asterisk").alias("starred_hours"),
    ]


def aggregate_daily(hourly_df: DataFrame) -> DataFrame:
    """Aggregate to one row per station and date. Keeps days with only null readings; drops rows with a null date."""
    return (
        hourly_df.filter(col("obs_date").isNotNull())
        .groupBy(*DAY_KEY)
        .agg(*daily_aggregates())
    )


def summarise_daily_completeness(daily_df: DataFrame) -> DataFrame:
    """Count station-days by number of hours, separately for the ``rows`` and ``readings`` columns."""
    counts_df = daily_df.unpivot([], ["rows", "readings"], "measure", "n_hours")
    return counts_df.groupBy("measure", "n_hours").agg(
        count("*").alias("n_station_days")
    )


def with_history_features(daily_df: DataFrame, by_calendar: bool = False) -> DataFrame:
    """Add lags and rolling means of the daily maximum. Uses only earlier days, so there is no look-ahead."""
    lagged_df = with_lags(
        daily_df, **_DAILY_MAX_SERIES_ARGS, offsets=LAG_OFFSETS, by_calendar=by_calendar
    )
    return with_rolling_means(
        lagged_df,
        **_DAILY_MAX_SERIES_ARGS,
        sizes=ROLLING_MEAN_WINDOWS,
        by_calendar=by_calendar,
    )


def with_features(daily_df: DataFrame, by_calendar: bool = False) -> DataFrame:
    """Add history and calendar features, the target (the next daily maximum) and its high-risk label.

    History and target offsets are row-based and span date gaps; with ``by_calendar`` they are in days.
    """
    history_df = with_history_features(daily_df, by_calendar)
    target_df = with_lags(
        history_df,
        **_DAILY_MAX_SERIES_ARGS,
        offsets={TARGET: -1},
        by_calendar=by_calendar,
    )
    return target_df.withColumns(
        {
            LABEL: threshold_flag(TARGET, HIGH_RISK_INDEX),
            **calendar_features("obs_date"),
        }
    )


def build_sorted_features(daily_df: DataFrame) -> DataFrame:
    """Return ``with_features`` sorted by station and date. The windows and the sort share one shuffle."""
    return with_features(daily_df.repartitionByRange("station")).sortWithinPartitions(
        *DAY_KEY
    )


def has_full_history() -> Column:
    """Return a predicate that is true when all lag and rolling mean columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in HISTORY_COLUMNS))


def filter_rows_with_target(features_df: DataFrame) -> DataFrame:
    """Keep the station-days with a non-null target, which are usable for training."""
    return features_df.filter(col(TARGET).isNotNull())


def filter_complete_rows(features_df: DataFrame) -> DataFrame:
    """Keep the station-days with a reading for every hour, all history features and a target."""
    return filter_rows_with_target(features_df).filter(
        (col("hourly_count") == HOURS_PER_DAY) & has_full_history()
    )
