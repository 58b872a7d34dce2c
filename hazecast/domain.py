"""Study dates, thresholds and column groups shared by all jobs."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    def months(self) -> list[str]:
        """Return every month that overlaps the period as ``YYYYMM``, in ascending order."""
        first_month, last_month = (
            day.year * 12 + day.month - 1 for day in (self.start, self.end)
        )
        return [
            f"{index // 12:04d}{index % 12 + 1:02d}"
            for index in range(first_month, last_month + 1)
        ]


STUDY_PERIOD = Period(date(2023, 1, 1), date(2026, 4, 30))
# Train/test split: earlier dates form the training set, and the test set starts on this date.
SPLIT_DATE = date(2025, 9, 5)

HOURS_PER_DAY = 24
HIGH_RISK_INDEX = 7
DEFAULT_THRESHOLD = 0.5
ALERT_THRESHOLDS = (0.5, 0.4, 0.3, 0.2)

DAY_KEY = ("station", "obs_date")
HOUR_KEY = (*DAY_KEY, "hour_index")

TARGET = "target_next_day"
LABEL = "high_risk_next_day"

# Lag and rolling-mean features of the daily maximum AQHI, mapped to their offset or window size in rows.
LAG_OFFSETS = {f"lag{n_rows}_aqhi": n_rows for n_rows in (1, 2, 3, 7)}
ROLLING_MEAN_WINDOWS = {f"rolling{n_rows}_mean_aqhi": n_rows for n_rows in (3, 7, 14)}
HISTORY_COLUMNS = (*LAG_OFFSETS, *ROLLING_MEAN_WINDOWS)

DAILY_AQHI_COLUMNS = ("daily_max_aqhi", "daily_mean_aqhi")
HOUR_COUNT_COLUMNS = ("hourly_count", "starred_hours")
RAIN_COLUMNS = ("rain_mm", "rain_trace_flag", "rain_occurrence_flag")
WIND_COLUMNS = ("daily_mean_wspd",)
TEMPERATURE_COLUMNS = ("daily_mean_temp", "daily_max_temp", "daily_min_temp")
WEATHER_MEASURES = ("rain_mm", *WIND_COLUMNS, *TEMPERATURE_COLUMNS)
DISTRICT_COLUMNS = ("index_right", "district_no", "district")
CALENDAR_COLUMNS = ("year", "month", "day", "day_of_week", "is_weekend")

# Each flag is 1 if any of its columns was missing before imputation.
MISSING_FLAGS = {
    "rain_missing_flag": ("rain_mm",),
    "wind_missing_flag": WIND_COLUMNS,
    "temp_missing_flag": TEMPERATURE_COLUMNS,
}

NUMERIC_PREDICTORS = (
    *DAILY_AQHI_COLUMNS,
    *HISTORY_COLUMNS,
    *RAIN_COLUMNS,
    *WIND_COLUMNS,
    *TEMPERATURE_COLUMNS,
    "month",
    "day_of_week",
    "is_weekend",
    *MISSING_FLAGS,
)
CATEGORICAL_PREDICTORS = ("district", "station")
