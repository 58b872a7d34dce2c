"""Jobs that upsert new data into stored tables.

Each upsert is idempotent, writes only the affected rows or year partitions, and leaves the table
readable if it is interrupted.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from hazecast.domain import (
    DAILY_AQHI_COLUMNS,
    DAY_KEY,
    HOUR_COUNT_COLUMNS,
    HOUR_KEY,
    SPLIT_DATE,
)
from hazecast.functions.text import trimmed
from hazecast.jobs import job
from hazecast.operators.dedup import keep_first, replace_by_key
from hazecast.plans.daily import aggregate_daily, with_features
from hazecast.plans.feed import ARRIVAL_ORDER, read_messages
from hazecast.plans.weather import load_lines
from hazecast.session import run_concurrently
from hazecast.sources.series import ENTRY_KEY, RAIN_KIND, WIND_KIND
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import staged
from hazecast.storage.tables import KeyedTable

SERIES_DAY_KEY = (*ENTRY_KEY, "obs_date")

# Days per partition, the smallest unit that is read by an update or compacted. Large feeds should use one day.
PARTITION_DAYS = 64

_FLOAT_TOLERANCE = 1e-9


def date_partitioned_table(
    output: OutputFolder,
    name: str,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    days: int = PARTITION_DAYS,
) -> KeyedTable:
    """Return a keyed table partitioned by ``obs_date`` range, since updates mostly affect recent dates."""
    return output.keyed_table(
        name, f"floor(unix_date(obs_date) / {days:d})", key, order_by
    )


def upsert_corrections(table: KeyedTable, messages_df: DataFrame) -> None:
    """Upsert the latest message for each station-hour, keeping the time its first message was received."""
    candidates_df = messages_df.drop("aqhi_raw").withColumn(
        "first_received_at", col("received_at")
    )
    if table.last_commit() is not None:
        candidates_df = staged(candidates_df)
        candidates_df = candidates_df.unionByName(
            table.rows_for(
                candidates_df.select(*HOUR_KEY).distinct(),
                table.partitions_of(candidates_df),
            )
        )
    latest_message = F.max(struct(*ARRIVAL_ORDER, "aqhi", "has_asterisk")).alias("last")
    latest_df = candidates_df.groupBy(*HOUR_KEY).agg(
        latest_message, F.min("first_received_at").alias("first")
    )
    table.append(
        latest_df.select(*HOUR_KEY, "last.*", col("first").alias("first_received_at"))
    )


@job
def feed_corrections_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = SPLIT_DATE,
    partition_days: int = PARTITION_DAYS,
) -> DataFrame:
    """Load the messages received before ``since``, then upsert the later ones as corrections.

    ``action`` records the effect of the later messages on each hour: ``inserted``, ``updated`` or ``kept``.
    """
    messages_df = read_messages(spark, data_dir)
    hourly_table = date_partitioned_table(
        OutputFolder(spark, output_dir),
        "corrected_hourly",
        HOUR_KEY,
        days=partition_days,
    )
    upsert_corrections(
        hourly_table, messages_df.filter(_is_before("received_at", since))
    )
    upsert_corrections(
        hourly_table, messages_df.filter(~_is_before("received_at", since))
    )
    action = (
        when(_is_before("received_at", since), "kept")
        .when(_is_before("first_received_at", since), "updated")
        .otherwise("inserted")
    )
    return hourly_table.read().select(
        *HOUR_KEY, "aqhi", "has_asterisk", "cell_id", action.alias("action")
    )


def refresh_features(
    hourly_table: KeyedTable, features_table: KeyedTable, messages_df: DataFrame
) -> None:
    """Incrementally update the hourly table and its derived daily features with new messages.

    Only days with new messages are re-aggregated, and history features are recomputed only for the
    affected stations, from the stored daily aggregates. ``action`` records the last change to a row:
    ``inserted``, ``updated``, or ``kept`` if it is unchanged since the initial load.
    """
    hourly_table.append(messages_df.drop("aqhi_raw"))
    if features_table.last_commit() is None:
        features_table.append(
            with_features(aggregate_daily(hourly_table.read())).withColumn(
                "action", lit("kept")
            )
        )
        return

    affected_days_df = staged(messages_df.select(*DAY_KEY).distinct())
    reaggregated_df = aggregate_daily(
        hourly_table.rows_for(
            affected_days_df, hourly_table.partitions_of(affected_days_df)
        )
    )
    stored_df = features_table.rows_for(affected_days_df.select("station").distinct())
    daily_df = replace_by_key(
        stored_df.select(*DAY_KEY, *DAILY_AQHI_COLUMNS, *HOUR_COUNT_COLUMNS),
        reaggregated_df,
        DAY_KEY,
    )
    features_table.append(_find_changed_rows(stored_df, with_features(daily_df)))


def _find_changed_rows(stored: DataFrame, current: DataFrame) -> DataFrame:
    def is_unchanged(column: str) -> Column:
        old, new = col("old")[column], col(column)
        return coalesce(F.abs(old - new) <= _FLOAT_TOLERANCE, old.eqNullSafe(new))

    value_columns = current.drop(*DAY_KEY).columns
    joined_df = current.join(
        stored.select(*DAY_KEY, struct(*value_columns).alias("old")),
        list(DAY_KEY),
        "left",
    )
    action = when(col("old").isNull(), "inserted").when(
        ~reduce(and_, map(is_unchanged, value_columns)), "updated"
    )
    return (
        joined_df.withColumn("action", action)
        .filter(col("action").isNotNull())
        .drop("old")
    )


@job
def daily_features_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = SPLIT_DATE,
    partition_days: int = PARTITION_DAYS,
) -> DataFrame:
    """Build features from the messages received before ``since``, then refresh them with the later ones.

    A late-arriving reading can change its own day's aggregates, the previous day's target and the
    history features of the next 14 days.
    """
    messages_df = read_messages(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    hourly_table = date_partitioned_table(
        output, "hourly", HOUR_KEY, ARRIVAL_ORDER, partition_days
    )
    features_table = date_partitioned_table(
        output, "daily_features", DAY_KEY, days=partition_days
    )
    # Never repeat the initial load: after an interrupted run, the hourly table may already hold later messages.
    if features_table.last_commit() is None:
        refresh_features(
            hourly_table,
            features_table,
            messages_df.filter(_is_before("received_at", since)),
        )
    refresh_features(
        hourly_table,
        features_table,
        messages_df.filter(~_is_before("received_at", since)),
    )
    return features_table.read()


def _is_before(timestamp_column: str, cutoff: date) -> Column:
    return col(timestamp_column) < lit(cutoff).cast("timestamp_ntz")


def read_series_days(spark: SparkSession, data_dir: str, url_column: str) -> DataFrame:
    """Read the rain and wind series linked by the catalogue's ``url_column``, keeping the first line per date."""
    kinds = [
        replace(kind, links={"value": url_column}) for kind in (RAIN_KIND, WIND_KIND)
    ]
    dated_df = load_lines(spark, data_dir, kinds).filter(isnotnull("obs_date"))
    deduplicated_df = keep_first(dated_df, SERIES_DAY_KEY, ["line_no"])
    return deduplicated_df.select(
        *SERIES_DAY_KEY, trimmed("value_text").alias("value_text")
    )


def merge_revisions(stored: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert revised values, including nulls, into the stored rows and record each row's last change in ``action``."""
    revisions_df = revisions.select(
        *SERIES_DAY_KEY, struct("value_text").alias("revision")
    )
    merged_value = when(col("revision").isNull(), col("value_text")).otherwise(
        col("revision.value_text")
    )
    action = (
        when(col("action").isNull(), "inserted")
        .when(merged_value.eqNullSafe(col("value_text")), col("action"))
        .otherwise("updated")
    )
    joined_df = stored.join(revisions_df, list(SERIES_DAY_KEY), "full")
    return joined_df.select(
        *SERIES_DAY_KEY, merged_value.alias("value_text"), action.alias("action")
    )


@job
def current_year_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each rain and wind station's full history, then upsert its more recent current-year series."""
    # Each task writes the series it parsed. Rebalancing by year would put millions of these tiny rows in one task.
    history_table = OutputFolder(spark, output_dir).partitioned_table(
        "series_history", "year(obs_date)", rebalance=False
    )
    full_history_df = read_series_days(spark, data_dir, "all_year_url")
    _, revisions_df = run_concurrently(
        spark,
        lambda: history_table.replace_partitions(
            full_history_df.withColumn("action", lit("kept"))
        ),
        lambda: staged(read_series_days(spark, data_dir, "current_year_url")),
    )
    history_table.upsert(revisions_df, merge_revisions)
    return history_table.read()
