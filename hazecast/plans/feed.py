"""Batch jobs on the hourly feed.

The feed can be heavily skewed: one station may send most of the messages, and one hour may have
any number of duplicates. Every job therefore aggregates map-side before it shuffles.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    xxhash64,
    zeroifnull,
)

from hazecast.domain import DAY_KEY, HIGH_RISK_INDEX, HOUR_KEY
from hazecast.functions.dates import month_text
from hazecast.functions.readings import (
    OFF_SCALE_INDEX,
    index_reading,
    parse_aqhi_columns,
)
from hazecast.jobs import job
from hazecast.operators.columns import with_tag_columns
from hazecast.operators.dedup import keep_first_with_aggregates, keep_first
from hazecast.operators.ordering import with_rank
from hazecast.operators.timeseries import find_date_gaps
from hazecast.plans.daily import (
    summarise_daily_completeness,
    aggregate_daily,
    filter_complete_rows,
    with_features,
)
from hazecast.sources.feed import (
    read_feed,
    get_rejected_messages,
    parse_messages,
    get_valid_messages,
)
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import checkpoint_eagerly

ARRIVAL_ORDER = ("received_at", "cell_id")

# HyperLogLog sketches with 2**15 buckets have a standard error of 0.6 percent.
_SKETCH_LG_K = 15


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid feed messages, including duplicates."""
    return get_valid_messages(read_feed(spark, data_dir))


def deduplicate_hourly_messages(messages: DataFrame) -> DataFrame:
    """Keep the earliest message per station and hour, even if only a later one has a reading."""
    return keep_first(messages, HOUR_KEY, ARRIVAL_ORDER)


@job
def feed_clean_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and validate the feed messages, dropping duplicate deliveries.

    Writes valid messages to ``clean_cells`` and rejected ones, in raw form, to ``quarantine/messages``.
    """
    raw_messages = read_feed(spark, data_dir)
    columns = ("cell_id", *HOUR_KEY, "aqhi", "has_asterisk")
    output = OutputFolder(spark, output_dir)
    output.write_all(
        {
            "clean_cells": get_valid_messages(raw_messages).select(*columns).distinct(),
            "quarantine/messages": get_rejected_messages(raw_messages).distinct(),
        }
    )
    rejected = parse_messages(output.read("quarantine/messages")).select(
        *columns, "status"
    )
    return (
        output.read("clean_cells").withColumn("status", lit("ok")).unionByName(rejected)
    )


@job
def feed_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to the first reading per station and hour, and count each hour's distinct messages."""
    distinct_messages = read_messages(spark, data_dir).drop("aqhi_raw").distinct()
    hourly = keep_first_with_aggregates(
        distinct_messages, HOUR_KEY, ARRIVAL_ORDER, count("*").alias("n_messages")
    )
    return hourly.drop("received_at")


@job
def feed_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily maxima, history features and next-day labels from the feed."""
    return with_features(aggregate_daily(_read_deduplicated_messages(spark, data_dir)))


@job
def calendar_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feed's daily features by calendar day, so that no lag or target spans a date gap."""
    return with_features(
        aggregate_daily(_read_deduplicated_messages(spark, data_dir)), by_calendar=True
    )


@job
def strict_model_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed's complete station-days that have full history and a target to ``strict``."""
    return OutputFolder(spark, output_dir).save(
        "strict", filter_complete_rows(feed_daily_features(spark, data_dir))
    )


@job
def completeness_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count station-days by number of hourly rows and by number of non-null readings."""
    by_day = _read_deduplicated_messages(spark, data_dir).groupBy(*DAY_KEY)
    return summarise_daily_completeness(
        by_day.agg(count("*").alias("rows"), count("aqhi").alias("readings"))
    )


@job
def feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise row counts, date range, and missing and starred (substituted) hours, per station and overall."""
    per_station = (
        _read_deduplicated_messages(spark, data_dir)
        .groupBy("station")
        .agg(
            count("*").alias("n_rows"),
            lit(1).cast("bigint").alias("n_stations"),
            count_if(isnull("aqhi")).alias("n_missing"),
            count_if("has_asterisk").alias("n_starred"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
        )
    )
    ranked = with_rank(per_station, "list_no", ["station"])
    overall = ranked.agg(
        lit(None).cast("string").alias("station"),
        lit(0).cast("bigint").alias("list_no"),
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("n_rows", "n_stations", "n_missing", "n_starred")
        ),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return with_tag_columns(overall, scope="all").unionByName(
        with_tag_columns(ranked, scope="station")
    )


@job
def token_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw token and show its parsed value, to reveal readings that parse to null."""
    messages = read_feed(spark, data_dir)
    counts = checkpoint_eagerly(
        messages.groupBy("aqhi_raw").agg(count_distinct("cell_id").alias("n_cells"))
    )
    total = counts.agg(F.sum("n_cells")).scalar()
    return counts.withColumns(
        {"share": col("n_cells") / total, **parse_aqhi_columns("aqhi_raw")}
    )


@job
def blank_day_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rows of every station-day whose readings are all null."""
    daily_reading_count = count("aqhi").over(Window.partitionBy(*DAY_KEY))
    hourly = _read_deduplicated_messages(spark, data_dir).withColumn(
        "n_readings", daily_reading_count
    )
    return hourly.filter(col("n_readings") == 0).select(
        *HOUR_KEY, "cell_id", "aqhi_raw", "has_asterisk"
    )


@job
def off_scale_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the station-days with ``10+`` readings, which parse to null, and the effect of including them."""
    reading_with_off_scale = index_reading("aqhi_raw", OFF_SCALE_INDEX)
    daily = (
        _read_deduplicated_messages(spark, data_dir)
        .withColumn("counted", coalesce("aqhi", reading_with_off_scale))
        .groupBy(*DAY_KEY)
        .agg(
            (count("counted") - count("aqhi")).alias("off_scale_hours"),
            F.max("aqhi").alias("daily_max_aqhi"),
            avg("aqhi").alias("daily_mean_aqhi"),
            avg("counted").alias("mean_if_counted"),
        )
    )
    is_below_high_risk = zeroifnull("daily_max_aqhi") < HIGH_RISK_INDEX
    return daily.filter(col("off_scale_hours") > 0).withColumn(
        "high_risk_hidden", is_below_high_risk
    )


@job
def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's date gaps, which row-based lags and next-day targets silently span."""
    return find_date_gaps(read_messages(spark, data_dir), "station", "obs_date")


@job
def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct stations, station-days and station-hours per month without deduplicating.

    The feed is scanned once. The ``all`` row is computed by merging the monthly sketches.
    """
    keys = {
        "n_stations": ["station"],
        "n_station_days": DAY_KEY,
        "n_station_hours": HOUR_KEY,
    }
    sketches = (
        hll_sketch_agg(xxhash64(*key), _SKETCH_LG_K).alias(name)
        for name, key in keys.items()
    )
    by_month = read_messages(spark, data_dir).groupBy(
        month_text("obs_date").alias("yyyymm")
    )
    monthly = checkpoint_eagerly(by_month.agg(count("*").alias("n_rows"), *sketches))
    merged_sketches = (hll_union_agg(name).alias(name) for name in keys)
    overall = with_tag_columns(
        monthly.agg(zeroifnull(F.sum("n_rows")).alias("n_rows"), *merged_sketches),
        yyyymm="all",
    )
    return monthly.unionByName(overall).withColumns(
        {name: hll_sketch_estimate(name) for name in keys}
    )


def _read_deduplicated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_hourly_messages(
        get_valid_messages(read_feed(spark, data_dir, small_shuffles=True))
    )
