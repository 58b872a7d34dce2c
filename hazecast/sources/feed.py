"""Reader for the live feed: one message per station and hour, possibly late, duplicated or malformed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hazecast.domain import HOUR_KEY
from hazecast.functions.dates import iso_date
from hazecast.functions.readings import parse_aqhi_columns
from hazecast.functions.text import null_if_empty, trimmed, whole_number
from hazecast.operators.columns import with_columns_no_pushdown
from hazecast.sources.inputs import read_table, repartition_small_scan
from hazecast.storage.splits import (
    read_with_max_task_rows,
    with_bounded_shuffle_partitions,
)


def read_feed(
    spark: SparkSession, data_dir: str, small_shuffles: bool = False
) -> DataFrame:
    """Read the raw feed messages, including duplicate deliveries.

    Set ``small_shuffles`` for jobs that sort all hourly rows; see ``with_bounded_shuffle_partitions``.
    """
    messages, loads = read_with_max_task_rows(
        spark, lambda reader: read_table(reader, data_dir, "hourly_cells")
    )
    return repartition_small_scan(
        (
            with_bounded_shuffle_partitions(messages, loads)
            if small_shuffles
            else messages
        ),
        "cell_id",
    )


def parse_messages(messages: DataFrame, off_scale: float | None = None) -> DataFrame:
    """Add typed columns and a validation ``status`` to a batch or streaming DataFrame of messages.

    The status identifies the first invalid field (``no_hour``, ``no_date``, ``no_station``) or is
    ``ok``. A message without a reading is still ``ok``. The original station value is kept in ``station_raw``.
    """
    key_columns = {
        "station": null_if_empty(trimmed("station_raw")),
        "obs_date": iso_date("date_text"),
        "hour_index": whole_number("hour_text"),
    }
    parsed = with_columns_no_pushdown(
        messages.withColumnRenamed("station", "station_raw"), key_columns
    )
    status = (
        when(col("hour_index").isNull(), "no_hour")
        .when(col("obs_date").isNull(), "no_date")
        .when(col("station").isNull(), "no_station")
        .otherwise("ok")
    )
    return parsed.withColumns(
        {**parse_aqhi_columns("aqhi_raw", off_scale), "status": status}
    )


def get_valid_messages(
    messages: DataFrame, off_scale: float | None = None
) -> DataFrame:
    """Return the parsed messages that have a valid station, date and hour."""
    valid = parse_messages(messages, off_scale).filter(col("status") == "ok")
    return valid.select(
        *HOUR_KEY, "aqhi", "has_asterisk", "cell_id", "received_at", "aqhi_raw"
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the invalid messages with their raw fields and the rejection ``reason``."""
    rejected = parse_messages(messages).filter(col("status") != "ok")
    return rejected.select(
        "cell_id",
        "received_at",
        col("station_raw").alias("station"),
        "date_text",
        "hour_text",
        "aqhi_raw",
        col("status").alias("reason"),
    )
