"""Reader for labelled daily records from stations that report only daily aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month

from hazecast.domain import LABEL
from hazecast.operators.columns import trim_columns
from hazecast.sources.inputs import read_table

_ID_COLUMNS = ("row_id", "obs_date", "station", "district")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all daily records, including duplicates, trim station and district names and add ``month``."""
    records = trim_columns(
        read_table(spark, data_dir, "station_days"), "station", "district"
    )
    value_columns = [name for name in records.columns if name not in _ID_COLUMNS]
    return records.select(
        *_ID_COLUMNS, month("obs_date").alias("month"), *value_columns
    )


def filter_labelled(records: DataFrame) -> DataFrame:
    """Return the records with a non-null next-day high-risk label."""
    return records.filter(col(LABEL).isNotNull())
