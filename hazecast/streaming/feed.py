"""Streaming jobs that incrementally update tables from the live hourly feed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, min_by, struct
from pyspark.sql.streaming import DataStreamWriter

from hazecast.domain import DAY_KEY, HIGH_RISK_INDEX, HOUR_KEY
from hazecast.functions.readings import OFF_SCALE_INDEX
from hazecast.jobs import job
from hazecast.plans.daily import daily_aggregates
from hazecast.plans.districts import air_station_districts, map_stations_to_districts
from hazecast.plans.feed import ARRIVAL_ORDER
from hazecast.plans.updates import PARTITION_DAYS, date_partitioned_table
from hazecast.sources.feed import get_rejected_messages, get_valid_messages
from hazecast.storage.output import OutputFolder
from hazecast.storage.scratch import staged
from hazecast.storage.tables import KeyedTable
from hazecast.streaming.inbox import (
    FILES_PER_BATCH,
    build_append_writer,
    run_available_now,
    build_merge_writer,
    replay_table,
)

_AQHI_DESC_ORDER = ("-aqhi",)


@dataclass(frozen=True)
class LiveFeed:
    """A stream of raw feed messages, with methods that build an unstarted writer for each output table."""

    cells: DataFrame
    output: OutputFolder
    partition_days: int = PARTITION_DAYS

    @classmethod
    def replayed(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        partition_days: int,
        files_per_batch: int,
    ) -> "LiveFeed":
        """Create a feed that replays the stored ``hourly_cells`` table as a stream."""
        output = OutputFolder(spark, output_dir)
        cells = replay_table(
            output, data_dir, "hourly_cells", "received_at", files_per_batch
        )
        return cls(cells, output, partition_days)

    def hourly(self) -> DataStreamWriter:
        """Build a writer that upserts the earliest message per station and hour into ``hourly``."""
        table = self._table("hourly", HOUR_KEY, ARRIVAL_ORDER)
        messages = get_valid_messages(self.cells).drop("aqhi_raw")
        return build_merge_writer(self.output, "hourly", messages, table.append)

    def quarantine(self) -> DataStreamWriter:
        """Append every delivery of an unusable message to ``quarantine/messages``."""
        return build_append_writer(
            self.output, "quarantine/messages", get_rejected_messages(self.cells)
        )

    def daily(self) -> DataStreamWriter:
        """Build a writer that upserts each station-day's peak, mean and counts into ``daily``."""
        aggregates = [count("*").alias("n_hours"), *daily_aggregates()]
        messages = get_valid_messages(self.cells).drop("aqhi_raw")
        detail_table = self._table("daily_details", HOUR_KEY, ARRIVAL_ORDER)
        return self._summary("daily", messages, detail_table, DAY_KEY, aggregates)

    def alerts(self) -> DataStreamWriter:
        """Build a writer that upserts one row into ``alerts`` per station-day with a high-risk reading.

        ``10+`` is treated as 11 here so that off-scale readings also trigger an alert.
        """
        high_risk = get_valid_messages(self.cells, OFF_SCALE_INDEX).filter(
            col("aqhi") >= HIGH_RISK_INDEX
        )
        aggregates = [
            F.min("hour_index").alias("first_hour"),
            F.max("hour_index").alias("last_hour"),
            count("*").alias("n_hours"),
            F.max("aqhi").alias("peak_aqhi"),
        ]
        detail_table = self._table("alerts_details", HOUR_KEY, _AQHI_DESC_ORDER)
        return self._summary(
            "alerts",
            high_risk.select(*HOUR_KEY, "aqhi"),
            detail_table,
            DAY_KEY,
            aggregates,
        )

    def district_peaks(self, station_districts: DataFrame) -> DataStreamWriter:
        """Build a writer that upserts each district's daily peak and its station into ``district_peaks``."""
        district_lookup = station_districts.select(
            "station", "index_right", "district"
        ).filter(isnotnull("index_right"))
        readings = (
            get_valid_messages(self.cells)
            .filter(isnotnull("aqhi"))
            .select(*DAY_KEY, "aqhi")
        )
        aggregates = [
            F.max("district").alias("district"),
            F.max("aqhi").alias("peak_aqhi"),
            min_by("station", struct(-col("aqhi"), "station")).alias("peak_station"),
            count("*").alias("n_stations"),
        ]

        def compute_station_peaks(batch: DataFrame) -> DataFrame:
            return staged(
                batch.groupBy(*DAY_KEY)
                .agg(F.max("aqhi").alias("aqhi"))
                .join(district_lookup, "station")
            )

        detail_table = self._table(
            "district_peaks_details", [*DAY_KEY, "index_right"], _AQHI_DESC_ORDER
        )
        return self._summary(
            "district_peaks",
            readings,
            detail_table,
            ["index_right", "obs_date"],
            aggregates,
            compute_station_peaks,
        )

    def _table(
        self, name: str, key: Sequence[str], order_by: Sequence[str] = ()
    ) -> KeyedTable:
        return date_partitioned_table(
            self.output, name, key, order_by, self.partition_days
        )

    def _summary(
        self,
        name: str,
        stream: DataFrame,
        detail_table: KeyedTable,
        key: Sequence[str],
        aggregates: Sequence[Column],
        preprocess: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataStreamWriter:
        """Build a writer that merges each batch into ``detail_table`` and re-aggregates the affected keys.

        Counts and means cannot be accumulated across batches because messages may be duplicated or
        superseded, so they are recomputed from the deduplicated detail table. If the job fails between
        the two writes, replaying the batch restores consistency.
        """
        summary_table = self._table(name, key)

        def merge(batch: DataFrame) -> None:
            rows = preprocess(batch) if preprocess else batch
            affected_keys = staged(rows.select(*key).distinct())
            detail_table.append(rows)
            summary_table.append(
                detail_table.rows_for(
                    affected_keys, detail_table.partitions_of(affected_keys)
                )
                .groupBy(*key)
                .agg(*aggregates)
            )

        return build_merge_writer(self.output, name, stream, merge)


@job
def stream_feed_hourly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partition_days: int = PARTITION_DAYS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the feed into a table of the earliest reading per station and hour, quarantining invalid messages."""
    feed = LiveFeed.replayed(
        spark, data_dir, output_dir, partition_days, files_per_batch
    )
    run_available_now(feed.hourly(), feed.quarantine())
    return feed.output.read("hourly")


@job
def stream_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partition_days: int = PARTITION_DAYS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the feed into daily aggregates, applying late-arriving messages regardless of their age."""
    feed = LiveFeed.replayed(
        spark, data_dir, output_dir, partition_days, files_per_batch
    )
    run_available_now(feed.daily())
    return feed.output.read("daily")


@job
def stream_high_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partition_days: int = PARTITION_DAYS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the feed into one alert per station-day with an AQHI of 7 or higher."""
    feed = LiveFeed.replayed(
        spark, data_dir, output_dir, partition_days, files_per_batch
    )
    run_available_now(feed.alerts())
    return feed.output.read("alerts")


@job
def stream_district_peaks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partition_days: int = PARTITION_DAYS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the feed into each district's daily peak, using a precomputed station-to-district mapping."""
    feed = LiveFeed.replayed(
        spark, data_dir, output_dir, partition_days, files_per_batch
    )
    station_districts = feed.output.save(
        "air_station_map",
        map_stations_to_districts(air_station_districts(spark, data_dir)),
    )
    run_available_now(feed.district_peaks(station_districts))
    return feed.output.read("district_peaks")
