"""Jobs that impute missing weather from the nearest station, as an alternative to median imputation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from hazecast.domain import DAY_KEY, STUDY_PERIOD, Period
from hazecast.jobs import job
from hazecast.operators.columns import with_tag_columns, union_all
from hazecast.operators.dedup import keep_first
from hazecast.operators.proximity import join_nearest_site, join_sites_within
from hazecast.operators.quality import null_rate
from hazecast.plans import weather
from hazecast.plans.districts import build_district_grid, district_table
from hazecast.plans.master import WEATHER_COLUMNS
from hazecast.plans.study import StudyPipeline
from hazecast.sources.inputs import read_table
from hazecast.sources.series import WEATHER_KINDS
from hazecast.storage.scratch import staged

MAX_DONOR_DISTANCE_KM = 50.0

_GAP_KEY = ["index_right", "kind", "obs_date"]
# A district's nearest few stations fill most gaps, so only unfilled gaps are joined to more distant ones.
_RANK_BANDS = ((1, 3), (4, 24), (25, 2**31 - 1))


def load_district_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per district and weather ``kind``, with the ``lon`` and ``lat`` of its bounding box centre."""
    centre_columns = (
        ((col(f"min_{axis}") + col(f"max_{axis}")) / 2).alias(axis)
        for axis in ("lon", "lat")
    )
    kinds = explode(lit([kind.name for kind in WEATHER_KINDS])).alias("kind")
    return staged(
        district_table(spark, data_dir).select(
            "index_right", "district", *centre_columns
        )
    ).select("*", kinds)


def load_weather_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``kind``, ``entry_no``, ``station_name``, ``lon`` and ``lat`` of every catalogued weather station."""
    columns = (
        "entry_no",
        "station_name",
        col("longitude").alias("lon"),
        col("latitude").alias("lat"),
    )
    catalogues = {
        kind.name: read_table(spark, data_dir, kind.catalogue) for kind in WEATHER_KINDS
    }
    return union_all(
        with_tag_columns(catalogue.select(*columns), kind=name)
        for name, catalogue in catalogues.items()
    )


def choose_donors(
    gaps: DataFrame, nearby_sites: DataFrame, observations: DataFrame
) -> DataFrame:
    """For each district, kind and date in ``gaps``, select the nearest of ``nearby_sites`` with an observation that day.

    Dates are collected into one array per station or district, to avoid shuffling a row per date.
    The array size is bounded by the number of calendar days.
    """
    distance_window = Window.partitionBy("index_right", "kind").orderBy(
        "distance_km", "entry_no"
    )
    ranked_sites = staged(
        nearby_sites.withColumn("rank_no", row_number().over(distance_window))
    )
    observed_dates = staged(
        observations.groupBy("kind", "entry_no").agg(
            collect_set("obs_date").alias("measured")
        )
    )
    donors_by_band = []
    for min_rank, max_rank in _RANK_BANDS:
        missing_dates = gaps.groupBy("index_right", "kind").agg(
            collect_set("obs_date").alias("lacked")
        )
        candidates = missing_dates.join(
            ranked_sites.filter(col("rank_no").between(min_rank, max_rank)),
            ["index_right", "kind"],
        )
        # Force a sort-merge join: date arrays compress so well that their on-disk size could trigger a broadcast.
        joined = candidates.join(observed_dates.hint("merge"), ["kind", "entry_no"])
        matches = joined.withColumn(
            "obs_date", explode(array_intersect("measured", "lacked"))
        )
        donors_by_band.append(
            staged(
                keep_first(matches, _GAP_KEY, ["rank_no"]).select(
                    *_GAP_KEY, "entry_no", "distance_km"
                )
            )
        )
        gaps = gaps.join(donors_by_band[-1], _GAP_KEY, "left_anti")
    return union_all(donors_by_band)


@job
def nearest_weather_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each district without a rain, wind or temperature station, find the one nearest to its centre."""
    sites = load_weather_sites(spark, data_dir)
    covered = build_district_grid(spark, data_dir).matches(
        sites, ["kind", "entry_no"], "lon", "lat"
    )
    uncovered = staged(
        load_district_centres(spark, data_dir).join(
            covered, ["index_right", "kind"], "left_anti"
        )
    )
    nearest = join_nearest_site(uncovered, sites, ["index_right"], ["kind"], "entry_no")
    joined = uncovered.join(nearest, ["index_right", "kind"], "left")
    return joined.select(
        "index_right", "district", "kind", "entry_no", "station_name", "distance_km"
    )


@job
def nearest_weather_fill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = STUDY_PERIOD,
    max_km: float = MAX_DONOR_DISTANCE_KM,
) -> DataFrame:
    """Impute the master table's missing weather from the nearest station with an observation that day.

    Writes ``filled_master``, which records each donor station and its distance, and the null rates before and after.
    """
    study = StudyPipeline(spark, data_dir, output_dir, period)
    measures = [name for names in WEATHER_COLUMNS.values() for name in names]
    full_master = study.master(keep_hourly=False, also=[weather.BY_ENTRY])
    master = full_master.select(*DAY_KEY, "index_right", "district", *measures)
    daily_weather = {
        kind.name: study.output.read(kind.table(weather.BY_ENTRY))
        for kind in WEATHER_KINDS
    }

    missing_kinds = array_compact(
        array(
            *(when(isnull(names[0]), kind) for kind, names in WEATHER_COLUMNS.items())
        )
    )
    gaps = staged(
        master.withColumn("kind", explode(missing_kinds))
        .select(*_GAP_KEY)
        .dropna()
        .distinct()
    )
    centres = load_district_centres(spark, data_dir).join(
        gaps, ["index_right", "kind"], "left_semi"
    )
    nearby_sites = join_sites_within(
        centres, load_weather_sites(spark, data_dir), ["index_right"], ["kind"], max_km
    )
    observations = union_all(
        with_tag_columns(df.select("entry_no", "obs_date"), kind=kind)
        for kind, df in daily_weather.items()
    )
    donors = choose_donors(gaps, nearby_sites, observations)

    filled = master
    for kind, names in WEATHER_COLUMNS.items():
        donor_columns = (
            col("entry_no").alias(f"{kind}_entry_no"),
            col("distance_km").alias(f"{kind}_km"),
        )
        donor_values = donors.filter(col("kind") == kind).join(
            daily_weather[kind], ["entry_no", "obs_date"]
        )
        donor_values = donor_values.select(
            "index_right", "obs_date", *donor_columns, struct(*names).alias("lent")
        )
        joined = filled.join(donor_values, ["index_right", "obs_date"], "left")
        filled = joined.withColumns(
            {name: coalesce(name, col("lent")[name]) for name in names}
        ).drop("lent")
    provenance_columns = [
        f"{kind}_{suffix}" for suffix in ("entry_no", "km") for kind in WEATHER_COLUMNS
    ]

    output = study.output.restamped(max_km)
    filled = output.save(
        "filled_master", filled.select(*master.columns, *provenance_columns)
    )
    null_rates = [null_rate(name).alias(name) for name in measures]
    stage_reports = [
        with_tag_columns(master.agg(*null_rates), stage="before"),
        with_tag_columns(filled.agg(*null_rates), stage="after"),
    ]
    output.export("reports/missing_weather", union_all(stage_reports))
    return filled
