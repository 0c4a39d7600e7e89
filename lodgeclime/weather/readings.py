"""Filters for valid readings, and the daily cell and station aggregates used by reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    nvl2,
    sqrt,
    struct,
    when,
)

from lodgeclime.functions.dates import parse_iso_date
from lodgeclime.functions.geohash import DEFAULT_GRID
from lodgeclime.functions.sphere import distance_km, is_valid_position
from lodgeclime.operators.projections import with_columns_no_pushdown
from lodgeclime.operators.ranks import MEDIAN, get_values_at_ranks
from lodgeclime.sources.scratch import materialize

STATION_KEY = ["lat", "lng"]
CELL_DATE_KEY = ["cell", "reading_date"]
STATION_DATE_KEY = [*STATION_KEY, "reading_date"]

COLDEST_C, HOTTEST_C = -90, 60
# Typical sensor resolution.
STEP_C = 0.1


def is_plausible_temperature() -> Column:
    return isnotnull("avg_tmpr_c") & col("avg_tmpr_c").between(COLDEST_C, HOTTEST_C)


def get_valid_readings(weather: DataFrame) -> DataFrame:
    """Return rows with a valid position and date and a plausible temperature, keeping duplicates.

    Adds `cell` and `reading_date`, which is parsed from `wthr_date` regardless of the partition.
    """
    return _filter_valid_dates(_filter_plausible_readings(weather))


def aggregate_daily_readings(
    weather: DataFrame, location_col: Column | str, *aggregates: Column
) -> DataFrame:
    """Aggregate valid readings by `location_col` and `reading_date`.

    Each date has only one valid string form, so rows are grouped by the raw string, which is then
    parsed once per group. This halves the cost of the scan.
    """
    daily_stats = (
        _filter_plausible_readings(weather)
        .groupBy(location_col, "wthr_date")
        .agg(*aggregates)
    )
    return _filter_valid_dates(daily_stats).drop("wthr_date")


def cell_geohash() -> Column:
    """Convert the `cell` column to a `geohash` string."""
    return DEFAULT_GRID.name("cell").alias("geohash")


def cell_days(weather: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute `readings`, `mean_c`, `min_c`, `max_c` and any extra aggregates per cell and date."""
    return aggregate_daily_readings(
        weather,
        "cell",
        count("*").alias("readings"),
        avg("avg_tmpr_c").alias("mean_c"),
        F.min("avg_tmpr_c").alias("min_c"),
        F.max("avg_tmpr_c").alias("max_c"),
        *extra_aggregates,
    )


def cell_day_medians(weather: DataFrame) -> DataFrame:
    """Return the lower median temperature (`median_c`) per cell and date."""
    readings = _filter_plausible_readings(weather)
    keys = ["cell", "wthr_date"]
    medians = get_values_at_ranks(
        readings, keys, "avg_tmpr_c", {"median_c": MEDIAN}, STEP_C
    )
    return _filter_valid_dates(medians).select(*CELL_DATE_KEY, "median_c")


def station_day_medians(weather: DataFrame) -> DataFrame:
    """Return the `cell` and lower median temperature (`station_c`) per station and date."""
    readings = get_valid_readings(weather)
    medians = get_values_at_ranks(
        readings, STATION_DATE_KEY, "avg_tmpr_c", {"station_c": MEDIAN}, STEP_C
    )
    return medians.drop("n").withColumn("cell", DEFAULT_GRID.cell(*STATION_KEY))


def cell_day_summary(weather: DataFrame) -> DataFrame:
    """Compute summary statistics per cell and date, showing the variation lost by deduplication."""
    keys = ["cell", "wthr_date"]
    temperature = col("avg_tmpr_c")
    # A single scan counts readings per temperature and, in the null-temperature row, stations.
    grouping_sets = [[*keys, "avg_tmpr_c"], [*keys, *STATION_KEY]]
    counts = (
        _filter_plausible_readings(weather)
        .groupingSets(grouping_sets, *keys, "avg_tmpr_c", *STATION_KEY)
        .count()
    )
    counts = counts.groupBy(*keys, temperature).agg(
        F.sum(nvl2(temperature, "count", lit(1))).alias("n")
    )
    counts = materialize(counts)
    histogram = counts.where(temperature.isNotNull())
    medians = get_values_at_ranks(
        histogram, keys, "avg_tmpr_c", {"median_c": MEDIAN}, STEP_C, "n"
    )
    medians = medians.withColumnRenamed("n", "readings")

    # Sum deviations from the median for numerical stability when readings are nearly equal.
    deviation = temperature - col("median_c")
    daily_stats = counts.join(medians, keys).groupBy(*keys, "readings", "median_c")
    daily_stats = daily_stats.agg(
        F.sum(when(temperature.isNull(), col("n"))).alias("stations"),
        F.min(temperature).alias("min_c"),
        F.max(temperature).alias("max_c"),
        (F.sum(col("n") * deviation) / col("readings")).alias("shift"),
        (F.sum(col("n") * deviation * deviation) / col("readings")).alias("square"),
    )
    variance = greatest(col("square") - F.pow("shift", 2), lit(0.0))
    return _filter_valid_dates(daily_stats).select(
        cell_geohash(),
        "reading_date",
        "readings",
        "stations",
        (col("median_c") + col("shift")).alias("mean_c"),
        "min_c",
        "max_c",
        "median_c",
        sqrt(variance).alias("stddev_c"),
    )


def get_central_readings(weather: DataFrame) -> DataFrame:
    """Return the reading nearest the cell centre for each cell and date.

    Ties are broken by the lowest latitude, then longitude, then temperature.
    """
    distance = distance_km(*STATION_KEY, *DEFAULT_GRID.centre("cell")).alias(
        "distance_km"
    )
    nearest_reading = F.min(struct(distance, *STATION_KEY, "avg_tmpr_c")).alias("best")
    return aggregate_daily_readings(weather, "cell", nearest_reading).select(
        cell_geohash(),
        "reading_date",
        "best.lat",
        "best.lng",
        "best.avg_tmpr_c",
        "best.distance_km",
    )


def _filter_plausible_readings(weather: DataFrame) -> DataFrame:
    is_plausible = (
        is_valid_position(*STATION_KEY)
        & is_plausible_temperature()
        & isnotnull("wthr_date")
    )
    return weather.where(is_plausible).withColumn(
        "cell", DEFAULT_GRID.cell(*STATION_KEY)
    )


def _filter_valid_dates(df: DataFrame) -> DataFrame:
    parsed_df = with_columns_no_pushdown(df, reading_date=parse_iso_date("wthr_date"))
    return parsed_df.where(isnotnull("reading_date"))
