"""Per-hotel weather history.

Hotels in the same cell have the same weather, so metrics are aggregated once per cell and then
joined to hotels.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    row_number,
    sequence,
    unix_date,
    unix_micros,
)

from lodgeclime.functions.dates import MICROS_PER_DAY, day_number, year_month
from lodgeclime.functions.geohash import DEFAULT_GRID
from lodgeclime.hotels.coordinates import assign_hotel_cells
from lodgeclime.hotels.history import build_cell_history
from lodgeclime.operators.joins import salted_join
from lodgeclime.schemas import COORDINATE_COLUMNS
from lodgeclime.sources.scratch import materialize, materialize_with_metrics
from lodgeclime.weather.readings import (
    CELL_DATE_KEY,
    cell_day_medians,
    cell_days,
    cell_geohash,
)

DEGREE_DAY_BASE_C = 18
# Block size in days for the range join between hotel validity intervals and reading dates.
_BLOCK_DAYS = 16


def compute_weather_coverage(hotels: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each hotel row's covered days, missing days and longest gap in the weather period."""
    day = col("day")
    observed_days = cell_days(weather).select(
        "cell", unix_date("reading_date").alias("day")
    )
    gap_days = day - lag(day).over(Window.partitionBy("cell").orderBy(day)) - 1
    cell_coverage = observed_days.withColumn("silence", gap_days).groupBy("cell")
    cell_coverage = cell_coverage.agg(
        count("*").cast("int").alias("days"),
        F.min(day).alias("first"),
        F.max(day).alias("last"),
        F.max("silence").alias("inner_gap"),
    )
    cell_coverage, period = materialize_with_metrics(
        cell_coverage, first=F.min("first"), last=F.max("last")
    )
    first_day, last_day = (
        (0, -1) if period["first"] is None else (period["first"], period["last"])
    )
    period_days = lit(last_day - first_day + 1)

    days_covered = coalesce("days", lit(0))
    longest_gap = greatest(
        "inner_gap", col("first") - first_day, last_day - col("last")
    )
    hotel_cells = hotels.select(
        "id", DEFAULT_GRID.cell(*COORDINATE_COLUMNS).alias("cell")
    )
    # Safe to broadcast: one narrow row per cell, and at most 2**20 cells.
    return hotel_cells.join(broadcast(cell_coverage), "cell", "left").select(
        "id",
        cell_geohash(),
        days_covered.alias("days_covered"),
        (period_days - days_covered).alias("days_missing"),
        coalesce(longest_gap, period_days).alias("longest_gap"),
    )


def compute_monthly_climate(hotels: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate daily means and heating and cooling degree days by hotel, cell and month."""
    daily_mean = col("mean_c")
    monthly_stats = cell_days(weather).groupBy(
        "cell", year_month("reading_date").alias("year_month")
    )
    monthly_stats = monthly_stats.agg(
        count("*").cast("int").alias("days"),
        avg(daily_mean).alias("mean_c"),
        F.min(daily_mean).alias("min_c"),
        F.max(daily_mean).alias("max_c"),
        F.sum(greatest(DEGREE_DAY_BASE_C - daily_mean, lit(0.0))).alias(
            "heating_degree_days"
        ),
        F.sum(greatest(daily_mean - DEGREE_DAY_BASE_C, lit(0.0))).alias(
            "cooling_degree_days"
        ),
    )
    hotel_cells = (
        hotels.select("id", DEFAULT_GRID.cell(*COORDINATE_COLUMNS).alias("cell"))
        .dropna()
        .distinct()
    )
    return salted_join(hotel_cells, monthly_stats, ["cell"]).select(
        "id", cell_geohash(), *monthly_stats.columns[1:]
    )


def rank_by_temperature_range(
    hotels: DataFrame, weather: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` hotels per country and month by the range of their cell's daily medians."""
    month = year_month("reading_date").alias("year_month")
    monthly_stats = cell_day_medians(weather).groupBy("cell", month)
    monthly_stats = monthly_stats.agg(
        F.min("median_c").alias("min_c"), F.max("median_c").alias("max_c")
    )
    monthly_stats = monthly_stats.withColumn(
        "range_c", F.round(col("max_c") - col("min_c"), 1)
    )

    # Hotels in the same cell tie and id breaks the tie, so only the `top_n` lowest ids can qualify.
    rank_in_cell = row_number().over(
        Window.partitionBy("country", "cell").orderBy("id")
    )
    candidates = assign_hotel_cells(hotels, ["country", "id"]).withColumn(
        "in_cell", rank_in_cell
    )
    candidates = candidates.where(col("in_cell") <= top_n)
    rank_window = Window.partitionBy("country", "year_month").orderBy(
        desc("range_c"), "id"
    )
    return (
        candidates.join(monthly_stats, "cell")
        .withColumn("rank_no", row_number().over(rank_window))
        .where(col("rank_no") <= top_n)
        .select(
            "country",
            "year_month",
            "rank_no",
            "id",
            cell_geohash(),
            "min_c",
            "max_c",
            "range_c",
        )
    )


def join_weather_as_of(
    hotels: DataFrame, changes: DataFrame, weather: DataFrame
) -> DataFrame:
    """Join each hotel to daily weather using the cell it was listed in as of 00:00 UTC that day."""
    daily_stats = cell_days(weather).select(
        *CELL_DATE_KEY, "readings", "mean_c", cell_geohash()
    )
    day = unix_date("reading_date")
    daily_stats, period = materialize_with_metrics(
        daily_stats, first=F.min(day), last=F.max(day)
    )

    intervals = build_cell_history(hotels, changes).select(
        "id",
        "cell",
        greatest(_ceil_to_epoch_day("valid_from"), lit(period["first"])).alias("first"),
        least(_ceil_to_epoch_day("valid_to") - 1, lit(period["last"])).alias("last"),
    )
    blocks = sequence(_day_block_index(col("first")), _day_block_index(col("last")))
    intervals = intervals.where(col("first") <= col("last")).withColumn(
        "block", explode(blocks)
    )
    joined = salted_join(
        materialize(intervals),
        daily_stats.withColumn("block", _day_block_index(day)),
        ["cell", "block"],
    )
    matched = joined.where(day.between(col("first"), col("last")))
    return matched.select("id", "reading_date", "geohash", "readings", "mean_c")


def _ceil_to_epoch_day(timestamp_col: str) -> Column:
    """Return the first epoch day that starts at or after the timestamp."""
    return day_number(unix_micros(timestamp_col) + (MICROS_PER_DAY - 1))


def _day_block_index(day: Column) -> Column:
    return floor(day / _BLOCK_DAYS)
