"""Weather aggregates by city, country and geohash area.

Cells are weighted by hotel count to avoid building the full hotel-by-day join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    isnotnull,
    isnull,
    lit,
    substring,
    when,
)

from lodgeclime.functions.dates import year_month
from lodgeclime.functions.geohash import DEFAULT_GRID
from lodgeclime.functions.sphere import is_valid_position
from lodgeclime.hotels.coordinates import count_hotels_per_cell
from lodgeclime.hotels.quality import CITY_KEY
from lodgeclime.operators.joins import salted_join
from lodgeclime.schemas import COORDINATE_COLUMNS
from lodgeclime.sources.scratch import materialize
from lodgeclime.weather.readings import cell_day_medians, cell_days, cell_geohash

# Temperature bands in degrees Celsius: lower bound inclusive, upper bound exclusive.
TEMPERATURE_BANDS = {
    "frost_days": (float("-inf"), 0),
    "cold_days": (0, 10),
    "mild_days": (10, 20),
    "warm_days": (20, 30),
    "hot_days": (30, float("inf")),
}


def aggregate_city_daily_weather(hotels: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate weather by city and date over the city's hotel cells, weighting cells equally."""
    hotel_cells = hotels.select(
        *CITY_KEY, "id", DEFAULT_GRID.cell(*COORDINATE_COLUMNS).alias("cell")
    )
    hotel_cells = hotel_cells.dropna(subset=[*CITY_KEY, "cell"]).distinct()
    # Hotels in a single cell can be pre-aggregated into per-cell counts. Only those listed in
    # multiple cells of a city keep their ids, so that each is counted once per date.
    is_multi_cell = count("*").over(Window.partitionBy(*CITY_KEY, "id")) > 1
    hotel_counts = hotel_cells.withColumn(
        "scattered_id", when(is_multi_cell, col("id"))
    )
    hotel_counts = hotel_counts.groupBy(*CITY_KEY, "cell", "scattered_id")
    hotel_counts = materialize(hotel_counts.agg(count("id").alias("ids")))
    daily_stats = materialize(cell_days(weather))

    single_cell_count = F.sum(when(isnull("scattered_id"), col("ids")).otherwise(0))
    city_cells = hotel_counts.groupBy(*CITY_KEY, "cell").agg(
        single_cell_count.alias("ids")
    )
    keys = [*CITY_KEY, "reading_date"]
    summary = salted_join(city_cells, daily_stats, ["cell"]).groupBy(keys)
    summary = summary.agg(
        count("*").alias("cells"),
        F.sum("ids").alias("hotels"),
        avg("mean_c").alias("mean_c"),
        F.min("min_c").alias("min_c"),
        F.max("max_c").alias("max_c"),
    )
    multi_cell_hotels = salted_join(
        hotel_counts.where(isnotnull("scattered_id")), daily_stats, ["cell"]
    )
    multi_cell_hotels = multi_cell_hotels.groupBy(keys).agg(
        count_distinct("scattered_id").alias("scattered")
    )
    total_hotels = col("hotels") + coalesce("scattered", lit(0))
    return (
        summary.join(multi_cell_hotels, keys, "left")
        .withColumn("hotels", total_hotels)
        .drop("scattered")
    )


def count_hotel_days_by_band(hotels: DataFrame, weather: DataFrame) -> DataFrame:
    """Count hotel-days per temperature band at each `grain`: city, country and grand total."""
    daily_median = col("median_c")
    band_counts = [
        count_if((daily_median >= low) & (daily_median < high)).alias(band)
        for band, (low, high) in TEMPERATURE_BANDS.items()
    ]
    cell_bands = cell_day_medians(weather).groupBy("cell").agg(*band_counts)
    hotel_cells = hotels.where(isnotnull("id") & is_valid_position(*COORDINATE_COLUMNS))
    hotel_cells = hotel_cells.select(
        "id", *CITY_KEY, DEFAULT_GRID.cell(*COORDINATE_COLUMNS).alias("cell")
    ).distinct()
    # Safe to broadcast: one narrow row per cell, and at most 2**20 cells.
    weighted_cells = (
        hotel_cells.groupBy(*CITY_KEY, "cell")
        .count()
        .join(broadcast(cell_bands), "cell")
    )

    totals = [
        coalesce(F.sum(col(band) * col("count")), lit(0)).alias(band)
        for band in TEMPERATURE_BANDS
    ]
    grain = when(grouping("city") == 0, "city").otherwise("country").alias("grain")
    subtotals = weighted_cells.groupingSets([CITY_KEY, ["country"]], *CITY_KEY).agg(
        grain, *totals
    )
    # Unlike a grouping set, a global aggregate returns a row even when there are no hotel-days.
    grand_total = weighted_cells.agg(lit("all").alias("grain"), *totals)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", *CITY_KEY, *TEMPERATURE_BANDS
    )


def build_temperature_pyramid(weather: DataFrame, hotels: DataFrame) -> DataFrame:
    """Aggregate monthly temperatures and hotel counts for every geohash prefix (`area`).

    The empty prefix is included. `mean_c` is averaged over cell-days, so that cells with many
    stations don't dominate.
    """
    monthly_stats = cell_days(weather).groupBy(
        "cell", year_month("reading_date").alias("year_month")
    )
    min_max_aggs = [F.min("min_c").alias("min_c"), F.max("max_c").alias("max_c")]
    reading_count = F.sum("readings").alias("readings")
    monthly_stats = monthly_stats.agg(
        reading_count,
        count("*").alias("days"),
        F.sum("mean_c").alias("sum_c"),
        *min_max_aggs,
    )
    area_stats = _explode_geohash_prefixes(monthly_stats).groupBy("area", "year_month")
    area_stats = area_stats.agg(
        reading_count,
        F.sum("days").alias("cell_days"),
        (F.sum("sum_c") / F.sum("days")).alias("mean_c"),
        *min_max_aggs,
    )
    hotel_counts = _explode_geohash_prefixes(count_hotels_per_cell(hotels)).groupBy(
        "area"
    )
    hotel_counts = hotel_counts.agg(F.sum("hotels").alias("hotels"))
    return area_stats.join(hotel_counts, "area", "left").fillna(0, ["hotels"])


def _explode_geohash_prefixes(cells: DataFrame) -> DataFrame:
    prefixes = [
        substring("geohash", 1, length) for length in range(DEFAULT_GRID.length + 1)
    ]
    return cells.select("*", cell_geohash()).withColumn(
        "area", explode(array(*prefixes))
    )
