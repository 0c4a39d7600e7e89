"""Weather report queries for hotels and regions, run on the input tables in `sf_dir`."""

from pyspark.sql import DataFrame, SparkSession

from lodgeclime.climate import frost, per_hotel, regions
from lodgeclime.geocoding.queries import read_geocoded_hotels
from lodgeclime.sources.tables import read_table, read_tables


def hotel_weather_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the days with and without weather data for each hotel.

    The enrichment join is driven by readings, so it silently drops hotels that have none.
    """
    weather = read_table(spark, sf_dir, "weather")
    return per_hotel.compute_weather_coverage(
        read_geocoded_hotels(spark, sf_dir), weather
    )


def hotel_monthly_climate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly temperatures and degree days for each hotel.

    Degree days are the standard proxy for heating and cooling costs.
    """
    weather = read_table(spark, sf_dir, "weather")
    return per_hotel.compute_monthly_climate(
        read_geocoded_hotels(spark, sf_dir), weather
    )


def top_hotels_by_temperature_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten hotels with the widest temperature range per country and month.

    These hotels may need both heating and cooling in the same month.
    """
    return per_hotel.rank_by_temperature_range(
        *read_tables(spark, sf_dir, "hotels", "weather")
    )


def hotel_weather_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each hotel's weather using its listed location as of the reading date.

    Joining on the current location would give relocated hotels the wrong historical weather.
    """
    hotels, changes, weather = read_tables(
        spark, sf_dir, "hotels", "hotel_changes", "weather"
    )
    return per_hotel.join_weather_as_of(hotels, changes, weather)


def city_daily_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily weather per city over the cells that contain its hotels.

    Averaging the enriched rows instead would weight each cell by its number of hotels.
    """
    weather = read_table(spark, sf_dir, "weather")
    return regions.aggregate_city_daily_weather(
        read_geocoded_hotels(spark, sf_dir), weather
    )


def hotel_days_by_temperature_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count hotel-days by temperature band per city, with country and overall totals.

    Shows how much of a market's hotel inventory is exposed to frost or heat.
    """
    return regions.count_hotel_days_by_band(
        *read_tables(spark, sf_dir, "hotels", "weather")
    )


def geohash_temperature_pyramid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate monthly temperatures and hotel counts at every geohash prefix length.

    A map can render any zoom level from the result without rescanning the readings.
    """
    return regions.build_temperature_pyramid(
        *read_tables(spark, sf_dir, "weather", "hotels")
    )


def hotel_frost_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of consecutive frost days at each hotel.

    Prolonged frost causes damage that a single cold day doesn't.
    """
    return frost.find_hotel_frost_spells(
        *read_tables(spark, sf_dir, "hotels", "weather")
    )


def frost_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frost events connected in space and time, and count the hotels affected by each.

    A cold front produces a single row, regardless of how many cells and days it spans.
    """
    return frost.events(*read_tables(spark, sf_dir, "weather", "hotels"))
