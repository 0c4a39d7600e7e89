"""Entry points that run the weather jobs on the input tables in `sf_dir`."""

from pyspark.sql import DataFrame, SparkSession

from lodgeclime.sources.day_folders import write_day_partitions
from lodgeclime.sources.replay import split_into_batches
from lodgeclime.sources.scratch import new_scratch_path
from lodgeclime.sources.tables import read_table, read_tables
from lodgeclime.weather import (
    lateness,
    readings,
    screening,
    series,
    sketches,
    stations,
    store,
)


def weather_partitioned_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the weather data partitioned by day, read it back and summarise each partition.

    A partition with several reading dates indicates late-arriving readings.
    """
    path = new_scratch_path(spark, "weather")
    write_day_partitions(read_table(spark, sf_dir, "weather"), path)
    return store.summarise_partitions(spark, path)


def weather_validate_and_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid readings and return them with their rejection reasons.

    Enrichment keeps an arbitrary reading per cell and date, so invalid ones must be removed first.
    """
    weather = read_table(spark, sf_dir, "weather")
    output_dir = new_scratch_path(spark, "screened-weather")
    return screening.save_with_quarantine(
        weather, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    )


def weather_repair_quarantined(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair rejected readings from their other columns where possible.

    Readings that then pass validation can be reloaded into the weather store.
    """
    return screening.repair(
        screening.get_rejected_readings(read_table(spark, sf_dir, "weather"))
    )


def weather_feed_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed into the weather store batch by batch and return the resulting table.

    A correction replaces the reading for its station and date, whichever partition holds it.
    """
    weather, feed = read_tables(spark, sf_dir, "weather", "weather_feed")
    store_dir = new_scratch_path(spark, "weather-store")
    weather_store = store.WeatherStore(
        spark, f"{store_dir}/table", f"{store_dir}/quarantine"
    )
    weather_store.load(weather)
    for batch_df in split_into_batches(feed, "feed_id"):
        weather_store.apply(batch_df)
    return weather_store.read()


def weather_feed_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise arrival delays for each reading date.

    The high percentiles indicate how long to wait before treating a day as complete.
    """
    return lateness.summarise_feed_lateness(read_table(spark, sf_dir, "weather_feed"))


def weather_central_reading(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the valid reading nearest the cell centre for each cell and date.

    It is more representative of the cell than an arbitrary reading.
    """
    return readings.get_central_readings(read_table(spark, sf_dir, "weather"))


def cell_daily_temperature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute temperature statistics for each cell and date.

    A wide spread means that no single reading is representative of the cell.
    """
    return readings.cell_day_summary(read_table(spark, sf_dir, "weather"))


def cell_gap_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cell's daily time series with missing days interpolated.

    Charts and models need a value for every date; the gap length indicates how reliable it is.
    """
    return series.fill_gaps(read_table(spark, sf_dir, "weather"))


def cell_temperature_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each cell's daily temperature against its preceding two weeks.

    Large scores indicate cold snaps, warm spells or bad data.
    """
    return series.compute_anomalies(read_table(spark, sf_dir, "weather"))


def station_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stations that are outliers within their cell on a given date.

    Nearby stations have similar weather, so an outlier most likely indicates a faulty sensor.
    """
    return stations.find_outliers(read_table(spark, sf_dir, "weather"))


def stuck_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stations that report the same temperature on consecutive days.

    Each reading looks valid on its own, so row-level validation doesn't catch them.
    """
    return stations.find_stuck_runs(read_table(spark, sf_dir, "weather"))


def station_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each station's offset and scale error relative to the others in its cell.

    The linear fit allows a biased sensor to be corrected instead of discarded.
    """
    return stations.calibration(read_table(spark, sf_dir, "weather"))


def approx_distinct_stations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct stations per area and month from saved daily sketches.

    Sketches can be merged over any period without rescanning the readings.
    """
    path = new_scratch_path(spark, "station-summaries")
    sketches.save_station_summaries(read_table(spark, sf_dir, "weather"), path)
    return sketches.estimate_distinct_stations(spark, path)


def approx_temperature_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate low, middle and high temperature quantiles for each cell.

    Unlike the minimum and maximum, quantiles are robust to a single spike.
    """
    return sketches.estimate_temperature_quantiles(read_table(spark, sf_dir, "weather"))
