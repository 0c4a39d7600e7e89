"""Spatial jobs that run on the input tables in `sf_dir`."""

from pyspark.sql import DataFrame, SparkSession

from lodgeclime.sources.tables import read_table, read_tables
from lodgeclime.spatial import cells, diffusion, districts, neighbours


def geohash_cell_geometry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bounds, centre and neighbours of every cell containing a reading or a hotel.

    The geometry supports map rendering, and the neighbours support joins across cell boundaries.
    """
    return cells.cell_geometry(*read_tables(spark, sf_dir, "weather", "hotels"))


def hotel_weather_neighbour_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each hotel's daily weather, falling back to adjacent cells when its cell has no data.

    This prevents a single station outage from leaving a gap in a hotel's time series.
    """
    return cells.weather_with_fallback(*read_tables(spark, sf_dir, "hotels", "weather"))


def cells_without_station(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cells that have hotels but no station, with the distance to the nearest station.

    A new station is most useful where many hotels are far from an existing one.
    """
    return cells.cells_without_station(*read_tables(spark, sf_dir, "hotels", "weather"))


def hotel_nearest_station(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each hotel's nearest station, with no distance limit.

    Near a cell boundary, the closest station is often in another cell, so the cell join misses it.
    """
    return neighbours.find_nearest_station(
        *read_tables(spark, sf_dir, "hotels", "weather")
    )


def hotel_distance_weighted_temperature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each hotel's daily temperature by inverse distance weighting of nearby stations.

    Unlike a cell mean, the estimate does not jump at cell boundaries.
    """
    hotels, weather = read_tables(spark, sf_dir, "hotels", "weather")
    return neighbours.distance_weighted_temperature(hotels, weather)


def hotel_nearest_hotels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each hotel's five nearest other hotels within two kilometres.

    Useful for recommending alternatives to guests and for peer comparisons.
    """
    return neighbours.find_nearest_hotels(read_table(spark, sf_dir, "hotels"))


def hotel_density_districts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster hotels into districts by density.

    Unlike city names and geohash cells, districts reflect where hotels are actually concentrated.
    """
    return districts.cluster_hotels_by_density(read_table(spark, sf_dir, "hotels"))


def cell_temperature_diffusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the temperature grid, smoothly interpolating cells that have no station.

    The hop distance to the nearest observed cell indicates how uncertain each value is.
    """
    return diffusion.diffuse_temperatures(read_table(spark, sf_dir, "weather"))
