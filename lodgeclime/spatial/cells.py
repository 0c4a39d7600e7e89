"""Geohash cell geometry and neighbour lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    avg,
    coalesce,
    col,
    count,
    posexplode,
    sort_array,
    transform,
    when,
)

from lodgeclime.functions.geohash import DEFAULT_GRID
from lodgeclime.hotels.coordinates import count_hotels_per_cell, assign_hotel_cells
from lodgeclime.operators.joins import salted_join
from lodgeclime.operators.nearest import nearest
from lodgeclime.schemas import COORDINATE_COLUMNS
from lodgeclime.sources.scratch import materialize
from lodgeclime.weather.readings import (
    CELL_DATE_KEY,
    STATION_KEY,
    cell_days,
    cell_geohash,
    get_valid_readings,
)


def cell_geometry(weather: DataFrame, hotels: DataFrame) -> DataFrame:
    """Return the bounds, centre and neighbours of every cell containing a reading or a hotel."""
    coordinates = weather.select(STATION_KEY).union(hotels.select(COORDINATE_COLUMNS))
    cells = (
        coordinates.select(DEFAULT_GRID.cell(*STATION_KEY).alias("cell"))
        .dropna()
        .distinct()
    )
    centre_lat, centre_lng = DEFAULT_GRID.centre("cell")
    return cells.select(
        cell_geohash(),
        *[
            bound.alias(name)
            for name, bound in DEFAULT_GRID.bounds("cell")._asdict().items()
        ],
        centre_lat.alias("centre_lat"),
        centre_lng.alias("centre_lng"),
        sort_array(transform(DEFAULT_GRID.neighbours("cell"), DEFAULT_GRID.name)).alias(
            "neighbours"
        ),
    )


def weather_with_fallback(hotels: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each hotel's daily cell mean, falling back to the average of adjacent cells' means."""
    target_cells = posexplode(
        array_prepend(DEFAULT_GRID.neighbours("cell"), col("cell"))
    )
    candidates = cell_days(weather).select(
        "reading_date", "mean_c", target_cells.alias("place", "cell")
    )
    own_cell_mean = F.max(when(col("place") == 0, col("mean_c")))
    cell_weather = candidates.groupBy(*CELL_DATE_KEY).agg(
        cell_geohash(),
        when(own_cell_mean.isNull(), "neighbours").otherwise("own").alias("origin"),
        coalesce(own_cell_mean, avg("mean_c")).alias("mean_c"),
        when(own_cell_mean.isNull(), count("*"))
        .otherwise(1)
        .cast("int")
        .alias("cells_used"),
    )
    return salted_join(
        assign_hotel_cells(hotels).select("id", "cell"), cell_weather, ["cell"]
    ).drop("cell")


def cells_without_station(hotels: DataFrame, weather: DataFrame) -> DataFrame:
    """Return cells with hotels but no station, along with the station nearest each cell's centre.

    These hotels get no weather from the cell join, so a new station would help most here.
    """
    stations = materialize(
        get_valid_readings(weather).select(*STATION_KEY, "cell").distinct()
    )
    uncovered_cells = count_hotels_per_cell(hotels).join(
        stations.select("cell").distinct(), "cell", "left_anti"
    )
    uncovered_cells = materialize(
        uncovered_cells.withColumns(
            dict(zip(COORDINATE_COLUMNS, DEFAULT_GRID.centre("cell")))
        )
    )
    return uncovered_cells.join(
        nearest(uncovered_cells, stations.drop("cell"), k=1), COORDINATE_COLUMNS, "left"
    ).select(
        cell_geohash(),
        "hotels",
        col("lat").alias("station_lat"),
        col("lng").alias("station_lng"),
        "distance_km",
    )
