"""Nearest-neighbour searches for hotels, run once per distinct pair of coordinates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    trunc,
)

from lodgeclime.functions.geohash import DEFAULT_GRID
from lodgeclime.hotels.coordinates import assign_hotel_cells
from lodgeclime.operators.joins import salted_join, materialized_join
from lodgeclime.operators.nearest import nearest
from lodgeclime.schemas import COORDINATE_COLUMNS
from lodgeclime.sources.scratch import materialize
from lodgeclime.weather.readings import (
    STATION_KEY,
    STATION_DATE_KEY,
    get_valid_readings,
)

# Distances are clamped to this minimum to keep inverse-distance weights finite.
MIN_WEIGHTING_DISTANCE_KM = 0.1


def find_nearest_station(hotels: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each hotel's nearest station at any distance, and whether it is in the `same_cell`."""
    hotel_points = materialize(assign_hotel_cells(hotels))
    nearest_stations = nearest(
        hotel_points, get_valid_readings(weather).select(STATION_KEY).distinct(), k=1
    )
    return salted_join(
        hotel_points, nearest_stations, COORDINATE_COLUMNS, "left"
    ).select(
        "id",
        col("lat").alias("station_lat"),
        col("lng").alias("station_lng"),
        "distance_km",
        (col("cell") == DEFAULT_GRID.cell(*STATION_KEY)).alias("same_cell"),
    )


def distance_weighted_temperature(
    hotels: DataFrame, weather: DataFrame, k: int = 4, within_km: float = 50
) -> DataFrame:
    """Average the daily means of each hotel's k nearest stations, weighted by 1 / distance**2."""
    hotel_points = materialize(assign_hotel_cells(hotels).drop("cell"))
    readings = get_valid_readings(weather)
    weight = F.pow(greatest("distance_km", lit(MIN_WEIGHTING_DISTANCE_KM)), -2).alias(
        "weight"
    )
    nearest_stations = nearest(
        hotel_points, readings.select(STATION_KEY).distinct(), k, within_km
    )
    nearest_stations = materialize(
        salted_join(hotel_points, nearest_stations, COORDINATE_COLUMNS).select(
            "id", *STATION_KEY, weight
        )
    )

    matched_readings = materialized_join(
        readings,
        nearest_stations.select(STATION_KEY).distinct(),
        STATION_KEY,
        "left_semi",
    )
    daily_means = matched_readings.groupBy(*STATION_DATE_KEY).agg(
        avg("avg_tmpr_c").alias("mean_c")
    )
    # Pack each station's daily values into one row per month to shuffle fewer rows.
    monthly_arrays = daily_means.groupBy(
        *STATION_KEY, trunc("reading_date", "month").alias("month")
    ).agg(
        collect_list("reading_date").alias("dates"),
        collect_list("mean_c").alias("means"),
    )
    joined_df = (
        salted_join(nearest_stations, monthly_arrays, STATION_KEY)
        .drop(*STATION_KEY)
        .repartition("id", "month")
    )
    exploded_df = joined_df.select(
        "id", "month", "weight", inline(arrays_zip("dates", "means"))
    )
    estimates = exploded_df.groupBy(
        "id", "month", col("dates").alias("reading_date")
    ).agg(
        count("*").cast("int").alias("stations"),
        (F.sum(col("weight") * col("means")) / F.sum("weight")).alias("estimate_c"),
    )
    return estimates.drop("month")


def find_nearest_hotels(
    hotels: DataFrame, k: int = 5, within_km: float = 2
) -> DataFrame:
    """Return each hotel's k nearest other hotels within the radius, ranked by distance, then id."""
    hotel_points = materialize(assign_hotel_cells(hotels).drop("cell"))
    # Use k + 1 to allow for the self-match. Only the k + 1 lowest ids at a location can qualify.
    row_number = F.row_number().over(
        Window.partitionBy(*COORDINATE_COLUMNS).orderBy("id")
    )
    candidates = hotel_points.withColumn("at_position", row_number).where(
        col("at_position") <= k + 1
    )
    targets = candidates.select("id", *COORDINATE_COLUMNS).toDF(
        "neighbour_id", "lat", "lng"
    )
    matches = nearest(hotel_points, targets, k + 1, within_km, ties=["neighbour_id"])
    sorted_neighbours = sort_array(collect_list(struct("distance_km", "neighbour_id")))
    neighbour_lists = matches.groupBy(*COORDINATE_COLUMNS).agg(
        sorted_neighbours.alias("found")
    )

    other_hotels = F.filter(
        "found", lambda neighbour: neighbour["neighbour_id"] != col("id")
    )
    exploded_df = salted_join(hotel_points, neighbour_lists, COORDINATE_COLUMNS).select(
        "id", posexplode(F.slice(other_hotels, 1, k))
    )
    rank = (col("pos") + 1).alias("neighbour_no")
    return exploded_df.select("id", rank, "col.neighbour_id", "col.distance_km")
