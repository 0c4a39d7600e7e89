"""Data quality checks for catalogue errors that enrichment would otherwise propagate silently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    max_by,
    min_by,
    posexplode,
    when,
)

from lodgeclime import schemas
from lodgeclime.functions.columns import ColumnOrName
from lodgeclime.functions.sphere import distance_km, is_valid_position
from lodgeclime.hotels.coordinates import is_missing_coordinate
from lodgeclime.operators.joins import salted_join
from lodgeclime.operators.ranks import MEDIAN, get_values_at_ranks
from lodgeclime.schemas import COORDINATE_COLUMNS

CITY_KEY = ["country", "city"]
# Positions beyond this distance from the city centre are outliers, if the city has enough peers.
CITY_RADIUS_KM = 100
MIN_PEERS = 5

Position = tuple[Column, Column]


def find_id_conflicts(hotels: DataFrame) -> DataFrame:
    """Return duplicate ids with their row count, number of `versions` and `differing` columns."""
    versions = hotels.where(isnotnull("id")).groupBy(*schemas.HOTELS.names).count()
    differing_columns = [
        when(
            (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1), name
        )
        for name in schemas.HOTELS.names[1:]
    ]
    conflicts = versions.groupBy("id").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("versions"),
        concat_ws(",", *differing_columns).alias("differing"),
    )
    return conflicts.where(col("row_count") > 1)


def compute_city_centres(hotels: DataFrame) -> DataFrame:
    """Compute each city's median `centre_lat` and `centre_lng`, and its valid position count (`peers`).

    Medians are used because they are robust to outliers.
    """
    peers = hotels.where(is_valid_position(*COORDINATE_COLUMNS)).dropna(subset=CITY_KEY)
    unpivoted = peers.select(
        *CITY_KEY, posexplode(array(*COORDINATE_COLUMNS)).alias("axis", "degrees")
    )
    medians = get_values_at_ranks(
        unpivoted, [*CITY_KEY, "axis"], "degrees", {"median": MEDIAN}
    )
    return medians.groupBy(*CITY_KEY).agg(
        F.max("n").alias("peers"),
        min_by("median", "axis").alias("centre_lat"),
        max_by("median", "axis").alias("centre_lng"),
    )


def find_misplaced_hotels(
    hotels: DataFrame, max_km: float = CITY_RADIUS_KM, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Return rows whose coordinates are invalid or far from their city, with any suggested `repair`."""
    centres = compute_city_centres(hotels).where(col("peers") >= min_peers)
    complete = hotels.where(~is_missing_coordinate()).select(
        "id", *CITY_KEY, *COORDINATE_COLUMNS
    )
    with_distance = salted_join(complete, centres, CITY_KEY).withColumn(
        "distance_km", km_to_centre(*COORDINATE_COLUMNS)
    )
    outliers = with_distance.where(coalesce(col("distance_km") > max_km, lit(True)))
    repairs = [
        when(km_to_centre(*position) <= max_km, name)
        for name, position in get_repair_candidates().items()
    ]
    return outliers.select(
        *complete.columns, "distance_km", coalesce(*repairs).alias("repair")
    )


def get_repair_candidates() -> dict[str, Position]:
    """Return candidate positions that correct common errors: swapped coordinates or a flipped sign."""
    lat, lng = map(col, COORDINATE_COLUMNS)
    return {
        "swap": (lng, lat),
        "negate_longitude": (lat, -lng),
        "negate_latitude": (-lat, lng),
    }


def km_to_centre(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Return the distance in km to (`centre_lat`, `centre_lng`), or null for an invalid position."""
    return when(
        is_valid_position(lat, lng), distance_km(lat, lng, "centre_lat", "centre_lng")
    )
