"""Find hotels with missing coordinates and fill them from a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, struct, when

from lodgeclime.functions.geohash import DEFAULT_GRID
from lodgeclime.functions.replies import query_text
from lodgeclime.functions.sphere import is_valid_position
from lodgeclime.functions.text import to_number
from lodgeclime.operators.joins import salted_join
from lodgeclime.operators.picks import get_latest_records
from lodgeclime.schemas import COORDINATE_COLUMNS


def is_missing_coordinate() -> Column:
    """Check whether either coordinate is null. NaN, zero and out-of-range values are not missing."""
    return isnull("latitude") | isnull("longitude")


def find_missing_coordinates(hotels: DataFrame) -> DataFrame:
    """Return hotels that need geocoding, adding `lacks` (the missing coordinate) and `query_text`."""
    missing_label = (
        when(isnotnull("latitude"), "longitude")
        .when(isnotnull("longitude"), "latitude")
        .otherwise("both")
    )
    missing = hotels.where(is_missing_coordinate())
    return missing.withColumns({"lacks": missing_label, "query_text": query_text()})


def with_numeric_coordinates(
    df: DataFrame, columns: Sequence[str] = COORDINATE_COLUMNS
) -> DataFrame:
    """Parse string coordinate columns as numbers. Non-numeric values become null."""
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    return df.withColumns(
        {name: to_number(name) for name in columns if dtypes[name] == "string"}
    )


def coalesce_coordinates(
    hotels: DataFrame, fallback_lat_col: str, fallback_lng_col: str
) -> DataFrame:
    """Fill null coordinates from the fallback columns, then drop those columns.

    Each coordinate is filled independently, so a pair can mix sources.
    """
    filled = {
        "latitude": coalesce("latitude", fallback_lat_col),
        "longitude": coalesce("longitude", fallback_lng_col),
    }
    return hotels.withColumns(filled).drop(fallback_lat_col, fallback_lng_col)


def merge_coordinates(hotels: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Fill missing coordinates by id from a numeric or string table of (id, latitude, longitude).

    The lookup is deduplicated by id to avoid join fan-out. The row with the fewest nulls is kept,
    with ties broken by the lowest coordinates.
    """
    null_count = sum(isnull(name).cast("int") for name in COORDINATE_COLUMNS).alias(
        "gaps"
    )
    grouped = with_numeric_coordinates(coordinates).groupBy(_numeric_id())
    deduplicated = grouped.agg(
        F.min(struct(null_count, *COORDINATE_COLUMNS)).alias("best")
    )
    return _fill_by_id(hotels, deduplicated.select("id", "best.*"))


def merge_fixes(hotels: DataFrame, fixes: DataFrame) -> DataFrame:
    """Fill missing coordinates using only each hotel's latest fix, even if it is non-numeric."""
    latest = get_latest_records(fixes, ["hotel_id"], "fix_id")
    return _fill_by_id(hotels, latest.withColumnRenamed("hotel_id", "id"))


def assign_hotel_cells(
    hotels: DataFrame, key_columns: Sequence[str] = ("id",)
) -> DataFrame:
    """Return one row per hotel with its lowest valid (latitude, longitude) and the matching `cell`.

    Rows with an invalid position or a null in any of `key_columns` are dropped.
    """
    valid = hotels.where(is_valid_position(*COORDINATE_COLUMNS)).dropna(
        subset=list(key_columns)
    )
    positions = valid.groupBy(*key_columns).agg(
        F.min(struct(*COORDINATE_COLUMNS)).alias("position")
    )
    return positions.select(*key_columns, "position.*").withColumn(
        "cell", DEFAULT_GRID.cell(*COORDINATE_COLUMNS)
    )


def count_hotels_per_cell(hotels: DataFrame) -> DataFrame:
    """Count the distinct hotel ids in each `cell`, as `hotels`."""
    return assign_hotel_cells(hotels).groupBy("cell").agg(count("*").alias("hotels"))


def _fill_by_id(hotels: DataFrame, deduplicated: DataFrame) -> DataFrame:
    lookup = (
        with_numeric_coordinates(deduplicated)
        .select("id", *COORDINATE_COLUMNS)
        .toDF("_id", "_lat", "_lng")
    )
    keyed_hotels = with_numeric_coordinates(hotels).withColumn("_id", _numeric_id())
    return coalesce_coordinates(
        salted_join(keyed_hotels, lookup, ["_id"], "left"), "_lat", "_lng"
    ).drop("_id")


def _numeric_id() -> Column:
    return col("id").try_cast("long").alias("id")
