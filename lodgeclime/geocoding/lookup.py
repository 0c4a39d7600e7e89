"""Geocode hotels with missing coordinates using a caller-supplied geocoder."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, when

from lodgeclime.functions.replies import query_text
from lodgeclime.geocoding.geocoders import Geocoder
from lodgeclime.hotels.coordinates import (
    coalesce_coordinates,
    is_missing_coordinate,
    with_numeric_coordinates,
)
from lodgeclime.operators.joins import salted_join


def geocode_missing(hotels: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Return hotels missing a coordinate, with `geocoded_latitude` and `geocoded_longitude` added.

    Each distinct address is geocoded once. A miss or an incomplete address produces nulls.
    """
    return _join_geocoder_results(hotels, geocoder).drop("_unanswered")


def fill_geocoded(hotels: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Fill null coordinates in the output of `geocode_missing` and union it with complete hotels.

    There is no join on id, so null or duplicate ids don't drop or duplicate rows.
    """
    filled = coalesce_coordinates(geocoded, "geocoded_latitude", "geocoded_longitude")
    return hotels.where(~is_missing_coordinate()).unionByName(filled)


def geocode_and_fill(hotels: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Return all hotels, filling null coordinates from the geocoded address where available."""
    hotels = with_numeric_coordinates(hotels)
    return fill_geocoded(hotels, geocode_missing(hotels, geocoder))


def geocode_with_status(hotels: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Like `geocode_and_fill`, adding `geocode_status`: own, no_query, unanswered, miss, filled."""
    hotels = with_numeric_coordinates(hotels)
    status = (
        when(query_text().isNull(), "no_query")
        .when(col("_unanswered"), "unanswered")
        .when(is_missing_coordinate(), "miss")
        .otherwise("filled")
    )
    filled = coalesce_coordinates(
        _join_geocoder_results(hotels, geocoder),
        "geocoded_latitude",
        "geocoded_longitude",
    )
    complete = hotels.where(~is_missing_coordinate()).withColumn(
        "geocode_status", lit("own")
    )
    return complete.unionByName(
        filled.withColumn("geocode_status", status).drop("_unanswered")
    )


def locate_hotel(
    hotels: DataFrame, geocoder: Geocoder, hotel_id: int | None
) -> DataFrame:
    """Return one hotel's filled coordinates, taking the lowest pair if the id is duplicated."""
    filled = geocode_and_fill(
        hotels.where(col("id").try_cast("long") == hotel_id), geocoder
    )
    sort_order = [asc_nulls_last("latitude"), asc_nulls_last("longitude")]
    return filled.select("id", "latitude", "longitude").orderBy(sort_order).limit(1)


def _join_geocoder_results(hotels: DataFrame, geocoder: Geocoder) -> DataFrame:
    incomplete = hotels.where(is_missing_coordinate()).withColumn(
        "query_text", query_text()
    )
    results = geocoder(incomplete.select("query_text").dropna().distinct())
    result_columns = {
        "geocoded_latitude": col("lat"),
        "geocoded_longitude": col("lng"),
        "_unanswered": (
            col("unanswered") if "unanswered" in results.columns else lit(False)
        ),
    }
    results = results.withColumns(result_columns).select("query_text", *result_columns)
    return salted_join(incomplete, results, ["query_text"], "left").select(
        *hotels.columns, *result_columns
    )
