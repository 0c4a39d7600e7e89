"""Fallbacks for hotels that still lack coordinates after an exact-match lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from lodgeclime.functions.replies import is_successful_reply, query_text
from lodgeclime.functions.text import normalize_text
from lodgeclime.geocoding.answers import get_latest_bodies, with_first_result
from lodgeclime.geocoding.geocoders import Geocoder
from lodgeclime.geocoding.lookup import geocode_missing
from lodgeclime.hotels.coordinates import coalesce_coordinates, is_missing_coordinate
from lodgeclime.hotels.quality import CITY_KEY, compute_city_centres
from lodgeclime.operators.joins import salted_join


def get_pending_requests(hotels: DataFrame, replies: DataFrame) -> DataFrame:
    """Return queries with no successful reply yet, with counts of hotel rows and failed calls."""
    call_stats = replies.groupBy("query_text").agg(
        bool_or(is_successful_reply()).alias("answered"),
        count("*").alias("failed_calls"),
        F.max("fetched_at").alias("last_tried_at"),
    )
    requests = _count_pending_queries(hotels).join(call_stats, "query_text", "left")
    pending = requests.where(~col("answered").eqNullSafe(True))
    return pending.drop("answered").fillna(0, ["failed_calls"])


def find_normalized_matches(hotels: DataFrame, replies: DataFrame) -> DataFrame:
    """Match pending queries to the latest successful reply with the same normalized text."""
    successful_replies = replies.where(is_successful_reply())
    pending = _count_pending_queries(hotels).join(
        successful_replies.select("query_text").distinct(), "query_text", "left_anti"
    )
    normalized_replies = get_latest_bodies(
        successful_replies.withColumn("query_text", normalize_text("query_text"))
    )
    matched = pending.withColumn("normal", normalize_text("query_text")).join(
        normalized_replies.withColumnRenamed("query_text", "normal"), "normal"
    )
    return with_first_result(matched).select(
        "query_text", "reply_id", "lat", "lng", "hotel_rows"
    )


def fill_from_city_centres(hotels: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Return hotels still missing a coordinate after geocoding, filled from their city centre.

    `peers` is the number of hotels used to compute that centre.
    """
    geocoded = geocode_missing(hotels, geocoder)
    geocoded = coalesce_coordinates(geocoded, "geocoded_latitude", "geocoded_longitude")
    with_centres = salted_join(
        geocoded.where(is_missing_coordinate()),
        compute_city_centres(hotels),
        CITY_KEY,
        "left",
    )
    filled = coalesce_coordinates(with_centres, "centre_lat", "centre_lng").fillna(
        0, ["peers"]
    )
    return filled.select(*hotels.columns, "peers")


def _count_pending_queries(hotels: DataFrame) -> DataFrame:
    queries = (
        hotels.where(is_missing_coordinate())
        .select(query_text().alias("query_text"))
        .dropna()
    )
    return queries.groupBy("query_text").agg(count("*").alias("hotel_rows"))
