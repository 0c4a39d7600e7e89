"""Geocoding jobs and audits that run on the input tables in `sf_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeclime.geocoding import answers, audits, leftovers, lookup
from lodgeclime.geocoding.best_position import select_best_positions
from lodgeclime.geocoding.gazetteer import Gazetteer
from lodgeclime.geocoding.geocoders import Geocoder, LoggedGeocoder
from lodgeclime.hotels.coordinates import is_missing_coordinate, merge_coordinates
from lodgeclime.schemas import COORDINATE_COLUMNS
from lodgeclime.sources.replay import split_into_batches
from lodgeclime.sources.scratch import materialize, new_scratch_path
from lodgeclime.sources.tables import read_table, read_tables


def read_geocoded_hotels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return hotels geocoded from the reply log, materialized since most jobs reuse them."""
    return materialize(
        lookup.geocode_and_fill(*_load_hotels_and_geocoder(spark, input_dir))
    )


def geocode_missing_hotels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the geocoded coordinates of each hotel that is missing a coordinate.

    Both are returned even if only one was missing, so the other can be compared with the original.
    """
    geocoded = lookup.geocode_missing(*_load_hotels_and_geocoder(spark, sf_dir))
    return geocoded.select("id", "geocoded_latitude", "geocoded_longitude")


def hotels_geocode_and_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all hotels with missing coordinates filled and a geocoding status.

    The status distinguishes addresses that weren't found from those too incomplete to look up.
    """
    return lookup.geocode_with_status(*_load_hotels_and_geocoder(spark, sf_dir))


def hotels_fill_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge geocoded coordinates into all hotels by id, so rows with the same id share one result.

    Suitable for catalogues in which an id reliably identifies a single location.
    """
    geocoded = geocode_missing_hotels(spark, sf_dir).toDF("id", *COORDINATE_COLUMNS)
    return merge_coordinates(read_table(spark, sf_dir, "hotels"), geocoded)


def hotels_best_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all hotels with the most reliable available position and its source.

    Enriching these instead of the filled hotels also corrects wrong coordinates.
    """
    hotels, geocoder = _load_hotels_and_geocoder(spark, sf_dir)
    return select_best_positions(
        hotels, read_table(spark, sf_dir, "coordinate_fixes"), geocoder
    )


def hotel_by_id(
    spark: SparkSession, sf_dir: str, hotel_id: int | None = None
) -> DataFrame:
    """Return one hotel's filled coordinates without geocoding the other hotels.

    Defaults to the lowest id with a missing coordinate.
    """
    hotels, geocoder = _load_hotels_and_geocoder(spark, sf_dir)
    if hotel_id is None:
        (hotel_id,) = hotels.where(is_missing_coordinate()).agg(F.min("id")).first()
    return lookup.locate_hotel(hotels, geocoder, hotel_id)


def geocode_reply_first_result(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each reply's outcome and the coordinates of its first result.

    The outcome distinguishes service failures from unknown addresses.
    """
    return answers.classify_replies(read_table(spark, sf_dir, "geocoder_replies"))


def geocode_request_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the distinct addresses that still need to be sent to the service.

    Calls are billed individually, so the hotel row counts help prioritize them.
    """
    return leftovers.get_pending_requests(
        *read_tables(spark, sf_dir, "hotels", "geocoder_replies")
    )


def geocode_loose_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find logged results for addresses that differ only in case, whitespace or Unicode form.

    These hotels can be geocoded without another API call.
    """
    return leftovers.find_normalized_matches(
        *read_tables(spark, sf_dir, "hotels", "geocoder_replies")
    )


def hotels_city_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hotels that couldn't be geocoded, using their city centre as a fallback.

    A geohash cell is tens of kilometres wide, so the centre usually maps to the right weather data.
    """
    return leftovers.fill_from_city_centres(*_load_hotels_and_geocoder(spark, sf_dir))


def gazetteer_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the gazetteer by upserting the reply log in batches, and return its contents.

    Runs that geocode from it are reproducible and have no API cost.
    """
    gazetteer = Gazetteer(spark, new_scratch_path(spark, "gazetteer"))
    for batch in split_into_batches(
        read_table(spark, sf_dir, "geocoder_replies"), "reply_id"
    ):
        gazetteer.upsert(batch)
    return gazetteer.read()


def geocode_ambiguous_replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find replies whose candidates fall in different geohash cells.

    The job uses the first candidate, so these hotels may be joined to another city's weather.
    """
    return audits.find_ambiguous_replies(read_table(spark, sf_dir, "geocoder_replies"))


def geocode_accuracy_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure geocoding error per country against hotels with known coordinates.

    Shows where filled coordinates are reliable.
    """
    return audits.compute_accuracy_by_country(
        *read_tables(spark, sf_dir, "hotels", "geocoder_replies")
    )


def geocode_shared_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find points that the geocoder returns for many addresses.

    Such a point is usually a city centre rather than a building.
    """
    return audits.find_shared_points(read_table(spark, sf_dir, "geocoder_replies"))


def geocode_answer_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find results whose geohash cell differs from the previous one for the same address.

    These explain why a hotel's weather differs between runs.
    """
    return audits.detect_answer_drift(read_table(spark, sf_dir, "geocoder_replies"))


def geocoder_daily_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily calls, failures, retries and redundant calls for queries that already succeeded.

    Breaks down the service cost and shows what a gazetteer would save.
    """
    return audits.compute_daily_usage(read_table(spark, sf_dir, "geocoder_replies"))


def _load_hotels_and_geocoder(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, Geocoder]:
    hotels, replies = read_tables(spark, input_dir, "hotels", "geocoder_replies")
    return hotels, LoggedGeocoder(replies)
