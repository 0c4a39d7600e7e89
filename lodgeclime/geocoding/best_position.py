"""Select the most reliable position for each hotel row from all available sources.

Unlike filling, which only replaces nulls, this also overrides incorrect coordinates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from lodgeclime.functions.replies import query_text
from lodgeclime.functions.sphere import is_valid_position
from lodgeclime.geocoding.geocoders import Geocoder
from lodgeclime.hotels import quality
from lodgeclime.hotels.coordinates import with_numeric_coordinates
from lodgeclime.operators.joins import salted_join
from lodgeclime.operators.picks import get_latest_records
from lodgeclime.operators.projections import with_columns_no_pushdown
from lodgeclime.schemas import COORDINATE_COLUMNS
from lodgeclime.sources.scratch import materialize


def select_best_positions(
    hotels: DataFrame, fixes: DataFrame, geocoder: Geocoder
) -> DataFrame:
    """Return every hotel row with its best position and that position's `source`.

    Uses the first position consistent with the hotel's city, in priority order: `own`, a repair
    of it (`swap`, `negate_longitude`, `negate_latitude`), the latest manual `fix`, or `geocoded`.
    Otherwise, a valid original position is kept as `unconfirmed`, since cities may share a name.
    The final fallback is `city_centre`. If no source applies, the coordinates are null.

    Only hotels whose original position fails validation are sent to the geocoder.
    """
    centres = quality.compute_city_centres(hotels).where(
        col("peers") >= quality.MIN_PEERS
    )
    original = _position_columns(*COORDINATE_COLUMNS)
    checked = salted_join(hotels, centres, quality.CITY_KEY, "left").withColumn(
        "sound", _is_consistent_with_city(original)
    )
    checked = materialize(checked)

    suspect = checked.where(~col("sound")).withColumn("query_text", query_text())
    results = geocoder(suspect.select("query_text").dropna().distinct())
    results = results.select("query_text", "lat", "lng")
    latest_fixes = with_numeric_coordinates(
        get_latest_records(fixes, ["hotel_id"], "fix_id")
    )
    latest_fixes = latest_fixes.select("hotel_id", *COORDINATE_COLUMNS).toDF(
        "id", "fix_lat", "fix_lng"
    )
    suspect = salted_join(suspect, latest_fixes, ["id"], "left")
    suspect = salted_join(suspect, results, ["query_text"], "left")

    fix = _position_columns("fix_lat", "fix_lng")
    geocoded = _position_columns("lat", "lng")
    has_centre = isnotnull("peers")
    best = coalesce(
        *[
            _build_candidate(
                name, position, has_centre & _is_consistent_with_city(position)
            )
            for name, position in quality.get_repair_candidates().items()
        ],
        _build_candidate("fix", fix, _is_consistent_with_city(fix)),
        _build_candidate("geocoded", geocoded, _is_consistent_with_city(geocoded)),
        _build_candidate("unconfirmed", original, is_valid_position(*original)),
        _build_candidate(
            "city_centre", _position_columns("centre_lat", "centre_lng"), has_centre
        ),
    )
    resolved = with_columns_no_pushdown(suspect, best=best).select(
        *hotels.drop(*COORDINATE_COLUMNS).columns, "best.*"
    )
    valid = checked.where("sound").select(*hotels.columns, lit("own").alias("source"))
    return valid.unionByName(resolved)


def _position_columns(lat: str, lng: str) -> quality.Position:
    return col(lat), col(lng)


def _is_consistent_with_city(position: quality.Position) -> Column:
    """Check that a position is valid and, if the city centre is known, within the city radius."""
    is_within_radius = quality.km_to_centre(*position) <= quality.CITY_RADIUS_KM
    return coalesce(is_within_radius, is_valid_position(*position))


def _build_candidate(
    source: str, position: quality.Position, condition: Column
) -> Column:
    coordinates = [
        value.alias(name) for name, value in zip(COORDINATE_COLUMNS, position)
    ]
    return when(condition, struct(*coordinates, lit(source).alias("source")))
