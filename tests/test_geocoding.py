"""Tests for filling missing coordinates with each geocoder implementation."""

import pytest

from lodgeclime import schemas
from lodgeclime.geocoding import lookup
from lodgeclime.geocoding.best_position import select_best_positions
from lodgeclime.geocoding.gazetteer import Gazetteer
from lodgeclime.geocoding.geocoders import (
    FunctionGeocoder,
    LoggedGeocoder,
    StrictGeocoder,
)
from lodgeclime.hotels.coordinates import merge_coordinates
from tests.support import (
    NAN,
    assert_same_rows,
    hotel,
    utc_timestamp,
    reply,
    results,
    to_sorted_tuples,
)

MILL_LANE_QUERY = "1 Mill Lane, Ton, XA"


@pytest.fixture
def geocoder(frame):
    replies = [
        reply(1, results((9, 9))),
        reply(2, results((1.5, 2.5), (7, 7))),
        reply(3, None, status=503),
        reply(4, results((8, 8)), "Gone, Ton, XA"),
        reply(5, "[]", "Gone, Ton, XA"),
    ]
    return LoggedGeocoder(frame(replies, schemas.GEOCODER_REPLIES))


def test_each_row_is_geocoded_from_its_own_address(frame, geocoder, either_size):
    cases = [
        (hotel(1, 5.0, 6.0), (5.0, 6.0, "own")),
        (hotel(2, NAN, 999.0), (NAN, 999.0, "own")),
        (hotel(3, 5.0, None), (5.0, 2.5, "filled")),
        *[(hotel(None), (1.5, 2.5, "filled"))] * 5,
        (hotel(3, address="Gone"), (None, None, "miss")),
        (hotel(4, address="1 mill lane"), (None, None, "miss")),
        (hotel(5, city=None), (None, None, "no_query")),
    ]
    hotels = frame([row for row, _ in cases], schemas.HOTELS)
    expected = [(*row[:5], *outcome) for row, outcome in cases]
    assert_same_rows(lookup.geocode_with_status(hotels, geocoder), expected)


def test_function_geocoder_is_called_once_per_address_missing_coordinates(
    frame, tmp_path
):
    call_log_path = tmp_path / "calls"

    def fake_geocode(query_text):
        with open(call_log_path, "a") as log:
            log.write(f"{query_text}\n")
        return None if query_text.startswith("Gone") else (1.5, 2.5)

    rows = [
        hotel(1),
        hotel(2),
        hotel(3, 1.0, 1.0, address="Known"),
        hotel(4, address="Gone"),
    ]
    hotels = frame([*rows, hotel(5, address=None)], schemas.HOTELS)
    geocoded_df = lookup.geocode_missing(hotels, FunctionGeocoder(fake_geocode))
    for _ in range(2):
        latitudes_df = geocoded_df.select("id", "geocoded_latitude")
        assert to_sorted_tuples(latitudes_df) == [
            (1, 1.5),
            (2, 1.5),
            (4, None),
            (5, None),
        ]
    assert sorted(call_log_path.read_text().splitlines()) == [
        MILL_LANE_QUERY,
        "Gone, Ton, XA",
    ]


def test_strict_geocoder_raises_on_lookup_miss(frame, geocoder):
    hotels = frame([hotel(1), hotel(2, address="Gone")], schemas.HOTELS)
    filled_df = lookup.geocode_and_fill(
        hotels.where("id = 1"), StrictGeocoder(geocoder)
    )
    assert to_sorted_tuples(filled_df) == [hotel(1, 1.5, 2.5)]
    with pytest.raises(LookupError, match="Gone, Ton, XA"):
        lookup.geocode_and_fill(hotels, StrictGeocoder(geocoder))


def test_locate_hotel_returns_minimum_position(frame, geocoder):
    rows = [hotel(1, NAN, 0.0), hotel(1, address="Gone"), hotel(1), hotel(2, -5.0, 0.0)]
    hotels = frame(rows, schemas.HOTELS)
    assert to_sorted_tuples(lookup.locate_hotel(hotels, geocoder, 1)) == [(1, 1.5, 2.5)]
    assert lookup.locate_hotel(hotels, geocoder, 3).count() == 0


def test_merge_coordinates_by_id_handles_string_columns(frame, either_size):
    schema = "Id string, Latitude string, Longitude string"
    hotels = frame(
        [("7", None, "NA"), ("7", "1", None), ("x", None, None), (None,) * 3], schema
    )
    coordinates_df = frame(
        [("7", None, "0"), ("7", "4.5", "5"), ("7", "6", "7"), (None, "1", "1")], schema
    )
    expected = [("7", 4.5, 5.0), ("7", 1.0, 5.0), ("x", None, None), (None, None, None)]
    assert_same_rows(merge_coordinates(hotels, coordinates_df), expected)


def test_gazetteer_upsert_ignores_batch_order_duplicates_and_invalid_replies(
    spark, frame, tmp_path
):
    older_replies = [reply(1, results((9, 9)), fetched_at="2024-01-01")]
    newer_replies = [reply(2, results((1.5, 2.5)), fetched_at="2024-01-02")]
    invalid_replies = [reply(3, "[]"), reply(4, results((8, 8)), status=429)]
    gazetteer = Gazetteer(spark, str(tmp_path))
    for batch in (newer_replies, invalid_replies, older_replies, newer_replies):
        gazetteer.upsert(frame(batch, schemas.GEOCODER_REPLIES))
    expected_entry = (
        MILL_LANE_QUERY,
        2,
        utc_timestamp("2024-01-02"),
        1.5,
        2.5,
        utc_timestamp("2024-01-01"),
    )
    assert to_sorted_tuples(gazetteer.read()) == [expected_entry]
    filled_df = lookup.geocode_and_fill(
        frame([hotel(1)], schemas.HOTELS), gazetteer.geocoder()
    )
    assert to_sorted_tuples(filled_df) == [hotel(1, 1.5, 2.5)]


def test_best_position_is_first_candidate_consistent_with_city(frame, geocoder):
    cases = [
        *[(hotel(1, 1.4, 2.4), (1.4, 2.4, "own"))] * 9,
        (hotel(2, 2.4, 1.4), (1.4, 2.4, "swap")),
        (hotel(3, 1.4, -2.4), (1.4, 2.4, "negate_longitude")),
        (hotel(4), (1.6, 2.6, "fix")),
        (hotel(5, 0.0, 0.0), (1.5, 2.5, "geocoded")),
        (hotel(6, 50.0, 60.0, address="Gone"), (50.0, 60.0, "unconfirmed")),
        (hotel(7, address="Gone"), (1.4, 2.4, "city_centre")),
        (hotel(8, 95.0, 1.0, city="Elsewhere"), (None, None, None)),
    ]
    fixes_df = frame(
        [(1, 4, "1.6", "2.6"), (2, 5, "80", "80")], schemas.COORDINATE_FIXES
    )
    best_positions_df = select_best_positions(
        frame([row for row, _ in cases], schemas.HOTELS), fixes_df, geocoder
    )
    assert_same_rows(
        best_positions_df, [(*row[:5], *outcome) for row, outcome in cases]
    )
