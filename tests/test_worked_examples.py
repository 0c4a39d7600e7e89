"""Test each query on a small input against results computed by hand from its specification.

The expected rows are independent of the reference SQL, so they catch rules that both the
query and the SQL implement incorrectly.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lodgeclime.registry import discover_queries
from tests.support import (
    NAN,
    assert_same_rows,
    change,
    date,
    hotel,
    utc_timestamp,
    make_feed_message,
    make_reading,
    reply,
    results,
    write_tables,
)

# Two points in geohash cell s000, one in s001 to the north, one in s002 to the east, and one in u4pr.
A = (0.1, 0.1)
A2 = (0.15, 0.1)
NORTH = (0.3, 0.1)
EAST = (0.1, 0.5)
FAR = (57.649, 10.407)
KM_PER_DEGREE = 111.19492664455873
MILL = "1 Mill Lane, Ton, XA"
QUAY = "Quay, Ton, XA"
# Every report must exclude these: out-of-range temperature, malformed date, null temperature,
# and (0, 0) coordinates.
INVALID_READINGS = [
    make_reading(*A, -9999.0),
    make_reading(*A, 5.0, "2024-1-1", folder=(2024, 1, 1)),
    make_reading(*A, None),
    make_reading(0.0, 0.0, 5.0),
]

EXAMPLES = {}


def example(query, expected, **tables):
    EXAMPLES[query] = tables, expected


def jan(day):
    return date(f"2024-01-{day:02d}")


def series(location, *values, first=1):
    """Build readings for consecutive January days. None skips a day; a list gives it multiple readings."""
    return [
        make_reading(*location, float(value), str(jan(day)))
        for day, day_values in enumerate(values, first)
        if day_values is not None
        for value in (day_values if isinstance(day_values, list) else [day_values])
    ]


@pytest.fixture(scope="module")
def outcome(request, spark, tmp_path_factory):
    """Start the selected queries concurrently and yield a function that returns a query's result."""

    def run_query(name, input_dir):
        return discover_queries()[name](
            spark, write_tables(input_dir, **EXAMPLES[name][0])
        ).toArrow()

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)


example(
    "hotel_weather_coverage",
    weather=[
        *series(A, 1, None, None, 1, 1),
        *series(FAR, 1, first=6),
        *INVALID_READINGS,
    ],
    hotels=[
        hotel(1, *A),
        hotel(1),
        hotel(None, *FAR),
        hotel(3, *EAST),
        hotel(4, address="Quay"),
    ],
    geocoder_replies=[reply(1, results(A2))],
    expected=[
        *[(1, "s000", 3, 3, 2)] * 2,
        (None, "u4pr", 1, 5, 5),
        (3, "s002", 0, 6, 6),
        (4, None, 0, 6, 6),
    ],
)
example(
    "hotel_monthly_climate",
    weather=[
        *series(A, [10, 10, 16], 22),
        make_reading(*A, 18.0, "2024-02-01"),
        *INVALID_READINGS,
    ],
    hotels=[hotel(1, *A), hotel(1, *A2), hotel(None, *A), hotel(3, *FAR)],
    expected=[
        (1, "s000", "2024-01", 2, 17.0, 12.0, 22.0, 6.0, 4.0),
        (1, "s000", "2024-02", 1, 18.0, 18.0, 18.0, 0.0, 0.0),
    ],
)
example(
    "top_hotels_by_temperature_range",
    weather=[*series(A, [1, 9], 4), *series(EAST, 0, 7.5), *INVALID_READINGS],
    hotels=[
        *[hotel(n, *A) for n in range(1, 12)],
        hotel(20, *EAST),
        hotel(20, *A, country="XB"),
        hotel(20, *EAST, country="XB"),
        hotel(21, *EAST, country=None),
    ],
    expected=[
        ("XA", "2024-01", 1, 20, "s002", 0.0, 7.5, 7.5),
        *[("XA", "2024-01", n + 1, n, "s000", 1.0, 4.0, 3.0) for n in range(1, 10)],
        ("XB", "2024-01", 1, 20, "s000", 1.0, 4.0, 3.0),
    ],
)
example(
    "hotel_weather_as_of",
    weather=[*series(A, [1, 2], 3, 3, 3), *series(EAST, 7, 7, 8, 9), *INVALID_READINGS],
    hotels=[hotel(1, *A)],
    hotel_changes=[
        change(1, "2024-01-02T00:00:01", "delete", 1),
        change(2, "2024-01-02T00:00:01", "update", 1, *EAST),
        change(3, "2024-01-04", "delete", 1),
        change(4, "2024-01-04", "insert", 2, *EAST),
    ],
    expected=[
        (1, jan(1), "s000", 2, 1.5),
        (1, jan(2), "s000", 1, 3.0),
        (1, jan(3), "s002", 1, 8.0),
        (2, jan(4), "s002", 1, 9.0),
    ],
)
example(
    "city_daily_weather",
    weather=[*series(A, [0, 2, 4], 5), *series(EAST, 10), *INVALID_READINGS],
    hotels=[
        hotel(1, *A),
        hotel(1, *EAST),
        hotel(2, *EAST),
        hotel(None, *A),
        hotel(3, *A, city=None),
    ],
    expected=[
        ("XA", "Ton", jan(1), 2, 2, 6.0, 0.0, 10.0),
        ("XA", "Ton", jan(2), 1, 1, 5.0, 5.0, 5.0),
    ],
)
example(
    "hotel_days_by_temperature_band",
    weather=[*series(A, [-1, 5], 0, 10, 20, 30), *series(EAST, 9.9), *INVALID_READINGS],
    hotels=[
        hotel(1, *A),
        hotel(1, *A2),
        hotel(2, *EAST, city=None),
        hotel(3, *EAST, country=None),
    ],
    expected=[
        ("city", "XA", "Ton", 1, 1, 1, 1, 1),
        ("city", "XA", None, 0, 1, 0, 0, 0),
        ("city", None, "Ton", 0, 1, 0, 0, 0),
        ("country", "XA", None, 1, 2, 1, 1, 1),
        ("country", None, None, 0, 1, 0, 0, 0),
        ("all", None, None, 1, 3, 1, 1, 1),
    ],
)
example(
    "geohash_temperature_pyramid",
    weather=[*series(A, [0, 2, 4], 6), *series(EAST, 10), *INVALID_READINGS],
    hotels=[hotel(1, *A), hotel(2, *NORTH), hotel(3, *FAR)],
    expected=[
        ("s000", "2024-01", 4, 2, 4.0, 0.0, 6.0, 1),
        ("s002", "2024-01", 1, 1, 10.0, 10.0, 10.0, 0),
        *[
            (prefix, "2024-01", 5, 3, 6.0, 0.0, 10.0, 2)
            for prefix in ("s00", "s0", "s")
        ],
        ("", "2024-01", 5, 3, 6.0, 0.0, 10.0, 3),
    ],
)
example(
    "hotel_frost_spells",
    weather=[
        make_reading(*A, -1.0, "2023-12-31"),
        *series(A, [-3, 4], -3, None, -1, -1, 0, -1),
        *INVALID_READINGS,
    ],
    hotels=[hotel(1, *A), hotel(2, *A2), hotel(3, *EAST)],
    expected=[
        (hotel_id, date("2023-12-31"), jan(2), 3, -3.0, jan(1)) for hotel_id in (1, 2)
    ],
)
example(
    "frost_events",
    weather=[
        *series(A, [-2, 1], [-9, 1, 1]),
        *series(EAST, -1, -4, None, -1),
        *series(NORTH, -5, first=4),
    ],
    hotels=[hotel(1, *A), hotel(2, *EAST)],
    expected=[
        (jan(1), "s000", jan(2), 2, 3, -4.0, 2),
        (jan(4), "s001", jan(4), 1, 1, -5.0, 0),
        (jan(4), "s002", jan(4), 1, 1, -1.0, 1),
    ],
)
example(
    "geocode_ambiguous_replies",
    geocoder_replies=[
        reply(1, results(A, A2)),
        reply(2, results((0, 0), A, A, NORTH)),
        reply(3, results(A, NORTH).replace("}}]", '}, "confidence": 1}]')),
        reply(4, results(A, NORTH), status=503),
    ],
    expected=[
        (2, MILL, 3, 2, 0.2 * KM_PER_DEGREE, 2),
        (3, MILL, 2, 2, 0.2 * KM_PER_DEGREE, 2),
    ],
)
example(
    "geocode_accuracy_by_country",
    hotels=[
        hotel(1, *A),
        *[hotel(None, *A2)] * 2,
        hotel(2, *NORTH),
        hotel(3),
        hotel(4, 0.0, 0.0),
    ],
    geocoder_replies=[reply(1, results(FAR)), reply(2, results(A))],
    expected=[
        ("XA", 4, 3, 0.05 * KM_PER_DEGREE, 0.2 * KM_PER_DEGREE, 0.2 * KM_PER_DEGREE)
    ],
)
example(
    "geocode_shared_points",
    geocoder_replies=[
        reply(1, results((1, 2)), "b"),
        reply(2, results((1.0, 2.0)), "a"),
        reply(
            3,
            '[{"geometry": {"lat": 1, "lng": 2}, "components": {"kind": "city"}}]',
            "Z",
        ),
        reply(4, results((1, 2)), "moved"),
        *[reply(n, results((3, 4)), "moved") for n in (5, 6, 7)],
    ],
    expected=[(1.0, 2.0, 3, "Z", 1)],
)
example(
    "geocoder_daily_usage",
    geocoder_replies=[
        reply(1, None, status=429, fetched_at="2024-01-01T23:59:30"),
        reply(2, None, status=None, fetched_at="2024-01-02T00:00:30"),
        reply(3, "[]", fetched_at="2024-01-02T00:01:31"),
        reply(4, None, status=503, fetched_at="2024-01-02T00:01:31"),
        reply(5, "[]", QUAY, fetched_at="2024-01-02"),
    ],
    expected=[(jan(1), 1, 1, 1, 0, 0), (jan(2), 4, 2, 2, 1, 1)],
)
example(
    "geocode_answer_drift",
    geocoder_replies=[
        reply(n, body)
        for n, body in enumerate([results(A2), results(A), "[]", results(NORTH)])
    ],
    expected=[(3, MILL, 1, "s000", "s001", 0.2 * KM_PER_DEGREE)],
)
example(
    "geocode_request_list",
    hotels=[
        hotel(1),
        *[hotel(None, 1.0, address="Quay")] * 2,
        hotel(2, address="quay"),
        hotel(3, city=None),
        hotel(4, *A, address="Known"),
    ],
    geocoder_replies=[
        reply(1, "[]"),
        reply(2, None, QUAY, 429, "2024-01-05"),
        reply(3, None, QUAY, None, "2024-01-03"),
    ],
    expected=[(QUAY, 2, 2, utc_timestamp("2024-01-05")), ("quay, Ton, XA", 1, 0, None)],
)
example(
    "geocode_loose_match",
    hotels=[
        hotel(1),
        *[hotel(2, address="1  MILL Lane")] * 2,
        hotel(3, address="quay"),
    ],
    geocoder_replies=[
        reply(1, results(A)),
        reply(2, results(FAR), MILL.lower()),
        reply(3, results(A), QUAY, status=503),
    ],
    expected=[("1  MILL Lane, Ton, XA", 2, *FAR, 2)],
)
example(
    "hotels_city_fallback",
    hotels=[
        hotel(1, 1.0, 8.0),
        hotel(2, 2.0, 7.0),
        hotel(3, 0.0, 0.0),
        hotel(4),
        hotel(5, address="Quay"),
        hotel(None, 9.0, address="Quay"),
        hotel(7, city="Elsewhere"),
    ],
    geocoder_replies=[reply(1, results(A))],
    expected=[
        (*hotel(5, 1.0, 7.0, address="Quay"), 2),
        (*hotel(None, 9.0, 7.0, address="Quay"), 2),
        (*hotel(7, city="Elsewhere"), 0),
    ],
)
example(
    "cell_daily_temperature",
    weather=[*series(A, [2, 4, 4, 4], 7), *series(A2, [5, 5, 7, 9]), *INVALID_READINGS],
    expected=[
        ("s000", jan(1), 8, 2, 5.0, 2.0, 9.0, 4.0, 2.0),
        ("s000", jan(2), 1, 1, 7.0, 7.0, 7.0, 7.0, 0.0),
    ],
)
example(
    "station_outliers",
    weather=[
        *series((0.01, 0.1), [-2.1, -2.1, 30], 50),
        *series((0.02, 0.1), 3, 1),
        *series((0.03, 0.1), 4, 1),
        *series((0.04, 0.1), 10, 1),
        *series((0.05, 0.1), [10.1] * 9),
        *INVALID_READINGS,
    ],
    expected=[
        (0.01, 0.1, jan(1), "s000", 5, -2.1, 4.0, -6.1),
        (0.05, 0.1, jan(1), "s000", 5, 10.1, 4.0, 6.1),
    ],
)
example(
    "stuck_sensors",
    weather=[
        *series(A, 3, [3, 3], 3, 3, 3, 3, [3, 4], 3, 3, 3, 3),
        *series(A2, 1, 1, 1, None, 1, 1),
        *INVALID_READINGS,
    ],
    expected=[(*A, jan(1), jan(6), 6, 3.0)],
)
example(
    "station_calibration",
    weather=[
        *series(A, *[1, 5] * 7),
        *series(A2, *[0, 2] * 7),
        *series((0.05, 0.1), *[0, 2] * 6, 0),
        *series((0.06, 0.1), 2, first=14),
    ],
    expected=[(*A, 14, 2.0, 1.0, 0.0, 2.0), (*A2, 14, 2 / 3, -1 / 3, 0.0, -1.0)],
)
example(
    "cell_gap_fill",
    weather=[
        *series(A, [0, 2], None, None, 7),
        *series(EAST, 5, first=9),
        *INVALID_READINGS,
    ],
    expected=[
        ("s000", jan(1), 1.0, 0),
        ("s000", jan(2), 3.0, 2),
        ("s000", jan(3), 5.0, 2),
        ("s000", jan(4), 7.0, 0),
        ("s002", jan(9), 5.0, 0),
    ],
)
example(
    "cell_temperature_anomalies",
    weather=[
        *series(A, 0, 4, 0, 4, 0, 4, 2),
        *series(A, [8, 9], first=15),
        *series(A, 1, first=17),
    ],
    expected=[
        *[
            ("s000", jan(day + 1), value, day, None, None, None)
            for day, value in enumerate([0.0, 4.0, 0.0, 4.0, 0.0, 4.0, 2.0])
        ],
        ("s000", jan(15), 8.0, 7, 2.0, 6.0, 3.0),
        ("s000", jan(17), 1.0, 6, None, None, None),
    ],
)
example(
    "weather_feed_lateness",
    weather_feed=[
        *[make_feed_message(1, "2023-12-31T23:30", None, None, None)] * 3,
        make_feed_message(2, "2024-01-02T06:00", *A, 1.0),
        make_feed_message(3, "2024-01-03T23:59", *A, 1.0),
        make_feed_message(4, "2024-01-04", *A, 1.0),
        make_feed_message(5, "2024-01-04", *A, 1.0, "2024-02-30"),
    ],
    expected=[(jan(1), 4, 2, 1, 30.0, 72.0, 72.0)],
)
example(
    "weather_central_reading",
    weather=[
        *series((0.097890625, 0.17578125), [6, 5]),
        *series(A, 1),
        *INVALID_READINGS,
    ],
    expected=[("s000", jan(1), 0.097890625, 0.17578125, 5.0, 0.01 * KM_PER_DEGREE)],
)
example(
    "weather_partitioned_store",
    weather=[
        *[make_reading(*A, 1.0)] * 2,
        make_reading(NAN, 1.0, 1.0, "2023-12-31", folder=(2024, 1, 1)),
        make_reading(None, 1.0, 1.0, None, folder=(None, None, None)),
    ],
    expected=[
        (2024, 1, 1, 3, 2, "2023-12-31", "2024-01-01", 1),
        (*[None] * 3, 1, 0, None, None, 1),
    ],
)

UNVALIDATED_TABLES = {
    "weather": [
        *series(A, [1, 1], -9999),
        make_reading(*A2, 1.0, None, folder=(None, None, None)),
        *series(FAR, 1),
        make_reading(None, 1.0, 1.0),
    ],
    "hotels": [hotel(1, *A), hotel(1, *A), hotel(2, *EAST), hotel(3)],
}
example(
    "enriched_rows_per_geohash",
    **UNVALIDATED_TABLES,
    geocoder_replies=[reply(1, results(A))],
    expected=[("s000", 4, 3, 3, 9), ("u4pr", 1, 1, 0, 1), (None, 1, 1, 0, 1)],
)
example(
    "geohash_length_tradeoff",
    **UNVALIDATED_TABLES,
    expected=[
        *[(length, 2, 5, 3, 11) for length in (1, 2, 3)],
        (4, 2, 5, 2, 8),
        *[(length, 3, 5, 2, 7) for length in (5, 6, 7)],
    ],
)
example("approx_enriched_size", **UNVALIDATED_TABLES, expected=[(6, 5, 8)])
example(
    "approx_heavy_cells",
    weather=[
        *series(A, [1] * 296),
        *series(EAST, [1] * 3),
        *series(FAR, 1),
        *series((NAN, 1.0), [1] * 900),
    ],
    expected=[("s000", 296), ("s002", 3)],
)
example(
    "adaptive_geohash_cells",
    hotels=[
        *[hotel(None, 57.64911, 10.40744)] * 26,
        *[hotel(1, *A)] * 25,
        hotel(2, 0.0, 0.0),
    ],
    expected=[("u4pruydqq", 26, True), ("s000", 25, False)],
)
example(
    "geohash_cell_geometry",
    weather=[make_reading(*A, 1.0), make_reading(NAN, 1.0, 1.0)],
    hotels=[hotel(1, *A2), hotel(2)],
    expected=[
        (
            *("s000", 0.0, 0.17578125, 0.0, 0.3515625, 0.087890625, 0.17578125),
            ["7zzz", "ebpb", "ebpc", "kpbp", "kpbr", "s001", "s002", "s003"],
        )
    ],
)
example(
    "hotel_weather_neighbour_fallback",
    weather=[
        *series(A, [1, 3]),
        *series(EAST, 9, [0, 0, 6]),
        *series(NORTH, 9, 6),
        *series(FAR, 1, 1, 1),
    ],
    hotels=[hotel(1, *A), hotel(1, *FAR)],
    expected=[
        (1, jan(1), "s000", "own", 2.0, 1),
        (1, jan(2), "s000", "neighbours", 4.0, 2),
    ],
)
example(
    "cells_without_station",
    weather=[*series((0.287890625, 0.17578125), 1), *series(FAR, 1), *INVALID_READINGS],
    hotels=[hotel(1, *A), hotel(2, *A2), hotel(3, *NORTH)],
    expected=[("s000", 2, 0.287890625, 0.17578125, 0.2 * KM_PER_DEGREE)],
)
example(
    "hotel_nearest_station",
    weather=[
        *series((0.01, 0.1), 1),
        *series((0.2, 0.1), 1),
        *series((0.0, -179.5), 1),
        *INVALID_READINGS,
    ],
    hotels=[hotel(1, *A), hotel(2, *A2), hotel(3, 0.0, 179.5), hotel(4)],
    expected=[
        (1, 0.01, 0.1, 0.09 * KM_PER_DEGREE, True),
        (2, 0.2, 0.1, 0.05 * KM_PER_DEGREE, False),
        (3, 0.0, -179.5, KM_PER_DEGREE, False),
    ],
)
example(
    "hotel_distance_weighted_temperature",
    weather=[
        *series((0.2, 0.1), [0, 10], 3),
        *series(NORTH, 15),
        *series((0.6, 0.1), 50, 50, 50),
    ],
    hotels=[hotel(1, *A)],
    expected=[(1, jan(1), 2, 7.0), (1, jan(2), 1, 3.0)],
)
example(
    "enrich_with_hotel_lists",
    weather=[make_reading(*A, 1.0), make_reading(*FAR, 2.0)],
    hotels=[hotel(9, *A), hotel(9, *A2), hotel(None, *A), hotel(2)],
    geocoder_replies=[reply(1, results(A))],
    expected=[
        (*make_reading(*A, 1.0), "s000", [2, 9], 2),
        (*make_reading(*FAR, 2.0), "u4pr", [], 0),
    ],
)
example(
    "hotel_id_conflicts",
    hotels=[
        *[hotel(1, NAN)] * 2,
        *[hotel(2)] * 2,
        hotel(2, 1.0, name="inn"),
        hotel(3),
        *[hotel(None)] * 2,
    ],
    expected=[(1, 2, 1, ""), (2, 3, 2, "name,latitude")],
)
example(
    "hotels_misplaced",
    hotels=[
        *[hotel(1, 10.0, 20.0)] * 4,
        hotel(2, 10.8, 20.0),
        hotel(3, -10.0, 20.0),
        hotel(4, 11.0, 20.0),
        hotel(None, NAN, 20.0),
        hotel(5, None, 20.0),
        hotel(6, 0.0, 0.0, city="Hamlet"),
    ],
    expected=[
        (3, "XA", "Ton", -10.0, 20.0, 20 * KM_PER_DEGREE, "negate_latitude"),
        (4, "XA", "Ton", 11.0, 20.0, KM_PER_DEGREE, None),
        (None, "XA", "Ton", NAN, 20.0, None, None),
    ],
)
example(
    "hotels_missing_coordinates",
    hotels=[
        hotel(1, NAN, 0.0),
        hotel(2, 1.0, address=""),
        hotel(None, None, 1.0),
        hotel(3, city=None),
    ],
    expected=[
        (*hotel(2, 1.0, address=""), "longitude", ", Ton, XA"),
        (*hotel(None, None, 1.0), "latitude", MILL),
        (*hotel(3, city=None), "both", None),
    ],
)
example(
    "hotels_geohash",
    hotels=[hotel(1, 0.0, 0.0), hotel(None, 91.0, 181.0), hotel(2, NAN, 1.0)],
    expected=[
        (1, 0.0, 0.0, "7zzz", "7zzzzzz", "7zzzzzzzzzzz"),
        (None, 91.0, 181.0, "zzzz", "zzzzzzz", "zzzzzzzzzzzz"),
        (2, NAN, 1.0, None, None, None),
    ],
)
example(
    "hotels_merge_coordinates",
    hotels=[hotel(1), hotel(1, NAN), hotel(2), hotel(None)],
    coordinate_fixes=[
        (1, 1, "9", "9"),
        (2, 1, " +1.5e1 ", "-2"),
        (3, 2, "9", "9"),
        (4, 2, "1,5", "3"),
        (5, None, "9", "9"),
    ],
    expected=[
        hotel(1, 15.0, -2.0),
        hotel(1, NAN, -2.0),
        hotel(2, None, 3.0),
        hotel(None),
    ],
)
example(
    "hotels_fill_by_id",
    hotels=[
        hotel(1),
        hotel(1, 5.0, address="Quay"),
        hotel(2, address="Quay"),
        hotel(None),
    ],
    geocoder_replies=[reply(1, results(A))],
    expected=[
        hotel(1, *A),
        hotel(1, 5.0, 0.1, address="Quay"),
        hotel(2, address="Quay"),
        hotel(None),
    ],
)
example(
    "stream_geocoder_failure_rate",
    geocoder_replies=[
        *[reply(n, None, status=200, fetched_at="2024-01-01T01:14") for n in (1, 2)],
        reply(3, None, status=402, fetched_at="2024-01-01T01:00"),
        reply(4, None, status=None, fetched_at="2024-01-01T01:00"),
        reply(5, None, status=429, fetched_at="2024-01-01T01:15"),
    ],
    expected=[
        (utc_timestamp("2024-01-01T00:15"), 4, 2, 1, False),
        *[
            (utc_timestamp(f"2024-01-01T{start}"), 5, 3, 2, True)
            for start in ("00:30", "00:45", "01:00")
        ],
        (utc_timestamp("2024-01-01T01:15"), 1, 1, 1, False),
    ],
)
example(
    "stream_geocode_turnaround",
    hotel_changes=[
        *[change(1, "2024-01-01T01:00", "insert", 7)] * 2,
        change(2, "2024-01-01T01:59:58.5", "update", 8),
        change(3, "2024-01-01T00:59:59", "update", 9),
        change(4, "2024-01-01T01:30", "update", 9, *A),
    ],
    geocoder_replies=[
        reply(1, None, status=503, fetched_at="2024-01-01T01:10"),
        *[reply(n, "[]", fetched_at="2024-01-01T02:00") for n in (3, 2)],
    ],
    expected=[(1, 7, 2, 3600), (2, 8, 2, 1), (3, 9, None, None)],
)
example(
    "stream_hotel_latest_weather",
    weather_feed=[
        make_feed_message(1, "2024-01-03", *A, 1.0, "2024-01-02"),
        make_feed_message(2, "2024-01-04", *A2, 2.0, "2024-01-02"),
        make_feed_message(3, "2024-01-05", *A, 3.0, "2024-01-01"),
        make_feed_message(4, "2024-01-06", *A, 61.0, "2024-01-05"),
    ],
    hotels=[hotel(1, *A), hotel(2, *FAR)],
    expected=[(1, "s000", jan(2), 2, utc_timestamp("2024-01-04"), 2.0)],
)
example(
    "stream_cell_daily_temperature",
    weather_feed=[
        *[make_feed_message(1, "2024-01-02", *A, 1.0)] * 2,
        make_feed_message(2, "2024-01-03T23:59:59", *A2, 4.0),
        make_feed_message(3, "2024-01-04", *A, 9.0),
        make_feed_message(4, "2024-01-04", *EAST, 9.0),
    ],
    expected=[
        ("s000", jan(1), 2, 1, 2.5, 1.0, 4.0),
        ("s002", jan(1), 0, 1, None, None, None),
    ],
)
example(
    "stream_geocode_hotel_changes",
    hotel_changes=[
        change(1, "2024-01-09", "delete", 1),
        change(2, "2024-01-09", "update", 2, 0.3, name="New"),
        change(3, "2024-01-01", "insert", 1, *A),
        change(4, "2024-01-01", "insert", 2, *FAR),
        change(5, "2024-01-01", "insert", 3, address="Quay"),
    ],
    geocoder_replies=[reply(1, results(A))],
    expected=[(2, 2, "New", *NORTH, "s001"), (3, 5, "Inn", None, None, None)],
)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(outcome, name):
    assert_same_rows(outcome(name), EXAMPLES[name][1], tolerance=1e-6)
