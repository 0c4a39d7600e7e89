"""Small input tables of edge-case rows. All values, including malformed text, are synthetic."""

import datetime
import math
import random
from itertools import product

from lodgeclime.sources.hotel_csv import HEADER
from tests.support import NAN, hotel, utc_timestamp, make_reading, results

INFINITY = float("inf")

# Towns at an ordinary location, across the antimeridian, around (0, 0) and near each pole.
TOWNS = {
    ("XA", "Ton"): (46.3187, -33.9264),
    ("XA", "Meridian"): (-16.7, 179.9995),
    ("NA", "Origin"): (0.001, -0.001),
    ("XB", "Ton"): (89.93, 12.0),
    ("XB", "Cape"): (-89.95, -100.0),
}
EDGE_CASE_POSITIONS = [
    (None, None),
    (46.32, None),
    (None, -33.93),
    (NAN, 5.0),
    (5.0, NAN),
    (0.0, 0.0),
    (91.0, 10.0),
    (10.0, -181.0),
    (INFINITY, -INFINITY),
    (45.0, 22.5),
    (-33.9264, 46.3187),
    (46.3187, 33.9264),
    (-46.3187, -33.9264),
]
EDGE_CASE_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-1-5",
    "2024-01-5 ",
    " 2024-01-05",
    "2024/01/05",
    "05.01.2024",
    "2024-01-05 00:00:00",
]
EDGE_CASE_TEMPERATURES = [None, NAN, -9999.0, 60.0, 60.1, -90.0, 3.14159]
NAMES = [
    "Harbour Inn",
    "harbour  INN",
    "Harbor Inn",
    "Harbour Inns 2",
    "Café Royal",
    "Cafe\u0301\u00a0Royal",
    "\U0001f3e8 Hut",
    "Hut",
    'The "Mill", 100%\\',
    " two\r\nlines ",
    "%null",
    "",
    None,
]
ADDRESSES = [f"{number} Mill Lane" for number in range(1, 9)] + [
    "1  MILL lane",
    "n/a",
    "",
    None,
]
EDGE_CASE_RESPONSE_BODIES = [
    None,
    "",
    "[]",
    "[{}]",
    "[null, 1]",
    '{"geometry": {"lat": 1, "lng": 2}}',
    '[{"geometry": {"lat": 46.3}}]',
    '[{"geometry": {"lat": "46.3", "lng": -33.9}}]',
    '[{"geometry": {"lat": 46.3, "lng": -33.9}}',
    '[{"geometry": {"lat": 46.3, "lng": -33.9}}] and more',
    ' [ {"geometry": {"lng": -339e-1, "lat": 46}, "components": {"kind": "city"}} ] ',
    '[{}, {"geometry": {"lat": 1, "lng": 2}}, {"geometry": {"lat": 3, "lng": 4}, "confidence": 2}]',
]
CSV_FILES = {
    "a.csv": [
        HEADER,
        '1,"Inn, \\"Old\\"",NA,Ton,1 Mill Lane,46.32,-33.93',
        "2,Inn,XA,Ton,1 Mill Lane,NA,",
        "2,Inn,XA,Ton,1 Mill Lane,NA,",
        "",
        HEADER,
        "x3,Inn,XA,Ton,2 Mill Lane,4.632e1,-33.93",
        "99999999999999999999,Inn,XA,Ton,2 Mill Lane,46.32,-33.93",
        '4,Inn,XA,Ton,3 Mill Lane,"46,32",-33.93°',
        "5, Inn ,XA",
        "#6,Inn,XA,Ton,4 Mill Lane,46.32,-33.93,extra",
        "7,Inn,XA,Ton,5 Mill Lane,91,0",
    ],
    "swapped.csv": [
        "Id,Name,Country,City,Address,Longitude,Latitude",
        "8,Inn,XA,Ton,,-33.9,46.3",
    ],
    "only header/é.csv": [HEADER],
}
START_TIME = utc_timestamp("2023-12-20")


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    stations = [
        _random_position_near(rng, centre, 0.04)
        for centre in TOWNS.values()
        for _ in range(7)
    ]
    return {
        "hotels": _hotels(rng),
        "weather": _generate_readings(rng, stations, range(46)),
        "weather_feed": _generate_feed(
            rng, _generate_readings(rng, stations[::3], range(42, 56))
        ),
        "hotel_changes": _generate_changes(rng),
        "coordinate_fixes": _generate_fixes(rng),
        "geocoder_replies": _generate_replies(rng),
        "hotel_csv": [
            (file_name, line_number, line)
            for file_name, lines in CSV_FILES.items()
            for line_number, line in enumerate(lines, start=1)
        ],
    }


def _random_position_near(rng, centre, max_offset_degrees):
    lat, lng = (
        value + rng.uniform(-max_offset_degrees, max_offset_degrees) for value in centre
    )
    return lat, (lng + 180) % 360 - 180


def _time_after_start(**timedelta_kwargs):
    return START_TIME + datetime.timedelta(**timedelta_kwargs)


def _generate_hotel(rng, hotel_id):
    (country, city), centre = rng.choice(list(TOWNS.items()))
    position = _random_position_near(rng, centre, rng.choice([0.001, 0.006, 0.03]))
    if rng.random() < 0.35:
        position = rng.choice(EDGE_CASE_POSITIONS + EDGE_CASE_POSITIONS[:3] * 4)
    city = rng.choice([city] * 12 + [None])
    return hotel(
        hotel_id, *position, rng.choice(NAMES), rng.choice(ADDRESSES), city, country
    )


def _hotels(rng):
    ids = [*range(-3, 220), 2**62, *[None] * 6, *[5] * 25]
    rows = [_generate_hotel(rng, hotel_id) for hotel_id in ids]
    colocated = [hotel(300 + n, 46.3201, -33.9301, f"Flat {n}") for n in range(12)]
    remote = [
        hotel(400, 10.0, 100.0, city="Far", country=None),
        hotel(401, 46.5, -33.93),
    ]
    return rows + rows[:9] + colocated + remote


def _generate_readings(rng, stations, days):
    rows = []
    for (station_index, station), day in product(enumerate(stations), days):
        iso_date = _time_after_start(days=day).date().isoformat()
        is_missing = rng.random() < 0.05 or (station_index < 7 and day in (20, 21, 22))
        for _ in range(
            0 if is_missing else 12 if station_index == 0 else rng.choice([1, 1, 1, 2])
        ):
            spike = rng.choice([0] * 25 + [9])
            celsius = (
                station_index / 3 - 4 + 5 * math.sin(day / 4) + rng.gauss(spike, 1)
            )
            rows.append(
                make_reading(
                    *station, 4.5 if station_index == 8 else round(celsius, 1), iso_date
                )
            )
    iso_date = _time_after_start(days=days[2]).date().isoformat()
    rows += [make_reading(*position, 1.5, iso_date) for position in EDGE_CASE_POSITIONS]
    rows += [
        make_reading(*stations[1], celsius, iso_date)
        for celsius in EDGE_CASE_TEMPERATURES
    ]
    rows += [
        make_reading(*stations[1], 2.5, raw_date, folder=(None, None, None))
        for raw_date in EDGE_CASE_DATES
    ]
    rows += [make_reading(*stations[2], 2.5, iso_date, folder=(2024, 6, 1))]
    return rows + rows[::50]


def _generate_feed(rng, readings):
    rows = []
    for feed_id, reading in zip(rng.sample(range(10_000), len(readings)), readings):
        measured_at = (
            utc_timestamp("{}-{:02}-{:02}".format(*reading[5:]))
            if reading[5]
            else START_TIME
        )
        delay = datetime.timedelta(
            hours=rng.choice([-1, 24, 24, 36, 36, 71.999, 72, 200])
        )
        rows.append((feed_id, measured_at + delay, *reading))
    return rows + rows[::9]


def _generate_changes(rng):
    rows = []
    for change_id in range(160):
        hotel_id = rng.choice([5, rng.randrange(-3, 30), rng.randrange(210, 240)])
        changed_at = _time_after_start(
            days=rng.randrange(-2, 44, 2), minutes=rng.choice([0, 0, -30])
        )
        op = rng.choice(["insert", "update", "update", "delete", "DELETE"])
        values = (
            (hotel_id, *[None] * 6)
            if op == "delete"
            else _generate_hotel(rng, hotel_id)
        )
        rows.append((change_id, changed_at, op, *values))
    return rows + rows[::9]


def _generate_fixes(rng):
    lats = ["46.31", " +46.3 ", "4.63e1", "46,3", "", "NA", "see map", "46d", None]
    ids = [None, 5, 5, 9999, *range(120)]
    return [(n, rng.choice(ids), rng.choice(lats), "-33.92") for n in range(150)]


def _generate_replies(rng):
    rows = []
    for reply_id in range(400):
        (country, city), centre = rng.choice(list(TOWNS.items()))
        address = rng.choice(ADDRESSES[:7] + ["n/a"] * 4)
        seconds = rng.choice([-1, 0, 0, 60, 121, 1800, 3600, 3600.5])
        fetched_at = _time_after_start(days=rng.randrange(0, 44, 2), seconds=seconds)
        candidates = [
            _random_position_near(rng, centre, rng.choice([0.003, 0.6]))
            for _ in range(3)
        ]
        body = rng.choice(
            [
                results(*candidates),
                results(centre),
                rng.choice(EDGE_CASE_RESPONSE_BODIES),
            ]
        )
        status = rng.choice([200] * 6 + [402, 429, 503, None])
        rows.append(
            (reply_id, f"{address}, {city}, {country}", fetched_at, status, body)
        )
    return rows
