"""Tests for column expressions on dates, text, distances and geocoder replies."""

import datetime
import math
from itertools import product

import pytest

from lodgeclime import schemas
from lodgeclime.functions.dates import parse_iso_date, to_utc_date
from lodgeclime.functions.sphere import EARTH_RADIUS_KM, distance_km, is_valid_position
from lodgeclime.functions.text import normalize_text, to_number
from lodgeclime.geocoding.answers import classify_replies
from tests.support import NAN, assert_same_rows, date, utc_timestamp, reply, results


@pytest.fixture
def evaluate(frame):
    """Return a helper that maps each input value to the result of a column expression."""

    def evaluate_expression(expression, values, data_type="string"):
        df = frame([(value,) for value in values], f"value {data_type}")
        return dict(
            zip(values, df.select(expression("value")).toArrow()[0].to_pylist())
        )

    return evaluate_expression


def parse_strict_date(text):
    try:
        parsed = datetime.date.fromisoformat(text)
    except ValueError:
        return None
    return parsed if parsed.isoformat() == text else None


def test_parse_iso_date_accepts_only_valid_dates_in_strict_format(evaluate):
    texts = {
        "",
        "2024",
        "2024-1-5",
        "2023-02-29",
        "0000-01-01",
        "20245-1-01",
        "2024-01-05\n",
    }
    replacement_chars = "019-+ T/\t\0\u0663"
    for i, j in product(range(10), repeat=2):
        for replacements in product(replacement_chars, repeat=2):
            chars = list("2024-02-29")
            chars[i], chars[j] = replacements
            texts.add("".join(chars))
    assert evaluate(parse_iso_date, list(texts)) == {
        text: parse_strict_date(text) for text in texts
    }


def test_timestamps_convert_to_utc_dates(evaluate):
    texts = ["2024-03-01T00:00:00", "2024-03-01T23:59:59.999999", "1969-12-31T23:59:59"]
    expected = {utc_timestamp(text): date(text[:10]) for text in texts}
    assert evaluate(to_utc_date, list(expected), "timestamp") == expected


def test_to_number_parses_only_decimal_strings(evaluate):
    valid = {"1.5": 1.5, " -2 ": -2.0, "+.5": 0.5, "3.": 3.0, "4.6e+1": 46.0}
    invalid = dict.fromkeys(
        ["", "NA", "NaN", "1,5", "12d", "0x1p3", "1°", "1 2", "-", None]
    )
    assert evaluate(to_number, [*valid, *invalid]) == valid | invalid


def test_normalize_text_ignores_case_whitespace_and_unicode_composition(evaluate):
    texts = ["café royal", " CAFÉ \tRoyal\n", "Café  ROYAL"]
    assert set(evaluate(normalize_text, texts).values()) == {"café royal"}
    assert evaluate(normalize_text, [None, " "]) == {None: None, " ": ""}


def test_distance_km_handles_antimeridian_and_antipodes(frame):
    km_per_degree = math.pi * EARTH_RADIUS_KM / 180
    cases = [
        (0, 179.5, 0, -179.5, 1),
        (89, 0, 89, 180, 2),
        (0, 10, 0, -170, 180),
        (5, 5, 5, 5, 0),
    ]
    df = frame(cases, "a double, b double, c double, d double, degrees int")
    distances_df = df.select("degrees", distance_km("a", "b", "c", "d"))
    assert_same_rows(
        distances_df, [(case[4], case[4] * km_per_degree) for case in cases]
    )


def test_is_valid_position(frame):
    valid = [(90.0, -180.0), (0.0, 0.1)]
    invalid = [
        (0.0, 0.0),
        (-0.0, 0.0),
        (90.1, 0.0),
        (1.0, 180.1),
        (NAN, 1.0),
        (1.0, None),
    ]
    df = frame(valid + invalid, "lat double, lng double")
    assert_same_rows(df.where(is_valid_position("lat", "lng")), valid)
    assert_same_rows(df.where(~is_valid_position("lat", "lng")), invalid)


def test_classify_replies_assigns_outcomes(frame):
    # Synthetic response bodies, most of them intentionally invalid.
    valid_body = results((1.5, -2), (3, 4))
    expected_by_body = {
        valid_body: ("ok", 2, 1.5, -2.0),
        ' [{"x": [], "geometry": {"l\\u006eg": 2e1, "lat": 0}}, 7]\n': (
            "ok",
            2,
            0.0,
            20.0,
        ),
        "[]": ("empty", 0, None, None),
        '[{"geometry": {"lat": "1.5", "lng": 2}}]': ("incomplete", 1, None, 2.0),
        '[{"geometry": {"lat": true, "lng": null}}]': ("incomplete", 1, None, None),
        '[null, {"geometry": {"lat": 1, "lng": 2}}]': ("incomplete", 2, None, None),
        '[{"x": 1, "x": 2, "geometry": {"lat": 1, "lng": 2}}]': ("ok", 1, 1.0, 2.0),
        '[{"geometry": {"lat": 0.1, "lng": 2}}, null, "a", {"x": 1, "x": 2}]': (
            "ok",
            4,
            0.1,
            2.0,
        ),
        '[{"components": 7, "geometry": {"lat": 9, "lat": 1, "lng": 2}}]': (
            "ok",
            1,
            1.0,
            2.0,
        ),
        '[{"x": 1, "x": 2, "geometry": {"lat": "1", "lng": 2}}]': (
            "incomplete",
            1,
            None,
            2.0,
        ),
    }
    for malformed_body in (
        '[{"x": 1, "x": 2}]]',
        '{"x": 1, "x": 2}',
        """[{"x": 1, "x": 'a'}]""",
    ):
        expected_by_body[malformed_body] = ("malformed", None, None, None)
    for malformed_body in (
        None,
        "",
        "<html>",
        "{}",
        '"[]"',
        valid_body[:-1],
        f"{valid_body}]",
        f"{valid_body},1",
        "[1,]",
    ):
        expected_by_body[malformed_body] = ("malformed", None, None, None)
    replies = [reply(reply_id, body) for reply_id, body in enumerate(expected_by_body)]
    replies += [reply(-1, valid_body, status=429), reply(-2, valid_body, status=None)]
    expected = [
        (reply_id, *outcome)
        for reply_id, outcome in enumerate(expected_by_body.values())
    ]
    expected += [(reply_id, "failed", None, None, None) for reply_id in (-1, -2)]
    assert_same_rows(
        classify_replies(frame(replies, schemas.GEOCODER_REPLIES)), expected
    )
