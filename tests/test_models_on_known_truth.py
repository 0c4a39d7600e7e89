"""Test that models recover known patterns from synthetic data that includes invalid rows."""

import datetime
import json
import math
import random
from itertools import product

import pytest
from pyspark.sql.functions import expr

from lodgeclime import schemas
from lodgeclime.models.forecast import forecast_next_day
from lodgeclime.models.kriging import estimate_temperature_with_uncertainty
from lodgeclime.models.trust import score_answers
from lodgeclime.models.unobserved import estimate_holdout_cells
from lodgeclime.sources.scratch import materialize
from tests.odd_tables import EDGE_CASE_RESPONSE_BODIES, EDGE_CASE_DATES
from tests.support import (
    NAN,
    assert_same_rows,
    date,
    hotel,
    make_reading,
    reply,
    to_sorted_tuples,
)

FIRST_DATE = date("2024-01-01")
NUM_DAYS = 40
STATIONS = [
    (45.1 + 0.18 * lat_index, 11.4 + 0.36 * lng_index)
    for lat_index in range(12)
    for lng_index in range(6)
]


def true_celsius(lat, day):
    """Return the ground-truth temperature: decreasing with latitude and sinusoidal over time."""
    return 10 - 4 * (lat - 45) + 6 * math.sin(day / 3)


@pytest.fixture(scope="module")
def weather(frame):
    rng, rows = random.Random(6), []
    for (lat, lng), day in product(STATIONS, range(NUM_DAYS)):
        date_str = (FIRST_DATE + datetime.timedelta(day)).isoformat()
        rows.append(
            make_reading(lat, lng, true_celsius(lat, day) + rng.gauss(0, 0.1), date_str)
        )
        rows.append(make_reading(lat, lng, rng.choice([None, NAN, -9999.0]), date_str))
    rows += [
        make_reading(*STATIONS[0], 50.0, edge_case_date, folder=(2024, 1, 5))
        for edge_case_date in EDGE_CASE_DATES
    ]
    rows += [make_reading(lat, 0.0, 50.0) for lat in (None, NAN, 0.0, 95.0)]
    return materialize(frame(rows + rows[::7], schemas.WEATHER))


def compute_rmse(df, *error_exprs):
    return df.agg(
        *[expr(f"sqrt(avg(pow({error_expr}, 2)))") for error_expr in error_exprs]
    ).first()


def test_forecast_recovers_sinusoidal_pattern(weather):
    forecasts = forecast_next_day(weather, date("2024-01-30"))
    model_rmse, persistence_rmse = compute_rmse(
        forecasts, "forecast_c - actual_c", "previous_c - actual_c"
    )
    assert model_rmse < 0.3 * persistence_rmse


def test_holdout_cell_estimates_recover_latitude_gradient(weather):
    estimates = estimate_holdout_cells(weather)
    model_rmse, area_mean_rmse = compute_rmse(
        estimates, "estimate_c - actual_c", "baseline_c - actual_c"
    )
    assert model_rmse < 0.3 * area_mean_rmse


def test_interpolated_hotel_temperatures_match_ground_truth(frame, weather):
    valid_hotels = [
        hotel(1, 45.55, 12.0),
        hotel(1, 45.55, 12.0),
        hotel(2, *STATIONS[40]),
    ]
    hotels = frame(
        [*valid_hotels, hotel(3, NAN, 1.0), hotel(None, 46.0, 12.0)], schemas.HOTELS
    )
    estimates = to_sorted_tuples(estimate_temperature_with_uncertainty(hotels, weather))
    assert len(estimates) == 2 * NUM_DAYS
    for hotel_id, reading_date, estimate, _, lower, upper in estimates:
        expected = true_celsius(
            valid_hotels[hotel_id][5], (reading_date - FIRST_DATE).days
        )
        assert estimate == pytest.approx(expected, abs=0.5)
        assert lower < estimate < upper


def test_trust_model_trains_without_holdout_labels(frame):
    def make_response(hotel_id):
        kind, lat = ("building", 46.0) if hotel_id % 2 else ("city", 46.5)
        body = json.dumps(
            [{"components": {"kind": kind}, "geometry": {"lat": lat, "lng": 7}}]
        )
        return reply(hotel_id, body, f"{hotel_id} Quay, Ton, XA")

    responses = [make_response(hotel_id) for hotel_id in range(60)]
    responses += [
        reply(100 + n, body, f"odd {n}")
        for n, body in enumerate(EDGE_CASE_RESPONSE_BODIES)
    ]

    def score_holdout(holdout_latitude):
        rows = [
            hotel(n, 46.0 if n % 3 else holdout_latitude, 7.0, address=f"{n} Quay")
            for n in range(60)
        ]
        hotels = frame(
            [*rows, *rows[:5], hotel(None), hotel(70, city=None)], schemas.HOTELS
        )
        scored_df = score_answers(hotels, frame(responses, schemas.GEOCODER_REPLIES))
        return to_sorted_tuples(scored_df.where("held_out").select("id", "trust"))

    unlabelled_scores = score_holdout(None)
    assert [trust > 0.5 for _, trust in unlabelled_scores] == [False, True] * 10
    assert_same_rows(score_holdout(46.5), unlabelled_scores)
