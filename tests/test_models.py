"""Test that models score the expected rows, beat baselines on holdout data and avoid leakage."""

import numpy as np
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from lodgeclime import schemas
from lodgeclime.functions.geohash import geohash
from lodgeclime.models import queries, sql
from lodgeclime.models.forecast import forecast_next_day
from lodgeclime.models.kriging import estimate_temperature_with_uncertainty
from lodgeclime.models.unobserved import HOLDOUT_SUFFIXES, estimate_holdout_cells
from lodgeclime.models.zones import climate_zones
from lodgeclime.schemas import COORDINATE_COLUMNS
from lodgeclime.sources.tables import read_table
from lodgeclime.weather.readings import station_day_medians
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    date,
    hotel,
    make_reading,
    to_sorted_tuples,
)


def rmse(table, prediction_col):
    return np.sqrt(
        np.mean((table[prediction_col].to_numpy() - table["actual_c"].to_numpy()) ** 2)
    )


def increase_temperatures(weather, condition):
    """Add 5 degrees to readings that match the condition and are between -50 and 50 Celsius."""
    celsius = col("avg_tmpr_c")
    increased_celsius = when(condition & celsius.between(-50, 50), celsius + 5)
    return weather.withColumn("avg_tmpr_c", increased_celsius.otherwise(celsius))


def test_forecasts_beat_persistence_baseline(spark, large_data_dir):
    result = queries.next_day_temperature_forecast(spark, large_data_dir).toArrow()
    assert_matches_sql(
        result.drop_columns("forecast_c"), large_data_dir, sql.FORECAST_DAYS
    )
    assert rmse(result, "forecast_c") < 0.98 * rmse(result, "previous_c")


def test_forecasts_have_no_lookahead_leakage(spark, data_dir):
    weather = read_table(spark, data_dir, "weather")
    forecasts = [
        forecast_next_day(df, date("2024-02-01")).where("reading_date <= '2024-02-10'")
        for df in (
            weather,
            increase_temperatures(weather, col("wthr_date") >= "2024-02-10"),
        )
    ]
    assert_same_rows(*[df.drop("actual_c") for df in forecasts])


def test_holdout_cell_estimates_beat_area_mean_baseline(spark, large_data_dir):
    result = queries.unobserved_cell_temperature_model(spark, large_data_dir).toArrow()
    assert_matches_sql(
        result.drop_columns("estimate_c"), large_data_dir, sql.WITHHELD_CELL_DAYS
    )
    assert rmse(result, "estimate_c") < rmse(result, "baseline_c")


def test_holdout_temperatures_do_not_leak_into_estimates(spark, data_dir):
    weather = read_table(spark, data_dir, "weather")
    perturbed_df = increase_temperatures(
        weather, geohash("lat", "lng").rlike(f"[{HOLDOUT_SUFFIXES}]$")
    )
    assert_same_rows(
        *[estimate_holdout_cells(df).drop("actual_c") for df in (weather, perturbed_df)]
    )


def test_trust_model_ranks_correct_holdout_results_higher(spark, large_data_dir):
    result = queries.geocode_trust_model(spark, large_data_dir).toArrow()
    assert_matches_sql(
        result.drop_columns("trust"), large_data_dir, sql.LABELLED_ANSWERS
    )
    positive_scores, negative_scores = (
        np.array(
            [
                trust
                for *_, correct, held_out, trust in to_sorted_tuples(result)
                if held_out and correct is label
            ]
        )
        for label in (True, False)
    )
    roc_auc = (1 + np.sign(positive_scores[:, None] - negative_scores[None]).mean()) / 2
    assert roc_auc > 0.8


def test_climate_zones_converge_and_are_deterministic(spark, data_dir):
    result = queries.climate_zones(spark, data_dir).toArrow()
    assert_matches_sql(result.drop_columns("zone_no"), data_dir, sql.CELL_CLIMATES)
    points = np.column_stack([result["mean_c"], result["stddev_c"]])
    zones = result["zone_no"].to_numpy()
    assert set(zones) == set(range(5))
    centroids = np.array([points[zones == zone].mean(axis=0) for zone in range(5)])
    nearest_zones = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest_zones == zones).mean() >= 0.98
    quintiles = np.array_split(points[points[:, 0].argsort()], 5)
    baseline_inertia = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum() for quintile in quintiles
    )
    assert ((points - centroids[zones]) ** 2).sum() <= baseline_inertia
    assert_same_rows(
        climate_zones(read_table(spark, data_dir, "weather").repartition(7)), result
    )


def test_no_zone_is_empty_when_most_cells_are_identical(frame):
    temperatures = [5.0] * 20 + [6.0, 7.0, 8.0, 30.0]
    weather = [
        make_reading(10.0, float(n), celsius) for n, celsius in enumerate(temperatures)
    ]
    zones = climate_zones(frame(weather, schemas.WEATHER), min_days=1)
    assert to_sorted_tuples(zones.select("zone_no", "mean_c").distinct()) == list(
        enumerate([5, 6, 7, 8, 30])
    )


def test_prediction_intervals_cover_holdout_station_readings(spark, data_dir):
    weather = read_table(spark, data_dir, "weather")
    station_id = xxhash64("lat", "lng")
    is_holdout = pmod(station_id, lit(8)) == 0
    ground_truth = station_day_medians(weather.where(is_holdout)).withColumn(
        "id", station_id
    )
    hotels = ground_truth.select("id", "lat", "lng").toDF("id", *COORDINATE_COLUMNS)
    estimates = estimate_temperature_with_uncertainty(
        hotels, weather.where(~is_holdout), confidence=0.9
    )

    pdf = (
        estimates.join(ground_truth, ["id", "reading_date"], "right")
        .toArrow()
        .to_pandas()
    )
    assert pdf["estimate_c"].notna().all()
    assert 0.85 < pdf["station_c"].between(pdf["lower_c"], pdf["upper_c"]).mean() < 0.99
    station_mean = pdf.groupby("id")["station_c"].transform("mean")
    mean_abs_errors = [
        (prediction - pdf["station_c"]).abs().mean()
        for prediction in (pdf["estimate_c"], station_mean)
    ]
    assert mean_abs_errors[0] < 0.6 * mean_abs_errors[1]


def test_uncertainty_increases_with_distance_to_stations(spark, frame, data_dir):
    hotels = frame([hotel(1, 46.32, -33.93), hotel(2, 80.0, -33.93)], schemas.HOTELS)
    estimates = estimate_temperature_with_uncertainty(
        hotels, read_table(spark, data_dir, "weather")
    )
    (_, near_stddev), (_, far_stddev) = to_sorted_tuples(
        estimates.groupBy("id").avg("stddev_c")
    )
    assert 0 < 2 * near_stddev < far_stddev
