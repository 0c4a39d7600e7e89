"""Tests for validation, storage and approximate aggregation of weather readings."""

import math

import pytest

from lodgeclime import schemas
from lodgeclime.sources.day_folders import read_weather
from lodgeclime.weather import queries, readings, screening, sql, stations
from lodgeclime.weather.store import WeatherStore
from tests.support import (
    NAN,
    assert_same_rows,
    make_feed_message,
    make_reading,
    run_sql,
    to_sorted_tuples,
)

NULL_PARTITION = (None, None, None)


def test_rejection_reason_is_first_failed_check(spark, frame, tmp_path):
    valid_rows = [
        make_reading(1.0, 1.0, 60.0),
        (1.0, 1.0, None, 5.0, "2024-01-01", 2024, 1, 1),
    ]
    invalid_rows = [
        (*make_reading(0.0, 0.0, None), "position"),
        (*make_reading(1.0, 1.0, None, "2023-02-29", NULL_PARTITION), "date"),
        (*make_reading(1.0, 1.0, NAN, folder=NULL_PARTITION), "temperature"),
        (1.0, 1.0, 41.0, 41.0, "2024-01-01", 2024, 1, 2, "units"),
        (*make_reading(1.0, 1.0, 5.0, folder=(2024, None, 1)), "folder"),
    ]
    weather_df = frame(valid_rows + [row[:-1] for row in invalid_rows], schemas.WEATHER)
    rejected_df = screening.save_with_quarantine(
        weather_df, f"{tmp_path}/ok", f"{tmp_path}/quarantine"
    )
    assert_same_rows(rejected_df, invalid_rows)
    assert_same_rows(read_weather(spark, f"{tmp_path}/ok"), valid_rows)


def test_repair_derives_values_from_other_columns(frame):
    repaired_row = (1.0, 1.0, 41.0, 5.0, "2024-01-02", 2024, 1, 2)
    repairable_rows = [
        (1.0, 1.0, 41.0, 41.0, "02.01.2024", *NULL_PARTITION),
        (1.0, 1.0, 41.0, None, "2024/01/02", 2024, 1, 9),
        (1.0, 1.0, 41.0, -9999.0, "2024-01-02 00:00:00", 2024, 1, 2),
    ]
    unrepairable_rows = [
        make_reading(1.0, 1.0, -9999.0),
        make_reading(1.0, 1.0, 5.0, "30.02.2024", NULL_PARTITION),
    ]
    rejected_df = screening.get_rejected_readings(
        frame(repairable_rows + unrepairable_rows, schemas.WEATHER)
    )
    expected = [(*repaired_row, None)] * 3 + [
        (*unrepairable_rows[0], "temperature"),
        (*unrepairable_rows[1], "date"),
    ]
    assert_same_rows(screening.repair(rejected_df).drop("reason"), expected)


def test_applying_feed_batch_is_idempotent_for_table_and_quarantine(
    spark, frame, tmp_path
):
    store = WeatherStore(spark, f"{tmp_path}/table", f"{tmp_path}/quarantine")
    store.load(
        frame(
            [make_reading(1.0, 1.0, 5.0)] * 2 + [make_reading(NAN, 1.0, 5.0)],
            schemas.WEATHER,
        )
    )
    invalid_key_message = make_feed_message(2, "2024-01-03", NAN, 1.0, 7.0)
    feed_df = frame(
        [
            make_feed_message(1, "2024-01-03", 1.0, 1.0, 6.0),
            invalid_key_message,
            invalid_key_message,
        ],
        schemas.WEATHER_FEED,
    )
    for _ in range(2):
        store.apply(feed_df)
        expected = [
            (*make_reading(1.0, 1.0, 6.0), 1),
            (*make_reading(NAN, 1.0, 5.0), None),
        ]
        assert_same_rows(store.read(), expected)
        assert_same_rows(store.quarantined(), [invalid_key_message])


def test_station_estimates_are_close_to_exact_counts(spark, either_dir):
    estimated = to_sorted_tuples(queries.approx_distinct_stations(spark, either_dir))
    exact = to_sorted_tuples(run_sql(either_dir, sql.EXACT_DISTINCT_STATIONS))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimate), (*_, count) in zip(estimated, exact):
        assert estimate == pytest.approx(count, rel=0.03, abs=1)


def test_quantile_rank_error_is_within_one_percent(spark, either_dir):
    temperatures_by_cell = dict(
        to_sorted_tuples(run_sql(either_dir, sql.SORTED_CELL_TEMPERATURES))
    )
    estimates = to_sorted_tuples(
        queries.approx_temperature_quantiles(spark, either_dir)
    )
    assert [row[:2] for row in estimates] == [
        (cell, len(values)) for cell, values in temperatures_by_cell.items()
    ]
    for cell, count, *quantiles in estimates:
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = math.floor((probability - 0.01) * count)
            max_rank = math.ceil((probability + 0.01) * count)
            assert (
                estimate
                in temperatures_by_cell[cell][max(min_rank - 1, 0) : max_rank + 1]
            )


@pytest.mark.parametrize(
    "report", [readings.cell_day_summary, stations.find_outliers, stations.calibration]
)
def test_report_scans_weather_once(spark, data_dir, report):
    weather_df = read_weather(spark, f"{data_dir}/weather.parquet")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        report(weather_df.mapInArrow(count_rows, weather_df.schema)).toArrow().num_rows
        > 0
    )
    assert rows_read.value == weather_df.count()
