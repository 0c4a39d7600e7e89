"""Streaming jobs produce the same tables regardless of input order, batching or retries."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lodgeclime import schemas
from lodgeclime.geocoding.geocoders import LoggedGeocoder
from lodgeclime.geocoding.lookup import geocode_and_fill
from lodgeclime.hotels.coordinates import count_hotels_per_cell, assign_hotel_cells
from lodgeclime.sources import folders
from lodgeclime.sources.tables import read_table
from lodgeclime.streaming import queries, sql
from lodgeclime.streaming.enrichment import EnrichmentStream
from lodgeclime.streaming.geocoding import (
    FailureRateStream,
    HotelLocationStream,
    TurnaroundStream,
)
from lodgeclime.streaming.runtime import (
    SEQUENCE_RANGE_SIZE,
    SeenKeys,
    read_parquet_stream,
)
from lodgeclime.streaming.sessions import StationSessionStream
from lodgeclime.streaming.temperatures import (
    CellDayStream,
    LatestWeatherStream,
    SwingAlertStream,
)
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    arrow_table,
    assert_matches_sql,
    list_data_files,
    hotel,
    utc_timestamp,
    make_feed_message,
    session_settings,
    stop,
    to_sorted_tuples,
)

EDGE_CASE_TABLES = make_edge_case_tables()
HERE = (57.649, 10.407)


class InputDirectory:
    """Streaming source directory for one input table."""

    def __init__(self, spark, folder, table):
        self.table = table
        self._spark = spark
        self._folder = folder / f"{table}-inbox"
        self._folder.mkdir()

    def deliver(self, rows):
        """Write the rows to a new Parquet file and return a stream over the directory."""
        schema = schemas.TABLES[self.table]
        file_index = len(list(self._folder.iterdir()))
        staging_path = self._folder / "_draft"
        pq.write_table(arrow_table(rows, schema), staging_path)
        staging_path.rename(self._folder / f"{file_index}.parquet")
        return read_parquet_stream(self._spark, str(self._folder), schema)


@pytest.fixture
def hotels(spark, odd_dir):
    return read_table(spark, odd_dir, "hotels")


@pytest.fixture
def geocoder(spark, odd_dir):
    return LoggedGeocoder(read_table(spark, odd_dir, "geocoder_replies"))


@pytest.fixture
def run_roughly(spark, tmp_path):
    """Yield a function that runs a job on out-of-order input in three batches, replaying the second."""

    def run_job(job_class, table_names, *static_inputs):
        sources = [InputDirectory(spark, tmp_path, name) for name in table_names]
        shuffled_rows = {
            name: random.Random(1).sample(
                EDGE_CASE_TABLES[name], len(EDGE_CASE_TABLES[name])
            )
            for name in table_names
        }
        for batch_index in range(3):
            job = job_class(spark, f"{tmp_path}/job", days_per_part=4)
            streams = [
                source.deliver(shuffled_rows[source.table][batch_index::3])
                for source in sources
            ]
            job.start(*streams, *static_inputs).awaitTermination()
            if batch_index == 1:
                # Simulate a crash after the batch is written but before the checkpoint commit.
                for commit in Path(job.path("checkpoint/commits")).glob("*1*"):
                    commit.unlink()
        return job

    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield run_job


@pytest.mark.usefixtures("either_size")
def test_enrichment_deduplicates_to_one_intact_reading_per_key(
    run_roughly, odd_dir, hotels, geocoder
):
    geocoded_df = geocode_and_fill(hotels, geocoder)
    result_df = run_roughly(EnrichmentStream, ["weather_feed"], geocoded_df).result()
    deterministic_df = result_df.select("wthr_date", "geohash", *schemas.HOTELS.names)
    assert_matches_sql(deterministic_df, odd_dir, sql.ENRICHED_FEED_KEYS_AND_HOTELS)
    distinct_readings = to_sorted_tuples(
        result_df.select(*schemas.WEATHER.names, "geohash").distinct()
    )
    assert (
        len(distinct_readings)
        == result_df.select("wthr_date", "geohash").distinct().count()
    )
    assert {repr(row[:8]) for row in distinct_readings} <= {
        repr(row[2:]) for row in EDGE_CASE_TABLES["weather_feed"]
    }


def test_enrichment_matches_sql_on_sample_feed(spark, data_dir):
    result_df = queries.stream_enrich_weather(spark, data_dir)
    assert result_df.columns == schemas.ENRICHED.names
    deterministic_df = result_df.select("wthr_date", "geohash", *schemas.HOTELS.names)
    assert_matches_sql(deterministic_df, data_dir, sql.ENRICHED_FEED_KEYS_AND_HOTELS)


def test_single_date_batch_is_written_by_multiple_tasks(
    spark, frame, tmp_path, either_size
):
    locations = [(float(lat), 10.0) for lat in range(1, 81)]
    messages = [
        make_feed_message(n, "2024-01-02", *location, 1.0)
        for n, location in enumerate(locations)
    ]
    job = EnrichmentStream(spark, f"{tmp_path}/job")
    hotels_df = frame(
        [hotel(n, *location) for n, location in enumerate(locations)], schemas.HOTELS
    )
    job.start(
        InputDirectory(spark, tmp_path, "weather_feed").deliver(messages), hotels_df
    ).awaitTermination()
    output_path = job.path("output")
    rows_per_file = [
        pq.read_metadata(f"{output_path}/{name}").num_rows
        for name in list_data_files(output_path)
    ]
    assert sum(rows_per_file) == 80 and max(rows_per_file) < 40


def test_crash_between_file_moves_does_not_lose_or_duplicate_rows(
    spark, frame, tmp_path, monkeypatch
):
    days = [f"2024-01-0{day}" for day in (1, 2, 3)]
    feed = [
        make_feed_message(n, "2024-01-09", *HERE, 1.0, day)
        for n, day in enumerate(days)
    ]
    feed = InputDirectory(spark, tmp_path, "weather_feed").deliver(feed)
    job = EnrichmentStream(spark, f"{tmp_path}/job")
    hotels_df = frame([hotel(1, *HERE)], schemas.HOTELS)

    def crash_on_second_day(spark, source, target, original_move=folders.move):
        return stop() if "day=2" in target else original_move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(folders, "move", crash_on_second_day)
        job.start(feed, hotels_df).awaitTermination()
    assert job.result().count() == 1
    job.start(feed, hotels_df).awaitTermination()
    assert to_sorted_tuples(job.result().select("wthr_date", "id")) == [
        (day, 1) for day in days
    ]


def test_deduplicating_old_key_reads_only_ranges_in_batch(spark, frame, tmp_path):
    seen_keys = SeenKeys.of_numbers(spark, str(tmp_path), "n")

    def get_unseen_ranges(batch_id, *range_ids):
        keys_df = frame([(n * SEQUENCE_RANGE_SIZE,) for n in range_ids], "n long")
        return [
            n // SEQUENCE_RANGE_SIZE
            for (n,) in to_sorted_tuples(seen_keys.first_seen(keys_df, batch_id))
        ]

    assert get_unseen_ranges(0, 0, 1) == [0, 1]
    for middle_range_file in (tmp_path / "part=1").rglob("*.parquet"):
        middle_range_file.write_text("made unreadable on purpose")
    assert get_unseen_ranges(1, 0, 2) == get_unseen_ranges(1, 0, 2) == [2]
    assert get_unseen_ranges(2, 0, 2) == []


def test_daily_statistics_and_late_readings(run_roughly, odd_dir):
    job = run_roughly(CellDayStream, ["weather_feed"])
    daily_stats = assert_matches_sql(
        job.result(), odd_dir, sql.STREAM_CELL_DAILY_TEMPERATURE
    )
    assert (
        job.late_readings().count() == sum(daily_stats["late_readings"].to_pylist()) > 0
    )


def test_latest_weather(run_roughly, odd_dir, hotels):
    job = run_roughly(LatestWeatherStream, ["weather_feed"], assign_hotel_cells(hotels))
    assert_matches_sql(job.result(), odd_dir, sql.STREAM_HOTEL_LATEST_WEATHER)


def test_latest_weather_handles_empty_hotels_table(run_roughly, hotels):
    job = run_roughly(
        LatestWeatherStream, ["weather_feed"], assign_hotel_cells(hotels.limit(0))
    )
    assert job.result().count() == 0


def test_swing_alerts(run_roughly, odd_dir, hotels):
    job = run_roughly(SwingAlertStream, ["weather_feed"], count_hotels_per_cell(hotels))
    assert_matches_sql(job.result(), odd_dir, sql.STREAM_TEMPERATURE_SWING_ALERTS)


def test_station_sessions(run_roughly, odd_dir):
    job = run_roughly(StationSessionStream, ["weather_feed"])
    assert_matches_sql(job.result(), odd_dir, sql.STREAM_STATION_SESSIONS)


def test_hotel_locations(run_roughly, odd_dir, geocoder):
    job = run_roughly(HotelLocationStream, ["hotel_changes"], geocoder)
    assert_matches_sql(job.result(), odd_dir, sql.STREAM_GEOCODE_HOTEL_CHANGES)


def test_failure_rate(run_roughly, odd_dir):
    job = run_roughly(FailureRateStream, ["geocoder_replies"])
    assert_matches_sql(job.result(), odd_dir, sql.STREAM_GEOCODER_FAILURE_RATE)


def test_turnaround(run_roughly, odd_dir):
    job = run_roughly(TurnaroundStream, ["hotel_changes", "geocoder_replies"])
    assert_matches_sql(job.result(), odd_dir, sql.STREAM_GEOCODE_TURNAROUND)


def test_corrections_update_and_retract_alert(spark, frame, tmp_path):
    source = InputDirectory(spark, tmp_path, "weather_feed")
    job = SwingAlertStream(spark, f"{tmp_path}/job")
    hotel_counts_df = count_hotels_per_cell(frame([hotel(1, *HERE)], schemas.HOTELS))

    def ingest_and_get_alerts(*readings):
        feed_df = source.deliver(
            [
                make_feed_message(n, "2024-02-01", *HERE, *values)
                for n, *values in readings
            ]
        )
        job.start(feed_df, hotel_counts_df).awaitTermination()
        return to_sorted_tuples(job.result().select("change_c", "hotels"))

    assert ingest_and_get_alerts((1, 0.0, "2024-01-03"), (2, 6.0, "2024-01-04")) == [
        (6.0, 1)
    ]
    assert ingest_and_get_alerts((3, 15.0, "2024-01-03")) == [(-9.0, 1)]
    assert ingest_and_get_alerts((4, 0.1, "2024-01-03")) == []


def test_late_message_merges_two_sessions_in_running_query(spark, tmp_path):
    source = InputDirectory(spark, tmp_path, "weather_feed")
    job = StationSessionStream(spark, f"{tmp_path}/job", interval="100 milliseconds")
    first_ts = "2024-01-01T00:00"
    late_ts = "2024-01-02T12:00"
    last_ts = "2024-01-04T00:00"
    query = job.start(
        source.deliver(
            [
                make_feed_message(1, first_ts, *HERE, 0),
                make_feed_message(2, last_ts, *HERE, 0),
            ]
        )
    )
    try:
        query.processAllAvailable()
        assert job.result().count() == 2
        source.deliver([make_feed_message(3, late_ts, *HERE, 0)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(job.result()) == [
        (*HERE, utc_timestamp(first_ts), utc_timestamp(last_ts), 3)
    ]
