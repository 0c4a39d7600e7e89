"""Entry points that run the streaming jobs by replaying the logs in `sf_dir`.

Each job stops after the first half of its log and resumes from its checkpoint for the second half.
Each function returns the job's final persisted output.
"""

from pyspark.sql import DataFrame, SparkSession

from lodgeclime.geocoding.answers import get_latest_answers
from lodgeclime.geocoding.geocoders import TableGeocoder
from lodgeclime.geocoding.queries import read_geocoded_hotels
from lodgeclime.hotels.coordinates import count_hotels_per_cell, assign_hotel_cells
from lodgeclime.sources.replay import split_into_batches
from lodgeclime.sources.scratch import materialize, new_scratch_path
from lodgeclime.sources.tables import read_table
from lodgeclime.streaming.enrichment import EnrichmentStream
from lodgeclime.streaming.geocoding import (
    FailureRateStream,
    HotelLocationStream,
    TurnaroundStream,
)
from lodgeclime.streaming.runtime import run_replay
from lodgeclime.streaming.sessions import StationSessionStream
from lodgeclime.streaming.temperatures import (
    CellDayStream,
    LatestWeatherStream,
    SwingAlertStream,
)

_LOG_SEQUENCE_COLUMNS = {
    "weather_feed": "feed_id",
    "hotel_changes": "change_id",
    "geocoder_replies": "reply_id",
}


def stream_enrich_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the enrichment as a streaming job on the weather feed.

    A hotel's weather is available as soon as the first reading of the day arrives.
    """
    hotels = read_geocoded_hotels(spark, sf_dir)
    job = EnrichmentStream(spark, new_scratch_path(spark, "enrichment"))
    run_replay(
        _read_in_two_batches(spark, sf_dir, "weather_feed"),
        lambda feed: job.start(feed, hotels),
    )
    return job.result()


def stream_cell_daily_temperature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily statistics per cell, finalising each day after 72 hours.

    Late readings are counted and stored separately, so they don't alter published figures.
    """
    job = CellDayStream(spark, new_scratch_path(spark, "cell-days"))
    run_replay(_read_in_two_batches(spark, sf_dir, "weather_feed"), job.start)
    return job.result()


def stream_hotel_latest_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest weather reading for each hotel.

    A listing page can show it with one lookup.
    """
    hotel_cells = materialize(assign_hotel_cells(read_table(spark, sf_dir, "hotels")))
    job = LatestWeatherStream(spark, new_scratch_path(spark, "latest-weather"))
    run_replay(
        _read_in_two_batches(spark, sf_dir, "weather_feed"),
        lambda feed: job.start(feed, hotel_cells),
    )
    return job.result()


def stream_temperature_swing_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for day-over-day temperature swings per station, with corrections applied.

    Each alert includes the number of hotels in the cell, for prioritisation.
    """
    hotel_counts = materialize(
        count_hotels_per_cell(read_table(spark, sf_dir, "hotels"))
    )
    job = SwingAlertStream(spark, new_scratch_path(spark, "swing-alerts"))
    run_replay(
        _read_in_two_batches(spark, sf_dir, "weather_feed"),
        lambda feed: job.start(feed, hotel_counts),
    )
    return job.result()


def stream_station_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each station's messages into sessions of continuous delivery.

    A gap between two of a station's sessions is an outage.
    """
    job = StationSessionStream(spark, new_scratch_path(spark, "sessions"))
    run_replay(_read_in_two_batches(spark, sf_dir, "weather_feed"), job.start)
    return job.result()


def stream_geocode_hotel_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Geocode hotel changes as they arrive and return the current locations.

    A new or moved hotel is assigned a cell without waiting for the next full run.
    """
    replies = read_table(spark, sf_dir, "geocoder_replies")
    geocoder = TableGeocoder(materialize(get_latest_answers(replies)))
    job = HotelLocationStream(spark, new_scratch_path(spark, "hotel-locations"))
    run_replay(
        _read_in_two_batches(spark, sf_dir, "hotel_changes"),
        lambda changes: job.start(changes, geocoder),
    )
    return job.result()


def stream_geocoder_failure_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count geocoder failures in sliding windows.

    The throttled call count distinguishes an exhausted quota from an outage.
    """
    job = FailureRateStream(spark, new_scratch_path(spark, "failure-rate"))
    run_replay(_read_in_two_batches(spark, sf_dir, "geocoder_replies"), job.start)
    return job.result()


def stream_geocode_turnaround(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each change that needs geocoding to its first successful reply within an hour.

    Unmatched changes represent hotels left waiting for coordinates.
    """
    job = TurnaroundStream(spark, new_scratch_path(spark, "turnaround"))
    run_replay(
        _read_in_two_batches(spark, sf_dir, "hotel_changes", "geocoder_replies"),
        job.start,
    )
    return job.result()


def _read_in_two_batches(
    spark: SparkSession, input_dir: str, *table_names: str
) -> list[list[DataFrame]]:
    return [
        split_into_batches(
            read_table(spark, input_dir, name), _LOG_SEQUENCE_COLUMNS[name], 2
        )
        for name in table_names
    ]
