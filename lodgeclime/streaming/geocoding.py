"""Streaming jobs that geocode hotel changes and monitor the geocoding service."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lodgeclime.functions.dates import MICROS_PER_HOUR, MICROS_PER_SECOND, to_utc_date
from lodgeclime.functions.replies import (
    THROTTLED_STATUSES,
    is_successful_reply,
    query_text,
)
from lodgeclime.geocoding.geocoders import Geocoder
from lodgeclime.geocoding.lookup import geocode_and_fill
from lodgeclime.hotels.catalogue import CHANGE_ORDER, last_changes
from lodgeclime.hotels.coordinates import is_missing_coordinate
from lodgeclime.operators.picks import get_latest_records
from lodgeclime.operators.sequences import KeyedSequences
from lodgeclime.plans.enrichment import geohash_hotels
from lodgeclime.sources.layered_table import LayeredTable
from lodgeclime.sources.merged_table import MergedTable, partition_by_days
from lodgeclime.sources.scratch import materialize
from lodgeclime.streaming.runtime import StreamJob

MIN_CALLS_FOR_ALERT = 5
REPLY_TIMEOUT = MICROS_PER_HOUR

_LOCATION_COLUMNS = ["id", "change_id", "name", "latitude", "longitude", "geohash"]


class HotelLocationStream(StreamJob):
    """Maintains current hotel locations, geocoding and geohashing changes as they arrive.

    A delete leaves a tombstone so that a late or duplicate change can't restore the hotel.
    """

    def start(self, changes: DataFrame, geocoder: Geocoder) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            locations = geohash_hotels(
                geocode_and_fill(materialize(last_changes(batch_df)), geocoder)
            )
            self._table.merge(
                locations.select(*_LOCATION_COLUMNS, "changed_at", "deleted"), batch_id
            )

        return self._start_batches(changes, process_batch)

    def result(self) -> DataFrame:
        return self._table.read().where(~col("deleted")).select(_LOCATION_COLUMNS)

    @cached_property
    def _table(self) -> LayeredTable:
        schema = """
            id long, change_id long, name string, latitude double, longitude double,
            geohash string, changed_at timestamp, deleted boolean
        """
        return self._newest_per_id("locations", schema, CHANGE_ORDER)


class FailureRateStream(StreamJob):
    """Counts geocoder calls and failures in one-hour windows that slide every 15 minutes.

    There is no watermark, so late calls are still counted; the state grows by 96 rows a day.
    """

    def start(self, replies: DataFrame) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Counts only increase, so the row with the most calls is the latest.
            self._table.merge(
                materialize(batch_df),
                lambda df: get_latest_records(df, ["window_start"], "calls"),
                batch_id,
            )

        window = F.window("fetched_at", "1 hour", "15 minutes")
        counts = replies.groupBy(window["start"].alias("window_start")).agg(
            count("*").alias("calls"),
            count_if(~is_successful_reply()).alias("failed"),
            count_if(col("status").isin(*THROTTLED_STATUSES)).alias("throttled"),
        )
        return self._start_batches(counts, process_batch)

    def result(self) -> DataFrame:
        """Return all windows, setting `alert` on those with enough calls and 50% or more failed."""
        calls = col("calls")
        alert = (calls >= MIN_CALLS_FOR_ALERT) & (2 * col("failed") >= calls)
        return self._table.read().withColumn("alert", alert)

    @cached_property
    def _table(self) -> MergedTable:
        schema = "window_start timestamp, calls long, failed long, throttled long"
        year_partition = partition_by_days(to_utc_date("window_start"), 365)
        return MergedTable(self.spark, self.path("windows"), schema, year_partition)


class TurnaroundStream(StreamJob):
    """Matches each change that needs geocoding to the first successful reply within an hour.

    Either stream can be arbitrarily late, so both are stored in one date-partitioned event table,
    and matches are recomputed for the dates around new events. Each change takes the next reply for
    its address in time order; a join would produce every change-reply pair for a common address.
    """

    def start(self, changes: DataFrame, replies: DataFrame) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            events_table = self._events
            waits_table = self._waits
            events_table.merge(batch_df, lambda df: df.distinct(), batch_id)
            stale_partitions = waits_table.parts_of(
                _explode_time_offsets(batch_df, -REPLY_TIMEOUT, 0)
            )
            partition_micros = self.days_per_part * 24 * MICROS_PER_HOUR
            input_partitions = events_table.parts_of(
                _explode_time_offsets(batch_df, -REPLY_TIMEOUT, 0, partition_micros)
            )
            waits_table.rewrite(
                stale_partitions,
                _match_first_replies(events_table.read(input_partitions)),
            )

        requests = changes.where((col("op") != "delete") & is_missing_coordinate())
        requests = requests.select(query_text(), "changed_at", "change_id", "id")
        requests = requests.toDF("query_text", "at", "change_id", "id").dropna(
            subset=["query_text"]
        )
        successful_replies = replies.where(is_successful_reply())
        successful_replies = successful_replies.select(
            "query_text", col("fetched_at").alias("at"), "reply_id"
        )
        events = requests.unionByName(successful_replies, allowMissingColumns=True)
        return self._start_batches(events, process_batch)

    def result(self) -> DataFrame:
        return self._waits.read().drop("at")

    @cached_property
    def _events(self) -> MergedTable:
        schema = (
            "query_text string, at timestamp, change_id long, id long, reply_id long"
        )
        return self._dated_table("events", schema, to_utc_date("at"))

    @cached_property
    def _waits(self) -> MergedTable:
        schema = (
            "change_id long, id long, reply_id long, wait_seconds long, at timestamp"
        )
        return self._dated_table("waits", schema, to_utc_date("at"))


def _explode_time_offsets(events: DataFrame, *offsets_micros: int) -> DataFrame:
    timestamps = array(
        *[timestamp_micros(unix_micros("at") + offset) for offset in offsets_micros]
    )
    return events.select(explode(timestamps).alias("at"))


def _match_first_replies(events: DataFrame) -> DataFrame:
    # A change has a null reply_id, so it sorts before replies with the same timestamp.
    sequences = KeyedSequences.of(
        events, ["query_text"], ["at", "reply_id", "change_id"]
    )
    reply = when(isnotnull("reply_id"), struct("at", "reply_id"))
    changes = sequences.look_ahead(nearest={"answer": reply}).rows.where(
        isnotnull("change_id")
    )
    wait_micros = unix_micros("answer.at") - unix_micros("at")
    is_within_timeout = wait_micros <= REPLY_TIMEOUT
    return changes.select(
        "change_id",
        "id",
        when(is_within_timeout, col("answer.reply_id")).alias("reply_id"),
        when(is_within_timeout, floor(wait_micros / MICROS_PER_SECOND)).alias(
            "wait_seconds"
        ),
        "at",
    )
