"""Sessionisation of station messages, where gaps between sessions indicate outages."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from lodgeclime.functions.dates import MICROS_PER_HOUR
from lodgeclime.functions.sphere import is_valid_position
from lodgeclime.sources.layered_table import LayeredTable
from lodgeclime.streaming.runtime import SeenKeys, StreamJob
from lodgeclime.weather.readings import STATION_KEY

SESSION_GAP_HOURS = 36


@dataclass(frozen=True)
class StationSessionStream(StreamJob):
    """Maintains station sessions, including open ones. A late message can merge two sessions.

    Spark's session windows can't emit open sessions without rewriting all sessions in each batch.
    """

    gap_hours: int = SESSION_GAP_HOURS

    def start(self, feed: DataFrame) -> StreamingQuery:
        messages = feed.where(is_valid_position(*STATION_KEY)).select(
            "feed_id", *STATION_KEY, "received_at"
        )
        seen_keys = SeenKeys.of_numbers(self.spark, self.path("seen"), "feed_id")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            single_message_sessions = seen_keys.first_seen(
                batch_df.distinct(), batch_id
            ).select(
                *STATION_KEY,
                col("received_at").alias("first_at"),
                col("received_at").alias("last_at"),
                lit(1).alias("messages"),
            )
            self._table.merge(single_message_sessions, batch_id)

        return self._start_batches(messages, process_batch)

    def result(self) -> DataFrame:
        return self._table.read()

    @cached_property
    def _table(self) -> LayeredTable:
        schema = "lat double, lng double, first_at timestamp, last_at timestamp, messages long"
        merge_fn = partial(_merge_sessions, gap_micros=self.gap_hours * MICROS_PER_HOUR)
        return LayeredTable(
            self.spark, self.path("sessions"), schema, STATION_KEY, merge_fn
        )


def _merge_sessions(periods: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each station's periods that overlap or are at most `gap_micros` apart.

    Periods that start in the same time bucket of width `gap_micros` always merge. Pre-aggregating
    them limits the window's input to one row per bucket, even for a skewed station that sends a
    third of all messages.
    """
    start = unix_micros("first_at")
    end = unix_micros("last_at")
    buckets = _aggregate_sessions(periods, floor(start / gap_micros))
    station_window = Window.partitionBy(*STATION_KEY).orderBy("first_at")
    idle_micros = start - F.max(end).over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = buckets.withColumn("after_break", idle_micros > gap_micros)
    return _aggregate_sessions(buckets, count_if("after_break").over(station_window))


def _aggregate_sessions(periods: DataFrame, group_key: Column) -> DataFrame:
    grouped = periods.withColumn("group", group_key).groupBy(*STATION_KEY, "group")
    return grouped.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("messages").alias("messages"),
    ).drop("group")
