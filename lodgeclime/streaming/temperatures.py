"""Streaming jobs that maintain temperature tables from the weather feed."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_add,
    datediff,
    explode,
    lag,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lodgeclime import schemas
from lodgeclime.functions.geohash import DEFAULT_GRID
from lodgeclime.operators.picks import get_latest_records
from lodgeclime.sources.layered_table import LayeredTable
from lodgeclime.sources.merged_table import MergedTable
from lodgeclime.sources.scratch import materialize
from lodgeclime.streaming.runtime import BatchLog, SeenKeys, StreamJob
from lodgeclime.weather.lateness import ALLOWED_LATENESS_HOURS, delay_hours
from lodgeclime.weather.readings import (
    CELL_DATE_KEY,
    STATION_KEY,
    STATION_DATE_KEY,
    cell_geohash,
    get_valid_readings,
)

SWING_THRESHOLD_C = 6

_RECENCY_COLUMNS = ("reading_date", "feed_id")


class CellDayStream(StreamJob):
    """Maintains daily statistics per cell and writes late readings to a separate table.

    Lateness is based on each message's `received_at`, so it doesn't depend on batch boundaries.
    """

    def start(
        self, feed: DataFrame, allowed_lateness_hours: float = ALLOWED_LATENESS_HOURS
    ) -> StreamingQuery:
        is_late = delay_hours() >= allowed_lateness_hours
        seen_keys = SeenKeys.of_numbers(self.spark, self.path("seen"), "feed_id")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_readings = get_valid_readings(
                seen_keys.first_seen(batch_df.distinct(), batch_id)
            )
            self._late.append(new_readings.where(is_late), batch_id)
            on_time_c = when(~is_late, col("avg_tmpr_c"))
            partial_totals = new_readings.select(
                *CELL_DATE_KEY,
                (~is_late).cast("long").alias("readings"),
                is_late.cast("long").alias("late_readings"),
                *[on_time_c.alias(name) for name in ("sum_c", "min_c", "max_c")],
            )
            self._totals.merge(partial_totals, _merge_daily_totals, batch_id)

        return self._start_batches(feed, process_batch)

    def result(self) -> DataFrame:
        mean = try_divide("sum_c", "readings").alias("mean_c")
        columns = ["reading_date", "readings", "late_readings", mean, "min_c", "max_c"]
        return self._totals.read().select(cell_geohash(), *columns)

    def late_readings(self) -> DataFrame:
        return self._late.read()

    @property
    def _late(self) -> BatchLog:
        return BatchLog(self.spark, self.path("late"), schemas.WEATHER_FEED)

    @cached_property
    def _totals(self) -> MergedTable:
        schema = """
            cell long, reading_date date, readings long, late_readings long,
            sum_c double, min_c double, max_c double
        """
        return self._dated_table("totals", schema, col("reading_date"))


class LatestWeatherStream(StreamJob):
    """Maintains each hotel's latest reading. A correction for an older date never replaces it.

    The state holds one reading per cell, and rows are aggregated map-side before the shuffle.
    """

    def start(self, feed: DataFrame, hotel_cells: DataFrame) -> StreamingQuery:
        """Start the query. `hotel_cells` maps hotel `id` to `cell`; see `assign_hotel_cells`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize first: Spark commits state only if the whole batch is read, which a join
            # may not do. The batch is safe to broadcast: one narrow row per cell, at most 2**20.
            hotel_readings = hotel_cells.select("id", "cell").join(
                broadcast(materialize(batch_df)), "cell"
            )
            self._table.merge(hotel_readings, batch_id)

        readings = get_valid_readings(feed).select(
            "cell", *_RECENCY_COLUMNS, "received_at", "avg_tmpr_c"
        )
        latest_readings = get_latest_records(readings, ["cell"], *_RECENCY_COLUMNS)
        return self._start_batches(latest_readings, process_batch)

    def result(self) -> DataFrame:
        columns = ["reading_date", "feed_id", "received_at", "avg_tmpr_c"]
        return self._table.read().select("id", cell_geohash(), *columns)

    @cached_property
    def _table(self) -> LayeredTable:
        schema = """
            id long, cell long, reading_date date, feed_id long, received_at timestamp,
            avg_tmpr_c double
        """
        return self._newest_per_id("latest", schema, _RECENCY_COLUMNS)


class SwingAlertStream(StreamJob):
    """Maintains alerts for large day-over-day changes in a station's temperature.

    Alerts are recomputed for every date in a batch and for the following date, so late readings
    and corrections can add, update or retract them.
    """

    def start(
        self,
        feed: DataFrame,
        hotel_counts: DataFrame,
        threshold_c: float = SWING_THRESHOLD_C,
    ) -> StreamingQuery:
        """Start the query. `hotel_counts` has `hotels` per `cell`; see `count_hotels_per_cell`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            values_table = self._values
            alerts_table = self._alerts
            values_table.merge(
                batch_df,
                lambda df: get_latest_records(df, STATION_DATE_KEY, "feed_id"),
                batch_id,
            )
            dates = batch_df.select("reading_date").distinct()
            stale_partitions = alerts_table.parts_of(_explode_date_offsets(dates, 0, 1))
            input_partitions = values_table.parts_of(
                _explode_date_offsets(dates, -self.days_per_part, 0, 1)
            )
            swings = _detect_swings(
                values_table.read(input_partitions), threshold_c
            ).withColumn("cell", DEFAULT_GRID.cell(*STATION_KEY))
            # Safe to broadcast: one narrow row per cell, at most 2**20.
            swings = swings.join(broadcast(hotel_counts), "cell", "left").fillna(
                0, ["hotels"]
            )
            alerts_table.rewrite(
                stale_partitions,
                swings.select(*STATION_DATE_KEY, "change_c", cell_geohash(), "hotels"),
            )

        readings = get_valid_readings(feed).select(
            *STATION_DATE_KEY, "feed_id", "avg_tmpr_c"
        )
        return self._start_batches(readings, process_batch)

    def result(self) -> DataFrame:
        return self._alerts.read()

    @cached_property
    def _values(self) -> MergedTable:
        schema = (
            "lat double, lng double, reading_date date, feed_id long, avg_tmpr_c double"
        )
        return self._dated_table("values", schema, col("reading_date"))

    @cached_property
    def _alerts(self) -> MergedTable:
        schema = """
            lat double, lng double, reading_date date, change_c double, geohash string, hotels long
        """
        return self._dated_table("alerts", schema, col("reading_date"))


def _merge_daily_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*CELL_DATE_KEY).agg(
        *[F.sum(name).alias(name) for name in ("readings", "late_readings", "sum_c")],
        F.min("min_c").alias("min_c"),
        F.max("max_c").alias("max_c"),
    )


def _explode_date_offsets(dates: DataFrame, *offsets_days: int) -> DataFrame:
    shifted_dates = array(
        *[date_add("reading_date", offset) for offset in offsets_days]
    )
    return dates.select(explode(shifted_dates).alias("reading_date"))


def _detect_swings(readings: DataFrame, threshold_c: float) -> DataFrame:
    station_window = Window.partitionBy(*STATION_KEY).orderBy("reading_date")
    is_consecutive_day = (
        datediff("reading_date", lag("reading_date").over(station_window)) == 1
    )
    change = F.round(col("avg_tmpr_c") - lag("avg_tmpr_c").over(station_window), 1)
    changes = readings.withColumn("change_c", when(is_consecutive_day, change))
    return changes.where(F.abs("change_c") >= threshold_c)
