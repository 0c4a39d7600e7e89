"""Incrementally update the saved output without rerunning the whole job.

Weather feeds and hotel patches can be applied to the same output in any order. Both use the
output's existing geohash length, and both first recover any interrupted update of either kind.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, when
from pyspark.sql.types import StructType

from lodgeclime import schemas
from lodgeclime.functions.geohash import DEFAULT_LENGTH
from lodgeclime.hotels.catalogue import last_changes
from lodgeclime.operators.joins import estimate_memory_bytes, salted_join, sized_join
from lodgeclime.operators.upserts import prefilter_by_batch_values, upsert_newer
from lodgeclime.plans import enrichment
from lodgeclime.plans.enrichment import CELL_DAY_KEYS, FILE_SORT_COLUMNS
from lodgeclime.sources import folders
from lodgeclime.sources.day_folders import collect_day_partitions
from lodgeclime.sources.day_table import DayPartitionedTable
from lodgeclime.sources.scratch import materialize, materialize_with_metrics


def save_refreshable(
    weather: DataFrame, hotels: DataFrame, output: str, length: int = DEFAULT_LENGTH
) -> None:
    """Write the enriched output with a null `feed_id` column, ready for `apply_feed`."""
    readings = enrichment.deduplicate_cell_days(weather, length)
    readings = readings.withColumn("feed_id", lit(None).cast("long"))
    enrichment.write_joined(readings, enrichment.geohash_hotels(hotels, length), output)


def apply_feed(feed: DataFrame, hotels: DataFrame, output: str) -> DataFrame:
    """Upsert the latest feed message for each cell and date, and return the updated output.

    Only day partitions that gain or lose a row are rewritten. A correction may belong to a
    different partition than the reading it replaces, in which case both are rewritten.
    """
    length = recover(hotels, output)
    readings = enrichment.geohash_weather(
        feed.select(schemas.WEATHER_WITH_FEED_ID.names), length
    )
    upsert_newer(_SavedReadings(output, hotels), readings, CELL_DAY_KEYS, "feed_id")
    return read_output(hotels, output)


def read_output(hotels: DataFrame, output: str) -> DataFrame:
    """Read the output with the enriched columns, `feed_id` and any extra hotel columns."""
    return _SavedRows(output, hotels).read()


def apply_hotel_changes(
    hotels: DataFrame, changes: DataFrame, output: str
) -> DataFrame:
    """Apply `changes` to an output built from `hotels`; return the hotel-days added and removed.

    Readings come from the output itself, so the weather input isn't read. The patch is idempotent.
    """
    length = recover(hotels, output)
    versions = materialize(
        enrichment.geohash_hotels(_build_hotel_versions(hotels, changes), length)
    )
    changed = versions.where(col("before") != col("after")).dropna(subset=["geohash"])
    readings = rejoin_cells(
        changed, versions.where("after").drop("before", "after"), output
    )

    hotel_cells = changed.groupBy("id", "geohash").agg(
        bool_or("before").alias("before"), bool_or("after").alias("after")
    )
    change_type = when(col("after"), "added").otherwise("removed").alias("change")
    cell_changes = hotel_cells.where(col("before") != col("after")).select(
        "id", "geohash", change_type
    )
    hotel_days = salted_join(cell_changes, readings.select(CELL_DAY_KEYS), ["geohash"])
    return hotel_days.select("id", "geohash", "wthr_date", "change")


def rejoin_cells(changed: DataFrame, hotels: DataFrame, output: str) -> DataFrame:
    """Rejoin the saved readings in the `changed` geohashes to `hotels`; return those readings.

    Only partitions with such a reading are rewritten. Their other rows are copied without a shuffle.
    """
    cells = changed.select("geohash").distinct()
    cells, metrics = materialize_with_metrics(cells, bytes=estimate_memory_bytes(cells))

    def join_changed_cells(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return sized_join(df, cells, metrics["bytes"], ["geohash"], how)

    table = _SavedRows(output, hotels)
    stale_rows = join_changed_cells(
        prefilter_by_batch_values(table.read(), cells, "geohash")
    )
    readings = materialize(
        stale_rows.select(schemas.GEOHASHED_WEATHER_WITH_FEED_ID.names).distinct()
    )
    affected_days = collect_day_partitions(readings)
    unchanged_rows = join_changed_cells(table.read(affected_days), "left_anti")
    table.rewrite(
        affected_days,
        readings,
        unchanged_rows,
        hotels=join_changed_cells(hotels).to(table.hotel_schema),
    )
    return readings


def recover(hotels: DataFrame, output: str) -> int:
    """Finish any update that was cut short, and return the output's geohash length."""
    _SavedRows(output, hotels).recover()
    _SavedReadings(output, hotels).recover()
    return (
        enrichment.get_saved_geohash_length(hotels.sparkSession, output)
        or DEFAULT_LENGTH
    )


class _SavedReadings(DayPartitionedTable):
    """A view of the saved output as its underlying weather readings.

    Updates operate on one row per cell and date. Hotels are joined only at write time.
    """

    def __init__(self, output: str, hotels: DataFrame):
        super().__init__(
            hotels.sparkSession, output, schemas.GEOHASHED_WEATHER_WITH_FEED_ID
        )
        self._hotels = hotels

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        return super().read(days).dropDuplicates(CELL_DAY_KEYS)

    def _to_stored(self, rows: DataFrame) -> DataFrame:
        length = enrichment.geohash_length(rows) or DEFAULT_LENGTH
        return enrichment.join_hotels_by_day(
            rows, enrichment.geohash_hotels(self._hotels, length)
        )


class _SavedRows(DayPartitionedTable):
    """A view of the saved output as joined rows. Writes omit `feed_id` if no feed was applied.

    When `rewrite` is passed `hotels`, it treats `rows` as readings. The journal then stores only
    the two join inputs, and the much larger join result is written only to the output.
    """

    def __init__(self, output: str, hotels: DataFrame):
        extra_fields = [
            field for field in hotels.schema if field.name not in schemas.ENRICHED.names
        ]
        schema = StructType(
            [*schemas.ENRICHED_WITH_FEED_ID, *extra_fields]
        ).toNullable()
        super().__init__(hotels.sparkSession, output, schema, journal="_patch_journal")
        self.hotel_schema = StructType(
            [schema["geohash"], *schemas.HOTELS, *extra_fields]
        ).toNullable()

    def _from_journal(self, entry_path: str) -> DataFrame:
        if not folders.exists(self.spark, f"{entry_path}/hotels"):
            return super()._from_journal(entry_path)
        readings = self.spark.read.schema(
            schemas.GEOHASHED_WEATHER_WITH_FEED_ID
        ).parquet(f"{entry_path}/rows")
        hotels = self.spark.read.schema(self.hotel_schema).parquet(
            f"{entry_path}/hotels"
        )
        joined = enrichment.join_hotels_by_day(_drop_empty_feed_id(readings), hotels)
        return joined.select(
            [name for name in self.schema.names if name in joined.columns]
        )

    def _to_stored(self, rows: DataFrame) -> DataFrame:
        return _drop_empty_feed_id(rows).sortWithinPartitions(FILE_SORT_COLUMNS)


def _drop_empty_feed_id(rows: DataFrame) -> DataFrame:
    return rows.drop("feed_id") if rows.where(isnotnull("feed_id")).isEmpty() else rows


def _build_hotel_versions(hotels: DataFrame, changes: DataFrame) -> DataFrame:
    """Return old and new hotel rows, flagged by whether they exist `before` and `after` the changes."""
    latest_changes = last_changes(changes)
    old_versions = salted_join(
        hotels, latest_changes.select("id", "change_id"), ["id"], "left"
    ).select(
        *schemas.HOTELS.names,
        lit(True).alias("before"),
        isnull("change_id").alias("after"),
    )
    new_versions = latest_changes.where(~col("deleted")).select(
        *schemas.HOTELS.names, lit(False), lit(True)
    )
    return old_versions.union(new_versions)
