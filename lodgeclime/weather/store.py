"""Partition statistics and feed upserts for the stored weather table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnan,
    isnotnull,
    lit,
    shiftright,
)

from lodgeclime import schemas
from lodgeclime.operators.upserts import upsert_newer
from lodgeclime.sources import day_folders, folders
from lodgeclime.sources.day_table import DayPartitionedTable
from lodgeclime.sources.scratch import materialize
from lodgeclime.weather.readings import STATION_KEY


def summarise_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Summarise each day partition: reading count, date strings, and rows missing coordinates.

    Raises RuntimeError if reading with the inferred schema gives different rows than reading
    with the declared weather schema.
    """
    declared_stats = materialize(
        _compute_partition_stats(day_folders.read_weather(spark, path))
    )
    if not declared_stats.isEmpty():
        cast_columns = [
            col(field.name).try_cast(field.dataType) for field in schemas.WEATHER
        ]
        inferred_stats = _compute_partition_stats(
            day_folders.read_with_inferred_schema(spark, path).select(cast_columns)
        )
        if not inferred_stats.exceptAll(declared_stats).isEmpty():
            raise RuntimeError(
                f"the files at {path} don't agree with the declared weather schema"
            )
    return declared_stats.drop("checksum")


class WeatherStore:
    """Day-partitioned weather table that supports upserts of late, corrected and new readings.

    Feed batches may be redelivered or arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str, quarantine_path: str):
        self._table = DayPartitionedTable(spark, path, schemas.WEATHER_WITH_FEED_ID)
        self._quarantine_path = quarantine_path
        folders.make_dirs(spark, quarantine_path)

    def load(self, weather: DataFrame) -> None:
        """Overwrite the whole table."""
        with_null_feed_id = weather.withColumn("feed_id", lit(None).cast("long"))
        day_folders.write_day_partitions(with_null_feed_id, self._table.path)

    def apply(self, feed: DataFrame) -> None:
        """Upsert the latest message per station and date string, replacing that key's stored rows.

        Messages with an incomplete key are deduplicated and quarantined.
        """
        has_key = _has_position() & isnotnull("wthr_date")
        quarantined_ids = self.quarantined().select("feed_id")
        rejected = (
            feed.where(~has_key)
            .distinct()
            .join(quarantined_ids, "feed_id", "left_anti")
        )
        rejected.write.mode("append").parquet(self._quarantine_path)
        updates = feed.where(has_key).select(schemas.WEATHER_WITH_FEED_ID.names)
        upsert_newer(self._table, updates, ["wthr_date", *STATION_KEY], "feed_id")

    def read(self) -> DataFrame:
        return self._table.read()

    def quarantined(self) -> DataFrame:
        return self._table.spark.read.schema(schemas.WEATHER_FEED).parquet(
            self._quarantine_path
        )


def _has_position() -> Column:
    return isnotnull("lat") & isnotnull("lng") & ~isnan("lat") & ~isnan("lng")


def _compute_partition_stats(weather: DataFrame) -> DataFrame:
    # Keep only 20 bits of each row's hash so that the sum can't overflow.
    row_hash = shiftright(F.hash(*weather.columns), 12)
    per_date = weather.groupBy(*schemas.DAY_COLUMNS, "wthr_date").agg(
        count("*").alias("readings"),
        count_if(~_has_position()).alias("without_position"),
        F.sum(row_hash).alias("checksum"),
    )
    return per_date.groupBy(*schemas.DAY_COLUMNS).agg(
        F.sum("readings").alias("readings"),
        count("wthr_date").alias("dates"),
        F.min("wthr_date").alias("first_date"),
        F.max("wthr_date").alias("last_date"),
        F.sum("without_position").alias("without_position"),
        F.sum("checksum").alias("checksum"),
    )
