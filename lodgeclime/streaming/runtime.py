"""Utilities for reading file streams and for starting and replaying streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, floor, lit, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lodgeclime.operators.picks import get_latest_records
from lodgeclime.sources import folders
from lodgeclime.sources.layered_table import LayeredTable
from lodgeclime.sources.merged_table import MergedTable, partition_by_days
from lodgeclime.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
)

MAX_BATCH_BYTES = 64 << 30
NUM_KEY_BUCKETS = 4096
SEQUENCE_RANGE_SIZE = 1 << 24


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files as they arrive in `input_dir` or its subdirectories."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": max_batch_bytes}
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


@dataclass(frozen=True)
class StreamJob:
    """Base class for jobs that store their checkpoint and tables in `folder` and resume on restart.

    With a trigger `interval` such as "1 minute" the job keeps running; otherwise it processes the
    available data and stops. `days_per_part` sets the partition size of date-partitioned tables,
    and therefore how much a batch rewrites. It must not change for an existing `folder`.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    days_per_part: int = 7

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _newest_per_id(
        self, name: str, schema: str, version_cols: Sequence[str]
    ) -> LayeredTable:
        def keep_latest(df: DataFrame) -> DataFrame:
            return get_latest_records(df, ["id"], *version_cols)

        return LayeredTable(self.spark, self.path(name), schema, ["id"], keep_latest)

    def _dated_table(self, name: str, schema: str, date_col: Column) -> MergedTable:
        return MergedTable(
            self.spark,
            self.path(name),
            schema,
            partition_by_days(date_col, self.days_per_part),
        )

    def _start_batches(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that passes each batch's new or updated rows and ID to `process_batch`."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(batch_df, batch_id)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(run_batch)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=self.path("checkpoint")
        )


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch ID. A retry overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        path = f"{self.path}/batch={batch_id}"
        df.select(self.schema.names).write.mode("overwrite").parquet(path)

    def read(self) -> DataFrame:
        paths = [self.path] if folders.exists(self.spark, self.path) else []
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(self.schema.names)
        )


@dataclass(frozen=True)
class SeenKeys:
    """On-disk deduplication state, bucketed by an integer `group` derived from the key.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict a key from a state
    store. Keys are cheap to keep on disk, and each batch lists and reads only its own buckets.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    group: Column

    @classmethod
    def of_numbers(
        cls, spark: SparkSession, path: str, sequence_col: str
    ) -> "SeenKeys":
        """Bucket increasing sequence numbers by range, so a late duplicate reads one old bucket."""
        return cls(
            spark, path, [sequence_col], floor(col(sequence_col) / SEQUENCE_RANGE_SIZE)
        )

    def first_seen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows whose keys appeared in no earlier batch, and record those keys.

        Keys must be unique within `df`. Retrying a batch returns the same rows.
        """
        bucket = pmod(self.group, lit(NUM_KEY_BUCKETS))
        df, metrics = materialize_with_metrics(df, parts=collect_set(bucket))
        paths = [f"{self.path}/part={bucket_id}" for bucket_id in metrics["parts"]]
        if paths := [path for path in paths if folders.exists(self.spark, path)]:
            reader = self.spark.read.schema(df.select(*self.keys).schema)
            seen_keys = reader.option("basePath", self.path).parquet(*paths)
            seen_keys = seen_keys.where(col("batch") < batch_id)
            join_condition = [df[key].eqNullSafe(seen_keys[key]) for key in self.keys]
            df = materialize(df.join(seen_keys, join_condition, "left_anti"))
        new_keys = df.select(
            *self.keys, bucket.alias("part"), lit(batch_id).alias("batch")
        )
        writer = new_keys.hint("rebalance", "part").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").partitionBy("part", "batch").parquet(self.path)
        return df


def run_replay(
    logs: Sequence[list[DataFrame]], start_query: Callable[..., StreamingQuery]
) -> None:
    """Replay the batches in `logs` as files, restarting the query for each round of batches."""
    spark = logs[0][0].sparkSession
    input_dirs = [new_scratch_path(spark, "inbox") for _ in logs]
    for batches in zip_longest(*logs):
        for batch_df, input_dir in zip(batches, input_dirs):
            if batch_df is not None:
                batch_df.write.mode("append").parquet(input_dir)
        streams = [
            read_parquet_stream(spark, input_dir, log[0].schema)
            for log, input_dir in zip(logs, input_dirs)
        ]
        start_query(*streams).awaitTermination()
