"""Date-partitioned tables updated incrementally by rewriting only the partitions a batch affects.

Each partition has two directories (slots). An update writes to the inactive slots and then records
them in a small commit file, which makes it atomic. Concurrent writers are not supported.
"""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, floor, struct, unix_date
from pyspark.sql.types import StructType

from lodgeclime.sources import folders


class PartitionLayout(NamedTuple):
    """A partitioning scheme. It cannot change once the table is created."""

    label: str
    part: Column


def partition_by_days(date: Column, days: int = 1) -> PartitionLayout:
    """Partition by ranges of consecutive days, so new data does not rewrite older partitions."""
    return PartitionLayout(f"spans of {days} days", floor(unix_date(date) / days))


class _Commit(NamedTuple):
    batch_id: int | None
    # Maps each partition to its active slot (0 or 1). Empty partitions have no entry.
    slots: dict[int, int]


class MergedTable:
    """A partitioned Parquet table. Rows that can affect each other must share a partition."""

    def __init__(
        self, spark: SparkSession, path: str, columns: str, layout: PartitionLayout
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(columns)
        self._layout = layout.label
        self._part = layout.part.cast("int")
        self._commits = folders.NumberedFolderLog(spark, f"{path}/_commits")

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions. A new table is empty.

        The returned snapshot stays valid for only one subsequent update.
        """
        paths = [
            f"{self._path}/part={partition}/slot={slot}"
            for partition, slot in self._last_commit().slots.items()
            if partitions is None or partition in partitions
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def parts_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition ids of `df`, at most one per bucket or date range."""
        return {
            partition for (partition,) in df.select(self._part).distinct().collect()
        }

    def merge(
        self,
        batch_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying `combine` to their rows and the batch.

        Streaming callers pass `batch_id` so that a retry of the last committed batch is skipped,
        which makes the merge idempotent even for sums and counts.
        """
        if batch_id is not None and batch_id == self._last_commit().batch_id:
            return
        partitions = self.parts_of(batch_df)
        self.rewrite(
            partitions, combine(self.read(partitions).unionByName(batch_df)), batch_id
        )

    def rewrite(
        self, partitions: set[int], df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Overwrite `partitions` with their rows from `df`, leaving other partitions unchanged."""
        if not partitions:
            return
        slots = self._last_commit().slots
        first_slot_partitions = {
            partition for partition, slot in slots.items() if slot == 0
        }
        observation = Observation()
        (
            df.to(self._schema)
            .withColumn("part", self._part)
            .where(col("part").isin(partitions))
            .hint("rebalance", "part")
            .withColumn("slot", col("part").isin(first_slot_partitions).cast("int"))
            .observe(observation, collect_set(struct("part", "slot")).alias("slots"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("part", "slot")
            .parquet(self._path)
        )
        unchanged_slots = [
            (partition, slot)
            for partition, slot in slots.items()
            if partition not in partitions
        ]
        active_slots = unchanged_slots + observation.get["slots"]
        metadata = {"layout": self._layout, "batch_id": batch_id, "slots": active_slots}
        folders.write_json_atomically(
            self._spark, f"{self._commits.add()}/commit.json", metadata
        )
        self._commits.drop_superseded()

    def _last_commit(self) -> _Commit:
        commit_dir = self._commits.latest_with("commit.json")
        if commit_dir is None:
            return _Commit(None, {})
        metadata = folders.read_note(self._spark, f"{commit_dir}/commit.json")
        if metadata["layout"] != self._layout:
            raise ValueError(
                f"{self._path} is split into {metadata['layout']}, not {self._layout}"
            )
        return _Commit(metadata["batch_id"], dict(metadata["slots"]))
