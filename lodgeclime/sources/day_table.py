"""Day-partitioned tables that are updated in place and stay readable as plain Parquet.

Spark's dynamic partition overwrite tolerates executor loss, but an application crash during the
commit leaves partitions partially replaced. New data is therefore staged under `_journal` first,
and each update starts by recovering any interrupted one. Concurrent writers are not supported.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from lodgeclime.schemas import DAY_COLUMNS
from lodgeclime.sources import folders
from lodgeclime.sources.day_folders import (
    PARQUET_OPTIONS,
    day_partition_path,
    rebalance_by_day,
    write_gathered,
)


class DayPartitionedTable:
    """A table whose day partitions are identified by relative path; see `day_partition_path`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        journal: str = "_journal",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._journal = folders.NumberedFolderLog(spark, f"{path}/{journal}")

    def recover(self) -> None:
        """Complete any interrupted update. Call this before reading rows for a new update."""
        entry_path = self._journal.latest_with("emptied.json")
        if entry_path and not folders.exists(self.spark, f"{entry_path}/done"):
            self._publish(entry_path)

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given day partitions. A missing table reads as empty."""
        paths = [self.path] if folders.exists(self.spark, self.path) else []
        rows = (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(self.schema.names)
        )
        return (
            rows if days is None else rows.where(day_partition_path().isin(list(days)))
        )

    def rewrite(
        self,
        days: set[str],
        rows: DataFrame,
        kept: DataFrame | None = None,
        **extra_inputs: DataFrame,
    ) -> None:
        """Overwrite only the partitions in `days` with `rows`, which must all belong to them.

        `rows` may be derived from the table itself. Previously read DataFrames become stale.
        Any `kept` rows are retained in those partitions too. They are expected to be most of the
        data, so their files are written only once, to the journal, and then moved. `extra_inputs`
        are saved in the journal by name, for use by `_from_journal`.
        """
        if not days:
            return
        entry_path = self._journal.add()
        observation = Observation()
        rows = rows.to(self.schema).observe(
            observation, collect_set(day_partition_path()).alias("days")
        )
        staging_folders = []
        for name, df in {"rows": rows, **extra_inputs}.items():
            staging_folders.append(
                folders.OwnedFolder(self.spark, f"{entry_path}/{name}")
            )
            df.write.mode("append").options(**PARQUET_OPTIONS).parquet(
                staging_folders[-1].path
            )
        if kept is not None:
            write_gathered(self._to_stored(kept), f"{entry_path}/kept")
        emptied_days = sorted(days - set(observation.get["days"]))
        folders.write_json_atomically(
            self.spark, f"{entry_path}/emptied.json", emptied_days
        )
        self._publish(entry_path)
        for folder in staging_folders:
            folder.remove()
        self._journal.drop_superseded()

    def _from_journal(self, entry_path: str) -> DataFrame:
        """Return the rows to publish for a journal entry, excluding its `kept` rows."""
        return self._to_stored(
            self.spark.read.schema(self.schema).parquet(f"{entry_path}/rows")
        )

    def _to_stored(self, rows: DataFrame) -> DataFrame:
        """Convert rows to their stored representation, partitioned by day for writing."""
        return rebalance_by_day(rows)

    def _publish(self, entry_path: str) -> None:
        # Repeating the overwrite on recovery would delete files already moved into the partitions.
        if not folders.exists(self.spark, f"{entry_path}/replaced"):
            self._replace_folders(entry_path)
            folders.make_dirs(self.spark, f"{entry_path}/replaced")
        folders.move_data_files(self.spark, f"{entry_path}/kept", self.path)
        folders.make_dirs(self.spark, f"{entry_path}/done")

    def _replace_folders(self, entry_path: str) -> None:
        output_rows = self._from_journal(entry_path)
        write_gathered(output_rows, self.path, keep_other_days=True)
        # Dynamic overwrite skips partitions that receive no rows, so truncate those explicitly.
        for day in folders.read_note(self.spark, f"{entry_path}/emptied.json"):
            output_rows.drop(*DAY_COLUMNS).limit(0).write.mode("overwrite").parquet(
                f"{self.path}/{day}"
            )
