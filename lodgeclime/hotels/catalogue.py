"""A persisted hotel catalogue maintained from a change log of inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from lodgeclime import schemas
from lodgeclime.operators.joins import salted_join
from lodgeclime.operators.picks import get_latest_records
from lodgeclime.sources.layered_table import LayeredTable

# Columns that order a hotel's changes from oldest to latest.
CHANGE_ORDER = ("changed_at", "change_id")

_SCHEMA = """
    id long, name string, country string, city string, address string, latitude double,
    longitude double, change_id long, changed_at timestamp, deleted boolean
"""


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each hotel, replacing `op` with a `deleted` flag."""
    return get_latest_records(_flag_deletes(changes), ["id"], *CHANGE_ORDER)


class Catalogue:
    """The latest state of each hotel. Handles late, duplicate and out-of-order batches.

    Deleted hotels are kept as tombstones so that an older update cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = LayeredTable(spark, path, _SCHEMA, ["id"], _keep_latest)

    def load(self, hotels: DataFrame) -> None:
        """Overwrite the catalogue with the initial snapshot of hotels."""
        self._table.replace(
            hotels.select(*schemas.HOTELS.names, lit(False).alias("deleted"))
        )

    def apply(self, changes: DataFrame) -> None:
        self._table.merge(_flag_deletes(changes))

    def read(self) -> DataFrame:
        """Return the non-deleted hotels, each with its latest `change_id`, if any."""
        active = self._table.read().where(~col("deleted"))
        return active.select(*schemas.HOTELS.names, "change_id")


def _keep_latest(rows: DataFrame) -> DataFrame:
    """Keep the latest row per changed id. Other ids keep all snapshot rows, including duplicates."""
    latest_changes = get_latest_records(
        rows.where(isnotnull("change_id")), ["id"], *CHANGE_ORDER
    )
    snapshot = rows.where(isnull("change_id"))
    return latest_changes.unionByName(
        salted_join(snapshot, latest_changes.select("id"), ["id"], "left_anti")
    )


def _flag_deletes(changes: DataFrame) -> DataFrame:
    return changes.withColumn("deleted", col("op") == "delete").drop("op")
