"""Upsert rows by key into a table whose partitions can't be derived from the key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    inline,
    isnotnull,
    isnull,
    struct,
)

from lodgeclime.operators.joins import (
    fits_broadcast,
    estimate_memory_bytes,
    bloom_filtered_join,
)
from lodgeclime.operators.picks import get_latest_records
from lodgeclime.schemas import DAY_COLUMNS
from lodgeclime.sources.day_folders import collect_day_partitions
from lodgeclime.sources.day_table import DayPartitionedTable
from lodgeclime.sources.scratch import materialize_with_metrics

# Maximum size of a scan filter's IN list. Above this, a min/max range filter is used instead.
MAX_LISTED_VALUES = 1000


def upsert_newer(
    table: DayPartitionedTable, batch: DataFrame, keys: Sequence[str], version_col: str
) -> None:
    """Upsert the batch's latest row per key, replacing all stored rows for that key if it is newer.

    A stored null version is treated as the oldest, and key matching is null-safe. Only partitions
    that gain or lose a row are rewritten, so reapplying a batch writes nothing.

    The first key should be a column that files are clustered by, such as the date, so that Parquet
    statistics let the scan skip most of the table.
    """
    table.recover()
    # Wrap the join keys in a struct for null-safe equality.
    key = struct(*keys).alias("key")
    incoming, incoming_metrics = materialize_with_metrics(
        get_latest_records(batch, keys, version_col),
        bytes=estimate_memory_bytes(batch.select(*keys)),
    )

    def join_on_key(
        target: DataFrame, source: DataFrame, key_bytes: int, how: str
    ) -> DataFrame:
        source_keys = source.select(key)
        return bloom_filtered_join(
            target.select("*", key), source_keys, key_bytes, "key", how
        )

    candidates = prefilter_by_batch_values(table.read(), incoming, keys[0])
    existing = join_on_key(candidates, incoming, incoming_metrics["bytes"], "left_semi")
    existing = existing.groupBy("key").agg(
        F.max(version_col).alias("stored_version"),
        collect_set(struct(*DAY_COLUMNS)).alias("stored_days"),
    )
    existing, existing_metrics = materialize_with_metrics(
        existing, bytes=estimate_memory_bytes(existing)
    )
    existing = (
        broadcast(existing) if fits_broadcast(existing_metrics["bytes"]) else existing
    )
    is_newer = isnull("stored_version") | (col(version_col) > col("stored_version"))
    joined = incoming.select("*", key).join(existing, "key", "left")
    is_update = isnotnull("stored_days")
    upserts, update_metrics = materialize_with_metrics(
        joined.where(is_newer).select(*batch.columns, "stored_days"),
        bytes=estimate_memory_bytes(batch.select(*keys), where=is_update),
    )
    days = upserts.select(inline("stored_days")).union(upserts.select(DAY_COLUMNS))
    affected_partitions = collect_day_partitions(days)
    unchanged = join_on_key(
        table.read(affected_partitions),
        upserts.where(is_update),
        update_metrics["bytes"],
        "left_anti",
    )
    table.rewrite(
        affected_partitions,
        unchanged.drop("key").unionByName(upserts.drop("stored_days")),
    )


def prefilter_by_batch_values(
    target: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Apply a scan filter that keeps a superset of the rows matching the batch on `column`."""
    values = [
        value
        for (value,) in batch.select(column).distinct().take(MAX_LISTED_VALUES + 1)
    ]
    if len(values) <= MAX_LISTED_VALUES:
        predicate = col(column).isin([value for value in values if value is not None])
        has_null = None in values
    else:
        bounds = batch.agg(F.min(column), F.max(column), bool_or(isnull(column)))
        low, high, has_null = bounds.first()
        predicate = col(column).between(low, high)
    return target.where(predicate | isnull(column) if has_null else predicate)
