"""Deduplicate to one complete row per key.

Rows are selected by aggregation, so each task shuffles at most one row per key regardless of
skew. If the non-key columns are numbers, dates or timestamps, no sort is needed either.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, max_by, struct, xxhash64


def get_latest_records(
    df: DataFrame, keys: Sequence[str], *version_columns: str
) -> DataFrame:
    """Return the row with the highest version per key. Null keys form a group like any other."""
    return _get_top_row_per_key(
        df,
        keys,
        (
            col(version_columns[0])
            if len(version_columns) == 1
            else struct(*version_columns)
        ),
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, deterministically across runs, row orders and partitionings.

    Keeps the row with the highest 64-bit hash of its non-key columns, to avoid bias by value.
    """
    value_columns = sorted(set(df.columns) - set(keys))
    # xxhash64 skips nulls, so also hash a bitmask of which columns are null.
    null_mask = sum(
        (isnull(name).cast("long") * (1 << i) for i, name in enumerate(value_columns)),
        lit(0),
    )
    dtypes = dict(df.dtypes)
    widened = [
        col(name).cast("long") if dtypes[name] == "int" else name
        for name in value_columns
    ]
    return _get_top_row_per_key(df, keys, xxhash64(*widened, null_mask))


def _get_top_row_per_key(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    if not value_columns:
        return df.distinct()
    grouped = df.withColumn("_rank", rank).groupBy(*keys)
    aggregates = [max_by(name, "_rank").alias(name) for name in value_columns]
    return grouped.agg(*aggregates).select(df.columns)
