"""Ordered window operations for keys with too many rows for a single task.

A window partitioned by key would send all of a key's rows to one task. Instead, rows are evenly
range-partitioned by sort order, windows run per partition, and aggregates carry over between them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from lodgeclime.sources.scratch import materialize


@dataclass(frozen=True)
class KeyedSequences:
    """Rows ordered within each key. Keys must be non-null, and the order unique within a key."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> KeyedSequences:
        partitioned = df.repartitionByRange(*keys, *order)
        return cls(
            materialize(partitioned.withColumn("_slice", spark_partition_id())),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def where(self, condition: Column) -> KeyedSequences:
        return replace(self, sliced=self.sliced.where(condition))

    def look_back(
        self,
        nearest: dict[str, Column] | None = None,
        count: dict[str, Column] | None = None,
    ) -> KeyedSequences:
        """Add columns computed over the preceding rows with the same key.

        `nearest` columns take the closest non-null value; `count` columns count the rows
        that meet a condition.
        """
        return self._look(nearest or {}, count or {}, ahead=False)

    def look_ahead(
        self,
        nearest: dict[str, Column] | None = None,
        count: dict[str, Column] | None = None,
    ) -> KeyedSequences:
        """Like `look_back`, but over the following rows."""
        return self._look(nearest or {}, count or {}, ahead=True)

    def _look(
        self, nearest: dict[str, Column], count: dict[str, Column], ahead: bool
    ) -> KeyedSequences:
        window = _preceding_rows_window([*self.keys, "_slice"], self.order, ahead)
        columns = {
            name: coalesce(
                last(value, ignorenulls=True).over(window), f"_carried_{name}"
            )
            for name, value in nearest.items()
        } | {
            name: count_if(condition).over(window)
            + coalesce(f"_carried_{name}", lit(0))
            for name, condition in count.items()
        }
        # Only one key can cross each partition boundary, so this has fewer rows than partitions.
        carryover = broadcast(self._carried(nearest, count, ahead))
        df = self.sliced.join(carryover, [*self.keys, "_slice"], "left").withColumns(
            columns
        )
        return replace(self, sliced=df.drop(*[f"_carried_{name}" for name in columns]))

    def _carried(
        self, nearest: dict[str, Column], count: dict[str, Column], ahead: bool
    ) -> DataFrame:
        """For each key and partition, aggregate the partitions that precede it in scan order."""
        boundary_agg = min_by if ahead else max_by
        sort_key = struct(*self.order)
        summaries = self.sliced.groupBy(*self.keys, "_slice").agg(
            *[
                boundary_agg(value, when(value.isNotNull(), sort_key)).alias(name)
                for name, value in nearest.items()
            ],
            *[count_if(condition).alias(name) for name, condition in count.items()],
        )
        window = _preceding_rows_window(self.keys, ["_slice"], ahead)
        carryover = summaries.select(
            *self.keys,
            "_slice",
            F.count("*").over(window).alias("_slices_passed"),
            *[
                last(name, True).over(window).alias(f"_carried_{name}")
                for name in nearest
            ],
            *[F.sum(name).over(window).alias(f"_carried_{name}") for name in count],
        )
        return carryover.where(col("_slices_passed") > 0).drop("_slices_passed")


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[str], descending: bool
) -> WindowSpec:
    direction = desc if descending else asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def consecutive_days_run_id(keys: Sequence[str], date_column: str) -> Column:
    """Return an ID for each run of consecutive dates, unique within a key (gaps and islands).

    Expects one row per key and date, so the date range bounds the window size.
    """
    return unix_date(date_column) - row_number().over(
        Window.partitionBy(*keys).orderBy(date_column)
    )
