"""Exact medians and percentiles per group, without sorting a large group in one task.

Values are counted in histogram buckets, and only the bucket containing the target rank is
refined. A task processes at most `BUCKETS` counts or `SORTABLE_ROWS` values per group.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    floor,
    greatest,
    lit,
    posexplode,
    rint,
    when,
)

from lodgeclime.operators.joins import estimate_memory_bytes, sized_join
from lodgeclime.sources.scratch import materialize_with_metrics

BUCKETS = 4096
SORTABLE_ROWS = 50_000

# Maps the size of a group to a 1-based rank in ascending order.
Rank = Callable[[Column], Column]


def percentile(percent: int) -> Rank:
    """Return the nearest-rank percentile function: ceil(percent% of n), and at least 1."""
    return lambda n: greatest(ceil(n * percent / 100), lit(1))


# For even-sized groups, this is the lower of the two middle values.
MEDIAN = percentile(50)
MAXIMUM = percentile(100)


def get_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    ranks: dict[str, Rank],
    step: float | None = None,
    count_column: str | None = None,
) -> DataFrame:
    """Return one row per key with its row count `n` and the value at each named rank.

    Keys must not be null and values must be finite. If values tend to be multiples of some `step`
    within a narrow range, passing it resolves all ranks in one pass. It never alters the result.
    For pre-aggregated input, `count_column` names the column holding each row's frequency.
    """
    weight = col(count_column) if count_column else lit(1)
    values = df.select(
        *keys, col(value_column).alias("_value"), weight.alias("_copies")
    )
    is_resolved = (col("_low") == col("_high")) | col("_rank").isin(
        lit(1), col("_size")
    )
    spans = _build_initial_spans(values, keys, ranks, step)
    resolved_parts = []
    while True:
        spans, metrics = materialize_with_metrics(
            spans,
            open=count_if(~is_resolved),
            bytes=estimate_memory_bytes(spans, ~is_resolved),
        )
        resolved_parts.append(spans.where(is_resolved))
        if not metrics["open"]:
            break
        spans = _narrow_spans(
            sized_join(values, spans.where(~is_resolved), metrics["bytes"], keys), keys
        )

    resolved = reduce(DataFrame.unionByName, resolved_parts)
    value_at_rank = when(col("_rank") == 1, col("_low")).otherwise(col("_high"))
    if len(ranks) == 1:
        return resolved.select(*keys, "n", value_at_rank.alias(*ranks))
    columns = [
        F.max(when(col("_wanted") == i, value_at_rank)).alias(name)
        for i, name in enumerate(ranks)
    ]
    return resolved.groupBy(*keys, "n").agg(*columns)


def _build_initial_spans(
    values: DataFrame, keys: Sequence[str], ranks: dict[str, Rank], step: float | None
) -> DataFrame:
    """Return the initial span for each key and target rank.

    A *span* is a range of `_size` values from `_low` to `_high`, with the target at `_rank`.
    """
    if step is None:
        buckets = _aggregate_buckets(values, keys).withColumns(
            {"n": col("_size"), "_below": lit(0)}
        )
    else:
        buckets = _aggregate_buckets(
            values, [*keys, rint(col("_value") / step).alias("_bucket")]
        )
        window = Window.partitionBy(*keys).orderBy("_low")
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        buckets = buckets.withColumns(
            {"n": F.sum("_size").over(full_window), "_below": _below(keys)}
        )
    target_ranks = array(*[rank(col("n")).cast("long") for rank in ranks.values()])
    return _select_rank_buckets(
        buckets.select("*", posexplode(target_ranks).alias("_wanted", "_rank")), keys
    )


def _narrow_spans(values_with_spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    value = col("_value")
    low = col("_low")
    high = col("_high")
    bucket_index = floor((value - low) / (high - low) * BUCKETS)
    bucket = when(col("_size") <= SORTABLE_ROWS, value).otherwise(bucket_index)
    values_in_span = values_with_spans.where(value.between(low, high))
    buckets = _aggregate_buckets(
        values_in_span, [*keys, "n", "_wanted", "_rank", bucket.alias("_bucket")]
    )
    return _select_rank_buckets(
        buckets.withColumn("_below", _below([*keys, "_wanted"])), keys
    )


def _aggregate_buckets(
    values: DataFrame, group_by: Sequence[Column | str]
) -> DataFrame:
    return values.groupBy(*group_by).agg(
        F.sum("_copies").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )


def _below(keys: Sequence[str]) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("_low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_size").over(running_window) - col("_size")


def _select_rank_buckets(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    with_local_rank = buckets.withColumn("_rank", col("_rank") - col("_below"))
    target_buckets = with_local_rank.where(col("_rank").between(1, col("_size")))
    return target_buckets.select(
        *keys, "n", "_wanted", "_rank", "_size", "_low", "_high"
    )
