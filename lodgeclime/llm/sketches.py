"""Mergeable quantile sketches with a relative error bound (DDSketch: Masson, Rim and Lee, 2019).

A sketch is stored as (keys, `bucket`, `n`) rows. Bucket widths grow geometrically, so it has at
most a few thousand rows. Sketches merge by summing counts, within a task or across tasks, groups
and runs. The algorithm is deterministic, so results do not depend on partitioning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, isnotnull, lit, ln, when

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values up to about 1e-6 fall into this bucket and are reported as zero.
ZERO_BUCKET = math.floor(math.log(1e-6, BUCKET_GROWTH_FACTOR))


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of the non-negative values for each key, ignoring nulls."""
    bucket = greatest(
        ceil(ln(value_col) / math.log(BUCKET_GROWTH_FACTOR)), lit(ZERO_BUCKET)
    )
    buckets = df.where(isnotnull(value_col)).groupBy(*keys, bucket.alias("bucket"))
    return buckets.agg(count("*").alias("n"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], /, **quantiles: float
) -> DataFrame:
    """Return each key's count `n` and estimated value at rank ceil(q * n) for each quantile q."""
    cumulative_window = Window.partitionBy(*keys).orderBy("bucket")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_value = (
        2 * F.pow(lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1)
    )
    cdf = sketches.select(
        *keys,
        "n",
        (F.sum("n").over(cumulative_window) / F.sum("n").over(full_window)).alias(
            "reached"
        ),
        when(col("bucket") > ZERO_BUCKET, bucket_value).otherwise(0.0).alias("value"),
    )
    quantile_cols = [
        F.min(when(col("reached") >= quantile, col("value"))).alias(name)
        for name, quantile in quantiles.items()
    ]
    return cdf.groupBy(*keys).agg(F.sum("n").alias("n"), *quantile_cols)
