"""Replay a stored log in batches to backfill an incremental job."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

DEFAULT_BATCHES = 3


def split_into_batches(
    log_df: DataFrame, sequence_col: str, batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split a log into roughly equal batches, ordered by the non-null bigint `sequence_col`.

    Each batch is a range filter, so Parquet statistics can be used to skip unrelated files.
    """
    quantiles = log_df.approxQuantile(
        sequence_col, [i / batches for i in range(1, batches)], 0.01
    )
    boundaries = [-(2**63), *map(int, quantiles), 2**63]
    ranges = [(start, end - 1) for start, end in pairwise(boundaries) if start < end]
    return [
        log_df.where(col(sequence_col).between(lower, upper)) for lower, upper in ranges
    ]
