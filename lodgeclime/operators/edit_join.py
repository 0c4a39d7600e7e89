"""Generate candidate pairs for an edit-distance join without comparing all pairs of strings.

Each string is split into `NUM_SEGMENTS` segments, only a few of which the edits can affect. Two
strings are candidates if, for some choice of edited segments, all other segments match. Groups
that remain skewed, such as names with a long common prefix, are split again on the edited segments.
"""

from itertools import combinations, count, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode_outer,
    floor,
    from_json,
    isnotnull,
    length,
    lit,
    substring,
    when,
    xxhash64,
)

from lodgeclime.operators.joins import (
    estimate_memory_bytes,
    sized_join,
    repartition_by_keys,
)
from lodgeclime.sources.scratch import materialize_with_metrics

NUM_SEGMENTS = 6
# Up to this group size, pairwise comparison is cheaper than further segmentation.
CROWDED_GROUP = 1024


def find_edit_candidates(
    shorter: DataFrame, longer: DataFrame, edits: int
) -> DataFrame:
    """Return candidate row pairs with the same bigint `group`, dropping `group` and `text`.

    The result may contain duplicates. It includes every pair whose edit distance is at most
    `edits` and whose text from `longer` is at least as long as its text from `shorter`.
    """
    if edits not in (0, 1, 2):
        raise ValueError(f"edits must be 0, 1 or 2, not {edits}")
    for depth in count():
        group_sizes = shorter.where(length("text") > edits).groupBy("group").count()
        skewed = group_sizes.where(col("count") > CROWDED_GROUP).toDF("group", "_crowd")
        skewed, metrics = materialize_with_metrics(
            skewed, bytes=estimate_memory_bytes(skewed)
        )
        if not metrics["bytes"]:
            return shorter.drop("text").join(longer.drop("text"), "group").drop("group")
        if depth == 0:
            shorter, longer = (
                repartition_by_keys(df, "group", "text") for df in (shorter, longer)
            )
        shorter, longer = (
            _split_skewed_groups(
                sized_join(df, skewed, metrics["bytes"], ["group"], "left"),
                edits,
                max_delta,
            )
            for df, max_delta in ((shorter, 0), (longer, edits))
        )


def _split_skewed_groups(df: DataFrame, edits: int, max_delta: int) -> DataFrame:
    """Replicate the rows of skewed groups once per edit pattern.

    The unedited segments are hashed into the new `group` and the edited ones form the new `text`.
    The longer side tries every change in their lengths, up to `max_delta` characters in total.
    """
    is_skewed = isnotnull("_crowd")
    df = df.withColumn(
        "_choice",
        explode_outer(when(is_skewed, _enumerate_edit_patterns(edits, max_delta))),
    )
    pattern = col("_choice")
    shorter_length = length("text") - pattern[2 * edits]

    def get_segment_offset(segment: Column) -> Column:
        return floor(segment * shorter_length / NUM_SEGMENTS).cast("int")

    boundaries, shift = [lit(0)], lit(0)
    for i in range(edits):
        boundaries.append(get_segment_offset(pattern[i]) + shift)
        shift = shift + pattern[edits + i]
        boundaries.append(get_segment_offset(pattern[i] + 1) + shift)
    boundaries.append(length("text"))
    substrings = [
        substring("text", start + 1, end - start) for start, end in pairwise(boundaries)
    ]
    group = xxhash64(
        "group", shorter_length, F.slice(pattern, 1, edits), *substrings[::2]
    )
    refined = {"group": group, "text": concat(lit(""), *substrings[1::2])}
    updates = {
        name: when(is_skewed, expr).otherwise(col(name))
        for name, expr in refined.items()
    }
    return df.withColumns(updates).drop("_crowd", "_choice")


def _enumerate_edit_patterns(edits: int, max_delta: int) -> Column:
    """Return one array per pattern: edited segment indices, their length deltas, and the total."""
    valid_deltas = [
        deltas
        for deltas in product(range(-max_delta, max_delta + 1), repeat=edits)
        if sum(map(abs, deltas)) <= max_delta and sum(deltas) >= 0
    ]
    patterns = [
        [*segments, *deltas, sum(deltas)]
        for segments, deltas in product(
            combinations(range(NUM_SEGMENTS), edits), valid_deltas
        )
        # For adjacent segments, only the combined length delta matters.
        if not any(
            first + 1 == second and deltas[0] for first, second in pairwise(segments)
        )
    ]
    return from_json(lit(str(patterns)), "array<array<int>>")
