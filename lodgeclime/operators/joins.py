"""Equi-joins that keep partitions balanced when one side has skewed join keys."""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    nvl2,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lodgeclime.sources.scratch import materialize_with_metrics

BROADCAST_BYTES = 64 << 20
SHARD_ROWS = 10_000
# If there are too many hot keys to broadcast, broadcast those with at least this share of shards.
HEAVY_SHARE = 1e-5
# Target load per task in `range_partitioned_join`: a unit is a joined row or 8 hash table bytes.
RANGE_LOAD = 4_000_000


def salted_join(
    crowded: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    shard_rows: int | None = None,
) -> DataFrame:
    """Compute `crowded.join(other, keys, how)`, salting the hot keys of `crowded`.

    The rows of a hot key are distributed over shards of about `shard_rows`, and its rows in `other`
    are replicated to every shard. Other keys have no overhead. `crowded` is read twice: eagerly to
    count keys, and when the result is used. `how` is inner, left, left_semi, left_anti or right.
    """
    return make_salted_joiner(crowded, keys, how, shard_rows)(other)


def make_salted_joiner(
    crowded: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    shard_rows: int | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return `salted_join` as a function of the other side, counting keys once for all calls."""
    if how not in ("inner", "left", "left_semi", "left_anti", "right"):
        raise ValueError(f"a salted join can't be of type {how!r}")
    if how == "right":
        crowded = crowded.where(reduce(Column.__and__, map(isnotnull, keys)))
    with_shard_count = _make_shard_counter(crowded, keys, shard_rows or SHARD_ROWS)
    is_hot = isnotnull("_shards")
    shard = when(is_hot, pmod(_salt_hash(crowded), col("_shards"))).otherwise(0)
    salted = with_shard_count(crowded).withColumn("_shard", shard).drop("_shards")
    shard_ids = sequence(lit(0), coalesce("_shards", lit(1)) - 1)
    join_keys = [*keys, "_shard"]

    def join(other: DataFrame) -> DataFrame:
        replicated = with_shard_count(other).withColumn("_shard", explode(shard_ids))
        if how != "right":
            return salted.join(replicated, join_keys, how).drop("_shard", "_shards")
        # A hot key always matches in some shard, so a replica in an empty shard isn't unmatched.
        joined = replicated.join(
            salted.withColumn("_matched", lit(True)), join_keys, "left"
        )
        columns = dict.fromkeys([*keys, *crowded.columns, *other.columns])
        return joined.where(isnotnull("_matched") | ~is_hot).select(*columns)

    return join


def sized_join(
    crowded: DataFrame,
    other: DataFrame,
    other_bytes: int,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Broadcast `other` if its measured size allows, and fall back to `salted_join` if not."""
    if fits_broadcast(other_bytes, broadcast_bytes):
        return crowded.join(broadcast(other), list(keys), how)
    return salted_join(crowded, other, keys, how)


def materialized_join(
    crowded: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Eagerly materialize `other` to measure its size, then apply `sized_join`."""
    other, metrics = materialize_with_metrics(other, bytes=estimate_memory_bytes(other))
    return sized_join(crowded, other, metrics["bytes"], keys, how, broadcast_bytes)


def bloom_filtered_join(
    crowded: DataFrame, other: DataFrame, other_bytes: int, key: str, how: str
) -> DataFrame:
    """Run a left_semi or left_anti `sized_join`, shuffling only rows that may have a match.

    If `other` is too large to broadcast, a Bloom filter of its keys is broadcast instead.
    The filter respects the same size limit, and an exact join resolves its false positives.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError(f"a screened join can't be of type {how!r}")
    if fits_broadcast(other_bytes):
        return sized_join(crowded, other, other_bytes, [key], how)
    # Each key sets three bits in one 64-bit word, and each word is stored as a 32-byte row.
    num_words = max(min(other_bytes // 8, BROADCAST_BYTES) // 32, 1)
    key_hash = xxhash64(col(key).try_cast(dict(crowded.dtypes)[key]))
    word_index = pmod(shiftright(key_hash, 18), lit(num_words)).alias("_word")
    positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    bits = [call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = other.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    probed = crowded.select("*", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    joined = salted_join(
        probed.where(may_match).select(crowded.columns), other, [key], how
    )
    if how == "left_semi":
        return joined
    return joined.unionByName(probed.where(~may_match).select(crowded.columns))


def range_partitioned_join(
    rows: DataFrame, crowded: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Compute `rows.join(crowded, key, "left")`, range-partitioned by the join key.

    Each partition is sorted by the `order` columns of `rows`. Only the inputs are shuffled,
    regardless of join fan-out. A key too large for one partition is salted across adjacent ones.
    Both sides are read eagerly to estimate the load per key, and again when the result is used.
    """
    ranges, range_bytes, num_partitions = _compute_key_ranges(rows, crowded, key)
    first = coalesce("_first", lit(0))
    span = coalesce("_span", lit(1))

    def assign_partitions(df: DataFrame, how: str, partition_id: Column) -> DataFrame:
        assigned = sized_join(df, ranges, range_bytes, [key], how).withColumn(
            "_range", partition_id
        )
        return assigned.repartitionById(num_partitions, "_range")

    salted = assign_partitions(
        crowded, "inner", first + pmod(_salt_hash(crowded), span).cast("int")
    )
    salted = salted.select(*crowded.columns, "_range", lit(True).alias("_matched"))
    replicated = assign_partitions(
        rows, "left", explode(sequence(first, first + span - 1))
    )
    join_keys = ["_range", key]
    joined = sort_for_join(replicated, order).join(
        salted.hint("shuffle_hash"), join_keys, "left"
    )
    # A key spanning several partitions always matches in one, so drop its unmatched replicas.
    columns = dict.fromkeys([*rows.columns, *crowded.columns])
    return joined.where(isnotnull("_matched") | (span == 1)).select(*columns)


def sort_for_join(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort within partitions before a hash join, which preserves that order in its output."""
    # Observing a count stops the optimizer from removing a sort directly below the join.
    return rows.sortWithinPartitions(*order).observe(
        "joined_readings", count("*").alias("rows")
    )


def fits_broadcast(measured_bytes: int, broadcast_bytes: int | None = None) -> bool:
    """Check whether a size is within the broadcast threshold, by default `BROADCAST_BYTES`."""
    return measured_bytes <= (
        BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
    )


def estimate_memory_bytes(rows: DataFrame, where: Column | None = None) -> Column:
    """Return an aggregate expression that estimates the uncompressed size of `rows`.

    Supports numeric, string, binary, struct and array columns.
    """
    size = (
        sum(
            _estimate_field_bytes(col(field.name), field.dataType)
            for field in rows.schema
        )
        + 16
    )
    return coalesce(F.sum(size if where is None else when(where, size)), lit(0))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by keys across all shuffle partitions before a compute-heavy stage.

    Adaptive query execution would otherwise coalesce a small input into too few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def add_column_suffix(
    rows: DataFrame, suffix: str, but: Sequence[str] = ()
) -> DataFrame:
    """Rename columns not in `but` to `<name>_<suffix>`, to disambiguate the sides of a join."""
    return rows.toDF(
        *[name if name in but else f"{name}_{suffix}" for name in rows.columns]
    )


def _make_shard_counter(
    crowded: DataFrame, keys: Sequence[str], shard_rows: int
) -> Callable[[DataFrame], DataFrame]:
    """Count keys eagerly and return a function that adds `_shards` (null unless the key is hot)."""
    key_counts = crowded.groupBy(xxhash64(*keys).alias("_key")).count()
    num_shards = ceil(col("count") / shard_rows).alias("_shards")
    hot_keys = key_counts.where(col("count") > shard_rows).select("_key", num_shards)
    hot_keys, metrics = materialize_with_metrics(
        hot_keys, bytes=estimate_memory_bytes(hot_keys), shards=F.sum("_shards")
    )

    def with_shard_count(rows: DataFrame) -> DataFrame:
        if not metrics["shards"]:
            return rows.withColumn("_shards", lit(None).cast("long"))
        keyed = rows.withColumn("_key", xxhash64(*keys))
        if fits_broadcast(metrics["bytes"]):
            return keyed.join(broadcast(hot_keys), "_key", "left").drop("_key")
        # Look up the heaviest keys by broadcast, then salt them so the shuffle join isn't skewed.
        heavy_keys = hot_keys.where(
            col("_shards") >= metrics["shards"] * HEAVY_SHARE
        ).toDF("_key", "_heavy")
        keyed = keyed.join(broadcast(heavy_keys), "_key", "left")
        keyed = keyed.withColumn("_key", nvl2("_heavy", _salt_hash(rows), "_key"))
        joined = keyed.join(hot_keys, "_key", "left")
        return joined.withColumn("_shards", coalesce("_heavy", "_shards")).drop(
            "_key", "_heavy"
        )

    return with_shard_count


def _compute_key_ranges(
    rows: DataFrame, crowded: DataFrame, key: str
) -> tuple[DataFrame, int, int]:
    """Return a key-to-partition lookup table, its size in bytes, and the partition count.

    Each key covers `_span` consecutive partitions, starting at `_first`.
    """
    match_stats = crowded.groupBy(key).agg(
        count("*").alias("_matches"), estimate_memory_bytes(crowded).alias("_bytes")
    )
    key_stats = (
        rows.groupBy(key).agg(count("*").alias("_rows")).join(match_stats, key, "left")
    )
    load = col("_rows") * col("_matches") + ceil(col("_bytes") / 8)
    loads = key_stats.fillna({"_matches": 1, "_bytes": 0}).select(
        key, "_matches", load.alias("_load")
    )
    # Compute a running total per partition, offset by the totals of the preceding partitions.
    loads = loads.repartitionByRange(key).withColumn("_slice", spark_partition_id())
    loads, metrics = materialize_with_metrics(loads, bytes=estimate_memory_bytes(loads))
    totals = dict(loads.groupBy("_slice").sum("_load").collect())
    offsets = [
        0,
        *accumulate(totals.get(i, 0) for i in range(max(totals, default=0) + 1)),
    ]
    running_total = F.sum("_load").over(Window.partitionBy("_slice").orderBy(key))
    start = lit(offsets)[col("_slice")] + running_total - col("_load")

    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(rows)
    )
    num_partitions = parallelism * max(
        math.ceil(offsets[-1] / (parallelism * RANGE_LOAD)), 1
    )
    partition_load = offsets[-1] // num_partitions + 1
    first = floor(start / partition_load).cast("int").alias("_first")
    span = (
        least(ceil(col("_load") / partition_load), "_matches")
        .cast("int")
        .alias("_span")
    )
    return loads.select(key, first, span), metrics["bytes"], num_partitions


def _salt_hash(rows: DataFrame) -> Column:
    # The partition ID spreads out duplicate rows. Unlike a random number or a row's position,
    # it is stable across task retries.
    return xxhash64(spark_partition_id(), *_get_hashable_fields(rows.schema, col))


def _get_hashable_fields(
    schema: StructType, get_column: Callable[[str], Column]
) -> list[Column]:
    """Return the fields of a row or struct, excluding maps and variants, which Spark can't hash."""
    fields = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            fields += _get_hashable_fields(
                field.dataType, get_column(field.name).getField
            )
        elif not any(
            type_name in field.dataType.simpleString()
            for type_name in ("map<", "variant")
        ):
            fields.append(get_column(field.name))
    return fields


def _estimate_field_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return (
            sum(
                _estimate_field_bytes(value[field.name], field.dataType)
                for field in kind
            )
            + 16
        )
    if isinstance(kind, ArrayType):
        sizes = transform(
            value, lambda item: _estimate_field_bytes(item, kind.elementType)
        )
        total = aggregate(sizes, lit(16).cast("long"), lambda acc, size: acc + size)
        return coalesce(total, lit(8))
    if isinstance(kind, StringType | BinaryType):
        return coalesce(octet_length(value), lit(0)).cast("long") + 16
    return lit(8)
