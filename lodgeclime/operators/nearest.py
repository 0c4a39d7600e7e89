"""Exact k-nearest-neighbour join on the globe."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, row_number, when, xxhash64

from lodgeclime.functions.sphere import to_cartesian, arc_to_chord_km, distance_km
from lodgeclime.operators import cubes
from lodgeclime.operators.joins import (
    fits_broadcast,
    estimate_memory_bytes,
    sized_join,
    repartition_by_keys,
)
from lodgeclime.schemas import COORDINATE_COLUMNS
from lodgeclime.sources.scratch import materialize, materialize_with_metrics


def nearest(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    within_km: float = math.inf,
    ties: Sequence[str] = ("lat", "lng"),
) -> DataFrame:
    """Return the k nearest targets for each distinct (latitude, longitude) in `queries`.

    Targets are distinct rows with `lat`, `lng` and any other columns; at most k should share a
    location. The result has `distance_km` and a 1-based `rank`, with the `ties` columns as
    tie-breakers for equal distances. All coordinates must be valid.

    The search descends a spatial index of the targets from coarse to fine cubes. Any cube with at
    least k targets bounds the distance to the k-th neighbour, and cubes beyond that bound are
    pruned. Each level is broadcast if its measured size allows; otherwise hot cubes are salted.
    """
    radius = arc_to_chord_km(within_km) + cubes.TOLERANCE_KM
    side = 2 * radius
    points = targets.withColumns(to_cartesian("lat", "lng"))
    indexed_bytes = estimate_memory_bytes(points) + count("*") * cubes.CUBE_BYTES
    points, metrics = materialize_with_metrics(points, bytes=indexed_bytes)
    index = cubes.AdaptiveCubeIndex(points, side)

    # Partition by the coordinate hash once, so the windows below need no further shuffle.
    candidates = (
        queries.select(COORDINATE_COLUMNS)
        .distinct()
        .withColumn("spot_hash", xxhash64(*COORDINATE_COLUMNS))
    )
    candidates = repartition_by_keys(candidates, "spot_hash").withColumns(
        to_cartesian(*COORDINATE_COLUMNS) | {"reach": lit(radius)}
    )
    state_columns = [*candidates.columns, "cube"]
    candidates = cubes.explode_nearby_cubes(candidates, cubes.POINT, radius, side)
    query_window = Window.partitionBy("spot_hash", *COORDINATE_COLUMNS)
    bounding_box = cubes.SAMPLE if k == 1 else cubes.BOX
    upper_bound = when(
        col("points") >= k, cubes.max_box_distance(cubes.POINT, bounding_box)
    )
    new_radius = least(
        "reach", F.min(upper_bound).over(query_window) + cubes.TOLERANCE_KM
    )
    cube_in_radius = cubes.min_box_distance(cubes.POINT, cubes.BOX) <= col("reach")
    for level in range(index.depth + 1):
        candidates = candidates.withColumnRenamed("cube", "parent")
        candidates = _join_lookup(
            candidates, index.cubes(level), index.cube_bytes(level), "parent"
        )
        candidates = candidates.where(cube_in_radius).withColumn("reach", new_radius)
        candidates = candidates.where(cube_in_radius).select(state_columns)

    indexed_targets = index.points().withColumnsRenamed(
        {axis: f"to_{axis}" for axis in cubes.AXES}
    )
    target_in_radius = cubes.min_box_distance(cubes.POINT, ("to_{}", "to_{}")) <= col(
        "reach"
    )
    return (
        _join_lookup(candidates, indexed_targets, metrics["bytes"], "cube")
        .where(target_in_radius)
        .withColumn("distance_km", distance_km(*COORDINATE_COLUMNS, "lat", "lng"))
        .where(col("distance_km") <= within_km)
        .withColumn(
            "rank", row_number().over(query_window.orderBy("distance_km", *ties))
        )
        .where(col("rank") <= k)
        .select(*COORDINATE_COLUMNS, *targets.columns, "distance_km", "rank")
    )


def _join_lookup(
    candidates: DataFrame, lookup: DataFrame, lookup_bytes: int, key: str
) -> DataFrame:
    # A salted join reads the candidates twice, so materialize to avoid recomputing earlier levels.
    candidates = candidates if fits_broadcast(lookup_bytes) else materialize(candidates)
    return sized_join(candidates, lookup, lookup_bytes, [key])
