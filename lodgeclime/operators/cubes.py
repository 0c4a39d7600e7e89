"""Spatial index that groups points on the globe into cubes and subdivides the dense ones.

Cubes in (x, y, z) have no special cases at the poles or the antimeridian, and Euclidean distance
gives the same ordering as great-circle distance. Searches compare the bounding boxes of cubes
first, so dense areas cost about as much per point as sparse ones.
"""

import math
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from lodgeclime.operators.joins import estimate_memory_bytes, sized_join
from lodgeclime.sources.scratch import materialize, materialize_with_metrics

AXES = ("x", "y", "z")
LEAF_POINTS = 32
# A power of two, so that finer cubes nest exactly inside coarser ones.
SPLITS_PER_AXIS = 4
# Added to every bound so that rounding errors never exclude a point; also the minimum cube size.
TOLERANCE_KM = 1e-7
# Number of levels counted per pass. Only points in dense cubes continue to the next pass.
LEVELS_PER_COUNT = 8
# Upper bounds on the in-memory size of a cube ID and of a row of `AdaptiveCubeIndex.cubes`.
CUBE_BYTES = 48
CUBE_ROW_BYTES = 256

# Column name templates for the min and max corners of a bounding box, formatted with an axis.
Box = tuple[str, str]
POINT: Box = ("{}", "{}")
SAMPLE: Box = ("sample_{}", "sample_{}")
BOX: Box = ("low_{}", "high_{}")


class AdaptiveCubeIndex:
    """Index of (x, y, z) points in cubes of `side` km, subdivided until each holds few points.

    Points that differ in the `by` columns never share a cube. The input must have no duplicate
    rows and be cheap to re-read.
    """

    def __init__(self, points: DataFrame, side: float, by: Sequence[str] = ()):
        self._side = side
        self._by = list(by)
        # `depth` is the number of times the densest cube is subdivided.
        dense_cubes, dense_bytes, self.depth = self._crowded_cubes(points)
        self._points = points.withColumn("_cuts", lit(0))
        if self.depth:
            exploded = self._in_levels(points, range(self.depth))
            flagged = sized_join(
                exploded, dense_cubes, dense_bytes, [*by, "cube"], "left"
            )
            leaf_level = count("count").cast("int").alias("_cuts")
            self._points = materialize(flagged.groupBy(*points.columns).agg(leaf_level))

    def cubes(self, level: int) -> DataFrame:
        """Return the cubes at `level`: `parent`, `cube` and the `summarise_points` columns.

        A leaf cube from an earlier level is included as its own parent.
        """
        cube_level = col("cube.level")
        is_earlier_leaf = (cube_level < level) & (col("points") <= LEAF_POINTS)
        parent = when(is_earlier_leaf, col("cube")).otherwise(col("parent"))
        tree, _ = self._tree
        return tree.where((cube_level == level) | is_earlier_leaf).withColumn(
            "parent", parent
        )

    def cube_bytes(self, level: int) -> int:
        """Return an upper bound on the size of `cubes(level)`, based on measured row counts."""
        _, counts = self._tree
        return sum(counts[: level + 1]) * CUBE_ROW_BYTES

    def points(self) -> DataFrame:
        """Return each point with its leaf `cube`."""
        return self._points.withColumn("cube", cube_of(self._side, "_cuts")).drop(
            "_cuts"
        )

    @cached_property
    def _tree(self) -> tuple[DataFrame, list[int]]:
        """The cubes of all levels, and the cube count per level."""
        exploded = self._points.withColumn("_level", explode(sequence(lit(0), "_cuts")))
        parent = cube_of(self._side, "greatest(_level - 1, 0)").alias("parent")
        groups = exploded.groupBy(
            *self._by, parent, cube_of(self._side, "_level").alias("cube")
        )
        counts = array(
            *[count_if(col("cube.level") == level) for level in range(self.depth + 1)]
        )
        tree, metrics = materialize_with_metrics(
            groups.agg(*summarise_points()), counts=counts
        )
        return tree, metrics["counts"]

    def _crowded_cubes(self, points: DataFrame) -> tuple[DataFrame, int, int]:
        """Return the cubes to subdivide, their size in bytes, and how many levels they span."""
        keys = [*self._by, "cube"]
        parts = []
        total_bytes = 0
        depth = 0
        max_depth = math.ceil(math.log(self._side / TOLERANCE_KM, SPLITS_PER_AXIS))
        for start_level in range(0, max_depth, LEVELS_PER_COUNT):
            levels = range(start_level, min(start_level + LEVELS_PER_COUNT, max_depth))
            point_counts = self._in_levels(points, levels).groupBy(*keys).count()
            dense_cubes = point_counts.where(col("count") > LEAF_POINTS)
            dense_cubes, metrics = materialize_with_metrics(
                dense_cubes,
                depth=F.max("cube.level") + 1,
                bytes=estimate_memory_bytes(dense_cubes),
            )
            parts.append(dense_cubes)
            total_bytes = total_bytes + metrics["bytes"]
            depth = metrics["depth"] or depth
            if depth < levels.stop:
                break
            deepest = self._in_levels(points, levels[-1:])
            points = sized_join(
                deepest, dense_cubes, metrics["bytes"], keys, "left_semi"
            ).drop("cube")
        return reduce(DataFrame.union, parts), total_bytes, depth

    def _in_levels(self, points: DataFrame, levels: range) -> DataFrame:
        level = explode(sequence(lit(levels[0]), lit(levels[-1])))
        exploded = points.withColumn("_level", level)
        return exploded.withColumn("cube", cube_of(self._side, "_level")).drop("_level")


def cube_of(side: float, level: str = "0", point: str = "{}") -> Column:
    """Return the cube containing a point, in a grid of `side` km subdivided `level` times."""
    length = f"({side!r}d / power({SPLITS_PER_AXIS}, {level}))"
    corner = ", ".join(
        f"floor({point.format(axis)} / {length}) AS {axis}" for axis in AXES
    )
    return expr(f"struct({level} AS level, {corner})")


def explode_nearby_cubes(
    df: DataFrame, box: Box, radius: float, side: float
) -> DataFrame:
    """Replicate each row to every top-level `cube` within `radius` km of its bounding box."""
    for axis in AXES:
        first = floor((col(box[0].format(axis)) - radius) / side)
        last = floor((col(box[1].format(axis)) + radius) / side)
        df = df.withColumn(f"_{axis}", explode(sequence(first, last)))
    corner = [col(f"_{axis}").alias(axis) for axis in AXES]
    df = df.withColumn("cube", struct(lit(0).alias("level"), *corner))
    return df.drop(*[f"_{axis}" for axis in AXES])


def summarise_points() -> list[Column]:
    """Return aggregates for a group of points: count, one `sample` point and bounding `BOX`."""
    return [
        count("*").alias("points"),
        *[min_by(axis, xxhash64(*AXES)).alias(f"sample_{axis}") for axis in AXES],
        *[F.min(axis).alias(f"low_{axis}") for axis in AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in AXES],
    ]


def min_box_distance(a: Box, b: Box) -> Column:
    """Return the minimum possible distance between a point in `a` and a point in `b`."""
    return _euclidean_norm(f"greatest({a[0]} - {b[1]}, {b[0]} - {a[1]}, 0d)")


def max_box_distance(a: Box, b: Box) -> Column:
    """Return the maximum possible distance between a point in `a` and a point in `b`."""
    return _euclidean_norm(f"greatest({a[1]} - {b[0]}, {b[1]} - {a[0]})")


def _euclidean_norm(axis_template: str) -> Column:
    deltas = [axis_template.replace("{}", axis) for axis in AXES]
    return sqrt(expr(" + ".join(f"{delta} * {delta}" for delta in deltas)))
