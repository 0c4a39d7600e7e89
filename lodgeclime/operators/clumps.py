"""Find clusters of points within a distance of each other, without comparing all point pairs.

A *clump* is the cluster of points in one grid cube, sized so that any two of them are within the
distance threshold. Connectivity can then be computed between clumps, regardless of their size.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from lodgeclime.functions.sphere import to_cartesian, arc_to_chord_km, distance_km
from lodgeclime.operators import cubes
from lodgeclime.operators.joins import add_column_suffix
from lodgeclime.schemas import COORDINATE_COLUMNS
from lodgeclime.sources.scratch import materialize_with_metrics

PAIR_COLUMNS = ["clump_a", "clump_b"]

_BOX_A: cubes.Box = ("low_{}_a", "high_{}_a")
_BOX_B: cubes.Box = ("low_{}_b", "high_{}_b")
_SAMPLE_A: cubes.Box = ("sample_{}_a", "sample_{}_a")
_SAMPLE_B: cubes.Box = ("sample_{}_b", "sample_{}_b")


class ClumpGrid:
    """Spatial grid of clumps for one distance threshold, with coarser blocks as join keys."""

    def __init__(self, within_km: float):
        self.within_km = within_km
        self._surely = arc_to_chord_km(within_km) - cubes.TOLERANCE_KM
        self._possibly = arc_to_chord_km(within_km) + cubes.TOLERANCE_KM
        self._clump_side = self._surely / math.sqrt(3)
        self._block_side = 4 * self._possibly

    def assign(self, points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Add x, y, z and `clump` to rows with coordinates. Rows in a clump share `by` values."""
        clump = struct(*by, cubes.cube_of(self._clump_side).alias("cube"))
        return points.withColumns(to_cartesian(*COORDINATE_COLUMNS)).withColumn(
            "clump", clump
        )

    def boxes(self, points: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row per clump with its bounding box and any additional aggregates."""
        return points.groupBy("clump").agg(*cubes.summarise_points(), *aggregates)

    def in_own_block(self, df: DataFrame, box: cubes.Box = cubes.BOX) -> DataFrame:
        """Add the `block` that contains the minimum corner of each row's bounding box."""
        return df.withColumn("block", cubes.cube_of(self._block_side, point=box[0]))

    def in_near_blocks(self, df: DataFrame, box: cubes.Box = cubes.BOX) -> DataFrame:
        """Replicate each row to every `block` that `in_own_block` could assign to a neighbour."""
        radius = self._possibly + (0 if box == cubes.POINT else self._clump_side)
        nearby = cubes.explode_nearby_cubes(df, box, radius, self._block_side)
        return nearby.withColumnRenamed("cube", "block")

    def may_touch(self) -> Column:
        """Check whether the boxes suffixed `a` and `b` could hold points within the threshold."""
        return cubes.min_box_distance(_BOX_A, _BOX_B) <= self._possibly

    def distance_km(self) -> Column:
        """Return the distance between the coordinates suffixed `a` and `b`."""
        return distance_km("latitude_a", "longitude_a", "latitude_b", "longitude_b")

    def touching(self, points: DataFrame, pairs: DataFrame) -> DataFrame:
        """Filter `pairs` to clumps with at least one pair of points within the threshold.

        Comparing one sample point per clump resolves most pairs. The remaining clumps are
        subdivided into smaller cubes, and cube pairs that are too far apart are pruned.
        """
        locations = points.select("clump", *COORDINATE_COLUMNS, *cubes.AXES).distinct()
        index = cubes.AdaptiveCubeIndex(locations, self._clump_side, by=["clump"])
        state_columns = [*pairs.columns, "cube_a", "cube_b"]
        candidates = pairs.withColumns(
            {f"cube_{suffix}": col(f"clump_{suffix}.cube") for suffix in "ab"}
        )
        samples_match = cubes.min_box_distance(_SAMPLE_A, _SAMPLE_B) <= self._surely
        is_resolved = (
            F.max(samples_match)
            .over(Window.partitionBy(*PAIR_COLUMNS))
            .alias("settled")
        )
        matches = []
        for level in range(index.depth + 1 if index.depth else 0):
            candidates = candidates.withColumnsRenamed(
                {"cube_a": "parent_a", "cube_b": "parent_b"}
            )
            candidates = _join_both_sides(
                candidates, index.cubes(level), "parent"
            ).where(self.may_touch())
            candidates, metrics = materialize_with_metrics(
                candidates.select(*state_columns, is_resolved),
                open=count_if(~col("settled")),
            )
            matches.append(candidates.where("settled"))
            candidates = candidates.where(~col("settled")).select(state_columns)
            if not metrics["open"]:
                break
        else:
            point_pairs = _join_both_sides(
                candidates, index.points().drop(*cubes.AXES), "cube"
            )
            matches.append(point_pairs.where(self.distance_km() <= self.within_km))
        return reduce(
            DataFrame.union, [df.select(pairs.columns) for df in matches]
        ).distinct()


def _join_both_sides(pairs: DataFrame, df: DataFrame, key: str) -> DataFrame:
    for suffix in "ab":
        pairs = pairs.join(
            add_column_suffix(df, suffix), [f"clump_{suffix}", f"{key}_{suffix}"]
        )
    return pairs
