"""Cluster hotels into districts with DBSCAN, independently of city names and cell boundaries.

Follows the grid method of Gan and Tao, "DBSCAN Revisited" (SIGMOD 2015): hotels in a dense grid
cell (clump) are core points without a neighbour search, and districts are connected components
of clumps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from lodgeclime.hotels.coordinates import assign_hotel_cells
from lodgeclime.operators import cubes
from lodgeclime.operators.clumps import PAIR_COLUMNS, ClumpGrid
from lodgeclime.operators.components import connected_components
from lodgeclime.operators.joins import salted_join, add_column_suffix
from lodgeclime.schemas import COORDINATE_COLUMNS
from lodgeclime.sources.scratch import materialize


def cluster_hotels_by_density(
    hotels: DataFrame, within_km: float = 0.5, min_hotels: int = 5
) -> DataFrame:
    """Return each hotel's `kind` (core, border or isolated) and `district_id`.

    A core hotel has at least `min_hotels` hotels within `within_km`, including itself. A border
    hotel is within range of a core hotel and joins the neighbouring district with the smallest id.
    A district's id is the smallest id among its core hotels.
    """
    grid = ClumpGrid(within_km)
    points = grid.assign(assign_hotel_cells(hotels).drop("cell"))
    density = points.groupBy("clump").agg((count("*") >= min_hotels).alias("is_dense"))
    points = materialize(salted_join(points, density, ["clump"]))

    # Clumps have few neighbours and sparse clumps have few hotels, which bounds the number of
    # pairs per hotel. These pairs cover every hotel that might not be a core point.
    neighbour_pairs = materialize(
        _find_neighbour_pairs(points.where(~col("is_dense")), points, grid)
    )
    neighbour_counts = neighbour_pairs.groupBy("id").count()
    non_core_ids = neighbour_counts.where(col("count") < min_hotels).select("id")
    core_points = materialize(points.join(non_core_ids, "id", "left_anti"))

    districts = materialize(_cluster_core_hotels(core_points, grid))
    nearby_districts = neighbour_pairs.join(
        districts.withColumnRenamed("id", "near_id"), "near_id"
    )
    nearby_districts = nearby_districts.groupBy("id").agg(
        F.min("district_id").alias("district_id")
    )
    kind = when(isnull("district_id"), "isolated").otherwise("border")
    non_core_labels = non_core_ids.join(nearby_districts, "id", "left").select(
        "id", kind, "district_id"
    )
    return districts.select("id", lit("core").alias("kind"), "district_id").union(
        non_core_labels
    )


def _find_neighbour_pairs(
    query_points: DataFrame, all_points: DataFrame, grid: ClumpGrid
) -> DataFrame:
    """Pair each query point's `id` with every `near_id` within the radius, including itself."""
    queries = grid.in_near_blocks(query_points, cubes.POINT).select(
        "block", "id", *COORDINATE_COLUMNS
    )
    targets = grid.in_own_block(all_points, cubes.POINT).select(
        "block", "id", *COORDINATE_COLUMNS
    )
    candidates = salted_join(
        add_column_suffix(targets, "b", but=["block"]),
        add_column_suffix(queries, "a", but=["block"]),
        ["block"],
    )
    neighbour_pairs = candidates.where(grid.distance_km() <= grid.within_km)
    return neighbour_pairs.select(col("id_a").alias("id"), col("id_b").alias("near_id"))


def _cluster_core_hotels(core_points: DataFrame, grid: ClumpGrid) -> DataFrame:
    """Assign a `district_id` to each core hotel. The number of clumps per block is bounded."""
    clumps = grid.boxes(core_points, F.min("id").alias("first_id"))
    replicated_clumps = add_column_suffix(
        grid.in_near_blocks(clumps), "a", but=["block"]
    )
    candidates = replicated_clumps.join(
        add_column_suffix(grid.in_own_block(clumps), "b", but=["block"]), "block"
    )
    candidates = candidates.where(
        (col("first_id_a") < col("first_id_b")) & grid.may_touch()
    )
    edges = grid.touching(
        core_points, candidates.select(*PAIR_COLUMNS, "first_id_a", "first_id_b")
    )
    components = connected_components(edges.drop(*PAIR_COLUMNS).toDF("a", "b")).toDF(
        "first_id", "least_id"
    )
    labels = clumps.join(components, "first_id", "left")
    labels = labels.select(
        "clump", coalesce("least_id", "first_id").alias("district_id")
    )
    return salted_join(core_points.select("clump", "id"), labels, ["clump"]).drop(
        "clump"
    )
