"""Detect hotels listed under multiple ids by fuzzy matching on name and location.

Listings with the same name that are very close together form a cluster (`clump`). Spatial blocking
limits comparisons to nearby clusters, and in dense blocks only similar names become candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    xxhash64,
)

from lodgeclime.functions.sphere import is_valid_position
from lodgeclime.functions.text import normalize_text
from lodgeclime.operators.clumps import PAIR_COLUMNS, ClumpGrid
from lodgeclime.operators.components import connected_components
from lodgeclime.operators.edit_join import find_edit_candidates
from lodgeclime.operators.joins import salted_join, add_column_suffix
from lodgeclime.schemas import COORDINATE_COLUMNS
from lodgeclime.sources.scratch import materialize

MAX_DISTANCE_KM = 0.2
MAX_EDITS = 2
# Pairing two clusters yields the cross product of their listings, so even modest clusters are sharded.
PAIRING_SHARD_ROWS = 256


def find_duplicate_listings(
    hotels: DataFrame, within_km: float = MAX_DISTANCE_KM, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return duplicate id pairs with the minimum `distance_km` and `edits` over their matching rows.

    n listings of one hotel produce n(n-1)/2 pairs; `find_duplicate_groups` represents them in n rows.
    """
    grid = ClumpGrid(within_km)
    listings, clusters = _build_listings_and_clusters(hotels, grid)
    self_pairs = clusters.where("is_shared").select("clump", "clump", lit(0))
    pairs = (
        _find_similar_clusters(clusters, grid, max_edits)
        .select(*PAIR_COLUMNS, "edits")
        .union(self_pairs)
    )
    for suffix in "ab":
        members = add_column_suffix(
            listings.select("clump", "id", *COORDINATE_COLUMNS), suffix
        )
        pairs = salted_join(
            members, pairs, [f"clump_{suffix}"], shard_rows=PAIRING_SHARD_ROWS
        )
    id_a, id_b = col("id_a"), col("id_b")
    is_canonical_pair = (id_a < id_b) | (
        (id_a > id_b) & (col("clump_a") != col("clump_b"))
    )
    return (
        pairs.where(is_canonical_pair)
        .withColumn("distance_km", grid.distance_km())
        .where(col("distance_km") <= within_km)
        .groupBy(least(id_a, id_b).alias("id_a"), greatest(id_a, id_b).alias("id_b"))
        .agg(F.min("distance_km").alias("distance_km"), F.min("edits").alias("edits"))
    )


def find_duplicate_groups(
    hotels: DataFrame, within_km: float = MAX_DISTANCE_KM, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return each id with the `master_id` and `group_size` of its connected component of matches."""
    grid = ClumpGrid(within_km)
    listings, clusters = _build_listings_and_clusters(hotels, grid)
    candidates = _find_similar_clusters(clusters, grid, max_edits).select(
        *PAIR_COLUMNS, "first_id_a", "first_id_b"
    )
    inter_cluster_edges = grid.touching(listings, candidates).select(
        "first_id_a", "first_id_b"
    )
    multi_id_clusters = clusters.where("is_shared").select("clump", "first_id")
    intra_cluster_edges = salted_join(
        listings.select("clump", "id"), multi_id_clusters, ["clump"]
    ).select("id", "first_id")
    components = connected_components(
        inter_cluster_edges.union(intra_cluster_edges).toDF("a", "b")
    ).toDF("id", "master_id")

    group_sizes = components.groupBy("master_id").agg(count("*").alias("group_size"))
    groups = salted_join(components, group_sizes, ["master_id"])
    ids = hotels.select("id").dropna().distinct()
    return ids.join(groups, "id", "left").select(
        "id",
        coalesce("master_id", "id").alias("master_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _build_listings_and_clusters(
    hotels: DataFrame, grid: ClumpGrid
) -> tuple[DataFrame, DataFrame]:
    valid = hotels.where(isnotnull("id") & is_valid_position(*COORDINATE_COLUMNS))
    normalized = valid.select(
        "id", normalize_text("name").alias("name"), *COORDINATE_COLUMNS
    ).where(col("name") != "")
    listings = materialize(grid.assign(normalized.distinct(), by=["name"]))
    id_aggs = [
        F.min("id").alias("first_id"),
        (F.min("id") < F.max("id")).alias("is_shared"),
    ]
    return listings, materialize(grid.boxes(listings, *id_aggs))


def _find_similar_clusters(
    clusters: DataFrame, grid: ClumpGrid, max_edits: int
) -> DataFrame:
    """Return unique pairs of different clusters that may be in range and have names within `max_edits`."""

    def prepare_join_side(blocked_clusters: DataFrame, suffix: str) -> DataFrame:
        # False matches from block hash collisions are removed by the distance filter below.
        join_columns = {"group": xxhash64("block"), "text": col("clump.name")}
        return add_column_suffix(
            blocked_clusters.withColumns(join_columns), suffix, but=list(join_columns)
        )

    left = prepare_join_side(grid.in_near_blocks(clusters), "a")
    candidates = find_edit_candidates(
        left, prepare_join_side(grid.in_own_block(clusters), "b"), max_edits
    )
    length_diff = length("clump_b.name") - length("clump_a.name")
    is_canonical_pair = (length_diff > 0) | (
        (length_diff == 0) & (col("clump_a") < col("clump_b"))
    )
    edit_distance = levenshtein("clump_a.name", "clump_b.name", max_edits)
    has_distinct_ids = expr("first_id_a != first_id_b OR is_shared_a OR is_shared_b")
    nearby = candidates.where(
        has_distinct_ids
        & grid.may_touch()
        & is_canonical_pair
        & (length_diff <= max_edits)
    )
    pairs = nearby.select(
        *PAIR_COLUMNS, "first_id_a", "first_id_b", edit_distance.alias("edits")
    )
    return pairs.where(col("edits") >= 0).distinct()
