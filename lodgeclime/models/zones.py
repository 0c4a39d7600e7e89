"""Climate zones: k-means clustering on each cell's temperature mean and standard deviation.

Lloyd's algorithm is initialised from mean-temperature quantiles and uses integer sums, so unlike
with MLlib's KMeans, the zones don't depend on a seed or on the partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    rint,
    stddev_pop,
    struct,
    transform,
)

from lodgeclime.operators.ranks import Rank, get_values_at_ranks
from lodgeclime.sources.scratch import materialize
from lodgeclime.weather.readings import cell_days, cell_geohash

FEATURES = ["mean_c", "stddev_c"]
# Stop iterating when at most this fraction of cells would change zone.
CONVERGENCE_TOLERANCE = 0.005

_UNITS_PER_DEGREE = 10**9

Centroids = list[list[float]]


def climate_zones(
    weather: DataFrame, num_zones: int = 5, min_days: int = 30
) -> DataFrame:
    """Return each cell's mean and standard deviation of daily means, and `zone_no` (coldest first)."""
    cells = cell_days(weather).groupBy("cell")
    cells = cells.agg(
        count("*").alias("days"),
        avg("mean_c").alias("mean_c"),
        stddev_pop("mean_c").alias("stddev_c"),
    )
    point = array(
        *[rint(col(name) * _UNITS_PER_DEGREE).cast("long") for name in FEATURES]
    )
    cells = materialize(cells.where(col("days") >= min_days).withColumn("point", point))

    previous_centroids = None
    zone = _assign_quantile_zones(cells, num_zones)
    centroids, _ = _update_centroids(cells, zone, zone)
    while centroids:
        while len(centroids) < num_zones and (
            farthest_point := _find_farthest_point(cells, centroids)
        ):
            centroids = sorted([*centroids, farthest_point])
            previous_centroids = None
        nearest_zone = _find_nearest_centroid(centroids)["zone"]
        new_centroids, reassigned_fraction = _update_centroids(
            cells, nearest_zone, zone
        )
        if previous_centroids and reassigned_fraction <= CONVERGENCE_TOLERANCE:
            break
        previous_centroids = centroids
        zone = nearest_zone
        centroids = new_centroids
    return cells.select(cell_geohash(), *FEATURES, zone.alias("zone_no"))


def _assign_quantile_zones(cells: DataFrame, num_zones: int) -> Column:
    def get_boundary_rank(bucket: int) -> Rank:
        return lambda n: bucket * floor(n / num_zones) + least(
            lit(bucket), n % num_zones
        )

    ranks = {
        f"end_{bucket}": get_boundary_rank(bucket) for bucket in range(1, num_zones + 1)
    }
    upper_bounds = get_values_at_ranks(
        cells.withColumn("all", lit(0)), ["all"], "mean_c", ranks
    )
    upper_bounds = upper_bounds.select(*ranks).first() or []
    return sum(((col("mean_c") > bound).cast("int") for bound in upper_bounds), lit(0))


def _update_centroids(
    cells: DataFrame, zone: Column, old_zone: Column
) -> tuple[Centroids, float]:
    """Return the centroids of non-empty zones and the fraction of cells that changed zone."""
    sums = [F.sum(col("point")[axis]) for axis in range(len(FEATURES))]
    totals = (
        cells.withColumn("zone", zone)
        .groupBy("zone")
        .agg(
            count("*").alias("cells"),
            count_if(col("zone") != old_zone).alias("moved"),
            array(*sums).alias("sums"),
        )
    )
    totals = totals.collect()
    centroids = sorted([total / row.cells for total in row.sums] for row in totals)
    return centroids, sum(row.moved for row in totals) / max(
        sum(row.cells for row in totals), 1
    )


def _find_nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `zone`."""

    def compute_distance(centroid: Column, zone: Column) -> Column:
        deltas = [col("point")[axis] - centroid[axis] for axis in range(len(FEATURES))]
        return struct(
            sum(delta * delta for delta in deltas).alias("distance"), zone.alias("zone")
        )

    return array_min(transform(lit(centroids), compute_distance))


def _find_farthest_point(cells: DataFrame, centroids: Centroids) -> list[float] | None:
    """Return the farthest point to reseed an empty zone, or None if all cells lie on a centroid."""
    distance, point = cells.agg(
        F.max(struct(_find_nearest_centroid(centroids)["distance"], "point"))
    ).first()[0]
    return [float(value) for value in point] if distance > 0 else None
