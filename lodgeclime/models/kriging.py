"""Estimate each hotel's daily temperature and prediction interval using space-time kriging.

Each cell with readings is treated as one site, with its daily medians as observations. Hotels in a
cell share the same few nearest sites, so one small linear system per cell and date covers them all.
"""

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_from_unix_date,
    explode,
    greatest,
    lit,
    percentile_approx,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    unix_date,
    var_samp,
    xxhash64,
)

from lodgeclime.functions.geohash import DEFAULT_GRID
from lodgeclime.functions.sphere import to_cartesian
from lodgeclime.hotels.coordinates import assign_hotel_cells
from lodgeclime.models.variogram import Variogram, fit_variogram
from lodgeclime.operators.cubes import AXES
from lodgeclime.operators.joins import repartition_by_keys
from lodgeclime.operators.nearest import nearest
from lodgeclime.schemas import COORDINATE_COLUMNS
from lodgeclime.sources.scratch import materialize, materialize_with_metrics
from lodgeclime.weather.readings import STATION_KEY, cell_day_medians, cell_days

NUM_NEAREST_SITES = 6
HOTELS_PER_TASK = 500
DAYS_PER_TASK = 128

_ESTIMATES_SCHEMA = "id long, day int, estimate_c double, variance double"


def estimate_temperature_with_uncertainty(
    hotels: DataFrame, weather: DataFrame, confidence: float = 0.9
) -> DataFrame:
    """Return `estimate_c`, `stddev_c`, `lower_c` and `upper_c` per hotel and date with any readings.

    The interval should contain a sensor reading taken at the hotel with the given confidence. It
    widens with the distance to the sites and with the length of gaps in their readings.
    """
    sites, dates, local_variance = _build_sites(weather)
    located_hotels = materialize(
        assign_hotel_cells(hotels).withColumns(to_cartesian(*COORDINATE_COLUMNS))
    )
    links = materialize(
        _link_nearest_sites(
            located_hotels.select("cell").union(sites.select("cell")), sites
        )
    )
    medians = cell_day_medians(weather)
    variogram = fit_variogram(medians, links)

    # Safe to broadcast: one narrow row per cell, and at most 2**20 cells.
    shard_counts = located_hotels.groupBy("cell").agg(
        ceil(count("*") / HOTELS_PER_TASK).alias("shards")
    )
    shard = pmod(xxhash64("id"), col("shards")).alias("shard")
    # Small enough for a literal: one integer per date span.
    spans = sorted({day // DAYS_PER_TASK for day in dates})
    span = explode(lit(spans).cast("array<int>")).alias("span")
    targets = located_hotels.join(broadcast(shard_counts), "cell").select(
        "cell", shard, span, "id", *AXES
    )

    day = unix_date("reading_date").alias("day")
    series = sort_array(collect_list(struct(day, "median_c")))
    histories = medians.groupBy("cell").agg(series.alias("series")).select("*", span)
    histories = histories.withColumn(
        "series", _slice_around_span(col("series"))
    ).select(
        "cell",
        "span",
        col("series.day").alias("days"),
        col("series.median_c").alias("values"),
    )
    histories = histories.join(sites, "cell").withColumnRenamed("cell", "near_cell")
    all_shards = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    observations = links.join(shard_counts, "cell").join(histories, "near_cell")
    observations = observations.withColumns(to_cartesian(*STATION_KEY))
    observations = observations.select(
        "cell", all_shards, "span", *AXES, "days", "values"
    )

    def estimate_group(group_hotels: pa.Table, group_sites: pa.Table) -> pa.Table:
        days = np.array(dates, np.int32)
        days = days[days // DAYS_PER_TASK == group_sites["span"][0].as_py()]
        return _krige(group_hotels, group_sites, days, variogram)

    group_keys = ["cell", "shard", "span"]
    left, right = (
        repartition_by_keys(df, *group_keys).groupBy(group_keys)
        for df in (targets, observations)
    )
    estimates = left.cogroup(right).applyInArrow(estimate_group, _ESTIMATES_SCHEMA)
    stddev = sqrt(col("variance") + local_variance)
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * stddev
    return estimates.select(
        "id",
        date_from_unix_date("day").alias("reading_date"),
        "estimate_c",
        stddev.alias("stddev_c"),
        (col("estimate_c") - margin).alias("lower_c"),
        (col("estimate_c") + margin).alias("upper_c"),
    )


def _slice_around_span(series: Column) -> Column:
    """Slice a series to the row's `span`, plus the nearest value on either side."""

    def count_values_before(span: Column) -> Column:
        return array_size(
            F.filter(series, lambda value: value["day"] < span * DAYS_PER_TASK)
        )

    start = greatest(count_values_before(col("span")), lit(1))
    return F.slice(series, start, count_values_before(col("span") + 1) - start + 2)


def _build_sites(weather: DataFrame) -> tuple[DataFrame, list[int], float]:
    """Return each cell's mean reading position, all epoch days, and the within-cell variance."""
    mean_position = [avg(name).alias(name) for name in STATION_KEY]
    daily_stats, metrics = materialize_with_metrics(
        cell_days(weather, var_samp("avg_tmpr_c").alias("variance"), *mean_position),
        dates=collect_set(unix_date("reading_date")),
        variance=percentile_approx("variance", 0.5),
    )
    sites = materialize(daily_stats.groupBy("cell").agg(*mean_position))
    return sites, sorted(metrics["dates"]), metrics["variance"] or 0.0


def _link_nearest_sites(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Find each cell's nearest sites, measured from its own site, or its centre if it has none."""
    centre = DEFAULT_GRID.centre("cell")
    origin_columns = [
        coalesce(site_col, centre_col).alias(name)
        for site_col, centre_col, name in zip(STATION_KEY, centre, COORDINATE_COLUMNS)
    ]
    origins = (
        cells.distinct().join(sites, "cell", "left").select("cell", *origin_columns)
    )
    nearest_sites = nearest(
        origins, sites.withColumnRenamed("cell", "near_cell"), NUM_NEAREST_SITES
    )
    return origins.join(nearest_sites, COORDINATE_COLUMNS).select(
        "cell", "near_cell", "distance_km"
    )


def _krige(
    hotels: pa.Table, sites: pa.Table, dates: np.ndarray, variogram: Variogram
) -> pa.Table:
    """Run ordinary kriging per date, using each site's last value up to it and first value after."""
    sample_days, sample_values = [], []
    for days, values in zip(sites["days"].to_numpy(), sites["values"].to_numpy()):
        next_index = np.searchsorted(days, dates, side="right")
        for index in (next_index - 1, next_index):
            sample_days.append(days.take(index, mode="clip"))
            sample_values.append(values.take(index, mode="clip"))
    # Shape: (dates, samples).
    days = np.column_stack(sample_days)
    values = np.column_stack(sample_values)
    positions = np.repeat(_points(sites), 2, axis=0)

    sample_semivariance = variogram(
        _pairwise_distances(positions, positions),
        np.abs(days[:, :, None] - days[:, None, :]),
    )
    # At either end of a series the same value is sampled twice; jitter avoids a singular matrix.
    sample_semivariance += 1e-6 * (1 - np.eye(len(positions)))
    kriging_matrix = np.pad(
        sample_semivariance, ((0, 0), (0, 1), (0, 1)), constant_values=1
    )
    kriging_matrix[:, -1, -1] = 0
    # Treat a hotel as a distinct location even if it coincides with a site.
    distances_km = _pairwise_distances(positions, _points(hotels)).clip(min=1e-3)
    target_semivariance = variogram(
        distances_km[None], np.abs(days - dates[:, None])[:, :, None]
    )
    target_semivariance = np.pad(
        target_semivariance, ((0, 0), (0, 1), (0, 0)), constant_values=1
    )
    weights = np.linalg.inv(kriging_matrix) @ target_semivariance
    return pa.table(
        {
            "id": np.tile(hotels["id"].to_numpy(), len(dates)),
            "day": np.repeat(dates, len(hotels)),
            "estimate_c": (weights[:, :-1] * values[:, :, None]).sum(axis=1).ravel(),
            "variance": (weights * target_semivariance).sum(axis=1).ravel().clip(min=0),
        }
    )


def _points(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[axis].to_numpy() for axis in AXES])


def _pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.linalg.norm(a[:, None] - b[None], axis=-1)
