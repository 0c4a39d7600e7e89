"""Space-time variogram: temperature semivariance as a function of distance and time lag."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, ceil, col, count, date_add, explode, lit, log1p

from lodgeclime.weather.readings import CELL_DATE_KEY

LAGS_DAYS = [0, 1, 2, 5]
RANGES_KM = [25, 50, 100, 200, 400, 800, 1600, 3200]
TEMPORAL_RANGES_DAYS = [0.5, 1, 1.5, 2, 3, 5, 8, 15]


@dataclass(frozen=True)
class Variogram:
    """Half the expected squared difference between two temperatures, as a sum of four components.

    `weights` scale, in order: measurement noise (nugget), a persistent per-location offset, linear
    drift per 100 km, and weather, which is correlated over about `range_km` and `memory_days`.
    """

    range_km: float
    memory_days: float
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)

    def __call__(self, km: np.ndarray, days: np.ndarray) -> np.ndarray:
        return sum(
            weight * component
            for weight, component in zip(self.weights, self.parts(km, days))
        )

    def parts(self, km: np.ndarray, days: np.ndarray) -> list[np.ndarray]:
        correlation = np.exp(-km / self.range_km) * np.exp(-days / self.memory_days)
        return [(km > 0) | (days > 0), km > 0, km / 100, 1 - correlation]


def fit_variogram(medians: DataFrame, links: DataFrame) -> Variogram:
    """Fit a variogram to daily medians of the cell pairs in `links(cell, near_cell, distance_km)`.

    Spark aggregates the pairs into a few dozen distance and lag bins before they are collected.
    """
    neighbour_medians = medians.select(
        col("cell").alias("near_cell"), "reading_date", "median_c"
    )
    neighbour_medians = neighbour_medians.withColumnRenamed("median_c", "later_c")
    lagged = medians.withColumn("lag", explode(lit(LAGS_DAYS)))
    lagged = lagged.withColumn("reading_date", date_add("reading_date", col("lag")))
    pairs = links.join(neighbour_medians, "near_cell").join(lagged, CELL_DATE_KEY)
    bins = pairs.groupBy("lag", ceil(2 * log1p("distance_km"))).agg(
        avg("distance_km").alias("km"),
        (avg((col("later_c") - col("median_c")) ** 2) / 2).alias("semivariance"),
        count("*").alias("pairs"),
    )
    observed = np.array(
        bins.select("km", "lag", "semivariance", "pairs").collect(), float
    )
    return _fit_by_grid_search(*observed.reshape(-1, 4).T)


def _fit_by_grid_search(
    km: np.ndarray, days: np.ndarray, observed: np.ndarray, pair_counts: np.ndarray
) -> Variogram:
    """Grid-search the ranges to minimise relative squared error, with non-negative weights."""
    bin_weights = np.sqrt(pair_counts) / (observed + 0.1)
    target = observed * bin_weights
    fits = []
    for range_km, range_days in product(RANGES_KM, TEMPORAL_RANGES_DAYS):
        candidate = Variogram(range_km, range_days)
        design = np.column_stack(candidate.parts(km, days)) * bin_weights[:, None]
        for component_mask in product([0, 1], repeat=design.shape[1]):
            weights = np.linalg.lstsq(design * component_mask, target)[0].clip(min=0)
            squared_error = ((design @ weights - target) ** 2).sum()
            fits.append((squared_error, replace(candidate, weights=tuple(weights))))
    return min(fits, key=lambda fit: fit[0])[1]
