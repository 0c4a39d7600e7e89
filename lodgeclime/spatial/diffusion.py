"""Interpolate a temperature grid so each cell without readings is the mean of its neighbours.

The equations are solved by overlapping domain decomposition (the Schwarz method). Each tile is
solved with a wide halo whose boundary is fixed at the previous iteration's values, repeating until
convergence. Each task processes a fixed-size padded tile, regardless of the size of the grid.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
)

from lodgeclime.functions.geohash import DEFAULT_GRID, GeohashGrid
from lodgeclime.operators.joins import repartition_by_keys
from lodgeclime.sources.scratch import IterationCheckpoints, materialize
from lodgeclime.weather.readings import cell_days, cell_geohash

ZERO_C_IN_K = 273.15
REGION_GRID = GeohashGrid(3)
TILE_CELLS = 32
# Wider than a region, so every cell's nearest observed cell lies within its padded tile.
HALO_CELLS = 24

_PADDED_TILE_CELLS = TILE_CELLS + 2 * HALO_CELLS
_SOLUTION_SCHEMA = (
    "cell long, observed boolean, temp_k double, hops int, change_k double"
)


def diffuse_temperatures(weather: DataFrame, tolerance_k: float = 1e-3) -> DataFrame:
    """Return `temp_k` and `hops` to a reading for all cells of 3-character geohashes with data."""
    cells = _initialize_temperatures(weather)
    checkpoints = IterationCheckpoints()
    while True:
        tiles = repartition_by_keys(
            _explode_to_padded_tiles(cells), "tile_x", "tile_y"
        ).groupBy("tile_x", "tile_y")
        cells, metrics = checkpoints.save(
            tiles.applyInPandas(_solve_tile, _SOLUTION_SCHEMA),
            change_k=F.max("change_k"),
        )
        if (metrics["change_k"] or 0) <= tolerance_k:
            return cells.select(cell_geohash(), "temp_k", "hops")


def _initialize_temperatures(weather: DataFrame) -> DataFrame:
    """Initialize each cell to its observed mean, falling back to the mean of its region."""
    mean_k = F.sum(col("mean_c") * col("readings")) / F.sum("readings") + ZERO_C_IN_K
    observed = materialize(
        cell_days(weather).groupBy("cell").agg(mean_k.alias("observed_k"))
    )
    regions = observed.groupBy(DEFAULT_GRID.parent("cell", REGION_GRID).alias("sheet"))
    regions = regions.agg(avg("observed_k").alias("sheet_k"))
    width = DEFAULT_GRID.columns // REGION_GRID.columns
    height = DEFAULT_GRID.rows // REGION_GRID.rows
    for offset_col, size in (("across", width), ("up", height)):
        regions = regions.withColumn(
            offset_col, explode(sequence(lit(0), lit(size - 1)))
        )
    column = REGION_GRID.column("sheet") * width + col("across")
    row = REGION_GRID.row("sheet") * height + col("up")
    cells = regions.withColumn("cell", DEFAULT_GRID.at(column, row)).join(
        observed, "cell", "left"
    )
    return cells.select(
        "cell",
        isnotnull("observed_k").alias("observed"),
        coalesce("observed_k", "sheet_k").alias("temp_k"),
    )


def _explode_to_padded_tiles(cells: DataFrame) -> DataFrame:
    """Replicate each cell to every padded tile that covers it, with tile-local indices (x, y)."""
    cells = cells.select("cell", "observed", "temp_k")
    for axis, grid_index in (
        ("x", DEFAULT_GRID.column("cell")),
        ("y", DEFAULT_GRID.row("cell")),
    ):
        first_tile = floor((grid_index - HALO_CELLS) / TILE_CELLS)
        last_tile = floor((grid_index + HALO_CELLS) / TILE_CELLS)
        cells = cells.withColumn(
            f"tile_{axis}", explode(sequence(first_tile, last_tile))
        )
        cells = cells.withColumn(
            axis, grid_index - col(f"tile_{axis}") * TILE_CELLS + HALO_CELLS
        )
    return cells.withColumn(
        "tile_x", pmod("tile_x", lit(DEFAULT_GRID.columns // TILE_CELLS))
    )


def _solve_tile(cells: pd.DataFrame) -> pd.DataFrame:
    """Solve one padded tile and return the updated cells, excluding the halo."""
    indices = cells["x"].to_numpy(), cells["y"].to_numpy()
    in_domain, observed = np.zeros((2, _PADDED_TILE_CELLS, _PADDED_TILE_CELLS), bool)
    values = np.zeros((_PADDED_TILE_CELLS, _PADDED_TILE_CELLS))
    in_domain[indices], observed[indices], values[indices] = (
        True,
        cells["observed"],
        cells["temp_k"],
    )
    free_mask = np.pad((in_domain & ~observed)[1:-1, 1:-1], 1)

    solution = _solve_laplace(values, in_domain, free_mask)[indices]
    # The solution is final if the boundary contains no estimated values.
    is_provisional = (in_domain & ~observed & ~free_mask).any()
    result = cells[["cell", "observed"]].assign(
        temp_k=solution,
        hops=_compute_hop_distances(observed, in_domain)[indices],
        change_k=np.abs(solution - values[indices]) * is_provisional,
    )
    interior_bounds = (HALO_CELLS, HALO_CELLS + TILE_CELLS - 1)
    return result[
        cells["x"].between(*interior_bounds) & cells["y"].between(*interior_bounds)
    ]


def _solve_laplace(
    values: np.ndarray, in_domain: np.ndarray, free_mask: np.ndarray
) -> np.ndarray:
    """Use conjugate gradients to make each free cell the mean of its in-domain neighbours."""
    neighbour_counts = _sum_neighbours(in_domain.astype(float))

    def apply_laplacian(field: np.ndarray) -> np.ndarray:
        return (neighbour_counts * field - _sum_neighbours(field)) * free_mask

    direction = residual = -apply_laplacian(values)
    error = (residual**2).sum()
    while error > 1e-14:
        direction_laplacian = apply_laplacian(direction)
        step_size = error / (direction * direction_laplacian).sum()
        values = values + step_size * direction
        residual = residual - step_size * direction_laplacian
        error, previous_error = (residual**2).sum(), error
        direction = residual + error / previous_error * direction
    return values


def _compute_hop_distances(observed: np.ndarray, in_domain: np.ndarray) -> np.ndarray:
    hops = np.zeros(observed.shape, np.int32)
    visited = observed
    while (frontier := _sum_neighbours(visited) & in_domain & ~visited).any():
        hops[frontier] = hops.max() + 1
        visited = visited | frontier
    return hops


def _sum_neighbours(field: np.ndarray) -> np.ndarray:
    padded = np.pad(field, 1)
    return padded[:-2, 1:-1] + padded[2:, 1:-1] + padded[1:-1, :-2] + padded[1:-1, 2:]
