"""Test spatial jobs on skewed input and check temperature diffusion against a direct solution."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lodgeclime import schemas
from lodgeclime.functions.geohash import DEFAULT_GRID, geohash
from lodgeclime.spatial.diffusion import diffuse_temperatures
from lodgeclime.spatial.districts import cluster_hotels_by_density
from lodgeclime.spatial.neighbours import find_nearest_hotels, find_nearest_station
from tests.support import assert_same_rows, hotel, make_reading, to_sorted_tuples

CELL_WIDTH = 360 / DEFAULT_GRID.columns
CELL_HEIGHT = 180 / DEFAULT_GRID.rows


def centre(column, row):
    return (row + 0.5) * CELL_HEIGHT - 90, (column + 0.5) * CELL_WIDTH - 180


def reference_diffusion(observed):
    """Return each cell's temperature (from a dense linear solve) and hops to the nearest observation."""
    parent_cells = {(column // 4, row // 8) for column, row in observed}
    cells = [
        (4 * x + i, 8 * y + j)
        for x, y in parent_cells
        for i, j in product(range(4), range(8))
    ]
    index = {cell: position for position, cell in enumerate(cells)}
    adjacency = np.zeros((len(cells), len(cells)))
    for (column, row), (dx, dy) in product(cells, [(1, 0), (-1, 0), (0, 1), (0, -1)]):
        if (neighbour := ((column + dx) % DEFAULT_GRID.columns, row + dy)) in index:
            adjacency[index[column, row], index[neighbour]] = 1
    visited = np.array([cell in observed for cell in cells])
    coefficients = np.where(
        visited[:, None], np.eye(len(cells)), np.diag(adjacency.sum(axis=1)) - adjacency
    )
    celsius = np.linalg.solve(coefficients, [observed.get(cell, 0) for cell in cells])
    hops = np.zeros(len(cells), int)
    while not visited.all():
        hops += ~visited
        visited = visited | (adjacency @ visited > 0)
    return [
        (*centre(*cell), c + 273.15, n)
        for cell, c, n in zip(cells, celsius, hops.tolist())
    ]


def test_diffusion_matches_direct_solution_across_tiles_and_antimeridian(frame):
    rng = random.Random(2)
    parent_cells = [
        (x % 256, y) for x in range(-15, 15) for y in (70, 71, 72) if rng.random() < 0.8
    ]
    observed = {
        (4 * x + rng.randrange(4), 8 * y + rng.randrange(8)): rng.uniform(-30, 30)
        for x, y in [*parent_cells, (100, 127)]
    }
    weather = [
        make_reading(*centre(*cell), celsius) for cell, celsius in observed.items()
    ]
    expected = frame(
        reference_diffusion(observed), "lat double, lng double, temp_k double, hops int"
    )
    assert_same_rows(
        diffuse_temperatures(frame(weather, schemas.WEATHER)),
        expected.select(geohash("lat", "lng"), "temp_k", "hops"),
        tolerance=0.005,
    )


@pytest.fixture
def one_building(spark):
    """Return enough hotels with identical coordinates to make pairwise comparison infeasible."""
    return spark.range(200_000).withColumns(
        {"latitude": lit(46.0), "longitude": lit(7.0)}
    )


def test_nearest_hotels_breaks_ties_by_lowest_id(one_building):
    neighbour_counts = (
        find_nearest_hotels(one_building, k=2)
        .groupBy("neighbour_no", "neighbour_id")
        .count()
    )
    assert to_sorted_tuples(neighbour_counts) == [
        (1, 0, 199_999),
        (1, 1, 1),
        (2, 1, 199_998),
        (2, 2, 2),
    ]


def test_colocated_hotels_form_single_cluster(one_building):
    cluster_sizes = (
        cluster_hotels_by_density(one_building).groupBy("kind", "district_id").count()
    )
    assert to_sorted_tuples(cluster_sizes) == [("core", 0, 200_000)]


def test_nearest_station_keeps_hotels_when_no_station_exists(frame):
    hotels = frame([hotel(1, 5.0, 5.0)], schemas.HOTELS)
    weather = frame([make_reading(5.0, 5.0, None)], schemas.WEATHER)
    assert to_sorted_tuples(find_nearest_station(hotels, weather)) == [
        (1, None, None, None, None)
    ]
