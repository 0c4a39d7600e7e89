"""Tests for geohash arithmetic against a reference bisection implementation."""

import math
import random

import pytest
from pyspark.sql.functions import array_join, col, sort_array, transform

from lodgeclime.functions.geohash import ALPHABET, MAX_LENGTH, GeohashGrid, geohash
from tests.support import NAN, assert_same_rows, to_sorted_tuples

POSITIONS_SCHEMA = "lat double, lng double"


def reference_geohash(lat, lng, length):
    intervals, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for bit_index in range(5 * length):
        interval = intervals[bit_index % 2]
        value = (lng, lat)[bit_index % 2]
        midpoint = sum(interval) / 2
        interval[value <= midpoint] = midpoint
        bits += "01"[value > midpoint]
    return "".join(
        ALPHABET[int(bits[start : start + 5], 2)] for start in range(0, len(bits), 5)
    )


def generate_boundary_coordinates(rng, span, count):
    for _ in range(count):
        num_intervals = 2 ** rng.randint(1, 30)
        boundary = span * rng.randint(0, num_intervals) / num_intervals - span / 2
        adjacent_floats = [
            math.nextafter(boundary, direction) for direction in (-math.inf, math.inf)
        ]
        yield from [boundary, *adjacent_floats] if boundary else [0.0, -1e-300, 1e-300]


def test_geohash_encodes_known_positions(frame):
    expected = [
        (57.64911, 10.40744, "u4pr"),
        (-33.8568, 151.2153, "r3gx"),
        (0.0, 0.0, "7zzz"),
        (-90.0, -180.0, "0000"),
        (90.0, 180.0, "zzzz"),
        (1e300, math.inf, "zzzz"),
        (-95.0, -math.inf, "0000"),
        (None, 1.0, None),
        (1.0, NAN, None),
    ]
    positions_df = frame([row[:2] for row in expected], POSITIONS_SCHEMA)
    assert_same_rows(
        positions_df.withColumn("geohash", geohash("lat", "lng")), expected
    )


def test_geohash_matches_reference_at_every_length_including_boundaries(frame):
    rng = random.Random(1)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(1000)]
    points += zip(
        generate_boundary_coordinates(rng, 180, 1000),
        generate_boundary_coordinates(rng, 360, 1000),
    )
    lengths = range(1, MAX_LENGTH + 1)
    columns = [
        geohash("lat", "lng", length).alias(f"length_{length}") for length in lengths
    ]
    full_hashes = [reference_geohash(*point, MAX_LENGTH) for point in points]
    expected = [
        tuple(full_hash[:length] for length in lengths) for full_hash in full_hashes
    ]
    assert_same_rows(
        frame(points, POSITIONS_SCHEMA).repartition(2).select(columns), expected
    )


@pytest.mark.parametrize("length", [1, 4, 7])
def test_cell_contains_its_points_and_centre(frame, length):
    rng = random.Random(length)
    grid = GeohashGrid(length)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)]
    cells_df = frame(points, POSITIONS_SCHEMA).withColumn(
        "cell", grid.cell("lat", "lng")
    )
    south, north, west, east = grid.bounds("cell")
    is_contained = (
        col("lat").between(south, north)
        & col("lng").between(west, east)
        & (grid.cell(*grid.centre("cell")) == col("cell"))
        & (
            GeohashGrid(9).parent(GeohashGrid(9).cell("lat", "lng"), grid)
            == col("cell")
        )
    )
    assert cells_df.where(is_contained).count() == len(points)


def test_neighbours_wrap_at_antimeridian_but_not_at_pole(frame):
    grid = GeohashGrid(1)
    cells_df = frame([(89.0, 179.0), (1.0, 1.0)], POSITIONS_SCHEMA).select(
        grid.cell("lat", "lng").alias("c")
    )
    neighbour_hashes = array_join(
        sort_array(transform(grid.neighbours("c"), grid.name)), ""
    )
    assert to_sorted_tuples(cells_df.select(grid.name("c"), neighbour_hashes)) == [
        ("s", "7egkmtuv"),
        ("z", "8bwxy"),
    ]


@pytest.mark.parametrize("length", [0, 13])
def test_rejects_out_of_range_geohash_length(length):
    with pytest.raises(ValueError, match="geohash length"):
        GeohashGrid(length)
