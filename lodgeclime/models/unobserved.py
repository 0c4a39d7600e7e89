"""Estimate daily temperature in cells without a station as a learned correction to the area mean."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    right,
    sequence,
    try_divide,
    when,
)

from lodgeclime.functions.geohash import DEFAULT_GRID, GeohashGrid
from lodgeclime.models.linear import fit_ridge
from lodgeclime.sources.scratch import materialize
from lodgeclime.weather.readings import CELL_DATE_KEY, cell_day_medians, cell_geohash

AREA_GRID = GeohashGrid(2)
# Geohash suffixes of the holdout set: one cell in eight, evenly distributed.
HOLDOUT_SUFFIXES = "07es"
# Neighbourhood radius in cells: (east-west, north-south).
NEIGHBOURHOOD_RADII = (2, 3)
RIDGE_PENALTY = 1000.0

_FEATURES = ["adjacent_gap", "nearby_gap", "poleward_of_area", "poleward_of_nearby"]


def estimate_holdout_cells(
    weather: DataFrame, holdout_suffixes: str = HOLDOUT_SUFFIXES
) -> DataFrame:
    """Return estimates for holdout cells, with the actual value and the area mean (`baseline_c`).

    The model is trained on leave-one-out estimates of the training cells. To avoid leakage, a
    cell's features never use its own temperature or that of any holdout cell.
    """
    is_holdout = right(DEFAULT_GRID.name("cell"), lit(1)).isin(*holdout_suffixes)
    medians = cell_day_medians(weather)
    medians = medians.withColumns(
        {"withheld": is_holdout, "poleward": _rows_from_equator("cell")}
    )
    examples = materialize(_build_examples(medians))
    residual = col("median_c") - col("baseline_c")
    correction = fit_ridge(
        examples.where(~col("withheld")), _FEATURES, residual, RIDGE_PENALTY
    )
    return examples.where("withheld").select(
        cell_geohash(),
        "reading_date",
        col("median_c").alias("actual_c"),
        "baseline_c",
        (col("baseline_c") + correction).alias("estimate_c"),
    )


def _build_examples(medians: DataFrame) -> DataFrame:
    # An area has 1024 cells, which bounds the size of each window partition.
    area_window = Window.partitionBy(
        DEFAULT_GRID.parent("cell", AREA_GRID), "reading_date"
    )
    is_training = (~col("withheld")).cast("int")

    def leave_one_out_mean(column: str) -> Column:
        value = col(column) * is_training
        return try_divide(
            F.sum(value).over(area_window) - value,
            F.sum(is_training).over(area_window) - is_training,
        )

    with_baseline = medians.withColumns(
        {
            "baseline_c": leave_one_out_mean("median_c"),
            "area_poleward": leave_one_out_mean("poleward"),
        }
    )
    joined = with_baseline.where(isnotnull("baseline_c")).join(
        _compute_neighbour_means(medians), CELL_DATE_KEY, "left"
    )
    features = {
        "adjacent_gap": col("adjacent_c") - col("baseline_c"),
        "nearby_gap": col("nearby_c") - col("baseline_c"),
        "poleward_of_area": col("poleward") - col("area_poleward"),
        "poleward_of_nearby": col("poleward") - col("nearby_poleward"),
    }
    examples = joined.withColumns(features).fillna(0.0, _FEATURES)
    return examples.select(
        *CELL_DATE_KEY, "withheld", "median_c", "baseline_c", *_FEATURES
    )


def _compute_neighbour_means(medians: DataFrame) -> DataFrame:
    """Compute adjacent and inverse-distance-weighted means of nearby training cells per cell-day."""
    expanded = medians.where(~col("withheld"))
    for name, radius in zip(("east", "north"), NEIGHBOURHOOD_RADII):
        expanded = expanded.withColumn(
            name, explode(sequence(lit(-radius), lit(radius)))
        )
    east, north = col("east"), col("north")
    # At mid-latitudes a cell is about 1.5 times as wide as it is tall.
    weight = 1 / ((1.5 * east) ** 2 + north**2)
    is_adjacent = greatest(F.abs(east), F.abs(north)) == 1
    neighbours = expanded.where((east != 0) | (north != 0))
    return neighbours.groupBy(
        DEFAULT_GRID.step("cell", east, north).alias("cell"), "reading_date"
    ).agg(
        avg(when(is_adjacent, col("median_c"))).alias("adjacent_c"),
        (F.sum(weight * col("median_c")) / F.sum(weight)).alias("nearby_c"),
        (F.sum(weight * col("poleward")) / F.sum(weight)).alias("nearby_poleward"),
    )


def _rows_from_equator(cell: str) -> Column:
    """Return a cell's distance from the equator in grid rows."""
    return F.abs(DEFAULT_GRID.row(cell) - (DEFAULT_GRID.rows - 1) / 2)
