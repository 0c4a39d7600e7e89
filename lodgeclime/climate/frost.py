"""Detect per-hotel frost spells and spatiotemporal frost events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    shiftleft,
    struct,
)

from lodgeclime.functions.geohash import DEFAULT_GRID
from lodgeclime.hotels.coordinates import count_hotels_per_cell, assign_hotel_cells
from lodgeclime.operators.components import connected_components
from lodgeclime.operators.joins import salted_join
from lodgeclime.operators.sequences import consecutive_days_run_id
from lodgeclime.sources.scratch import materialize
from lodgeclime.weather.readings import CELL_DATE_KEY, cell_day_medians, cell_days


def find_hotel_frost_spells(
    hotels: DataFrame, weather: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find each hotel's runs of at least `min_days` consecutive days with a cell median below 0."""
    frost_days = cell_day_medians(weather).where(col("median_c") < 0)
    runs = frost_days.withColumn(
        "run", consecutive_days_run_id(["cell"], "reading_date")
    ).groupBy("cell", "run")
    coldest_day = F.min(struct("median_c", "reading_date"))
    spells = runs.agg(
        F.min("reading_date").alias("first_date"),
        F.max("reading_date").alias("last_date"),
        count("*").cast("int").alias("days"),
        coldest_day["median_c"].alias("coldest_c"),
        coldest_day["reading_date"].alias("coldest_date"),
    )
    spells = spells.where(col("days") >= min_days).drop("run")
    return salted_join(
        assign_hotel_cells(hotels).select("id", "cell"), spells, ["cell"]
    ).drop("cell")


def events(weather: DataFrame, hotels: DataFrame) -> DataFrame:
    """Group frost cell-days into connected components and count the hotels affected by each.

    A cell-day counts as frost if at least half its readings are below zero. Cell-days are connected
    if they are consecutive days in the same cell, or the same day in cells that share an edge.
    """
    daily_stats = cell_days(
        weather, count_if(col("avg_tmpr_c") < 0).alias("below_zero")
    )
    frost_days = daily_stats.where(2 * col("below_zero") >= col("readings"))
    # Consecutive days in a cell are always connected, so collapse each run into one graph node.
    run_id = consecutive_days_run_id(["cell"], "reading_date")
    node_id = (shiftleft("cell", 32) + run_id).alias("node")
    frost_days = materialize(frost_days.select(*CELL_DATE_KEY, "min_c", node_id))

    adjacent_cell = explode(
        array(DEFAULT_GRID.step("cell", 1, 0), DEFAULT_GRID.step("cell", 0, 1))
    )
    neighbours = frost_days.select(
        col("node").alias("a"), adjacent_cell.alias("cell"), "reading_date"
    )
    edges = (
        neighbours.join(frost_days, CELL_DATE_KEY)
        .select("a", col("node").alias("b"))
        .distinct()
    )
    labelled_days = frost_days.join(connected_components(edges), "node", "left")

    event_cells = labelled_days.groupBy(
        coalesce("component", "node").alias("event"), "cell"
    ).agg(
        F.min("reading_date").alias("first_date"),
        F.max("reading_date").alias("last_date"),
        count("*").alias("days"),
        F.min("min_c").alias("min_c"),
    )
    origin = F.min(struct("first_date", DEFAULT_GRID.name("cell").alias("first_cell")))
    by_event = event_cells.join(count_hotels_per_cell(hotels), "cell", "left").groupBy(
        "event"
    )
    return by_event.agg(
        origin["first_date"].alias("first_date"),
        origin["first_cell"].alias("first_cell"),
        F.max("last_date").alias("last_date"),
        count("*").alias("cells"),
        F.sum("days").alias("cell_days"),
        F.min("min_c").alias("coldest_c"),
        coalesce(F.sum("hotels"), lit(0)).alias("hotels"),
    ).drop("event")
