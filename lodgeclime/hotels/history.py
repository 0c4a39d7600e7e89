"""Track each hotel's geohash cell over time as validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lodgeclime.functions.geohash import DEFAULT_GRID
from lodgeclime.functions.sphere import is_valid_position
from lodgeclime.hotels.coordinates import assign_hotel_cells
from lodgeclime.operators.picks import get_latest_records
from lodgeclime.operators.sequences import KeyedSequences
from lodgeclime.schemas import COORDINATE_COLUMNS

# Sentinel cell for a hotel that is deleted or has no valid position.
_NO_CELL = -1


def build_cell_history(hotels: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per continuous interval that an id was in a `cell`, numbered by `stay_no`.

    `valid_from` is inclusive, and null if the interval starts with the initial snapshot.
    `valid_to` is exclusive, and null if the interval is still open.
    """
    has_location = (col("op") != "delete") & is_valid_position(*COORDINATE_COLUMNS)
    new_cell = (
        when(has_location, DEFAULT_GRID.cell(*COORDINATE_COLUMNS))
        .otherwise(_NO_CELL)
        .alias("cell")
    )
    events = changes.select(
        "id", col("changed_at").alias("valid_from"), "change_id", new_cell
    )
    deduplicated = get_latest_records(events, ["id", "valid_from"], "change_id").drop(
        "change_id"
    )
    initial_cells = assign_hotel_cells(hotels).select("id", "cell")
    timeline = KeyedSequences.of(
        deduplicated.unionByName(initial_cells, True), ["id"], ["valid_from"]
    )

    cell = col("cell")
    transitions = timeline.look_back(nearest={"previous": cell}).where(
        ~cell.eqNullSafe(col("previous"))
    )
    transitions = KeyedSequences.of(
        transitions.rows.drop("previous"), ["id"], ["valid_from"]
    )
    intervals = transitions.look_back(count={"earlier_stays": cell != _NO_CELL})
    intervals = intervals.look_ahead(nearest={"valid_to": col("valid_from")}).where(
        cell != _NO_CELL
    )
    stay_no = (col("earlier_stays") + 1).cast("int").alias("stay_no")
    return intervals.rows.select("id", stay_no, "cell", "valid_from", "valid_to")


def save_cell_history(hotels: DataFrame, changes: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with the `build_cell_history` output, using geohash strings, and read it back."""
    history = build_cell_history(hotels, changes).select(
        "id",
        "stay_no",
        DEFAULT_GRID.name("cell").alias("geohash"),
        "valid_from",
        "valid_to",
    )
    history.write.mode("overwrite").parquet(path)
    return history.sparkSession.read.schema(history.schema).parquet(path)
