"""Forecast next-day temperature per cell as a learned correction to a persistence baseline."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_prepend,
    avg,
    col,
    explode,
    lag,
    lit,
    unix_date,
    when,
)

from lodgeclime.functions.geohash import DEFAULT_GRID
from lodgeclime.models.linear import fit_ridge
from lodgeclime.sources.scratch import materialize
from lodgeclime.weather.readings import cell_day_medians, cell_geohash

BASELINE_WINDOW_DAYS = 28
RIDGE_PENALTY = 100.0

_FEATURES = ["last_change", "earlier_change", "above_normal", "regional_change"]


def forecast_next_day(weather: DataFrame, test_from: datetime.date) -> DataFrame:
    """Train on dates before `test_from` and forecast the remaining daily medians one day ahead.

    Trends tend to persist and are best measured across neighbouring cells, where sensor noise
    averages out. Deviations from the recent mean tend to revert.
    """
    examples = materialize(_build_examples(cell_day_medians(weather)))
    is_test = col("reading_date") >= lit(test_from)
    change = col("actual_c") - col("previous_c")
    forecast = col("previous_c") + fit_ridge(
        examples.where(~is_test), _FEATURES, change, RIDGE_PENALTY
    )
    return examples.where(is_test).select(
        cell_geohash(),
        "reading_date",
        "actual_c",
        "previous_c",
        forecast.alias("forecast_c"),
    )


def _build_examples(medians: DataFrame) -> DataFrame:
    """Build features from past data only, for cell-days with values on the previous three days."""
    day = col("day")
    cell_window = Window.partitionBy("cell").orderBy(day)
    lag_1, lag_2, lag_3 = (
        lag("median_c", days).over(cell_window) for days in (1, 2, 3)
    )
    rolling_mean = avg("median_c").over(
        cell_window.rangeBetween(-BASELINE_WINDOW_DAYS, -1)
    )
    series = medians.withColumn("day", unix_date("reading_date")).withColumns(
        {
            "actual_c": col("median_c"),
            "previous_c": when(lag(day).over(cell_window) == day - 1, lag_1),
            "has_history": lag(day, 3).over(cell_window) == day - 3,
            "last_change": lag_1 - lag_2,
            "earlier_change": lag_2 - lag_3,
            "above_normal": lag_1 - rolling_mean,
        }
    )
    neighbourhood_cell = explode(
        array_prepend(DEFAULT_GRID.neighbours("cell"), col("cell"))
    ).alias("cell")
    change = (col("actual_c") - col("previous_c")).alias("change")
    regional_changes = series.select(
        neighbourhood_cell, (day + 1).alias("day"), change
    ).groupBy("cell", "day")
    regional_changes = regional_changes.agg(avg("change").alias("regional_change"))
    examples = series.where("has_history").join(regional_changes, ["cell", "day"])
    return examples.select("cell", "reading_date", "actual_c", "previous_c", *_FEATURES)
