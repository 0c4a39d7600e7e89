"""Temperature time series per cell. Window functions run on daily aggregates, not raw readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from lodgeclime.weather.readings import cell_day_medians, cell_days, cell_geohash


def fill_gaps(weather: DataFrame) -> DataFrame:
    """Return daily means over each cell's date range, linearly interpolating missing dates.

    `gap_days` is the length of the gap containing the date, or 0 for an observed date.
    """
    cell_window = Window.partitionBy("cell").orderBy("reading_date")
    days_to_next = datediff(lead("reading_date").over(cell_window), "reading_date")
    segments = cell_days(weather).withColumns(
        {
            "length": coalesce(days_to_next, lit(1)),
            "rise_c": coalesce(
                lead("mean_c").over(cell_window) - col("mean_c"), lit(0.0)
            ),
        }
    )
    offset, length = col("offset"), col("length")
    return segments.withColumn("offset", explode(sequence(lit(0), length - 1))).select(
        cell_geohash(),
        date_add("reading_date", offset).alias("reading_date"),
        (col("mean_c") + col("rise_c") * offset / length).alias("mean_c"),
        when(offset == 0, 0).otherwise(length - 1).alias("gap_days"),
    )


def compute_anomalies(
    weather: DataFrame, lookback_days: int = 14, min_days: int = 7
) -> DataFrame:
    """Compare each daily median with the mean of the cell's medians over the prior `lookback_days`."""
    baseline_window = (
        Window.partitionBy("cell")
        .orderBy("day_number")
        .rangeBetween(-lookback_days, -1)
    )
    daily_medians = cell_day_medians(weather).withColumn(
        "day_number", unix_date("reading_date")
    )
    daily_medians = daily_medians.withColumns(
        {
            "baseline_days": count("*").over(baseline_window).cast("int"),
            "baseline_c": avg("median_c").over(baseline_window),
            "spread_c": stddev_samp("median_c").over(baseline_window),
        }
    )
    baseline = when(col("baseline_days") >= min_days, col("baseline_c"))
    anomaly = col("median_c") - baseline
    return daily_medians.select(
        cell_geohash(),
        "reading_date",
        "median_c",
        "baseline_days",
        baseline.alias("baseline_c"),
        anomaly.alias("anomaly_c"),
        try_divide(anomaly, "spread_c").alias("z_score"),
    )
