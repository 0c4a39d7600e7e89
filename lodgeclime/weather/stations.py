"""Station health checks based on each station's history and the other stations in its cell."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    datediff,
    greatest,
    lag,
    lit,
    sqrt,
    var_pop,
)

from lodgeclime.operators.joins import materialized_join
from lodgeclime.operators.ranks import MEDIAN, get_values_at_ranks
from lodgeclime.operators.sequences import consecutive_days_run_id
from lodgeclime.weather.readings import (
    CELL_DATE_KEY,
    STATION_KEY,
    STATION_DATE_KEY,
    STEP_C,
    cell_geohash,
    station_day_medians,
    get_valid_readings,
)

# The variance of the other stations' daily mean must exceed this to fit a regression line.
MIN_VARIANCE = 0.01


def find_outliers(
    weather: DataFrame, max_deviation_c: float = 6, min_stations: int = 5
) -> DataFrame:
    """Return station-days that deviate too far from the cell median, weighting stations equally."""
    station_days = station_day_medians(weather)
    cell_medians = get_values_at_ranks(
        station_days, CELL_DATE_KEY, "station_c", {"cell_c": MEDIAN}, STEP_C
    )
    cell_medians = cell_medians.where(col("n") >= min_stations).withColumnRenamed(
        "n", "stations"
    )
    deviation = col("station_c") - col("cell_c")
    # Rounding is slow, so first filter out rows that are clearly below the threshold.
    candidates = materialized_join(station_days, cell_medians, CELL_DATE_KEY).where(
        F.abs(deviation) > max_deviation_c - STEP_C
    )
    return candidates.select(
        *STATION_DATE_KEY,
        cell_geohash(),
        "stations",
        "station_c",
        "cell_c",
        F.round(deviation, 1).alias("deviation_c"),
    ).where(F.abs("deviation_c") > max_deviation_c)


def find_stuck_runs(weather: DataFrame, min_days: int = 5) -> DataFrame:
    """Return runs of consecutive dates on which a station reported a constant value, `stuck_c`."""
    station_days = get_valid_readings(weather).groupBy(*STATION_DATE_KEY)
    station_days = station_days.agg(
        F.min("avg_tmpr_c").alias("stuck_c"), F.max("avg_tmpr_c").alias("highest_c")
    )
    constant_days = station_days.where(col("stuck_c") == col("highest_c"))
    run_key = [*STATION_KEY, "stuck_c"]
    date = col("reading_date")
    lagged_date = lag(date, min_days - 1).over(
        Window.partitionBy(*run_key).orderBy(date)
    )
    runs = constant_days.withColumns(
        {"run": consecutive_days_run_id(run_key, "reading_date"), "since": lagged_date}
    )
    # Nearly all runs last one day, so aggregate only dates that end `min_days` consecutive days.
    long_runs = runs.where(datediff(date, "since") == min_days - 1).groupBy(
        *run_key, "run"
    )
    date_ranges = long_runs.agg(
        F.min("since").alias("first_date"), F.max(date).alias("last_date")
    )
    run_length = (datediff("last_date", "first_date") + 1).alias("days")
    return date_ranges.select(
        *STATION_KEY, "first_date", "last_date", run_length, "stuck_c"
    )


def calibration(
    weather: DataFrame, min_days: int = 14, min_others: int = 2
) -> DataFrame:
    """Regress each station's daily median on the mean of its cell's other stations (least squares).

    The leave-one-out mean uses the cell total minus the station's own value, avoiding a self-join.
    """
    station_days = station_day_medians(weather)
    cell_totals = station_days.groupBy(*CELL_DATE_KEY).agg(
        F.sum("station_c").alias("total_c"), (count("*") - 1).alias("others")
    )
    y, x = col("station_c"), col("others_c")
    joined = materialized_join(
        station_days, cell_totals.where(col("others") >= min_others), CELL_DATE_KEY
    )
    joined = joined.withColumn("others_c", (col("total_c") - y) / col("others"))
    # Fitting the small difference y - x keeps the residuals numerically accurate for close fits.
    moments = joined.groupBy(*STATION_KEY).agg(
        count("*").cast("int").alias("days"),
        avg(x).alias("mean_x"),
        var_pop(x).alias("variance_x"),
        avg(y - x).alias("bias_c"),
        var_pop(y - x).alias("variance_gap"),
        covar_pop(x, y - x).alias("covariance"),
    )
    slope_delta = col("covariance") / col("variance_x")
    residual_variance = greatest(
        col("variance_gap") - slope_delta * col("covariance"), lit(0.0)
    )
    return moments.where(
        (col("days") >= min_days) & (col("variance_x") > MIN_VARIANCE)
    ).select(
        *STATION_KEY,
        "days",
        (1 + slope_delta).alias("slope"),
        (col("bias_c") - slope_delta * col("mean_x")).alias("intercept"),
        sqrt(residual_variance).alias("rmse"),
        "bias_c",
    )
