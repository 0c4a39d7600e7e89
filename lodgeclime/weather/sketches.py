"""Approximate aggregates using fixed-size sketches that can be merged across tasks and days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from lodgeclime.functions.dates import year_month
from lodgeclime.functions.geohash import GeohashGrid
from lodgeclime.weather.readings import (
    STATION_KEY,
    cell_geohash,
    aggregate_daily_readings,
    get_valid_readings,
)

AREA_GRID = GeohashGrid(2)
# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_SUMMARY_SCHEMA = "area string, reading_date date, readings long, stations binary"


def save_station_summaries(weather: DataFrame, path: str) -> None:
    """Write the reading count and a HyperLogLog sketch of the stations for each area and date."""
    summaries = aggregate_daily_readings(
        weather,
        AREA_GRID.cell(*STATION_KEY).alias("area"),
        count("*").alias("readings"),
        hll_sketch_agg(xxhash64(*STATION_KEY), HLL_PRECISION).alias("stations"),
    )
    summaries.withColumn("area", AREA_GRID.name("area")).write.mode(
        "overwrite"
    ).parquet(path)


def estimate_distinct_stations(spark: SparkSession, summary_path: str) -> DataFrame:
    """Roll up summaries into reading and estimated station counts per area and month, plus 'all'."""
    summaries = spark.read.schema(_SUMMARY_SCHEMA).parquet(summary_path)
    period = explode(array(year_month("reading_date"), lit("all")))
    by_area_period = summaries.withColumn("year_month", period).groupBy(
        "area", "year_month"
    )
    return by_area_period.agg(
        F.sum("readings").alias("readings"),
        hll_sketch_estimate(hll_union_agg("stations")).alias("stations"),
    )


def estimate_temperature_quantiles(weather: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles for each cell."""
    probabilities = {"p05_c": 0.05, "p50_c": 0.5, "p95_c": 0.95}
    estimates = percentile_approx(
        "avg_tmpr_c", list(probabilities.values()), QUANTILE_ACCURACY
    )
    cells = get_valid_readings(weather).groupBy("cell")
    cells = cells.agg(count("*").alias("readings"), estimates.alias("estimates"))
    quantiles = [
        col("estimates")[i].alias(name) for i, name in enumerate(probabilities)
    ]
    return cells.select(cell_geohash(), "readings", *quantiles)
