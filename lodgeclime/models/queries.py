"""Queries that train and apply the models on the input tables in `sf_dir`."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from lodgeclime.models import forecast, kriging, trust, unobserved, zones
from lodgeclime.sources.tables import read_table, read_tables


def climate_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster cells into five zones by temperature mean and variability.

    This allows hotels in similar climates to be compared regardless of location.
    """
    return zones.climate_zones(read_table(spark, sf_dir, "weather"))


def next_day_temperature_forecast(
    spark: SparkSession,
    sf_dir: str,
    test_from: datetime.date = datetime.date(2024, 2, 1),
) -> DataFrame:
    """Return next-day forecasts per cell for dates after the training period.

    Each row includes the actual and previous values so that forecast skill can be measured.
    """
    return forecast.forecast_next_day(read_table(spark, sf_dir, "weather"), test_from)


def unobserved_cell_temperature_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily temperatures for holdout cells.

    The holdout errors indicate the accuracy to expect in cells that have no station.
    """
    return unobserved.estimate_holdout_cells(read_table(spark, sf_dir, "weather"))


def geocode_trust_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each geocoder answer by its probability of being correct.

    Positions with the lowest scores should be manually reviewed first.
    """
    return trust.score_answers(
        *read_tables(spark, sf_dir, "hotels", "geocoder_replies")
    )


def hotel_temperature_with_uncertainty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each hotel's daily temperature with a 90% prediction interval.

    Every hotel with valid coordinates gets an estimate; the interval reflects station coverage.
    """
    return kriging.estimate_temperature_with_uncertainty(
        *read_tables(spark, sf_dir, "hotels", "weather")
    )
