"""Validate weather readings, quarantine invalid rows, and repair them where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnan,
    isnotnull,
    regexp_replace,
    struct,
    substring,
    when,
)

from lodgeclime.functions.dates import parse_iso_date
from lodgeclime.functions.sphere import is_valid_position
from lodgeclime.schemas import DAY_COLUMNS
from lodgeclime.sources import day_folders
from lodgeclime.weather.readings import (
    COLDEST_C,
    HOTTEST_C,
    STATION_KEY,
    is_plausible_temperature,
)

UNIT_TOLERANCE_C = 0.2
# Regex rewrites to yyyy-MM-dd for date formats whose day and month are unambiguous.
DATE_FORMAT_REWRITES = {
    r"^(\d{4})/(\d\d)/(\d\d)$": "$1-$2-$3",
    r"^(\d\d)\.(\d\d)\.(\d{4})$": "$3-$2-$1",
    r"^(\d{4}-\d\d-\d\d)[ T]\d\d:\d\d:\d\d$": "$1",
}


def rejection_reason() -> Column:
    """Return the first failed check (position, date, temperature, units or folder), or null."""
    unit_diff = F.abs(_fahrenheit_to_celsius() - col("avg_tmpr_c"))
    partition_matches_date = struct(*DAY_COLUMNS) == struct(
        *_extract_date_parts("wthr_date").values()
    )
    return (
        when(~is_valid_position(*STATION_KEY), "position")
        .when(parse_iso_date("wthr_date").isNull(), "date")
        .when(~is_plausible_temperature(), "temperature")
        .when(isnan("avg_tmpr_f") | (unit_diff > UNIT_TOLERANCE_C), "units")
        .when(~partition_matches_date, "folder")
    )


def get_rejected_readings(weather: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with a `reason` column."""
    return weather.withColumn("reason", rejection_reason()).where(isnotnull("reason"))


def save_with_quarantine(
    weather: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid rows partitioned by day; quarantine and return the rest with their `reason`.

    Enriching only the accepted rows prevents an invalid row from being a cell's daily reading.
    """
    spark = weather.sparkSession
    day_folders.write_day_partitions(
        weather.where(rejection_reason().isNull()), accepted_path
    )
    rejected = get_rejected_readings(weather)
    rejected.write.mode("overwrite").parquet(quarantine_path)

    accepted = day_folders.read_weather(spark, accepted_path)
    quarantined = spark.read.schema(rejected.schema).parquet(quarantine_path)
    missing_count = weather.count() - accepted.count() - quarantined.count()
    if missing_count:
        raise RuntimeError(
            f"{missing_count} weather rows were neither accepted nor rejected"
        )
    return quarantined


def repair(quarantined: DataFrame) -> DataFrame:
    """Repair rejected rows using their other columns; `still_wrong` is null on success.

    Dates are normalised to ISO format and the partition columns are derived from them. A Celsius
    value that is missing, implausible or equal to the Fahrenheit value is converted from Fahrenheit.
    """
    normalised_date = col("wthr_date")
    for pattern, replacement in DATE_FORMAT_REWRITES.items():
        normalised_date = regexp_replace(normalised_date, pattern, replacement)
    with_date = quarantined.withColumn("_date", normalised_date)
    is_valid_date = parse_iso_date("_date").isNotNull()
    date_columns = {"wthr_date": col("_date")} | _extract_date_parts("_date")
    date_updates = {
        name: when(is_valid_date, value).otherwise(col(name))
        for name, value in date_columns.items()
    }

    celsius = col("avg_tmpr_c")
    converted = _fahrenheit_to_celsius()
    needs_conversion = ~is_plausible_temperature() | (celsius == col("avg_tmpr_f"))
    repaired_celsius = when(
        needs_conversion & converted.between(COLDEST_C, HOTTEST_C),
        F.round(converted, 1),
    )
    repaired = with_date.withColumns(
        date_updates | {"avg_tmpr_c": repaired_celsius.otherwise(celsius)}
    )
    return repaired.drop("_date").withColumn("still_wrong", rejection_reason())


def _fahrenheit_to_celsius() -> Column:
    return (col("avg_tmpr_f") - 32) / 1.8


def _extract_date_parts(date_column: str) -> dict[str, Column]:
    spans = {"year": (1, 4), "month": (6, 2), "day": (9, 2)}
    return {
        name: substring(date_column, *span).try_cast("int")
        for name, span in spans.items()
    }
