"""Acceptance checks for the enrichment job. Failed checks are logged and do not stop the run."""

import logging
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    isnan,
    isnull,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from lodgeclime.functions.dates import parse_iso_date
from lodgeclime.functions.geohash import DEFAULT_GRID, DEFAULT_LENGTH
from lodgeclime.geocoding.geocoders import Geocoder
from lodgeclime.geocoding.lookup import geocode_and_fill
from lodgeclime.hotels.coordinates import is_missing_coordinate
from lodgeclime.operators.joins import materialized_join
from lodgeclime.plans import enrichment
from lodgeclime.sources import day_folders, folders
from lodgeclime.sources.scratch import materialize_with_metrics
from lodgeclime.weather.readings import (
    CELL_DATE_KEY,
    cell_day_medians,
    is_plausible_temperature,
)

logger = logging.getLogger(__name__)


def run_with_checks(
    hotels: DataFrame,
    weather: DataFrame,
    geocoder: Geocoder,
    output: str,
    *,
    length: int = DEFAULT_LENGTH,
    keep_other_days: bool = False,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Run the job and return a one-row summary of input, intermediate and saved row counts.

    See `enrichment.save_enriched` for the options.
    """
    spark = hotels.sparkSession
    if keep_other_days:
        enrichment.validate_geohash_length(spark, output, length)
    flagged = hotels.withColumn("lacked", is_missing_coordinate())
    geocoded, hotel_counts = materialize_with_metrics(
        enrichment.geohash_hotels(geocode_and_fill(flagged, geocoder), length),
        rows=F.count("*"),
        missing_before=count_if("lacked"),
        missing_after=count_if(is_missing_coordinate()),
    )
    readings = enrichment.deduplicate_cell_days(weather, length)
    readings, reading_counts = materialize_with_metrics(readings, rows=F.count("*"))
    _check("geohash" in geocoded.columns, "the hotels have no geohash column")
    _check("geohash" in readings.columns, "the weather has no geohash column")

    geocoded = geocoded.drop("lacked")
    enrichment.write_joined(
        readings, geocoded, output, keep_other_days, broadcast_bytes
    )
    output_exists = _check(
        folders.exists(spark, output), f"there is no output at {output}"
    )
    saved_rows = (
        day_folders.read_enriched(spark, output).count() if output_exists else 0
    )
    _check(
        saved_rows >= reading_counts["rows"],
        f"{reading_counts['rows']} readings gave only {saved_rows} rows",
    )
    missing_count = hotel_counts["missing_after"]
    all_located = _check(
        missing_count == 0, f"{missing_count} hotel rows still lack a coordinate"
    )

    counts = {
        "hotel_rows": hotel_counts["rows"],
        "weather_rows": weather.count(),
        "missing_before": hotel_counts["missing_before"],
        "missing_after": missing_count,
        "kept_readings": reading_counts["rows"],
        "saved_rows": saved_rows,
    }
    columns = [lit(count).cast("long").alias(name) for name, count in counts.items()]
    return spark.range(1, numPartitions=1).select(
        *columns, lit(all_located).alias("all_located")
    )


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute `row_count`, `nulls` and `blanks` (NaN or empty string) for each table and column.

    This exposes truncated inputs and missing columns before the job runs.
    """

    def profile_column(name: str, dtype: str) -> Column:
        is_blank = {"double": isnan(name), "string": col(name) == ""}.get(
            dtype, lit(False)
        )
        return struct(
            lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            count_if(isnull(name)).alias("nulls"),
            count_if(is_blank).alias("blanks"),
        )

    profiles = []
    for table_name, df in tables.items():
        stats = df.agg(array(*starmap(profile_column, df.dtypes)).alias("columns"))
        profiles.append(
            stats.select(lit(table_name).alias("table_name"), inline("columns"))
        )
    return reduce(DataFrame.union, profiles)


def measure_deduplication_error(weather: DataFrame) -> DataFrame:
    """Measure, per date, how well each cell's retained reading represents its valid readings.

    `unsound_picks` counts cells whose retained temperature is missing or implausible although a
    valid one existed. For other cells, the error is the absolute deviation from the cell's median.
    """
    keys = {
        "cell": DEFAULT_GRID.cell("lat", "lng"),
        "reading_date": parse_iso_date("wthr_date"),
    }
    deduplicated = enrichment.deduplicate_cell_days(weather).withColumns(keys)
    error = when(is_plausible_temperature(), F.abs(col("avg_tmpr_c") - col("median_c")))
    by_date = deduplicated.join(cell_day_medians(weather), CELL_DATE_KEY).groupBy(
        "reading_date"
    )
    return by_date.agg(
        F.count("*").alias("cells"),
        count_if(error.isNull()).alias("unsound_picks"),
        avg(error).alias("mean_error_c"),
        F.max(error).alias("max_error_c"),
    )


def compute_row_digests(output: DataFrame) -> DataFrame:
    """Compute the row digests `compare_outputs` needs. Save them before overwriting an output."""
    if "row_digest" in output.columns:
        return output
    columns = sorted(output.columns)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    digest = xxhash64(*columns, *map(isnull, columns)).alias("row_digest")
    # A joined hotel always has coordinates, since its geohash matched.
    return output.select(
        *enrichment.CELL_DAY_KEYS, isnull("latitude").alias("is_unmatched"), digest
    )


def compare_outputs(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return, per date string, the counts for `current` and the number of rows in only one output.

    Either input may be the result of `compute_row_digests`. Digests are eagerly summed per cell
    and date, and are compared row by row only where the checksums differ.
    """
    digests = compute_row_digests(previous).withColumn("sign", lit(-1))
    digests = digests.unionByName(
        compute_row_digests(current).withColumn("sign", lit(1))
    )
    sign, digest = col("sign"), col("row_digest")
    # Sum the high and low 32 bits of the digests separately to avoid overflow.
    terms = lit(1), shiftright(digest, 32), digest.bitwiseAND(0xFFFFFFFF)
    cells = digests.groupBy(*enrichment.CELL_DAY_KEYS).agg(
        count_if(sign > 0).alias("saved"),
        count_if((sign > 0) & col("is_unmatched")).alias("unmatched"),
        reduce(Column.__or__, [F.sum(sign * term) != 0 for term in terms]).alias(
            "differs"
        ),
    )
    cells, metrics = materialize_with_metrics(cells, differing=count_if("differs"))
    counts = cells.select("wthr_date", "saved", "unmatched", lit(0).alias("changed"))
    if metrics["differing"]:
        changed = _diff_rows(digests, cells.where("differs"))
        counts = counts.unionByName(changed, allowMissingColumns=True)
    return counts.groupBy("wthr_date").agg(
        count_if(col("saved") > 0).alias("cells"),
        *[
            F.sum(name).alias(f"{name}_rows")
            for name in ("saved", "unmatched", "changed")
        ],
    )


def _diff_rows(digests: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each distinct row's absolute count difference within the given cells and dates."""
    # Wrap the join keys in a struct for null-safe equality.
    key = struct(*enrichment.CELL_DAY_KEYS).alias("key")
    rows = materialized_join(
        digests.select("*", key), cells.select(key), ["key"], "left_semi"
    )
    diffs = rows.groupBy("wthr_date", "row_digest").agg(
        F.abs(F.sum("sign")).alias("changed")
    )
    return diffs.drop("row_digest")


def _check(condition: bool, message: str) -> bool:
    if not condition:
        logger.warning("acceptance check failed: %s", message)
    return condition
