"""Write-audit-publish: stage the enriched output and publish it only if it passes the audit."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from lodgeclime import schemas
from lodgeclime.functions.replies import query_text
from lodgeclime.geocoding.geocoders import Geocoder
from lodgeclime.geocoding.lookup import geocode_and_fill
from lodgeclime.hotels.coordinates import is_missing_coordinate
from lodgeclime.operators.joins import materialized_join
from lodgeclime.plans import enrichment
from lodgeclime.sources import day_folders, folders, hotel_csv
from lodgeclime.sources.scratch import materialize, materialize_with_metrics


def audit_and_publish(
    spark: SparkSession,
    hotel_pattern: str,
    weather_path: str,
    geocoder: Geocoder,
    output: str,
    limit: float = 0.0,
    *,
    excluded_path: str | None = None,
    name_files: Callable[[DataFrame], DataFrame] = hotel_csv.with_base_names,
) -> DataFrame:
    """Audit the hotel files, and publish if at most a fraction `limit` of rows lack coordinates.

    Coordinates are checked after geocoding. The report has one row per `file_name`, whether or not
    the output is published. Hotels with no matching weather are written with their source file and
    a `reason` to `excluded_path` (default `<output>-left-out`). Staged output with unexpected
    columns or an unexpected row count indicates a bug in the job and raises RuntimeError.
    """
    output = output.rstrip("/")
    files = materialize(name_files(hotel_csv.list_files(spark, hotel_pattern)))
    audit_columns = {
        "path": col("_metadata.file_path"),
        "lacked": is_missing_coordinate(),
    }
    hotels = hotel_csv.read_hotels(spark, hotel_pattern).withColumns(audit_columns)
    hotels = materialize(materialized_join(hotels, files, ["path"]).drop("path"))
    readings = enrichment.deduplicate_cell_days(
        day_folders.read_weather(spark, weather_path)
    )
    readings = materialize(readings)

    date_counts = readings.groupBy("geohash").agg(count("*").alias("dates"))
    geocoded = enrichment.geohash_hotels(geocode_and_fill(hotels, geocoder))
    geocoded = materialized_join(geocoded, date_counts, ["geohash"], "left")
    geocoded, totals = materialize_with_metrics(geocoded, **_counts())
    excluded = geocoded.where(isnull("dates"))
    excluded = excluded.select("file_name", *schemas.HOTELS.names, _exclusion_reason())
    excluded.write.mode("overwrite").parquet(excluded_path or f"{output}-left-out")

    unmatched_count = readings.join(
        geocoded.select("geohash").distinct(), "geohash", "left_anti"
    ).count()
    output_rows = totals["joined_rows"] + unmatched_count
    should_publish = totals["missing_after"] / max(totals["hotel_rows"], 1) <= limit
    if should_publish:
        _publish(
            readings,
            geocoded.select(*schemas.HOTELS.names, "geohash"),
            output,
            output_rows,
        )

    counts_by_file = geocoded.groupBy("file_name").agg(
        *[expr.alias(name) for name, expr in _counts().items()]
    )
    report = (
        files.select("file_name")
        .distinct()
        .join(counts_by_file, "file_name", "left")
        .fillna(0)
    )
    run_summary = {
        "output_rows": lit(output_rows).cast("long"),
        "published": lit(should_publish),
    }
    return report.withColumns(run_summary)


def _publish(
    readings: DataFrame, hotels: DataFrame, output: str, expected_rows: int
) -> None:
    """Write and validate in a sibling staging directory, so publishing only has to move files."""
    spark = readings.sparkSession
    staging = folders.OwnedFolder(spark, f"{output}-draft-{uuid.uuid4().hex}")
    try:
        enrichment.write_joined(readings, hotels, staging.path)
        read = (
            day_folders.read_with_inferred_schema
            if expected_rows
            else day_folders.read_enriched
        )
        staged = read(spark, staging.path)
        if (
            set(staged.columns) != set(schemas.ENRICHED.names)
            or staged.count() != expected_rows
        ):
            raise RuntimeError(
                f"the draft of {output} hasn't the expected columns and rows"
            )
        day_folders.write_gathered(
            day_folders.read_enriched(spark, staging.path).limit(0), output
        )
        folders.move_data_files(spark, staging.path, output)
    finally:
        staging.remove()


def _counts() -> dict[str, Column]:
    return {
        "hotel_rows": count("*"),
        "missing_before": count_if("lacked"),
        "missing_after": count_if(is_missing_coordinate()),
        "without_weather": count_if(~is_missing_coordinate() & isnull("dates")),
        "joined_rows": coalesce(F.sum("dates"), lit(0)),
    }


def _exclusion_reason() -> Column:
    return (
        when(~is_missing_coordinate(), "no_weather")
        .when(query_text().isNull(), "incomplete_address")
        .otherwise("address_not_found")
        .alias("reason")
    )
