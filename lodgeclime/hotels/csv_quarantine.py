"""Validate hotel CSV lines before loading. A permissive read would load bad lines as incorrect rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, from_csv, isnotnull, isnull, lit, when

from lodgeclime import schemas
from lodgeclime.functions.text import DECIMAL_PATTERN
from lodgeclime.operators.joins import materialized_join
from lodgeclime.sources.hotel_csv import DIALECT, HEADER
from lodgeclime.sources.scratch import materialize_with_metrics

LINE_COLUMNS = ["file_name", "line_no", "line_text"]

# Matches a quoted, unquoted or empty CSV field.
_FIELD = r'(?:"(?:[^"\\]++|\\.)*+"|[^,"][^,]*+|)'
_SEVEN_FIELDS = rf"(?s)\A{_FIELD}(?:,{_FIELD}){{6}}\z"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Flag blank lines and valid headers as `skipped`, and add a rejection `reason` to invalid lines."""
    text = col("line_text")
    is_header = (col("line_no") == 1) & (text == HEADER)
    files_with_header = (
        lines.where(is_header)
        .select("file_name", lit(True).alias("has_header"))
        .distinct()
    )
    lines = materialized_join(lines, files_with_header, ["file_name"], "left")

    string_schema = ", ".join(f"{name} string" for name in schemas.HOTELS.names)
    lines = lines.withColumn("fields", from_csv(text, string_schema, DIALECT))
    hotel_id = col("fields.id")
    lat = col("fields.latitude")
    lng = col("fields.longitude")
    is_integer = hotel_id.rlike(r"\A[+-]?\d+\z") & hotel_id.try_cast("long").isNotNull()
    reason = (
        when(isnull("has_header"), "bad_header")
        .when(text == HEADER, "repeated_header")
        .when(~text.rlike(_SEVEN_FIELDS), "field_count")
        .when(hotel_id.isNotNull() & ~is_integer, "bad_id")
        .when(_is_malformed(lat) | _is_malformed(lng), "bad_number")
        .when(_is_out_of_range(lat, 90) | _is_out_of_range(lng, 180), "out_of_range")
    )
    skipped = is_header | text.rlike(r"\A\s*\z")
    return lines.select(
        *LINE_COLUMNS, skipped.alias("skipped"), when(~skipped, reason).alias("reason")
    )


def load_with_quarantine(
    lines: DataFrame, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid lines to a typed hotel table. Quarantine and return rejected lines with a reason."""
    spark = lines.sparkSession
    validated, metrics = materialize_with_metrics(
        validate_lines(lines), skipped=count_if("skipped")
    )
    valid_lines = validated.where(~col("skipped") & isnull("reason"))
    parsed = valid_lines.select(
        from_csv("line_text", schemas.HOTELS.toDDL(), DIALECT).alias("hotel")
    )
    parsed.select("hotel.*").write.mode("overwrite").parquet(accepted_path)
    rejected = validated.where(isnotnull("reason")).drop("skipped")
    rejected.write.mode("overwrite").parquet(quarantine_path)

    accepted = spark.read.schema(schemas.HOTELS).parquet(accepted_path)
    quarantine = spark.read.schema(rejected.schema).parquet(quarantine_path)
    count_diff = (
        lines.count() - accepted.count() - quarantine.count() - metrics["skipped"]
    )
    if count_diff:
        raise RuntimeError(
            f"{count_diff} lines were neither accepted, rejected nor skipped"
        )
    return quarantine


def _is_malformed(coordinate: Column) -> Column:
    return ~coordinate.rlike(rf"\A(?:NA|{DECIMAL_PATTERN})?\z")


def _is_out_of_range(coordinate: Column, limit: int) -> Column:
    return F.abs(coordinate.try_cast("double")) > limit
