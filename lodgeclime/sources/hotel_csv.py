"""Read hotel CSV files: a header line, then seven fields per line, mapped to columns by position.

Double quotes enclose a field and a backslash escapes a quote. Extra fields are ignored, and
missing or empty ones are null.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    sha1,
    substring_index,
    url_decode,
)

from lodgeclime import schemas
from lodgeclime.functions.text import to_number
from lodgeclime.sources.folders import list_children
from lodgeclime.sources.scratch import materialize

HEADER = "Id,Name,Country,City,Address,Latitude,Longitude"
DIALECT = {"quote": '"', "escape": "\\", "mode": "PERMISSIVE"}
LINES_PER_CHUNK = 1_000_000


def read_hotels(
    spark: SparkSession, pattern: str, check_header: bool = False
) -> DataFrame:
    """Read files matching a glob pattern with the declared schema. Only malformed fields are nulled.

    With `check_header`, the read fails if a file's column names or order differ from the schema.
    Spark's double parser also accepts Java literal syntax, so `12d`, `46.3F` and `0x1p3` load as
    numbers. `read_hotels_as_text` and the CSV quarantine accept plain decimals only.
    """
    reader = spark.read.options(header=True, enforceSchema=not check_header, **DIALECT)
    return reader.schema(schemas.HOTELS).csv(pattern)


def read_hotels_as_text(spark: SparkSession, pattern: str) -> DataFrame:
    """Read all fields as strings and add numeric `latitude_value` and `longitude_value` columns."""
    string_schema = ", ".join(f"{name} string" for name in schemas.HOTELS.names)
    hotels = (
        spark.read.options(header=True, **DIALECT).schema(string_schema).csv(pattern)
    )
    return hotels.withColumns(
        {
            "latitude_value": to_number("latitude"),
            "longitude_value": to_number("longitude"),
        }
    )


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read files matching a glob pattern as (file_name, line_no, line_text) rows for validation.

    Spark reads large files in splits. Lines are numbered within each split, then offset by the
    line count of the file's preceding splits.
    """
    split_keys = ["file_name", "start"]
    lines = spark.read.text(pattern).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    lines = materialize(lines)
    split_stats = lines.groupBy(split_keys).agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("start")
    )
    offsets = split_stats.select(
        *split_keys, (cumulative_lines - col("last")).alias("shift")
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    return lines.join(offsets, split_keys).select("file_name", line_no, "line_text")


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the `path` of each non-empty file matching a glob pattern, without opening any."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.select(col("_metadata.file_path").alias("path"))


def with_base_names(files: DataFrame) -> DataFrame:
    """Add the decoded base name of each percent-encoded `path` as `file_name`."""
    encoded_name = replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
    return files.withColumn("file_name", url_decode(encoded_name))


def with_archived_names(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the original `file_name` from the archive to each `path` written by `restore_files`."""
    name_lookup = (
        lines.select("file_name").distinct().withColumn("file", sha1("file_name"))
    )
    name_hash = regexp_extract("path", r"file=(\w+)/piece=", 1)
    return files.withColumn("file", name_hash).join(name_lookup, "file").drop("file")


def restore_files(
    lines: DataFrame, output_path: str, lines_per_piece: int = LINES_PER_CHUNK
) -> str:
    """Restore files from archived (file_name, line_no, line_text) rows; return their glob pattern.

    Large files are split into chunks to parallelize the write. Line 1, which the readers always
    skip, is dropped, and each chunk starts with the standard header instead.
    """
    chunked_lines = lines.select(
        sha1("file_name").alias("file"),
        floor(col("line_no") / lines_per_piece).alias("piece"),
        "line_no",
        "line_text",
    )
    headers = (
        chunked_lines.select("file", "piece")
        .distinct()
        .withColumn("line_text", lit(HEADER))
    )
    output_lines = chunked_lines.where(col("line_no") != 1).unionByName(
        headers, allowMissingColumns=True
    )
    (
        output_lines.repartition("file", "piece")
        .sortWithinPartitions("file", "piece", asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("file", "piece")
        .text(output_path)
    )
    has_files = any(
        name.startswith("file=")
        for name in list_children(lines.sparkSession, output_path)
    )
    return f"{output_path}/file=*/piece=*/part-*" if has_files else output_path
