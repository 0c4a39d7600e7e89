"""Read and write Parquet partitioned by `year=/month=/day=`, as used for weather and job output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from lodgeclime import schemas

# Each hotel appears about once per daily file, so dictionary encoding doesn't help these columns.
_PLAIN_COLUMNS = ("id", "name", "address", *schemas.COORDINATE_COLUMNS)
PARQUET_OPTIONS = {
    "compression": "zstd",
    **{f"parquet.enable.dictionary#{name}": False for name in _PLAIN_COLUMNS},
}
# Spark's placeholder for a null value in a partition path.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Read weather with the declared schema, taking day columns from the files or partition paths."""
    return read_day_partitions(spark, path, schemas.WEATHER)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    return read_day_partitions(spark, path, schemas.ENRICHED)


def read_day_partitions(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read day partitions in the schema's column order, which a plain read doesn't preserve."""
    return spark.read.schema(schema).parquet(path).select(schema.names)


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet using schema inference and partition discovery."""
    return spark.read.parquet(path)


def write_day_partitions(
    rows: DataFrame, path: str, keep_other_days: bool = False
) -> None:
    """Write rows partitioned by year, month and day.

    Overwrites everything at `path`, or with `keep_other_days` only the partitions present in `rows`.
    """
    write_gathered(rebalance_by_day(rows), path, keep_other_days)


def rebalance_by_day(rows: DataFrame) -> DataFrame:
    """Rebalance rows by day to avoid small files, splitting oversized partitions."""
    return rows.hint("rebalance", *schemas.DAY_COLUMNS)


def write_gathered(rows: DataFrame, path: str, keep_other_days: bool = False) -> None:
    """Write like `write_day_partitions`, skipping the shuffle for already well-partitioned rows."""
    overwrite_mode = "dynamic" if keep_other_days else "static"
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode=overwrite_mode, **PARQUET_OPTIONS
    )
    writer.partitionBy(*schemas.DAY_COLUMNS).parquet(path)


def day_partition_path() -> Column:
    """Return each row's partition path, such as `year=2024/month=3/day=9`."""
    segments = [
        concat(lit(f"{name}="), coalesce(col(name).cast("string"), lit(_NULL_FOLDER)))
        for name in schemas.DAY_COLUMNS
    ]
    return concat_ws("/", *segments)


def collect_day_partitions(rows: DataFrame) -> set[str]:
    """Collect the distinct partition paths of `rows` to the driver."""
    days = rows.select(schemas.DAY_COLUMNS).distinct()
    return {path for (path,) in days.select(day_partition_path()).collect()}
