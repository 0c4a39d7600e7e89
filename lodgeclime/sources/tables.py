"""Readers for the input tables, stored in a single directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from lodgeclime import schemas


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table (a file or a directory of files) with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(input_dir, name))


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, input_dir, name) for name in names]


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir}/{name}.parquet"
