"""Lossless CSV serialization for intermediate data passed between stages.

Plain CSV doesn't distinguish null from an empty string, and line breaks inside fields make files
unsplittable. This format uses a dedicated null marker and percent-encodes special characters.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace
from pyspark.sql.types import StructType

# Escape the percent sign first, so no encoded value can collide with the null marker.
_ESCAPES = [("%", "%25"), ("\n", "%0A"), ("\r", "%0D"), ("\0", "%00"), ("\\", "%5C")]
_OPTIONS = {
    "header": True,
    "nullValue": "%null",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_handover(df: DataFrame, path: str) -> None:
    """Write `df` as CSV with a header, overwriting everything at `path`."""
    encoded_columns = [
        _encode(col(name).cast("string")).alias(name) for name in df.columns
    ]
    df.select(encoded_columns).write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_handover(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read columns as strings, then decode and cast them to `schema`. Fails on a header mismatch."""
    string_schema = ", ".join(f"{name} string" for name in schema.names)
    raw_df = (
        spark.read.options(enforceSchema=False, **_OPTIONS)
        .schema(string_schema)
        .csv(path)
    )
    return raw_df.select(
        [
            _decode(col(field.name)).try_cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def _encode(text: Column) -> Column:
    for character, escape in _ESCAPES:
        text = replace(text, lit(character), lit(escape))
    return text


def _decode(text: Column) -> Column:
    for character, escape in reversed(_ESCAPES):
        text = replace(text, lit(escape), lit(character))
    return text
