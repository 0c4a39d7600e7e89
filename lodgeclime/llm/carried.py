"""Pass input columns through an operator in a struct to avoid collisions with internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def carried(df: DataFrame) -> Column:
    """Pack all columns into a `carried` struct. Fields are numbered, so any column name is safe."""
    fields = [
        _quoted_column(name).alias(f"c{idx}") for idx, name in enumerate(df.columns)
    ]
    return struct(*fields).alias("carried")


def restore_columns(
    packed_df: DataFrame, original_df: DataFrame, /, **new_cols: Column
) -> DataFrame:
    """Unpack `carried` into the columns of `original_df` and apply `new_cols` like `withColumns`."""
    columns = [
        (
            new_cols.pop(name.lower()).alias(name.lower())
            if name.lower() in new_cols
            else col("carried")[f"c{idx}"].alias(name)
        )
        for idx, name in enumerate(original_df.columns)
    ]
    return packed_df.select(
        *columns, *[value.alias(name) for name, value in new_cols.items()]
    )


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
