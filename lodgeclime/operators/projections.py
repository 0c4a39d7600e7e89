"""Add columns whose expressions are too expensive to evaluate more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct


def with_columns_no_pushdown(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but stop predicate pushdown from duplicating expressions.

    Spark pushes filters below projections, but not below a generator over a one-element array.
    """
    aliased = [expr.alias(name) for name, expr in columns.items()]
    return rows.select("*", inline_outer(array(struct(*aliased))))
