"""Registry of built-in queries: the functions taking `(spark, sf_dir)` in the `queries` modules."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "hotels",
    "geocoding",
    "weather",
    "climate",
    "spatial",
    "models",
    "streaming",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    queries = {}
    for package in PACKAGES:
        module = importlib.import_module(f"lodgeclime.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]:
                queries[name] = function
    return queries
