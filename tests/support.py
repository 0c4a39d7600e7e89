"""Test helpers for comparing results and building small input datasets."""

import datetime
import functools
import importlib
import io
import json
import math
import os
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgeclime import schemas
from lodgeclime.plans.queries import weather_one_per_cell_day
from lodgeclime.registry import discover_queries
from lodgeclime.sources.tables import table_path
from lodgeclime.sql_parts import CHOSEN_READINGS_TABLE, COMMON_CTES

NAN = float("nan")


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLES:
            path = table_path(folder, name)
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        if CHOSEN_READINGS_TABLE in statement:
            connection.register(CHOSEN_READINGS_TABLE, chosen_readings(folder))
        return connection.sql(statement).to_arrow_table()


@functools.cache
def chosen_readings(folder: str) -> pa.Table:
    """Return the deduplicated readings, asserting one intact input row per date and geohash."""
    deduplicated = weather_one_per_cell_day(SparkSession.active(), folder).toArrow()
    assert_matches_sql(
        deduplicated.select(["wthr_date", "geohash"]),
        folder,
        f"{COMMON_CTES} FROM kept",
    )
    candidates = run_sql(folder, f"{COMMON_CTES} FROM hashed_weather")
    assert set(map(repr, deduplicated.to_pylist())) <= set(
        map(repr, candidates.to_pylist())
    )
    return deduplicated


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for the named query, or None if it has none."""
    module_name = discover_queries()[name].__module__.replace(".queries", ".sql")
    return getattr(importlib.import_module(module_name), name.upper(), None)


def arrow_table(rows: list[tuple], schema: StructType | str) -> pa.Table:
    schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all input tables to a directory as Parquet. Unspecified tables are written empty."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            arrow_table(rows.get(name, []), schema), table_path(str(folder), name)
        )
    return str(folder)


def list_data_files(folder: Path | str) -> set[str]:
    """List the Parquet files under a directory. Spark uses new file names on every write."""
    return {
        str(path.relative_to(folder)) for path in Path(folder).rglob("part-*.parquet")
    }


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


@contextmanager
def force_large_input_code_paths(spark: SparkSession):
    """Lower size thresholds so small inputs trigger shuffles, sharding and range narrowing."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    thresholds = {
        "operators.joins.BROADCAST_BYTES": -1,
        "operators.joins.SHARD_ROWS": 2,
        "operators.ranks.SORTABLE_ROWS": 8,
        "operators.ranks.BUCKETS": 32,
        "operators.cubes.LEAF_POINTS": 6,
        "operators.upserts.MAX_LISTED_VALUES": 1,
        "operators.edit_join.CROWDED_GROUP": 2,
        "operators.trigram_join.CROWDED_BAND": 1,
        "operators.trigram_join.PAIRING_SHARD_ROWS": 2,
        "hotels.duplicates.PAIRING_SHARD_ROWS": 2,
        "hotels.text_matches.PAIRING_SHARD_ROWS": 2,
    }
    with session_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        for name, value in thresholds.items():
            patch.setattr(f"lodgeclime.{name}", value)
        yield


class SimulatedCrash(Exception):
    """Raised to simulate an application crash partway through a job."""


def stop(*_, **__):
    raise SimulatedCrash


def to_sorted_tuples(rows: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as tuples in a deterministic order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert rows match in any order, counting duplicates. NaNs match; floats use `tolerance`."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame | pa.Table, folder: str, statement: str
) -> pa.Table:
    """Assert the result has the same column names, types and rows as the SQL output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(folder, statement)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)
    return actual


def partition_sizes(rows: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [size for _, size in rows.groupBy(spark_partition_id()).count().collect()]


def physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain()
    return stdout.getvalue()


def utc_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


def date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def hotel(
    id,
    latitude=None,
    longitude=None,
    name="Inn",
    address="1 Mill Lane",
    city="Ton",
    country="XA",
):
    return (id, name, country, city, address, latitude, longitude)


def make_reading(lat, lng, celsius, day="2024-01-01", folder=None):
    partition_values = folder or tuple(map(int, day.split("-")))
    return (
        lng,
        lat,
        None if celsius is None else celsius * 1.8 + 32,
        celsius,
        day,
        *partition_values,
    )


def make_feed_message(feed_id, received_at, *args, **kwargs):
    return (feed_id, utc_timestamp(received_at), *make_reading(*args, **kwargs))


def change(change_id, changed_at, op, *args, **kwargs):
    return (change_id, utc_timestamp(changed_at), op, *hotel(*args, **kwargs))


def reply(
    reply_id,
    body,
    query_text="1 Mill Lane, Ton, XA",
    status=200,
    fetched_at="2024-01-01",
):
    return (reply_id, query_text, utc_timestamp(fetched_at), status, body)


def results(*positions) -> str:
    """Build a geocoder JSON response body from (lat, lng) pairs."""
    return json.dumps(
        [{"geometry": {"lat": lat, "lng": lng}} for lat, lng in positions]
    )


def haversine_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    sin_half_dlat, sin_half_dlng = (
        math.sin(math.radians(q - p) / 2) for p, q in zip(a, b)
    )
    hav = (
        sin_half_dlat**2
        + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * sin_half_dlng**2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(hav)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, value)
        for value in (0 if isinstance(v, float) else v for v in row)
    ]
    return non_float_key, [
        math.inf if v != v else round(v, 6) for v in row if isinstance(v, float)
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= tolerance or (math.isnan(a) and math.isnan(b))
    return a == b


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]
