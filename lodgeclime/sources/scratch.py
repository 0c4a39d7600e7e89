"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table cuts lineage like a checkpoint and outlives any executor. Unlike a checkpoint it
is columnar, and its true size is known when the next join is planned.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lodgeclime.sources.folders import OwnedFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path shared by all executors, valid until the application or scope ends."""
    parent_dir = _scope.get() or _get_run_dir(spark, _get_checkpoint_dir(spark))
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created in this context on exit. Required for long-running jobs."""
    folder = OwnedFolder(spark, new_scratch_path(spark, "scope"))
    try:
        with _use_scope(folder):
            yield
    finally:
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch storage and return a DataFrame that reads them back."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and also return the aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


class IterationCheckpoints:
    """Checkpoints for an iterative algorithm. Only the latest one is retained."""

    def __init__(self) -> None:
        self._latest: OwnedFolder | None = None

    def save(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Call `materialize_with_metrics`, then delete the previous table, making it unreadable."""
        folder = OwnedFolder(
            rows.sparkSession, new_scratch_path(rows.sparkSession, "pass")
        )
        with _use_scope(folder):
            result = materialize_with_metrics(rows, **metrics)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return result


@contextmanager
def _use_scope(folder: OwnedFolder) -> Iterator[None]:
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lodgeclime-"))
    return sc.getCheckpointDir()


@functools.cache
def _get_run_dir(spark: SparkSession, shared: str) -> str:
    folder = OwnedFolder(spark, f"{shared}/lodgeclime-{uuid.uuid4().hex}")
    folder.remove_at_exit()
    return folder.path
