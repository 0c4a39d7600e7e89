"""File utilities for any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    # Look up the fully qualified class name at once to avoid a JVM call per package segment.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme, so tasks don't resolve it as an executor-local path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move Spark part files from `source` to `target`, preserving the partition layout."""
    make_dirs(spark, target)
    for name in list_children(spark, source):
        if "=" in name:
            move_data_files(spark, f"{source}/{name}", f"{target}/{name}")
        elif name.startswith("part-"):
            move(spark, f"{source}/{name}", f"{target}/{name}")


def write_json_atomically(spark: SparkSession, path: str, note: Any) -> None:
    """Write a small JSON file atomically by renaming a temporary file. `path` must not exist."""
    fs, temp_path = _resolve_hadoop_path(spark, f"{path}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()
    move(spark, f"{path}.draft", path)


def read_note(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class OwnedFolder:
    """A folder created by this run. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, path: str):
        if exists(spark, path):
            raise FileExistsError(path)
        self.path = path
        self._files, self._location = _resolve_hadoop_path(spark, path)
        self._files.mkdirs(self._location)

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)


class NumberedFolderLog:
    """A log of sequentially numbered folders. The latest complete entry supersedes earlier ones."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._own: list[OwnedFolder] = []

    def add(self) -> str:
        """Create the next entry and return its path."""
        sequence_number = (
            max(map(int, list_children(self._spark, self._path)), default=0) + 1
        )
        self._own.append(
            OwnedFolder(self._spark, f"{self._path}/{sequence_number:012d}")
        )
        return self._own[-1].path

    def latest_with(self, name: str) -> str | None:
        """Return the path of the latest entry containing the file `name`, or None."""
        entries = (
            f"{self._path}/{entry}"
            for entry in reversed(list_children(self._spark, self._path))
        )
        return next(
            (entry for entry in entries if exists(self._spark, f"{entry}/{name}")), None
        )

    def drop_superseded(self) -> None:
        """Delete all entries created by this instance except the latest."""
        while len(self._own) > 1:
            self._own.pop(0).remove()
