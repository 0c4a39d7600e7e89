"""Direct binary file I/O from Spark tasks, on any file system that Arrow supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from lodgeclime.sources import folders


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its URI. Raise `FileExistsError` if it is not empty."""
    if folders.list_children(spark, path):
        raise FileExistsError(f"{path} is not empty")
    folders.make_dirs(spark, path)
    return folders.qualify_path(spark, path)


@contextmanager
def atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so duplicate task attempts are safe."""
    fs, path = _resolve_filesystem(uri)
    parent_dir, name = path.rsplit("/", 1)
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def open_random_access(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    data = file.read_at(length, offset) if 0 <= offset <= file.size() - length else None
    if data is None or len(data) != length:
        raise ValueError(f"the file ends before the {length} bytes at offset {offset}")
    return data


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, rest = uri.split(":", 1)
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")
