"""Helpers for vectorised text processing with Arrow and NumPy inside Spark tasks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from lodgeclime.functions.columns import ColumnOrName

BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 2048


class TokenizedTexts(NamedTuple):
    """Flattened words in order (`values`) and the index of each word's source text (`owners`)."""

    values: pa.StringArray
    owners: np.ndarray


def sanitize_utf8(text_col: ColumnOrName) -> Column:
    """Replace invalid UTF-8 and map nulls to empty strings so Python can always decode the text."""
    return coalesce(make_valid_utf8(text_col), lit(""))


def apply_text_udf(
    func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    text_col: ColumnOrName = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of a text column as an Arrow UDF, producing one value per text."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunks(texts, chunk_bytes):
                yield func(texts[chunk].cast(pa.string()))
        release_memory()

    limit_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so that a filter on its result doesn't evaluate it again.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        sanitize_utf8(text_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` on full-text rows, limiting batch size and releasing memory afterwards."""

    def apply_and_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    limit_batch_size(df.sparkSession)
    return df.mapInArrow(apply_and_release, schema)


def limit_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch limit from 64 MiB to `BATCH_BYTES`, unless it is already configured.

    The JVM and the worker each hold a few copies of a batch, all outside the executor's heap.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow pool memory so reused workers don't retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices capped by `chunk_bytes` and `CHUNK_ROWS`. An oversized text gets its own."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end_by_bytes = (
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, side="right"))
            - 1
        )
        end = min(max(end_by_bytes, start + 1), start + CHUNK_ROWS)
        yield slice(start, end)
        start = end


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Split texts on ASCII whitespace and drop empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    return TokenizedTexts(
        tokens.filter(non_empty),
        pc.list_parent_indices(token_lists).to_numpy()[non_empty],
    )


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values and the indices into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Encode the rows of 32-bit columns as zero-based IDs, with one ID per distinct row."""
    rows = np.stack(columns, axis=1, dtype=np.int32)
    row_type = pa.binary(rows.itemsize * len(columns))
    return distinct(
        pa.Array.from_buffers(row_type, len(rows), [None, pa.py_buffer(rows)])
    )[1]


def get_utf8_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and the offsets delimiting each text."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType) -> pa.Array:
    """Build an Arrow string or binary array from `data`. Offsets count elements, not bytes."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        dtype, len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def count_bytes(texts: pa.StringArray, target_bytes: bytes) -> np.ndarray:
    """Count the bytes in each text that match any of `target_bytes`."""
    data, offsets = get_utf8_buffers(texts)
    lookup_table = bytes(byte in target_bytes for byte in range(256))
    match_positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(lookup_table), bool)
    )
    return np.diff(np.searchsorted(match_positions, offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices
