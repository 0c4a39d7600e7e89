"""Read and write a corpus as compact binary files of token ids, sorted by ascending `doc_id`.

Ids are replaced by their frequency rank in the corpus, so most fit in one byte, and are encoded
with Stream VByte. All integers are little-endian. The output folder contains:

- `ranks.bin`: the token id for each rank, as uint32. Frequency ties go to the smaller id.
- `shard-NNNNNN.bin`: blocks of whole documents. A block has a `HEADER` (magic, document count, data
  size, CRC-32 of the body); one entry per document with its doc_id (int64), token count (uint32)
  and doc_id validity flag (one byte); then the control bytes, then the data bytes.
- `shards.parquet`: a manifest of each shard's `name`, `documents`, `tokens` and `start`. It is
  written last, so its presence marks the output as complete.

Every input row is written. Null doc_ids sort first, and rows with the same doc_id are ordered
deterministically by text hash. A null or empty text is encoded as just the end-of-text id.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, spark_partition_id, xxhash64

from lodgeclime.llm import stream_vbyte
from lodgeclime.llm.batches import (
    iter_chunks,
    from_bytes,
    map_batches,
    lengths_to_offsets,
    sanitize_utf8,
)
from lodgeclime.llm.files import (
    atomic_write,
    create_output_dir,
    open_random_access,
    read_range,
)
from lodgeclime.llm.tokens import ENCODE_BYTES, TOKEN_ID_DTYPE, Encoder
from lodgeclime.sources.folders import qualify_path

MAGIC = b"SVB1"
HEADER = "<4sIQI"
HEADER_BYTES = struct.calcsize(HEADER)
ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "?")])
SHARDS_SCHEMA = "name string, documents long, tokens long"
SHARD_TOKENS = 32_000_000
# Per-task batch sizes, in bytes, for counting segments and for merging the partial counts.
COUNT_BATCH_BYTES = 56 << 20
MERGE_BATCH_BYTES = 24 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Write `docs(doc_id, text)` to a new folder, in shards of up to about `shard_tokens`."""
    spark = docs.sparkSession
    folder = create_output_dir(spark, folder)
    encoder = Encoder(tokenizer_path)
    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8("text").alias("text"))

    vocabulary = count_tokens(texts, encoder, end_id).toPandas()
    counts = np.zeros(vocabulary["id"].max() + 1, np.int64)
    counts[vocabulary["id"]] = vocabulary["count"]
    rank_to_id = np.argsort(-counts, kind="stable")
    id_to_rank = np.argsort(rank_to_id).astype(TOKEN_ID_DTYPE)
    with atomic_write(f"{folder}/ranks.bin") as file:
        file.write(rank_to_id.astype(TOKEN_ID_DTYPE).tobytes())

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"shard-{TaskContext.get().partitionId():06d}.bin"
        n_docs = 0
        n_tokens = 0
        with atomic_write(f"{folder}/{name}") as file:
            for batch in chain([first_batch], batches):
                for rows in iter_chunks(batch["text"], ENCODE_BYTES):
                    ids, offsets = encoder.encode(batch["text"][rows], end_id)
                    file.write(
                        _encode_block(
                            batch["doc_id"][rows], np.diff(offsets), id_to_rank[ids]
                        )
                    )
                    n_tokens += len(ids)
                n_docs += len(batch)
        yield pa.record_batch(
            {"name": [name], "documents": [n_docs], "tokens": [n_tokens]}
        )

    min_shards = -(-int(counts.sum()) // shard_tokens)
    # The last key acts as a salt, so that even identical rows can be spread across shards.
    range_keys = {
        "doc_id": col("doc_id"),
        "tie": xxhash64("text"),
        "twin": spark_partition_id(),
    }
    keyed = texts.withColumns(range_keys)
    keyed = keyed.repartitionByRange(
        max(min_shards, spark.sparkContext.defaultParallelism), *range_keys
    )
    ordered = keyed.sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    shards = map_batches(ordered, write_shard, SHARDS_SCHEMA)
    # An unpartitioned window is safe here: it has one small row per file, like a directory listing.
    running_total = F.sum("tokens").over(Window.orderBy(length("name"), "name"))
    shards.withColumn("start", running_total - col("tokens")).write.parquet(
        f"{folder}/shards.parquet"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (token offset in the corpus), `n_tokens` and `ids`."""
    folder = qualify_path(spark, folder)
    with open_random_access(f"{folder}/ranks.bin") as file:
        rank_to_id = np.frombuffer(file.read(), TOKEN_ID_DTYPE)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = shard["start"]
            for entries, ranks in _read_blocks(f"{folder}/{shard['name']}"):
                offsets = lengths_to_offsets(entries["n_tokens"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            entries["doc_id"].copy(), mask=~entries["has_id"]
                        ),
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": from_bytes(rank_to_id[ranks], offsets, pa.binary()),
                    }
                )
                start += len(ranks)
            if start != shard["start"] + shard["tokens"]:
                raise ValueError(
                    f"{shard['name']} doesn't hold the ids that were written to it"
                )

    shards = spark.read.schema(f"{SHARDS_SCHEMA}, start long").parquet(
        f"{folder}/shards.parquet"
    )
    shards = shards.repartitionByRange(max(shards.count(), 1), "start")
    return shards.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def count_tokens(texts: DataFrame, encoder: Encoder, end_id: int) -> DataFrame:
    """Return the `count` of each token `id` across all texts.

    Segments are aggregated first, so each is tokenized about once even if many tasks see it.
    """

    def count_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch["text"][rows]
            for batch in batches
            for rows in iter_chunks(batch["text"])
        )
        for segments in _batch_by_size(
            (encoder.segments(chunk)[0] for chunk in chunks), COUNT_BATCH_BYTES
        ):
            counts = pa.chunked_array(segments).value_counts()
            yield pa.record_batch(counts.flatten(), ["segment", "count"])

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffered in _batch_by_size(batches, MERGE_BATCH_BYTES):
            groups = pa.Table.from_batches(buffered).group_by(
                "segment", use_threads=False
            )
            merged = groups.aggregate([("count", "sum")])
            ids, offsets = encoder.encode_unseen(merged["segment"].combine_chunks())
            totals = np.bincount(
                ids, merged["count_sum"].to_numpy().repeat(np.diff(offsets))
            )
            used_ids = np.flatnonzero(totals)
            yield pa.record_batch(
                {"id": used_ids, "count": totals[used_ids].astype(np.int64)}
            )

    segment_counts = map_batches(
        texts.select("text"), count_segments, "segment string, count long"
    )
    # Each task must load the tokenizer and streams its input, so a few tasks per core are enough.
    n_partitions = 3 * texts.sparkSession.sparkContext.defaultParallelism
    id_counts = map_batches(
        segment_counts.repartition(n_partitions, "segment"),
        count_ids,
        "id long, count long",
    )
    end_id_counts = texts.agg(
        lit(end_id).cast("long").alias("id"), count("*").alias("count")
    )
    return (
        id_counts.unionByName(end_id_counts)
        .groupBy("id")
        .agg(F.sum("count").alias("count"))
    )


def _batch_by_size(
    chunks: Iterable[pa.Array | pa.RecordBatch], target_bytes: int
) -> Iterator[list]:
    """Group consecutive chunks into lists of about `target_bytes` bytes."""
    buffer, buffer_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffer_bytes += chunk.nbytes
        if buffer_bytes >= target_bytes:
            yield buffer
            buffer, buffer_bytes = [], 0
    if buffer:
        yield buffer


def _encode_block(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    entries = np.zeros(len(lengths), ENTRY_DTYPE)
    entries["doc_id"], entries["n_tokens"] = doc_ids.fill_null(0).to_numpy(), lengths
    entries["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    control, data = stream_vbyte.encode(ranks)
    body = b"".join(part.tobytes() for part in (entries, control, data))
    return struct.pack(HEADER, MAGIC, len(entries), len(data), zlib.crc32(body)) + body


def _read_blocks(uri: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document entries and decoded ranks of each block in a shard."""
    with open_random_access(uri) as file:
        offset = 0
        while offset < file.size():
            header = read_range(file, offset, HEADER_BYTES)
            magic, n_docs, data_bytes, crc = struct.unpack(HEADER, header)
            entry_table = read_range(
                file, offset + HEADER_BYTES, n_docs * ENTRY_DTYPE.itemsize
            )
            entries = np.frombuffer(entry_table, ENTRY_DTYPE)
            n_tokens = int(entries["n_tokens"].sum())
            control_bytes = -(-n_tokens // 4)
            encoded = read_range(
                file,
                offset + HEADER_BYTES + len(entry_table),
                control_bytes + data_bytes,
            )
            if magic != MAGIC or zlib.crc32(encoded, zlib.crc32(entry_table)) != crc:
                raise ValueError(f"the block at offset {offset} of {uri} is damaged")
            control, data = np.split(np.frombuffer(encoded, np.uint8), [control_bytes])
            yield entries, stream_vbyte.decode(control, data, n_tokens)
            offset += HEADER_BYTES + len(entry_table) + len(encoded)
