"""Pack documents into fixed-length training sequences, splitting only those that don't fit.

Pieces are hash-partitioned into groups of a few thousand, each representative of the overall length
distribution, and every group is packed by bin completion. When its search reaches the lower bound,
a group wastes less than one sequence, or about 0.02% at the default group size.

Every input row is packed, including duplicates and rows with a null `doc_id`. A null or empty text
becomes a single piece containing only the end-of-document token.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lodgeclime.llm.batches import (
    iter_chunks,
    from_bytes,
    map_batches,
    lengths_to_offsets,
    sanitize_utf8,
    concat_ranges,
)
from lodgeclime.llm.bin_completion import complete_bins
from lodgeclime.llm.carried import carried, restore_columns
from lodgeclime.llm.tokens import ENCODE_BYTES, Encoder
from lodgeclime.operators.joins import get_shuffle_partitions, materialized_join
from lodgeclime.sources.scratch import materialize_with_metrics

PIECES_PER_GROUP = 8192
STEPS_PER_GROUP = 300_000
# Use more tasks than the session's shuffle partitions if needed to keep about this many groups each.
GROUPS_PER_TASK = 16
# Up to this many duplicate pieces (same id and length) share a group, keeping the layout
# deterministic. More frequent keys are salted.
MAX_DUPLICATES = 64


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize `docs(doc_id, text)` into pieces: `doc_id, piece, start, length, ids`.

    `end_id` is appended to each document's token ids. A document longer than `capacity` is split
    into a first piece holding the remainder, followed by full-length pieces. `start` is the piece's
    token offset within the document.
    """
    encoder = Encoder(tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"], ENCODE_BYTES):
                ids, offsets = encoder.encode(batch["text"][chunk], end_id)
                num_splits, remainder = np.divmod(np.diff(offsets) - 1, capacity)
                doc_indices = np.repeat(np.arange(len(num_splits)), num_splits + 1)
                piece_indices = concat_ranges(np.zeros_like(num_splits), num_splits + 1)
                ends = remainder[doc_indices] + 1 + piece_indices * capacity
                lengths = np.minimum(ends, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": ends - lengths,
                        "length": lengths,
                        "ids": from_bytes(
                            ids, lengths_to_offsets(lengths), pa.binary()
                        ),
                    }
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8("text").alias("text"))
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    group_pieces: int = PIECES_PER_GROUP,
    max_steps: int = STEPS_PER_GROUP,
) -> DataFrame:
    """Assign each of `pieces(doc_id, piece, length, ...)` a `sequence_id` and contiguous `offset`.

    After `max_steps`, a group uses the best packing found so far, which is never worse than best fit.
    """
    keyed = pieces.select(
        carried(pieces),
        col("length").cast("long").alias("length"),
        xxhash64("doc_id", "piece", "length").alias("key"),
        monotonically_increasing_id().alias("row"),
    )
    has_valid_length = col("length").between(1, capacity)
    keyed, metrics = materialize_with_metrics(
        keyed, rows=count("*"), fitting=count_if(has_valid_length)
    )
    if metrics["fitting"] < metrics["rows"]:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    hot_keys = keyed.groupBy("key").count().where(col("count") > MAX_DUPLICATES)
    salted_hash = xxhash64("key", when(isnotnull("count"), col("row")))
    num_groups = max(-(-metrics["rows"] // group_pieces), 1)
    bucketed = materialized_join(keyed, hot_keys, ["key"], "left")
    bucketed = bucketed.select(
        "carried", "length", "key", pmod(salted_hash, lit(num_groups)).alias("group")
    )

    def pack(group: pa.Table) -> pa.Table:
        order = np.argsort(group["key"].to_numpy()).tolist()
        sequence_ids, offsets = _pack_group(
            group["length"].to_pylist(), order, capacity, max_steps
        )
        sequence_ids = sequence_ids * num_groups + group["group"].to_numpy()
        return pa.table(
            {"carried": group["carried"], "sequence": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([bucketed.schema["carried"]])
        .add("sequence", "long")
        .add("offset", "long")
    )
    num_partitions = max(
        min(num_groups, get_shuffle_partitions(bucketed)), num_groups // GROUPS_PER_TASK
    )
    packed = (
        bucketed.repartition(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(pack, schema)
    )
    return restore_columns(
        packed, pieces, sequence_id=col("sequence"), offset=col("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `lengths`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def _pack_group(
    lengths: list[int], order: list[int], capacity: int, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset of each piece in a group. `order` breaks length ties."""
    rows_by_length = defaultdict(list)
    for row in order:
        rows_by_length[lengths[row]].append(row)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for sequence_id, bin_lengths in enumerate(
        complete_bins(lengths, capacity, max_steps)
    ):
        offset = 0
        for length in bin_lengths:
            row = rows_by_length[length].pop()
            sequence_ids[row], offsets[row] = sequence_id, offset
            offset += length
    return sequence_ids, offsets
