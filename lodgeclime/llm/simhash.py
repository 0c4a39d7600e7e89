"""Near-duplicate removal using SimHash fingerprints (Charikar, 2002).

Documents whose fingerprints are within Hamming distance `max_distance` share an edge, and each
connected component is a duplicate group. Fingerprints are deduplicated before comparison, so any
number of exact duplicates costs a single row.

Texts with no words all have fingerprint zero and therefore form one group. Repeated rows are
treated like any other duplicates. A null `doc_id` sorts last.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
)

from lodgeclime.llm.batches import (
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    split_words,
    get_utf8_buffers,
)
from lodgeclime.llm.carried import carried, restore_columns
from lodgeclime.llm.covering import HOT_BUCKET_SIZE, find_near_duplicate_edges
from lodgeclime.operators.components import connected_components
from lodgeclime.operators.joins import materialized_join
from lodgeclime.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a long `fingerprint` column: the bits set in over half of the shingles' XXH64 hashes.

    Shingles are ASCII-lowercased, space-joined word n-grams, weighted by frequency.
    A text with fewer than `shingle_words` words is a single shingle.
    """
    fingerprint = apply_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long"
    )
    return docs.withColumn("fingerprint", fingerprint)


def label_duplicate_groups(
    fingerprinted: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_size: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Add `component_id` (the group's minimum `doc_id`) and `is_first` (one row with that id)."""
    sort_key = struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        "fingerprint",
        monotonically_increasing_id().alias("row"),
    )
    rows = fingerprinted.select(
        carried(fingerprinted), "fingerprint", sort_key.alias("place")
    )
    rows = materialize(rows)
    fingerprints = rows.groupBy("fingerprint").agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    fingerprints = materialize(fingerprints)

    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance, hot_bucket_size)
    )
    grouped = fingerprints.join(
        components.toDF("fingerprint", "group"), "fingerprint", "left"
    )
    # Most documents have no duplicates; excluding them keeps the table that is joined back small.
    grouped = grouped.where((col("n") > 1) | isnotnull("group"))
    grouped = materialize(grouped.withColumn("group", coalesce("group", "fingerprint")))
    canonical = grouped.groupBy("group").agg(F.min("first").alias("first"))
    canonical = materialized_join(
        grouped.select("fingerprint", "group"), canonical, ["group"]
    ).drop("group")

    canonical_key = coalesce("first", "place")
    return restore_columns(
        materialized_join(rows, canonical, ["fingerprint"], "left"),
        fingerprinted,
        component_id=canonical_key["doc_id"],
        is_first=canonical_key["row"] == col("place.row"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs(doc_id, text, ...)`, keeping one row per group, with the smallest id."""
    fingerprinted = with_fingerprints(
        docs.select(carried(docs), "doc_id", "text"), shingle_words
    )
    return restore_columns(
        label_duplicate_groups(fingerprinted.drop("text"), max_distance).where(
            "is_first"
        ),
        docs,
    )


def _compute_fingerprints(texts: pa.StringArray, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    data, offsets = get_utf8_buffers(pc.binary_join_element_wise(words.values, "", " "))
    n_words = np.bincount(words.owners, minlength=len(texts))
    span = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words, n_words - span + 1, 0)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    starts = concat_ranges(lengths_to_offsets(n_words)[:-1], n_shingles)

    slices = map(
        slice,
        memoryview(offsets[starts]),
        memoryview(offsets[starts + span[text_indices]] - 1),
    )
    shingles = map(data.tobytes().__getitem__, slices)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )

    bit_counts = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        byte_counts = np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256)
        bit_counts.append(byte_counts.reshape(-1, 256) @ _BITS_OF_BYTE)
    bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())
