"""Covering LSH (Pagh, 2016): link 64-bit fingerprints within a Hamming radius, with full recall.

Each bit position gets a non-zero label of radius + 1 bits, and each non-zero vector v of that size
defines one mask: the positions whose label has odd parity with v. The labels of at most `radius`
differing positions can't span the whole space, so some v has even parity with them all. Its mask
excludes every differing bit, and the two fingerprints share a bucket in that table.

Fingerprints in a hot bucket agree on its mask, so repeating the construction on the remaining bits
splits the bucket with the same guarantee. Each split halves the number of bits that can still vary.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col, lit, pmod, xxhash64

from lodgeclime.operators.components import find_local_components
from lodgeclime.operators.joins import estimate_memory_bytes, sized_join
from lodgeclime.sources.scratch import materialize, materialize_with_metrics

HOT_BUCKET_SIZE = 8192
# Hot buckets are detected by sampling, with this many samples expected from one at the threshold.
# Sampling only affects where fingerprints are compared, so it can't cause missed matches.
HOT_BUCKET_SAMPLE_SIZE = 64
PENDING_LINKS = 100_000


def build_covering_masks(radius: int, base_mask: int = 0) -> np.ndarray:
    """Return 2^(radius + 1) - 1 masks, each adding about half of the unset bits to `base_mask`."""
    vectors = np.arange(1, 2 << radius)
    parity = (np.bitwise_count(vectors[:, None] & vectors) & 1).astype(np.int64)
    masks = np.full(len(vectors), base_mask, np.int64)
    widths = np.zeros(len(vectors))
    for idx, bit in enumerate(bit for bit in range(64) if not base_mask >> bit & 1):
        # Assign basis labels first so every mask gains a bit, then greedily widen the narrowest.
        label = (1 << idx) - 1 if idx <= radius else np.argmax(parity @ 0.5**widths)
        masks |= parity[label] << bit
        widths += parity[label]
    return masks


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, hot_bucket_size: int = HOT_BUCKET_SIZE
) -> DataFrame:
    """Return edges `(a, b)` linking near-duplicates among distinct `fingerprint` values.

    The connected components match those formed by all pairs within `radius`. Each bucket emits a
    spanning forest of its matching pairs, so it never has more edges than members.
    """
    sample_modulus = max(hot_bucket_size // HOT_BUCKET_SAMPLE_SIZE, 1)
    is_sampled = pmod(xxhash64("fingerprint"), lit(sample_modulus)) == 0
    is_hot = (col("count") * sample_modulus > hot_bucket_size) & (
        bit_count("mask") < 64 - radius
    )
    bucket_cols = ["mask", "key"]

    members = fingerprints.select(lit(0).cast("long").alias("mask"), "fingerprint")
    non_hot_dfs = []
    while True:
        entries = _build_bucket_entries(members, radius)
        sample_counts = (
            _build_bucket_entries(members.where(is_sampled), radius)
            .groupBy(*bucket_cols)
            .count()
        )
        hot_buckets = sample_counts.where(is_hot).select(*bucket_cols)
        hot_buckets, metrics = materialize_with_metrics(
            hot_buckets, bytes=estimate_memory_bytes(hot_buckets)
        )
        if not metrics["bytes"]:
            break
        non_hot_dfs.append(
            sized_join(entries, hot_buckets, metrics["bytes"], bucket_cols, "left_anti")
        )
        members = materialize(
            sized_join(entries, hot_buckets, metrics["bytes"], bucket_cols, "left_semi")
        )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket_ids, values in _iter_complete_buckets(batches):
            roots = _find_component_roots(bucket_ids, values, radius)
            non_root = roots != np.arange(len(values))
            yield pa.record_batch({"a": values[non_root], "b": values[roots[non_root]]})

    key = col("fingerprint").bitwiseAND(col("mask"))
    entries = reduce(DataFrame.unionByName, non_hot_dfs, entries).select(
        "mask", "fingerprint"
    )
    sorted_entries = entries.repartition("mask", key).sortWithinPartitions(
        key, "mask", "fingerprint"
    )
    return materialize(
        sorted_entries.mapInArrow(emit_edges, "a long, b long").distinct()
    )


def _build_bucket_entries(members: DataFrame, radius: int) -> DataFrame:
    """Explode each row into one per covering mask extending its `mask`, and add the bucket `key`."""

    def explode_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent_masks, parent_idx = np.unique(
                batch["mask"].to_numpy(), return_inverse=True
            )
            child_masks = np.stack(
                [build_covering_masks(radius, int(mask)) for mask in parent_masks]
            )
            values = np.repeat(batch["fingerprint"].to_numpy(), child_masks.shape[1])
            yield pa.record_batch(
                {"mask": child_masks[parent_idx].ravel(), "fingerprint": values}
            )

    entries = members.select("mask", "fingerprint")
    entries = entries.mapInArrow(explode_masks, "mask long, fingerprint long")
    return entries.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted entries on bucket boundaries, yielding (bucket IDs, fingerprints)."""
    masks = values = np.zeros(0, np.int64)
    for batch in batches:
        masks = np.concatenate([masks, batch["mask"].to_numpy()])
        values = np.concatenate([values, batch["fingerprint"].to_numpy()])
        keys = masks & values
        is_start = np.concatenate(
            [[True], (masks[1:] != masks[:-1]) | (keys[1:] != keys[:-1])]
        )
        last_start = np.flatnonzero(is_start)[-1]
        yield np.cumsum(is_start[:last_start]), values[:last_start]
        masks = masks[last_start:]
        values = values[last_start:]
    yield np.zeros(len(values), np.int64), values


def _find_component_roots(
    bucket_ids: np.ndarray, values: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each entry's component, linking same-bucket pairs within `radius`."""
    roots = np.arange(len(values))
    max_offsets = np.searchsorted(bucket_ids, bucket_ids, side="right") - 1 - roots
    active = np.flatnonzero(max_offsets)
    offset = 1
    pending_edges = []
    pending_count = 0
    while len(active):
        diff_bits = (values[active] ^ values[active + offset]).view(np.uint64)
        matches = active[np.bitwise_count(diff_bits) <= radius]
        matches = matches[roots[matches] != roots[matches + offset]]
        pending_edges.append([roots[matches], roots[matches + offset]])
        pending_count += len(matches)
        active = active[max_offsets[active] > offset]
        offset = offset + 1
        if pending_count > PENDING_LINKS or not len(active):
            nodes, new_roots = find_local_components(
                *np.concatenate(pending_edges, axis=1)
            )
            roots[nodes] = new_roots
            roots = roots[roots]
            pending_edges = []
            pending_count = 0
    return roots
