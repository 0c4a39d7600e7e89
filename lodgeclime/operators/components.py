"""Connected components of a graph of any size and diameter.

Each iteration range-partitions the edges, and every task contracts its edges into stars centred
on the smallest nodes. A node in several stars links their centres, and those links form the much
smaller graph of the next iteration. Once the remaining links fit in one chunk, a final iteration
processes them in a single partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, inline, struct

from lodgeclime.operators.joins import salted_join
from lodgeclime.sources.scratch import materialize_with_metrics

EDGES_PER_CHUNK = 4_000_000


def connected_components(
    edges: DataFrame, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` of bigint `edges(a, b)` with `component`, its smallest reachable node."""
    labels_by_iteration, fits_one_chunk = [], False
    while True:
        needs_merge = col("centre") != col("component")
        stars = _contract_to_stars(edges, chunk_edges, fits_one_chunk)
        stars, metrics = materialize_with_metrics(stars, ties=count_if(needs_merge))
        labels_by_iteration.append(stars.select("node", "component").distinct())
        if not metrics["ties"]:
            break
        edges = stars.where(needs_merge).select(
            col("centre").alias("a"), col("component").alias("b")
        )
        edges = edges.distinct()
        fits_one_chunk = 2 * metrics["ties"] <= chunk_edges

    labels = labels_by_iteration.pop()
    for previous_labels in reversed(labels_by_iteration):
        labels = salted_join(
            previous_labels, labels.toDF("component", "merged"), ["component"], "left"
        )
        labels = labels.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return labels


def _contract_to_stars(
    edges: DataFrame, chunk_edges: int, fits_one_chunk: bool
) -> DataFrame:
    """Return each node with the centre of every star it is in, and the minimum as `component`."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_edges):
            nodes, centres = find_local_components(
                chunk["a"].to_numpy(), chunk["b"].to_numpy()
            )
            yield pa.record_batch({"node": nodes, "centre": centres})

    reversed_edge = struct(col("b").alias("a"), col("a").alias("b"))
    symmetric = edges.select(inline(array(struct("a", "b"), reversed_edge)))
    # Range partitioning on both endpoints co-locates a node's edges but splits high-degree nodes.
    # Sorting ensures that a retried task produces the same chunks, and therefore the same stars.
    partitioned = (
        symmetric.repartition(1)
        if fits_one_chunk
        else symmetric.repartitionByRange("a", "b")
    )
    stars = partitioned.sortWithinPartitions("a", "b").mapInArrow(
        contract_partition, "node long, centre long"
    )
    return stars.withColumn(
        "component", F.min("centre").over(Window.partitionBy("node"))
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= chunk_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes and the smallest node each can reach, using hooking and shortcutting."""
    nodes, index = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(index, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return nodes, nodes[parent]
