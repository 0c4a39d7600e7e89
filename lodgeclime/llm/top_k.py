"""Exact top-k inner product search over quantised vectors, using a bit-sliced index.

The index has one row per block of vectors. Each task scores one query block against a bounded
stripe of index blocks and emits only the top `k` hits per query, so nothing is broadcast.

Rows with a null id, a null vector, or a null or non-finite component are ignored. Short vectors
are zero-padded. Duplicate rows are kept, both as candidates and as queries, and a query never
matches a row with its own id. Vectors whose scores could overflow 64 bits raise an error.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from lodgeclime.llm import bit_slices
from lodgeclime.operators.joins import get_shuffle_partitions
from lodgeclime.sources.scratch import materialize, materialize_with_metrics

INDEX_BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 2048
STRIPE_BYTES = 32 << 20
INDEX_SCHEMA = (
    "block long, ids binary, slices binary, dimensions int, bits int, max_norm double"
)
HITS_SCHEMA = "query long, query_id long, vec_id long, score long"


def quantise(vectors: DataFrame, scale: float) -> DataFrame:
    """Quantise valid rows of `vectors(vec_id, embedding)` to `vec_id, values`: floor(scale * x)."""
    components = col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    values = transform(components, lambda x: floor(x * scale))
    valid_vectors = vectors.where(is_finite & isnotnull("vec_id"))
    return valid_vectors.select(col("vec_id").cast("long"), values.alias("values"))


def build_index(quantised: DataFrame, block_rows: int = INDEX_BLOCK_ROWS) -> DataFrame:
    """Build a bit-sliced index in blocks of about `block_rows` rows. It can be saved for reuse."""

    def build_index_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        values = _to_matrix(rows["values"])
        slices = bit_slices.build_bit_sliced_index(values)
        block = {
            "block": rows["block"][:1],
            "ids": [rows["vec_id"].to_numpy().astype("<i8").tobytes()],
            "slices": [slices.tobytes()],
            "dimensions": np.int32([slices.shape[0]]),
            "bits": np.int32([slices.shape[1]]),
            "max_norm": [_max_norm(values)],
        }
        return pa.table(block)

    blocks, _ = _assign_blocks(quantised, block_rows)
    return materialize(
        blocks.groupBy("block").applyInArrow(build_index_block, INDEX_SCHEMA)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = QUERY_BLOCK_ROWS
) -> DataFrame:
    """Return the top `k` `query_id, rank, vec_id, score` per quantised query; lower ids win ties."""
    queries, n_query_blocks = _assign_blocks(queries, block_rows)
    n_index_blocks, index_bytes = index.agg(
        F.count("*"), F.sum(octet_length("slices"))
    ).first()
    n_partitions = get_shuffle_partitions(index)
    stripes_for_parallelism = min(
        math.ceil(n_partitions / n_query_blocks), n_index_blocks
    )
    n_stripes = max(
        math.ceil((index_bytes or 0) / STRIPE_BYTES), stripes_for_parallelism, 1
    )

    def search_stripe(query_block: pa.Table, stripe: pa.Table) -> pa.Table:
        query_ids = query_block["vec_id"].to_numpy()
        weights = _to_matrix(query_block["values"])
        top_hits = np.zeros((3, 0), np.int64)
        for row in range(len(stripe) if len(query_block) else 0):
            hits = _search_block(
                stripe.slice(row, 1).to_pylist()[0], query_ids, weights, k
            )
            top_hits = _select_top_k(np.concatenate([top_hits, hits], axis=1), k)
        query_indices, vec_ids, scores = top_hits
        columns = [
            query_block["row"].to_numpy()[query_indices],
            query_ids[query_indices],
            vec_ids,
            scores,
        ]
        return pa.table(columns, ["query", "query_id", "vec_id", "score"])

    tile_keys = ["block", "stripe"]
    n_partitions = min(n_partitions, 4 * n_query_blocks * n_stripes)
    query_tiles = queries.withColumn("stripe", _explode_range(n_stripes)).repartition(
        n_partitions, *tile_keys
    )
    index_tiles = index.withColumn("stripe", col("block") % n_stripes)
    index_tiles = index_tiles.withColumn(
        "block", _explode_range(n_query_blocks)
    ).repartition(n_partitions, *tile_keys)
    hits = (
        query_tiles.groupBy(*tile_keys)
        .cogroup(index_tiles.groupBy(*tile_keys))
        .applyInArrow(search_stripe, HITS_SCHEMA)
    )

    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k)


def _search_block(
    block: dict, query_ids: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Return the query index, vector id and score of each query's top `k` hits in one block."""
    ids = np.frombuffer(block["ids"], "<i8")
    shape = block["dimensions"], block["bits"], math.ceil(len(ids) / 64)
    slices = np.frombuffer(block["slices"], "<u8").reshape(shape)
    # An inner product is bounded by the product of the norms; the margin covers rounding error.
    bit_width = (
        math.ceil(block["max_norm"] * _max_norm(weights) * (1 + 1e-9)).bit_length() + 1
    )
    if bit_width > 64:
        raise OverflowError(
            "the vectors are too large for 64-bit scores; use a smaller scale"
        )
    sums = bit_slices.compute_weighted_sums(slices, weights, bit_width)
    query_indices, rows = bit_slices.select_top_k_rows(
        sums, bit_slices.pack_bitmap(ids != query_ids[:, None]), k
    )
    return np.stack(
        [query_indices, ids[rows], bit_slices.decode_sums(sums, query_indices, rows)]
    )


def _select_top_k(hits: np.ndarray, k: int) -> np.ndarray:
    query_indices, ids, scores = hits
    hits = hits[:, np.lexsort([ids, -scores, query_indices])]
    return hits[
        :, np.arange(len(query_indices)) - np.searchsorted(hits[0], hits[0]) < k
    ]


def _assign_blocks(vectors: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Return the vectors with a stable `row` id and a `block` added, and the number of blocks."""
    numbered = vectors.select(
        "vec_id", "values", monotonically_increasing_id().alias("row")
    )
    numbered, metrics = materialize_with_metrics(numbered, rows=F.count("*"))
    n_blocks = max(math.ceil(metrics["rows"] / block_rows), 1)
    return numbered.withColumn("block", pmod(xxhash64("row"), lit(n_blocks))), n_blocks


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1).cast("long")))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _max_norm(matrix: np.ndarray) -> float:
    return float(np.sqrt(np.square(matrix, dtype=float).sum(axis=1).max()))
