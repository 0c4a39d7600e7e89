"""Tests that bit-sliced arithmetic gives exact inner products and that top-k search matches brute force."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from lodgeclime.llm import bit_slices, queries, sql
from lodgeclime.llm.top_k import build_index, quantise, search
from tests.llm.support import SCHEMAS, assert_matches_corpus_sql, write_corpus
from tests.support import NAN, to_sorted_tuples

EMBEDDINGS_SCHEMA = SCHEMAS["embeddings"]
INVALID_EMBEDDINGS = [
    (900, None),
    (None, [1.0, 1.0]),
    *[(920, [1.0, x]) for x in (None, NAN, -math.inf)],
]


def brute_force_top_k(rows, k):
    matches = []
    for query_id, query in rows:
        scores = [
            (
                -sum(
                    math.floor(4 * a) * math.floor(4 * b)
                    for a, b in zip(query, candidate)
                ),
                vec_id,
            )
            for vec_id, candidate in rows
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        matches += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in ranked
        ]
    return sorted(matches)


@pytest.mark.parametrize(("size", "width"), [(1, 5), (40, 16), (2**29, 64)])
def test_bit_slices_compute_exact_inner_products_and_top_k_rows(size, width):
    rng = np.random.default_rng(size)
    values, weights = (rng.integers(-size, size + 1, (count, 7)) for count in (150, 9))
    sums = bit_slices.compute_weighted_sums(
        bit_slices.build_bit_sliced_index(values), weights, width
    )
    scores = weights @ values.T
    query_indices, row_indices = np.indices(scores.shape).reshape(2, -1)
    assert np.array_equal(
        bit_slices.decode_sums(sums, query_indices, row_indices), scores.ravel()
    )

    eligible = rng.random(scores.shape) < 0.8
    query_indices, row_indices = bit_slices.select_top_k_rows(
        sums, bit_slices.pack_bitmap(eligible), 10
    )
    for query_index, query_scores in enumerate(scores):
        expected = sorted(
            np.flatnonzero(eligible[query_index]),
            key=lambda row: (-query_scores[row], row),
        )[:10]
        assert sorted(row_indices[query_indices == query_index]) == sorted(expected)


@pytest.mark.parametrize("k", [3, 500])
def test_multi_block_search_matches_brute_force(frame, with_clashing_columns, k):
    rng = np.random.default_rng(k)
    rows = [(n - 20, rng.normal(size=5).tolist()) for n in range(100)]
    rows += [(200 + n, [0.5] * 5) for n in range(60)] + [(7, [1.0, -1.0])] * 2
    rows += [(300, []), (301, [0.0] * 5), (302, [-1e-9] * 9), (303, [1e6, -1e6])]
    vectors = quantise(
        with_clashing_columns(frame(rows + INVALID_EMBEDDINGS, EMBEDDINGS_SCHEMA)), 4
    )
    result = search(build_index(vectors, block_rows=12), vectors, k, block_rows=70)
    assert to_sorted_tuples(result) == brute_force_top_k(rows, k)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0, 2.0])], [(0, [1.0, 2.0]), (1, [0.5, -0.01])]]
)
def test_query_matches_sql_on_small_inputs_and_invalid_vectors(spark, tmp_path, rows):
    tables_dir = write_corpus(tmp_path, embeddings=rows and rows + INVALID_EMBEDDINGS)
    result = queries.best_matching_vectors(spark, tables_dir)
    assert_matches_corpus_sql(result, tables_dir, sql.BEST_MATCHING_VECTORS)


def test_empty_vectors_score_zero(frame):
    vectors = quantise(frame([(1, []), (2, [])], EMBEDDINGS_SCHEMA), 64)
    assert to_sorted_tuples(search(build_index(vectors), vectors, 5)) == [
        (1, 1, 2, 0),
        (2, 1, 1, 0),
    ]


def test_search_raises_on_64_bit_score_overflow(frame):
    vectors = quantise(frame([(1, [1e30]), (2, [1e30])], EMBEDDINGS_SCHEMA), 64)
    with pytest.raises(PythonException, match="too large for 64-bit scores"):
        search(build_index(vectors), vectors, 1).collect()


def test_query_matches_sql_on_sample_data(spark, data_dir):
    result = queries.best_matching_vectors(spark, data_dir)
    assert_matches_corpus_sql(result, data_dir, sql.BEST_MATCHING_VECTORS)
