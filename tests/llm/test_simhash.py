"""Tests that covering masks find every pair within the Hamming radius and that groups match brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lodgeclime.llm import queries
from lodgeclime.llm.covering import build_covering_masks
from lodgeclime.llm.simhash import (
    drop_near_duplicates,
    label_duplicate_groups,
    with_fingerprints,
)
from tests.llm.support import make_edge_case_documents, read_table_rows, split_words
from tests.support import assert_same_rows, session_settings, to_sorted_tuples


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def to_signed_int64(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def reference_groups(fingerprints, radius):
    """Return the smallest index in each fingerprint's connected component, comparing all pairs."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = np.arange(len(values))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(values)).min(axis=1)
    ):
        labels = next_labels
    return labels.tolist()


def test_every_four_bit_difference_is_excluded_by_some_mask():
    masks = build_covering_masks(4).view(np.uint64)
    differences = np.fromiter(
        map(sum, combinations([1 << n for n in range(64)], 4)), np.uint64
    )
    assert len(masks) == 31 and np.bitwise_count(masks).min() >= 30
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()


def test_refined_masks_extend_parent_mask_and_cover_free_bits():
    parent_mask = 0
    while (free_bits := [1 << n for n in range(64) if not parent_mask >> n & 1])[2:]:
        masks = [int(mask) for mask in build_covering_masks(2, parent_mask)]
        assert all(mask & parent_mask == parent_mask != mask for mask in masks)
        assert all(
            any(not mask & (a | b) for mask in masks)
            for a, b in combinations(free_bits, 2)
        )
        parent_mask = masks[-1]


def test_fingerprints_match_reference_on_edge_case_documents(odd_docs):
    expected = [
        (row[0], to_signed_int64(reference_fingerprint(row[1])))
        for row in make_edge_case_documents()
    ]
    assert_same_rows(
        with_fingerprints(odd_docs).select("doc_id", "fingerprint"), expected
    )


@pytest.mark.parametrize(("radius", "crowded"), [(4, 8192), (4, 100), (2, 10), (0, 10)])
def test_duplicate_groups_match_brute_force(spark, frame, monkeypatch, radius, crowded):
    monkeypatch.setattr("lodgeclime.llm.covering.PENDING_LINKS", 20)
    rng = random.Random(radius)

    def flip_random_bits(value, count, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    centre, chain = rng.getrandbits(64), [2**64 - 1]
    for step in range(60):
        chain.append(flip_random_bits(chain[-1], radius + (step % 10 == 9)))
    fingerprints = (
        [flip_random_bits(centre, rng.randint(0, 9), 24) for _ in range(500)]
        + chain
        + [0] * 50
    )
    rng.shuffle(fingerprints)
    docs = frame(
        list(enumerate(map(to_signed_int64, fingerprints))),
        "doc_id long, fingerprint long",
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}
    ):
        actual = to_sorted_tuples(
            label_duplicate_groups(docs, radius, crowded).select(
                "doc_id", "component_id"
            )
        )
    assert actual == list(enumerate(reference_groups(fingerprints, radius)))


@pytest.mark.usefixtures("either_size")
def test_deduplication_keeps_one_row_per_group(
    odd_docs, with_clashing_columns, assert_clashing_columns_kept
):
    docs = with_clashing_columns(odd_docs).withColumn("fingerprint", odd_docs.lang)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [
        doc_id for (doc_id,) in to_sorted_tuples(deduplicated.select("doc_id"))
    ] == [-7, 0, *range(3, 12), 50, None]
    assert_clashing_columns_kept(deduplicated)


def test_deduplication_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    docs = sorted(read_table_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"])
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    expected = [
        (doc["doc_id"], f"{fingerprint:016x}", docs[root_index]["doc_id"])
        for doc, fingerprint, root_index in zip(
            docs, fingerprints, reference_groups(fingerprints, 4)
        )
    ]
    assert to_sorted_tuples(queries.near_duplicate_groups(spark, data_dir)) == expected
