"""Tests that bin completion is optimal and that packing places every token exactly once."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from lodgeclime.llm import queries
from lodgeclime.llm.bin_completion import best_fit_decreasing, complete_bins
from lodgeclime.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from lodgeclime.llm.tokens import tokenizer_file
from tests.llm.support import (
    checksum,
    make_edge_case_documents,
    read_table_rows,
    token_ids,
    unpack_token_ids,
)
from tests.support import partition_sizes, to_sorted_tuples

PIECES_SCHEMA = "doc_id long, piece int, length long"


def optimal_bin_count(lengths, capacity):
    """Return the minimum bin count by dynamic programming, minimizing (bins, last bin's load) per subset."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        candidates = [
            (*best[subset ^ 1 << n], size)
            for n, size in enumerate(lengths)
            if subset >> n & 1
        ]
        same_bin = [
            (bins, used + size)
            for bins, used, size in candidates
            if used + size <= capacity
        ]
        best.append(min(same_bin + [(bins + 1, size) for bins, _, size in candidates]))
    return best[-1][0]


def reference_pieces(text, capacity):
    """Return the expected (piece index, start offset, token IDs) for each piece of the text."""
    ids = [*token_ids(text), 0]
    ends = range(len(ids), 0, -capacity)[::-1]
    starts = [0, *ends[:-1]]
    return [
        (n, start, ids[start:end]) for n, (start, end) in enumerate(zip(starts, ends))
    ]


def count_gapless_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


def test_bin_completion_matches_exhaustive_search():
    rng, wins_over_best_fit = random.Random(1), 0
    for _ in range(400):
        capacity = rng.choice([10, 31, 100])
        low, high = rng.choice([(1, capacity), (capacity // 6, capacity // 2 + 1)])
        lengths = [rng.randint(low, high) for _ in range(rng.randint(1, 11))]
        bins = complete_bins(lengths, capacity, max_steps=10**6)
        assert (
            sorted(sum(bins, ())) == sorted(lengths) and max(map(sum, bins)) <= capacity
        )
        assert len(bins) == optimal_bin_count(lengths, capacity)
        wins_over_best_fit += len(bins) < len(best_fit_decreasing(lengths, capacity))
    assert wins_over_best_fit >= 5


@pytest.mark.parametrize("max_steps", [0, 50, 5000, 100_000])
def test_step_limited_search_is_valid_and_no_worse_than_best_fit(max_steps):
    rng = random.Random(2)
    lengths = [2 * rng.randint(100, 450) for _ in range(3000)]
    bins = complete_bins(lengths, 2047, max_steps)
    assert sorted(sum(bins, ())) == sorted(lengths) and max(map(sum, bins)) <= 2047
    assert len(bins) <= len(best_fit_decreasing(lengths, 2047))


def test_skewed_lengths_pack_into_minimum_bins():
    rng = random.Random(3)
    lengths = [450] * 1000 + [
        min(int(rng.lognormvariate(5.7, 0.8)), 2048) for _ in range(2000)
    ]
    lower_bound = math.ceil(sum(lengths) / 2048)
    assert (
        len(complete_bins(lengths, 2048, 300_000))
        == lower_bound
        < len(best_fit_decreasing(lengths, 2048))
    )


def test_bin_completion_handles_thousands_of_pieces_per_bin():
    lengths = [5001, 5001, 3, 3] + [2] * 3188
    assert len(best_fit_decreasing(lengths, 8192)) == 3
    assert len(complete_bins(lengths, 8192, 100_000)) == 2


def test_edge_case_documents_are_split_and_packed_without_token_loss(
    odd_docs, with_clashing_columns
):
    pieces = tokenize_into_pieces(
        with_clashing_columns(odd_docs), tokenizer_file(), 256, 0
    )
    packed = pack_pieces(pieces, 256, group_pieces=500)
    rows = packed.collect()
    expected = Counter(
        (doc_id, piece_index, start, tuple(ids))
        for doc_id, text, *_ in make_edge_case_documents()
        for piece_index, start, ids in reference_pieces(text, 256)
    )
    assert (
        Counter((*row[:3], tuple(unpack_token_ids(row.ids))) for row in rows)
        == expected
    )

    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed).collect()
    }
    assert len(sequences) == count_gapless_sequences(rows, 256)
    for row in rows:
        assert sequences[row.sequence_id][row.offset :][
            : row.length
        ] == unpack_token_ids(row.ids)


def test_packing_is_deterministic(
    frame, with_clashing_columns, assert_clashing_columns_kept
):
    rows = [(n, 0, n * 37 % 100 + 1) for n in range(300)]
    baseline = pack_pieces(frame(rows, PIECES_SCHEMA), 100, group_pieces=70)
    repacked = pack_pieces(
        with_clashing_columns(frame(rows[::-1], PIECES_SCHEMA).repartition(5)), 100, 70
    )
    assert to_sorted_tuples(baseline) == to_sorted_tuples(
        repacked.select(baseline.columns)
    )
    assert_clashing_columns_kept(repacked)


def test_identical_pieces_are_distributed_across_groups(frame, either_size):
    packed = pack_pieces(
        frame([(None, 0, 5)] * 3000, PIECES_SCHEMA), 10, group_pieces=100
    )
    assert max(partition_sizes(packed)) < 1800
    assert count_gapless_sequences(packed.collect(), 10) <= 1500 + 15


def test_task_count_scales_with_pieces_regardless_of_shuffle_partitions(frame):
    packed = pack_pieces(
        frame([(n, 0, 5) for n in range(3200)], PIECES_SCHEMA), 10, group_pieces=10
    )
    sizes = partition_sizes(packed)
    assert len(sizes) == 20 and sum(sizes) == 3200


def test_packing_handles_empty_input_and_rejects_oversized_piece(frame, no_docs):
    assert (
        pack_pieces(tokenize_into_pieces(no_docs, tokenizer_file(), 8, 0), 8).count()
        == 0
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(frame([(1, 0, 9)], PIECES_SCHEMA), 8)


def test_sample_documents_pack_into_minimum_sequences(spark, data_dir):
    rows = queries.packed_pieces(spark, data_dir).collect()
    expected = [
        (doc["doc_id"], piece_index, start, len(ids), checksum(ids))
        for doc in read_table_rows(data_dir, "documents")
        for piece_index, start, ids in reference_pieces(doc["text"], 2048)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert count_gapless_sequences(rows, 2048) == math.ceil(
        sum(row.length for row in rows) / 2048
    )
