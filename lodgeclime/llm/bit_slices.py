"""Arithmetic on bit-sliced indexes (Rinfret, O'Neil and O'Neil, 2001).

A *slice* is a bitmap with one bit per row, packed into 64-bit words. Slice i of an attribute holds
bit i of each row's two's complement value. The trailing array axes are (slice, word), so each
bitwise operation processes 64 rows at once.
"""

import numpy as np

ALL_ONES = ~np.uint64(0)
# Sums are accumulated in tiles of this many words so that their slices stay in the CPU cache.
TILE_WORDS = 16_384


def pack_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padded = np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=-1, bitorder="little")).view(
        "<u8"
    )


def build_bit_sliced_index(values: np.ndarray) -> np.ndarray:
    """Index integers of shape (row, attribute) using the fewest slices that fit all values."""
    num_bits = (
        int(np.where(values < 0, ~values, values).max(initial=0)).bit_length() + 1
    )
    return np.stack(
        [pack_bitmap((values.T >> bit & 1).astype(bool)) for bit in range(num_bits)],
        axis=1,
    )


def compute_weighted_sums(
    index: np.ndarray, weights: np.ndarray, width: int
) -> np.ndarray:
    """Return the bit-sliced inner products of each weight vector with all rows, plus 2^(width - 1).

    The bias makes every sum that fits in `width` bits non-negative, so no sign handling is needed.
    """
    weights = weights[:, : len(index)]
    # Since -x = ~x + 1, a negative weight multiplies the complement and adds a constant offset.
    offsets = np.maximum(-weights, 0).sum(axis=1).astype(np.uint64) + np.uint64(
        1 << width - 1
    )
    offset_slices = (
        offsets[:, None] >> np.arange(width, dtype=np.uint64) & np.uint64(1)
    ) * ALL_ONES
    sums = np.repeat(offset_slices[:, :, None], index.shape[-1], axis=2)
    carries = np.zeros_like(sums)
    tile_size = max(TILE_WORDS // sums[0].size, 1)
    for slices, column in zip(index, weights.T):
        factors, factor_idx = np.unique(column, return_inverse=True)
        products = _multiply_slices(
            slices[np.minimum(np.arange(width), len(slices) - 1)], factors
        )
        for start in range(0, len(weights), tile_size):
            tile = slice(start, start + tile_size)
            _carry_save_add(sums[tile], carries[tile], products[factor_idx[tile]])
    return _add_slices(sums, carries)


def select_top_k_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (sum, row) indices of the top `k` eligible rows per sum. Ties go to earlier rows."""
    selected = np.zeros_like(eligible)
    candidates = eligible
    for bit in reversed(range(sums.shape[1])):
        has_bit = candidates & sums[:, bit]
        exceeds_k = np.bitwise_count(selected | has_bit).sum(axis=1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, selected | has_bit)
        candidates = np.where(exceeds_k, has_bit, candidates ^ has_bit)
    # The remaining candidates are equal in every slice, so break ties by row index.
    num_needed = k - np.bitwise_count(selected).sum(axis=1, dtype=np.int64)
    sum_idx, row_idx = _find_set_bits(candidates)
    in_top_k = (
        np.arange(len(row_idx)) - np.searchsorted(sum_idx, sum_idx)
        < num_needed[sum_idx]
    )
    return tuple(
        np.concatenate(
            [_find_set_bits(selected), (sum_idx[in_top_k], row_idx[in_top_k])], axis=1
        )
    )


def decode_sums(
    sums: np.ndarray, sum_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Decode selected results of `compute_weighted_sums` to integers, removing the bias."""
    shifts = np.arange(sums.shape[1], dtype=np.uint64)
    bits = sums[sum_idx, :, row_idx // 64] >> (row_idx % 64).astype(np.uint64)[
        :, None
    ] & np.uint64(1)
    return ((bits << shifts).sum(axis=1) - (np.uint64(1) << shifts[-1])).view(np.int64)


def _multiply_slices(slices: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply by each |factor| using shift-and-add, complementing first for negative factors."""
    shifted = slices ^ ((factors < 0) * ALL_ONES)[:, None, None]
    magnitudes = np.abs(factors)
    sums = np.zeros_like(shifted)
    carries = np.zeros_like(shifted)
    for bit in range(int(magnitudes.max()).bit_length()):
        _carry_save_add(
            sums,
            carries,
            shifted & ((magnitudes >> bit & 1 > 0) * ALL_ONES)[:, None, None],
        )
        shifted[:, 1:], shifted[:, 0] = shifted[:, :-1], 0
    return _add_slices(sums, carries)


def _carry_save_add(sums: np.ndarray, carries: np.ndarray, terms: np.ndarray) -> None:
    """Add `terms` to a carry-save accumulator in place, across all slices. Overwrites `terms`."""
    generate = sums & carries
    propagate = sums ^ carries
    np.bitwise_xor(propagate, terms, out=sums)
    terms &= propagate
    np.bitwise_or(generate[:, :-1], terms[:, :-1], out=carries[:, 1:])


def _add_slices(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    result, carry = a ^ b, np.zeros_like(a[:, 0])
    for bit in range(a.shape[1]):
        carry_out = a[:, bit] & b[:, bit] | result[:, bit] & carry
        result[:, bit] ^= carry
        carry = carry_out
    return result


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bitmap_idx, word_idx = np.nonzero(bitmaps)
    bit_idx = np.flatnonzero(
        np.unpackbits(bitmaps[bitmap_idx, word_idx].view(np.uint8), bitorder="little")
    )
    return bitmap_idx[bit_idx // 64], word_idx[bit_idx // 64] * 64 + bit_idx % 64
