"""Bin completion (Korf, 2003): branch-and-bound bin packing that fills one whole bin per step.

Each step puts the longest remaining item in a new bin and tries its undominated completions,
fullest first. A branch is pruned once its wasted space plus a lower bound on future waste rules out
beating the incumbent. Best-fit decreasing provides the initial incumbent, and later ones by
completing partial solutions.
"""

from array import array
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np

Bin = tuple[int, ...]

# Complete the partial solution with best fit whenever the remaining items shrink by this factor.
FINISH_EVERY = 0.75


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[Bin]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residuals: list[int] = []
    for length in sorted(lengths, reverse=True):
        idx = bisect_left(residuals, length)
        if idx < len(residuals):
            residual = residuals.pop(idx)
            target_bin = bins_by_residual[residual].pop()
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        if residual > length:
            insort(residuals, residual - length)
            bins_by_residual[residual - length].append(target_bin)
    return [tuple(items) for items in bins]


def complete_bins(lengths: list[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items of length 1 to `capacity`. The result is optimal unless `max_steps` is reached."""
    remaining = _RemainingItems(lengths, capacity, max_steps)
    total = sum(lengths)
    lower_bound = -(-(total + remaining.certain_waste()) // capacity)
    incumbent = best_fit_decreasing(lengths, capacity)

    path: list[Bin] = []
    stack = [(remaining.completions((len(incumbent) - 1) * capacity - total), 0)]
    best_fit_threshold = FINISH_EVERY * len(lengths)
    while stack and len(incumbent) > lower_bound:
        completions, waste = stack[-1]
        del path[len(stack) - 1 :]
        next_bin = next(completions, None)
        if next_bin is None:
            if remaining.steps_left <= 0:
                return min(
                    incumbent,
                    path + best_fit_decreasing(remaining.items(), capacity),
                    key=len,
                )
            stack.pop()
            continue
        path.append(next_bin)
        waste += capacity - sum(next_bin)
        if remaining.size <= best_fit_threshold:
            best_fit_threshold = FINISH_EVERY * remaining.size
            incumbent = min(
                incumbent,
                path + best_fit_decreasing(remaining.items(), capacity),
                key=len,
            )
        waste_budget = (len(incumbent) - 1) * capacity - total - waste
        if remaining.size and remaining.certain_waste() <= waste_budget:
            stack.append((remaining.completions(waste_budget), waste))
    return incumbent


class _RemainingItems:
    """Multiset of unpacked items. Items a generator yields stay removed until it is resumed."""

    def __init__(self, lengths: list[int], capacity: int, max_steps: int):
        self.size = len(lengths)
        self.steps_left = max_steps
        self._capacity = capacity
        self._lengths = sorted(set(lengths))
        # These share one buffer: the array for fast scalar updates, the view for vectorised sums.
        self._counts = array("q", np.bincount(lengths, minlength=capacity + 1).tolist())
        self._histogram = np.frombuffer(self._counts, np.int64)
        self._small = np.arange((capacity + 1) // 2)

    def items(self) -> list[int]:
        return [length for length in self._lengths for _ in range(self._counts[length])]

    def certain_waste(self) -> int:
        """Return a lower bound on waste: unfillable space beside items longer than half a bin."""
        half = len(self._small)
        gap_counts = self._histogram[::-1][:half]
        item_counts = self._histogram[:half]
        return int(((gap_counts - item_counts) * self._small).cumsum().max())

    def completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins containing the longest item, fullest first, then fewest items."""
        longest = self._lengths[-1]
        residual = self._capacity - longest
        self._take(longest)
        # The longest item that fits dominates every other completion with an equal or smaller sum.
        num_fitting = bisect_right(self._lengths, residual)
        best_single = self._lengths[num_fitting - 1] if num_fitting else 0
        total = self._fullest(residual)
        while total >= max(residual - max_waste, best_single) and self.steps_left > 0:
            max_items = (
                min(self.size, total // self._lengths[0])
                if total > best_single
                else min(total, 1)
            )
            for count in range(-(-total // longest), max_items + 1):
                for completion in self._fillings(total, count, longest):
                    if not self._is_dominated(completion, residual - total):
                        yield (longest, *completion)
            total = self._fullest(total - 1)
        self._put(longest)

    def _fullest(self, limit: int) -> int:
        """Return the largest subset sum not exceeding `limit`, or -1 if `limit` is negative."""
        if limit < 0 or self._counts[limit]:
            return max(limit, -1)
        subset_sums, mask = 1, (2 << limit) - 1
        for length in self._lengths:
            if length > limit or subset_sums >> limit:
                break
            for _ in range(min(self._counts[length], limit // length)):
                subset_sums |= (subset_sums << length) & mask
            self.steps_left -= 1
        return subset_sums.bit_length() - 1

    def _fillings(self, total: int, count: int, max_length: int) -> Iterator[Bin]:
        """Like `_subsets`, but use the most common length first, while its complements remain."""
        mode = int(self._histogram.argmax())
        mode_count = self._counts[mode]
        min_copies = max(count - (self.size - mode_count), 0)
        for copies in reversed(
            range(min_copies, min(mode_count, count, total // max(mode, 1)) + 1)
        ):
            # Remove all copies while choosing the other items to avoid duplicate subsets.
            self._take(mode, mode_count)
            for rest in self._subsets(
                total - copies * mode, count - copies, max_length
            ):
                self._put(mode, mode_count - copies)
                yield (mode,) * copies + rest
                self._take(mode, mode_count - copies)
            self._put(mode, mode_count)

    def _subsets(self, total: int, count: int, max_length: int) -> Iterator[Bin]:
        """Yield `count`-item subsets summing to `total`, most balanced first to save short items."""
        self.steps_left -= 1
        if not count or not self.size:
            yield from [()] if count == total == 0 else []
            return
        upper_bound = min(max_length, total - (count - 1) * self._lengths[0])
        start = bisect_left(self._lengths, -(-total // count))
        for idx in range(start, bisect_right(self._lengths, upper_bound)):
            length = self._lengths[idx]
            if count == 2 and not self._counts[total - length]:
                continue
            if self.steps_left <= 0:
                return
            # All copies of a length are taken at once, which keeps the recursion shallow.
            min_copies = max(total - count * (length - 1), 1)
            for copies in range(
                min_copies, min(self._counts[length], count, total // length) + 1
            ):
                self._take(length, copies)
                for rest in self._subsets(
                    total - copies * length, count - copies, length - 1
                ):
                    yield (length,) * copies + rest
                self._put(length, copies)

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether a remaining item can be added, or replace a subset no longer than it."""
        # Bitsets: bit n is set if one item has length n, or if several sum to n, respectively.
        single_sums = multi_sums = 0
        for length in completion:
            multi_sums |= (single_sums | multi_sums) << length
            single_sums |= 1 << length
        swap_ranges = [
            (subset_sum + 1, subset_sum + waste) for subset_sum in {0, *completion}
        ]
        while multi_sums:
            subset_sum = multi_sums.bit_length() - 1
            swap_ranges.append((subset_sum, subset_sum + waste))
            multi_sums ^= 1 << subset_sum
        self.steps_left -= len(swap_ranges)
        lengths = self._lengths
        return any(
            bisect_left(lengths, low) < bisect_right(lengths, high)
            for low, high in swap_ranges
        )

    def _take(self, length: int, copies: int = 1) -> None:
        self.size -= copies
        self._counts[length] -= copies
        if copies and not self._counts[length]:
            del self._lengths[bisect_left(self._lengths, length)]

    def _put(self, length: int, copies: int = 1) -> None:
        if copies and not self._counts[length]:
            insort(self._lengths, length)
        self._counts[length] += copies
        self.size += copies
