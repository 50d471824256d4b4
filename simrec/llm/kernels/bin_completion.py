"""Bin packing on a histogram of lengths: best-fit decreasing, improved by bin completion.

``counts[n]`` is the number of items of length ``n``, and the capacity is the last index. A plan
lists bin patterns with their counts, so its size does not depend on the number of items.
The search follows Korf, "A New Algorithm for Optimal Bin Packing" (2002).
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Complete the partial solution with best fit whenever the search depth is a multiple of this.
INCUMBENT_INTERVAL = 32

# Approximate cost of bounding a node, in steps. One step examines one item length.
NODE_STEPS = 100


class BinPattern(NamedTuple):
    """The item lengths in a bin, longest first, and the number of bins using this pattern."""

    lengths: tuple[int, ...]
    bins: int


def bin_count(plan: list[BinPattern]) -> int:
    """Return the number of bins used by a plan."""
    return sum(pattern.bins for pattern in plan)


def best_fit_decreasing(counts: np.ndarray) -> list[BinPattern]:
    """Pack items longest first, assigning each to the fullest bin it fits in."""
    capacity = len(counts) - 1
    groups: list[tuple[int, tuple[int, ...], int]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(groups, (length,))
            free_space, lengths, bins = (
                groups.pop(index) if index < len(groups) else (capacity, (), remaining)
            )
            per_bin = min(free_space // length, remaining)
            filled = min(bins, remaining // per_bin)
            insort(
                groups,
                (free_space - per_bin * length, lengths + (length,) * per_bin, filled),
            )
            if lengths and filled < bins:
                insort(groups, (free_space, lengths, bins - filled))
            remaining -= filled * per_bin
    return [BinPattern(lengths, bins) for _, lengths, bins in groups]


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on bins from total volume plus unavoidable waste beside long items."""
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    lower_half = slice((capacity + 1) // 2)
    waste = np.cumsum(
        (counts[::-1][lower_half] - counts[lower_half]) * lengths[lower_half]
    ).max()
    return -(-int(counts @ lengths + waste) // capacity)


def complete_bins(counts: np.ndarray, max_steps: int) -> list[BinPattern]:
    """Return the best plan found within ``max_steps``, which is optimal if the search ends early.

    The plan always packs every item and never uses more bins than best-fit decreasing.
    """
    return _BranchAndBoundSearch(counts.copy(), max_steps).run()


class _BranchAndBoundSearch:
    """Depth-first branch and bound; each branch completes the bin of the longest remaining item."""

    def __init__(self, counts: np.ndarray, max_steps: int) -> None:
        self.counts, self.steps = counts, max_steps
        self.capacity = len(counts) - 1
        self.path: list[BinPattern] = []
        self.used = 0
        self.best = best_fit_decreasing(counts)
        self.best_bins = bin_count(self.best)

    def run(self) -> list[BinPattern]:
        lower_bound = bin_count_lower_bound(self.counts)
        stack = [self._branches()]
        while stack and self.steps > 0 and self.best_bins > lower_bound:
            pattern = next(stack[-1], None)
            if pattern is None:
                stack.pop()
                if self.path:
                    self._book(self.path.pop(), -1)
                continue
            self.path.append(pattern)
            self._book(pattern, 1)
            if len(self.path) % INCUMBENT_INTERVAL == 0 or not self.counts.any():
                self._offer(self.path + best_fit_decreasing(self.counts))
            stack.append(self._branches())
        return self.best

    def _book(self, pattern: BinPattern, sign: int) -> None:
        np.subtract.at(self.counts, list(pattern.lengths), sign * pattern.bins)
        self.used += sign * pattern.bins

    def _offer(self, plan: list[BinPattern]) -> None:
        self.steps -= len(self.counts) + len(plan)
        if bin_count(plan) < self.best_bins:
            self.best, self.best_bins = plan, bin_count(plan)

    def _branches(self) -> Iterator[BinPattern]:
        """Yield undominated patterns containing the longest item, in order of increasing waste.

        Stops once no remaining pattern can improve on the best plan.
        """
        self.steps -= NODE_STEPS
        lower_bound = self.used + bin_count_lower_bound(self.counts)
        if lower_bound >= self.best_bins:
            return
        item_lengths = np.flatnonzero(self.counts)
        longest = int(item_lengths[-1])
        volume = int(self.counts[item_lengths] @ item_lengths)
        free_space = self.capacity - longest
        candidates = item_lengths[item_lengths <= free_space]
        available = Counter(
            dict(zip(candidates.tolist(), self.counts[candidates].tolist()))
        )
        available -= Counter([longest])
        subset_sums = _subset_sums(available, free_space)
        self.steps -= len(available)
        totals_mask = subset_sums[-1]
        while totals_mask:
            total = totals_mask.bit_length() - 1
            totals_mask ^= 1 << total
            max_waste = (self.best_bins - 1 - self.used) * self.capacity - volume
            if free_space - total > max_waste or lower_bound >= self.best_bins:
                return
            for completion in self._completions(
                available, subset_sums, total, free_space - total
            ):
                lengths = (longest, *completion)
                max_bins = min(
                    int(self.counts[n]) // per_bin
                    for n, per_bin in Counter(lengths).items()
                )
                yield BinPattern(lengths, max_bins)
                if max_bins > 1:
                    yield BinPattern(lengths, 1)

    def _completions(
        self, available: Counter, subset_sums: list[int], total: int, waste: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield undominated multisets of ``available`` summing to ``total``, long items first."""
        lengths = list(available)
        available_mask = sum(1 << length for length in lengths)
        stack = [((), len(lengths), total, available_mask)]
        while stack and self.steps > 0:
            chosen, end, remaining, unused_mask = stack.pop()
            self.steps -= 1 + len(chosen) + waste
            # Lengths below the last one chosen may still be selected, so they cannot dominate yet.
            excluded_mask = (
                unused_mask >> chosen[-1] << chosen[-1]
                if remaining and chosen
                else unused_mask
            )
            if (chosen or not remaining) and _is_dominated(
                chosen, excluded_mask, waste
            ):
                continue
            if not remaining:
                yield chosen
                continue
            end = min(end, bisect_right(lengths, remaining))
            self.steps -= end
            for index, length in enumerate(lengths[:end]):
                for count in range(1, min(available[length], remaining // length) + 1):
                    if (
                        subset_sums[index]
                        >> (next_remaining := remaining - count * length)
                        & 1
                    ):
                        next_mask = (
                            unused_mask ^ (1 << length)
                            if count == available[length]
                            else unused_mask
                        )
                        stack.append(
                            (
                                chosen + (length,) * count,
                                index,
                                next_remaining,
                                next_mask,
                            )
                        )


def _subset_sums(available: Counter, max_sum: int) -> list[int]:
    """Return bitmasks: entry ``i`` has bit ``s`` set if the ``i`` shortest lengths can sum to it."""
    sums, range_mask = [1], (2 << max_sum) - 1
    for length, count in available.items():
        reachable = sums[-1]
        for _ in range(min(count, max_sum // length)):
            reachable |= reachable << length
        sums.append(reachable & range_mask)
    return sums


def _is_dominated(chosen: tuple[int, ...], unused_mask: int, waste: int) -> bool:
    """Return whether a length in ``unused_mask`` could be added or replace some chosen items."""
    single_item_sums = multi_item_sums = 0
    for length in chosen:
        multi_item_sums |= (single_item_sums | multi_item_sums) << length
        single_item_sums |= 1 << length
    dominating_mask = multi_item_sums
    for gain in range(1, waste + 1):
        dominating_mask |= (1 | single_item_sums | multi_item_sums) << gain
    return bool(dominating_mask & unused_mask)
