"""Bin packing by bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002).

Best-fit decreasing gives the first incumbent. The search then fills one bin at a time: it takes the
largest remaining item and branches over the undominated completions of its bin, fullest first.
A branch is pruned once it has wasted too much space to use fewer bins than the incumbent.

Items of equal size are interchangeable, so only their count is stored. Sets of sizes and of sums
are represented as integer bitsets.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice

Bin = Sequence[int]


def pack_bins(sizes: Sequence[int], capacity: int, patience: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity``, using no more bins than best-fit decreasing.

    The search stops after ``patience`` steps without reaching a new maximum depth or finding a
    better solution. If it terminates earlier, the result is optimal.
    """
    best = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    remaining = _RemainingItems(sizes, capacity, patience)
    total = sum(sizes)
    path: list[tuple[Bin, int]] = []
    waste = branch_index = max_depth = 0
    while len(best) > min_bins and remaining.steps_left > 0:
        max_waste = (len(best) - 1) * capacity - total - waste
        completion = next(
            islice(remaining.completions(max_waste), branch_index, None), None
        )
        if completion:
            remaining.add(completion, -1)
            path.append((completion, branch_index))
            waste = waste + capacity - sum(completion)
            branch_index = 0
            if not remaining.sizes:
                best = [contents for contents, _ in path]
            if not remaining.sizes or len(path) > max_depth:
                max_depth, remaining.steps_left = max(max_depth, len(path)), patience
        elif path:
            completion, branch_index = path.pop()
            remaining.add(completion, 1)
            waste = waste - capacity + sum(completion)
            branch_index = branch_index + 1
        else:
            break
    return best


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    bins_by_residual: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if fit_mask := residual_mask >> size:
            residual = size + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_mask |= 1 << residual - size
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count: total size plus unavoidable waste from large items."""
    counts = Counter(sizes)
    waste = carry = 0
    for residual in range(1, (capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _RemainingItems:
    """The multiset of items not yet assigned to a bin."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self._capacity = capacity
        self._counts = [0] * (capacity + 1)
        self.sizes, self.steps_left = 0, max_steps
        self.add(sizes, 1)

    def add(self, sizes: Sequence[int], delta: int) -> None:
        for size in sizes:
            self._counts[size] += delta
            self.sizes = (
                self.sizes | 1 << size if self._counts[size] else self.sizes ^ 1 << size
            )

    def completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins that contain the largest item and waste at most ``max_waste``."""
        self.steps_left -= 1
        if not self.sizes or max_waste < 0:
            return
        largest = self.sizes.bit_length() - 1
        residual = self._capacity - largest
        counts = self._counts.copy()
        counts[largest] -= 1
        if counts[residual]:
            yield largest, residual
            return
        sizes = [size for size in range(1, min(residual, largest) + 1) if counts[size]]
        self.steps_left -= len(sizes)
        reachable = _subset_sums(sizes, counts, residual)
        totals = reachable[-1]
        while totals and (slack := residual - totals.bit_length() + 1) <= max_waste:
            totals ^= 1 << residual - slack
            for subset in self._adding_up(
                residual - slack, len(sizes), sizes, counts, reachable
            ):
                if not self._is_dominated((largest, *subset), slack):
                    yield largest, *subset

    def _adding_up(
        self,
        total: int,
        num_sizes: int,
        sizes: list[int],
        counts: list[int],
        reachable: list[int],
    ) -> Iterator[Bin]:
        """Yield multisets of the ``num_sizes`` smallest sizes summing to ``total``, largest first."""
        if not total:
            yield ()
        for index in reversed(range(bisect_right(sizes, total, hi=num_sizes))):
            self.steps_left -= 1
            if self.steps_left <= 0 or not reachable[index + 1] >> total & 1:
                return
            size = sizes[index]
            for count in range(min(counts[size], total // size), 0, -1):
                remainder = total - count * size
                if reachable[index] >> remainder & 1:
                    for subset in self._adding_up(
                        remainder, index, sizes, counts, reachable
                    ):
                        yield (size,) * count + subset

    def _is_dominated(self, completion: Bin, slack: int) -> bool:
        """Check whether an excluded item could be added, or replace a smaller item or several."""
        excluded = self.sizes
        for size in set(completion):
            if completion.count(size) == self._counts[size]:
                excluded ^= 1 << size
        single_item_sums = multi_item_sums = 0
        for size in completion[1:]:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        replaceable = 1 | single_item_sums | multi_item_sums
        improvements = (replaceable << gain & excluded for gain in range(1, slack + 1))
        return bool(multi_item_sums & excluded) or any(improvements)


def _subset_sums(sizes: list[int], counts: list[int], max_sum: int) -> list[int]:
    """Return, for each n, a bitset of subset sums up to ``max_sum`` using the n smallest sizes."""
    reachable, mask = [1], (2 << max_sum) - 1
    for size in sizes:
        sums = reachable[-1]
        for _ in range(counts[size]):
            previous_sums = sums
            sums = (sums | sums << size) & mask
            if sums == previous_sums:
                break
        reachable.append(sums)
    return reachable
