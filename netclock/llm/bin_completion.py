"""Pack a bounded pool of item lengths into the fewest bins using bin completion (Korf, 2002 and 2003).

The branch-and-bound search closes one bin at a time, always starting from the longest remaining item. It branches on
that bin's undominated completions in order of increasing waste. The incumbent, initially the best-fit decreasing
packing, bounds the total waste of any better solution, and branches that exceed the bound are pruned. Items of equal
length are interchangeable, so only their counts are tracked.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from netclock.llm.batches import sizes_to_offsets

# The item lengths in a bin, in descending order.
Bin = list[int]


def pack_bin_completion(
    lengths: Sequence[int], capacity: int, max_steps: int
) -> list[Bin]:
    """Return an optimal packing of lengths from 1 to ``capacity``, or the best one found within ``max_steps``.

    If the step limit is reached, the current branch is finished with best-fit decreasing. The result never uses more
    bins than ``pack_best_fit_decreasing``.
    """
    incumbent, lower_bound = pack_best_fit_decreasing(
        lengths, capacity
    ), bin_count_lower_bound(lengths, capacity)
    remaining = _RemainingItems(lengths, capacity, max_steps)
    closed_bins: list[Bin] = []

    def get_waste_budget() -> int:
        return (len(incumbent) - 1 - len(closed_bins)) * capacity - remaining.total

    branches = [remaining.fillings(get_waste_budget())]
    while branches and len(incumbent) > lower_bound:
        completion = next(branches[-1], None) if get_waste_budget() >= 0 else None
        if remaining.steps_left < 0:
            return min(
                incumbent,
                closed_bins
                + pack_best_fit_decreasing(remaining.counts.elements(), capacity),
                key=len,
            )
        if completion is None or capacity - sum(completion) > get_waste_budget():
            branches.pop()
            remaining.put_back(closed_bins.pop() if closed_bins else [])
            continue
        remaining.take(completion)
        closed_bins.append(completion)
        if not remaining.total:
            incumbent = list(closed_bins)
        branches.append(remaining.fillings(get_waste_budget()))
    return incumbent


def pack_best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, in the fullest bin that can hold it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(open_bins, (length,))
        if index == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(index)
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, based on unavoidable wasted space (Martello and Toth, 1990).

    An item that leaves less than ``k`` free space cannot share its bin with any item of length ``k`` or more.
    """
    ordered = np.sort(np.array(lengths, np.int64))
    prefix_sums = sizes_to_offsets(ordered)
    small_items = ordered[2 * ordered <= capacity]
    start = np.searchsorted(ordered, small_items)
    stop = np.searchsorted(ordered, capacity - small_items, "right")
    lower_bounds = (
        len(ordered)
        - stop
        + (prefix_sums[stop] - prefix_sums[start] + capacity - 1) // capacity
    )
    return int(lower_bounds.max(initial=len(ordered) - len(small_items)))


class _RemainingItems:
    """Multiset of the lengths not yet assigned to a closed bin.

    A ``fillings`` generator can be resumed once the multiset is restored to the state it had when it was suspended.
    """

    def __init__(self, lengths: Iterable[int], capacity: int, max_steps: int):
        self.counts: Counter[int] = Counter()
        self.total, self.steps_left = 0, max_steps
        self._capacity = capacity
        # The distinct lengths, as a sorted list and as a bitset.
        self._distinct: list[int] = []
        self._bits = 0
        self.put_back(lengths)

    def take(self, lengths: Iterable[int]) -> None:
        for length in lengths:
            self.counts[length] -= 1
            self.total -= length
            if not self.counts[length]:
                del self._distinct[bisect_left(self._distinct, length)]
                self._bits ^= 1 << length

    def put_back(self, lengths: Iterable[int]) -> None:
        for length in lengths:
            if not self.counts[length]:
                insort(self._distinct, length)
                self._bits ^= 1 << length
            self.counts[length] += 1
            self.total += length

    def fillings(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bin completions that contain the longest item, in order of increasing waste."""
        if not self.total:
            return
        for waste in range(min(max_waste, self._capacity - self._distinct[-1]) + 1):
            for completion in self._adding_up_to(
                self._capacity - waste, len(self._distinct) - 1
            ):
                if not self._is_dominated(completion, waste):
                    yield completion

    def _adding_up_to(self, target: int, index: int) -> Iterator[Bin]:
        """Yield subsets that sum to ``target`` and whose longest item is ``_distinct[index]``, longer items first."""
        length = self._distinct[index]
        for count in range(min(self.counts[length], target // length), 0, -1):
            self.steps_left -= 1
            remainder = target - count * length
            if not remainder:
                yield [length] * count
            for next_index in reversed(
                range(bisect_right(self._distinct, remainder, hi=index))
            ):
                min_items = -(-remainder // self._distinct[next_index])
                if self.steps_left < 0 or min_items * self._distinct[0] > remainder:
                    break
                yield from (
                    [length] * count + subset
                    for subset in self._adding_up_to(remainder, next_index)
                )

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check whether an excluded item could be added to the bin, or replace items of no greater total length."""
        exhausted = (
            length
            for length, count in Counter(completion).items()
            if count == self.counts[length]
        )
        excluded = self._bits - sum(1 << length for length in exhausted)
        # Subset-sum bitsets, omitting the longest item: bit n is set if some subset sums to n. The second bitset
        # only covers subsets of two or more items.
        sums, multi_item_sums = 1, 0
        for length in completion[1:]:
            multi_item_sums |= (sums - 1) << length
            sums |= sums << length
        return bool(excluded & multi_item_sums) or any(
            excluded & (sums << gain) for gain in range(1, waste + 1)
        )
