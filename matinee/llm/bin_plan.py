"""Bin packing on a histogram of item lengths: dominance reduction, then best-fit decreasing for the remainder.

Items of equal length are interchangeable, so the running time and plan size depend only on the capacity, not
on the number of items. The reduction follows Martello and Toth, "Lower bounds and reduction procedures
for the bin packing problem" (1990).
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinGroup(NamedTuple):
    """A group of ``count`` identically packed bins, each holding ``runs`` of ``(item length, item count)``."""

    count: int
    runs: tuple[tuple[int, int], ...]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack items into a small number of bins, given the item count for each length from 1 to ``capacity``."""
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Return bins of up to three items that belong to some optimal packing, and the remaining histogram."""
    remaining = {length: count for length, count in histogram.items() if count}
    lengths = sorted(remaining)
    fixed_bins: list[BinGroup] = []
    changed = True
    while changed:
        changed = False
        for length in lengths[::-1]:
            while (
                length in remaining
                and (
                    dominant := _find_dominant_items(
                        length, lengths, remaining, capacity
                    )
                )
                is not None
            ):
                # Removing items only eliminates alternatives, so the set stays dominant while it can be formed.
                runs = Counter([length, *dominant])
                n_bins = min(
                    remaining[item_length] // per_bin
                    for item_length, per_bin in runs.items()
                )
                fixed_bins.append(BinGroup(n_bins, tuple(runs.items())))
                for item_length, per_bin in runs.items():
                    remaining[item_length] -= n_bins * per_bin
                    if not remaining[item_length]:
                        del remaining[item_length]
                        lengths.remove(item_length)
                changed = True
    return fixed_bins, remaining


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Assign each item, longest first, to the fullest bin it fits in, processing identical bins as a group."""
    by_free_space: list[tuple[int, BinGroup]] = [
        (capacity, BinGroup(sum(histogram.values()), ()))
    ]
    for length in sorted(histogram, reverse=True):
        n_unassigned = histogram[length]
        while n_unassigned:
            free_space, group = by_free_space.pop(bisect_left(by_free_space, (length,)))
            # A bin that just received an item remains the best fit for the next one, as long as it fits.
            per_bin = min(free_space // length, n_unassigned)
            n_bins = min(group.count, n_unassigned // per_bin)
            insort(
                by_free_space,
                (
                    free_space - per_bin * length,
                    BinGroup(n_bins, (*group.runs, (length, per_bin))),
                ),
            )
            if n_bins < group.count:
                insort(
                    by_free_space,
                    (free_space, BinGroup(group.count - n_bins, group.runs)),
                )
            n_unassigned -= n_bins * per_bin
    return [group for _, group in by_free_space if group.runs]


def _find_dominant_items(
    length: int, lengths: list[int], remaining: dict[int, int], capacity: int
) -> list[int] | None:
    """Return items to pack with ``length`` that provably dominate any alternative, or None if none are found."""
    free_space = capacity - length
    feasible = [
        other
        for other in lengths[: bisect_right(lengths, free_space)]
        if remaining[other] > (other == length)
    ]
    if not feasible:
        return []
    if feasible[-1] == free_space:
        return [free_space]

    def expand_items(item_lengths: list[int]) -> list[int]:
        return [
            other
            for other in item_lengths
            for _ in range(min(remaining[other] - (other == length), 3))
        ]

    smallest = expand_items(feasible[:3])[:3]
    if len(smallest) == 3 and sum(smallest) <= free_space:
        return None
    candidates = expand_items(feasible)
    longest = candidates[-1]
    if _max_pair_sum(candidates, free_space) <= longest:
        return [longest]
    # The longest item and the longest one that fits with it dominate every other pair, unless two items of
    # intermediate length fit together.
    second_index = (
        bisect_right(candidates, free_space - longest, hi=len(candidates) - 1) - 1
    )
    intermediate = candidates[second_index + 1 : -1]
    if second_index >= 0 and (
        len(intermediate) < 2 or intermediate[0] + intermediate[1] > free_space
    ):
        return [longest, candidates[second_index]]
    return None


def _max_pair_sum(sorted_lengths: list[int], limit: int) -> int:
    low, high, max_sum = 0, len(sorted_lengths) - 1, 0
    while low < high:
        total = sorted_lengths[low] + sorted_lengths[high]
        if total > limit:
            high -= 1
        else:
            low, max_sum = low + 1, max(max_sum, total)
    return max_sum
