"""Bin packing on a length histogram, whose size is bounded by bin capacity, not data volume."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from itertools import islice
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A number of identical ``bins``, each holding ``contents`` as ``(length, count)`` pairs."""

    bins: int
    contents: tuple[tuple[int, int], ...]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Fix the bins that provably belong to an optimal packing, then pack the rest by best fit."""
    fixed_patterns, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Apply the Martello-Toth (1990) reduction, returning the fixed bins and remaining histogram.

    One set of companions (items sharing a bin with a given item) dominates another if the other's
    items can be packed into bins the size of its own items. A set that dominates all alternatives
    can be fixed without losing optimality. Removing items only eliminates alternatives, so the
    same set is fixed as many times as the remaining counts allow.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns: list[BinPattern] = []
    while True:
        num_fixed_before = len(fixed_patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length]:
                counts[length] -= 1
                companions = _find_dominant_companions(counts, capacity - length)
                counts[length] += 1
                if companions is None:
                    break
                contents = Counter([length, *companions])
                num_bins = min(
                    int(counts[size]) // count for size, count in contents.items()
                )
                counts[list(contents)] -= [
                    num_bins * count for count in contents.values()
                ]
                fixed_patterns.append(BinPattern(num_bins, tuple(contents.items())))
        if len(fixed_patterns) == num_fixed_before:
            return fixed_patterns, {
                length: int(counts[length])
                for length in np.flatnonzero(counts).tolist()
            }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Pack items, longest first, into the fullest bin that fits, filling identical bins in bulk."""
    open_bins = [(capacity, BinPattern(sum(histogram.values()), ()))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, (num_bins, contents) = open_bins.pop(
                bisect_left(open_bins, length, key=_room)
            )
            items_per_bin = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // items_per_bin)
            remaining -= num_filled * items_per_bin
            new_pattern = BinPattern(num_filled, (*contents, (length, items_per_bin)))
            insort(
                open_bins, (free_space - items_per_bin * length, new_pattern), key=_room
            )
            if num_filled < num_bins:
                insort(
                    open_bins,
                    (free_space, BinPattern(num_bins - num_filled, contents)),
                    key=_room,
                )
    return [pattern for _, pattern in open_bins if pattern.contents]


def _room(entry: tuple[int, BinPattern]) -> int:
    return entry[0]


def _find_dominant_companions(counts: np.ndarray, free_space: int) -> list[int] | None:
    """Return up to two items that dominate every other way to fill ``free_space``, or None."""
    lengths = np.flatnonzero(counts[: free_space + 1])
    if not len(lengths):
        return []
    largest = int(lengths[-1])
    if largest == free_space or not _can_fit_together(counts, lengths, 2, free_space):
        return [largest]
    if _can_fit_together(counts, lengths, 3, free_space):
        return None

    # No three items fit, so the only alternatives are single items and pairs.
    items = np.repeat(lengths, np.minimum(counts[lengths], 2))
    partner_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    has_partner = partner_indices >= 0
    if not has_partner[-1]:
        return (
            [largest]
            if (items + items[partner_indices])[has_partner].max() <= largest
            else None
        )
    partner_length = int(items[partner_indices[-1]])
    return (
        [largest, partner_length]
        if items[partner_indices[has_partner]].max() <= partner_length
        else None
    )


def _can_fit_together(
    counts: np.ndarray, lengths: np.ndarray, num_items: int, free_space: int
) -> bool:
    items = (
        length for length in lengths for _ in range(min(counts[length], num_items))
    )
    shortest = list(islice(items, num_items))
    return len(shortest) == num_items and sum(shortest) <= free_space
