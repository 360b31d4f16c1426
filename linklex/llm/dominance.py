"""Bin packing on a histogram of lengths: dominance reduction, then best fit decreasing.

Pieces of equal length are interchangeable, so a plan only records how many bins use each set of
lengths. Plan size and running time depend on the capacity rather than the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from operator import itemgetter
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A number of identical ``bins``, each holding ``contents[length]`` pieces of each length."""

    contents: Counter[int]
    bins: int


def fix_dominant_sets(histogram: np.ndarray) -> tuple[list[PackingPattern], np.ndarray]:
    """Return patterns that are part of an optimal packing, and the histogram of remaining pieces.

    ``histogram[length]`` counts the pieces of each length from 0 to the capacity. A set *dominates*
    another if the other's pieces can be partitioned into groups that each fit in place of one of
    its own pieces. A set that dominates all others containing the same piece can be swapped into
    any packing without adding bins (Martello and Toth, Discrete Applied Mathematics 28, 1990). It
    stays dominant as pieces are removed, so it is fixed as many times as the counts allow, which
    may make further sets dominant.
    """
    remaining = histogram.copy()
    capacity = len(histogram) - 1
    patterns = []
    prev_pattern_count = None
    while len(patterns) != prev_pattern_count:
        prev_pattern_count = len(patterns)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[length]:
                fill_lengths = _find_dominant_lengths(
                    remaining, length, capacity - length
                )
                if fill_lengths is None:
                    break
                contents = Counter([length, *fill_lengths])
                n_bins = int(
                    min(remaining[size] // count for size, count in contents.items())
                )
                for size, count in contents.items():
                    remaining[size] -= n_bins * count
                patterns.append(PackingPattern(contents, n_bins))
    return patterns, remaining


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Place each piece, longest first, into the fullest bin that can hold it.

    Identical bins are filled together. Each length adds at most two new patterns.
    """
    capacity, open_bins = len(histogram) - 1, []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            best_index = bisect_left(open_bins, length, key=itemgetter(0))
            empty_bins = capacity, PackingPattern(Counter(), remaining)
            free_space, pattern = (
                open_bins.pop(best_index) if best_index < len(open_bins) else empty_bins
            )
            # After taking a piece, a bin stays the best fit for this length until it runs out of space.
            per_bin = min(free_space // length, remaining)
            n_bins = min(pattern.bins, remaining // per_bin)
            remaining -= n_bins * per_bin
            filled = PackingPattern(
                pattern.contents + Counter({length: per_bin}), n_bins
            )
            insort(
                open_bins, (free_space - per_bin * length, filled), key=itemgetter(0)
            )
            if pattern.contents and n_bins < pattern.bins:
                unchanged = pattern._replace(bins=pattern.bins - n_bins)
                insort(open_bins, (free_space, unchanged), key=itemgetter(0))
    return [pattern for _, pattern in open_bins]


def _find_dominant_lengths(
    histogram: np.ndarray, length: int, free_space: int
) -> list[int] | None:
    """Return up to two lengths that form a dominant set with a piece of the given ``length``.

    The lengths must fit in ``free_space``. Return None if dominance cannot be proven.
    """
    available_counts = histogram[: free_space + 1] - (
        np.arange(free_space + 1) == length
    )
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available_counts, 3))
    if len(candidates) == 0:
        return []
    longest = int(candidates[-1])
    if longest == free_space:
        return [longest]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None

    # No three pieces fit, so it is enough to pair each piece with the longest shorter one that fits.
    pair_bounds = np.minimum(
        np.searchsorted(candidates, free_space - candidates, "right"),
        np.arange(len(candidates)),
    )
    paired_lengths = np.where(pair_bounds > 0, candidates[pair_bounds - 1], 0)
    if not (
        (candidates + paired_lengths <= longest)
        | (paired_lengths <= paired_lengths[-1])
    ).all():
        return None
    return [longest, int(paired_lengths[-1])] if paired_lengths[-1] else [longest]
