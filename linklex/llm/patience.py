"""Patience diff on sequences of line hashes."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import pairwise

Match = tuple[int, int]


def patience_matches(later: Sequence[int], earlier: Sequence[int]) -> list[Match]:
    """Return matching ``(later index, earlier index)`` pairs, increasing in both indices.

    Lines that are unique on both sides and in the same relative order anchor the alignment. The
    ranges between anchors are aligned the same way, after matching their common prefix and suffix.
    """
    matches = []
    stack = [(0, len(later), 0, len(earlier))]
    while stack:
        start, end, earlier_start, earlier_end = stack.pop()
        while (
            start < end
            and earlier_start < earlier_end
            and later[start] == earlier[earlier_start]
        ):
            matches.append((start, earlier_start))
            start = start + 1
            earlier_start = earlier_start + 1
        while (
            start < end
            and earlier_start < earlier_end
            and later[end - 1] == earlier[earlier_end - 1]
        ):
            end, earlier_end = end - 1, earlier_end - 1
            matches.append((end, earlier_end))
        if start == end or earlier_start == earlier_end:
            continue
        later_unique, earlier_unique = _unique_line_positions(
            later, start, end
        ), _unique_line_positions(earlier, earlier_start, earlier_end)
        anchors = longest_increasing_subsequence(
            [
                (pos, earlier_unique[line])
                for line, pos in later_unique.items()
                if line in earlier_unique
            ]
        )
        if anchors:
            matches += anchors
            gaps = pairwise(
                [(start - 1, earlier_start - 1), *anchors, (end, earlier_end)]
            )
            stack += [
                (i + 1, next_i, j + 1, next_j) for (i, j), (next_i, next_j) in gaps
            ]
    return sorted(matches)


def align_with_moves(later: Sequence[int], earlier: Sequence[int]) -> list[Match]:
    """Align two sequences, including moved or repeated lines that a single diff would miss.

    Unmatched lines are split in half, and each half is diffed again against the earlier lines it
    could match. Halving keeps the cost near linear even when the lines are in reverse order.
    """
    positions_by_line = defaultdict(list)
    for pos, line in enumerate(earlier):
        positions_by_line[line].append(pos)
    aligned = {}
    stack = [[pos for pos, line in enumerate(later) if line in positions_by_line]]
    while stack:
        later_positions = stack.pop()
        lines = [later[pos] for pos in later_positions]
        earlier_positions = sorted(
            pos for line in set(lines) for pos in positions_by_line[line]
        )
        for i, j in patience_matches(
            lines, [earlier[pos] for pos in earlier_positions]
        ):
            aligned[later_positions[i]] = earlier_positions[j]
        unmatched = [pos for pos in later_positions if pos not in aligned]
        if unmatched and len(later_positions) > 1:
            stack += unmatched[: len(unmatched) // 2], unmatched[len(unmatched) // 2 :]
    return sorted(aligned.items())


def longest_increasing_subsequence(matches: Sequence[Match]) -> list[Match]:
    """Return the longest subsequence whose second indices increase, using patience sorting."""
    tails, tail_indices, predecessors = [], [], []
    for index, (_, pos) in enumerate(matches):
        pile = bisect_left(tails, pos)
        predecessors.append(tail_indices[pile - 1] if pile else None)
        tails[pile : pile + 1], tail_indices[pile : pile + 1] = [pos], [index]
    subsequence = []
    index = tail_indices[-1] if tail_indices else None
    while index is not None:
        subsequence.append(matches[index])
        index = predecessors[index]
    return subsequence[::-1]


def _unique_line_positions(
    lines: Sequence[int], start: int, end: int
) -> dict[int, int]:
    """Map each line that occurs exactly once in ``lines[start:end]`` to its index, in order."""
    counts = Counter(lines[start:end])
    return {lines[pos]: pos for pos in range(start, end) if counts[lines[pos]] == 1}
