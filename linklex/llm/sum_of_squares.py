"""Online bin packing with the sum-of-squares algorithm (Csirik et al., 2006).

Let ``N[h]`` be the number of open windows filled to level ``h``. Each item is assigned to the level
that minimises the sum of squares of all ``N[h]``. This keeps a few windows open at every level, so
later items often find an exact fit.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np


class Piece(NamedTuple):
    """A contiguous slice of a document's tokens, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder."""
        head = Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length])
        return head, Piece(
            self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]
        )


Window = list[Piece]


def fill_level(window: Window) -> int:
    """Return the number of tokens in a window."""
    return sum(len(piece.ids) for piece in window)


class OpenWindows:
    """Partially filled windows, where ``counts[h]`` is the number at fill level ``h``."""

    def __init__(self, capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._capacity = capacity
        self._by_level: list[list[Window]] = [[] for _ in range(capacity)]
        self._total = 0

    def __len__(self) -> int:
        return self._total

    def best_level(self, size: int) -> int:
        """Return the level to add ``size`` tokens to (0 for a new window). Ties go to the highest."""
        # Leaving level h changes the sum by 1 - 2 N[h]; reaching level g by 1 + 2 N[g].
        source_counts = self.counts[: self._capacity - size + 1]
        target_counts = self.counts[size:]
        delta = 2 * (target_counts - source_counts + 1)
        # Empty and full windows are excluded from the sum.
        delta[0] -= 1
        delta[-1] -= 1
        delta[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(delta) - 1 - int(delta[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece no longer than the capacity, and return its window if that is now full."""
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._by_level[level].pop()
            self.counts[level] -= 1
            self._total -= 1
        window.append(piece)
        level += len(piece.ids)
        if level == self._capacity:
            return window
        self._by_level[level].append(window)
        self.counts[level] += 1
        self._total += 1
        return None

    def emptiest_first(self) -> deque[Window]:
        """Return all open windows in ascending order of fill level."""
        return deque(window for windows in self._by_level for window in windows)


def pack(
    documents: Iterable[Piece], capacity: int, slack: int, max_open: int
) -> Iterator[Window]:
    """Pack documents into windows of at most ``capacity`` tokens, placing each token exactly once.

    A long document is first split into full windows, and its remainder is placed as one piece. Open
    windows are flushed when the input ends or their number reaches ``max_open``: those with more
    than ``slack`` free slots are filled with tokens from the emptiest window. If the last window
    still exceeds ``slack``, it is split into power-of-two lengths.
    """
    windows = OpenWindows(capacity)
    for piece in documents:
        while len(piece.ids) > capacity:
            head, piece = piece.split(capacity)
            yield [head]
        # Copy the ids so that a long-lived open window does not keep the source batch in memory.
        if full_window := windows.place(piece._replace(ids=piece.ids.copy())):
            yield full_window
        if len(windows) >= max_open:
            yield from _close_windows(windows.emptiest_first(), capacity, slack)
            windows = OpenWindows(capacity)
    yield from _close_windows(windows.emptiest_first(), capacity, slack)


def _close_windows(
    windows: deque[Window], capacity: int, slack: int
) -> Iterator[Window]:
    while windows:
        window = windows.pop()
        while windows and (free_slots := capacity - fill_level(window)) > slack:
            window += _take_tokens(windows[0], free_slots)
            if not windows[0]:
                windows.popleft()
        if capacity - fill_level(window) <= slack:
            yield window
            continue
        while window:
            yield _take_tokens(window, 1 << (fill_level(window).bit_length() - 1))


def _take_tokens(window: Window, n_tokens: int) -> Window:
    """Remove and return up to ``n_tokens`` tokens from a window, splitting at most one piece."""
    taken = []
    while window and n_tokens:
        piece = window.pop()
        if len(piece.ids) > n_tokens:
            piece, remainder = piece.split(n_tokens)
            window.append(remainder)
        taken.append(piece)
        n_tokens -= len(piece.ids)
    return taken
