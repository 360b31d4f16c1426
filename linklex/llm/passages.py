"""Detect and remove repeated passages that start or end mid-line, such as pasted or rewrapped text.

Line hashes miss these passages, so the text is fingerprinted by words instead. A *window* is a word
n-gram of the minimum passage length, and its *anchor* is the minimum hash among its n-grams of half
that length (winnowing; Schleimer, Wilkerson and Aiken, 2003). Consecutive windows with the same
anchor form a *window range*. Two texts that share a window therefore share the anchor of a window
range, regardless of punctuation and line breaks.

Shared anchors only identify candidates. The window hashes determine what is removed. A window's
position (``place``) is its zero-based word offset, and lists of inclusive ranges are flattened as
``first, last, first, last, ...``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from linklex.llm.words import TokenizedTexts, mix64
from linklex.llm.workers import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    prepare_session,
    text_slices,
    sanitize_utf8,
)

# Lookup table of word bytes: everything except ASCII whitespace.
_IS_WORD_BYTE = np.array([not bytes([code]).isspace() for code in range(256)])
_SPACES_AND_TABS = re.compile(rb"[ \t]*")


def hashed_window_ranges(text_col: str, width: int) -> Column:
    """Return the window ranges of ``text_col`` as an array of ``first, last, hash, content``.

    ``first`` and ``last`` are positions of windows of ``width`` words, ``hash`` is their shared
    anchor, and ``content`` is a hash of all windows in the range. A text with fewer than ``width``
    words has no ranges.
    """

    def hash_ranges(texts: pa.Array) -> pa.Array:
        windows = _Windows(texts, width)
        starts, anchors = windows.stretches()
        positions = windows.places[starts]
        sizes = np.diff(starts, append=len(windows.owners))
        fields = {
            "first": positions.astype(np.int32),
            "last": (positions + sizes - 1).astype(np.int32),
            "hash": anchors.view(np.int64),
            "content": np.add.reduceat(mix64(windows.hashes()), starts).view(np.int64),
        }
        counts = np.bincount(windows.owners[starts], minlength=len(texts))
        return to_list_array(
            pa.StructArray.from_arrays(list(fields.values()), list(fields)), counts
        )

    return_type = "array<struct<first: int, last: int, hash: bigint, content: bigint>>"
    return map_texts(text_col, hash_ranges, return_type)


def hashed_windows(text_col: str, ranges_col: str, width: int) -> Column:
    """Return the windows of ``text_col`` within ``ranges_col`` as an array of ``place, hash``."""

    def hash_windows(texts: pa.Array, lists: pa.ListArray) -> pa.Array:
        windows = _Windows(texts, width)
        firsts, lasts = lists.flatten().to_numpy().reshape(-1, 2).T
        text_indices = np.repeat(
            np.arange(len(texts)), lists.value_lengths().to_numpy() // 2
        )
        starts = np.searchsorted(windows.owners, text_indices) + firsts
        sizes = lasts - firsts + 1
        selected = np.repeat(
            starts - lengths_to_offsets(sizes)[:-1], sizes
        ) + np.arange(sizes.sum())
        fields = [
            windows.places[selected].astype(np.int32),
            windows.hashes()[selected].view(np.int64),
        ]
        counts = np.bincount(windows.owners[selected], minlength=len(texts))
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["place", "hash"]), counts
        )

    return _map_with_lists(
        text_col, [ranges_col], hash_windows, "array<struct<place: int, hash: bigint>>"
    )


def remove_repeated_ranges(
    text_col: str, lines_col: str, windows_col: str, width: int | None
) -> Column:
    """Return ``text_col`` with the ranges in ``lines_col`` and ``windows_col`` removed."""

    def remove_from_batch(texts: pa.Array, *lists: pa.ListArray) -> pa.Array:
        rows = zip(texts.cast(pa.binary()).to_pylist(), *map(_to_range_arrays, lists))
        return pa.array([_remove_ranges(*row, width) for row in rows], pa.string())

    return _map_with_lists(
        text_col, [lines_col, windows_col], remove_from_batch, "string"
    )


class _Windows:
    """Sliding windows of ``width`` words over a batch of texts.

    Window ``i`` belongs to text ``owners[i]`` and starts at word offset ``places[i]``.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = TokenizedTexts(texts)
        positions = (
            np.arange(len(words.owners))
            - lengths_to_offsets(words.counts)[words.owners]
        )
        self._starts = np.flatnonzero(positions + width <= words.counts[words.owners])
        self._halves = _rolling_reduce(
            words.hashes(), width - width // 2, _combine_hashes
        )
        self._second_half = width // 2
        self.owners, self.places = words.owners[self._starts], positions[self._starts]

    def hashes(self) -> np.ndarray:
        """Return a hash of each window's words."""
        return _combine_hashes(
            self._halves[self._starts], self._halves[self._starts + self._second_half]
        )

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first window index and the anchor of each window range."""
        anchors = _rolling_reduce(self._halves, self._second_half + 1, np.minimum)[
            self._starts
        ]
        is_first = self.places == 0
        is_first[1:] |= anchors[1:] != anchors[:-1]
        return np.flatnonzero(is_first), anchors[is_first]


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left) + right


def _rolling_reduce(
    values: np.ndarray,
    length: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by repeated doubling.

    The two parts combined in the final step may overlap.
    """
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _map_with_lists(
    text_col: str, lists: list[str], func: Callable[..., pa.Array], return_type: str
) -> Column:
    """Like ``map_texts``, but also pass the array columns named in ``lists`` to ``func``."""
    prepare_session()

    @arrow_udf(return_type)
    def apply_to_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, *list_arrays in batches:
            for rows in text_slices(texts):
                yield func(
                    texts[rows].fill_null(""), *(array[rows] for array in list_arrays)
                )
            pa.default_memory_pool().release_unused()

    return apply_to_batches(sanitize_utf8(text_col), *lists)


def _to_range_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    """Convert each flat list to an array of ``first, last`` rows. A null list yields no rows."""
    counts = lists.value_lengths().fill_null(0).to_numpy() // 2
    return np.split(lists.flatten().to_numpy().reshape(-1, 2), np.cumsum(counts)[:-1])


def _merge_ranges(ranges: np.ndarray) -> Iterator[tuple[int, int]]:
    """Sort ``first, last`` ranges and merge those that overlap or are adjacent."""
    firsts, lasts = ranges[np.argsort(ranges[:, 0])].T
    lasts = np.maximum.accumulate(lasts)
    has_gap = firsts[1:] > lasts[:-1] + 1
    return zip(firsts[np.append(True, has_gap)], lasts[np.append(has_gap, True)])


def _remove_ranges(
    text: bytes, line_ranges: np.ndarray, window_ranges: np.ndarray, width: int | None
) -> bytes:
    """Remove lines with their newlines, and windows with their trailing spaces and tabs."""
    byte_values = np.frombuffer(text, np.uint8)
    spans = []
    if len(line_ranges):
        newlines = [-1, *np.flatnonzero(byte_values == ord("\n")).tolist(), len(text)]
        for first, last in _merge_ranges(line_ranges):
            before = newlines[first]
            after = newlines[last + 1]
            # The last line has no trailing newline, so remove the preceding one instead.
            spans.append(
                (before + 1, after + 1)
                if after < len(text)
                else (max(before, 0), after)
            )
    if len(window_ranges):
        word_bounds = np.flatnonzero(
            np.diff(_IS_WORD_BYTE[byte_values], prepend=False, append=False)
        )
        for first, last in _merge_ranges(window_ranges + [0, width - 1]):
            spans.append(
                (
                    word_bounds[2 * first],
                    _SPACES_AND_TABS.match(text, word_bounds[2 * last + 1]).end(),
                )
            )
    segments, cursor = [], 0
    for start, end in sorted(spans):
        segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return b"".join(segments) + text[cursor:]
