"""The xxHash64 of whole numbers in numpy, so that tasks draw the same lots as columns do."""

from __future__ import annotations

import numpy as np

_SEED = 42
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5


def xxhash64(*columns: np.ndarray) -> np.ndarray:
    """What the SQL function of that name gives for columns of 32-bit or 64-bit integers."""
    state = np.full(len(columns[0]), _SEED, np.uint64)
    for column in columns:
        state += _P5 + column.itemsize
        if column.itemsize == 8:
            state ^= _rotate_left(column.astype(np.uint64) * _P2, 31) * _P1
            state = _rotate_left(state, 27) * _P1 + _P4
        else:
            state ^= column.astype(np.uint32).astype(np.uint64) * _P1
            state = _rotate_left(state, 23) * _P2 + _P3
        for shift, factor in (33, _P2), (29, _P3), (32, 1):
            state = (state ^ (state >> shift)) * factor
    return state.view(np.int64)


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return (words << bits) | (words >> (64 - bits))
