"""Word shingles and their SuperMinHash signatures (Ertl, 2017).

Each element generates its own permutation of the signature slots and assigns its ``j``-th slot the
candidate value ``j + r``, with ``r`` uniform in [0, 1). An element with a small value in one slot
therefore has larger values in the others, which reduces variance compared with independent MinHash.
Once every slot of a set is below ``j``, no later candidate can lower it and the set stops early.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linklex.llm.words import GOLDEN_GAMMA, TokenizedTexts, combine_hashes, mix64
from linklex.llm.workers import lengths_to_offsets

# Slot values are stored in fixed point with this many fractional bits.
_FRACTION_BITS = np.uint64(32)
_FRACTION_MASK = np.uint64(2**32 - 1)
_UNFILLED = np.iinfo(np.uint64).max


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct ``width``-word shingles of each text as sorted 64-bit hashes.

    ASCII letters are lower-cased. A text with fewer than ``width`` words yields one shingle, and a
    text with no words yields none.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    # Append zeros to each text so that shingles never cross texts and short texts are padded.
    padded = np.zeros(len(words.ids) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.ids)) + width * words.owners] = words.hashes()
    shingles = combine_hashes(
        *(padded[offset : offset - width] for offset in range(width))
    )
    starts = lengths_to_offsets(words.counts + width)[:-1]
    ends = starts + np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _deduplicate_sorted(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def compute_signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Compute a signature of ``size`` values for each set.

    Two signatures match in a slot with probability equal to the Jaccard similarity of their sets.
    Each Fisher-Yates shuffle step is vectorised across all elements of the sets still active.
    """
    signatures = np.full((len(sets), size), _UNFILLED, np.uint64)
    elements = np.concatenate([np.empty(0, np.uint64), *sets])
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    permutations = active_rows = None
    for step in range(size):
        swap_indices, fractions = draw(elements, step, size)
        slots = (
            swap_indices
            if permutations is None
            else permutations[active_rows, swap_indices]
        )
        candidates = np.uint64(step) << _FRACTION_BITS | fractions
        np.minimum.at(signatures.reshape(-1), set_indices * size + slots, candidates)

        is_active = (signatures.max(axis=1) >> _FRACTION_BITS > step)[set_indices]
        if not is_active.any():
            break
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        swap_indices = swap_indices[is_active]
        if permutations is None:
            # Large sets finish in the first step, so only elements of small sets need this memory.
            identity = np.arange(size, dtype=np.min_scalar_type(size))
            permutations = np.tile(identity, (len(elements), 1))
            active_rows = np.arange(len(elements))
        else:
            active_rows = active_rows[is_active]
        permutations[active_rows, swap_indices] = permutations[active_rows, step]
    return signatures


def draw(elements: np.ndarray, step: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a pseudorandom swap index in ``[step, size)`` and a fraction, seeded per element."""
    random_bits = mix64(elements + np.uint64((step + 1) * GOLDEN_GAMMA % 2**64))
    offsets = (random_bits >> _FRACTION_BITS) * np.uint64(size - step) >> _FRACTION_BITS
    return offsets.astype(np.int64) + step, random_bits & _FRACTION_MASK


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Compute an LSH key for each band of each signature. Different bands get different keys."""
    n_bands = signatures.shape[1] // rows_per_band
    band_rows = (
        signatures[:, row::rows_per_band][:, :n_bands] for row in range(rows_per_band)
    )
    return combine_hashes(*band_rows, np.arange(n_bands)).view(np.int64)


def max_rows_per_band(size: int, similarity: float, max_miss_rate: float) -> int:
    """Return the most rows per band that keep the false negative rate within ``max_miss_rate``.

    The rate is that of a pair with the given ``similarity``. Returns 1 if no value qualifies.
    """
    feasible = (
        r
        for r in range(1, size + 1)
        if (1 - similarity**r) ** (size // r) <= max_miss_rate
    )
    return max(feasible, default=1)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
