"""Tokenization of text batches into flat arrays, and 64-bit hashing of word sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix uint64 values bijectively, so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values ^= values >> np.uint64(27)
    values *= _MIX_SECOND
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine equal-length integer arrays into element-wise hashes. Argument order matters."""
    combined = first.astype(np.uint64, copy=False)
    for values in others:
        combined = mix64(combined + np.uint64(GOLDEN_GAMMA)) ^ values.astype(
            np.uint64, copy=False
        )
    return mix64(combined)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a hash of each string that is stable across tasks."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with the words flattened in order.

    Word ``i`` is ``vocabulary[ids[i]]`` and belongs to text ``owners[i]``. ``counts`` holds the
    number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_word = pc.binary_length(encoded.dictionary).to_numpy()[ids] > 0
        self.vocabulary = encoded.dictionary
        self.ids = ids[is_word]
        self.owners = pc.list_parent_indices(tokens).to_numpy()[is_word]
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_strings(self.vocabulary)[self.ids]
