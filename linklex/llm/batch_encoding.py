"""Batch encoding of texts into token ids with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from linklex.llm.workers import Batches, to_list_array, lengths_to_offsets, text_slices

# Tokens are stored as little-endian unsigned 32-bit integers.
TOKEN_TYPE = np.dtype("<u4")

# Maximum number of words in a worker's token id cache. A full cache takes about 30 MB.
REMEMBERED_WORDS = 600_000

# Longer words are not cached: they rarely repeat and would make memory use unbounded.
_LONGEST_REMEMBERED_BYTES = 64

# The tokenizer returns a large object per input, so limit the number of inputs per call.
_INPUTS_PER_CALL = 20_000

# Tokenizer pipeline steps known to process each word independently: normalizers, and a
# pre-tokenizer that keeps contractions, letters, single digits and symbols, and drops whitespace.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def set_tokenizer_threads(threads: int) -> None:
    """Set the size of the ``tokenizers`` thread pool.

    The pool is created once per worker, on the first parallel call.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(threads)


class BatchEncoder:
    """Batch encoder equivalent to ``tokenizer.encode(text, add_special_tokens=False)``.

    Set ``by_word`` only if no token can span the boundary between a word and the space after it.
    Each distinct word is then encoded only once, which is several times faster on prose. If given,
    ``normalise`` is applied to each input before it is encoded.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        by_word: bool,
        normalise: Callable[[str], str] | None = None,
    ):
        self._tokenizer = tokenizer
        self._normalise = normalise
        self._by_word = by_word
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if not self._by_word:
            return self._through_library(texts)
        words, word_offsets = _split_before_spaces(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Build the hash table on this batch's words, since there are fewer of them than cached words.
        matches = pc.index_in(self._known_words, words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        new_words = words.filter(indices < 0)
        new_ids = self._through_library(new_words)
        indices[indices < 0] = len(self._known_words) + np.arange(len(new_words))
        word_ids = pa.concat_arrays([self._known_ids, new_ids]).take(indices)

        is_cacheable = pc.less_equal(
            pc.binary_length(new_words), _LONGEST_REMEMBERED_BYTES
        )
        to_cache = pc.indices_nonzero(is_cacheable)[
            : REMEMBERED_WORDS - len(self._known_words)
        ]
        if len(to_cache):
            self._known_words = pa.concat_arrays(
                [self._known_words, new_words.take(to_cache)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids.take(to_cache)]
            )
        return word_ids

    def _through_library(self, texts: pa.Array) -> pa.ListArray:
        inputs = texts.to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(inputs), _INPUTS_PER_CALL):
            batch = inputs[start : start + _INPUTS_PER_CALL]
            if self._normalise is not None:
                batch = list(map(self._normalise, batch))
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32), list(map(len, ids))
        )


@lru_cache(maxsize=1)
def load_encoder(definition: str, threads: int) -> BatchEncoder:
    """Build an encoder from tokenizer JSON, without truncation or padding. Cached per worker."""
    set_tokenizer_threads(threads)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return BatchEncoder(
        tokenizer, by_word=_splits_before_spaces(json.loads(definition))
    )


def tokenize_documents(
    batches: Batches, encoder: BatchEncoder, eos_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each ``doc_id`` with the token ids of its ``text``, followed by ``eos_id``.

    A null text is treated as empty.
    """
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            encoded = encoder.encode(batch["text"][row_slice].fill_null(""))
            lengths = encoded.value_lengths().to_numpy()
            ids_with_eos = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(lengths), eos_id
            )
            doc_tokens = np.split(
                ids_with_eos.astype(TOKEN_TYPE), np.cumsum(lengths + 1)[:-1]
            )
            yield from zip(batch["doc_id"][row_slice].to_pylist(), doc_tokens)


def _splits_before_spaces(definition: dict) -> bool:
    """Return whether the tokenizer definition guarantees that no token spans two words."""
    if any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in definition["added_tokens"]
    ):
        return False
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    if any(step["type"] != "ByteLevel" for step in rest):
        return False
    if first == _WORD_SPLITTER:
        return all(step in _WORDWISE_NORMALIZERS for step in normalizers)
    return (
        not normalizers
        and first.get("type") == "ByteLevel"
        and first.get("use_regex", True)
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before spaces and return the words and their list offsets.

    The offsets hold the index of each text's first word, followed by the total word count.

    Splits occur only after a visible ASCII character or one in U+00C0 to U+07FF, since no tokenizer
    treats those as whitespace. A missed split only affects performance.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data_buffer = texts.buffers()[2]
    utf8_bytes = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    space_indices = np.flatnonzero(utf8_bytes[2:] == 0x20) + 2
    prev_byte = utf8_bytes[space_indices - 1]
    lead_byte = utf8_bytes[space_indices - 2]
    is_boundary = np.zeros(len(utf8_bytes) + 1, bool)
    is_boundary[space_indices] = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return words, np.searchsorted(boundaries, text_offsets)
