"""Bit-sliced Bloom filter signatures for documents.

A document's signature is a Bloom filter of its terms. Signatures of the same width are stored in
transposed blocks, so each row holds one bit from every document in the block. ANDing the few rows
that a term hashes to gives a bitmap of candidate documents, with possible false positives but no
false negatives (Goodwin et al., SIGIR 2017). A term is inserted once for each term frequency level
it reaches, so the bitmaps also give an upper bound on its frequency in each document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linklex.llm.terms import Postings, split_terms
from linklex.llm.words import TokenizedTexts, hash_strings, combine_hashes
from linklex.llm.workers import Batches, map_batches, text_slices

# Minimum term frequency for each level.
TF_LEVELS = np.array([1, 2, 3, 6])

# This minimum of bits per entry and number of hashes keep the false positive rate below 0.7%.
BITS_PER_ENTRY = 12
NUM_HASHES = 4

# A block is flushed when it reaches either limit.
BLOCK_BITS = 2**23
BLOCK_DOCUMENTS = 2048

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, peaks array<bigint>, slices binary"
)


class SignatureBlock(NamedTuple):
    """A block's document ids, lengths in terms, maximum term frequencies and bit slices."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    peaks: np.ndarray
    slices: np.ndarray

    def may_hold(self, entries: np.ndarray) -> np.ndarray:
        """Return a 0/1 flag per ``hash_term_levels`` entry and document, with no false negatives."""
        bitmaps = np.bitwise_and.reduce(
            self.slices[_bit_positions(entries, len(self.slices))]
        )
        return np.unpackbits(bitmaps, axis=-1, count=len(self.doc_ids))

    def ceilings(self) -> np.ndarray:
        """Return, per level and document, the maximum frequency of a term below the next level."""
        return np.vstack([np.minimum(TF_LEVELS[1:, None] - 1, self.peaks), self.peaks])


class _DocumentEntries(NamedTuple):
    doc_id: int
    length: int
    peak: int
    entries: np.ndarray


def hash_term_levels(term_hashes: np.ndarray) -> np.ndarray:
    """Return the Bloom filter entry for each term (rows) at each frequency level (columns)."""
    return combine_hashes(term_hashes[:, None], TF_LEVELS[None, :])


def build_signature_blocks(texts: DataFrame, alphabet: str) -> DataFrame:
    """Build signature blocks for all ``doc_id, text`` rows that contain at least one term.

    Each signature's width is a power of two sized to its document, so long texts do not saturate it.
    """
    bits_per_entry = BITS_PER_ENTRY
    max_documents = BLOCK_DOCUMENTS

    def build_partition_blocks(batches: Batches) -> Batches:
        pending_by_width = defaultdict(list)
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                terms = split_terms(batch["text"][row_slice], alphabet)
                for document in _iter_document_entries(
                    batch["doc_id"][row_slice].to_pylist(), terms
                ):
                    width = (
                        1 << (len(document.entries) * bits_per_entry - 1).bit_length()
                    )
                    pending_by_width[width].append(document)
                    if len(pending_by_width[width]) >= min(
                        max_documents, BLOCK_BITS // width
                    ):
                        yield _build_bit_sliced_block(
                            pending_by_width.pop(width), width
                        )
        for width, documents in pending_by_width.items():
            yield _build_bit_sliced_block(documents, width)

    return map_batches(texts, build_partition_blocks, _BLOCK_SCHEMA)


def read_blocks(batches: Batches) -> Iterator[SignatureBlock]:
    """Deserialise the rows produced by ``build_signature_blocks`` inside a task."""
    for batch in batches:
        for row in range(len(batch)):
            doc_ids, lengths, peaks = (
                batch[name][row].values.to_numpy()
                for name in SignatureBlock._fields[:3]
            )
            slices = np.frombuffer(batch["slices"][row].as_buffer(), np.uint8)
            yield SignatureBlock(
                doc_ids, lengths, peaks, slices.reshape(-1, (len(doc_ids) + 7) // 8)
            )


def _iter_document_entries(
    doc_ids: list[int], terms: TokenizedTexts
) -> Iterator[_DocumentEntries]:
    postings = Postings.of(terms)
    entries = hash_term_levels(hash_strings(terms.vocabulary))[postings.ids]
    reaches_level = postings.counts[:, None] >= TF_LEVELS
    offsets = np.searchsorted(postings.owners, np.arange(len(doc_ids) + 1))
    for doc_index in np.flatnonzero(terms.counts):
        doc_slice = slice(offsets[doc_index], offsets[doc_index + 1])
        length = int(terms.counts[doc_index])
        max_tf = int(postings.counts[doc_slice].max())
        yield _DocumentEntries(
            doc_ids[doc_index],
            length,
            max_tf,
            entries[doc_slice][reaches_level[doc_slice]],
        )


def _build_bit_sliced_block(
    documents: list[_DocumentEntries], width: int
) -> pa.RecordBatch:
    signatures = np.zeros((len(documents), width), bool)
    for signature, document in zip(signatures, documents):
        signature[_bit_positions(document.entries, width)] = True
    doc_ids, lengths, max_tfs, _ = zip(*documents)
    slices = np.packbits(signatures.T, axis=1).tobytes()
    return pa.record_batch(
        [[doc_ids], [lengths], [max_tfs], [slices]], SignatureBlock._fields
    )


def _bit_positions(entries: np.ndarray, width: int) -> np.ndarray:
    """Compute each entry's bit positions by double hashing, stacked along a new first axis."""
    base_hash = entries.view(np.int64)
    stride = (base_hash >> 32) | 1
    return (base_hash + np.multiply.outer(np.arange(NUM_HASHES), stride)) & (width - 1)
