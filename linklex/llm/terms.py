"""Term tokenisation and counting.

A term is a maximal run of characters that are either in a given ASCII alphabet or non-ASCII. Only
ASCII letters are lower-cased, so terms can be extracted from UTF-8 bytes without decoding them.
"""

from __future__ import annotations

from functools import cache
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract_all, translate

from linklex.llm.words import TokenizedTexts
from linklex.llm.workers import Batches, map_batches, text_slices

LETTERS = ascii_lowercase
LETTERS_AND_DIGITS = ascii_lowercase + digits


class Postings(NamedTuple):
    """Term ``ids[i]`` occurs ``counts[i]`` times in text ``owners[i]``. Sorted by text, then term."""

    owners: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, terms: TokenizedTexts) -> Postings:
        """Build postings by counting the occurrences of each term in each text."""
        vocab_size = max(len(terms.vocabulary), 1)
        pair_keys, counts = np.unique(
            terms.owners * vocab_size + terms.ids, return_counts=True
        )
        return cls(*np.divmod(pair_keys, vocab_size), counts)


def term_array(text: Column, alphabet: str) -> Column:
    """Tokenise a text column into an array of terms, preserving their order."""
    lowered = translate(text, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowered, lit(rf"[{alphabet}\P{{ASCII}}]+"), 0)


def split_terms(texts: pa.Array, alphabet: str) -> TokenizedTexts:
    """Tokenise an Arrow array inside a task, matching ``term_array``. Null texts have no terms."""
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.string())])
    _, offsets, data_buffer = texts.buffers()
    normalized = data_buffer.to_pybytes().translate(_build_translation_table(alphabet))
    return TokenizedTexts(
        pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(normalized))
    )


def count_terms(texts: DataFrame, alphabet: str) -> DataFrame:
    """Aggregate ``scope, text`` rows into exact ``scope, term, documents, occurrences`` counts."""

    def count_partition_terms(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                terms = split_terms(batch["text"][row_slice], alphabet)
                yield _count_slice_terms(batch["scope"][row_slice], terms)

    schema = "scope string, term string, documents bigint, occurrences bigint"
    totals = (F.sum(name).alias(name) for name in ("documents", "occurrences"))
    return (
        map_batches(texts, count_partition_terms, schema)
        .groupBy("scope", "term")
        .agg(*totals)
    )


@cache
def _build_translation_table(alphabet: str) -> bytes:
    """Build a table that lower-cases term bytes and maps all other bytes to a space."""
    lowered = bytes(range(256)).lower()
    return bytes(
        code if code >= 0x80 or chr(code) in alphabet else 0x20 for code in lowered
    )


def _count_slice_terms(scopes: pa.Array, terms: TokenizedTexts) -> pa.RecordBatch:
    postings = Postings.of(terms)
    encoded_scopes = scopes.dictionary_encode(null_encoding="encode")
    n_scopes = len(encoded_scopes.dictionary)
    group_keys, group_indices, doc_counts = np.unique(
        postings.ids * n_scopes + encoded_scopes.indices.to_numpy()[postings.owners],
        return_inverse=True,
        return_counts=True,
    )
    return pa.record_batch(
        {
            "scope": encoded_scopes.dictionary.take(group_keys % n_scopes),
            "term": terms.vocabulary.take(group_keys // n_scopes),
            "documents": doc_counts,
            "occurrences": np.bincount(group_indices, postings.counts).astype(np.int64),
        }
    )
