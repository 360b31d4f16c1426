"""Tests for best-fit packing, checked against optimal packings and the reference tokenizer."""

import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linklex.llm import queries
from linklex.llm.batch_encoding import TOKEN_TYPE, load_encoder, tokenizer_path
from linklex.llm.best_fit import pack_whole_documents
from linklex.llm.dominance import best_fit_decreasing, fix_dominant_sets
from linklex.llm.packing import assemble_sequences
from tests.llm.support import documents, prose

CAPACITY = 20
LENGTHS = st.integers(1, CAPACITY) | st.integers(4, 11)

FRAGMENTS = [
    "a",
    "The",
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    "12",
    "é",
    "é",
    "́",
    "ΟΣ",
    "İ",
    "漢",
]
FRAGMENTS += [" ", "!?", "😀", "<|endoftext|>"]


@cache
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(queries.BEST_FIT_TOKENIZER))


def length_histogram(lengths):
    return np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)


def expand_bin_patterns(patterns):
    return [
        sorted(contents.elements())
        for contents, num_bins in patterns
        for _ in range(num_bins)
    ]


def brute_force_min_bins(lengths):
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted([*loads[:i], load + length, *loads[i + 1 :]]))
            for loads in packings
            for i, load in enumerate([*loads, 0])
            if load + length <= CAPACITY
        }
    return min(map(len, packings))


def reference_pieces(docs, capacity):
    for doc_id, text in docs:
        ids = [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), np.array(
                chunk, TOKEN_TYPE
            ).tobytes()


def get_sequence_lengths(pieces):
    """Yield each sequence's token count, asserting that ids and piece offsets are contiguous."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence in sequences.values():
        *offsets, num_tokens = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [piece.offset for piece in sequence] == offsets
        yield num_tokens


@settings(max_examples=600, deadline=None)
@given(st.lists(LENGTHS, max_size=11))
def test_fix_dominant_sets_preserves_optimal_bin_count(lengths):
    patterns, remaining_counts = fix_dominant_sets(length_histogram(lengths))
    fixed = expand_bin_patterns(patterns)
    remainder = np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    assert sorted(sum(fixed, remainder)) == sorted(lengths)
    assert all(sum(contents) <= CAPACITY for contents in fixed)
    assert len(fixed) + brute_force_min_bins(remainder) == brute_force_min_bins(lengths)


@pytest.mark.parametrize(
    ("lengths", "fixed"),
    [
        ([19, 2, 2, 2, 2], [[19]]),
        ([12, 12, 8, 8, 1, 1, 1, 1], [[8, 12], [8, 12]]),
        ([11, 8, 4, 4, 4, 4], [[8, 11]]),
        ([10, 6, 4, 4, 4, 4, 4], [[4, 6, 10]]),
        ([10, 7, 3, 3, 3, 3], []),
    ],
)
def test_fix_dominant_sets_matches_hand_computed_examples(lengths, fixed):
    assert expand_bin_patterns(fix_dominant_sets(length_histogram(lengths))[0]) == fixed


@given(st.lists(LENGTHS, max_size=80))
def test_histogram_packing_matches_per_item_best_fit_decreasing(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in loads if load + length <= CAPACITY]:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + length)
    bins = expand_bin_patterns(best_fit_decreasing(length_histogram(lengths)))
    assert sorted(map(sum, bins)) == sorted(loads) and sorted(sum(bins, [])) == sorted(
        lengths
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoder = load_encoder(
        Path(tokenizer_path(queries.BEST_FIT_TOKENIZER)).read_text("utf-8"), 1
    )
    expected = tokenizer().encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_sample_corpus_packs_within_one_percent_of_lower_bound(spark, medium_site):
    docs = pq.read_table(f"{medium_site}/documents.parquet").to_pydict()
    pieces = queries.best_fit_pieces(spark, medium_site).collect()
    expected = reference_pieces(zip(docs["doc_id"], docs["text"]), 2048)
    assert sorted(p[:5] for p in pieces) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    lengths = list(get_sequence_lengths(pieces))
    assert max(lengths) == 2048 and len(lengths) <= 1.01 * sum(lengths) / 2048
