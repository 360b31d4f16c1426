"""Tests for sum-of-squares sequence packing and the tokenization that precedes it."""

from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from linklex.llm import batch_encoding, packing
from linklex.llm.batch_encoding import BatchEncoder, tokenizer_path
from linklex.llm.queries import PACKING_TOKENIZER
from linklex.llm.sum_of_squares import OpenWindows, Piece, fill_level, pack
from tests.llm.support import documents, get_physical_plan, prose
from tests.support import row_multiset

FRAGMENTS = [
    "a",
    "the",
    "'s",
    "'",
    "1",
    " ",
    "  ",
    "\n",
    "\t",
    ".",
    "é",
    "Ж",
    "漢",
    "😀",
    " ",
]
FRAGMENTS += [" ", "\u0085", "\x1c", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1
)


@cache
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))


def plain_ids(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def make_pieces(sizes):
    return [
        Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in enumerate(sizes)
    ]


@settings(max_examples=300, deadline=None)
@given(TEXTS, TEXTS)
def test_per_word_encoding_matches_reference_tokenizer(first_batch, second_batch):
    encoder = BatchEncoder(tokenizer(), by_word=True)
    for texts in (first_batch, second_batch):
        sliced = pa.array(["left out", *texts])[1:]
        assert encoder.encode(sliced).to_pylist() == list(map(plain_ids, texts))


def test_word_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(batch_encoding, "REMEMBERED_WORDS", 20)
    encoder = BatchEncoder(tokenizer(), by_word=True)
    for text in map(prose, range(4)):
        assert encoder.encode(pa.array([text])).to_pylist() == [plain_ids(text)]


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_placement_minimizes_sum_of_squares(sizes):
    windows, levels = OpenWindows(12), []
    for piece in make_pieces(sizes):
        size = len(piece.ids)
        outcomes = {
            level: Counter([*levels, level + size]) - Counter([level, 12])
            for level in (0, *levels)
            if level + size <= 12
        }
        best = min(
            outcomes, key=lambda h: (sum(n * n for n in outcomes[h].values()), -h)
        )
        assert windows.best_level(size) == best
        windows.place(piece)
        levels = list(outcomes[best].elements())
    assert len(windows) == len(levels)


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), max_size=60), st.integers(0, 3), st.integers(1, 30))
def test_packs_every_token_once_with_bounded_padding(sizes, slack, max_open):
    windows = list(pack(make_pieces(sizes), 24, slack, max_open))
    pieces = [piece for window in windows for piece in window]
    tokens = sorted((piece.doc_id, token) for piece in pieces for token in piece.ids)
    assert tokens == [
        (doc_id, token) for doc_id, size in enumerate(sizes) for token in range(size)
    ]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    assert all(
        24 - slack <= n <= 24 or n in (1, 2, 4, 8, 16) for n in map(fill_level, windows)
    )


def test_sum_of_squares_heuristic_packs_tightly_without_splitting():
    sizes = np.random.default_rng(0).integers(1, 80, 20_000)
    windows = list(pack(make_pieces(sizes), 100, slack=100, max_open=10_000))
    assert sum(map(len, windows)) == len(sizes)
    assert 100 * len(windows) < 1.01 * sizes.sum()


def test_documents_round_trip_through_pieces_and_sequences(spark):
    texts = [prose(seed, 7 * seed) for seed in range(80)] + [
        None,
        "",
        prose(0, 100_000),
    ]
    pieces = packing.pack_documents(
        documents(spark, texts), tokenizer_path(PACKING_TOKENIZER), 256
    )
    assert "Exchange" not in get_physical_plan(pieces)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(pieces, 256, 7).collect()
    }

    restored, lengths = defaultdict(list), Counter()
    for piece in pieces.orderBy("doc_id", "start").collect():
        sequence = sequences[piece.sequence_id]
        assert (
            piece.start == len(restored[piece.doc_id])
            and piece.offset in sequence.offsets
        )
        tokens = np.frombuffer(sequence.ids, packing.TOKEN_TYPE)
        restored[piece.doc_id] += tokens[
            piece.offset : piece.offset + piece.length
        ].tolist()
        lengths[piece.doc_id] = piece.doc_tokens
    assert restored == {
        doc_id: [*plain_ids(text), 0] for doc_id, text in enumerate(texts)
    }
    assert lengths == {doc_id: len(ids) for doc_id, ids in restored.items()}

    padding = [
        np.frombuffer(s.ids, packing.TOKEN_TYPE)[s.n_tokens :]
        for s in sequences.values()
    ]
    assert sum(sequence.n_tokens for sequence in sequences.values()) == lengths.total()
    assert max(map(len, padding)) <= 4 and set(np.concatenate(padding)) <= {7}


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    records = [(1, "a b"), (1, "a b"), (None, "a"), (2, None)]
    docs = documents(spark, records).withColumns({"ids": lit("x"), "offset": lit(None)})
    pieces = packing.pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))
    assert dict(pieces.groupBy("doc_id").sum("length").collect()) == {
        1: 6,
        None: 2,
        2: 1,
    }
    assert packing.pack_documents(
        documents(spark, []), tokenizer_path(PACKING_TOKENIZER)
    ).isEmpty()


def test_packing_is_independent_of_row_order_within_partition(spark):
    records = [(seed, prose(seed, 20 + seed)) for seed in range(40)]
    forward, backward = (
        packing.pack_documents(
            documents(spark, ordered_records).coalesce(1),
            tokenizer_path(PACKING_TOKENIZER),
        )
        for ordered_records in (records, records[::-1])
    )
    assert row_multiset(forward) == row_multiset(backward)


def test_rejects_zero_capacity(spark):
    with pytest.raises(ValueError):
        packing.pack_documents(
            documents(spark, []), tokenizer_path(PACKING_TOKENIZER), 0
        )
