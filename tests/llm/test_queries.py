"""Tests for the built-in text queries against reference implementations on the sample corpus."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linklex.llm import queries
from linklex.llm.batch_encoding import TOKEN_TYPE, tokenizer_path
from tests.llm.test_credentials import plain_strong_spans
from tests.llm.test_personal_data import plain_pattern_spans


@pytest.fixture(scope="module")
def texts(small_site):
    table = pq.read_table(f"{small_site}/documents.parquet").to_pydict()
    return dict(sorted(zip(table["doc_id"], table["text"])))


def test_line_deduplication_keeps_only_words_outside_repeated_blocks(
    spark, small_site, texts
):
    expected, seen = {}, set()
    for doc_id, text in texts.items():
        lines, words = [
            line.strip() for line in text.split("\n") if line.strip()
        ], text.split()
        line_starts = np.cumsum([0, *(len(line.split()) for line in lines)])
        blocks = [
            (tuple(words[pos : pos + 50]), range(pos, pos + 50))
            for pos in range(len(words) - 49)
        ]
        blocks += [
            ("\n".join(lines[first:end]), range(line_starts[first], line_starts[end]))
            for first in range(len(lines))
            for end in range(first + 1, min(first + 50, len(lines)) + 1)
            if sum(map(len, lines[first:end])) >= 50
        ]
        removed = {
            pos for block, positions in blocks if block in seen for pos in positions
        }
        expected[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        seen.update(block for block, _ in blocks)
    actual = queries.deduplicated_lines(spark, small_site).collect()
    assert {row.doc_id: row.text.split() for row in actual} == expected


def test_piece_encodings_match_sentencepiece(spark, small_site, texts):
    reference = SentencePieceProcessor(
        model_file=tokenizer_path(queries.SENTENCEPIECE_MODEL)
    )
    actual = queries.piece_encodings(spark, small_site).select("doc_id", "ids")
    assert dict(actual.collect()) == {
        n: reference.encode(text) for n, text in texts.items()
    }


@pytest.mark.parametrize(
    ("query", "plain_spans"),
    [
        (queries.personal_data_report, plain_pattern_spans),
        (queries.secret_report, plain_strong_spans),
    ],
)
def test_report_counts_and_digests_match_reference_spans(
    spark, small_site, texts, query, plain_spans
):
    report = {row.doc_id: row for row in query(spark, small_site).collect()}
    for doc_id, text in texts.items():
        spans = sorted(plain_spans(text), key=lambda span: span[1])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            report[doc_id].base_sha256
            == hashlib.sha256(serialized.encode()).hexdigest()
        )
        for kind, count in Counter(kind for kind, _, _ in spans).items():
            assert report[doc_id][f"n_{kind}"] == count


def test_packed_pieces_contain_every_token_exactly_once(spark, small_site, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    tokens = {
        n: np.array([*encoding.ids, 0], TOKEN_TYPE)
        for n, encoding in zip(texts, encoded)
    }
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(queries.packed_pieces(spark, small_site).collect()):
        assert piece.start == doc_lengths[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.doc_id][piece.start :][: piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        doc_lengths == {n: len(ids) for n, ids in tokens.items()}
        and max(sequence_lengths.values()) == 1024
    )
