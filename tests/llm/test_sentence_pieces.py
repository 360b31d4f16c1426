"""The rebuilt SentencePiece models against the ``sentencepiece`` library."""

import struct
from functools import cache
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from linklex.llm import piece_model, sentence_pieces
from linklex.llm.batch_encoding import tokenizer_path
from linklex.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from linklex.llm.queries import SENTENCEPIECE_MODEL
from tests.llm.support import documents, get_physical_plan, prose
from tests.support import rows

FRAGMENTS = [
    "a",
    "b",
    "ab",
    "the",
    "ing",
    " ",
    "  ",
    " " * 15,
    "\n",
    "\t",
    "-",
    "--",
    "=",
    "1",
    "é",
]
FRAGMENTS += [
    "Ж",
    "漢",
    "😀",
    " ",
    "\0",
    WORD_BOUNDARY_MARKER,
    "<s>",
    "<unk>",
    "<0x41>",
    "<tag>",
    "ﬁ",
    "Ａ",
]
# Decomposed Latin, Hangul jamo and half-width kana, which NFKC normalization composes.
DECOMPOSED_TEXTS = ["Vie\u0323\u0302t", "\u1112\u1161\u11ab", "\uff76\uff9e"]
FRAGMENTS += [*DECOMPOSED_TEXTS, "\u0301", "\u0308", "\u1161", "\uff9f"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1
)


def field(field_number, value):
    """Serialize a single protobuf field."""

    def encode_varint(n):
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    if isinstance(value, bytes):
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    return encode_varint(8 * field_number) + encode_varint(value)


def build_synthetic_model(
    algorithm, byte_fallback=True, dummy_prefix=True, tidy=False, nfkc=False
):
    """Return a small serialized model with synthetic pieces and scores."""
    rng = Random(0)
    stems = ["".join(letters) for n in range(4) for letters in product("ab", repeat=n)]
    normal_pieces = [
        *filter(None, stems),
        *(WORD_BOUNDARY_MARKER + stem for stem in stems),
        *"thefi<>x041",
    ]
    pieces = [("<unk>", 0.0, piece_model.UNKNOWN), ("<s>", 0.0, piece_model.CONTROL)]
    pieces += [
        ("</s>", 0.0, piece_model.CONTROL),
        ("<tag>", 0.0, piece_model.USER_DEFINED),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, -rng.uniform(2, 9), piece_model.NORMAL) for text in normal_pieces]
    normalizer_spec = (
        SentencePieceNormalizer(rule_name="nfkc").serialized_normalizer_spec() * nfkc
    )
    return (
        b"".join(
            field(1, field(1, t.encode()) + field(2, s) + field(3, k))
            for t, s, k in pieces
        )
        + field(2, field(3, algorithm) + field(35, byte_fallback))
        + field(
            3,
            normalizer_spec + field(3, dummy_prefix) + field(4, tidy) + field(5, True),
        )
    )


MODELS = {
    "published": lambda: Path(tokenizer_path(SENTENCEPIECE_MODEL)).read_bytes(),
    "bpe_without_bytes": lambda: build_synthetic_model(
        piece_model.BPE, byte_fallback=False, tidy=True
    ),
    "bpe_nfkc": lambda: build_synthetic_model(piece_model.BPE, tidy=True, nfkc=True),
    "unigram": lambda: build_synthetic_model(piece_model.UNIGRAM),
    "unigram_nfkc": lambda: build_synthetic_model(
        piece_model.UNIGRAM, tidy=True, nfkc=True
    ),
    "unigram_bare": lambda: build_synthetic_model(
        piece_model.UNIGRAM, False, dummy_prefix=False
    ),
    "unigram_tidy": lambda: build_synthetic_model(
        piece_model.UNIGRAM, dummy_prefix=False, tidy=True
    ),
}


@cache
def both_libraries(name):
    content = MODELS[name]()
    return sentence_pieces.SentencePieceCodec(content), SentencePieceProcessor(
        model_proto=content
    )


@pytest.mark.parametrize("name", MODELS)
@settings(max_examples=200, deadline=None, derandomize=True)
@given(texts=TEXTS)
def test_encode_and_decode_match_reference(name, texts):
    codec, reference = both_libraries(name)
    encoded = codec.encode(pa.array(texts))
    for actual, expected in zip(
        encoded.to_pylist(), reference.encode(texts), strict=True
    ):
        # Permutations of the same pieces have equal unigram scores, and tie-breaking varies by library.
        assert (
            sorted(actual) == sorted(expected)
            if name.startswith("unigram")
            else actual == expected
        )
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids) for ids in encoded.to_pylist()
    ]


def test_normalization_composes_combining_sequences():
    codec, _ = both_libraries("unigram_nfkc")
    decoded = codec.decode(codec.encode(pa.array(DECOMPOSED_TEXTS)))
    assert decoded.to_pylist() == ["Vi\u1ec7t", "\ud55c", "\u30ac"]


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 400) | st.integers(0, 31_999), max_size=12))
def test_decoding_arbitrary_ids_matches_reference(ids):
    codec, reference = both_libraries("published")
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids)
    ]


@pytest.mark.parametrize(
    "content", [b"", b"plain text", build_synthetic_model(piece_model.BPE)[:-3]]
)
def test_rejects_corrupt_model(content):
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        PieceModel.parse(content)


def test_rejects_word_level_model():
    with pytest.raises(ValueError, match="only unigram and BPE"):
        PieceModel.parse(build_synthetic_model(algorithm=3))


def test_edge_case_rows_round_trip(spark):
    model_file, (_, reference) = tokenizer_path(SENTENCEPIECE_MODEL), both_libraries(
        "published"
    )
    records = [
        (1, None),
        (2, ""),
        (None, " a  b\n"),
        (3, "漢😀"),
        (3, "漢😀"),
        (4, prose(0, 400_000)),
    ]
    docs_df = documents(spark, records).withColumns(
        {"ids": lit("stale"), "decoded": lit(0)}
    )
    result_df = sentence_pieces.decode(
        sentence_pieces.encode(docs_df, model_file), model_file
    )
    assert rows(result_df) == [
        (i, text, reference.encode(text or ""), text or "") for i, text in records
    ]
    assert "Exchange" not in get_physical_plan(result_df)
    assert sentence_pieces.encode(documents(spark, []), model_file).isEmpty()


def test_decode_ignores_null_arrays_and_null_ids(spark):
    encoded_df = spark.createDataFrame(
        [(None,), ([1, None, 272, 2],)], "ids ARRAY<BIGINT>"
    )
    decoded_df = sentence_pieces.decode(encoded_df, tokenizer_path(SENTENCEPIECE_MODEL))
    assert [row.decoded for row in decoded_df.collect()] == ["", "the"]


def test_verification_reports_round_trip_failure(spark):
    docs_df = documents(
        spark, [prose(1), None, f"a{WORD_BOUNDARY_MARKER}b"]
    ).withColumn("encoding", lit("utf-8"))
    verified_df = sentence_pieces.encode_verified(
        docs_df, tokenizer_path(SENTENCEPIECE_MODEL)
    )
    flags = rows(verified_df.select("encoding.parity", "encoding.round_trip"))
    assert flags == [(True, True), (True, True), (True, False)]


def test_verification_detects_incorrect_ids(monkeypatch):
    codec, _ = both_libraries("published")
    monkeypatch.setattr(
        codec, "encode", lambda texts: pa.array([[272]] * 2, pa.list_(pa.int32()))
    )
    verified = codec.encode_verified(pa.array(["the", "cat"]))
    assert verified.field("parity").to_pylist() == [True, False]
