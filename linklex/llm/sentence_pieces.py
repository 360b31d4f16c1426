"""SentencePiece encoding and decoding backed by the ``tokenizers`` library.

Each row is processed in full and independently, without a shuffle. Duplicate rows therefore get
identical results, other columns may be null, and empty input gives empty output. A null text or id
list is treated as empty. An existing column with the same name as an output column is overwritten.
The model file is read once, on the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce, col
from sentencepiece import SentencePieceProcessor

from linklex.llm.batch_encoding import BatchEncoder, set_tokenizer_threads
from linklex.llm.piece_model import BYTE, PieceModel
from linklex.llm.workers import to_list_array, map_texts
from linklex.shipping import distribute_library

DEFAULT_THREADS = 2

_ESCAPED_BYTE = re.compile(r"[\udc80-\udcff]")


def encode(
    docs: DataFrame, model_file: str, text: str = "text", threads: int = DEFAULT_THREADS
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, using ``threads`` threads per task."""
    model_bytes = _read_model_bytes(model_file)
    ids = map_texts(
        text,
        lambda texts: _load_codec(model_bytes, threads).encode(texts),
        "array<int>",
    )
    return docs.withColumn("ids", ids)


def decode(encoded_df: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text decoded from each list of token ids.

    Control pieces decode to an empty string, invalid UTF-8 bytes decode to U+FFFD, and null ids
    are skipped. An id outside the model's vocabulary fails the job.
    """
    model_bytes = _read_model_bytes(model_file)
    distribute_library()

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_load_codec(model_bytes, DEFAULT_THREADS).decode, batches)

    non_null_ids = coalesce(array_compact(col(ids).cast("array<int>")), array())
    return encoded_df.withColumn("decoded", decode_udf(non_null_ids))


def encode_verified(
    docs: DataFrame, model_file: str, text: str = "text", threads: int = DEFAULT_THREADS
) -> DataFrame:
    """Add an ``encoding`` struct column with each text's token ``ids`` and two validation flags.

    ``parity`` is true if the ``sentencepiece`` library produces the same ids for the full text.
    ``round_trip`` is true if the ids decode back to the original text. That is not possible if the
    model's normaliser changes the text or if the text contains the metaspace marker U+2581.
    """
    model_bytes = _read_model_bytes(model_file)
    return_type = "struct<ids: array<int>, parity: boolean, round_trip: boolean>"
    encoding = map_texts(
        text,
        lambda texts: _load_codec(model_bytes, threads).encode_verified(texts),
        return_type,
    )
    return docs.withColumn("encoding", encoding)


class SentencePieceCodec:
    """Encoder and decoder for one SentencePiece model. Input Arrow arrays must have no nulls."""

    def __init__(self, content: bytes):
        self._content = content
        self._model = PieceModel.parse(content)
        self._tokenizer = self._model.build_tokenizer()
        self._encoder = BatchEncoder(
            self._tokenizer,
            self._model.keeps_words_apart(),
            self._model.build_character_map(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        if self._model.add_dummy_prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return self._encoder.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        vocab_size = len(self._model.pieces)
        lengths = ids.value_lengths().to_numpy()
        flat_ids = ids.flatten().to_numpy().copy()
        if ((flat_ids < 0) | (flat_ids >= vocab_size)).any():
            raise ValueError(f"the model has only the ids 0 to {vocab_size - 1}")
        for row_ids in np.split(flat_ids, np.cumsum(lengths)[:-1]):
            row_ids[list(self._model.opening_markers(row_ids))] += vocab_size
        decoded_bytes = pc.binary_join(
            to_list_array(self._spellings.take(flat_ids), lengths), b""
        )
        try:
            return decoded_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape")
                for text in decoded_bytes.to_pylist()
            )
            return pa.array(
                [_ESCAPED_BYTE.sub("\ufffd", text) for text in escaped], pa.string()
            )

    def encode_verified(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token ids with the results of the parity and round-trip checks."""
        ids = self.encode(texts)
        actual_ids = np.split(
            ids.flatten().to_numpy(), np.cumsum(ids.value_lengths())[:-1]
        )
        reference_ids = self._original.encode(
            texts.to_pylist(), return_type="numpy", num_threads=1
        )
        parity = pa.array(map(np.array_equal, actual_ids, reference_ids), pa.bool_())
        round_trip = pc.equal(self.decode(ids), texts)
        return pa.StructArray.from_arrays(
            [ids, parity, round_trip], ["ids", "parity", "round_trip"]
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table of each id's decoded bytes, followed by the same without a leading space.

        A table lookup is many times faster than decoding each id through the library again.
        """
        decoded = self._tokenizer.decode_batch(
            [[token_id] for token_id in range(len(self._model.pieces))]
        )
        piece_bytes = [
            bytes.fromhex(piece.text[3:5]) if piece.kind == BYTE else text.encode()
            for piece, text in zip(self._model.pieces, decoded)
        ]
        return pa.array(
            piece_bytes + [text.removeprefix(b" ") for text in piece_bytes], pa.binary()
        )

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)


def _read_model_bytes(model_file: str) -> bytes:
    """Read and validate the model file, so an invalid model fails here instead of in every task."""
    content = Path(model_file).read_bytes()
    PieceModel.parse(content)
    return content


@lru_cache(maxsize=1)
def _load_codec(content: bytes, threads: int) -> SentencePieceCodec:
    set_tokenizer_threads(threads)
    return SentencePieceCodec(content)
