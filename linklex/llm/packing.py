"""Pack tokenized documents into training sequences with minimal padding.

Each task tokenizes and packs its own partition in a streaming pass, so no shuffle is needed and
memory is bounded by the number of open sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from linklex.llm.batch_encoding import TOKEN_TYPE, load_encoder, tokenize_documents
from linklex.llm.sum_of_squares import Piece, Window, pack
from linklex.llm.workers import Batches, rows_to_batches, map_batches, sanitize_utf8

_NUMERIC_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
_PIECE_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _NUMERIC_COLUMNS) + ", ids binary"
)
_PIECE_TYPE = pa.struct(
    [*((name, pa.int64()) for name in _NUMERIC_COLUMNS), ("ids", pa.binary())]
)

_SEQUENCES_PER_PARTITION = 2**32
_TOKENS_PER_BATCH = 2**21


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 1024,
    end_id: int = 0,
    slack: int = 4,
    max_open: int = 8192,
) -> DataFrame:
    """Pack ``doc_id, text`` rows into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. The result has one row per
    document piece: ``doc_id, start, length, doc_tokens, sequence_id, offset`` and the tokens as
    ``ids``. Every token is in exactly one piece. A sequence is either within ``slack`` tokens of
    capacity, or has a power-of-two length and needs no padding. With ``slack=capacity``, only
    documents longer than ``capacity`` are split. Each task keeps at most ``max_open`` sequences
    open. Sequence ids are unique but not consecutive.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates
    and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1 or max_open < 1 or slack < 0:
        raise ValueError(
            "capacity and max_open must be positive, and slack not negative"
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    threads = int(docs.sparkSession.conf.get("spark.task.cpus", "1"))

    def pack_partition(batches: Batches) -> Batches:
        tokenized = tokenize_documents(
            batches, load_encoder(tokenizer_json, threads), end_id
        )
        documents = (Piece(doc_id, len(ids), 0, ids) for doc_id, ids in tokenized)
        first_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        rows = _piece_rows(pack(documents, capacity, slack, max_open), first_id)
        return rows_to_batches(rows, _PIECE_TYPE, 1 + _TOKENS_PER_BATCH // capacity)

    texts = docs.select(
        col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    # Sort for determinism, so that a retried task builds the same sequences.
    return map_batches(
        texts.sortWithinPartitions("doc_id", "text"), pack_partition, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into ``sequence_id, n_tokens, offsets, ids`` rows, with ``ids`` padded.

    ``offsets`` holds the start position of each piece, as needed to build an attention mask.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    tokens = aggregate(col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids))
    n_bytes = (padded_length(col("n_tokens"), capacity) * TOKEN_TYPE.itemsize).cast(
        "int"
    )
    padded = rpad(tokens, n_bytes, lit(np.array(pad_id, TOKEN_TYPE).tobytes()))
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, padded.alias("ids"))


def padded_length(n_tokens: Column, capacity: int) -> Column:
    """Return ``n_tokens`` if it is a power of two (its own batch shape), otherwise ``capacity``."""
    return when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity)


def _piece_rows(windows: Iterator[Window], first_id: int) -> Iterator[tuple]:
    for sequence_id, window in enumerate(windows, first_id):
        offset = 0
        for doc_id, doc_tokens, start, ids in window:
            yield doc_id, start, len(
                ids
            ), doc_tokens, sequence_id, offset, ids.tobytes()
            offset += len(ids)
