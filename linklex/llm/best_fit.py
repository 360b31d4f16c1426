"""Best-fit packing of whole documents into as few training sequences as possible.

1. Tokenize the documents, split only those longer than a sequence, and materialize the pieces.
2. Compute a histogram of piece lengths. It has at most ``capacity`` rows.
3. From the histogram, fix the provably dominant sets of pieces and pack the remainder with best
   fit decreasing. The whole corpus is a single bin packing instance, regardless of partitioning.
4. Assign each piece a position in the plan by its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, call_function, col

from linklex.llm.batch_encoding import load_encoder, tokenize_documents
from linklex.llm.dominance import best_fit_decreasing, fix_dominant_sets
from linklex.llm.workers import Batches, rows_to_batches, map_batches, sanitize_utf8
from linklex.scratch import materialize

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, task int, turn bigint"
_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "task": pa.int32(),
        "turn": pa.int64(),
    }
)
_PLACEMENT_SCHEMA = (
    "length bigint, first_turn bigint, end_turn bigint, per_sequence bigint, "
    "first_sequence bigint, first_offset bigint, is_dominant boolean"
)
_TOKENS_PER_BATCH = 2**21


def pack_whole_documents(
    docs_df: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Pack ``doc_id, text`` rows into sequences of at most ``capacity`` tokens.

    Each document is tokenized and terminated with ``eos_id``. Only documents longer than
    ``capacity`` are split, into full-length pieces plus a remainder; none is truncated. The result
    has one row per piece: ``doc_id, piece, start, length, sequence_id, offset``, the token ``ids``,
    and ``is_dominant``, which marks sequences fixed by the dominance reduction. Sequence ids are
    contiguous from 0. Use ``packing.assemble_sequences`` to concatenate the pieces.

    A null or empty text produces only ``eos_id``. Every row is packed, including duplicates and
    rows with a null id. Pieces of equal length are placed in input order. Other columns are
    ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, got {capacity}")
    pieces_df = materialize(
        _split_into_pieces(docs_df, tokenizer_file, capacity, eos_id)
    )
    partition_counts_df = materialize(pieces_df.groupBy("task", "length").count())
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in partition_counts_df.groupBy("length").sum("count").collect():
        histogram[length] = count
    placements_df = docs_df.sparkSession.createDataFrame(
        list(_plan_placements(histogram)), _PLACEMENT_SCHEMA
    )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    rank_offsets_df = partition_counts_df.select(
        "task", "length", (running_count - col("count")).alias("earlier")
    )
    global_rank = col("earlier") + col("turn")
    rank_in_pattern = global_rank - col("first_turn")
    per_sequence = col("per_sequence")
    sequence_id = col("first_sequence") + call_function(
        "div", rank_in_pattern, per_sequence
    )
    offset = col("first_offset") + rank_in_pattern % per_sequence * col("length")
    return (
        pieces_df.join(materialize(rank_offsets_df), ["task", "length"])
        .join(broadcast(placements_df), "length")
        .filter((col("first_turn") <= global_rank) & (global_rank < col("end_turn")))
        .withColumns({"sequence_id": sequence_id, "offset": offset})
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "sequence_id",
            "offset",
            "ids",
            "is_dominant",
        )
    )


def _split_into_pieces(
    docs_df: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    ``task`` is the partition id, and ``turn`` is the piece's zero-based rank among pieces of the
    same length in that partition.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    threads = int(docs_df.sparkSession.conf.get("spark.task.cpus", "1"))

    def generate_pieces(batches: Batches) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        next_rank = Counter()
        for doc_id, ids in tokenize_documents(
            batches, load_encoder(definition, threads), eos_id
        ):
            for piece_index, start in enumerate(range(0, len(ids), capacity)):
                piece = ids[start : start + capacity]
                yield doc_id, piece_index, start, len(
                    piece
                ), piece.tobytes(), partition_id, next_rank[len(piece)]
                next_rank[len(piece)] += 1

    def split_partition(batches: Batches) -> Batches:
        return rows_to_batches(
            generate_pieces(batches), _PIECE_TYPE, 1 + _TOKENS_PER_BATCH // capacity
        )

    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    return map_batches(texts_df, split_partition, _PIECE_SCHEMA)


def _plan_placements(histogram: np.ndarray) -> Iterator[tuple]:
    """Yield the packing plan: one row per pattern and length, with the piece ranks it covers.

    The number of patterns is a small multiple of the capacity, and each has fewer than
    sqrt(2 * capacity) distinct lengths.
    """
    dominant, remainder = fix_dominant_sets(histogram)
    next_rank, first_sequence = Counter(), 0
    for pattern_index, (contents, bins) in enumerate(
        dominant + best_fit_decreasing(remainder)
    ):
        offset = 0
        is_dominant = pattern_index < len(dominant)
        for length, count in contents.items():
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + bins * count,
            )
            yield length, first_rank, next_rank[
                length
            ], count, first_sequence, offset, is_dominant
            offset += count * length
        first_sequence += bins
