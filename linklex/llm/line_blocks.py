"""Find blocks of lines that a document shares with earlier documents, using pairwise alignment.

1. Hash and count lines across the corpus, keeping only those that occur in multiple documents.
2. Build *seeds*: the shortest runs of shared lines that start or end at a given line and meet the
   minimum block size. Most seeds are a single line, and every block is covered by its seeds.
3. Pair each run of shared lines with the earliest document containing its rarest seed. Any seed
   missing from that document falls back to its own earliest document. This avoids an all-pairs
   comparison among the documents that share a seed.
4. Align each pair using only the seeds assigned to it, regardless of document length. Patience
   diff aligns the seed hashes, and adjacent aligned seeds are merged into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    posexplode,
    row_number,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from linklex.llm.patience import align_with_moves
from linklex.llm.workers import Batches, rows_to_batches, map_batches
from linklex.operators.skew import salted_join
from linklex.scratch import materialize

DOCUMENT = ["doc_id", "version"]

_PAIR = [*DOCUMENT, "earlier_id", "earlier_version"]
_BLOCK = [*_PAIR, "first_line", "last_line", "earlier_first_line", "earlier_last_line"]
_ROWS_PER_BATCH = 4096


class _SeedPosition(NamedTuple):
    """A seed's position. ``*_place`` indexes non-blank lines and ``*_line`` indexes all lines."""

    first_place: int
    last_place: int
    first_line: int
    last_line: int
    hash: int


def find_repeated_blocks(docs: DataFrame, block_chars: int = 50) -> DataFrame:
    """Find the blocks in ``doc_id, text`` rows that align with a document that has a smaller id.

    A block must have at least ``block_chars`` characters, regardless of how many texts contain it.
    Blocks may overlap. Lines are trimmed before comparison, and blank lines are skipped.

    Returns ``doc_id, version, first_line, last_line`` and the corresponding ``earlier_`` columns.
    Line numbers are zero-based, and ``version`` distinguishes different texts with the same id.
    """
    seeds = materialize(
        _seeds(find_shared_parts(materialize(_hash_lines(docs))), max(block_chars, 1))
    )
    seeds = materialize(find_shared_parts(seeds, count("*").alias("holders")))
    seed_lookup = seeds.groupBy(xxhash64("doc_id", "hash").alias("wanted")).agg(
        F.min(struct("version", "extent")).alias("offer")
    )
    priority_window = Window.partitionBy(*DOCUMENT, "extent").orderBy("choice")
    seed_pairs = (
        salted_join(
            materialize(_select_alignment_candidates(seeds)),
            materialize(seed_lookup),
            "wanted",
        )
        .repartition(*DOCUMENT)
        .withColumn("turn", row_number().over(priority_window))
        .filter(col("turn") == 1)
        .withColumn("earlier_version", col("offer.version"))
        .sortWithinPartitions(*_PAIR)
        .select(
            concat(array(*_PAIR, "hash"), "extent", "offer.extent").alias("numbers")
        )
    )
    return map_batches(
        seed_pairs, _align_pairs, ", ".join(f"{name} bigint" for name in _BLOCK)
    )


def text_version_hash(text: Column) -> Column:
    """Return a content hash that distinguishes different texts with the same id."""
    return xxhash64(text.cast("string"))


def with_text_versions(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, version, text`` for rows with a non-null id."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"),
        text_version_hash(col("text")).alias("version"),
        "text",
    )


def find_shared_parts(parts: DataFrame, *aggregates: Column) -> DataFrame:
    """Filter the materialized ``parts`` to hashes that occur under multiple ids.

    Adds ``first_holder``, the smallest id with that ``hash``, and any per-hash ``aggregates``.
    """
    hash_stats = parts.groupBy("hash").agg(
        F.min("doc_id").alias("first_holder"),
        F.max("doc_id").alias("last_holder"),
        *aggregates,
    )
    shared = hash_stats.filter(col("first_holder") < col("last_holder")).drop(
        "last_holder"
    )
    return salted_join(parts, materialize(shared), "hash")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return ``place, number, hash, size`` per non-blank line. ``number`` counts blanks too."""

    def trim_line(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"), btrim(line, lit(" \t\r\f\v")).alias("text")
        )

    non_blank = F.filter(
        transform(split("text", "\n"), trim_line), lambda line: line["text"] != ""
    )
    line_hash = xxhash64("line.text").alias("hash")
    size = length("line.text").alias("size")
    lines = with_text_versions(docs).select(
        *DOCUMENT, posexplode(non_blank).alias("place", "line")
    )
    return lines.select(*DOCUMENT, "place", "line.number", line_hash, size)


def _seeds(shared: DataFrame, min_size: int) -> DataFrame:
    """Return each seed's ``hash`` and ``extent``, and the ``run`` of shared lines containing it."""
    line_window = Window.partitionBy(DOCUMENT).orderBy("place")

    def build_seed(order_col: str, lower: int, upper: int) -> Column:
        seed_window = (
            Window.partitionBy(*DOCUMENT, "run")
            .orderBy(order_col)
            .rangeBetween(lower, upper)
        )
        seed_hash = xxhash64(collect_list("hash").over(seed_window)).alias("hash")
        bounds = (
            agg(name).over(seed_window)
            for name in ("place", "number")
            for agg in (F.min, F.max)
        )
        is_block = F.sum("size").over(seed_window) >= min_size
        return when(is_block, struct(seed_hash, array(*bounds).alias("extent")))

    # A line that meets the minimum size by itself has identical forward and backward seeds.
    max_offset = min_size - 1
    backward_seed = when(col("size") < min_size, build_seed("end", -max_offset, 0))
    return (
        shared.repartition(*DOCUMENT)
        .dropDuplicates([*DOCUMENT, "place"])
        .withColumn("run", col("place") - row_number().over(line_window))
        .withColumn("end", F.sum("size").over(line_window))
        .withColumn("start", col("end") - col("size"))
        .withColumn("seeds", array(build_seed("start", 0, max_offset), backward_seed))
        .select(*DOCUMENT, "run", inline("seeds"))
        .dropna(subset="hash")
    )


def _select_alignment_candidates(seeds: DataFrame) -> DataFrame:
    """Return one or two ``earlier_id`` candidates per repeated seed, ranked by ``choice``."""
    rarest = F.min(struct("holders", "first_holder")).over(
        Window.partitionBy(*DOCUMENT, "run")
    )
    candidate_ids = array_distinct(array("rarest.first_holder", "first_holder"))
    return (
        seeds.filter(col("first_holder") < col("doc_id"))
        .withColumn("rarest", rarest)
        .select(
            *DOCUMENT,
            "hash",
            "extent",
            posexplode(candidate_ids).alias("choice", "earlier_id"),
        )
        .withColumn("wanted", xxhash64("earlier_id", "hash"))
    )


def _align_pairs(batches: Batches) -> Batches:
    """Align document pairs. Each input row holds the pair key, a seed hash and both extents."""

    def iter_blocks() -> Iterator[tuple]:
        rows = (row.tolist() for batch in batches for row in batch[0].to_numpy(False))
        for pair, pair_rows in groupby(rows, itemgetter(slice(len(_PAIR)))):
            sides = zip(
                *(
                    (_SeedPosition(*row[5:9], row[4]), _SeedPosition(*row[9:], row[4]))
                    for row in pair_rows
                )
            )
            for block in _find_common_blocks(*(sorted(set(side)) for side in sides)):
                yield *pair, *block

    return rows_to_batches(
        iter_blocks(), pa.struct(dict.fromkeys(_BLOCK, pa.int64())), _ROWS_PER_BATCH
    )


def _find_common_blocks(
    later: list[_SeedPosition], earlier: list[_SeedPosition]
) -> list[list[int]]:
    """Merge adjacent aligned seeds and return each block's first and last line on both sides."""
    blocks, offset, prev_end = [], None, 0
    for i, j in align_with_moves(
        *([seed.hash for seed in side] for side in (later, earlier))
    ):
        later_seed, earlier_seed = later[i], earlier[j]
        if (
            earlier_seed.first_place - later_seed.first_place != offset
            or later_seed.first_place > prev_end + 1
        ):
            blocks.append([later_seed.first_line, None, earlier_seed.first_line, None])
        blocks[-1][1::2] = later_seed.last_line, earlier_seed.last_line
        offset = earlier_seed.first_place - later_seed.first_place
        prev_end = later_seed.last_place
    return blocks
