"""Find repeated phrases of any length by prefix doubling over the suffixes of a text.

Suffixes are grouped by their first 3, 6, 12, ... words. A group is pruned as soon as it has a single
member or all its members are preceded by the same word, since no maximal repeat can start there.
For a long passage that occurs twice, only the first suffix therefore remains. The groups at each
width identify the candidate repeats of up to twice that width, and only those are counted.

Nearly all repeats are short, so each suffix is shuffled once, with its leading words, to a bucket
that counts the phrases of the first width and emits the few suffixes that need further rounds. Later
widths use aggregations, as does the first width for very frequent prefixes, so boilerplate on a
third of all lines does not cause skew. These aggregations identify phrases by 128-bit fingerprints
and reconstruct the text only for the phrases that are reported.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from linklex.functions.evaluation import prevent_filter_pushdown
from linklex.functions.text import PROSE_DELIMITERS, tokenize_words
from linklex.operators.parcels import apply_in_buckets, estimate_bucket_count
from linklex.operators.skew import SaltingPlan, salted_join
from linklex.scratch import materialize
from linklex.sizing import choose_partition_count

MIN_PHRASE_WORDS = 3

# Hash seeds for the two 64-bit halves of a fingerprint.
_SEEDS = (1, 2)

# Per-suffix overhead in a bucket, excluding the suffix text.
_SUFFIX_BYTES = 32

# Each result row is either a phrase count or the position of a suffix that needs further rounds.
_BUCKET_RESULT_SCHEMA = (
    "phrase STRING, words BIGINT, cnt BIGINT, page_count BIGINT, line BIGINT, start INT"
)


def repeated_phrases(prose: DataFrame, min_words: int = MIN_PHRASE_WORDS) -> DataFrame:
    """Return the maximal repeats in ``page_id, line`` rows as ``phrase, words, cnt, page_count``.

    A phrase is at least ``min_words`` consecutive words of a line, including stop words. It is
    reported if it occurs at least twice (overlaps allowed) and extending it at either end would
    lower its count. Rows with a null page id contribute to ``cnt`` but not to ``page_count``.
    """
    if min_words < 1:
        raise ValueError(f"a phrase needs at least one word, got {min_words}")
    words = prevent_filter_pushdown(
        array_remove(tokenize_words(col("line"), PROSE_DELIMITERS), "")
    )
    lines = prose.select("page_id", words.alias("words")).filter(
        size("words") >= min_words
    )
    texts = lines.select("page_id", array_join("words", " ").alias("text"))
    texts = materialize(texts.withColumn("line", monotonically_increasing_id()))
    short_repeats, pending_positions = _find_short_repeats(texts, min_words)
    starts = pending_positions.groupBy("line", "is_counted").agg(
        collect_list("start").alias("starts")
    )
    pending_lines = _with_words(texts.join(starts, "line"))
    pending_lines = materialize(
        pending_lines.withColumn("line", monotonically_increasing_id())
    )
    return short_repeats.union(_find_remaining_repeats(pending_lines, min_words))


def _with_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn("words", prevent_filter_pushdown(split("text", " "))).drop(
        "text"
    )


def _find_short_repeats(texts: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return the repeats shorter than ``2 * width`` words and the pending ``line, start`` positions.

    ``is_counted`` is false for positions that were skipped because their prefix is a hot key.
    """
    lines = _with_words(texts).withColumn("starts", sequence(lit(1), size("words")))
    suffixes = _explode_suffixes(lines, width).withColumn("prefix", _prefix_hash(width))
    word_count = size(split("text", " "))
    size_bytes = (2 * width + 1) * octet_length("text").cast(
        "bigint"
    ) + _SUFFIX_BYTES * word_count
    num_buckets = estimate_bucket_count(
        texts.sparkSession, texts.agg(F.sum(size_bytes)).first()[0] or 0
    )
    is_hot = SaltingPlan(suffixes, "prefix", num_buckets).is_hot()

    prev_word = coalesce(get("words", col("start") - 2), lit(""))
    text = concat_ws(" ", prev_word, F.slice("words", "start", 2 * width)).alias("text")
    cold_suffixes = suffixes.filter(~is_hot).select(
        "prefix", "page_id", "line", "start", text
    )
    count_repeats = partial(_count_in_bucket, width)
    drop_prefix = lambda table: table.drop_columns("prefix")
    results = materialize(
        apply_in_buckets(
            cold_suffixes,
            col("prefix"),
            num_buckets,
            count_repeats,
            _BUCKET_RESULT_SCHEMA,
            drop_prefix,
        )
    )

    counted_positions = results.select(
        "line", "start", lit(True).alias("is_counted")
    ).dropna()
    hot_positions = suffixes.filter(is_hot).select("line", "start", lit(False))
    return results.drop("line", "start").dropna(), counted_positions.union(
        hot_positions
    )


def _count_in_bucket(width: int, suffixes: pa.Table) -> pa.Table:
    """Refine suffix groups word by word. Each ``text`` starts with the preceding word, or ``""``."""
    words = pc.split_pattern(suffixes["text"].combine_chunks(), " ")
    encoded = words.flatten().dictionary_encode()
    offsets = words.offsets.to_numpy()
    codes = encoded.indices.to_numpy()
    empty_code = encoded.dictionary.index("").as_py()

    def get_word_codes(rows: np.ndarray, position: int) -> np.ndarray:
        """Return the word codes at ``position``, or a unique negative sentinel outside the line."""
        indices = offsets[rows] + position
        word_codes = codes.take(indices, mode="clip")
        return np.where(
            (indices < offsets[rows + 1]) & (word_codes != empty_code),
            word_codes,
            -1 - rows,
        )

    rows, groups, results = np.arange(len(words)), np.zeros(len(words), np.int64), []
    for length in range(1, 2 * width + 1):
        last_codes = get_word_codes(rows, length)
        rows, keys = (
            rows[last_codes >= 0],
            (groups * len(encoded.dictionary) + last_codes)[last_codes >= 0],
        )
        groups = pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
        is_left_maximal = _varies_in_group(groups, get_word_codes(rows, 0))
        rows, groups = rows[is_left_maximal], groups[is_left_maximal]
        if width <= length < 2 * width:
            maximal_rows = rows[
                _varies_in_group(groups, get_word_codes(rows, length + 1))
            ]
            results.append(
                _count_phrases(
                    words.take(maximal_rows),
                    suffixes["page_id"].take(maximal_rows),
                    length,
                )
            )
    results.append(suffixes.select(["line", "start"]).take(rows))
    return pa.concat_tables(results, promote_options="default").combine_chunks()


def _varies_in_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose group has more than one distinct value."""
    representatives = np.empty(groups.max(initial=0) + 1, values.dtype)
    representatives[groups] = values
    return np.bincount(groups, values != representatives[groups])[groups] > 0


def _count_phrases(words: pa.Array, page_ids: pa.ChunkedArray, length: int) -> pa.Table:
    phrases = pc.binary_join(
        pc.list_slice(words, 1, length + 1).cast(pa.list_(pa.string())), " "
    )
    grouped = pa.table({"phrase": phrases, "page": page_ids}).group_by(
        "phrase", use_threads=False
    )
    counts = grouped.aggregate([("phrase", "count"), ("page", "count_distinct")])
    return pa.table(
        {
            "phrase": counts["phrase"],
            "words": np.full(len(counts), length, np.int64),
            "cnt": counts["phrase_count"],
            "page_count": counts["page_count_distinct"],
        }
    )


def _find_remaining_repeats(pending_lines: DataFrame, min_words: int) -> DataFrame:
    """Find the repeats at each line's ``starts``. Rows with ``is_counted`` skip the first width."""
    lines = pending_lines.filter(~col("is_counted"))
    segment_dfs = []
    width = min_words
    while not segment_dfs or not lines.isEmpty():
        lines = _prune_start_positions(lines, width)
        segment = F.slice("words", "start", 2 * width).alias("words")
        suffixes = _explode_suffixes(lines, width).withColumn("width", lit(width))
        segment_dfs.append(suffixes.select("page_id", "before", "width", segment))
        if width == min_words:
            lines = lines.unionByName(pending_lines.filter("is_counted"))
        width *= 2
    segments = reduce(DataFrame.union, segment_dfs).withColumn(
        "id", monotonically_increasing_id()
    )
    return _count_maximal_prefixes(materialize(segments))


def _explode_suffixes(lines: DataFrame, width: int) -> DataFrame:
    """Emit each ``start`` with at least ``width`` words left; ``before`` hashes the previous word."""
    return (
        lines.withColumn("start", explode("starts"))
        .filter(col("start") + width - 1 <= size("words"))
        .withColumn("before", _word_hash(get("words", col("start") - 2)))
    )


def _prune_start_positions(lines: DataFrame, width: int) -> DataFrame:
    """Keep the ``starts`` whose ``width``-word prefix repeats, not always after the same word."""
    prefix = _prefix_hash(width).alias("prefix")
    suffixes = _explode_suffixes(lines, width).select("line", "start", "before", prefix)
    is_candidate = ((count("*") > 1) & _neighbour_varies("before")).alias("is_open")
    candidate_prefixes = materialize(
        suffixes.groupBy("prefix").agg(is_candidate).filter("is_open")
    )
    candidate_suffixes = salted_join(
        suffixes, candidate_prefixes, "prefix", "left_semi"
    )
    starts = candidate_suffixes.groupBy("line").agg(
        collect_list("start").alias("starts")
    )
    return materialize(lines.drop("starts").join(starts, "line"))


def _count_maximal_prefixes(segments: DataFrame) -> DataFrame:
    """Count the maximal repeats among segment prefixes of ``width`` to ``2 * width - 1`` words."""
    width = col("width")
    head_hashes = array(
        *(xxhash64(lit(seed), F.slice("words", 1, width - 1)) for seed in _SEEDS)
    )
    segment_window = Window.partitionBy("id").orderBy("pos")
    # The fingerprint is a running XOR of (position, word) hashes, so each prefix costs one step.
    running_window = segment_window.rowsBetween(Window.unboundedPreceding, 0)
    fingerprint_parts = [
        bit_xor(xxhash64(col("heads")[i], "pos", "word")).over(running_window)
        for i in range(len(_SEEDS))
    ]
    prefixes = (
        segments.withColumn("heads", head_hashes)
        .repartition(choose_partition_count(segments), "id")
        .select(
            "*", posexplode(F.slice("words", width, width + 1)).alias("pos", "word")
        )
        .withColumn("fingerprint", struct(*fingerprint_parts))
        .withColumn("after", lead(_word_hash(col("word"))).over(segment_window))
        .filter(col("pos") < width)
    )
    phrases = prefixes.groupBy("fingerprint", (width + col("pos")).alias("length")).agg(
        count("*").alias("cnt"),
        count_distinct("page_id").alias("page_count"),
        F.min("id").alias("id"),
        (_neighbour_varies("before") & _neighbour_varies("after")).alias("is_maximal"),
    )
    phrase = array_join(F.slice("words", 1, "length"), " ").alias("phrase")
    return (
        phrases.filter(col("is_maximal") & (col("cnt") > 1))
        # Force a sort-merge join: repeated text compresses too well to broadcast by on-disk size.
        .join(segments.hint("merge"), "id").select(
            phrase, col("length").cast("bigint").alias("words"), "cnt", "page_count"
        )
    )


def _prefix_hash(width: int) -> Column:
    return xxhash64(F.slice("words", "start", width))


def _word_hash(word: Column) -> Column:
    return when(word.isNotNull(), xxhash64(word))


def _neighbour_varies(neighbour_col: str) -> Column:
    """Check whether the neighbouring word varies within a group or is null (a line boundary)."""
    return (count(neighbour_col) < count("*")) | (
        F.min(neighbour_col) != F.max(neighbour_col)
    )
