"""Spelling correction via an exact similarity self-join of a vocabulary, within edit distance two.

Two edits leave one of a word's three segments unchanged (Li et al., PVLDB 5, 2011), so long words
are only compared within buckets keyed by a shared segment. If a bucket is oversized, e.g. because
many words share a prefix, the segment is removed along with the common prefix and suffix of the
bucket's corrections. The remainder is then split recursively.

Short words, and short remainders of long words, are joined on variants with up to two characters
deleted. Words that differ only in the deleted characters are equally good matches, so only the most
frequent one is kept. This bounds the comparisons per word in any bucket, even for a writing system
whose short words are all within two edits of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    left,
    levenshtein,
    lit,
    overlay,
    reverse,
    sequence,
    split,
    startswith,
    struct,
    substr,
    substring,
    when,
    xxhash64,
    zip_with,
)

from linklex.functions.evaluation import prevent_filter_pushdown
from linklex.operators.skew import salted_join
from linklex.scratch import materialize

MAX_EDIT_DISTANCE = 2
FREQUENCY_RATIO = 10

# Corrections up to this length are matched on deletion variants, and longer ones on segments.
SHORT_LENGTH = 9

# A bucket with more corrections than this is split again.
MAX_CORRECTIONS_PER_BUCKET = 32

_NUM_SEGMENTS = MAX_EDIT_DISTANCE + 1


def spelling_corrections(counts: DataFrame, ratio: int = FREQUENCY_RATIO) -> DataFrame:
    """Find each ``word, cnt`` row's best ``correction``, with ``correction_cnt`` and ``distance``.

    A correction is at most two code point insertions, deletions or substitutions away, and at least
    ``ratio`` times as frequent. Candidates are ranked by smallest distance, then highest frequency,
    then larger word. Words without a correction are omitted, and corrections are not chained.
    """
    if ratio <= 1:
        raise ValueError(
            f"a correction must be more frequent than its word, got ratio {ratio}"
        )
    words = materialize(counts.select("word", "cnt"))
    min_cnt, max_cnt = words.agg(F.min("cnt"), F.max("cnt")).first()

    def select_candidates(struct_col: str, is_eligible: Column) -> DataFrame:
        initial_cols = lit(0).cast("bigint").alias("bucket"), col("word").alias("rest")
        return words.filter(is_eligible).select(
            struct("cnt", "word").alias(struct_col), *initial_cols
        )

    suspects = select_candidates("suspect", col("cnt") * ratio <= lit(max_cnt))
    corrections = select_candidates(
        "correction", col("cnt") >= lit(min_cnt).cast("bigint") * ratio
    )
    distance = levenshtein("suspect.word", "correction.word", MAX_EDIT_DISTANCE)
    best = F.max(struct((-col("distance")).alias("nearness"), "correction")).alias(
        "best"
    )
    return (
        reduce(DataFrame.union, _generate_candidate_pairs(suspects, corrections))
        .filter(col("correction.cnt") >= col("suspect.cnt") * ratio)
        .withColumn("distance", prevent_filter_pushdown(distance))
        .filter(col("distance") > 0)
        .groupBy("suspect.word", "suspect.cnt")
        .agg(best)
        .select("word", "cnt", "best.*")
        .select("word", "cnt", "correction.word", "correction.cnt", -col("nearness"))
        .toDF("word", "cnt", "correction", "correction_cnt", "distance")
    )


def _generate_candidate_pairs(
    suspects: DataFrame, corrections: DataFrame
) -> Iterator[DataFrame]:
    """Yield batches of ``suspect, correction`` pairs that include every suspect's best match."""
    length = F.length("rest")
    is_oversized = col("is_crowded")
    while True:
        yield _join_on_deletion_variants(
            suspects.filter(length <= SHORT_LENGTH + MAX_EDIT_DISTANCE),
            corrections.filter(length <= SHORT_LENGTH),
        )
        corrections = materialize(_explode_segments(corrections, "correction", edits=0))
        buckets = materialize(_summarize_buckets(corrections))
        suspects = salted_join(
            _explode_segments(suspects, "suspect", MAX_EDIT_DISTANCE), buckets, "bucket"
        )
        suspects = materialize(_strip_common_affixes(suspects).distinct())
        corrections = materialize(
            _strip_common_affixes(salted_join(corrections, buckets, "bucket"))
        )
        pairs = salted_join(
            suspects.filter(~is_oversized), corrections.filter(~is_oversized), "bucket"
        )
        yield pairs.select("suspect", "correction")
        suspects = suspects.filter(is_oversized)
        corrections = corrections.filter(is_oversized)
        if suspects.isEmpty():
            return


def _explode_segments(words: DataFrame, struct_col: str, edits: int) -> DataFrame:
    """Emit a row for each segment a word could share with a long correction within ``edits`` edits.

    The segment is hashed into the new ``bucket`` and removed from ``rest``. The first segment is a
    prefix and the last is a suffix. The middle one matters only if both of those contain an edit.
    """
    shifts = range(-(edits // 2), edits // 2 + 1)
    alignments = [
        (length_diff, segment, shift)
        for length_diff in range(-edits, edits + 1)
        for segment, shift in [
            (0, 0),
            *((1, shift) for shift in shifts),
            (2, length_diff),
        ]
        if segment != 1 or length_diff - shift in shifts
    ]
    length_diff, segment, shift = (col("case")[i] for i in range(3))
    length = F.length("rest") - length_diff
    start, end = (
        floor((segment + offset) * length / _NUM_SEGMENTS).cast("int")
        for offset in (0, 1)
    )
    segment_text = substring("rest", start + shift + 1, end - start)
    return (
        words.withColumn(
            "case", explode(lit([list(alignment) for alignment in alignments]))
        )
        .filter(length > SHORT_LENGTH)
        .select(
            struct_col,
            xxhash64("bucket", length, segment, segment_text).alias("bucket"),
            overlay("rest", lit(""), start + shift + 1, end - start).alias("rest"),
        )
    )


def _summarize_buckets(corrections: DataFrame) -> DataFrame:
    """Flag oversized buckets as ``is_crowded`` and find the common affixes of their ``rest`` values.

    ``head`` is the common prefix and ``tail`` the reversed common suffix. Both are empty for other
    buckets.
    """
    is_oversized = count("*") > MAX_CORRECTIONS_PER_BUCKET

    def common_prefix(text: Column) -> Column:
        min_chars = split(F.min(text), "")
        max_chars = split(F.max(text), "")
        mismatch_pos = array_position(
            zip_with(min_chars, max_chars, lambda a, b: a == b), False
        )
        return when(
            is_oversized, left(F.min(text), mismatch_pos.cast("int") - 1)
        ).otherwise("")

    return corrections.groupBy("bucket").agg(
        is_oversized.alias("is_crowded"),
        common_prefix(col("rest")).alias("head"),
        common_prefix(reverse("rest")).alias("tail"),
    )


def _strip_common_affixes(words: DataFrame) -> DataFrame:
    """Strip ``head`` and ``tail`` from ``rest``, with a row per fuzzy match if one is misspelled."""
    for affix in ("head", "tail"):
        size = F.length(affix)
        candidate_sizes = sequence(
            greatest(size - MAX_EDIT_DISTANCE, lit(0)), size + MAX_EDIT_DISTANCE
        )
        fuzzy_sizes = F.filter(
            candidate_sizes,
            lambda n: levenshtein(left("rest", n), affix, MAX_EDIT_DISTANCE) >= 0,
        )
        strip_sizes = when(startswith("rest", affix), array(size)).otherwise(
            fuzzy_sizes
        )
        reversed_rest = reverse(substr("rest", col("cut") + 1))
        words = (
            words.withColumn("cut", explode(strip_sizes))
            .withColumn("rest", reversed_rest)
            .drop("cut", affix)
        )
    return words


def _join_on_deletion_variants(
    suspects: DataFrame, corrections: DataFrame
) -> DataFrame:
    grouped = _generate_deletion_variants(corrections).groupBy(
        "bucket", "remnant", "first_gap", "second_gap"
    )
    most_frequent = grouped.agg(F.max("correction").alias("correction"))
    # Use a sort-merge join: fifty variants per word take far more memory than their size on disk suggests.
    most_frequent = materialize(most_frequent.drop("first_gap", "second_gap")).hint(
        "merge"
    )
    pairs = _generate_deletion_variants(suspects).join(
        most_frequent, ["bucket", "remnant"]
    )
    return pairs.select("suspect", "correction")


def _generate_deletion_variants(words: DataFrame) -> DataFrame:
    """Emit a ``remnant`` for each way to delete up to two characters from ``rest``.

    ``first_gap`` and ``second_gap`` are the deleted positions, where 0 means no deletion.
    """
    first_pos = col("first_gap")
    second_pos = col("second_gap")
    variant = concat(
        left("rest", first_pos - 1),
        substring("rest", first_pos + 1, second_pos - first_pos - 1),
        substr("rest", second_pos + 1),
    )
    return (
        words.withColumn("second_gap", explode(sequence(lit(0), F.length("rest"))))
        .withColumn(
            "first_gap", explode(sequence(lit(0), greatest(second_pos - 1, lit(0))))
        )
        .withColumn("remnant", variant)
    )
