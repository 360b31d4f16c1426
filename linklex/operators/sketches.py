"""Approximate aggregations using sketches whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from linklex.operators.links import explode_links, link_count
from linklex.operators.ranking import count_histogram

# A HyperLogLog sketch of 2^bits registers has a standard error of about 1.04 / sqrt(2^bits).
VOCABULARY_SKETCH_BITS = 14
LINKER_SKETCH_BITS = 12

# The probability that a count-min sketch overestimates by more than total / 10,000 is below
# (10,000 / width) ^ depth, which is 0.05%.
COUNT_MIN_DEPTH = 3
COUNT_MIN_WIDTH = 2**17

LINK_COUNT_PER_MILLES = (250, 500, 750, 900, 990, 999)

# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def vocabulary_sketches(words: DataFrame, by: str) -> DataFrame:
    """Return each group's exact word ``occurrences`` and a mergeable vocabulary ``sketch``."""
    sketch = hll_sketch_agg("word", VOCABULARY_SKETCH_BITS)
    return (
        words.groupBy(by, _merge_group())
        .agg(count("*").alias("occurrences"), sketch.alias("sketch"))
        .groupBy(by)
        .agg(
            F.sum("occurrences").alias("occurrences"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )


def estimate_vocabulary_size(
    sketches: DataFrame, by: Sequence[str | Column] = ()
) -> DataFrame:
    """Merge sketches into total ``occurrences`` and estimated ``distinct_words`` per group."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy(*by).agg(
        F.sum("occurrences").alias("occurrences"), estimate.alias("distinct_words")
    )


def frequent_words(words: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Return the heavy hitters as ``word, estimate, total``.

    Every word that makes up at least ``1 / inverse_support`` of all rows is reported, and none that
    is less than half as frequent. The estimation error is below a quarter of that threshold.
    """
    # The sketch's error is at most 2.7 * total / max_tracked.
    max_tracked = 16 * inverse_support
    sketch = call_function("approx_top_k_accumulate", col("word"), lit(max_tracked))
    merged = call_function("approx_top_k_combine", col("sketch"), lit(max_tracked))
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * inverse_support)
    )
    return (
        words.groupBy(_merge_group())
        .agg(sketch.alias("sketch"), count("*").alias("total"))
        # Group by a constant so that an empty input yields no group and nothing is merged.
        .groupBy(lit("all"))
        .agg(merged.alias("sketch"), F.sum("total").alias("total"))
        .select(inline(top_k).alias("word", "estimate"), "total")
        .filter(col("estimate") >= 0.75 * col("total") / inverse_support)
    )


def build_count_min_sketch(words: DataFrame) -> DataFrame:
    """Summarize word frequencies in at most depth * width rows of ``layer, cell, cnt``.

    See Cormode and Muthukrishnan, Journal of Algorithms, 2005. Sketches of several corpora can be
    merged by summing their cells.
    """
    return (
        words.select(_explode_sketch_cells())
        .groupBy("layer", "cell")
        .agg(count("*").alias("cnt"))
    )


def count_min_lookup(sketch: DataFrame, words: DataFrame) -> DataFrame:
    """Return ``word, estimate, total`` for each distinct word. Estimates never undercount."""
    total = sketch.filter(col("layer") == 0).agg(zeroifnull(F.sum("cnt"))).scalar()
    return (
        words.select("word", _explode_sketch_cells())
        .join(broadcast(sketch), ["layer", "cell"], "left")
        .groupBy("word")
        .agg(F.min(zeroifnull("cnt")).alias("estimate"))
        .withColumn("total", total)
    )


def estimate_distinct_sources(adjacency: DataFrame) -> DataFrame:
    """Return each target ``page`` with its exact ``cnt`` and an estimated ``source_count``."""
    estimate = hll_sketch_estimate(hll_sketch_agg("src", LINKER_SKETCH_BITS))
    return (
        explode_links(adjacency)
        .groupBy(col("dst").alias("page"))
        .agg(count("*").alias("cnt"), least(estimate, count("*")).alias("source_count"))
    )


def link_count_quantiles(
    adjacency: DataFrame, per_milles: Sequence[int] = LINK_COUNT_PER_MILLES
) -> DataFrame:
    """Return the inbound ``cnt`` at each ``per_mille`` quantile, with the exact ``page_count``.

    Uses a histogram of the counts, which is as small as a quantile sketch but exact.
    """
    histogram = count_histogram(link_count(adjacency))
    scaled_rank = col("page_count") * col("per_mille")
    in_bin = (col("below") * 1000 < scaled_rank) & (
        scaled_rank <= (col("below") + col("size")) * 1000
    )
    return (
        histogram.withColumn("page_count", histogram.agg(F.sum("size")).scalar())
        .withColumn("per_mille", explode(lit(list(per_milles))))
        .filter(in_bin)
        .select("per_mille", "cnt", "page_count")
    )


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def _explode_sketch_cells() -> Column:
    hashes = (xxhash64(lit(layer), "word") for layer in range(COUNT_MIN_DEPTH))
    cells = array(*(pmod(value, lit(COUNT_MIN_WIDTH)) for value in hashes))
    return posexplode(cells).alias("layer", "cell")
