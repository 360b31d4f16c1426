"""Summarize, compare and merge word count tables with the schema ``word, cnt``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    median,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from linklex.functions.text import normalize
from linklex.operators.ranking import DEFAULT_TOP_N, take_largest, number_rows
from linklex.operators.split_window import SUM, SplitWindow
from linklex.scratch import materialize


def describe_counts(counts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Compute summary statistics per ``scope``: ``all`` counts and the ``top`` ``n``."""
    counts = materialize(counts)
    all_counts = counts.withColumn("scope", lit("all"))
    top_counts = take_largest(counts, "word", n).withColumn("scope", lit("top"))
    return (
        all_counts.unionByName(top_counts)
        .groupBy("scope")
        .agg(
            count("*").alias("words"),
            F.sum("cnt").alias("total"),
            F.min("cnt").alias("min_cnt"),
            F.max("cnt").alias("max_cnt"),
            count_if(col("cnt") == 1).alias("singletons"),
            avg("cnt").alias("mean"),
            var_pop("cnt").alias("variance"),
            # The exact median buffers one entry per distinct count, not per word: at most about
            # sqrt(2 * total) of them.
            median("cnt").alias("median"),
        )
    )


def vocabulary_coverage(counts: DataFrame) -> DataFrame:
    """Add each word's 1-based rank ``place`` and cumulative ``running_cnt`` and ``coverage``."""
    window = SplitWindow([desc("cnt"), desc("word")])
    sliced = window.split(counts)
    total = sliced.agg(F.sum("cnt")).scalar()
    running_cnt = col("cnt_before") + col("cnt")
    ranked = window.fold_preceding(
        sliced, SUM, words_before=lit(1), cnt_before=col("cnt")
    )
    return ranked.select(
        "word",
        "cnt",
        (col("words_before") + 1).alias("place"),
        running_cnt.alias("running_cnt"),
        (running_cnt / total).alias("coverage"),
    )


def fit_zipf(counts: DataFrame) -> DataFrame:
    """Fit ``ln(cnt) = intercept + slope * ln(rank)`` by least squares and return a single row.

    The fit is null unless there are at least two distinct counts.
    """
    ranked = number_rows(counts, "words_before", [desc("cnt"), "word"])
    regr_args = (log("cnt"), log(col("words_before") + 1))
    has_variance = F.min("cnt") < F.max("cnt")
    return ranked.agg(
        count("*").alias("words"),
        when(has_variance, regr_slope(*regr_args)).alias("slope"),
        when(has_variance, regr_intercept(*regr_args)).alias("intercept"),
        when(has_variance, regr_r2(*regr_args)).alias("r_squared"),
    )


def case_variants(token_counts: DataFrame) -> DataFrame:
    """Return the words with several case variants, with the most frequent variant in ``usual``."""
    spellings = token_counts.withColumnRenamed("word", "token")
    return (
        spellings.groupBy(normalize(col("token")).alias("word"))
        .agg(
            count("*").alias("spellings"),
            F.sum("cnt").alias("cnt"),
            F.max(struct("cnt", "token"))["token"].alias("usual"),
            F.max("cnt").alias("usual_cnt"),
        )
        .filter(col("spellings") >= 2)
    )


def title_prose_contrast(title_counts: DataFrame, prose_counts: DataFrame) -> DataFrame:
    """Return each word's counts in both corpora and the ``ratio`` of its add-one smoothed rates."""
    joined = materialize(
        title_counts.withColumnRenamed("cnt", "title_cnt")
        .join(prose_counts.withColumnRenamed("cnt", "prose_cnt"), "word", "full")
        .fillna(0)
    )

    def smoothed_rate(column: str) -> Column:
        smoothed = col(column) + 1
        return smoothed / joined.agg(F.sum(smoothed)).scalar()

    return joined.withColumn(
        "ratio", smoothed_rate("title_cnt") / smoothed_rate("prose_cnt")
    )


def merge_counts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch to the stored counts and return ``word, old_cnt, batch_cnt, cnt, outcome``.

    The outcome is ``inserted``, ``updated`` or, for a word that is not in the batch, ``kept``.
    """
    outcome = (
        when(col("old_cnt").isNull(), "inserted")
        .when(col("batch_cnt").isNull(), "kept")
        .otherwise("updated")
    )
    merged_cnt = zeroifnull("old_cnt") + zeroifnull("batch_cnt")
    return (
        stored.withColumnRenamed("cnt", "old_cnt")
        .join(batch.withColumnRenamed("cnt", "batch_cnt"), "word", "full")
        .withColumns({"cnt": merged_cnt, "outcome": outcome})
    )
