"""Word counts, top-N rankings and summary statistics for those rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from linklex.operators.ranking import DEFAULT_TOP_N, take_largest, top_n, top_per_group
from linklex.operators.tokens import (
    TitleRules,
    remove_common_words,
    normalize_tokens,
    prose_words,
    stopword_anti_join,
    tokenize,
)

# Maps each top-N statistic's label to its summary column, in report order.
# "Mean" uses integer division, and "Var" is the range of the counts, not their variance.
STATISTIC_COLUMNS = {
    "Mean": "mean_cnt",
    "Sum": "sum_cnt",
    "Min": "min_cnt",
    "Max": "max_cnt",
    "Var": "range_cnt",
}


def count_words(words: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per ``word``. Partial aggregation before the shuffle avoids skew from hot keys."""
    return words.groupBy(*by, "word").agg(count("*").alias("cnt"))


def title_count(
    titles: DataFrame, rules: TitleRules, column: str = "line", by: Sequence[str] = ()
) -> DataFrame:
    """Count normalized title words, excluding stop words, and return ``word, cnt``."""
    words = normalize_tokens(tokenize(titles, rules.delimiters, column))
    return stopword_anti_join(count_words(words, by), rules.stop_words)


def word_count(
    lines: DataFrame, column: str = "line", by: Sequence[str] = ()
) -> DataFrame:
    """Count case-sensitive tokens in free text, so ``Cat`` and ``cat`` are counted separately."""
    counts = (
        tokenize(lines, column=column)
        .groupBy(*by, "token")
        .agg(count("*").alias("cnt"))
    )
    # Filter after aggregating so normalization runs once per distinct token, not per occurrence.
    return remove_common_words(counts).withColumnRenamed("token", "word")


def prose_count(
    lines: DataFrame, column: str = "line", by: Sequence[str] = ()
) -> DataFrame:
    """Count normalized (case-insensitive) words in free text."""
    return count_words(prose_words(lines, column), by)


def top_titles(
    titles: DataFrame, rules: TitleRules, n: int = DEFAULT_TOP_N, column: str = "line"
) -> DataFrame:
    """Return the top ``n`` title words as ``word, cnt, pos``, most frequent last."""
    return top_n(title_count(titles, rules, column), "word", n)


def top_words(
    lines: DataFrame, n: int = DEFAULT_TOP_N, column: str = "line"
) -> DataFrame:
    """Return the top ``n`` case-sensitive words as ``word, cnt, pos``, most frequent last."""
    return top_n(word_count(lines, column), "word", n)


def top_title_statistics(
    titles: DataFrame, rules: TitleRules, n: int = DEFAULT_TOP_N, column: str = "line"
) -> DataFrame:
    """Summarize the top ``n`` title word counts as five ``stat, value`` rows.

    The result is empty if there are no words or ``n`` is 0.
    """
    return top_statistics(title_count(titles, rules, column), n)


def top_statistics(counts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Summarize the top ``n`` rows of a ``word, cnt`` table as five ``stat, value`` rows."""
    summary = summarize_counts(take_largest(counts, "word", n))
    stat_cols = [
        col(col_name).alias(label) for label, col_name in STATISTIC_COLUMNS.items()
    ]
    return summary.unpivot([], stat_cols, "stat", "value")


def summarize_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the integer mean, sum, min, max and range of ``cnt`` for each non-empty group."""
    return (
        counts.groupBy(*by)
        .agg(
            expr("sum(cnt) div nullif(count(*), 0)").alias("mean_cnt"),
            F.sum("cnt").alias("sum_cnt"),
            F.min("cnt").alias("min_cnt"),
            F.max("cnt").alias("max_cnt"),
            (F.max("cnt") - F.min("cnt")).alias("range_cnt"),
        )
        .filter(col("sum_cnt").isNotNull())
    )


def top_words_per_page(prose: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` case-sensitive words per page as ``page_id, word, cnt, place``."""
    counts = word_count(prose.filter(col("page_id").isNotNull()), by=["page_id"])
    return top_per_group(counts, ["page_id"], ["cnt", "word"], n)


def top_statistics_per_source(
    documents: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Summarize the top ``n`` word counts in the ``text`` of each ``source``.

    Documents with a null source are grouped under ``unknown``.
    """
    counts = prose_count(documents.fillna({"source": "unknown"}), "text", by=["source"])
    return summarize_counts(
        top_per_group(counts, ["source"], ["cnt", "word"], n), ["source"]
    )
