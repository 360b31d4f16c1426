"""Word analysis jobs. Unless noted, each reads text files and writes a directory of TSV files.

A job fails before reading any input if its output directory already exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from linklex.operators import bursts, repeats, spelling, word_counts
from linklex.operators.ranking import DEFAULT_TOP_N
from linklex.operators.tokens import TitleRules, prose_words
from linklex.scratch import materialize
from linklex.sources.sinks import (
    counts_sink,
    check_output_path,
    top_list_sink,
    write_table,
)
from linklex.sources.site import SCHEMAS
from linklex.sources.text import (
    Paths,
    to_path_list,
    delimiter_scan,
    stopword_scan,
    text_scan,
)


def read_title_rules(
    spark: SparkSession, stopwords: Paths, delimiters: Paths
) -> TitleRules:
    """Load the stop words and delimiters from their text files."""
    return TitleRules(
        delimiter_scan(spark, delimiters), stopword_scan(spark, stopwords)
    )


def title_count(
    spark: SparkSession,
    source: Paths,
    output: str,
    *,
    stopwords: Paths,
    delimiters: Paths,
) -> None:
    """Count title words, excluding stop words, and write the counts sorted by word."""
    check_output_path(spark, output)
    rules = read_title_rules(spark, stopwords, delimiters)
    counts_sink(
        word_counts.title_count(text_scan(spark, source), rules), output, "word"
    )


def top_titles(
    spark: SparkSession,
    source: Paths,
    output: str,
    *,
    stopwords: Paths,
    delimiters: Paths,
    n: int = DEFAULT_TOP_N,
) -> None:
    """Write the N most frequent title words to a single file, in ascending order of count."""
    check_output_path(spark, output)
    rules = read_title_rules(spark, stopwords, delimiters)
    top_df = word_counts.top_titles(text_scan(spark, source), rules, n)
    top_list_sink(top_df, output, "word")


def top_title_statistics(
    spark: SparkSession,
    source: Paths,
    output: str,
    *,
    stopwords: Paths,
    delimiters: Paths,
    n: int = DEFAULT_TOP_N,
) -> None:
    """Summarize the counts of the N most frequent title words as Mean, Sum, Min, Max and Var."""
    check_output_path(spark, output)
    rules = read_title_rules(spark, stopwords, delimiters)
    statistics_sink(
        word_counts.top_title_statistics(text_scan(spark, source), rules, n), output
    )


def statistics_sink(stats_df: DataFrame, output: str) -> None:
    """Write ``stat, value`` rows to a single file, in ``STATISTIC_COLUMNS`` order."""
    report_order = array_position(lit(list(word_counts.STATISTIC_COLUMNS)), col("stat"))
    counts_sink(stats_df, output, "stat", "value", order=[report_order], file_count=1)


def top_words(
    spark: SparkSession, source: Paths, output: str, *, n: int = DEFAULT_TOP_N
) -> None:
    """Write the N most frequent case-sensitive words in free text, in ascending order of count."""
    check_output_path(spark, output)
    top_df = word_counts.top_words(text_scan(spark, source), n)
    top_list_sink(top_df, output, "word")


def word_count(spark: SparkSession, source: Paths, output: str) -> None:
    """Count case-sensitive words in free text and write the counts sorted by word."""
    check_output_path(spark, output)
    counts_sink(word_counts.word_count(text_scan(spark, source)), output, "word")


def spelling_corrections(spark: SparkSession, source: Paths, output: str) -> None:
    """Suggest much more frequent spellings for rare words in free text, written as Parquet."""
    check_output_path(spark, output)
    counts_df = word_counts.count_words(prose_words(text_scan(spark, source)))
    write_table(spelling.spelling_corrections(counts_df), output)


def repeated_phrases(spark: SparkSession, source: Paths, output: str) -> None:
    """Count repeated phrases of three or more words in free text, sorted by phrase."""
    check_output_path(spark, output)
    lines_df = text_scan(spark, source).withColumn("page_id", lit(None).cast("bigint"))
    write_repeated_phrases(lines_df, output)


def write_repeated_phrases(lines_df: DataFrame, output: str) -> DataFrame:
    """Write and return the counts of repeated phrases in ``page_id, line`` rows."""
    phrases_df = materialize(repeats.repeated_phrases(lines_df))
    counts_sink(phrases_df, output, "phrase")
    return phrases_df


def title_word_bursts(
    spark: SparkSession,
    source: Paths,
    output: str,
    *,
    stopwords: Paths,
    delimiters: Paths,
) -> DataFrame:
    """Detect the weeks in which a title word's frequency spiked. Reads and writes Parquet."""
    check_output_path(spark, output)
    rules = read_title_rules(spark, stopwords, delimiters)
    titles_df = spark.read.schema(SCHEMAS["page_titles"]).parquet(*to_path_list(source))
    return write_table(bursts.title_word_bursts(titles_df, rules), output)
