"""Find mentions of page titles in the text of other pages.

A line mentions a title if it contains the title's words as a contiguous token sequence. Both are
tokenized on the built-in delimiters and normalized; stop words are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from linklex.functions.evaluation import prevent_filter_pushdown
from linklex.functions.text import PROSE_DELIMITERS, tokenize_words
from linklex.operators.links import orphan_pages
from linklex.operators.ranking import top_per_group
from linklex.operators.skew import salted_join
from linklex.scratch import materialize

# Number of leading title words used as the join key when finding candidate matches.
_PREFIX_WORDS = 2


def find_orphan_mentions(
    titles: DataFrame, adjacency: DataFrame, prose: DataFrame
) -> DataFrame:
    """Find mentions of orphan page titles, which show where a link could be added."""
    orphans = orphan_pages(adjacency).withColumnRenamed("page", "page_id")
    return find_title_mentions(titles.join(orphans, "page_id", "left_semi"), prose)


def find_title_mentions(titles: DataFrame, prose: DataFrame) -> DataFrame:
    """Count the lines (``mentions``) and pages (``page_count``) that mention each ``page``.

    Self-mentions are excluded. ``best_source`` is the page with the most matching lines.

    Many pages may share a title, so mentions are aggregated per title and each page's self-mentions
    are then subtracted. This avoids joining each page to every page that mentions it.
    """
    phrases = materialize(
        titles.select(
            "page_id", prevent_filter_pushdown(_split_words(col("line"))).alias("words")
        )
        .filter(size("words") > 0)
        .withColumn("phrase", array_join("words", " "))
    )
    match_counts = materialize(_count_phrase_matches(phrases, prose))
    totals = match_counts.groupBy("phrase").agg(
        F.sum("lines").alias("all_lines"), count("*").alias("all_pages")
    )
    top_sources = (
        top_per_group(match_counts, ["phrase"], ["lines", "page_id"], 2)
        .groupBy("phrase")
        .agg(
            min_by("page_id", "place").alias("leader"),
            max_by("page_id", "place").alias("runner_up"),
        )
    )
    is_own_top_source = col("leader") == col("page_id")
    best_source = when(is_own_top_source, col("runner_up")).otherwise(col("leader"))
    return (
        salted_join(phrases.drop("words"), totals.join(top_sources, "phrase"), "phrase")
        .join(match_counts, ["phrase", "page_id"], "left")
        .select(
            col("page_id").alias("page"),
            (col("all_lines") - zeroifnull("lines")).alias("mentions"),
            (col("all_pages") - col("lines").isNotNull().cast("int")).alias(
                "page_count"
            ),
            best_source.alias("best_source"),
        )
        .filter(col("mentions") > 0)
    )


def _split_words(text: Column) -> Column:
    return array_remove(tokenize_words(text, PROSE_DELIMITERS), "")


def _count_phrase_matches(phrases: DataFrame, prose: DataFrame) -> DataFrame:
    """Count the lines of each page that contain each phrase, as ``phrase, page_id, lines``."""
    lines = materialize(
        prose.dropna(subset=["page_id", "line"])
        .groupBy("page_id", "line")
        .agg(count("*").alias("copies"))
        .select("page_id", "copies", _split_words(col("line")).alias("words"))
        .withColumn("line_id", monotonically_increasing_id())
    )
    span_texts = transform(
        "spans",
        lambda span: array_join(F.slice("words", span["start"], span["length"]), " "),
    )
    candidate_counts = materialize(
        lines.join(_candidate_spans(phrases, lines), "line_id")
        .select(
            "page_id", "copies", explode(array_distinct(span_texts)).alias("phrase")
        )
        .groupBy("phrase", "page_id")
        .agg(F.sum("copies").alias("lines"))
    )
    return salted_join(
        candidate_counts, phrases.select("phrase").distinct(), "phrase", "left_semi"
    )


def _candidate_spans(phrases: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each line's ``spans`` that match the prefix hash and length of some phrase."""
    prefix_hash = xxhash64(F.slice("words", 1, _PREFIX_WORDS))
    prefixes = phrases.select(
        prefix_hash.alias("opening"), size("words").alias("length")
    ).distinct()
    widths = range(1, _PREFIX_WORDS + 1)
    ngram_hashes = array(
        *(xxhash64(F.slice("words", col("start"), width)) for width in widths)
    )
    positions = (
        lines.select("line_id", "words", posexplode("words").alias("offset", "word"))
        .withColumn("start", col("offset") + 1)
        .select("line_id", "start", explode(ngram_hashes).alias("opening"))
    )
    return (
        salted_join(positions, prefixes, "opening")
        .groupBy("line_id")
        .agg(collect_list(struct("start", "length")).alias("spans"))
    )
