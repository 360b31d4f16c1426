"""Word association statistics: bigram collocations in prose and co-occurrence within titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline, lower, size

from linklex.functions.text import (
    PROSE_DELIMITERS,
    is_content_word,
    split_trimmed_tokens,
)
from linklex.operators.cooccurrence import find_cooccurring_pairs
from linklex.operators.skew import salted_multi_join
from linklex.operators.tokens import TitleRules, distinct_title_words
from linklex.operators.word_counts import count_words
from linklex.scratch import materialize

MIN_COLLOCATION_COUNT = 5


def adjacent_word_counts(lines: DataFrame) -> DataFrame:
    """Count ``first_word, second_word`` bigrams. Stop words and empty tokens break adjacency."""
    next_words = F.slice("first_word", 2, size("first_word")).alias("second_word")
    pair_cols = ("first_word", "second_word")
    return (
        lines.select(
            split_trimmed_tokens(col("line"), PROSE_DELIMITERS).alias("first_word")
        )
        .select(inline(arrays_zip("first_word", next_words)))
        .select(*(lower(name).alias(name) for name in pair_cols))
        .filter(
            is_content_word(col("first_word")) & is_content_word(col("second_word"))
        )
        .groupBy(*pair_cols)
        .agg(count("*").alias("cnt"))
    )


def word_collocations(
    lines: DataFrame, min_count: int = MIN_COLLOCATION_COUNT
) -> DataFrame:
    """Return bigrams seen at least ``min_count`` times, with their ``lift`` (observed / expected)."""
    pairs = materialize(adjacent_word_counts(lines))
    total = pairs.agg(F.sum("cnt")).scalar()
    marginals = {
        "first_word": pairs.groupBy("first_word").agg(F.sum("cnt").alias("as_first")),
        "second_word": pairs.groupBy("second_word").agg(
            F.sum("cnt").alias("as_second")
        ),
    }
    observed = col("cnt").cast("double") * total
    expected = col("as_first").cast("double") * col("as_second")
    frequent = salted_multi_join(pairs.filter(col("cnt") >= min_count), marginals)
    return frequent.select(
        "first_word", "second_word", "cnt", (observed / expected).alias("lift")
    )


def title_word_pairs(titles: DataFrame, rules: TitleRules) -> DataFrame:
    """Return word pairs that co-occur in two or more titles: ``word_a, word_b, together, overlap``.

    ``overlap`` is the Jaccard similarity: pages with both words divided by pages with either.
    """
    words = materialize(distinct_title_words(titles.select("page_id", "line"), rules))
    memberships = words.select(col("page_id").alias("list"), col("word").alias("item"))
    pairs = materialize(
        find_cooccurring_pairs(memberships).toDF("word_a", "word_b", "together")
    )
    page_counts = count_words(words)
    lookups = {
        "word_a": page_counts.toDF("word_a", "with_a"),
        "word_b": page_counts.toDF("word_b", "with_b"),
    }
    union_size = col("with_a") + col("with_b") - col("together")
    return salted_multi_join(pairs, lookups).select(
        "word_a", "word_b", "together", (col("together") / union_size).alias("overlap")
    )
