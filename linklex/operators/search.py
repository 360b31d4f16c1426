"""Build the tables for site search: postings, keywords, word weights and completions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    left,
    length,
    lit,
    log,
    sequence,
)

from linklex.functions.text import normalize
from linklex.operators.ranking import DEFAULT_TOP_N, top_per_group
from linklex.operators.site_health import titled_link_counts
from linklex.operators.skew import salted_join
from linklex.operators.tokens import TitleRules, distinct_title_words, prose_words
from linklex.scratch import materialize

KEYWORDS_PER_PAGE = 5
MAX_PREFIX_LENGTH = 4

# Keyword scores are ranked at this precision so that floating-point error cannot break ties.
_SCORE_DECIMALS = 9


def build_postings(prose: DataFrame) -> DataFrame:
    """Return materialized postings, one row per word and page: ``word, page_id, cnt, first_line``."""
    return materialize(
        prose_words(prose.filter(col("page_id").isNotNull()))
        .groupBy("word", "page_id")
        .agg(count("*").alias("cnt"), F.min("line_no").alias("first_line"))
    )


def page_keywords(prose: DataFrame, n: int = KEYWORDS_PER_PAGE) -> DataFrame:
    """Return each page's top ``n`` words by TF-IDF as ``page_id, word, cnt, score, place``."""
    postings = build_postings(prose).drop("first_line")
    num_pages = postings.agg(count_distinct("page_id")).scalar()
    page_counts = postings.groupBy("word").agg(count("*").alias("page_count"))
    score = (col("cnt") * log(num_pages / col("page_count"))).alias("score")
    scored = salted_join(postings, page_counts, "word").select(
        "page_id", "word", "cnt", score
    )
    return top_per_group(
        scored, ["page_id"], [F.round("score", _SCORE_DECIMALS), "word"], n
    )


def link_weighted_words(
    titles: DataFrame, adjacency: DataFrame, rules: TitleRules
) -> DataFrame:
    """Return each title word's ``page_count``, total ``in_links`` and number of ``unlinked`` pages."""
    words = distinct_title_words(titled_link_counts(titles, adjacency), rules, "title")
    return words.groupBy("word").agg(
        count("*").alias("page_count"),
        F.sum("cnt").alias("in_links"),
        count_if(col("cnt") == 0).alias("unlinked"),
    )


def title_completions(
    titles: DataFrame,
    adjacency: DataFrame,
    n: int = DEFAULT_TOP_N,
    max_length: int = MAX_PREFIX_LENGTH,
) -> DataFrame:
    """Return the ``n`` most linked pages for each title prefix of up to ``max_length`` characters.

    The columns are ``prefix, page_id, title, cnt, place``. Prefixes come from normalized titles.
    """
    lengths = sequence(lit(1), least(length("name"), lit(max_length)))
    prefix = left("name", "length").alias("prefix")
    candidates = (
        titled_link_counts(titles, adjacency)
        .withColumn("name", normalize(col("title")))
        .filter(col("name") != "")
        .withColumn("length", explode(lengths))
        .select(prefix, "page_id", "title", "cnt")
    )
    return top_per_group(candidates, ["prefix"], ["cnt", "page_id"], n)
