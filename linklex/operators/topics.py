"""Top-N rankings within each editor-assigned topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linklex.operators.ranking import DEFAULT_TOP_N, top_per_group
from linklex.operators.site_health import titled_link_counts
from linklex.operators.tokens import TitleRules
from linklex.operators.word_counts import title_count
from linklex.scratch import materialize

UNLABELLED = "unlabelled"


def with_topic(df: DataFrame, topics: DataFrame) -> DataFrame:
    """Add the ``topic`` of each row's ``page_id``, or ``unlabelled`` if it has none."""
    return df.join(topics, "page_id", "left").fillna({"topic": UNLABELLED})


def top_titles_per_topic(
    titles: DataFrame, topics: DataFrame, rules: TitleRules, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each topic's ``n`` most frequent title words, with their ``share`` of its total."""
    counts = materialize(title_count(with_topic(titles, topics), rules, by=["topic"]))
    totals = counts.groupBy("topic").agg(F.sum("cnt").alias("total"))
    return (
        top_per_group(counts, ["topic"], ["cnt", "word"], n)
        .join(totals, "topic")
        .select(
            "topic", "word", "cnt", "place", (col("cnt") / col("total")).alias("share")
        )
    )


def top_pages_per_topic(
    titles: DataFrame, topics: DataFrame, adjacency: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each topic's ``n`` most linked pages as ``topic, page_id, title, cnt, place``."""
    pages = with_topic(titled_link_counts(titles, adjacency), topics)
    top = top_per_group(pages, ["topic"], ["cnt", "page_id"], n)
    return top.select("topic", "page_id", "title", "cnt", "place")
