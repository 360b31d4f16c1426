"""Link counts over an adjacency table keyed by integer ids or names.

The *pages* of a dump are all its sources and targets. Every listed target is one link, so
self-links, duplicate targets and duplicate rows all count unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    posexplode,
    posexplode_outer,
)

from linklex.operators.ranking import DEFAULT_TOP_N, top_n


def explode_links(adjacency: DataFrame) -> DataFrame:
    """Return one ``src, dst`` row per listed target, preserving other columns."""
    return adjacency.withColumn("dst", explode("dsts")).drop("dsts")


def explode_links_with_position(adjacency: DataFrame) -> DataFrame:
    """Return ``src, pos, dst`` with each target's index; a row without targets yields nulls."""
    links = adjacency.select("src", posexplode_outer("dsts").alias("pos", "dst"))
    return links.withColumn("pos", col("pos").cast("bigint"))


def count_link_pairs(adjacency: DataFrame) -> DataFrame:
    """Return one row per distinct ``src, dst``, with its number of occurrences in ``cnt``."""
    return explode_links(adjacency).groupBy("src", "dst").agg(count("*").alias("cnt"))


def inbound_link_increments(adjacency: DataFrame) -> DataFrame:
    """Emit ``page, vote`` rows in one scan: 1 per target, and 0 per source so it is retained."""
    endpoints = posexplode(concat(array("src"), "dsts")).alias("pos", "page")
    return adjacency.select(endpoints).select(
        "page", (col("pos") > 0).cast("bigint").alias("vote")
    )


def link_count(adjacency: DataFrame) -> DataFrame:
    """Count each page's inbound links as ``page, cnt``, with 0 for sources that have none."""
    return (
        inbound_link_increments(adjacency)
        .groupBy("page")
        .agg(F.sum("vote").alias("cnt"))
    )


def filter_linked_pages(counts: DataFrame) -> DataFrame:
    """Drop the pages whose count is 0."""
    return counts.filter(col("cnt") != 0)


def filter_unlinked_pages(counts: DataFrame) -> DataFrame:
    """Return each ``page`` whose count is 0."""
    return counts.filter(col("cnt") == 0).select("page")


def orphan_pages(adjacency: DataFrame) -> DataFrame:
    """Return the pages with no inbound links. A self-link counts as an inbound link."""
    return filter_unlinked_pages(link_count(adjacency))


def top_popular_links(adjacency: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top ``n`` pages by inbound links as ``page, cnt, pos``, most linked last."""
    return top_n(link_count(adjacency), "page", n)
