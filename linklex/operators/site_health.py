"""Site health checks that reconcile the link dump with the list of existing pages.

A page exists if ``titles`` (``page_id, line``) has a row for it, even one with a null title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    posexplode,
    when,
    zeroifnull,
)

from linklex.operators.links import count_link_pairs, explode_links, link_count

# The ways a page can appear in the dump, in ascending order of precedence.
_HAS_LINE, _LINKS_TO_ITSELF, _LINKED_BY_OTHERS = range(3)


def titled_link_counts(titles: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return every existing page as ``page_id, title, cnt``, with 0 if it has no inbound links."""
    counts = link_count(adjacency).withColumnRenamed("page", "page_id")
    return titles.join(counts, "page_id", "left").select(
        "page_id", col("line").alias("title"), zeroifnull("cnt").alias("cnt")
    )


def unlinked_titles(titles: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return the existing pages that no other page links to, as ``page_id, title, reason``.

    The reason is ``orphan``, or one of two cases that a plain orphan search misses: ``self_only``
    (only has self-links) and ``not_in_dump``.
    """
    occurrences = adjacency.select(
        "src", posexplode(concat(array("src"), "dsts")).alias("pos", "page_id")
    )
    link_status = (
        when(col("pos") == 0, _HAS_LINE)
        .when(col("page_id") == col("src"), _LINKS_TO_ITSELF)
        .otherwise(_LINKED_BY_OTHERS)
    )
    reason = (
        when(col("trace").isNull(), "not_in_dump")
        .when(col("trace") == _HAS_LINE, "orphan")
        .when(col("trace") == _LINKS_TO_ITSELF, "self_only")
    )
    return (
        titles.join(
            occurrences.groupBy("page_id").agg(F.max(link_status).alias("trace")),
            "page_id",
            "left",
        )
        .select("page_id", col("line").alias("title"), reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def dead_end_pages(titles: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return existing pages that link to no other existing page: ``page_id, title, in_links``."""
    pages_with_out_links = (
        explode_links(adjacency)
        .filter(col("src") != col("dst"))
        .join(titles.select(col("page_id").alias("dst")), "dst", "left_semi")
        .select(col("src").alias("page_id"))
        .distinct()
    )
    pages = titled_link_counts(titles, adjacency).withColumnRenamed("cnt", "in_links")
    return pages.join(pages_with_out_links, "page_id", "left_anti")


def wanted_pages(titles: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return the targets of broken links as ``page, cnt, source_count, first_source``."""
    target_stats = (
        count_link_pairs(adjacency)
        .groupBy(col("dst").alias("page"))
        .agg(
            F.sum("cnt").alias("cnt"),
            count("*").alias("source_count"),
            F.min("src").alias("first_source"),
        )
    )
    return target_stats.join(
        titles.select(col("page_id").alias("page")), "page", "left_anti"
    )
