"""Link graph statistics: degrees, backlinks, mutual links and co-citation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode_outer,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from linklex.operators.cooccurrence import top_partners
from linklex.operators.links import explode_links
from linklex.operators.ranking import DEFAULT_TOP_N, count_histogram, number_rows

# Maximum sources per backlink row, which keeps row size bounded as the site grows.
BACKLINK_CHUNK_SIZE = 1_000


def link_totals(adjacency: DataFrame) -> DataFrame:
    """Count each page's ``in_links`` and ``out_links`` in one scan, including duplicates."""
    endpoints = adjacency.select(
        size("dsts").alias("targets"),
        posexplode(concat(array("src"), "dsts")).alias("pos", "page"),
    )
    return endpoints.groupBy("page").agg(
        count_if(col("pos") > 0).alias("in_links"),
        F.sum(when(col("pos") == 0, col("targets")).otherwise(0)).alias("out_links"),
    )


def page_degrees(adjacency: DataFrame) -> DataFrame:
    """Count each page's inbound, outbound and self-links, and its distinct in- and out-neighbors.

    Neighbor counts exclude the page itself.
    """
    # A row without targets yields a pair with a null target, so its source is retained.
    pairs = (
        adjacency.select("src", explode_outer("dsts").alias("dst"))
        .groupBy("src", "dst")
        .agg(count("dst").alias("cnt"))
    )
    endpoints = pairs.select("*", posexplode(array("src", "dst")).alias("end", "page"))
    is_outbound = col("end") == 0
    is_inbound = col("end") == 1
    is_self_link = col("src") == col("dst")
    return (
        endpoints.filter(col("page").isNotNull())
        .groupBy("page")
        .agg(
            F.sum(when(is_inbound, col("cnt")).otherwise(0)).alias("in_links"),
            F.sum(when(is_outbound, col("cnt")).otherwise(0)).alias("out_links"),
            F.sum(when(is_outbound & is_self_link, col("cnt")).otherwise(0)).alias(
                "self_links"
            ),
            count_if(is_inbound & ~is_self_link).alias("in_pages"),
            count_if(is_outbound & ~is_self_link).alias("out_pages"),
        )
    )


def degree_distribution(adjacency: DataFrame) -> DataFrame:
    """Return ``page_count`` per ``direction`` and ``degree``, and the share with at least that degree."""
    degree_cols = [col("in_links").alias("in"), col("out_links").alias("out")]
    degrees = link_totals(adjacency).unpivot([], degree_cols, "direction", "degree")
    histogram = count_histogram(degrees, "degree", group=["direction"])
    total_pages = histogram.filter(col("direction") == "in").agg(F.sum("size")).scalar()
    return histogram.select(
        "direction",
        "degree",
        col("size").alias("page_count"),
        ((total_pages - col("below")) / total_pages).alias("tail_share"),
    )


def backlink_lists(
    adjacency: DataFrame, chunk_size: int = BACKLINK_CHUNK_SIZE
) -> DataFrame:
    """Return each target's distinct sources in ascending chunks: ``page, chunk_no, sources``."""
    backlinks = (
        explode_links(adjacency).select(col("dst").alias("page"), "src").distinct()
    )
    chunk_no = call_function("div", col("pos"), lit(chunk_size))
    return (
        number_rows(backlinks, "pos", ["src"], group=["page"])
        .groupBy("page", chunk_no.alias("chunk_no"))
        .agg(sort_array(collect_list("src")).alias("sources"))
    )


def mutual_links(adjacency: DataFrame) -> DataFrame:
    """Return pairs ``page_a < page_b`` that link to each other, with counts for each direction."""
    is_a_to_b = col("src") < col("dst")
    return (
        explode_links(adjacency)
        .groupBy(
            least("src", "dst").alias("page_a"), greatest("src", "dst").alias("page_b")
        )
        .agg(count_if(is_a_to_b).alias("a_to_b"), count_if(~is_a_to_b).alias("b_to_a"))
        .filter((col("a_to_b") > 0) & (col("b_to_a") > 0))
    )


def related_pages(adjacency: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each page's top ``n`` co-cited pages, requiring at least two shared sources.

    The output is ``page, related, shared, place``. Self-links and duplicate links are ignored.
    """
    links = explode_links(adjacency).filter(col("src") != col("dst"))
    memberships = links.select(
        col("src").alias("list"), col("dst").alias("item")
    ).distinct()
    return top_partners(memberships, n).toDF("page", "related", "shared", "place")
