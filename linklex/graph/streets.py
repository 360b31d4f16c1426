"""Node splitting for bidirectional chains, whose pages are linked only from their two neighbours.

No page in such a chain has a single parent, so none can be contracted. However, no useful path
backtracks, so each page gets two auxiliary *lane nodes*, one per in-neighbour. A lane node links to
the next page's lane node in the same direction and to its own page, which keeps all other outgoing
links. Lane nodes form directed chains, and every simple path maps to exactly one path through them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    get,
    lit,
    substring_index,
)

from linklex.graph.forest import has_long_chain
from linklex.operators.skew import salted_join
from linklex.scratch import materialize

# A lane node id consists of its page id, this separator, and the predecessor's page id.
_LANE_SEPARATOR = "<"


def add_lane_nodes(links: DataFrame) -> DataFrame:
    """Split long bidirectional chains in distinct ``src, dst`` links into lane nodes.

    Edges get a ``length``: 0 from a lane node to its page, otherwise 1. Node ids become strings,
    unless there is no long chain, in which case the links keep their original endpoints.
    """
    by_target = links.groupBy("dst").agg(count("*"), array(F.min("src"), F.max("src")))
    two_parent_pages = materialize(
        by_target.toDF("dst", "ways", "sides").filter(col("ways") == 2)
    )
    in_edges = two_parent_pages.select(explode("sides").alias("src"), "dst")
    lane_edges = materialize(
        salted_join(in_edges, two_parent_pages.withColumnRenamed("dst", "src"), "src")
        .filter(array_contains("sides", col("dst")))
        .withColumn("before", get(array_remove("sides", col("dst")), 0))
        .select(
            "dst",
            _lane_node_id("dst", "src").alias("page"),
            _lane_node_id("src", "before").alias("parent"),
        )
    )
    if not has_long_chain(lane_edges):
        return links.withColumn("length", lit(1))

    chain_pages = lane_edges.select("dst")
    lane_nodes = in_edges.join(chain_pages, "dst", "left_semi").withColumn(
        "page", _lane_node_id("dst", "src")
    )
    lane_nodes = lane_nodes.join(lane_edges.drop("dst"), "page", "left")
    src, dst = (col(endpoint).cast("string") for endpoint in ("src", "dst"))
    return materialize(
        salted_join(links, chain_pages, "dst", "left_anti")
        .select(src, dst, lit(1).alias("length"))
        .union(lane_nodes.select(coalesce("parent", src), "page", lit(1)))
        .union(lane_nodes.select("page", dst, lit(0)))
    )


def pages_to_nodes(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Cast ``page`` to the node id type of the ``edges`` returned by ``add_lane_nodes``."""
    return pages.withColumn("page", col("page").cast(edges.schema["src"].dataType))


def nodes_to_pages(nodes: DataFrame) -> DataFrame:
    """Drop lane nodes and cast the remaining ``page`` values back to numeric ids."""
    page_nodes = nodes.filter(~col("page").cast("string").contains(_LANE_SEPARATOR))
    return page_nodes.withColumn("page", node_page_id("page"))


def node_page_id(node_col: str) -> Column:
    """Extract the page id from a page node or lane node id."""
    return substring_index(col(node_col).cast("string"), _LANE_SEPARATOR, 1).cast(
        "bigint"
    )


def _lane_node_id(page_col: str, predecessor_col: str) -> Column:
    return concat_ws(_LANE_SEPARATOR, page_col, predecessor_col)
