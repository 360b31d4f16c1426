"""Maximum spanning forest of a site's link graph, using Boruvka's algorithm.

In each iteration, every component selects its heaviest edge to another component, and the selected
edges are contracted. This at least halves the number of components, and only the heaviest edge
between any two of them is kept for the next iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct

from linklex.graph.forest import climb
from linklex.graph.structure import LinkGraph, reverse_edges
from linklex.operators.skew import salted_multi_join
from linklex.scratch import IterationCheckpointer


def link_backbone(graph: LinkGraph) -> DataFrame:
    """Return the maximum spanning forest as ``page_a, page_b, weight``, with ``page_a < page_b``.

    An edge's weight is its link count in both directions. Edges are ranked by the largest
    ``(weight, page_a, page_b)``, which breaks ties and makes the forest unique.
    """
    checkpointer = IterationCheckpointer()
    pair = struct("weight", "page_a", "page_b").alias("pair")
    edges = checkpointer.save(
        graph.links.filter(col("src") != col("dst"))
        .groupBy(
            least("src", "dst").alias("page_a"), greatest("src", "dst").alias("page_b")
        )
        .agg(F.sum("cnt").alias("weight"))
        .select(col("page_a").alias("src"), col("page_b").alias("dst"), pair)
    )
    forest_edges = [edges.select("pair").limit(0)]
    while not edges.isEmpty():
        merged = climb(_select_best_edges(edges))
        forest_edges.append(merged.select("pair"))
        edges = checkpointer.save(_contract_edges(edges, merged.select("page", "root")))
    return reduce(DataFrame.union, forest_edges).select(
        "pair.page_a", "pair.page_b", "pair.weight"
    )


def _select_best_edges(edges: DataFrame) -> DataFrame:
    """Set each component's parent via its heaviest edge. In a mutual pair, one stays a root."""
    by_page = edges.unionByName(reverse_edges(edges)).groupBy(col("src").alias("page"))
    best = by_page.agg(F.max(struct("pair", col("dst").alias("parent"))).alias("best"))
    deduped = best.groupBy("best.pair").agg(
        F.max(struct("page", "best.parent")).alias("pointer")
    )
    return deduped.select("pointer.*", "pair")


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    def resolve_root(endpoint: str) -> Column:
        return coalesce(f"{endpoint}_root", endpoint)

    lookups = {
        endpoint: roots.toDF(endpoint, f"{endpoint}_root")
        for endpoint in ("src", "dst")
    }
    endpoints = resolve_root("src"), resolve_root("dst")
    return (
        salted_multi_join(edges, lookups, "left")
        .filter(endpoints[0] != endpoints[1])
        .groupBy(least(*endpoints).alias("src"), greatest(*endpoints).alias("dst"))
        .agg(F.max("pair").alias("pair"))
    )
