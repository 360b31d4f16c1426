"""Triangle counts and clustering coefficients, ignoring direction, duplicates and self-links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    sort_array,
    struct,
    when,
)

from linklex.graph.structure import LinkGraph
from linklex.operators.skew import salted_join, salted_multi_join
from linklex.scratch import materialize


def page_triangles(graph: LinkGraph) -> DataFrame:
    """Return every ``page`` with its ``neighbours`` and ``triangles`` counts and ``clustering``.

    The local clustering coefficient is the fraction of pairs of its neighbours that are adjacent.
    """
    max_triangles = col("neighbours").cast("double") * (col("neighbours") - 1) / 2
    clustering = when(
        col("neighbours") >= 2, col("triangles") / max_triangles
    ).otherwise(0.0)
    return (
        graph.pages.join(graph.degrees, "page", "left")
        .join(_count_triangles(graph.neighbour_pairs, graph.degrees), "page", "left")
        .fillna({"neighbours": 0, "triangles": 0})
        .withColumn("clustering", clustering)
    )


def _count_triangles(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Count triangles per page, enumerating each one once from its lowest-degree vertex.

    A page's adjacency list holds only the neighbours that rank higher by (degree, id). With M
    edges, no list is longer than sqrt(2M), and the list of the highest-degree page is empty.
    """
    lookups = {
        endpoint: degrees.toDF(endpoint, f"{endpoint}_degree")
        for endpoint in ("src", "dst")
    }
    sort_keys = [
        struct(col(f"{endpoint}_degree").alias("degree"), col(endpoint).alias("page"))
        for endpoint in lookups
    ]
    adjacency = materialize(
        salted_multi_join(edges, lookups)
        .groupBy(least(*sort_keys)["page"].alias("low"))
        .agg(sort_array(collect_list(greatest(*sort_keys)["page"])).alias("above_low"))
    )
    oriented_edges = adjacency.withColumn("middle", explode("above_low"))
    common_neighbour = explode(array_intersect("above_low", "above_middle"))
    return (
        salted_join(oriented_edges, adjacency.toDF("middle", "above_middle"), "middle")
        .select("low", "middle", common_neighbour.alias("top"))
        .select(explode(array("low", "middle", "top")).alias("page"))
        .groupBy("page")
        .agg(count("*").alias("triangles"))
    )
