"""The link graph of a dump, and the derived views used by the graph algorithms."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
)

from linklex.operators.skew import salted_join, salted_multi_join
from linklex.scratch import materialize

# Pages above this degree are hubs, whose links are a weaker signal about any one neighbour.
HUB_DEGREE_THRESHOLD = 64

# Weights are multiples of this power of two, so their sums are exact and order-independent.
WEIGHT_QUANTUM = 2.0**-16


class LinkGraph:
    """A link dump that is parsed, deduplicated and materialized once for repeated reads."""

    def __init__(self, adjacency: DataFrame):
        # A line without targets yields a null target, which keeps its source page in the graph.
        exploded = adjacency.select("src", explode_outer("dsts").alias("dst"))
        self._pairs = materialize(
            exploded.groupBy("src", "dst").agg(count("*").alias("cnt"))
        )

    @cached_property
    def pages(self) -> DataFrame:
        """All distinct source and target ids, as ``page``."""
        return materialize(edge_endpoints(self._pairs).dropna().distinct())

    def members(self, league: DataFrame) -> DataFrame:
        """Return each distinct ``page`` of the graph that is in the league, materialized."""
        return materialize(self.pages.join(league, "page", "left_semi"))

    @property
    def sources(self) -> DataFrame:
        """Every ``src`` with its counts of distinct ``targets`` and total ``out_links``."""
        out_link_count = F.sum(when(col("dst").isNotNull(), col("cnt")).otherwise(0))
        by_source = self._pairs.groupBy("src")
        return by_source.agg(
            count("dst").alias("targets"), out_link_count.alias("out_links")
        )

    @property
    def out_links(self) -> DataFrame:
        """Every ``page`` with its count of ``out_links``, including duplicates; may be 0."""
        endpoints = self._pairs.select(
            "*", posexplode(array("src", "dst")).alias("end", "page")
        )
        out_link_count = when(
            (col("end") == 0) & col("dst").isNotNull(), col("cnt")
        ).otherwise(0)
        return (
            endpoints.dropna(subset="page")
            .groupBy("page")
            .agg(F.sum(out_link_count).alias("out_links"))
        )

    @property
    def links(self) -> DataFrame:
        """Distinct ``src, dst`` links, including self-links, with occurrence counts in ``cnt``."""
        return self._pairs.filter(col("dst").isNotNull())

    @property
    def simple_links(self) -> DataFrame:
        """Distinct ``src, dst`` links, excluding self-links."""
        return self._pairs.filter(col("src") != col("dst")).select("src", "dst")

    @cached_property
    def neighbour_pairs(self) -> DataFrame:
        """Distinct undirected edges, excluding self-links, normalized to ``src < dst``."""
        endpoints = [
            least("src", "dst").alias("src"),
            greatest("src", "dst").alias("dst"),
        ]
        return materialize(self.simple_links.select(*endpoints).distinct())

    @property
    def neighbours(self) -> DataFrame:
        """The neighbour pairs in both directions."""
        return symmetrize_edges(self.neighbour_pairs)

    @cached_property
    def degrees(self) -> DataFrame:
        """Each non-isolated ``page`` with its undirected degree in ``neighbours``."""
        endpoints = edge_endpoints(self.neighbour_pairs)
        return materialize(
            endpoints.groupBy("page").agg(count("*").alias("neighbours"))
        )

    @cached_property
    def damped_neighbours(self) -> DataFrame:
        """``neighbours`` with a ``weight`` of 1, damped by degree when the source is a hub."""
        weights = self.neighbours.groupBy("src").agg(
            hub_damping_weight(count("*")).alias("weight")
        )
        return materialize(salted_join(self.neighbours, weights, "src"))


def hub_damping_weight(degree: Column) -> Column:
    """Return a quantized weight that is 1 up to the hub threshold and decreases above it."""
    raw_weight = least(lit(1.0), sqrt(HUB_DEGREE_THRESHOLD / degree))
    return ceil(raw_weight / WEIGHT_QUANTUM) * WEIGHT_QUANTUM


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return one ``page`` row for each endpoint of each edge."""
    return edges.select(explode(array("src", "dst")).alias("page"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst``, preserving all other columns."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, using a single scan."""
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reversed_edge)))


def add_self_loops(edges: DataFrame, pages: DataFrame) -> DataFrame:
    """Add a self-loop for each of ``pages``, with nulls in any other edge columns."""
    self_loops = pages.select(col("page").alias("src"), col("page").alias("dst"))
    return edges.unionByName(self_loops, allowMissingColumns=True)


def remove_incident_edges(edges: DataFrame, **excluded_pages: DataFrame) -> DataFrame:
    """Drop edges whose ``src`` or ``dst`` is excluded for that endpoint; materialize the rest."""
    lookups = {
        endpoint: pages.select(col("page").alias(endpoint))
        for endpoint, pages in excluded_pages.items()
    }
    return materialize(
        salted_multi_join(edges, lookups, "left_anti").select(*edges.columns)
    )


def edges_within_groups(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the edges whose endpoints share a value in ``groups`` (page, value), materialized."""
    lookups = {
        endpoint: groups.toDF(endpoint, f"{endpoint}_group")
        for endpoint in ("src", "dst")
    }
    internal_edges = salted_multi_join(edges, lookups).filter(
        col("src_group") == col("dst_group")
    )
    return materialize(internal_edges.select("src", "dst"))
