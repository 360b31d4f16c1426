"""Weakly and strongly connected components of the link graph."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from linklex.concurrency import run_concurrently
from linklex.graph.iteration import (
    own_value,
    iterate_until_converged,
    expand_wide_bfs_levels,
)
from linklex.graph.structure import (
    LinkGraph,
    edges_within_groups,
    edge_endpoints,
    reverse_edges,
    remove_incident_edges,
)
from linklex.operators.skew import salted_join, salted_multi_join
from linklex.scratch import materialize

# Smaller than any assigned priority, so it propagates to every page reachable from the pivot.
_PIVOT_PRIORITY = -1


def link_components(graph: LinkGraph) -> DataFrame:
    """Return the weakly connected components as ``page, component, page_count``.

    Link direction is ignored. Each component is identified by its smallest page id.
    """
    priorities = _prioritize_pivot(
        _assign_priorities(graph.pages), _select_pivot(graph.simple_links)
    )
    return canonicalize_labels(
        _propagate_min_labels(graph.neighbours, priorities), "component"
    )


def strong_components(graph: LinkGraph) -> DataFrame:
    """Return the strongly connected components as ``page, component, page_count, region``.

    The largest component is the ``core``, with ties broken by the larger component id. Other pages
    have region ``in`` (can reach the core), ``out`` (reachable from the core) or ``other``.
    """
    links = graph.simple_links
    priorities = _assign_priorities(graph.pages)
    # The best-connected page is almost always in the core. In that case, a single forward-backward
    # pass assigns most pages and also determines the regions.
    pivot = _select_pivot(links)
    min_labels = _propagate_bidirectional(links, _prioritize_pivot(priorities, pivot))
    components = materialize(
        canonicalize_labels(
            _label_strong_components(links, priorities, min_labels), "component"
        )
    )

    core = components.agg(
        F.max(struct("page_count", "component"))["component"]
    ).first()[0]
    if components.filter((col("page") == pivot) & (col("component") == core)).isEmpty():
        min_labels = _propagate_bidirectional(
            links, _prioritize_pivot(priorities, core)
        )
    from_core = col("upstream") == _PIVOT_PRIORITY
    to_core = col("downstream") == _PIVOT_PRIORITY
    region = (
        when(from_core & to_core, "core").when(to_core, "in").when(from_core, "out")
    )
    return components.join(
        min_labels.select("page", region.otherwise("other").alias("region")), "page"
    )


def canonicalize_labels(labels: DataFrame, output_col: str) -> DataFrame:
    """Replace each page's ``label`` with its group's smallest page id and ``page_count``."""
    groups = labels.groupBy("label").agg(
        F.min("page").alias(output_col), count("*").alias("page_count")
    )
    return salted_join(labels, groups, "label").select("page", output_col, "page_count")


def _assign_priorities(pages: DataFrame) -> DataFrame:
    """Assign each page a unique priority (``ticket``) in an order independent of the links.

    Page ids often increase along a chain, so using them would resolve only one page per pass.
    """
    shuffled = pages.repartition("page").sortWithinPartitions(xxhash64("page"), "page")
    return materialize(shuffled.withColumn("ticket", monotonically_increasing_id()))


def _select_pivot(links: DataFrame) -> int | None:
    endpoints = links.select(posexplode(array("src", "dst")).alias("end", "page"))
    degree_product = count_if(col("end") == 0).cast("double") * count_if(
        col("end") == 1
    )
    pages = endpoints.groupBy("page").agg(degree_product.alias("paths"))
    return pages.agg(F.max(struct("paths", "page"))["page"]).first()[0]


def _prioritize_pivot(tickets: DataFrame, pivot: int | None) -> DataFrame:
    priority = when(col("page") == pivot, _PIVOT_PRIORITY).otherwise(col("ticket"))
    return tickets.withColumn("ticket", priority)


def _propagate_min_labels(edges: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return ``page, label``: the minimum priority of the page and all pages that can reach it.

    The pivot's priority is propagated first, since it overwrites every other label it reaches.
    """
    pivot = tickets.filter(col("ticket") == _PIVOT_PRIORITY)
    *inner_levels, frontier = expand_wide_bfs_levels(
        edges, pivot, tickets, F.min("ticket")
    )
    if not inner_levels:
        return _propagate_all_labels(edges, tickets)
    visited = reduce(DataFrame.union, inner_levels, frontier)
    remaining = materialize(tickets.join(visited, "page", "left_anti").union(frontier))
    return reduce(
        DataFrame.union,
        inner_levels,
        _propagate_all_labels(remove_incident_edges(edges, dst=visited), remaining),
    )


def _propagate_all_labels(edges: DataFrame, tickets: DataFrame) -> DataFrame:
    initial = tickets.withColumns({"label": col("ticket"), "changed": lit(True)})
    aggregations = [
        own_value("ticket").alias("ticket"),
        F.min("label").alias("label"),
        (F.min("label") < own_value("label")).alias("changed"),
    ]

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        return messages.groupBy("page").agg(*aggregations)

    return iterate_until_converged(
        edges, initial, aggregate_messages, shortcut=_shortcut_labels
    ).select("page", "label")


def _shortcut_labels(state: DataFrame) -> DataFrame:
    """Apply pointer jumping: each page adopts the label of the page its own label came from.

    This is valid because reachability is transitive, and it traverses a long chain in about
    log(length) iterations.
    """
    pointers = state.filter(col("label") < col("ticket")).select("ticket", "label")
    return state.join(pointers.toDF("label", "further"), "label", "left").select(
        "page",
        "ticket",
        coalesce("further", "label").alias("label"),
        (col("changed") | col("further").isNotNull()).alias("changed"),
    )


def _propagate_bidirectional(links: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the minimum ``upstream`` and ``downstream`` priority for each ``page``."""
    actions = (
        partial(_propagate_min_labels, edges, tickets)
        for edges in (links, reverse_edges(links))
    )
    upstream, downstream = run_concurrently(links.sparkSession, *actions)
    joined = upstream.toDF("page", "upstream").join(
        downstream.toDF("page", "downstream"), "page"
    )
    return materialize(joined)


def _label_strong_components(
    links: DataFrame, tickets: DataFrame, min_labels: DataFrame
) -> DataFrame:
    """Return ``page, label`` with one label per strongly connected component.

    ``min_labels`` is the result of an initial forward-backward pass. A page with equal upstream and
    downstream labels is on a cycle with the page that has that priority, so it joins that page's
    component. All pages in a component share both labels, so a link between pages whose labels
    differ cannot be on a cycle. The pass is repeated on the remaining links, and pages that are
    never assigned become singleton components.
    """
    is_on_cycle = col("upstream") == col("downstream")
    assigned = [min_labels.filter(is_on_cycle)]
    while not (
        links := _candidate_cycle_links(links, min_labels.filter(~is_on_cycle))
    ).isEmpty():
        remaining = tickets.join(edge_endpoints(links).distinct(), "page", "left_semi")
        min_labels = _propagate_bidirectional(links, materialize(remaining))
        assigned.append(min_labels.filter(is_on_cycle))
    labels = tickets.join(reduce(DataFrame.unionByName, assigned), "page", "left")
    return materialize(
        labels.select("page", coalesce("upstream", "ticket").alias("label"))
    )


def _candidate_cycle_links(links: DataFrame, unassigned: DataFrame) -> DataFrame:
    """Keep links that may be on a cycle: endpoints share labels and neither is a source or sink."""
    candidates = edges_within_groups(
        links, unassigned.select("page", struct("upstream", "downstream"))
    )
    lookups = {
        end: reverse_edges(candidates).select(end).distinct() for end in ("src", "dst")
    }
    return materialize(salted_multi_join(candidates, lookups, "left_semi"))
