"""Shortest-path load of each page from a league (Brandes, J. Mathematical Sociology 25, 2001).

A forward pass counts the shortest paths to each page. A backward pass then propagates one unit from
every page back along those paths, in proportion to the counts. The forward pass uses BFS while the
frontier is wide. Beyond that, both passes first contract the pages that have a single parent or lie
on a bidirectional chain, so they iterate only over the junctions of a path.

Path counts double with each consecutive diamond and would soon overflow, so they are stored as
logarithms: a *path stats* struct holds the ``length`` of a set of paths and their ``log_count``.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from linklex.graph.forest import (
    TreeContraction,
    has_long_chain,
    find_single_parent_edges,
    subtree_sums,
)
from linklex.graph.iteration import (
    is_own,
    own_value,
    iterate_until_converged,
    expand_wide_bfs_levels,
)
from linklex.graph.streets import pages_to_nodes, nodes_to_pages, add_lane_nodes
from linklex.graph.structure import LinkGraph, reverse_edges, remove_incident_edges
from linklex.operators.skew import salted_join, salted_multi_join
from linklex.scratch import materialize, limit_broadcast_size

# Counts whose logarithms fall in one bucket of this width can be summed as plain doubles.
_LOG_SPAN = 256


def league_path_load(graph: LinkGraph, league: DataFrame) -> DataFrame:
    """Return each ``page`` reachable from a league, with its ``distance`` and path ``load``.

    Every reachable page outside the league splits one unit equally over its shortest paths from any
    member. A page's load is the total share of the paths that start at it or pass through it.
    """
    with limit_broadcast_size(league.sparkSession):
        return _compute_loads(
            graph.simple_links, _compute_shortest_paths(graph, graph.members(league))
        )


def _compute_shortest_paths(graph: LinkGraph, members: DataFrame) -> DataFrame:
    """Return each reachable ``page`` with its shortest-path stats in ``routes``."""
    sources = members.withColumn("count", lit(1.0))
    bfs_levels = expand_wide_bfs_levels(
        graph.simple_links, sources, graph.pages, F.sum("count")
    )
    level_stats = [
        level.select("page", _path_stats(lit(length), log("count")).alias("routes"))
        for length, level in enumerate(bfs_levels)
    ]
    links = remove_incident_edges(
        graph.simple_links, dst=reduce(DataFrame.union, level_stats)
    )
    edges = add_lane_nodes(links).select(
        "src", "dst", _single_path_stats(col("length")).alias("weight")
    )
    remaining_stats = nodes_to_pages(
        _count_shortest_paths(edges, pages_to_nodes(level_stats[-1], edges))
    )
    return reduce(DataFrame.union, level_stats[:-1], remaining_stats)


def _compute_loads(links: DataFrame, paths: DataFrame) -> DataFrame:
    lookups = {
        endpoint: paths.toDF(endpoint, f"to_{endpoint}") for endpoint in ("src", "dst")
    }
    share = exp(col("to_src.log_count") - col("to_dst.log_count")).alias("weight")
    is_on_shortest_path = col("to_src.length") + 1 == col("to_dst.length")
    edge_shares = (
        salted_multi_join(links, lookups)
        .filter(is_on_shortest_path)
        .select("src", "dst", share)
    )
    edge_shares = materialize(edge_shares)
    totals = _accumulate_dependencies(
        edge_shares, paths.select("page", lit(1.0).alias("amount"))
    )
    # Sum over successors: subtracting a page's own unit from its total would round tiny loads to 0.
    contributions = salted_join(
        edge_shares, totals.withColumnRenamed("page", "dst"), "dst"
    )
    loads = (
        contributions.groupBy("src")
        .agg(F.sum(col("weight") * col("amount")))
        .toDF("page", "load")
    )
    distances = paths.select("page", col("routes.length").alias("distance"))
    return distances.join(loads, "page", "left").fillna({"load": 0.0})


def _count_shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Extend the ``routes`` of ``sources`` to each reachable ``page``. Weights are path stats."""
    contractions = []
    parents = find_single_parent_edges(edges)
    # Always contract once, because consecutive diamonds only form a chain after contraction.
    # A cycle of single-parent edges is unreachable, so it does not justify another round.
    while not contractions or has_long_chain(parents, rooted=True):
        contractions.append(TreeContraction.of(edges, parents, _concat_path_stats))
        parallel_edges = _pre_aggregate_path_stats(
            contractions[-1].exits, ["src", "dst"], col("weight")
        ).groupBy("src", "dst")
        edges = materialize(
            parallel_edges.agg(_shortest_path_stats(col("bundle")).alias("weight"))
        )
        parents = find_single_parent_edges(edges)

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        incoming = _concat_path_stats(col("fresh"), col("weight"))
        stats = when(col("is_own"), col("routes")).otherwise(incoming)
        partial_stats = _pre_aggregate_path_stats(
            messages.withColumn("is_own", is_own()), ["page", "is_own"], stats
        )
        by_page = partial_stats.groupBy("page").agg(
            _shortest_path_stats(col("bundle")).alias("routes"),
            _shortest_path_stats(when(~col("is_own"), col("bundle"))).alias("fresh"),
        )
        return by_page.withColumn(
            "changed", col("fresh.length") == col("routes.length")
        )

    # Each page propagates only its newly found paths, to avoid double counting.
    source_state = sources.withColumns({"fresh": col("routes"), "changed": lit(True)})
    unvisited = edges.select(col("dst").alias("page")).distinct()
    state = materialize(source_state.unionByName(unvisited, allowMissingColumns=True))
    paths = (
        iterate_until_converged(edges, state, aggregate_messages)
        .select("page", "routes")
        .dropna()
    )
    for trees, _ in reversed(contractions):
        contracted_pages = salted_join(
            trees, paths.withColumnRenamed("page", "root"), "root"
        )
        extended_stats = _concat_path_stats(col("routes"), col("weight"))
        paths = materialize(
            paths.union(contracted_pages.select("page", extended_stats))
        )
    return paths


def _accumulate_dependencies(edge_shares: DataFrame, amounts: DataFrame) -> DataFrame:
    """Add to each page's ``amount`` the final amounts of its successors, scaled by ``weight``."""
    contractions = []
    parents = find_single_parent_edges(edge_shares)
    while not contractions or has_long_chain(parents):
        trees, exits = TreeContraction.of(edge_shares, parents, mul)
        exits = materialize(exits)
        contractions.append((trees, exits, amounts))
        edge_shares = materialize(
            exits.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
        root_amounts = amounts.join(trees, "page", "left").withColumn(
            "page", coalesce("root", "page")
        )
        amounts = materialize(
            root_amounts.groupBy("page").agg(F.sum("amount").alias("amount"))
        )
        parents = find_single_parent_edges(edge_shares)

    delta = F.sum(col("fresh") * col("weight"))
    aggregations = [
        (own_value("amount") + zeroifnull(delta)).alias("amount"),
        delta.alias("fresh"),
        (delta > 0).alias("changed"),
    ]
    totals = iterate_until_converged(
        reverse_edges(edge_shares),
        amounts.withColumns({"fresh": col("amount"), "changed": lit(True)}),
        absorb=lambda messages: messages.groupBy("page").agg(*aggregations),
    ).select("page", "amount")
    for trees, exits, amounts in reversed(contractions):
        exit_totals = salted_join(exits, totals.withColumnRenamed("page", "dst"), "dst")
        contributions = exit_totals.select(
            "link.src", col("amount") * col("link.weight")
        )
        totals = subtree_sums(trees, amounts.union(contributions))
    return totals


def _path_stats(length: Column, log_count: Column) -> Column:
    return struct(length.cast("bigint").alias("length"), log_count.alias("log_count"))


def _single_path_stats(length: Column | int) -> Column:
    return _path_stats(lit(length), lit(0.0))


def _concat_path_stats(first: Column, second: Column) -> Column:
    return _path_stats(
        first["length"] + second["length"], first["log_count"] + second["log_count"]
    )


def _pre_aggregate_path_stats(
    df: DataFrame, keys: list[str], stats: Column
) -> DataFrame:
    """Sum path counts by key, length and magnitude, leaving few rows even for a hub page."""
    log_base = _LOG_SPAN * floor(stats["log_count"] / _LOG_SPAN)
    grouped = df.groupBy(*keys, stats["length"].alias("length"), log_base.alias("base"))
    sums = grouped.agg(F.sum(exp(stats["log_count"] - log_base)).alias("scaled"))
    merged_stats = _path_stats(col("length"), col("base") + log("scaled"))
    return sums.select(
        *keys, when(col("length").isNotNull(), merged_stats).alias("bundle")
    )


def _shortest_path_stats(stats: Column) -> Column:
    """Merge the minimum-length stats in a small, pre-aggregated group; null if there are none."""

    def merge(acc: Column, item: Column) -> Column:
        high, low = (
            func(acc["log_count"], item["log_count"]) for func in (greatest, least)
        )
        merged = _path_stats(acc["length"], high + log1p(exp(low - high)))
        return coalesce(when(acc["length"] == item["length"], merged), acc, item)

    null_stats = when(lit(False), _single_path_stats(0))
    return aggregate(sort_array(collect_list(stats)), null_stats, merge)
