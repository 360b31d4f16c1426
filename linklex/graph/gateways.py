"""Single points of failure: the dominator tree of the pages reachable from a league.

A page *dominates* another if it lies on every path from the league to that page.

1. A breadth-first search splits the well-linked part of the site into one tree per member. A page
   linked from two trees has no dominator. It is then treated as a member, and its incoming links
   are dropped.
2. A page with in-degree 1 is dominated by its predecessor. Such pages form trees, which are
   contracted into their roots by pointer jumping, repeatedly while that exposes new chains. Long
   chains, cycles, bidirectional chains and chains of diamonds thus take a logarithmic number of
   steps.
3. A breadth-first search over the contracted graph gives each page its candidate dominators: those
   common to all its shortest paths.
4. Each candidate is verified against every link into its page. Rejections propagate along the links
   until convergence.

Dominator lists (``guards``) stay short regardless of tree depth. Heavy-light decomposition splits
each tree into *heavy paths* that follow the largest subtree, so a path from the root meets at most
log2(pages) of them. A list has one entry per heavy path: ``strand``, the path's top page, and
``last``, the deepest dominator on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    get,
    least,
    lit,
    max_by,
    posexplode,
    size,
    split,
    struct,
    when,
    zip_with,
)

from linklex.graph.forest import (
    climb,
    has_long_chain,
    find_single_parent_edges,
    subtree_sums,
)
from linklex.graph.iteration import (
    own_value,
    iterate_until_converged,
    expand_wide_bfs_levels,
)
from linklex.graph.streets import (
    pages_to_nodes,
    nodes_to_pages,
    node_page_id,
    add_lane_nodes,
)
from linklex.graph.structure import LinkGraph, remove_incident_edges
from linklex.operators.skew import salted_join, salted_multi_join
from linklex.scratch import materialize, limit_broadcast_size

# Sentinel level for a rejected candidate. It sorts before every page on the heavy path.
_REFUTED_LEVEL = -(2**63)


def league_gateways(graph: LinkGraph, league: DataFrame) -> DataFrame:
    """Return ``page, gateway, cut_off`` for each page reachable from a league.

    ``gateway`` is the page's immediate dominator. It is null for a page without a dominator, such
    as a member. ``cut_off`` is the number of other pages that the page dominates.
    """
    with limit_broadcast_size(league.sparkSession):
        undominated = _find_trivially_undominated(graph, graph.members(league))
        links = remove_incident_edges(graph.simple_links, dst=undominated)
        sources = links.select(col("src").alias("page")).distinct()
        roots = materialize(undominated.join(sources, "page", "left_semi"))
        isolated = undominated.join(roots, "page", "left_anti").withColumn(
            "cut_off", lit(0)
        )
        return materialize(
            _compute_gateways(links, roots).unionByName(
                isolated, allowMissingColumns=True
            )
        )


def _find_trivially_undominated(graph: LinkGraph, members: DataFrame) -> DataFrame:
    """Return the members, plus each ``page`` found to have disjoint paths from two of them."""
    seeds = members.withColumn("member", col("page"))
    levels = expand_wide_bfs_levels(
        graph.simple_links, seeds, graph.pages, F.min("member")
    )
    trees = reduce(DataFrame.union, levels).toDF("src", "member")
    by_target = salted_join(graph.simple_links, trees, "src").groupBy("dst")
    targets = by_target.agg((F.min("member") != F.max("member")).alias("from_two"))
    return materialize(
        members.union(targets.filter("from_two").select("dst")).distinct()
    )


def _compute_gateways(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``page, gateway, cut_off`` for pages reachable from ``roots``, which have no inlinks."""
    links = add_lane_nodes(links).drop("length")
    tree = _build_dominator_tree(links, pages_to_nodes(roots, links))
    # A page dominates whatever its lane nodes do. Its own gateway lies above any such lane node.
    lane_owners = tree.select(
        node_page_id("page"), "page", node_page_id("parent")
    ).toDF("page", "parent", "above")
    gateway = coalesce("above", node_page_id("parent")).alias("parent")
    gateways = (
        nodes_to_pages(tree)
        .join(lane_owners, ["page", "parent"], "left")
        .select("page", gateway)
    )
    gateways = materialize(gateways)
    cut_off = (col("size") - 1).alias("cut_off")
    with_sizes = gateways.join(_subtree_sizes(gateways), "page")
    return with_sizes.select("page", col("parent").alias("gateway"), cut_off)


def _build_dominator_tree(links: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each reachable ``page`` with its immediate dominator as ``parent``."""
    trees, edges = _contract_trees(links)
    candidates = _find_candidate_dominators(edges, roots)
    uncontracted = candidates.select("page").join(
        _find_immediate_dominators(edges, candidates), "page", "left"
    )
    contracted = salted_join(
        trees, candidates.select(col("page").alias("root")), "root", "left_semi"
    )
    return materialize(uncontracted.unionByName(contracted.select("page", "parent")))


def _contract_trees(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contract single-parent pages. Return their trees and the remaining ``src, dst, via`` edges.

    ``via`` lists the dominators common to all links from the tree of ``src`` to ``dst``.
    """
    parents = find_single_parent_edges(links)
    while True:
        trees = _add_dominator_paths(parents)
        lookups = {
            "dst": trees.select("page", lit(True)).toDF("dst", "is_folded"),
            "src": trees.select("page", "root", "guards").toDF("src", "root", "guards"),
        }
        via = coalesce(
            "guards", array(_path_entry(col("src"), _root_position(col("src"))))
        )
        edges = materialize(
            salted_multi_join(links, lookups, "left")
            .filter(col("is_folded").isNull())
            .select(coalesce("root", "src").alias("src"), "dst", via.alias("via"))
            .filter(col("src") != col("dst"))
            .groupBy("src", "dst")
            .agg(*_min_max_paths(col("via")))
            .select("src", "dst", _common_dominators().alias("via"))
        )
        new_parents = find_single_parent_edges(edges)
        # A cycle of single-parent pages is unreachable, so it does not justify another contraction.
        if not has_long_chain(new_parents, rooted=True):
            return trees, edges
        parents = parents.union(
            new_parents.select("page", element_at("via", -1)["last"]["page"])
        )


def _add_dominator_paths(parents: DataFrame) -> DataFrame:
    """Add each page's ``root`` and its dominators (``guards``) from the root to the page itself."""
    with_sizes = materialize(parents.join(_subtree_sizes(parents), "page"))
    position = _chain_position(-col("size"), col("page"))
    heavy_children = with_sizes.groupBy("parent").agg(
        F.max(struct("size", "page"))["page"].alias("heir")
    )
    parent_info = heavy_children.join(
        with_sizes.select("page", position).toDF("parent", "exit"), "parent", "left"
    )
    # A light child starts a new heavy path and records where it leaves its parent's path.
    light_edge = _path_entry(
        col("page"), coalesce("exit", _root_position(col("parent")))
    )
    light_edges = array_compact(
        array(when(col("page") != col("heir"), light_edge))
    ).alias("turns")
    tree_edges = salted_join(with_sizes, parent_info, "parent").select(
        "page", "parent", "size", light_edges
    )
    path_heads = array_prepend("turns.strand", col("root"))
    dominators = zip_with(
        path_heads, array_append("turns.last", position), _path_entry
    ).alias("guards")
    return climb(tree_edges, turns=concat).select("page", "parent", "root", dominators)


def _find_candidate_dominators(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each reachable page with the dominators (``guards``) common to its shortest paths."""
    unvisited = edges.select(col("dst").alias("page")).distinct()
    no_dominators = array().cast(edges.schema["via"].dataType)
    seeds = roots.withColumns({"guards": no_dominators, "changed": lit(True)})

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        path_bounds = _min_max_paths(concat("guards", "via"))
        is_new = col("guards").isNull() & col("least").isNotNull()
        dominators = coalesce("guards", _common_dominators()).alias("guards")
        by_page = messages.groupBy("page").agg(
            own_value("guards").alias("guards"), *path_bounds
        )
        return by_page.select("page", dominators, is_new.alias("changed"))

    state = materialize(seeds.unionByName(unvisited, allowMissingColumns=True))
    return (
        iterate_until_converged(edges, state, aggregate_messages)
        .dropna(subset="guards")
        .select("page", "guards")
    )


def _find_immediate_dominators(edges: DataFrame, candidates: DataFrame) -> DataFrame:
    """Verify the candidates and return ``page, parent`` for each page that has a dominator."""
    lookups = {
        "dst": candidates.filter(size("guards") > 0).toDF("dst", "claimed"),
        "src": candidates.toDF("src", "guards"),
    }
    index = col("place")
    candidate_position = col("claim.last")
    incoming_entry = get(concat("guards", "via"), index)
    is_same_path = incoming_entry["strand"] == col("claim.strand")
    rejected_position = _chain_position(lit(_REFUTED_LEVEL), col("dst"))
    # An edge confirms a candidate either directly, or only as far as it also holds for the source.
    is_inherited = is_same_path & (index < size("guards"))
    constraints = materialize(
        salted_multi_join(edges, lookups)
        .select("*", posexplode("claimed").alias("place", "claim"))
        .select(
            when(is_inherited, concat_ws(" ", "src", index)).alias("src"),
            concat_ws(" ", "dst", index).alias("dst"),
            when(is_same_path, least(incoming_entry["last"], candidate_position))
            .otherwise(rejected_position)
            .alias("last"),
        )
    )
    initial_state = constraints.groupBy(col("dst").alias("page")).agg(
        F.min("last").alias("last")
    )
    aggregates = F.min("last").alias("last"), (F.min("last") < own_value("last")).alias(
        "changed"
    )
    confirmed = iterate_until_converged(
        constraints.select("src", "dst").dropna(),
        materialize(initial_state.withColumn("changed", lit(True))),
        absorb=lambda messages: messages.groupBy("page").agg(*aggregates),
    ).filter(col("last.level") > _REFUTED_LEVEL)
    page_id = split("page", " ")[0].cast(edges.schema["dst"].dataType)
    index = split("page", " ")[1].cast("int")
    return confirmed.groupBy(page_id.alias("page")).agg(
        max_by("last.page", index).alias("parent")
    )


def _subtree_sizes(parents: DataFrame) -> DataFrame:
    ones = parents.withColumn("amount", lit(1))
    return subtree_sums(parents, ones).withColumnRenamed("amount", "size")


def _path_entry(strand: Column, last: Column) -> Column:
    return struct(strand.alias("strand"), last.alias("last"))


def _chain_position(level: Column, page: Column) -> Column:
    """Return a page's position on its heavy path. Levels increase with depth."""
    return struct(level.alias("level"), page.alias("page"))


def _root_position(page: Column) -> Column:
    return _chain_position(lit(_REFUTED_LEVEL + 1), page)


def _min_max_paths(guards: Column) -> tuple[Column, Column]:
    """Aggregate the lexicographically smallest and largest dominator lists.

    Lists never rejoin after diverging, so the common prefix of these two is common to all.
    """
    return F.min(guards).alias("least"), F.max(guards).alias("greatest")


def _common_dominators() -> Column:
    return F.filter(
        "least",
        lambda entry, index: entry["strand"] == get("greatest", index)["strand"],
    )
