"""Community detection: finding groups of pages that link mostly to each other.

The first phase is label propagation (Raghavan, Albert and Kumara, 2007): every page starts with a
unique label and repeatedly adopts the label with the highest weight among its neighbours. Hubs are
down-weighted, since their labels would otherwise spread across the whole graph. The second phase is
the Louvain method (Blondel et al., 2008): pages, and then whole communities, are moved greedily to
maximize modularity until it stops improving.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when

from linklex.functions.hashing import xxhash64
from linklex.functions.vectors import hashed_uniform
from linklex.graph.blocks import Blocks, Heard, Rule
from linklex.graph.components import canonicalize_labels
from linklex.graph.structure import WEIGHT_QUANTUM, LinkGraph, add_self_loops
from linklex.operators.skew import salted_join, salted_multi_join
from linklex.scratch import materialize

PROPAGATION_STEPS = 12

# Percentage of pages that skip each update. Without this, neighbouring labels would oscillate.
_SKIP_UPDATE_PERCENT = 20

# Convergence threshold: stop once an iteration or level improves modularity by less than this.
_MIN_MODULARITY_GAIN = 0.003


def link_communities(graph: LinkGraph) -> DataFrame:
    """Return each ``page`` with its ``community`` (smallest page id) and its ``page_count``.

    Randomness is derived from id hashes, so the result is deterministic across runs and clusters.
    """
    labels = _propagate_labels(graph)
    if total_degree := 2 * graph.neighbour_pairs.count():
        edges = add_self_loops(
            graph.neighbours.withColumn("weight", lit(1)), graph.pages
        )
        labels = _run_louvain(edges.fillna({"weight": 0}), labels, total_degree)
    return materialize(canonicalize_labels(labels, "community"))


def close_circles(graph: LinkGraph) -> DataFrame:
    """Like ``link_communities``, but label propagation only, giving smaller, denser communities."""
    return materialize(canonicalize_labels(_propagate_labels(graph), "community"))


def modularity(graph: LinkGraph, communities: DataFrame) -> DataFrame:
    """Return modularity as one row: the observed minus expected share of intra-community edges."""
    membership = communities.select("page", "community")
    lookups = {end: membership.toDF(end, f"{end}_home") for end in ("src", "dst")}
    is_internal = (col("src_home") == col("dst_home")).alias("inside")
    total_degree = F.sum("ends")
    score = (
        F.sum("ends_inside") / total_degree - F.sum(col("ends") ** 2) / total_degree**2
    )
    return (
        salted_multi_join(graph.neighbour_pairs, lookups)
        .select(explode(array("src_home", "dst_home")).alias("community"), is_internal)
        .groupBy("community")
        .agg(count("*").alias("ends"), count_if("inside").alias("ends_inside"))
        .agg(score.alias("modularity"))
    )


def _propagate_labels(graph: LinkGraph) -> DataFrame:
    has_numeric_ids = graph.pages.schema["page"].dataType.simpleString() == "bigint"
    key = col("page") if has_numeric_ids else F.xxhash64("page")
    rules = [
        Rule(
            partial(_vote_on_labels, step),
            say=lambda own: own[:, 0],
            combine=Heard.tallied,
        )
        for step in range(PROPAGATION_STEPS)
    ]
    # A zero-weight self-loop keeps each page's current label among its candidates.
    edges = add_self_loops(graph.damped_neighbours, graph.pages).fillna({"weight": 0.0})
    with Blocks(edges, graph.pages) as blocks:
        initial = blocks.pack(graph.pages.withColumns({"label": key, "key": key}))
        return materialize(
            blocks.unpack(blocks.run(rules, initial), ["label"], "bigint")
        )


def _vote_on_labels(turn: int, own: np.ndarray, heard: Heard, _: int) -> np.ndarray:
    (labels, keys), (nodes, slots, votes, candidates) = own.T, heard.tallied()
    jitter = xxhash64(
        keys[nodes], candidates[slots], np.full(len(nodes), turn, np.int32)
    )
    winners = candidates[
        slots[
            _last_argmax_per_node(
                nodes, votes + jitter / 2.0**63 * (WEIGHT_QUANTUM / 2)
            )
        ]
    ]
    skip_update = (
        xxhash64(keys, np.full(len(keys), turn, np.int32)) % 100 < _SKIP_UPDATE_PERCENT
    )
    return np.column_stack([np.where(skip_update, labels, winners), keys])


def _last_argmax_per_node(nodes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return each node's last top-scoring row index. ``nodes`` must be sorted and have no gaps."""
    group_starts = np.flatnonzero(np.diff(nodes, prepend=-1))
    is_best = scores == np.maximum.reduceat(scores, group_starts)[nodes]
    return np.maximum.reduceat(
        np.where(is_best, np.arange(len(nodes)), 0), group_starts
    )


def _run_louvain(edges: DataFrame, labels: DataFrame, ends: int) -> DataFrame:
    """Refine ``page, label`` by moving pages, then aggregated communities, level by level."""
    labels = membership = _run_local_moves(edges, labels, ends)[0]
    gain = _MIN_MODULARITY_GAIN
    while gain >= _MIN_MODULARITY_GAIN:
        labelled_edges = salted_multi_join(
            edges, {end: membership.toDF(end, f"{end}_home") for end in ("src", "dst")}
        )
        community_edges = labelled_edges.groupBy("src_home", "dst_home").sum("weight")
        edges = materialize(community_edges.toDF("src", "dst", "weight"))
        singletons = (
            edges.filter(col("src") == col("dst"))
            .select("src", "dst")
            .toDF("page", "label")
        )
        membership, gain = _run_local_moves(edges, singletons, ends)
        relabelled = salted_join(labels, membership.toDF("label", "merged"), "label")
        labels = materialize(relabelled.select("page", col("merged").alias("label")))
    return labels


def _run_local_moves(
    edges: DataFrame, labels: DataFrame, ends: int
) -> tuple[DataFrame, float]:
    """Run greedy local moves and return the best labels found and their modularity gain.

    ``edges`` must be symmetric, with each node's self-loop weighted by its internal degree.
    ``ends`` is the total degree of the graph. Simultaneous moves can cancel each other out, so each
    iteration also computes the modularity of its input labels.
    """
    loop_weight = F.sum(when(col("src") == col("dst"), col("weight"))).alias("inner")
    by_page = edges.groupBy(col("dst").alias("page"))
    state = materialize(
        labels.join(by_page.agg(F.sum("weight").alias("degree"), loop_weight), "page")
    )
    state_cols = ["label", "volume", "degree", "inner"]
    history = []
    modularity_expr = F.sum(
        (col("at_home") - col("degree") / ends * col("volume")) / ends
    )
    move_rule = Rule(
        partial(_choose_best_labels, ends),
        say=lambda own: own[:, :2],
        combine=Heard.tallied,
    )
    with Blocks(edges, state) as blocks:
        while (
            len(history) < 2 or history[-1][0] - history[-2][0] >= _MIN_MODULARITY_GAIN
        ):
            volumes = state.groupBy("label").agg(F.sum("degree").alias("volume"))
            skip_move = (hashed_uniform("page", lit(len(history))) < 0).alias("stays")
            nodes = salted_join(state.drop("volume"), volumes, "label")
            updated = blocks.step(
                move_rule, blocks.pack(nodes.select("page", *state_cols, skip_move))
            )
            next_state = materialize(
                blocks.unpack(updated, [*state_cols, "at_home"], "bigint")
            )
            history.append(
                (round(next_state.agg(modularity_expr).first()[0], 9), state)
            )
            state = next_state
    best_modularity, best_state = max(history, key=lambda entry: entry[0])
    return best_state.select("page", "label"), best_modularity - history[0][0]


def _choose_best_labels(ends: int, own: np.ndarray, heard: Heard, _: int) -> np.ndarray:
    """Return each node's best label and its edge weight to its previous community.

    Ties keep the current label.
    """
    (current, volumes, degrees, loop_weights, skip_move), (
        nodes,
        slots,
        weights,
        candidates,
    ) = (own.T, heard.tallied())
    labels, candidate_volumes = candidates[slots].T
    is_current = labels == current[nodes]
    expected_weights = (degrees / ends)[nodes] * (
        candidate_volumes - is_current * degrees[nodes]
    )
    gains = weights - is_current * loop_weights[nodes] - expected_weights
    best = _last_argmax_per_node(nodes, gains)
    chosen = np.where(
        (skip_move > 0) | (gains[is_current] >= gains[best]), current, labels[best]
    )
    return np.column_stack(
        [chosen, volumes, degrees, loop_weights, weights[is_current].astype(np.int64)]
    )
