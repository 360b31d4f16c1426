"""Connected components by distributed union-find, without collecting all edges in one place.

In each iteration, every task contracts its edges into stars, and each node is then pointed at its
grandparent (pointer jumping). Edges always point to a smaller id, and path lengths halve in each
iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from linklex.llm.workers import Batches, map_batches
from linklex.operators.skew import salted_join
from linklex.scratch import IterationCheckpointer, materialize

# Approximate maximum number of edges that a task merges at once.
EDGES_PER_MERGE = 500_000


def components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, component`` for each id in a two-column edge list.

    Each component is labelled with its smallest id. Self-loops and edges with a null endpoint are
    ignored.
    """
    endpoints = [col(name).cast("bigint") for name in edge_list.columns]
    edges = edge_list.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    edges = materialize(edges.filter(col("node") != col("parent")))
    # Larger partitions allow more local merging, so coalesce up to the per-task edge limit.
    edges = edges.coalesce(1 + edges.count() // EDGES_PER_MERGE)
    forest_checkpointer = IterationCheckpointer()
    summary_checkpointer = IterationCheckpointer()
    while True:
        # Co-locate each node's edges. Contracting first leaves few edges even for high-degree nodes.
        forest = forest_checkpointer.save(
            _contract_to_stars(_contract_to_stars(edges).repartition("node"))
        )
        nodes = summary_checkpointer.save(_summarize_nodes(forest))
        if nodes.filter("unsettled").isEmpty():
            return nodes.select(
                "node", coalesce("least_parent", "node").alias("component")
            )
        grandparents = nodes.filter(col("is_parent") & col("least_parent").isNotNull())
        grandparents = grandparents.select(col("node").alias("parent"), "least_parent")
        edges = salted_join(forest, grandparents, "parent", "left").select(
            "node", coalesce("least_parent", "parent").alias("parent")
        )


def find_component_roots(
    src_ids: np.ndarray, dst_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on edge arrays. Return each non-root id and its component's smallest id."""
    ids, indices = np.unique(np.concatenate([src_ids, dst_ids]), return_inverse=True)
    left = indices[: len(src_ids)]
    right = indices[len(src_ids) :]
    roots = np.arange(len(ids))
    while (roots_differ := left != right).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        left, right = roots[left], roots[right]
    is_non_root = roots != np.arange(len(ids))
    return ids[is_non_root], ids[roots[is_non_root]]


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    def contract_partition(batches: Batches) -> Batches:
        for chunk in _chunk_edges(batches):
            stars = find_component_roots(
                chunk["node"].to_numpy(), chunk["parent"].to_numpy()
            )
            yield pa.record_batch(list(stars), ["node", "parent"])

    return map_batches(edges, contract_partition, "node bigint, parent bigint")


def _chunk_edges(batches: Batches) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_rows := n_rows + len(batch)) >= EDGES_PER_MERGE:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _summarize_nodes(forest: DataFrame) -> DataFrame:
    """Compute each node's smallest parent (``least_parent``) and convergence status.

    A node is ``unsettled`` if it has multiple distinct parents, or both a parent and a child.
    """
    as_child = struct("node", "parent")
    as_parent = struct(
        col("parent").alias("node"), lit(None).cast("bigint").alias("parent")
    )
    is_parent = bool_or(col("parent").isNull())
    not_converged = (F.min("parent") != F.max("parent")) | (
        is_parent & (count("parent") > 0)
    )
    return (
        forest.select(inline(array(as_child, as_parent)))
        .groupBy("node")
        .agg(
            F.min("parent").alias("least_parent"),
            is_parent.alias("is_parent"),
            not_converged.alias("unsettled"),
        )
    )
