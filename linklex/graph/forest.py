"""Pointer jumping over forests stored as ``page, parent`` rows.

A tree of depth d takes about log4(d) steps, so a chain of a million pages takes ten. A root is a
page without a row. Graph analyses use this to *contract* pages with a single incoming edge into
their parents, so that their iterative steps run only on the remaining pages.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    struct,
    when,
)

from linklex.operators.skew import SaltingPlan, salted_multi_join
from linklex.scratch import IterationCheckpointer, materialize

# Number of pointers composed per step. A higher value would save writes but add shuffles.
JUMP = 4

# Contraction takes about as many jobs as traversing a chain of this length. Must be a power of two.
LONG_CHAIN = 16

# Combines the value of a path segment with the value of the segment that follows it.
Extend = Callable[[Column, Column], Column]


def climb(parents: DataFrame, **extend: Extend) -> DataFrame:
    """Add each page's ``root`` and aggregate the named columns along the path from root to page.

    Other columns are preserved. Once a step resolves no new roots, the remaining pages lead into
    cycles. Their root and their named columns are null.
    """
    checkpointer = IterationCheckpointer()
    ancestor = col("above")
    is_active = ~col("ended")
    updates = {
        name: when(ancestor.isNull(), col(name)).otherwise(
            combine(ancestor[name], col(name))
        )
        for name, combine in extend.items()
    }
    updates["root"] = coalesce(ancestor["root"], "root")
    updates["ended"] = coalesce(ancestor["ended"], lit(True))
    pointer = when(is_active, col("root"))
    initial_state = parents.withColumns({"root": col("parent"), "ended": lit(False)})
    (state, active_count), previous_count = (
        checkpointer.save_and_count(initial_state, is_active),
        None,
    )
    while active_count not in (0, previous_count):
        jumped = _pointer_jump(
            state.filter(is_active), pointer, state.select("page", *updates), updates
        )
        next_state = state.filter("ended").unionByName(jumped)
        previous_count = active_count
        state, active_count = checkpointer.save_and_count(next_state, is_active)
    result_columns = {name: when(col("ended"), col(name)) for name in ("root", *extend)}
    return state.withColumns(result_columns).drop("ended")


def subtree_sums(parents: DataFrame, amounts: DataFrame) -> DataFrame:
    """Sum ``page, amount`` rows over each page's subtree. Sums on a cycle are undefined."""
    checkpointer = IterationCheckpointer()
    pointer = col("parent")

    def merge_and_checkpoint(
        left: DataFrame, right: DataFrame
    ) -> tuple[DataFrame, int]:
        rows = left.unionByName(right, allowMissingColumns=True)
        aggregates = F.max("parent").alias("parent"), F.sum("amount").alias("amount")
        return checkpointer.save_and_count(
            rows.groupBy("page").agg(*aggregates), pointer.isNotNull()
        )

    updates = {"parent": col("above.parent"), "passed": array_append("passed", pointer)}
    state, active_count = merge_and_checkpoint(
        parents.select("page", "parent"), amounts.select("page", "amount")
    )
    previous_count = None
    # After k steps, a page has summed JUMP**k levels of its subtree, and points as many levels up.
    while active_count not in (0, previous_count):
        active = state.filter(pointer.isNotNull()).withColumn("passed", array("page"))
        contributions = (
            _pointer_jump(active, pointer, active.select("page", "parent"), updates)
            .select(posexplode("passed").alias("hops", "page"), "parent", "amount")
            .select("page", when(col("hops") == 0, pointer).alias("parent"), "amount")
            .dropna(subset="page")
        )
        previous_count = active_count
        state, active_count = merge_and_checkpoint(
            state.filter(pointer.isNull()), contributions
        )
    return state.select("page", "amount")


def _pointer_jump(
    rows: DataFrame, pointer: Column, pages: DataFrame, updates: dict[str, Column]
) -> DataFrame:
    """Repeatedly apply ``updates`` to ``rows``, with the pointer's target joined as ``above``."""
    # Null pointers would all land in one task, so those rows use their own page as the join key.
    join_key = coalesce(pointer, "page")
    ancestor = when(pointer.isNotNull(), col("above"))
    lookup = pages.select("page", struct(*pages.drop("page").columns)).toDF(
        "target", "above"
    )
    salting = SaltingPlan(rows.withColumn("target", join_key), "target")
    # Both sides come straight from a shuffle, so Spark can split keys that become skewed later on.
    for _ in range(JUMP - 1):
        joined = salting.join(rows.withColumn("target", join_key), lookup, "left")
        rows = (
            joined.withColumn("above", ancestor)
            .withColumns(updates)
            .drop("target", "above")
        )
    return rows


def find_single_parent_edges(edges: DataFrame) -> DataFrame:
    """Return the edges into pages with in-degree 1 as materialized ``page, parent`` rows."""
    aggregates = (F.min(name).alias(name) for name in edges.columns if name != "dst")
    in_degrees = edges.groupBy("dst").agg(count("*").alias("ways"), *aggregates)
    single_parent = in_degrees.filter(col("ways") == 1).drop("ways")
    return materialize(
        single_parent.withColumnsRenamed({"dst": "page", "src": "parent"})
    )


def has_long_chain(parents: DataFrame, *, rooted: bool = False) -> bool:
    """Return whether a chain of ``LONG_CHAIN`` pointers exists, so that contraction saves steps.

    A cycle of any length counts as such a chain, unless ``rooted`` is set.
    """
    pointers = parents.select("page", "parent")
    for _ in range(LONG_CHAIN.bit_length() - 1):
        doubled = pointers.join(pointers.toDF("parent", "further"), "parent")
        pointers = doubled.select("page", col("further").alias("parent"))
    if rooted:
        pointers = pointers.join(
            parents.select("page").toDF("parent"), "parent", "left_anti"
        )
    return not pointers.isEmpty()


class TreeContraction(NamedTuple):
    """A graph of ``src, dst, weight`` edges with some pages contracted into their tree roots.

    ``trees`` holds each contracted ``page`` with its ``parent``, its ``root`` and the ``weight`` of
    the path from the root. ``exits`` holds the edges into the remaining pages. Each starts at a
    root, carries the weight of the full path from there, and keeps the original edge in ``link``.
    Parallel edges are possible.
    """

    trees: DataFrame
    exits: DataFrame

    @classmethod
    def of(
        cls, edges: DataFrame, parents: DataFrame, extend: Extend
    ) -> TreeContraction:
        """Contract ``parents``, which are rows from ``find_single_parent_edges``.

        A cycle with no incoming edges produces no exits.
        """
        trees = climb(parents, weight=extend)
        lookups = {
            "dst": trees.select("page", lit(True)).toDF("dst", "is_folded"),
            "src": trees.select("page", struct("root", "weight")).toDF("src", "above"),
        }
        root_path = col("above")
        weight = col("weight")
        exits = salted_multi_join(edges, lookups, "left").filter(
            col("is_folded").isNull()
        )
        exits = exits.select(
            when(root_path.isNull(), col("src"))
            .otherwise(root_path["root"])
            .alias("src"),
            "dst",
            when(root_path.isNull(), weight)
            .otherwise(extend(root_path.weight, weight))
            .alias("weight"),
            struct("src", "weight").alias("link"),
        )
        return cls(trees, exits.filter(col("src") != col("dst")))
