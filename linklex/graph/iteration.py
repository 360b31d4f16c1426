"""Iterative message passing along the edges of a graph.

A step is one join of the per-page state with the edges, and one aggregation by the receiving page.
A page retains its state by sending it along a self-loop. The state thus appears only once per step,
and several steps can share one plan before a checkpoint truncates the lineage. Once few pages are
still changing, steps send, shuffle and write only that frontier and the pages it reaches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from linklex.graph.structure import add_self_loops
from linklex.operators.skew import SALT_COLUMN, SaltingPlan
from linklex.scratch import IterationCheckpointer, materialize
from linklex.sizing import choose_partition_count

# Steps between checkpoints. The interval is shorter where each one also checks for convergence.
STEPS_PER_SAVE = 7
STEPS_PER_CHECK = 4

# Process only the frontier when at most this fraction of the pages has changed. That takes more
# jobs per step, so it pays off only in graphs with at least FRONTIER_GRAPH_PAGES pages.
FRONTIER_SHARE = 0.01
FRONTIER_GRAPH_PAGES = 100_000

# Maximum number of BFS levels expanded one at a time. Path counts at this depth fit in a double.
WIDE_LEVELS = 16

Step = Callable[[DataFrame], DataFrame]


class PartitionedEdges:
    """Context manager that caches edges partitioned and sorted by ``src``.

    A step then shuffles only per-page values, never the edges. The edges of a hot source are salted
    over many partitions. ``edges`` should come from materialized tables, since a cached partition
    that is lost with its executor is recomputed from them.
    """

    def __init__(self, edges: DataFrame):
        self._salting = SaltingPlan(edges, "src")
        self._keys = self._salting.join_columns
        self._partitions = choose_partition_count(edges)
        self._edges = self._laid_out(self._salting.deal(edges)).sortWithinPartitions(
            *self._keys
        )

    def __enter__(self) -> PartitionedEdges:
        # Spark's planner uses a cache's partitioning and ordering only once the cache is populated.
        self._edges.persist().count()
        return self

    def __exit__(self, *exc_info) -> None:
        self._edges.unpersist()

    def send(self, state: DataFrame) -> DataFrame:
        """Send each ``page``'s row along its outgoing edges.

        In the result, ``page`` is the receiver and ``src`` the sender. It has the other columns of
        both the state and the edges.
        """
        outgoing = self._laid_out(
            self._salting.copy(state.withColumnRenamed("page", "src"))
        )
        messages = self._edges.hint("merge").join(outgoing, self._keys)
        return messages.drop(SALT_COLUMN).withColumnRenamed("dst", "page")

    def send_from_few(self, senders: DataFrame, first: int, last: int) -> DataFrame:
        """Like ``send``, but for a small materialized set of senders, and skipping self-loops.

        Sender ids must lie between ``first`` and ``last``. Cached edges outside that range are
        pruned, and Spark broadcasts the senders if they are small enough.
        """
        outgoing = self._salting.copy(senders.withColumnRenamed("page", "src"))
        edges = self._edges.filter(
            col("src").between(first, last) & (col("src") != col("dst"))
        )
        return (
            edges.join(outgoing, self._keys)
            .drop(SALT_COLUMN)
            .withColumnRenamed("dst", "page")
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self._partitions, *self._keys)


def is_own() -> Column:
    """Return whether a row from ``PartitionedEdges.send`` is the page's self-loop message."""
    return col("src") == col("page")


def own_value(column: str) -> Column:
    """Return an aggregate that selects ``column`` from the page's self-loop message."""
    return F.max(when(is_own(), col(column)))


def iterate(
    step: Step, state: DataFrame, times: int, after_save: Step = lambda state: state
) -> DataFrame:
    """Apply ``step`` a fixed number of times and return the checkpointed final state."""
    checkpointer = IterationCheckpointer()
    for remaining in reversed(range(times)):
        state = step(state)
        if remaining % STEPS_PER_SAVE == 0:
            state = after_save(checkpointer.save(state))
    return state


def expand_wide_bfs_levels(
    edges: DataFrame, start: DataFrame, pages: DataFrame, aggregate: Column
) -> list[DataFrame]:
    """Return the first levels of a breadth-first search, while the frontier is growing or large.

    Each level has the columns of ``start``: a ``page``, and a value that ``aggregate`` computes
    from the previous level. Each edge carries at most one message. On a well-linked site this
    covers most ``pages``, so a more expensive algorithm can resume from the last level using only
    the edges into unvisited pages.
    """
    levels = [start]
    page_count = pages.count()
    previous_size = 0
    if page_count < FRONTIER_GRAPH_PAGES or start.isEmpty():
        return levels
    with PartitionedEdges(edges) as partitioned_edges:
        while len(levels) < WIDE_LEVELS:
            neighbours = (
                partitioned_edges.send(levels[-1])
                .groupBy("page")
                .agg(aggregate)
                .toDF(*start.columns)
            )
            visited = reduce(DataFrame.union, levels)
            levels.append(materialize(neighbours.join(visited, "page", "left_anti")))
            size = levels[-1].count()
            if size == 0 or size < min(previous_size, FRONTIER_SHARE * page_count):
                break
            previous_size = size
    return levels


def iterate_until_converged(
    edges: DataFrame, state: DataFrame, absorb: Step, *, shortcut: Step | None = None
) -> DataFrame:
    """Send messages from ``changed`` pages until no page changes, with no iteration limit.

    ``absorb`` aggregates each page's incoming messages, including its own, into the next state. An
    optional ``shortcut`` may advance each checkpointed state in any way. It is expected to remove
    the long tail of steps, so frontier-only iteration is disabled when one is given.
    """
    checkpointer = IterationCheckpointer()
    with PartitionedEdges(add_self_loops(edges, state)) as partitioned_edges:
        stats = _StateStats.of(state)
        can_use_frontier = shortcut is None and stats.rows >= FRONTIER_GRAPH_PAGES
        while stats.changed:
            if can_use_frontier and stats.changed <= FRONTIER_SHARE * stats.rows:
                state = _iterate_frontier(partitioned_edges, state, absorb, stats)
            else:
                for _ in range(STEPS_PER_CHECK):
                    state = absorb(
                        partitioned_edges.send(state).filter(is_own() | col("changed"))
                    )
            state = checkpointer.save(state)
            stats = _StateStats.of(state)
            if shortcut is not None and stats.changed:
                state = shortcut(state)
    return state


class _StateStats(NamedTuple):
    """A state's row count, changed row count, and minimum and maximum changed page id."""

    rows: int
    changed: int
    first: int
    last: int

    @classmethod
    def of(cls, state: DataFrame) -> _StateStats:
        changed_page = when(col("changed"), col("page"))
        aggregates = (
            count("*"),
            count(changed_page),
            F.min(changed_page),
            F.max(changed_page),
        )
        return cls(*state.agg(*aggregates).first())


def _iterate_frontier(
    partitioned_edges: PartitionedEdges,
    base_state: DataFrame,
    absorb: Step,
    stats: _StateStats,
) -> DataFrame:
    """Iterate over only the pages the frontier reaches, then upsert them into ``base_state``.

    Stops when the frontier is empty or grows too large, or when rewriting the updated pages has
    cost as much as rewriting the full state.
    """
    message_checkpointer = IterationCheckpointer()
    delta_checkpointer = IterationCheckpointer()
    delta = base_state.filter("changed")
    page_count = stats.rows
    rows_written = 0
    while (
        0 < stats.changed <= FRONTIER_SHARE * page_count and rows_written < page_count
    ):
        # Spark can avoid shuffling the base state only if it knows the size of the messages.
        messages = message_checkpointer.save(
            partitioned_edges.send_from_few(
                delta.filter("changed"), stats.first, stats.last
            )
        )
        receivers = base_state.join(
            messages.select("page").distinct(), "page", "left_semi"
        )
        self_messages = delta.unionByName(receivers.join(delta, "page", "left_anti"))
        self_messages = self_messages.withColumn("src", col("page"))
        messages = messages.unionByName(self_messages, allowMissingColumns=True)
        delta = delta_checkpointer.save(absorb(messages))
        stats = _StateStats.of(delta)
        rows_written += stats.rows
    return base_state.join(delta, "page", "left_anti").unionByName(delta)
