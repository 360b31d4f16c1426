"""K-core decomposition: how deep each page sits in the densely linked centre of a site.

The k-core is the subgraph left after repeatedly removing every page with fewer than k neighbours.
Peeling for each k in turn would take too many iterations, so all k are computed at once. Each page
stores an upper bound on its core number, initialized to its degree, and repeatedly lowers it to the
largest k such that k neighbours have a bound of at least k. At convergence, all bounds are exact
(Montresor, De Pellegrini and Miorandi, 2013). This bound is the only state a page needs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from linklex.graph.blocks import STEPS_PER_SAVE, Blocks, Heard, Rule, in_any_block
from linklex.graph.structure import LinkGraph
from linklex.scratch import IterationCheckpointer


def core_numbers(graph: LinkGraph) -> DataFrame:
    """Return each ``page`` with its exact ``core``: the largest k for which it is in the k-core.

    Direction, duplicate links and self-loops are ignored. Isolated pages have core number 0.
    """
    tighten_rule = Rule(
        _tighten_core_bounds, say=lambda own: own[:, 0], combine=Heard.tallied
    )
    degree_rule = tighten_rule._replace(update=_count_neighbours)
    rules = [tighten_rule] * STEPS_PER_SAVE
    checkpointer = IterationCheckpointer()
    with Blocks(graph.neighbours.withColumn("weight", lit(1)), graph.pages) as blocks:
        initial = blocks.pack(graph.pages.withColumn("core", lit(0)))
        state = blocks.run([degree_rule, *rules[1:]], initial, checkpointer)
        while in_any_block(state, lambda own: own[:, 1].any()):
            state = blocks.run(rules, state, checkpointer)
    return blocks.unpack(state, ["core"], "bigint")


def _count_neighbours(own: np.ndarray, heard: Heard, _: int) -> np.ndarray:
    return _pack_state(
        np.bincount(heard.receivers, heard.weights, len(own)), np.ones(len(own))
    )


def _tighten_core_bounds(own: np.ndarray, heard: Heard, _: int) -> np.ndarray:
    bounds, (receivers, slots, weights, values) = own[:, 0], heard
    support = np.bincount(
        receivers, weights * (values[slots] >= bounds[receivers]), len(own)
    )
    needs_update = support < bounds
    edges = np.flatnonzero(needs_update[receivers])
    negated_bounds = -values[slots[edges]].astype(np.int64)
    tally = Heard(
        receivers[edges], np.arange(len(edges)), weights[edges], negated_bounds
    ).tallied()
    cumulative = np.cumsum(tally.weights)
    count_at_least = (
        cumulative
        - (cumulative - tally.weights)[
            np.searchsorted(tally.receivers, tally.receivers)
        ]
    )
    new_bounds = np.where(needs_update, 0.0, bounds)
    np.maximum.at(
        new_bounds,
        tally.receivers,
        np.minimum(count_at_least, -tally.values[tally.slots]),
    )
    return _pack_state(new_bounds, needs_update)


def _pack_state(bounds: np.ndarray, changed: np.ndarray) -> np.ndarray:
    """Pack the state into the smallest dtype to cut message size; most bounds soon fit a byte."""
    return np.column_stack([bounds, changed]).astype(
        np.min_scalar_type(int(bounds.max()))
    )
