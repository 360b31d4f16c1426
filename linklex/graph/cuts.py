"""Minimum cut between two leagues, using push-relabel (Goldberg and Tarjan, JACM 1988).

All links out of the sources (``starts``) are saturated first. A page's *height* is a lower bound on
its distance to a sink (``goals``) in the residual graph. In each pulse, all pages push their excess
one level down and are then relabeled toward one above their lowest residual neighbour. Flow cannot
cross an empty level, so all pages above one are marked unreachable (the gap heuristic). At
convergence, the remaining pages form the sink side of the cut.

Series and parallel links are contracted first, so pulses run only on the reduced graph. The links
stay partitioned in blocks. Each pulse is one shuffle of the heights and the nonzero flows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from linklex.graph.blocks import (
    OWN,
    STEPS_PER_SAVE,
    Blocks,
    Layout,
    Parcels,
    in_any_block,
)
from linklex.graph.pipes import ReducedFlowNetwork
from linklex.graph.structure import LinkGraph, edge_endpoints, remove_incident_edges
from linklex.operators.skew import salted_join
from linklex.scratch import IterationCheckpointer, materialize, eager_shuffle_cleanup

# The height of a page that cannot reach a sink.
_UNREACHABLE_HEIGHT = 2**30

# An in-flight push opens a residual arc to the level above, which caps the increase per relabel.
_MAX_HEIGHT_INCREASE = 2

# Series-parallel reduction often leaves little work, so the first convergence check comes early.
_INITIAL_PULSES = 3


class _Preflow(NamedTuple):
    """A block's state: per-page heights and excess, and the ``arcs`` with nonzero ``flows``."""

    heights: np.ndarray
    excess: np.ndarray
    arcs: np.ndarray
    flows: np.ndarray
    is_stirring: bool


class _BlockMessage(NamedTuple):
    """Heights and pushes sent between blocks. Push endpoints index into ``Layout.wanted``."""

    levels: np.ndarray
    heights: np.ndarray
    pushers: np.ndarray
    takers: np.ndarray
    amounts: np.ndarray


def league_min_cut(graph: LinkGraph, starts: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the ``src, dst, cnt`` links of a minimum cut from ``starts`` to ``goals``.

    ``cnt`` is the link capacity. A page in both leagues counts as a goal. Ties are broken by taking
    the cut nearest to the goals, which leaves the most pages reachable from the starts. The result
    is empty if no path exists.
    """
    goals = graph.members(goals)
    starts = graph.members(starts.join(goals, "page", "left_anti"))
    links = graph.links.filter(col("src") != col("dst"))
    with eager_shuffle_cleanup(links.sparkSession):
        network = ReducedFlowNetwork(
            remove_incident_edges(links, src=goals, dst=starts), starts.union(goals)
        )
        sink_side = _find_sink_side(network.links, starts, goals)
        inbound_links = salted_join(
            network.links, sink_side.toDF("dst"), "dst", "left_semi"
        )
        return network.narrowest_links(
            remove_incident_edges(materialize(inbound_links), src=sink_side)
        )


def _find_sink_side(links: DataFrame, starts: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the pages that can reach a sink in the residual graph of a maximum preflow."""
    terminals = goals.withColumn("height", lit(0)).union(
        starts.withColumn("height", lit(_UNREACHABLE_HEIGHT))
    )
    pages = (
        edge_endpoints(links)
        .distinct()
        .join(terminals, "page", "left")
        .fillna({"height": 1})
    )
    pages = materialize(pages)
    checkpointer = IterationCheckpointer()
    with Blocks(materialize(_build_arcs(links)), pages, is_hub=lit(False)) as blocks:

        def run_pulses(num_pulses: int, state: DataFrame) -> DataFrame:
            for _ in range(num_pulses):
                state = blocks.exchange(state, _push_relabel_step)
            return checkpointer.save(state)

        state = run_pulses(
            _INITIAL_PULSES, blocks.exchange(blocks.pack(pages), _saturate_source_arcs)
        )
        while in_any_block(state, lambda preflow: preflow.is_stirring):
            state = run_pulses(STEPS_PER_SAVE, state)
        heights = blocks.merge(
            lambda preflow: preflow.heights[:, None], state.filter(f"sender = {OWN}")
        )
        final_heights = blocks.unpack(heights, ["height"], "bigint")
        return materialize(
            final_heights.filter(col("height") < _UNREACHABLE_HEIGHT).select("page")
        )


def _build_arcs(links: DataFrame) -> DataFrame:
    """Build edges that deliver neighbours' heights, weighted by capacity from ``dst`` to ``src``."""
    forward = struct("src", "dst", lit(0).alias("weight"))
    backward = struct(
        col("dst").alias("src"), col("src").alias("dst"), col("cnt").alias("weight")
    )
    arcs = links.select(inline(array(forward, backward)))
    return arcs.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _saturate_source_arcs(layout: Layout, got: Parcels) -> Parcels:
    heights = got[OWN][:, 0].astype(np.int32)
    arcs = np.flatnonzero(
        (heights[layout.receivers] == _UNREACHABLE_HEIGHT) & (layout.weights > 0)
    )
    flows = layout.weights[arcs].astype(np.int64)
    preflow = _Preflow(heights, np.zeros(len(heights), np.int64), arcs, flows, True)
    return _build_messages(layout, preflow, arcs, flows)


def _push_relabel_step(layout: Layout, got: Parcels) -> Parcels:
    """Run one pulse: apply incoming pushes and the gap heuristic, then push and relabel."""
    preflow = got.pop(OWN)
    excess, flows = _take_in(layout, preflow, got)
    levels = np.unique(np.concatenate([message.levels for message in got.values()]))
    gap = np.count_nonzero(levels == np.arange(len(levels)))
    slot_heights = np.concatenate(
        [message.levels[message.heights] for message in got.values()]
    )
    heights, slot_heights = (
        np.where(h < gap, h, _UNREACHABLE_HEIGHT)
        for h in (preflow.heights, slot_heights)
    )

    residual = layout.weights.astype(np.int64) - flows
    arcs = np.flatnonzero(
        (residual > 0) & (heights < _UNREACHABLE_HEIGHT)[layout.receivers]
    )
    pages = layout.receivers[arcs]
    neighbour_heights = slot_heights[layout.slots[arcs]]
    admissible_arcs = arcs[
        (excess > 0)[pages] & (heights[pages] == neighbour_heights + 1)
    ]
    pushed_arcs, amounts = _distribute_excess(
        admissible_arcs, layout.receivers, residual, excess
    )
    flows[pushed_arcs] += amounts
    residual[pushed_arcs] -= amounts
    np.subtract.at(excess, layout.receivers[pushed_arcs], amounts)

    new_heights = np.where(
        heights == 0, 0, np.minimum(heights + _MAX_HEIGHT_INCREASE, _UNREACHABLE_HEIGHT)
    )
    has_capacity = residual[arcs] > 0
    np.minimum.at(new_heights, pages[has_capacity], neighbour_heights[has_capacity] + 1)
    flow_arcs = np.flatnonzero(flows)
    has_changed = len(pushed_arcs) > 0 or (new_heights != preflow.heights).any()
    preflow = _Preflow(new_heights, excess, flow_arcs, flows[flow_arcs], has_changed)
    return _build_messages(layout, preflow, pushed_arcs, amounts)


def _take_in(
    layout: Layout, preflow: _Preflow, got: Parcels
) -> tuple[np.ndarray, np.ndarray]:
    """Apply incoming pushes and return the updated excess and flows.

    Each push is recorded as negative flow on the reverse arc, giving that arc residual capacity.
    """
    pages = np.concatenate(
        [layout.wanted[block][message.takers] for block, message in got.items()]
    )
    slots = np.concatenate(
        [layout.first_slots[block] + got[block].pushers for block in got]
    )
    amounts = np.concatenate([message.amounts for message in got.values()])
    excess = preflow.excess.copy()
    flows = np.zeros(len(layout.slots), np.int64)
    np.add.at(excess, pages, amounts)
    flows[preflow.arcs] = preflow.flows
    arc_keys = layout.slots.astype(np.int64) * len(excess) + layout.receivers
    flows[np.searchsorted(arc_keys, slots * len(excess) + pages)] -= amounts
    return excess, flows


def _distribute_excess(
    arcs: np.ndarray, arc_pages: np.ndarray, residual: np.ndarray, excess: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily assign each page's excess to its ``arcs``. Return the arcs used and the amounts."""
    # Permute the arcs, since in id order all pages would push to the same few neighbours.
    arcs = np.random.default_rng(0).permutation(arcs)
    arcs = arcs[np.argsort(arc_pages[arcs], kind="stable")]
    pages = arc_pages[arcs]
    prefix_sums = np.cumsum(residual[arcs]) - residual[arcs]
    allocated = prefix_sums - prefix_sums[np.searchsorted(pages, pages)]
    amounts = np.minimum(residual[arcs], excess[pages] - allocated)
    return arcs[amounts > 0], amounts[amounts > 0]


def _build_messages(
    layout: Layout, preflow: _Preflow, pushed_arcs: np.ndarray, amounts: np.ndarray
) -> Parcels:
    """Build each block's message. Heights are dictionary-encoded, so they usually fit in a byte."""
    levels, height_codes = np.unique(preflow.heights, return_inverse=True)
    height_codes = height_codes.astype(np.min_scalar_type(len(levels)))
    order = np.argsort(pushed_arcs)
    pushed_arcs = pushed_arcs[order]
    amounts = amounts[order]
    offsets = np.searchsorted(layout.slots[pushed_arcs], layout.first_slots)
    messages = {OWN: preflow}
    for block, requested_pages in enumerate(layout.wanted):
        block_slice = slice(*offsets[block : block + 2])
        senders = np.searchsorted(
            requested_pages, layout.receivers[pushed_arcs[block_slice]]
        )
        recipients = layout.slots[pushed_arcs[block_slice]] - layout.first_slots[block]
        messages[block] = _BlockMessage(
            levels,
            height_codes[requested_pages],
            senders,
            recipients,
            amounts[block_slice],
        )
    return messages
