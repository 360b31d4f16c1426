"""Link-based importance scores: PageRank and HITS (hubs and authorities)."""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from linklex.graph.blocks import Blocks, Heard, Rule
from linklex.graph.iteration import iterate
from linklex.graph.structure import LinkGraph, reverse_edges
from linklex.scratch import materialize

DAMPING = 0.85
PAGE_RANK_ITERATIONS = 20
HITS_ITERATIONS = 10


def page_rank(
    graph: LinkGraph,
    league: DataFrame | None = None,
    iterations: int = PAGE_RANK_ITERATIONS,
) -> DataFrame:
    """Return every ``page`` with its PageRank ``score``; the scores sum to 1.

    The random surfer follows any listed link, so duplicate links weigh more. With probability 0.15,
    or always on a dangling page, the surfer teleports to a random page. Given a ``league``, only
    its members are teleport targets, and the result is empty if none of them is in the graph.

    Each iteration sends one score per page. Each block also sends its total dangling rank to all
    other blocks, so no global aggregation is needed between steps.
    """
    pages = graph.out_links.withColumn("is_start", lit(1.0))
    if league is not None:
        members = league.select("page", lit(1.0).alias("is_start")).distinct()
        pages = graph.out_links.join(members, "page", "left").fillna({"is_start": 0.0})
    pages = materialize(pages)
    teleport_pages = pages.filter(col("is_start") > 0)
    teleport_count = teleport_pages.count()
    if teleport_count == 0:
        return teleport_pages.select("page", lit(0.0).alias("score"))
    teleport_prob = col("is_start") / teleport_count
    initial_state = pages.select(
        "page", teleport_prob.alias("score"), teleport_prob.alias("base"), "out_links"
    )
    update_rule = Rule(_update_ranks, say=_rank_per_link, part=_dangling_rank)
    with Blocks(graph.links.withColumnRenamed("cnt", "weight"), pages) as blocks:
        return blocks.unpack(
            blocks.run([update_rule] * iterations, blocks.pack(initial_state)),
            ["score"],
        )


def hubs_and_authorities(
    graph: LinkGraph, iterations: int = HITS_ITERATIONS
) -> DataFrame:
    """Return every ``page`` with its HITS ``hub`` and ``authority`` scores (Kleinberg, JACM 1999).

    An authority is linked from good hubs, and a hub links to good authorities. Each score column
    sums to 1, unless there is no link between two different pages.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be positive, got {iterations}")
    links = graph.simple_links.withColumn("weight", lit(1.0))
    # Scaling commutes with summation, so each step normalizes its incoming sums to avoid overflow.
    sum_rule = Rule(
        lambda own, heard, total: heard.sums(len(own)) / (total or 1.0), part=np.sum
    )
    with Blocks(links, graph.pages) as forward, Blocks(
        reverse_edges(links), graph.pages
    ) as backward:
        directions = cycle([forward, backward])
        authorities = iterate(
            lambda scores: next(directions).step(sum_rule, scores),
            forward.pack(graph.pages.withColumn("score", lit(1.0))),
            times=2 * iterations - 1,
        )
        hubs = backward.step(sum_rule, authorities)
        combined = forward.merge(lambda *scores: np.hstack(scores), hubs, authorities)
        scores = materialize(forward.unpack(combined, ["hub", "authority"]))
    totals = scores.agg(
        F.sum("hub").alias("hub"), F.sum("authority").alias("authority")
    ).first()
    return scores.withColumns(
        {name: col(name) / (total or 1.0) for name, total in totals.asDict().items()}
    )


def _rank_per_link(own: np.ndarray) -> np.ndarray:
    score, _, out_links = own.T
    return (score / np.maximum(out_links, 1))[:, None]


def _dangling_rank(own: np.ndarray) -> float:
    score, _, out_links = own.T
    return score[out_links == 0].sum()


def _update_ranks(own: np.ndarray, heard: Heard, stranded: float) -> np.ndarray:
    _, teleport_prob, out_links = own.T
    incoming_rank = heard.sums(len(own))[:, 0] + stranded * teleport_prob
    return np.column_stack(
        [
            (1 - DAMPING) * teleport_prob + DAMPING * incoming_rank,
            teleport_prob,
            out_links,
        ]
    )
