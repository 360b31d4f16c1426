"""Directed traversals of the link graph with no depth limit."""

from __future__ import annotations

from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from linklex.graph.forest import climb
from linklex.graph.iteration import is_own, own_value, iterate_until_converged
from linklex.graph.structure import LinkGraph
from linklex.scratch import materialize


def click_distance(graph: LinkGraph, league: DataFrame) -> DataFrame:
    """Return every ``page`` with its click ``distance`` from a league and the ``nearest`` member.

    Ties are broken by the smallest member id. Both columns are null for a page that is unreachable
    from the league.
    """
    members = league.select("page", lit(0).cast("bigint"), "page", lit(True)).distinct()
    initial_state = graph.pages.join(
        members.toDF("page", "distance", "nearest", "changed"), "page", "left"
    )
    aggregates = [
        coalesce(own_value("distance"), F.min("distance") + 1).alias("distance"),
        coalesce(own_value("nearest"), F.min("nearest")).alias("nearest"),
        (own_value("distance").isNull() & F.min("distance").isNotNull()).alias(
            "changed"
        ),
    ]
    return iterate_until_converged(
        graph.simple_links,
        materialize(initial_state),
        absorb=lambda messages: messages.groupBy("page").agg(*aggregates),
    ).drop("changed")


def orphan_cascade(graph: LinkGraph) -> DataFrame:
    """Return the pages removed by repeatedly deleting orphans, each with its zero-based ``wave``.

    A page on a cycle, or reachable from one, is never removed. A self-link counts as a cycle.
    """
    by_target = graph.links.groupBy(col("dst").alias("page"))
    pages = graph.pages.join(by_target.agg(count("*").alias("inbound")), "page", "left")
    is_orphan = col("inbound").isNull()
    first_wave = when(is_orphan, lit(0).cast("bigint"))
    initial_state = pages.withColumns({"wave": first_wave, "changed": is_orphan})

    in_degree = own_value("inbound") - count_if(~is_own())
    is_new_orphan = (in_degree == 0) & own_value("wave").isNull()
    wave = when(is_new_orphan, F.max("wave") + 1).otherwise(own_value("wave"))
    aggregates = [
        in_degree.alias("inbound"),
        wave.alias("wave"),
        is_new_orphan.alias("changed"),
    ]
    final_state = iterate_until_converged(
        graph.simple_links,
        materialize(initial_state),
        absorb=lambda messages: messages.groupBy("page").agg(*aggregates),
    )
    return final_state.dropna(subset="wave").select("page", "wave")


def forwarding_chains(graph: LinkGraph) -> DataFrame:
    """Resolve each page with a single target to the end of its chain: ``page, destination, hops``.

    The destination is the first page on the chain that does not forward. Both columns are null
    if the chain leads into a cycle.
    """
    pointers = (
        graph.simple_links.groupBy(col("src").alias("page"))
        .agg(when(count("*") == 1, F.min("dst")).alias("parent"))
        .dropna()
    )
    resolved = climb(pointers.withColumn("hops", lit(1).cast("bigint")), hops=add)
    return resolved.select("page", col("root").alias("destination"), "hops")
