"""Series-parallel reduction that preserves the minimum cut value between two leagues.

Links in series reduce to one link with their minimum capacity, and links in parallel to one with
their total capacity. Each round drops dead ends, contracts all chains by pointer jumping, and sums
the links with the same endpoints, which may expose further chains. Chains, bidirectional chains and
chains of diamonds of any length thus reduce to a single link in a few steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    least,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from linklex.graph.forest import climb, has_long_chain
from linklex.graph.structure import remove_incident_edges
from linklex.scratch import materialize

_ENDPOINT_COLUMNS = ["src", "dst"]


class ReducedFlowNetwork:
    """Series-parallel reduction of distinct ``src, dst, cnt`` links without self-links.

    The ``links`` attribute holds the reduced network in the same schema. The ``terminals`` are
    preserved. Each is a ``page`` with only outgoing or only incoming links.
    """

    def __init__(self, links: DataFrame, terminals: DataFrame):
        self._rounds: list[DataFrame] = []
        while True:
            dead_ends = _find_dead_ends(links, terminals)
            self.links = remove_incident_edges(links, src=dead_ends, dst=dead_ends)
            predecessors = _find_link_predecessors(self.links)
            # Always run the first round, as diamonds in series only become a chain after it.
            if self._rounds and not has_long_chain(predecessors, rooted=True):
                return
            self._rounds.append(_contract_chains(self.links, predecessors))
            links = materialize(
                self._rounds[-1]
                .groupBy(_ENDPOINT_COLUMNS)
                .agg(F.sum("link.cnt").alias("cnt"))
            )

    def narrowest_links(self, cut_links: DataFrame) -> DataFrame:
        """Map reduced ``cut_links`` to their original bottleneck links. Ties go to later links."""
        for chains in reversed(self._rounds):
            cut_links = materialize(
                chains.join(cut_links, _ENDPOINT_COLUMNS, "left_semi").select("link.*")
            )
        return cut_links.select(*_ENDPOINT_COLUMNS, "cnt")


def _summarize_neighbourhoods(links: DataFrame) -> DataFrame:
    """Return each ``page`` with its in- and out-degree, and up to two links in each direction."""
    endpoints = links.select(
        "*", posexplode(array(_ENDPOINT_COLUMNS)).alias("end", "page")
    )
    # Spark sorts all rows to aggregate structs, so aggregate scalars and build the structs after.
    aggregates, link_columns = [], {}
    for end_index, direction in enumerate(("out", "in")):
        page_column = _ENDPOINT_COLUMNS[end_index]
        neighbour_column = _ENDPOINT_COLUMNS[1 - end_index]
        neighbour = when(col("end") == end_index, col(neighbour_column))
        min_max_links = []
        aggregates.append(count(neighbour).alias(f"ways_{direction}"))
        for agg_fn, agg_by_fn in (F.min, min_by), (F.max, max_by):
            name = f"{agg_fn.__name__}_{direction}"
            aggregates += [
                agg_fn(neighbour).alias(name),
                agg_by_fn("cnt", neighbour).alias(f"{name}_cnt"),
            ]
            fields = {page_column: "page", neighbour_column: name, "cnt": f"{name}_cnt"}
            link = struct(
                *(
                    col(fields[field]).alias(field)
                    for field in (*_ENDPOINT_COLUMNS, "cnt")
                )
            )
            min_max_links.append(when(col(name).isNotNull(), link))
        link_columns[f"links_{direction}"] = array_distinct(array(*min_max_links))
    neighbour_count = size(
        array_distinct(array("min_in", "max_in", "min_out", "max_out"))
    )
    return (
        endpoints.groupBy("page")
        .agg(*aggregates)
        .withColumns({**link_columns, "sides": neighbour_count})
    )


def _find_dead_ends(links: DataFrame, terminals: DataFrame) -> DataFrame:
    """Return the non-terminal pages with no inlinks, no outlinks or only one neighbour."""
    is_dead_end = (least("ways_in", "ways_out") == 0) | (col("sides") == 1)
    dead_ends = _summarize_neighbourhoods(links).filter(is_dead_end).select("page")
    return materialize(dead_ends.join(terminals, "page", "left_anti"))


def _find_link_predecessors(links: DataFrame) -> DataFrame:
    """Pair each ``link`` out of a page with two neighbours with its only predecessor, ``before``.

    Their keys are stored in ``page`` and ``parent``, so ``climb`` can treat a chain as a tree.
    """
    is_chain_node = (greatest("ways_in", "ways_out") <= 2) & (col("sides") == 2)
    return materialize(
        _summarize_neighbourhoods(links)
        .filter(is_chain_node)
        .select(explode("links_in").alias("before"), "links_out")
        .select("before", explode("links_out").alias("link"))
        .filter(col("before.src") != col("link.dst"))
        .withColumns(
            {"page": _link_key(col("link")), "parent": _link_key(col("before"))}
        )
    )


def _contract_chains(links: DataFrame, predecessors: DataFrame) -> DataFrame:
    """Return ``src, dst`` and the bottleneck ``link`` of each chain, including single links."""
    bottleneck = _narrower(col("before"), col("link")).alias("link")
    segments = predecessors.select(
        "page", "parent", "before.src", "link.dst", bottleneck
    )
    chain_prefixes = climb(segments, src=lambda earlier, later: earlier, link=_narrower)
    chained_links = predecessors.select(inline(array("before", "link")))
    single_links = links.join(chained_links, _ENDPOINT_COLUMNS, "left_anti").select(
        *_ENDPOINT_COLUMNS, _link_struct().alias("link")
    )
    full_chains = chain_prefixes.join(
        predecessors.select(col("parent").alias("page")), "page", "left_anti"
    )
    contracted = single_links.union(full_chains.select(single_links.columns))
    return materialize(contracted.filter(col("src") != col("dst")))


def _narrower(earlier: Column, later: Column) -> Column:
    return when(earlier["cnt"] < later["cnt"], earlier).otherwise(later)


def _link_struct() -> Column:
    return struct(*_ENDPOINT_COLUMNS, "cnt")


def _link_key(link: Column) -> Column:
    return concat_ws(">", link["src"], link["dst"])
