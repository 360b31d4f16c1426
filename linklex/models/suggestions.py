"""Link prediction: suggest the links that a page is missing.

A page is likely to link to targets that are popular in its community or, failing that, site-wide.
All pages in a community therefore share one ranking of targets, and a page's suggestions are the
top entries that it does not link to yet. The search is exact: a page with d targets finds its n
suggestions within the top d + n + 1 entries. For most pages these fall in the head of the ranking,
which is searched as an array in a single row. Only high-degree pages are joined entry by entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    zeroifnull,
)

from linklex.graph.communities import close_circles
from linklex.graph.structure import LinkGraph
from linklex.operators.ranking import (
    DEFAULT_TOP_N,
    number_rows,
    validate_top_n,
    top_per_group,
)
from linklex.operators.skew import salted_join
from linklex.scratch import materialize
from linklex.sizing import choose_partition_count

# Weight of the site-wide popularity prior, as a pseudocount of links per community.
SITE_WIDE_LINKS = 200

# Number of top-ranked entries collected into a single row.
CHART_HEAD = 256

_SLOTS_PER_ROW = 4_096


class LinkSuggester:
    """Suggest the top ``n`` links for every source in a graph, as ``src, place, dst`` rows."""

    def __init__(self, graph: LinkGraph, n: int = DEFAULT_TOP_N):
        validate_top_n(n)
        self._graph = graph
        self._n = n
        sources = materialize(graph.sources)
        is_high_degree = col("targets") + n >= CHART_HEAD
        self._busy = materialize(sources.filter(is_high_degree))
        links = graph.links.select("src", "dst")
        self._busy_links = materialize(
            salted_join(links, self._busy, "src", "left_semi")
        )
        low_degree_links = salted_join(
            links, self._busy, "src", "left_anti"
        ).repartition("src")
        adjacency = low_degree_links.groupBy("src").agg(
            collect_list("dst").alias("linked")
        )
        self._ordinary = materialize(
            sources.filter(~is_high_degree).join(adjacency, "src", "left")
        )
        self._slots = materialize(self._chart_slots())
        self._site_chart = materialize(self._rank_site_wide())

    def by_popularity(self) -> DataFrame:
        """Suggest the pages with the most distinct sources (the baseline). Larger ids win ties."""
        high_degree_suggestions = self._best_eligible(self._site_wide_offers())
        return self._from_heads(self._ordinary).union(high_degree_suggestions)

    def by_community(self) -> DataFrame:
        """Suggest the pages that the source's community links to most."""
        membership = close_circles(self._graph).select(
            col("page").alias("src"), "community"
        )
        links = salted_join(self._graph.simple_links, membership, "src")
        link_counts = materialize(
            links.groupBy("community", "dst").agg(count("*").alias("votes"))
        )
        scores = salted_join(link_counts, self._site_chart.drop("pos"), "dst").select(
            "community", "dst", (col("votes") + col("score")).alias("score")
        )
        rankings = number_rows(
            scores, "pos", [desc("score"), desc("dst")], ["community"]
        )
        rankings = materialize(rankings)
        heads = (
            rankings.filter(col("pos") < CHART_HEAD)
            .groupBy("community")
            .agg(_collect_ranked_candidates("own_head"))
        )
        low_degree_sources = materialize(self._ordinary.join(membership, "src"))
        low_degree_suggestions = self._from_heads(
            salted_join(low_degree_sources, heads, "community", "left"), "own_head"
        )
        community_candidates = salted_join(self._slots, membership, "src").join(
            rankings, ["community", "pos"]
        )
        candidates = community_candidates.select("src", "dst", "score").unionByName(
            self._site_wide_offers()
        )
        candidates = candidates.groupBy("src", "dst").agg(F.max("score").alias("score"))
        return low_degree_suggestions.union(self._best_eligible(candidates))

    def _from_heads(self, sources: DataFrame, *head_cols: str) -> DataFrame:
        """Select suggestions from the site-wide ranking's head and the arrays in ``head_cols``."""
        site_head = self._site_chart.filter(col("pos") < CHART_HEAD).agg(
            _collect_ranked_candidates("site_head")
        )
        search_depth = (col("targets") + self._n + 1).cast("int")
        candidates = [
            coalesce(F.slice(head, 1, search_depth), array())
            for head in ("site_head", *head_cols)
        ]
        excluded = array_append(coalesce("linked", array()), col("src"))
        eligible = array_except(
            sort_array(concat(*candidates), asc=False)["dst"], excluded
        )
        return (
            sources.withColumn("site_head", site_head.scalar())
            .select(
                "src", posexplode(F.slice(eligible, 1, self._n)).alias("pos", "dst")
            )
            .select("src", (col("pos") + 1).cast("bigint").alias("place"), "dst")
        )

    def _chart_slots(self) -> DataFrame:
        """Return ``src, pos`` for each ranking position that a high-degree source may need."""
        last_pos = col("targets") + self._n
        chunk_starts = sequence(lit(0), last_pos, lit(_SLOTS_PER_ROW))
        positions = sequence(
            "first", least(col("first") + _SLOTS_PER_ROW - 1, last_pos)
        )
        chunks = self._busy.withColumn("first", explode(chunk_starts))
        # Repartition so that a very high-degree source is exploded across many tasks.
        repartitioned = chunks.repartition(
            choose_partition_count(self._graph.links), "src", "first"
        )
        return repartitioned.select("src", explode(positions).alias("pos"))

    def _rank_site_wide(self) -> DataFrame:
        links = self._graph.links
        share = col("count") / links.agg(count("*")).scalar()
        pages = self._graph.pages.toDF("dst").join(
            links.groupBy("dst").count(), "dst", "left"
        )
        scores = pages.select("dst", zeroifnull(SITE_WIDE_LINKS * share).alias("score"))
        return number_rows(scores, "pos", [desc("score"), desc("dst")])

    def _site_wide_offers(self) -> DataFrame:
        return salted_join(self._slots, self._site_chart, "pos").select(
            "src", "dst", "score"
        )

    def _best_eligible(self, candidates: DataFrame) -> DataFrame:
        without_self_links = candidates.filter(col("src") != col("dst"))
        eligible = without_self_links.join(
            self._busy_links, ["src", "dst"], "left_anti"
        )
        best = top_per_group(eligible, ["src"], ["score", "dst"], self._n)
        return best.select("src", "place", "dst")


def _collect_ranked_candidates(name: str) -> Column:
    return sort_array(collect_list(struct("score", "dst")), asc=False).alias(name)


def mark_later_added(suggestions: DataFrame, feed: DataFrame) -> DataFrame:
    """Add ``later_added``: whether any row of the raw edit feed adds the suggested link."""
    added = feed.filter(col("edit_kind") == "add").select("src", "dst").distinct()
    marked = suggestions.join(
        added.withColumn("later_added", lit(True)), ["src", "dst"], "left"
    )
    return marked.select(*suggestions.columns, "later_added").fillna(
        {"later_added": False}
    )
