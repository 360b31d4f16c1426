"""Page popularity by league, counting only links whose *source* is a league member.

A league is a table with a ``page`` column; a table of several leagues also has a ``league`` column.
Leagues grow with the site, so no broadcast hints are used. Spark broadcasts a league if it is small
at runtime, and otherwise shuffles and splits the skewed partitions of hot sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from linklex.operators.links import explode_links, link_count
from linklex.operators.ranking import count_histogram, number_rows
from linklex.operators.skew import salted_join
from linklex.scratch import materialize


def filter_league_links(links: DataFrame, league: DataFrame) -> DataFrame:
    """Return the adjacency or link rows whose ``src`` is a member. Targets need not be members."""
    # Deduplicate on a struct so that the join gets its own shuffle. Adaptive query execution cannot
    # split a skewed source key if the other side reuses the aggregate's partitioning.
    members = league.select(struct("page").alias("member")).distinct()
    return links.join(
        members.select(col("member.page").alias("src")), "src", "left_semi"
    )


def flag_internal_links(links: DataFrame, league: DataFrame) -> DataFrame:
    """Add an ``inside`` flag to ``src, dst`` rows, indicating whether the target is a member."""
    members = league.select(
        col("page").alias("dst"), lit(True).alias("inside")
    ).distinct()
    flagged_links = links.join(materialize(members), "dst", "left")
    return flagged_links.select("src", "dst", col("inside").isNotNull().alias("inside"))


def league_popularity(adjacency: DataFrame, league: DataFrame) -> DataFrame:
    """Count each page's inbound links from members as ``page, cnt``, omitting pages with none."""
    links = explode_links(filter_league_links(adjacency, league))
    return links.groupBy(col("dst").alias("page")).agg(count("*").alias("cnt"))


def rank_by_count(counts: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` to ``page, cnt`` rows, ordered by ascending count and then page."""
    return number_rows(counts, "rank", ["cnt", "page"])


def league_rank(adjacency: DataFrame, league: DataFrame) -> DataFrame:
    """Rank the pages that members link to: ``page, cnt, rank``.

    Ties are broken by the sort order of the id type: 9 before 10 for integers, ``'10'`` before
    ``'9'`` for names.
    """
    return rank_by_count(league_popularity(adjacency, league))


def league_member_rank(adjacency: DataFrame, league: DataFrame) -> DataFrame:
    """Rank league members by their inbound links from the whole site: ``page, cnt, rank``.

    A rank is the number of members with fewer links, so equal counts have the same rank.
    """
    members = league.select("page").distinct()
    counts = materialize(
        members.join(link_count(adjacency), "page", "left").fillna({"cnt": 0})
    )
    ranks = count_histogram(counts).select("cnt", col("below").alias("rank"))
    return salted_join(counts, ranks, "cnt").select("page", "cnt", "rank")


def all_leagues_rank(adjacency: DataFrame, leagues: DataFrame) -> DataFrame:
    """Compute every league's ranking in one scan of the dump: ``league, page, cnt, rank``."""
    popularity = _popularity_per_league(adjacency, _distinct_memberships(leagues))
    return number_rows(popularity, "rank", ["cnt", "page"], group=["league"])


def league_link_flow(adjacency: DataFrame, leagues: DataFrame) -> DataFrame:
    """Count the links between members for each pair of source and target leagues.

    ``share`` is ``cnt`` divided by the total outbound links of ``src_league``'s members. Leagues
    overlap, so shares need not sum to 1.
    """
    members = _distinct_memberships(leagues)
    outbound = materialize(
        _popularity_per_league(adjacency, members).withColumnRenamed(
            "league", "src_league"
        )
    )
    totals = outbound.groupBy("src_league").agg(F.sum("cnt").alias("total"))
    return (
        outbound.join(members.withColumnRenamed("league", "dst_league"), "page")
        .groupBy("src_league", "dst_league")
        .agg(F.sum("cnt").alias("cnt"))
        .join(totals, "src_league")
        .select(
            "src_league",
            "dst_league",
            "cnt",
            (col("cnt") / col("total")).alias("share"),
        )
    )


def _distinct_memberships(leagues: DataFrame) -> DataFrame:
    return materialize(leagues.select("league", "page").distinct())


def _popularity_per_league(adjacency: DataFrame, members: DataFrame) -> DataFrame:
    links = explode_links(
        adjacency.join(members.withColumnRenamed("page", "src"), "src")
    )
    return links.groupBy("league", col("dst").alias("page")).agg(
        count("*").alias("cnt")
    )
