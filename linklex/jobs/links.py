"""Link jobs that read a text dump and write a directory of text files.

A malformed line fails the job unless ``on_error`` is ``"drop"``. A job also fails before reading
any input if its output directory exists, except for ``league_rank``, which overwrites it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklex.operators import leagues, links
from linklex.operators.ranking import DEFAULT_TOP_N
from linklex.sources.leagues import league_scan
from linklex.sources.link_dump import (
    OnError,
    adjacency_scan,
    adjacency_scan_named,
    force_full_parse,
)
from linklex.sources.sinks import (
    counts_sink,
    keys_sink,
    ranking_sink,
    check_output_path,
    top_list_sink,
)
from linklex.sources.text import Paths


def link_count(
    spark: SparkSession,
    source: Paths,
    output: str,
    *,
    named: bool = False,
    on_error: OnError = "fail",
) -> None:
    """Write the inbound link count of every page, sorted by page."""
    check_output_path(spark, output)
    scan = adjacency_scan_named if named else adjacency_scan
    counts_sink(links.link_count(scan(spark, source, on_error)), output, "page")


def orphan_pages(
    spark: SparkSession, source: Paths, output: str, *, on_error: OnError = "fail"
) -> None:
    """Write the pages with no inbound links, one id per line in numeric order."""
    check_output_path(spark, output)
    keys_sink(
        links.orphan_pages(adjacency_scan(spark, source, on_error)), output, "page"
    )


def top_popular_links(
    spark: SparkSession,
    source: Paths,
    output: str,
    *,
    n: int = DEFAULT_TOP_N,
    on_error: OnError = "fail",
) -> None:
    """Write the top N pages by inbound link count to a single file, in ascending count order."""
    check_output_path(spark, output)
    adjacency = adjacency_scan(spark, source, on_error)
    if n == 0 and on_error == "fail":
        force_full_parse(adjacency)
    top_list_sink(links.top_popular_links(adjacency, n), output, "page")


def league_rank_named(
    spark: SparkSession,
    source: Paths,
    output: str,
    *,
    league: Paths,
    on_error: OnError = "fail",
    parts: int = 1,
) -> None:
    """Rank named pages by inbound links from a league that lists one name per line."""
    check_output_path(spark, output)
    adjacency = adjacency_scan_named(spark, source, on_error)
    ranking = _validated_ranking(
        adjacency, league_scan(spark, league, "lines"), on_error
    )
    ranking_sink(ranking, output, parts=parts)


def league_rank(
    spark: SparkSession,
    source: Paths,
    output: str,
    *,
    league: Paths,
    on_error: OnError = "fail",
    parts: int = 1,
) -> None:
    """Rank pages by inbound links from a league of integer ids, overwriting any existing output."""
    adjacency = adjacency_scan(spark, source, on_error)
    ranking = _validated_ranking(
        adjacency, league_scan(spark, league, "tokens"), on_error
    )
    ranking_sink(ranking, output, replace=True, parts=parts)


def _validated_ranking(
    adjacency: DataFrame, league: DataFrame, on_error: OnError
) -> DataFrame:
    ranking = leagues.league_rank(adjacency, league)
    # Spark skips the dump scan for an empty league, so force a parse to surface malformed lines.
    if on_error == "fail" and ranking.isEmpty():
        force_full_parse(adjacency)
    return ranking
