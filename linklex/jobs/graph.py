"""Graph connectivity and shortest-path jobs that read a text dump and write a Parquet table.

Malformed lines are dropped entirely. Each job returns a scan of its output, and fails before
reading any input if the output directory already exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklex.graph import backbone, cuts, gateways, routes
from linklex.graph.structure import LinkGraph
from linklex.sources.leagues import league_scan
from linklex.sources.link_dump import adjacency_scan
from linklex.sources.sinks import check_output_path, write_table
from linklex.sources.text import Paths


def league_gateways(
    spark: SparkSession, source: Paths, output: str, *, league: Paths
) -> DataFrame:
    """Find dominators: pages whose removal makes others unreachable from a league, with counts."""
    check_output_path(spark, output)
    members = league_scan(spark, league)
    return write_table(
        gateways.league_gateways(_read_graph(spark, source), members), output
    )


def league_path_load(
    spark: SparkSession, source: Paths, output: str, *, league: Paths
) -> DataFrame:
    """Compute each page's share of the shortest paths from a league to the rest of the site."""
    check_output_path(spark, output)
    members = league_scan(spark, league)
    return write_table(
        routes.league_path_load(_read_graph(spark, source), members), output
    )


def league_min_cut(
    spark: SparkSession, source: Paths, output: str, *, league: Paths, goals: Paths
) -> DataFrame:
    """Find a minimum edge cut that leaves no path from ``league`` to ``goals``."""
    check_output_path(spark, output)
    leagues = league_scan(spark, league), league_scan(spark, goals)
    return write_table(
        cuts.league_min_cut(_read_graph(spark, source), *leagues), output
    )


def link_backbone(spark: SparkSession, source: Paths, output: str) -> DataFrame:
    """Reduce a dump to the maximum spanning forest of its link graph."""
    check_output_path(spark, output)
    return write_table(backbone.link_backbone(_read_graph(spark, source)), output)


def _read_graph(spark: SparkSession, source: Paths) -> LinkGraph:
    return LinkGraph(adjacency_scan(spark, source, on_error="drop"))
