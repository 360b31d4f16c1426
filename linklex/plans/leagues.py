"""League queries. Single-league queries use the site's featured league."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklex.operators import leagues
from linklex.operators.links import explode_links
from linklex.plans import common_sql as sql
from linklex.plans.workspace import resolve_work_dir
from linklex.sources.link_dump import adjacency_scan
from linklex.sources.sinks import dump_sink
from linklex.sources.site import Site


def league_links(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write members' outbound links to ``league_dump`` and return them, flagging internal links."""
    site = Site(spark, site_dir)
    output_path = f"{resolve_work_dir(spark, work_dir)}/league_dump"
    dump_sink(leagues.filter_league_links(site.adjacency(), site.league()), output_path)
    return leagues.flag_internal_links(
        explode_links(adjacency_scan(spark, output_path)), site.league()
    )


LEAGUE_LINKS_SQL = f"""
WITH {sql.LEAGUES_CTES}
SELECT src, dst, dst IN (FROM featured) AS inside FROM links WHERE src IN (FROM featured)"""


def league_popularity(spark: SparkSession, site_dir: str) -> DataFrame:
    """Count each page's inbound links from league members."""
    site = Site(spark, site_dir)
    return leagues.league_popularity(site.adjacency(), site.league())


LEAGUE_POPULARITY_SQL = f"WITH {sql.LEAGUES_CTES} FROM featured_counts"


def league_member_rank(spark: SparkSession, site_dir: str) -> DataFrame:
    """Rank league members by their inbound links from the whole site."""
    site = Site(spark, site_dir)
    return leagues.league_member_rank(site.adjacency(), site.league())


LEAGUE_MEMBER_RANK_SQL = f"""
WITH {sql.LEAGUES_CTES}
SELECT *, rank() OVER (ORDER BY cnt) - 1 AS rank
FROM (SELECT page, coalesce(cnt, 0) AS cnt FROM featured LEFT JOIN link_counts USING (page))"""


def all_leagues_rank(spark: SparkSession, site_dir: str) -> DataFrame:
    """For each league, rank pages by their inbound links from its members."""
    site = Site(spark, site_dir)
    return leagues.all_leagues_rank(site.adjacency(), site.leagues())


ALL_LEAGUES_RANK_SQL = f"""
WITH {sql.LEAGUES_CTES}
SELECT league, dst AS page, count(*) AS cnt,
       row_number() OVER (PARTITION BY league ORDER BY count(*), dst) - 1 AS rank
FROM links JOIN members ON page = src GROUP BY league, dst"""


def league_link_flow(spark: SparkSession, site_dir: str) -> DataFrame:
    """Count the links within and between leagues."""
    site = Site(spark, site_dir)
    return leagues.league_link_flow(site.adjacency(), site.leagues())


LEAGUE_LINK_FLOW_SQL = f"""
WITH {sql.LEAGUES_CTES},
outbound AS (
  SELECT league AS src_league, dst, count(*) OVER (PARTITION BY league) AS total
  FROM links JOIN members ON page = src)
SELECT src_league, league AS dst_league, count(*) AS cnt, count(*) / total AS share
FROM outbound JOIN members ON page = dst GROUP BY src_league, league, total"""
