"""Queries that run multi-hop graph algorithms over the link dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklex.graph import communities, components, cores, paths, scores, triangles
from linklex.graph.structure import LinkGraph
from linklex.jobs import graph as jobs
from linklex.plans import common_sql as sql
from linklex.plans.workspace import export_text, publish_report, resolve_work_dir
from linklex.sources.site import Site


def page_rank(spark: SparkSession, site_dir: str) -> DataFrame:
    """Compute each page's PageRank using 20 iterations."""
    return scores.page_rank(LinkGraph(Site(spark, site_dir).adjacency()))


_RANDOM_READER = """
base AS (
  SELECT page, (page IN (FROM starts))::INT / (SELECT count(*) FROM starts) AS base, cnt AS fanout
  FROM out_counts WHERE EXISTS (FROM starts)),
walk(step, page, score) AS (
  SELECT 0, page, base FROM base
  UNION ALL
  SELECT step + 1, page,
         0.15 * base + 0.85 * (coalesce(inflow, 0) + base * sum(if(fanout = 0, score, 0)) OVER ())
  FROM walk JOIN base USING (page)
  LEFT JOIN (SELECT dst AS page, sum(score / fanout) AS inflow
             FROM walk JOIN base USING (page) JOIN links ON src = page GROUP BY dst) USING (page)
  WHERE step < 20)
SELECT page, score FROM walk WHERE step = 20"""

PAGE_RANK_SQL = (
    f"WITH RECURSIVE {sql.LINKS_CTES}, starts AS (FROM dump_pages), {_RANDOM_READER}"
)


def league_page_rank(spark: SparkSession, site_dir: str) -> DataFrame:
    """Compute personalized PageRank with the featured league as the seed set."""
    site = Site(spark, site_dir)
    return scores.page_rank(LinkGraph(site.adjacency()), site.league())


LEAGUE_PAGE_RANK_SQL = f"""
WITH RECURSIVE {sql.LEAGUES_CTES}, starts AS (FROM featured WHERE page IN (FROM dump_pages)),
{_RANDOM_READER}"""


def hubs_and_authorities(spark: SparkSession, site_dir: str) -> DataFrame:
    """Compute each page's HITS hub and authority scores using 10 iterations."""
    return scores.hubs_and_authorities(LinkGraph(Site(spark, site_dir).adjacency()))


HUBS_AND_AUTHORITIES_SQL = f"""
WITH RECURSIVE {sql.LINKS_CTES},
ways AS (SELECT 0 AS parity, * FROM simple_links UNION ALL SELECT 1, dst, src FROM simple_links),
turns(turn, page, score) AS (
  SELECT 0, page, 1::DOUBLE FROM dump_pages
  UNION ALL
  SELECT turn + 1, dst, sum(score) / sum(sum(score)) OVER ()
  FROM turns JOIN ways ON src = page AND parity = turn % 2 WHERE turn < 20 GROUP BY turn, dst)
SELECT page, coalesce(max(score) FILTER (turn = 20), 0) AS hub,
       coalesce(max(score) FILTER (turn = 19), 0) AS authority
FROM turns GROUP BY page"""


def link_components(spark: SparkSession, site_dir: str) -> DataFrame:
    """Find the weakly connected components of the link graph."""
    return components.link_components(LinkGraph(Site(spark, site_dir).adjacency()))


def strong_components(spark: SparkSession, site_dir: str) -> DataFrame:
    """Find strongly connected components and each page's position relative to the largest."""
    return components.strong_components(LinkGraph(Site(spark, site_dir).adjacency()))


def league_click_distance(spark: SparkSession, site_dir: str) -> DataFrame:
    """Compute each page's shortest-path distance from the featured league and nearest member."""
    site = Site(spark, site_dir)
    return paths.click_distance(LinkGraph(site.adjacency()), site.league())


def league_gateways(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find each page's immediate dominator (gateway) and the number of pages it dominates.

    Only pages reachable from the featured league are included.
    """
    dump_path, league_path = export_text(Site(spark, site_dir), "links", "league")
    output_path = f"{resolve_work_dir(spark, work_dir)}/league_gateways"
    return jobs.league_gateways(spark, dump_path, output_path, league=league_path)


_REACHED = f"""{sql.LEAGUES_CTES},
reached(page, distance, routes, one_route) USING KEY (page) AS (
  SELECT page, 0::BIGINT, 1::DOUBLE, []::BIGINT[] FROM featured WHERE page IN (FROM dump_pages)
  UNION ALL
  SELECT dst, min(distance) + 1, sum(routes), min(list_append(one_route, page))
  FROM reached JOIN simple_links ON src = page
  WHERE dst NOT IN (SELECT page FROM recurring.reached) GROUP BY dst)"""

# A page's dominators (``guards``) lie on every path to it, so any one path gives all candidates.
# Candidates that another path bypasses are then eliminated.
LEAGUE_GATEWAYS_SQL = f"""
WITH RECURSIVE {_REACHED},
suspects AS (SELECT page, unnest(one_route) AS guard FROM reached),
avoided(page, guard) AS (
  SELECT s.page, s.guard FROM suspects s JOIN simple_links ON dst = s.page AND src <> s.guard
  SEMI JOIN reached r ON r.page = src
  ANTI JOIN suspects o ON o.page = src AND o.guard = s.guard
  UNION
  SELECT s.page, s.guard FROM avoided a JOIN simple_links ON src = a.page
  JOIN suspects s ON s.page = dst AND s.guard = a.guard),
guards AS (FROM suspects EXCEPT FROM avoided),
gateways AS (
  SELECT g.page, arg_max(guard, distance) AS gateway
  FROM guards g JOIN reached r ON r.page = guard GROUP BY g.page)
SELECT page, gateway, (SELECT count(*) FROM guards WHERE guard = reached.page) AS cut_off
FROM reached LEFT JOIN gateways USING (page)"""


def league_path_load(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each reachable page's betweenness over shortest paths from the featured league."""
    dump_path, league_path = export_text(Site(spark, site_dir), "links", "league")
    output_path = f"{resolve_work_dir(spark, work_dir)}/league_path_load"
    return jobs.league_path_load(spark, dump_path, output_path, league=league_path)


LEAGUE_PATH_LOAD_SQL = f"""
WITH RECURSIVE {_REACHED},
shares AS (
  SELECT src, dst, a.routes / b.routes AS share
  FROM simple_links JOIN reached a ON a.page = src JOIN reached b ON b.page = dst
  WHERE a.distance + 1 = b.distance),
handed(page, amount) AS (
  SELECT src, sum(share) FROM shares GROUP BY src
  UNION ALL
  SELECT src, sum(share * amount) FROM handed JOIN shares ON dst = page GROUP BY src)
SELECT page, distance, coalesce(sum(amount), 0) AS load
FROM reached LEFT JOIN handed USING (page) GROUP BY page, distance"""


def league_min_cut(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find a minimum edge cut from the featured league to the disputed league."""
    dump_path, league_path, goals_path = export_text(
        Site(spark, site_dir), "links", "league", "disputed_league"
    )
    output_path = f"{resolve_work_dir(spark, work_dir)}/league_min_cut"
    return jobs.league_min_cut(
        spark, dump_path, output_path, league=league_path, goals=goals_path
    )


def link_backbone(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the maximum spanning forest of the undirected graph, weighted by link count."""
    (dump_path,) = export_text(Site(spark, site_dir), "links")
    return jobs.link_backbone(
        spark, dump_path, f"{resolve_work_dir(spark, work_dir)}/link_backbone"
    )


# Of all paths between two pages, the one in the spanning forest maximizes the lightest edge, then
# the second lightest, and so on. The forest is therefore the union of these widest paths from the
# smallest page ID in each connected component.
LINK_BACKBONE_SQL = f"""
WITH RECURSIVE {sql.LINKS_CTES},
pairs AS (
  SELECT *, row_number() OVER (ORDER BY weight DESC, page_a DESC, page_b DESC) AS place
  FROM (SELECT least(src, dst) AS page_a, greatest(src, dst) AS page_b, count(*) AS weight
        FROM links WHERE src <> dst GROUP BY ALL)),
ways AS MATERIALIZED (
  SELECT unnest([page_a, page_b]) AS src, unnest([page_b, page_a]) AS dst, place FROM pairs),
islands(page, origin) USING KEY (page) AS (
  SELECT page, page FROM dump_pages
  UNION ALL
  SELECT dst, min(i.origin) FROM islands i JOIN ways ON src = i.page
  JOIN recurring.islands known ON known.page = dst WHERE i.origin < known.origin GROUP BY dst),
best(page, places) USING KEY (page) AS (
  SELECT page, []::BIGINT[] FROM islands WHERE page = origin
  UNION ALL
  SELECT dst, min(offer)
  FROM (SELECT dst, list_reverse_sort(list_append(places, place)) AS offer
        FROM best JOIN ways ON src = page)
  LEFT JOIN recurring.best known ON known.page = dst
  WHERE known.page IS NULL OR offer < known.places GROUP BY dst)
SELECT page_a, page_b, weight FROM pairs WHERE place IN (SELECT unnest(places) FROM best)"""


def orphan_cascade(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return the pages that iteratively deleting orphans would remove in each round."""
    return paths.orphan_cascade(LinkGraph(Site(spark, site_dir).adjacency()))


def forwarding_chains(spark: SparkSession, site_dir: str) -> DataFrame:
    """Resolve each page with a single target to its final destination, or nulls for a cycle."""
    return paths.forwarding_chains(LinkGraph(Site(spark, site_dir).adjacency()))


def page_triangles(spark: SparkSession, site_dir: str) -> DataFrame:
    """Compute each page's neighbour count, triangle count and clustering coefficient."""
    return triangles.page_triangles(LinkGraph(Site(spark, site_dir).adjacency()))


PAGE_TRIANGLES_SQL = f"""
WITH {sql.LINKS_CTES},
corners AS (
  SELECT unnest([a.src, a.dst, b.dst]) AS corner
  FROM neighbours a JOIN neighbours b ON b.src = a.dst AND a.src < a.dst AND b.src < b.dst
  SEMI JOIN neighbours c ON c.src = a.src AND c.dst = b.dst),
counted AS (
  SELECT page, (SELECT count(*) FROM neighbours WHERE src = page) AS k,
         (SELECT count(*) FROM corners WHERE corner = page) AS triangles
  FROM dump_pages)
SELECT page, k AS neighbours, triangles, if(k < 2, 0, triangles / (k * (k - 1) / 2)) AS clustering
FROM counted"""


def core_numbers(spark: SparkSession, site_dir: str) -> DataFrame:
    """Compute each page's core number in the k-core decomposition of the link graph."""
    return cores.core_numbers(LinkGraph(Site(spark, site_dir).adjacency()))


def link_communities(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect communities in the link graph and publish a report of their modularity."""
    graph = LinkGraph(Site(spark, site_dir).adjacency())
    assignments = communities.link_communities(graph)
    publish_report(
        communities.modularity(graph, assignments), resolve_work_dir(spark, work_dir)
    )
    return assignments
