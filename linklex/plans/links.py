"""Queries that count and compare the links in the dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from linklex.operators import link_profile, links, site_health, topics
from linklex.plans import common_sql as sql
from linklex.plans.workspace import resolve_work_dir
from linklex.scratch import materialize
from linklex.sources.counts import counts_scan
from linklex.sources.sinks import counts_sink, dump_sink
from linklex.sources.site import Site


def explode_links(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return one row per link in the dump, including duplicates and self-links."""
    return links.explode_links(Site(spark, site_dir).adjacency())


EXPLODE_LINKS_SQL = f"WITH {sql.LINKS_CTES} FROM links"


def link_votes(spark: SparkSession, site_dir: str) -> DataFrame:
    """Emit inbound count increments: 1 for each link's target and 0 for each line's source."""
    return links.inbound_link_increments(Site(spark, site_dir).adjacency())


LINK_VOTES_SQL = f"""
WITH {sql.LINKS_CTES}
SELECT src AS page, 0::BIGINT AS vote FROM adjacency UNION ALL SELECT dst, 1 FROM links"""


def link_count(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each page's inbound link count to a count file and read it back."""
    output_path = f"{resolve_work_dir(spark, work_dir)}/link_count"
    counts_sink(
        links.link_count(Site(spark, site_dir).adjacency()), output_path, "page"
    )
    return counts_scan(spark, output_path, "page")


LINK_COUNT_SQL = f"WITH {sql.LINKS_CTES} FROM link_counts"


def link_count_named(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each named page's inbound link count to a count file and read it back."""
    output_path = f"{resolve_work_dir(spark, work_dir)}/link_count_named"
    counts_sink(
        links.link_count(Site(spark, site_dir).named_adjacency()), output_path, "page"
    )
    return counts_scan(spark, output_path, "word").toDF("page", "cnt")


LINK_COUNT_NAMED_SQL = f"""
WITH {sql.NAMED_LINKS_CTES}
SELECT page, count(dst) AS cnt
FROM (SELECT src AS page FROM named_adjacency UNION SELECT dst FROM named_links)
LEFT JOIN named_links ON dst = page GROUP BY page"""


def linked_pages(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return the pages with at least one inbound link, along with their counts."""
    return links.filter_linked_pages(
        links.link_count(Site(spark, site_dir).adjacency())
    )


LINKED_PAGES_SQL = (
    f"WITH {sql.LINKS_CTES} SELECT dst AS page, count(*) AS cnt FROM links GROUP BY dst"
)


def backlink_index(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each page's backlinks in chunks of up to 1,000, and also write them as a dump."""
    backlinks = materialize(
        link_profile.backlink_lists(Site(spark, site_dir).adjacency())
    )
    reversed_dump = backlinks.select(
        col("page").alias("src"), col("sources").alias("dsts")
    )
    dump_sink(reversed_dump, f"{resolve_work_dir(spark, work_dir)}/backlinks")
    return backlinks.select(
        "page",
        "chunk_no",
        size("sources").cast("bigint").alias("source_count"),
        array_join(col("sources").cast("array<string>"), " ").alias("sources"),
    )


BACKLINK_INDEX_SQL = f"""
WITH {sql.LINKS_CTES}
SELECT dst AS page, chunk_no, count(*) AS source_count,
       string_agg(src::VARCHAR, ' ' ORDER BY src) AS sources
FROM (SELECT *, (row_number() OVER (PARTITION BY dst ORDER BY src) - 1) // 1000 AS chunk_no
      FROM (SELECT DISTINCT src, dst FROM links))
GROUP BY dst, chunk_no"""


def page_degrees(spark: SparkSession, site_dir: str) -> DataFrame:
    """Compute each page's in-degree and out-degree, with and without duplicate links."""
    return link_profile.page_degrees(Site(spark, site_dir).adjacency())


PAGE_DEGREES_SQL = f"""
WITH {sql.LINKS_CTES}
SELECT page,
       (SELECT count(*) FROM links WHERE dst = page) AS in_links,
       (SELECT count(*) FROM links WHERE src = page) AS out_links,
       (SELECT count(*) FROM links WHERE src = page AND dst = page) AS self_links,
       (SELECT count(*) FROM simple_links WHERE dst = page) AS in_pages,
       (SELECT count(*) FROM simple_links WHERE src = page) AS out_pages
FROM dump_pages"""


def degree_distribution(spark: SparkSession, site_dir: str) -> DataFrame:
    """Count the pages with each in-degree and each out-degree."""
    return link_profile.degree_distribution(Site(spark, site_dir).adjacency())


DEGREE_DISTRIBUTION_SQL = f"""
WITH {sql.LINKS_CTES}
SELECT direction, cnt AS degree, count(*) AS page_count,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY cnt DESC)
         / (SELECT count(*) FROM dump_pages) AS tail_share
FROM (SELECT 'in' AS direction, cnt FROM link_counts UNION ALL SELECT 'out', cnt FROM out_counts)
GROUP BY direction, cnt"""


def unlinked_titles(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return the existing pages that no other page links to, with a reason code."""
    site = Site(spark, site_dir)
    return site_health.unlinked_titles(site.titles(), site.adjacency())


UNLINKED_TITLES_SQL = f"""
WITH {sql.LINKS_CTES}
SELECT page_id, line AS title,
       CASE WHEN page_id IN (SELECT dst FROM links) THEN 'self_only'
            WHEN page_id IN (SELECT src FROM adjacency) THEN 'orphan'
            ELSE 'not_in_dump' END AS reason
FROM page_titles WHERE page_id NOT IN (SELECT dst FROM simple_links)"""


def dead_end_pages(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return the existing pages with no outbound link to another existing page."""
    site = Site(spark, site_dir)
    return site_health.dead_end_pages(site.titles(), site.adjacency())


DEAD_END_PAGES_SQL = f"""
WITH {sql.LINKS_CTES}
SELECT page_id, line AS title, coalesce(cnt, 0) AS in_links
FROM page_titles LEFT JOIN link_counts ON page = page_id
WHERE page_id NOT IN (
  SELECT src FROM simple_links WHERE dst IN (SELECT page_id FROM page_titles))"""


def wanted_pages(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return the link targets that do not exist, with their link and distinct source counts."""
    site = Site(spark, site_dir)
    return site_health.wanted_pages(site.titles(), site.adjacency())


WANTED_PAGES_SQL = f"""
WITH {sql.LINKS_CTES}
SELECT dst AS page, count(*) AS cnt, count(DISTINCT src) AS source_count, min(src) AS first_source
FROM links WHERE dst NOT IN (SELECT page_id FROM page_titles) GROUP BY dst"""


def mutual_links(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return the pairs of pages that link to each other."""
    return link_profile.mutual_links(Site(spark, site_dir).adjacency())


MUTUAL_LINKS_SQL = f"""
WITH {sql.LINKS_CTES}, pairs AS (SELECT src, dst, count(*) AS cnt FROM links GROUP BY ALL)
SELECT a.src AS page_a, a.dst AS page_b, a.cnt AS a_to_b, b.cnt AS b_to_a
FROM pairs a JOIN pairs b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst"""


def related_pages(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return each page's top ten related pages by co-citation count (shared link sources)."""
    return link_profile.related_pages(Site(spark, site_dir).adjacency())


RELATED_PAGES_SQL = f"""
WITH {sql.LINKS_CTES}
SELECT a.dst AS page, b.dst AS related, count(*) AS shared,
       row_number() OVER (PARTITION BY a.dst ORDER BY count(*) DESC, b.dst DESC) AS place
FROM simple_links a JOIN simple_links b ON a.src = b.src AND a.dst <> b.dst
GROUP BY a.dst, b.dst HAVING count(*) >= 2 QUALIFY place <= 10"""


def top_pages_per_topic(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return the top ten pages per topic by inbound link count, with their titles."""
    site = Site(spark, site_dir)
    return topics.top_pages_per_topic(site.titles(), site.topics(), site.adjacency())


TOP_PAGES_PER_TOPIC_SQL = f"""
WITH {sql.LINKS_CTES}
SELECT *, row_number() OVER (PARTITION BY topic ORDER BY cnt DESC, page_id DESC) AS place
FROM (SELECT coalesce(topic, 'unlabelled') AS topic, page_id, line AS title,
             coalesce(cnt, 0) AS cnt
      FROM page_titles LEFT JOIN page_topics USING (page_id)
      LEFT JOIN link_counts ON page = page_id)
QUALIFY place <= 10"""
