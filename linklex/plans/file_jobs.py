"""Queries that run the eight file-based jobs on a site's text export and return their output."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linklex.jobs import links, words
from linklex.jobs.suite import SiteExport, run_all_jobs
from linklex.plans import common_sql as sql
from linklex.plans.workspace import export_text, resolve_work_dir
from linklex.sources.counts import counts_scan, top_counts_scan
from linklex.sources.site import Site
from linklex.sources.text import text_scan


def title_count(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the occurrences of each title word, excluding stop words."""
    output_path = _run_title_job(words.title_count, Site(spark, site_dir), work_dir)
    return counts_scan(spark, output_path, "word")


TITLE_COUNT_SQL = f"WITH {sql.TITLE_WORDS_CTES} SELECT word, cnt FROM title_counts"


def top_titles(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the ten most frequent title words, with their line numbers in the report."""
    output_path = _run_title_job(words.top_titles, Site(spark, site_dir), work_dir)
    return top_counts_scan(spark, output_path, "word")


TOP_TITLES_SQL = f"""
WITH {sql.TITLE_WORDS_CTES}
SELECT word, cnt, row_number() OVER (ORDER BY cnt, word) - 1 AS pos
FROM (FROM title_counts ORDER BY cnt DESC, word DESC LIMIT 10)"""


def top_title_statistics(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the mean, sum, min, max and range of the top ten title word counts."""
    output_path = _run_title_job(
        words.top_title_statistics, Site(spark, site_dir), work_dir
    )
    return counts_scan(spark, output_path, "word").toDF("stat", "value")


TOP_TITLE_STATISTICS_SQL = f"""
SELECT unnest(['Mean', 'Sum', 'Min', 'Max', 'Var']) AS stat,
       unnest([sum(cnt) // count(*), sum(cnt), min(cnt), max(cnt), max(cnt) - min(cnt)])::BIGINT
         AS value
FROM ({TOP_TITLES_SQL}) HAVING count(*) > 0"""


def top_words(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the ten most frequent case-sensitive words in the prose."""
    (prose_path,) = export_text(Site(spark, site_dir), "prose")
    output_path = f"{resolve_work_dir(spark, work_dir)}/top_words"
    words.top_words(spark, prose_path, output_path)
    return top_counts_scan(spark, output_path, "word")


TOP_WORDS_SQL = f"""
WITH {sql.PROSE_WORDS_CTES}
SELECT word, cnt, row_number() OVER (ORDER BY cnt, word) - 1 AS pos
FROM (FROM token_counts ORDER BY cnt DESC, word DESC LIMIT 10)"""


def orphan_pages(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the pages in the dump that have no inbound links."""
    (dump_path,) = export_text(Site(spark, site_dir), "links")
    output_path = f"{resolve_work_dir(spark, work_dir)}/orphan_pages"
    links.orphan_pages(spark, dump_path, output_path, on_error="drop")
    return text_scan(spark, output_path).select(
        col("line").cast("bigint").alias("page")
    )


ORPHAN_PAGES_SQL = f"""
WITH {sql.LINKS_CTES} SELECT src AS page FROM adjacency EXCEPT SELECT dst FROM links"""


def top_popular_links(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the ten pages with the most inbound links."""
    (dump_path,) = export_text(Site(spark, site_dir), "links")
    output_path = f"{resolve_work_dir(spark, work_dir)}/top_popular_links"
    links.top_popular_links(spark, dump_path, output_path, on_error="drop")
    return top_counts_scan(spark, output_path, "page")


TOP_POPULAR_LINKS_SQL = f"""
WITH {sql.LINKS_CTES}
SELECT page, cnt, row_number() OVER (ORDER BY cnt, page) - 1 AS pos
FROM (FROM link_counts ORDER BY cnt DESC, page DESC LIMIT 10)"""


def league_rank_named(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank named pages by inbound links from the named league, in ascending order."""
    dump_path, league_path = export_text(
        Site(spark, site_dir), "named_links", "named_league"
    )
    output_path = f"{resolve_work_dir(spark, work_dir)}/league_rank_named"
    links.league_rank_named(
        spark, dump_path, output_path, league=league_path, on_error="drop"
    )
    return counts_scan(spark, output_path, "word").toDF("page", "rank")


LEAGUE_RANK_NAMED_SQL = f"""
WITH {sql.NAMED_LINKS_CTES}
SELECT dst AS page, row_number() OVER (ORDER BY count(*), dst) - 1 AS rank
FROM named_links WHERE src IN (SELECT {sql.normalize_sql("line")} FROM named_league_lines)
GROUP BY dst"""


def league_rank(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank pages by inbound links from the featured league, in ascending order."""
    dump_path, league_path = export_text(Site(spark, site_dir), "links", "league")
    output_path = f"{resolve_work_dir(spark, work_dir)}/league_rank"
    links.league_rank(
        spark, dump_path, output_path, league=league_path, on_error="drop"
    )
    return counts_scan(spark, output_path, "page").toDF("page", "rank")


LEAGUE_RANK_SQL = f"""
WITH {sql.LEAGUES_CTES}
SELECT page, row_number() OVER (ORDER BY cnt, page) - 1 AS rank FROM featured_counts"""


def all_jobs_run(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run all eight jobs and return the line count and value sum of each job's output."""
    input_names = [field.name for field in fields(SiteExport)]
    export = SiteExport(*export_text(Site(spark, site_dir), *input_names))
    return run_all_jobs(
        spark, export, resolve_work_dir(spark, work_dir), on_error="drop"
    )


ALL_JOBS_RUN_SQL = " UNION ALL ".join(
    f"""SELECT '{job}' AS job, count(*) AS line_count,
               coalesce(sum({value_expr}), 0)::BIGINT AS value_sum FROM ({job_sql})"""
    for job, value_expr, job_sql in [
        ("title_count", "cnt", TITLE_COUNT_SQL),
        ("top_titles", "cnt", TOP_TITLES_SQL),
        ("top_title_statistics", "value", TOP_TITLE_STATISTICS_SQL),
        ("top_words", "cnt", TOP_WORDS_SQL),
        ("orphan_pages", "0", ORPHAN_PAGES_SQL),
        ("top_popular_links", "cnt", TOP_POPULAR_LINKS_SQL),
        ("league_rank_named", "rank", LEAGUE_RANK_NAMED_SQL),
        ("league_rank", "rank", LEAGUE_RANK_SQL),
    ]
)


def _run_title_job(job: Callable[..., None], site: Site, work_dir: str | None) -> str:
    titles, stopwords, delimiters = export_text(
        site, "titles", "stopwords", "delimiters"
    )
    output_path = f"{resolve_work_dir(site.spark, work_dir)}/{job.__name__}"
    job(site.spark, titles, output_path, stopwords=stopwords, delimiters=delimiters)
    return output_path
