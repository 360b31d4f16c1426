"""Search and navigation queries: inverted indexes, ranked search, keywords and autocomplete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklex.jobs import search as jobs
from linklex.operators import mentions, search
from linklex.plans import common_sql as sql
from linklex.plans.workspace import export_text, resolve_work_dir
from linklex.sources.site import Site
from linklex.sources.word_index import index_sink


def inverted_index(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build an inverted index from prose words to pages and write it to ``word_index``."""
    postings_df = search.build_postings(Site(spark, site_dir).prose())
    return index_sink(postings_df, f"{resolve_work_dir(spark, work_dir)}/word_index")


INVERTED_INDEX_SQL = f"""
WITH {sql.PROSE_WORDS_CTES}
SELECT word, page_id, count(*) AS cnt, min(line_no) AS first_line,
       count(*) OVER (PARTITION BY word) AS page_count
FROM prose_words WHERE page_id IS NOT NULL GROUP BY word, page_id"""


def page_search(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Query a stored index with each named league line and return the top ten pages by BM25."""
    (queries_path,) = export_text(Site(spark, site_dir), "named_league")
    base_dir = resolve_work_dir(spark, work_dir)
    output_path = f"{base_dir}/page_search"
    index_path = f"{base_dir}/search_index"
    return jobs.page_search(
        spark, site_dir, output_path, index=index_path, searches=queries_path
    )


PAGE_SEARCH_SQL = f"""
WITH page_lines AS (
  SELECT page_id, line FROM page_titles UNION ALL SELECT page_id, line FROM prose_lines),
postings AS (
  SELECT page_id, {sql.normalize_sql("token")} AS word, count(*) AS c
  FROM (SELECT page_id, unnest({sql.split_prose_sql("line")}) AS token FROM page_lines)
  WHERE page_id IS NOT NULL AND word <> '' AND word NOT IN {sql.COMMON_WORDS} GROUP BY ALL),
site AS (SELECT count(DISTINCT page_id) AS pages, sum(c) / pages AS mean_length FROM postings),
weights AS (
  SELECT page_id, word, count(*) OVER (PARTITION BY word) AS d,
         ln(1 + (pages - d + 0.5) / (d + 0.5)) * 2.2 * c
           / (c + 0.3 + 0.9 * sum(c) OVER (PARTITION BY page_id) / mean_length) AS weight
  FROM postings, site),
asked AS (
  SELECT DISTINCT search, {sql.normalize_sql("token")} AS word
  FROM (SELECT line AS search, unnest({sql.split_prose_sql("line")}) AS token FROM named_league_lines))
SELECT search, page_id, sum(weight) AS score,
       row_number() OVER (PARTITION BY search ORDER BY round(score, 9) DESC, page_id DESC) AS place
FROM asked JOIN weights USING (word) GROUP BY search, page_id QUALIFY place <= 10"""


def page_keywords(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return the top five words of each page by TF-IDF."""
    return search.page_keywords(Site(spark, site_dir).prose())


PAGE_KEYWORDS_SQL = f"""
WITH postings AS ({INVERTED_INDEX_SQL}),
scored AS (
  SELECT page_id, word, cnt,
         cnt * ln((SELECT count(DISTINCT page_id) FROM postings) / page_count) AS score
  FROM postings)
SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY round(score, 9) DESC, word DESC) AS place
FROM scored QUALIFY place <= 5"""


def link_weighted_words(spark: SparkSession, site_dir: str) -> DataFrame:
    """Weight each title word by the inbound links of the pages whose titles contain it."""
    site = Site(spark, site_dir)
    return search.link_weighted_words(
        site.titles(), site.adjacency(), site.title_rules()
    )


LINK_WEIGHTED_WORDS_SQL = f"""
WITH {sql.TITLE_WORDS_CTES}, {sql.LINKS_CTES}
SELECT word, count(*) AS page_count, sum(coalesce(cnt, 0))::BIGINT AS in_links,
       count(*) FILTER (coalesce(cnt, 0) = 0) AS unlinked
FROM (SELECT DISTINCT word, page_id AS page FROM title_words) LEFT JOIN link_counts USING (page)
GROUP BY word"""


def title_completions(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return the ten most linked pages for each title prefix of one to four characters."""
    site = Site(spark, site_dir)
    return search.title_completions(site.titles(), site.adjacency())


TITLE_COMPLETIONS_SQL = f"""
WITH {sql.LINKS_CTES},
candidates AS (
  SELECT DISTINCT left({sql.normalize_sql("line")}, unnest([1, 2, 3, 4])) AS prefix, page_id,
         line AS title, coalesce(cnt, 0) AS cnt
  FROM page_titles LEFT JOIN link_counts ON page = page_id)
SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY cnt DESC, page_id DESC) AS place
FROM candidates WHERE prefix <> '' QUALIFY place <= 10"""


def orphan_mentions(spark: SparkSession, site_dir: str) -> DataFrame:
    """Find orphan pages whose titles appear on other pages, with the best page to link from."""
    site = Site(spark, site_dir)
    return mentions.find_orphan_mentions(site.titles(), site.adjacency(), site.prose())


_SPACED_WORDS = f"""' ' || array_to_string(
  [{sql.normalize_sql("run")} FOR run IN {sql.split_prose_sql("line")} IF {sql.trim_sql("run")} <> ''],
  ' ') || ' '"""

ORPHAN_MENTIONS_SQL = f"""
WITH {sql.LINKS_CTES},
orphans AS (
  SELECT page, {_SPACED_WORDS} AS phrase
  FROM link_counts JOIN page_titles ON page_id = page WHERE cnt = 0),
texts AS (SELECT page_id, {_SPACED_WORDS} AS body FROM prose_lines),
per_source AS (
  SELECT page, page_id, count(*) AS hits
  FROM orphans JOIN texts ON page_id <> page AND contains(body, phrase)
  WHERE phrase <> '  ' GROUP BY ALL)
SELECT page, sum(hits)::BIGINT AS mentions, count(*) AS page_count,
       first(page_id ORDER BY hits DESC, page_id DESC) AS best_source
FROM per_source GROUP BY page"""
