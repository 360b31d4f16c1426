"""Queries that replay a site table through a streaming job in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklex.plans import common_sql as sql
from linklex.plans.file_jobs import TITLE_COUNT_SQL, TOP_WORDS_SQL
from linklex.plans.workspace import resolve_work_dir
from linklex.sources.site import Site
from linklex.streaming import edits, links, words
from linklex.streaming.replay import backfill


def stream_title_count(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the title word counts incrementally as titles arrive."""
    site = Site(spark, site_dir)
    job = words.TitleCountStream(
        spark, resolve_work_dir(spark, work_dir), site.title_rules()
    )
    return backfill(job, site.titles())


STREAM_TITLE_COUNT_SQL = TITLE_COUNT_SQL


def stream_top_words(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the ten most frequent prose words incrementally as text arrives."""
    job = words.TopWordsStream(spark, resolve_work_dir(spark, work_dir))
    return backfill(job, Site(spark, site_dir).table("prose_lines"))


STREAM_TOP_WORDS_SQL = TOP_WORDS_SQL


def stream_windowed_top_titles(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the ten most frequent title words in each seven-day sliding window."""
    site = Site(spark, site_dir)
    job = words.WindowedTopTitlesStream(
        spark, resolve_work_dir(spark, work_dir), site.title_rules()
    )
    return backfill(job, site.titles())


STREAM_WINDOWED_TOP_TITLES_SQL = f"""
WITH {sql.TITLE_WORDS_CTES},
windowed AS (
  SELECT word, date_trunc('day', make_timestamp(epoch_us(created_at)))
                 - to_days(unnest(range(7))) AS window_start
  FROM title_words WHERE created_at IS NOT NULL)
SELECT window_start, word, count(*) AS cnt,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word DESC) AS place
FROM windowed GROUP BY window_start, word QUALIFY place <= 10"""


def stream_link_count(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update each page's inbound link count and orphan status as dump files arrive."""
    job = links.LinkCountStream(spark, resolve_work_dir(spark, work_dir))
    return backfill(job, Site(spark, site_dir).table("link_lines"))


STREAM_LINK_COUNT_SQL = (
    f"WITH {sql.LINKS_CTES} SELECT *, cnt = 0 AS is_orphan FROM link_counts"
)


def stream_league_rank(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the featured league's ranking as dump files arrive."""
    site = Site(spark, site_dir)
    job = links.LeagueRankStream(
        spark, resolve_work_dir(spark, work_dir), site.league()
    )
    return backfill(job, site.table("link_lines"))


STREAM_LEAGUE_RANK_SQL = f"""
WITH {sql.LEAGUES_CTES}
SELECT *, row_number() OVER (ORDER BY cnt, page) - 1 AS rank FROM featured_counts"""


def stream_hourly_link_edits(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count hourly link adds and removes per target page, dropping edits over 24 hours late."""
    job = edits.HourlyLinkEditsStream(spark, resolve_work_dir(spark, work_dir))
    return backfill(job, Site(spark, site_dir).edits())


STREAM_HOURLY_LINK_EDITS_SQL = f"""
WITH {sql.VALID_EDITS_CTES}
SELECT date_trunc('hour', edited_at) AS hour_start, dst AS page,
       count(*) FILTER (is_add) AS adds, count(*) FILTER (NOT is_add) AS removes
FROM edits WHERE received_at <= edited_at + INTERVAL 24 HOURS GROUP BY ALL"""


def stream_edit_sessions(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each page's edits, starting a new session after a gap of over 30 minutes."""
    job = edits.EditSessionsStream(spark, resolve_work_dir(spark, work_dir))
    return backfill(job, Site(spark, site_dir).edits())


STREAM_EDIT_SESSIONS_SQL = f"""
WITH {sql.VALID_EDITS_CTES},
pauses AS (
  SELECT *, edited_at > lag(edited_at) OVER (PARTITION BY src ORDER BY edited_at)
                        + INTERVAL 30 MINUTES AS paused
  FROM edits),
numbered AS (
  SELECT *, count(*) FILTER (paused) OVER (PARTITION BY src ORDER BY edited_at) AS session_no
  FROM pauses)
SELECT src, min(edited_at) AS started_at, max(edited_at) AS ended_at,
       count(*) FILTER (is_add) AS adds, count(*) FILTER (NOT is_add) AS removes
FROM numbered GROUP BY src, session_no"""


def stream_link_reverts(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find link additions that were reverted within an hour."""
    job = edits.LinkRevertsStream(spark, resolve_work_dir(spark, work_dir))
    return backfill(job, Site(spark, site_dir).edits())


STREAM_LINK_REVERTS_SQL = f"""
WITH {sql.VALID_EDITS_CTES}
SELECT a.edit_id AS add_id, r.edit_id AS remove_id, src, dst,
       a.edited_at AS added_at, r.edited_at AS removed_at
FROM edits a JOIN edits r USING (src, dst)
WHERE a.is_add AND NOT r.is_add AND (r.edited_at, r.edit_id) > (a.edited_at, a.edit_id)
  AND r.edited_at <= a.edited_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY a.edit_id ORDER BY r.edited_at, r.edit_id) = 1"""


def stream_link_state(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the latest state of each edited link."""
    job = edits.LinkStateStream(spark, resolve_work_dir(spark, work_dir))
    return backfill(job, Site(spark, site_dir).edits())


STREAM_LINK_STATE_SQL = f"""
WITH {sql.VALID_EDITS_CTES} SELECT src, dst, is_add AS present, edit_id, edited_at FROM last_edits"""
