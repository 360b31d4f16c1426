"""Batch queries that apply the change feed of link edits to the dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linklex.jobs.stores import CountedLinkStore, LinkStore
from linklex.operators import edits
from linklex.operators.links import explode_links
from linklex.plans import common_sql as sql
from linklex.plans.workspace import resolve_work_dir
from linklex.sources.sinks import write_table
from linklex.sources.site import Site


def link_dump_upsert(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge all edits into the stored dump and return the site's current links."""
    site = Site(spark, site_dir)
    store = LinkStore(spark, resolve_work_dir(spark, work_dir))
    store.load(site.adjacency())
    store.apply(site.edits(), batch="feed")
    return store.links()


LINK_DUMP_UPSERT_SQL = f"""
WITH {sql.LINKS_CTES}, {sql.VALID_EDITS_CTES}
SELECT src, dst, edited_at AS added_at
FROM (SELECT DISTINCT src, dst FROM links) FULL JOIN last_edits USING (src, dst)
WHERE coalesce(is_add, true)"""


def link_count_refresh(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the stored inbound link counts and return the pages whose count changed."""
    site = Site(spark, site_dir)
    store = CountedLinkStore(spark, resolve_work_dir(spark, work_dir))
    store.load(site.adjacency())
    return store.apply(site.edits(), batch="feed")


LINK_COUNT_REFRESH_SQL = f"""
WITH earlier AS (
  WITH {sql.LINKS_CTES} SELECT dst AS page, count(DISTINCT src) AS cnt FROM links GROUP BY dst),
later AS (SELECT dst AS page, count(*) AS cnt FROM ({LINK_DUMP_UPSERT_SQL}) GROUP BY dst)
SELECT page, coalesce(earlier.cnt, 0) AS old_cnt, coalesce(later.cnt, 0) AS new_cnt,
       CASE WHEN new_cnt = 0 THEN 'orphaned' WHEN old_cnt = 0 THEN 'first_linked'
            WHEN new_cnt > old_cnt THEN 'up' ELSE 'down' END AS outcome
FROM earlier FULL JOIN later USING (page) WHERE old_cnt <> new_cnt"""


def link_history(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build each link's validity intervals (SCD Type 2) and write the ``link_history`` table."""
    site = Site(spark, site_dir)
    history = edits.build_link_history(
        explode_links(site.adjacency()), edits.filter_valid_edits(site.edits())
    )
    return write_table(history, f"{resolve_work_dir(spark, work_dir)}/link_history")


LINK_HISTORY_SQL = f"""
WITH {sql.LINKS_CTES}, {sql.VALID_EDITS_CTES},
timeline AS (
  SELECT src, dst, edited_at, edit_id, is_add FROM edits
  UNION SELECT src, dst, NULL, NULL, true FROM links),
flips AS (
  FROM timeline QUALIFY is_add <> lag(is_add, 1, false) OVER (
    PARTITION BY src, dst ORDER BY edited_at NULLS FIRST, edit_id))
SELECT src, dst, count(*) FILTER (is_add) OVER life AS period_no, edited_at AS valid_from,
       lead(edited_at) OVER life AS valid_to
FROM flips WINDOW life AS (PARTITION BY src, dst ORDER BY edited_at NULLS FIRST, edit_id)
QUALIFY is_add"""


def weekly_rank_moves(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return each week's top ten pages by net link gain, with their rank in the previous week."""
    return edits.weekly_rank_moves(
        edits.filter_valid_edits(Site(spark, site_dir).edits())
    )


WEEKLY_RANK_MOVES_SQL = f"""
WITH {sql.VALID_EDITS_CTES},
gains AS (
  SELECT date_trunc('week', edited_at)::DATE AS week_start, dst AS page,
         sum(if(is_add, 1, -1))::BIGINT AS gain
  FROM edits GROUP BY ALL),
charts AS (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, page DESC) AS place
  FROM gains)
SELECT c.*, p.place AS previous_place
FROM charts c LEFT JOIN charts p ON p.page = c.page AND p.week_start = c.week_start - 7
WHERE c.place <= 10"""
