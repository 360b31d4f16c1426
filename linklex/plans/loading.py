"""Queries that load, validate and write link dumps, leagues, stop word lists and count files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linklex.jobs import dumps
from linklex.operators import audits, links, names, saved_runs, tokens, word_counts
from linklex.plans import common_sql as sql
from linklex.plans.workspace import export_text, resolve_work_dir
from linklex.scratch import materialize, create_scratch_dir
from linklex.sources import counts, leagues, link_dump, sinks, text
from linklex.sources.site import Site


def text_scan(spark: SparkSession, site_dir: str) -> DataFrame:
    """Read the prose lines from text files."""
    return text.text_scan(spark, export_text(Site(spark, site_dir), "prose"))


TEXT_SCAN_SQL = "SELECT line FROM prose_lines WHERE line IS NOT NULL"


def adjacency_scan(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the integer dump into the ``adjacency`` and ``edges`` tables and return its links."""
    dump_paths = export_text(Site(spark, site_dir), "links")
    return _store_dump(link_dump.adjacency_scan(spark, dump_paths, "drop"), work_dir)


_NUMBERED_TARGETS = """
SELECT src, generate_subscripts(dsts, 1) - 1 AS pos, unnest(dsts) AS dst FROM {0}
UNION ALL SELECT src, NULL, NULL FROM {0} WHERE len(dsts) = 0"""

ADJACENCY_SCAN_SQL = f"WITH {sql.LINKS_CTES} {_NUMBERED_TARGETS.format('adjacency')}"


def adjacency_scan_named(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the named dump into the ``adjacency`` and ``edges`` tables and return its links."""
    dump_paths = export_text(Site(spark, site_dir), "named_links")
    return _store_dump(
        link_dump.adjacency_scan_named(spark, dump_paths, "drop"), work_dir
    )


ADJACENCY_SCAN_NAMED_SQL = (
    f"WITH {sql.NAMED_LINKS_CTES} {_NUMBERED_TARGETS.format('named_adjacency')}"
)


def stopword_scan(spark: SparkSession, site_dir: str) -> DataFrame:
    """Load the stop word file and count the occurrences of each stop word in the prose."""
    site = Site(spark, site_dir)
    stopwords_df = text.stopword_scan(spark, export_text(site, "stopwords"))
    words_df = tokens.normalize_tokens(tokens.tokenize(site.prose()))
    matched_df = word_counts.count_words(words_df).join(
        stopwords_df, "word", "left_semi"
    )
    return stopwords_df.distinct().join(matched_df, "word", "left").fillna(0)


STOPWORD_SCAN_SQL = f"""
WITH {sql.PROSE_WORDS_CTES}
SELECT DISTINCT word, coalesce(cnt, 0) AS cnt
FROM stop_words LEFT JOIN (SELECT word, count(*) AS cnt FROM all_tokens GROUP BY word) USING (word)
WHERE word IS NOT NULL"""


def league_scan(spark: SparkSession, site_dir: str) -> DataFrame:
    """Read the members of the featured and named leagues, each using its own file layout."""
    ids_path, names_path = export_text(Site(spark, site_dir), "league", "named_league")

    def read_members(path: str, layout: leagues.LeagueLayout) -> DataFrame:
        pages_df = leagues.league_scan(spark, path, layout)
        return pages_df.select(lit(layout).alias("layout"), col("page").cast("string"))

    return read_members(ids_path, "tokens").unionByName(
        read_members(names_path, "lines")
    )


LEAGUE_SCAN_SQL = f"""
WITH {sql.LEAGUES_CTES}
SELECT 'tokens' AS layout, page::VARCHAR AS page
FROM league_tokens WHERE league = 'featured' AND page IS NOT NULL
UNION ALL SELECT 'lines', {sql.normalize_sql("line")} FROM named_league_lines WHERE line IS NOT NULL"""


def counts_scan(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse saved count files into typed rows, writing malformed lines to ``unreadable_lines``."""
    parsed_df = _parse_saved_runs(Site(spark, site_dir))
    malformed_df = parsed_df.filter(~col("readable")).select(
        *counts.RUN_COLUMNS, "line"
    )
    sinks.write_table(
        malformed_df, f"{resolve_work_dir(spark, work_dir)}/unreadable_lines"
    )
    return parsed_df.filter("readable").select(
        *counts.RUN_COLUMNS, "word", "page", "cnt"
    )


COUNTS_SCAN_SQL = f"WITH {sql.SAVED_COUNTS_CTES} FROM saved_counts"


def top_saved_counts(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each saved run's top ten and write one sorted file per run under ``top_counts``."""
    valid_df = _parse_saved_runs(Site(spark, site_dir)).filter("readable")
    top_df = materialize(saved_runs.top_per_run(valid_df))
    lines_df = top_df.withColumn("line", sinks.format_count_line("item", "cnt"))
    counts.archive_sink(
        lines_df, f"{resolve_work_dir(spark, work_dir)}/top_counts", order="pos"
    )
    return top_df


TOP_SAVED_COUNTS_SQL = f"""
WITH {sql.SAVED_COUNTS_CTES},
totals AS (
  SELECT run_name, key_kind, word, page, sum(cnt)::BIGINT AS cnt FROM saved_counts GROUP BY ALL),
best AS (
  FROM totals QUALIFY row_number() OVER (
    PARTITION BY run_name, key_kind ORDER BY cnt DESC, word DESC, page DESC) <= 10)
SELECT run_name, key_kind, coalesce(word, page::VARCHAR) AS item, cnt,
       row_number() OVER (PARTITION BY run_name, key_kind ORDER BY cnt, word, page) - 1 AS pos
FROM best"""


def counts_sink(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the documents' case-sensitive word counts to a count file and read them back."""
    output_path = f"{resolve_work_dir(spark, work_dir)}/document_counts"
    documents_df = Site(spark, site_dir).documents()
    sinks.counts_sink(word_counts.word_count(documents_df, "text"), output_path, "word")
    return counts.counts_scan(spark, output_path, "word")


COUNTS_SINK_SQL = f"""
SELECT word, count(*) AS cnt FROM (SELECT unnest({sql.split_prose_sql("text")}) AS word FROM documents)
WHERE {sql.normalize_sql("word")} NOT IN {sql.COMMON_WORDS} GROUP BY word"""


def keys_sink(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write every page ID in the link dump, one per line, and read them back."""
    output_path = f"{resolve_work_dir(spark, work_dir)}/page_ids"
    sinks.keys_sink(
        links.link_count(Site(spark, site_dir).adjacency()), output_path, "page"
    )
    return text.text_scan(spark, output_path).select(
        col("line").cast("bigint").alias("page")
    )


KEYS_SINK_SQL = f"WITH {sql.LINKS_CTES} FROM dump_pages"


def link_dump_validation(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count dump lines by file and validation status; write ``quarantine`` and ``clean_dump``."""
    lines_df = Site(spark, site_dir).table("link_lines")
    return dumps.quarantine_invalid_lines(lines_df, resolve_work_dir(spark, work_dir))


LINK_DUMP_VALIDATION_SQL = f"""
WITH {sql.LINKS_CTES},
judged AS (
  SELECT file_name, len(dsts) AS targets,
         CASE WHEN coalesce({sql.trim_sql("line")}, '') = '' THEN 'blank'
              WHEN NOT contains(line, ':') THEN 'no_colon'
              WHEN src IS NULL THEN 'bad_source'
              WHEN list_count(dsts) < len(dsts) THEN 'bad_target'
              WHEN len(string_split(line, ':')) > 2 THEN 'extra_fields'
              ELSE 'ok' END AS status
  FROM parsed_lines)
SELECT file_name, status, count(*) AS line_count,
       sum(if(status IN ('ok', 'extra_fields'), targets, 0))::BIGINT AS link_count
FROM judged GROUP BY file_name, status"""


def stop_list_audit(spark: SparkSession, site_dir: str) -> DataFrame:
    """Count the title tokens each stop word removes, and those it misses unless normalized."""
    site = Site(spark, site_dir)
    return audits.stop_list_audit(site.titles(), site.title_rules())


STOP_LIST_AUDIT_SQL = f"""
WITH {sql.TITLE_WORDS_CTES},
entries AS (
  SELECT word AS entry, {sql.normalize_sql("word")} AS form, count(*) AS copies
  FROM stop_list GROUP BY word)
SELECT entry, copies,
       (SELECT count(*) FROM title_tokens WHERE word = entry) AS removed,
       (SELECT count(*) FROM title_words WHERE word = form) AS missed
FROM entries"""


def league_audit(spark: SparkSession, site_dir: str) -> DataFrame:
    """List league members, flagging malformed, unknown, duplicate or no-outbound-link entries."""
    site = Site(spark, site_dir)
    return audits.league_audit(
        leagues.parse_league_tokens(site.table("league_lines")), site.adjacency()
    )


LEAGUE_AUDIT_SQL = f"""
WITH {sql.LEAGUES_CTES}
SELECT league, coalesce(page::VARCHAR, token) AS member, count(*) AS copies,
       coalesce(cnt, 0) AS out_links,
       CASE WHEN page IS NULL THEN 'not_integer' WHEN cnt IS NULL THEN 'unknown'
            WHEN cnt = 0 THEN 'no_links' ELSE 'ok' END AS status
FROM league_tokens LEFT JOIN out_counts USING (page) WHERE token <> '' GROUP BY ALL"""


def resolve_named_links(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resolve named links to page IDs, and write ``resolved_dump`` and ``unresolved_names``."""
    site = Site(spark, site_dir)
    output_dir = resolve_work_dir(spark, work_dir)
    lookup_df = materialize(names.build_name_lookup(site.titles()))
    resolved_df = materialize(names.resolve_links(site.named_adjacency(), lookup_df))
    sinks.dump_sink(
        names.resolved_adjacency(resolved_df), f"{output_dir}/resolved_dump"
    )
    sinks.write_table(
        names.unresolved_names(resolved_df, lookup_df), f"{output_dir}/unresolved_names"
    )
    return resolved_df


RESOLVE_NAMED_LINKS_SQL = f"""
WITH {sql.NAMED_LINKS_CTES},
directory AS (
  SELECT {sql.normalize_sql("line")} AS name, min(page_id) AS id
  FROM page_titles GROUP BY name HAVING count(*) = 1)
SELECT l.src AS src_name, l.dst AS dst_name, s.id AS src, d.id AS dst, count(*) AS cnt
FROM named_links l LEFT JOIN directory s ON s.name = l.src LEFT JOIN directory d ON d.name = l.dst
GROUP BY ALL"""


def _store_dump(adjacency_df: DataFrame, work_dir: str | None) -> DataFrame:
    output_dir = resolve_work_dir(adjacency_df.sparkSession, work_dir)
    return links.explode_links_with_position(
        dumps.write_adjacency_tables(adjacency_df, output_dir)
    )


def _parse_saved_runs(site: Site) -> DataFrame:
    archive_dir = f"{create_scratch_dir(site.spark, 'saved').path}/runs"
    counts.archive_sink(
        site.table("saved_count_lines").dropna(subset="line"), archive_dir
    )
    return counts.parse_counts(counts.archive_scan(site.spark, archive_dir))
