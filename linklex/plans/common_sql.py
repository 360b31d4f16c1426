"""Common table expressions shared by the reference SQL queries (DuckDB dialect)."""

from __future__ import annotations


def trim_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing U+0000 to U+0020 characters from ``expr``."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def normalize_sql(expr: str) -> str:
    """Build SQL that trims and lowercases ``expr``."""
    return f"lower({trim_sql(expr)})"


def parse_integer_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a 64-bit integer, yielding null if it is invalid."""
    digits = rf"regexp_extract({expr}, '^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$', 1)"
    return f"TRY_CAST({digits} AS BIGINT)"


def split_prose_sql(expr: str) -> str:
    """Build SQL that splits ``expr`` into tokens on the built-in delimiters."""
    return rf"regexp_extract_all({expr}, '[^ \t\r\n,;.?!\-:@\[\](){{}}_*/]+')"


def split_by_site_delimiters_sql(expr: str) -> str:
    """Build SQL that splits ``expr`` on the site's delimiters. Requires ``TITLE_WORDS_CTES``."""
    delimiters = "(SELECT marks FROM delimiters)"
    newline_delimited = (
        f"translate({expr}, {delimiters}, repeat(chr(10), length({delimiters})))"
    )
    return rf"regexp_extract_all({newline_delimited}, '[^\r\n]+')"


COMMON_WORDS = (
    "('the', 'a', 'an', 'and', 'of', 'to', 'in', 'am', 'is', 'are', 'at', 'not')"
)

TITLE_WORDS_CTES = f"""
delimiters AS (SELECT coalesce(string_agg(line, ''), '') AS marks FROM delimiter_lines),
stop_list AS (SELECT word FROM stop_words WHERE word IS NOT NULL),
title_runs AS (SELECT page_id, created_at, {split_by_site_delimiters_sql("line")} AS runs FROM page_titles),
title_tokens AS (
  SELECT *, {normalize_sql("token")} AS word
  FROM (SELECT page_id, created_at, generate_subscripts(runs, 1) - 1 AS pos, unnest(runs) AS token
        FROM title_runs)),
title_words AS (SELECT * FROM title_tokens WHERE word NOT IN (FROM stop_list)),
title_counts AS (SELECT word, count(*) AS cnt FROM title_words GROUP BY word)"""

PROSE_BY_TITLE_RULES_CTES = f"""{TITLE_WORDS_CTES},
ruled_prose_counts AS (
  SELECT word, count(*) AS cnt
  FROM (SELECT {normalize_sql("token")} AS word
        FROM (SELECT unnest({split_by_site_delimiters_sql("line")}) AS token FROM prose_lines))
  WHERE word NOT IN (FROM stop_list) GROUP BY word)"""

PROSE_WORDS_CTES = f"""
all_tokens AS (
  SELECT *, {normalize_sql("token")} AS word
  FROM (SELECT page_id, line_no, unnest({split_prose_sql("line")}) AS token FROM prose_lines)),
prose_tokens AS (SELECT * FROM all_tokens WHERE word NOT IN {COMMON_WORDS}),
prose_words AS (SELECT * FROM prose_tokens WHERE word <> ''),
token_counts AS (SELECT token AS word, count(*) AS cnt FROM prose_tokens GROUP BY token),
prose_counts AS (SELECT word, count(*) AS cnt FROM prose_words GROUP BY word)"""

_SOURCE_FIELD = "split_part(line, ':', 1)"
_TARGET_FIELD = "split_part(line, ':', 2)"
_TARGET_TOKENS = f"regexp_extract_all({trim_sql(_TARGET_FIELD)}, '[^ ]+')"

LINKS_CTES = f"""
parsed_lines AS (
  SELECT file_name, line, {parse_integer_sql(_SOURCE_FIELD)} AS src,
         [{parse_integer_sql("piece")} FOR piece IN {_TARGET_TOKENS}] AS dsts
  FROM link_lines),
adjacency AS (
  SELECT src, dsts FROM parsed_lines
  WHERE contains(line, ':') AND src IS NOT NULL AND list_count(dsts) = len(dsts)),
links AS (SELECT src, unnest(dsts) AS dst FROM adjacency),
dump_pages AS (SELECT src AS page FROM adjacency UNION SELECT dst FROM links),
link_counts AS (
  SELECT page, count(dst) AS cnt FROM dump_pages LEFT JOIN links ON dst = page GROUP BY page),
out_counts AS (
  SELECT page, count(src) AS cnt FROM dump_pages LEFT JOIN links ON src = page GROUP BY page),
simple_links AS (SELECT DISTINCT src, dst FROM links WHERE src <> dst),
neighbours AS (SELECT src, dst FROM simple_links UNION SELECT dst, src FROM simple_links)"""

NAMED_LINKS_CTES = f"""
named_adjacency AS (
  SELECT {normalize_sql(_SOURCE_FIELD)} AS src,
         [{normalize_sql("piece")} FOR piece IN {_TARGET_TOKENS}] AS dsts
  FROM named_link_lines WHERE contains(line, ':')),
named_links AS (SELECT src, unnest(dsts) AS dst FROM named_adjacency)"""

LEAGUES_CTES = f"""{LINKS_CTES},
league_tokens AS (
  SELECT league, {trim_sql("piece")} AS token, {parse_integer_sql("piece")} AS page
  FROM (SELECT league, unnest(string_split(line, ' ')) AS piece FROM league_lines)),
members AS (SELECT DISTINCT league, page FROM league_tokens WHERE page IS NOT NULL),
featured AS (SELECT page FROM members WHERE league = 'featured'),
featured_counts AS (
  SELECT dst AS page, count(*) AS cnt FROM links WHERE src IN (FROM featured) GROUP BY dst)"""

SAVED_COUNTS_CTES = rf"""
saved_fields AS (
  SELECT run_name, key_kind, regexp_extract(line, '(?s)^(.*)\t', 1) AS key_text,
         regexp_extract(line, '[^\t]*$') AS count_text
  FROM saved_count_lines WHERE contains(line, chr(9))),
saved_counts AS (
  SELECT * FROM (
    SELECT run_name, key_kind,
           CASE WHEN key_kind = 'word' THEN key_text END AS word,
           CASE WHEN key_kind = 'page' THEN {parse_integer_sql("key_text")} END AS page,
           {parse_integer_sql("count_text")} AS cnt
    FROM saved_fields)
  WHERE cnt IS NOT NULL AND (word IS NOT NULL OR page IS NOT NULL))"""

VALID_EDITS_CTES = """
edits AS (
  SELECT DISTINCT edit_id, src, dst, edit_kind = 'add' AS is_add,
         make_timestamp(epoch_us(edited_at)) AS edited_at,
         make_timestamp(epoch_us(received_at)) AS received_at
  FROM link_edits
  WHERE src IS NOT NULL AND dst IS NOT NULL AND edited_at IS NOT NULL
    AND edit_kind IN ('add', 'remove')),
last_edits AS (
  SELECT * FROM edits
  QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY edited_at DESC, edit_id DESC) = 1)"""
