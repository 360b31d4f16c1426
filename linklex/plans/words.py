"""Word-level queries over titles and prose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linklex.jobs import words as jobs
from linklex.jobs.stores import WordCountStore
from linklex.operators import (
    phrases,
    ranking,
    spelling,
    tokens,
    topics,
    vocabulary,
    word_counts,
)
from linklex.plans import common_sql as sql
from linklex.plans.workspace import export_text, resolve_work_dir
from linklex.scratch import materialize
from linklex.sources.counts import counts_scan, parse_counts
from linklex.sources.sinks import counts_sink
from linklex.sources.site import Site


def tokenize(spark: SparkSession, site_dir: str) -> DataFrame:
    """Split the prose into raw tokens, each with its position in the line."""
    return tokens.tokenize(Site(spark, site_dir).prose())


TOKENIZE_SQL = f"""
SELECT page_id, line_no, generate_subscripts(runs, 1) - 1 AS pos, unnest(runs) AS token
FROM (SELECT *, {sql.split_prose_sql("line")} AS runs FROM prose_lines)"""


def normalize_tokens(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return each prose token with its trimmed, lowercased form."""
    return tokens.normalize_tokens(tokenize(spark, site_dir))


NORMALIZE_TOKENS_SQL = (
    f"SELECT *, {sql.normalize_sql('token')} AS word FROM ({TOKENIZE_SQL})"
)


def common_word_filter(spark: SparkSession, site_dir: str) -> DataFrame:
    """Remove built-in stop words from the prose tokens, preserving the original case."""
    return tokens.remove_common_words(tokenize(spark, site_dir))


COMMON_WORD_FILTER_SQL = f"""
SELECT * EXCLUDE (word) FROM ({NORMALIZE_TOKENS_SQL}) WHERE word NOT IN {sql.COMMON_WORDS}"""


def title_tokens(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return each title token with its normalized form and a stop word flag."""
    site = Site(spark, site_dir)
    return tokens.title_tokens(
        site.titles().select("page_id", "line"), site.title_rules()
    )


TITLE_TOKENS_SQL = f"""
WITH {sql.TITLE_WORDS_CTES}
SELECT page_id, pos, token, word, word IN (FROM stop_list) AS is_stop FROM title_tokens"""


def stopword_anti_join(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return the words of each title, excluding stop words."""
    site = Site(spark, site_dir)
    return tokens.title_words(
        site.titles().select("page_id", "line"), site.title_rules()
    )


STOPWORD_ANTI_JOIN_SQL = (
    f"WITH {sql.TITLE_WORDS_CTES} SELECT page_id, pos, word FROM title_words"
)


def word_count(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the case-sensitive prose word counts to a count file and read them back."""
    output_path = f"{resolve_work_dir(spark, work_dir)}/word_count"
    counts_sink(
        word_counts.word_count(Site(spark, site_dir).prose()), output_path, "word"
    )
    return counts_scan(spark, output_path, "word")


WORD_COUNT_SQL = f"WITH {sql.PROSE_WORDS_CTES} FROM token_counts"


def sorted_counts(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the prose word counts sorted by word in byte order, and return them with positions."""
    counts_df = materialize(word_counts.word_count(Site(spark, site_dir).prose()))
    counts_sink(counts_df, f"{resolve_work_dir(spark, work_dir)}/sorted_counts", "word")
    return ranking.sorted_counts(counts_df, "word")


SORTED_COUNTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY word) - 1 AS pos FROM ({WORD_COUNT_SQL})"""


def word_counts_merge(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the saved word counts, merge in the title counts once, and return per-word outcomes."""
    site = Site(spark, site_dir)
    saved_counts_df = parse_counts(
        site.table("saved_count_lines").filter(col("key_kind") == "word")
    )
    store = WordCountStore(spark, f"{resolve_work_dir(spark, work_dir)}/word_counts")
    store.load(saved_counts_df.filter("readable"))
    title_counts_df = word_counts.title_count(site.titles(), site.title_rules())
    return store.merge(title_counts_df, batch="titles", list_kept=True)


WORD_COUNTS_MERGE_SQL = f"""
WITH {sql.SAVED_COUNTS_CTES}, {sql.TITLE_WORDS_CTES},
earlier AS (
  SELECT word, sum(cnt)::BIGINT AS old_cnt FROM saved_counts WHERE key_kind = 'word' GROUP BY word)
SELECT word, old_cnt, t.cnt AS batch_cnt, coalesce(old_cnt, 0) + coalesce(t.cnt, 0) AS cnt,
       CASE WHEN old_cnt IS NULL THEN 'inserted' WHEN t.cnt IS NULL THEN 'kept'
            ELSE 'updated' END AS outcome
FROM earlier FULL JOIN title_counts t USING (word)"""


def top_words_per_page(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return the ten most frequent case-sensitive words for each page."""
    return word_counts.top_words_per_page(Site(spark, site_dir).prose())


TOP_WORDS_PER_PAGE_SQL = f"""
WITH {sql.PROSE_WORDS_CTES}
SELECT page_id, token AS word, count(*) AS cnt,
       row_number() OVER (PARTITION BY page_id ORDER BY count(*) DESC, token DESC) AS place
FROM prose_tokens WHERE page_id IS NOT NULL GROUP BY page_id, token QUALIFY place <= 10"""


def top_titles_per_topic(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return the ten most frequent title words for each topic."""
    site = Site(spark, site_dir)
    return topics.top_titles_per_topic(site.titles(), site.topics(), site.title_rules())


TOP_TITLES_PER_TOPIC_SQL = f"""
WITH {sql.TITLE_WORDS_CTES},
counts AS (
  SELECT coalesce(topic, 'unlabelled') AS topic, word, count(*) AS cnt
  FROM title_words LEFT JOIN page_topics USING (page_id) GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY topic ORDER BY cnt DESC, word DESC) AS place,
       cnt / sum(cnt) OVER (PARTITION BY topic) AS share
FROM counts QUALIFY place <= 10"""


def top_statistics_per_source(spark: SparkSession, site_dir: str) -> DataFrame:
    """Compute summary statistics of the top ten word counts for each document source."""
    return word_counts.top_statistics_per_source(Site(spark, site_dir).documents())


TOP_STATISTICS_PER_SOURCE_SQL = f"""
WITH words AS (
  SELECT coalesce(source, 'unknown') AS source, {sql.normalize_sql("token")} AS word
  FROM (SELECT source, unnest({sql.split_prose_sql("text")}) AS token FROM documents)),
best AS (
  SELECT source, count(*) AS cnt FROM words WHERE word <> '' AND word NOT IN {sql.COMMON_WORDS}
  GROUP BY source, word QUALIFY row_number() OVER (PARTITION BY source ORDER BY cnt DESC) <= 10)
SELECT source, (sum(cnt) // count(*))::BIGINT AS mean_cnt, sum(cnt)::BIGINT AS sum_cnt,
       min(cnt) AS min_cnt, max(cnt) AS max_cnt, max(cnt) - min(cnt) AS range_cnt
FROM best GROUP BY source"""


def word_count_statistics(spark: SparkSession, site_dir: str) -> DataFrame:
    """Compute the mean, variance and median of title word counts, overall and for the top ten."""
    site = Site(spark, site_dir)
    return vocabulary.describe_counts(
        word_counts.title_count(site.titles(), site.title_rules())
    )


WORD_COUNT_STATISTICS_SQL = f"""
WITH {sql.TITLE_WORDS_CTES}
SELECT scope, count(*) AS words, sum(cnt)::BIGINT AS total, min(cnt) AS min_cnt,
       max(cnt) AS max_cnt, count(*) FILTER (cnt = 1) AS singletons, avg(cnt) AS mean,
       var_pop(cnt) AS variance, median(cnt) AS median
FROM (SELECT 'all' AS scope, cnt FROM title_counts
      UNION ALL (SELECT 'top', cnt FROM title_counts ORDER BY cnt DESC LIMIT 10))
GROUP BY scope"""


def vocabulary_coverage(spark: SparkSession, site_dir: str) -> DataFrame:
    """Rank the prose words by frequency and compute their cumulative share of the text."""
    return vocabulary.vocabulary_coverage(
        word_counts.prose_count(Site(spark, site_dir).prose())
    )


VOCABULARY_COVERAGE_SQL = f"""
WITH {sql.PROSE_WORDS_CTES}
SELECT word, cnt, row_number() OVER falling AS place,
       (sum(cnt) OVER falling)::BIGINT AS running_cnt, running_cnt / sum(cnt) OVER () AS coverage
FROM prose_counts WINDOW falling AS (ORDER BY cnt DESC, word DESC)"""


def word_frequency_fit(spark: SparkSession, site_dir: str) -> DataFrame:
    """Fit Zipf's law to the prose word counts."""
    return vocabulary.fit_zipf(word_counts.prose_count(Site(spark, site_dir).prose()))


WORD_FREQUENCY_FIT_SQL = f"""
SELECT count(*) AS words,
       if(min(cnt) < max(cnt), regr_slope(ln(cnt), ln(place)), NULL) AS slope,
       if(min(cnt) < max(cnt), regr_intercept(ln(cnt), ln(place)), NULL) AS intercept,
       if(min(cnt) < max(cnt), regr_r2(ln(cnt), ln(place)), NULL) AS r_squared
FROM ({VOCABULARY_COVERAGE_SQL})"""


def case_variants(spark: SparkSession, site_dir: str) -> DataFrame:
    """Find prose words with multiple case variants, along with the most frequent variant."""
    return vocabulary.case_variants(
        word_counts.word_count(Site(spark, site_dir).prose())
    )


CASE_VARIANTS_SQL = f"""
WITH {sql.PROSE_WORDS_CTES}
SELECT word, count(*) AS spellings, sum(uses)::BIGINT AS cnt,
       first(token ORDER BY uses DESC, token DESC) AS usual, max(uses) AS usual_cnt
FROM (SELECT word, token, count(*) AS uses FROM prose_tokens GROUP BY ALL)
GROUP BY word HAVING count(*) >= 2"""


def word_collocations(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return the bigrams that occur at least five times, with their lift."""
    return phrases.word_collocations(Site(spark, site_dir).prose())


WORD_COLLOCATIONS_SQL = f"""
WITH sequences AS (
  SELECT [{sql.normalize_sql("run")} FOR run IN {sql.split_prose_sql("line")}] AS words FROM prose_lines),
pairs AS (
  SELECT first_word, second_word, count(*) AS cnt
  FROM (SELECT unnest(words) AS first_word, unnest(words[2:]) AS second_word FROM sequences)
  WHERE first_word <> '' AND first_word NOT IN {sql.COMMON_WORDS}
    AND second_word <> '' AND second_word NOT IN {sql.COMMON_WORDS}
  GROUP BY ALL)
SELECT *, cnt * sum(cnt) OVER ()
          / (sum(cnt) OVER (PARTITION BY first_word) * sum(cnt) OVER (PARTITION BY second_word))
          AS lift
FROM pairs QUALIFY cnt >= 5"""


def title_word_pairs(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return the word pairs that co-occur in at least two titles."""
    site = Site(spark, site_dir)
    return phrases.title_word_pairs(site.titles(), site.title_rules())


TITLE_WORD_PAIRS_SQL = f"""
WITH {sql.TITLE_WORDS_CTES},
uses AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS reach
  FROM (SELECT DISTINCT page_id, word FROM title_words))
SELECT a.word AS word_a, b.word AS word_b, count(*) AS together,
       count(*) / (a.reach + b.reach - count(*)) AS overlap
FROM uses a JOIN uses b ON a.page_id = b.page_id AND a.word < b.word
GROUP BY a.word, b.word, a.reach, b.reach HAVING count(*) >= 2"""


def title_prose_contrast(spark: SparkSession, site_dir: str) -> DataFrame:
    """Compute the ratio of each word's smoothed relative frequency in titles to that in prose."""
    site = Site(spark, site_dir)
    rules = site.title_rules()
    return vocabulary.title_prose_contrast(
        word_counts.title_count(site.titles(), rules),
        word_counts.title_count(site.prose(), rules),
    )


TITLE_PROSE_CONTRAST_SQL = f"""
WITH {sql.PROSE_BY_TITLE_RULES_CTES}
SELECT *, ((title_cnt + 1) / (sum(title_cnt) OVER () + count(*) OVER ()))
          / ((prose_cnt + 1) / (sum(prose_cnt) OVER () + count(*) OVER ())) AS ratio
FROM (SELECT word, coalesce(t.cnt, 0) AS title_cnt, coalesce(p.cnt, 0) AS prose_cnt
      FROM title_counts t FULL JOIN ruled_prose_counts p USING (word))"""


def spelling_corrections(spark: SparkSession, site_dir: str) -> DataFrame:
    """Find each prose word's best correction: within edit distance 2, at least 10x as frequent."""
    words_df = tokens.prose_words(Site(spark, site_dir).prose())
    return spelling.spelling_corrections(word_counts.count_words(words_df))


# DuckDB's levenshtein works on bytes. Find candidate pairs with non-ASCII characters masked as '?',
# then compute the exact distance by mapping each distinct character (up to 127) to a unique byte.
SPELLING_CORRECTIONS_SQL = rf"""
WITH {sql.PROSE_WORDS_CTES},
blurred AS (SELECT *, regexp_replace(word, '[^\x00-\x7F]', '?', 'g') AS blur FROM prose_counts),
pairs AS MATERIALIZED (
  SELECT a.word, a.cnt, b.word AS correction, b.cnt AS correction_cnt,
         array_to_string(list_distinct(string_split(a.word || b.word, '')), '') AS letters,
         array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
  FROM blurred a JOIN blurred b ON b.cnt >= 10 * a.cnt
  WHERE if(abs(strlen(a.blur) - strlen(b.blur)) <= 2, levenshtein(a.blur, b.blur) <= 2, false))
SELECT word, cnt, correction, correction_cnt,
       levenshtein(translate(word, letters, bytes), translate(correction, letters, bytes))::INT
         AS distance
FROM pairs WHERE distance <= 2
QUALIFY row_number() OVER (
  PARTITION BY word ORDER BY distance, correction_cnt DESC, correction DESC) = 1"""


def repeated_phrases(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the maximal repeated phrases in the prose and write them to a count file."""
    output_path = f"{resolve_work_dir(spark, work_dir)}/repeated_phrases"
    return jobs.write_repeated_phrases(Site(spark, site_dir).prose(), output_path)


# Extend each phrase one word at a time while it repeats and is not always preceded by the same word.
REPEATED_PHRASES_SQL = f"""
WITH RECURSIVE
lines AS (
  SELECT row_number() OVER () AS line_id, page_id, {sql.split_prose_sql("line")} AS runs
  FROM prose_lines),
tokens AS (
  SELECT line_id, page_id, place, {sql.normalize_sql("token")} AS word
  FROM (SELECT *, generate_subscripts(runs, 1) AS place, unnest(runs) AS token FROM lines)),
spots AS MATERIALIZED (
  SELECT line_id, page_id, row_number() OVER line AS pos, lag(word) OVER line AS word_before,
         lead(word) OVER line AS word_after, word
  FROM tokens WHERE word <> '' WINDOW line AS (PARTITION BY line_id ORDER BY place)),
grown(line_id, page_id, pos, word_before, word_after, phrase, words) AS (
  SELECT *, 1::BIGINT FROM spots
  UNION ALL
  SELECT s.line_id, s.page_id, s.pos, g.word_before, s.word_after, phrase || ' ' || word, words + 1
  FROM (FROM grown QUALIFY count(*) OVER (PARTITION BY phrase)
          > greatest(1, count(word_before) OVER (PARTITION BY phrase, word_before))) g
  JOIN spots s ON s.line_id = g.line_id AND s.pos = g.pos + 1)
SELECT phrase, words, count(*) AS cnt, count(DISTINCT page_id) AS page_count
FROM grown WHERE words >= 3 GROUP BY phrase, words
HAVING cnt >= 2 AND (count(word_before) < cnt OR count(DISTINCT word_before) > 1)
                AND (count(word_after) < cnt OR count(DISTINCT word_after) > 1)"""


def title_word_bursts(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect bursts: consecutive weeks when a word appears in new titles at twice its base rate."""
    site = Site(spark, site_dir)
    output_path = f"{resolve_work_dir(spark, work_dir)}/title_word_bursts"
    stopwords, delimiters = export_text(site, "stopwords", "delimiters")
    titles_path = site.path("page_titles")
    return jobs.title_word_bursts(
        spark, titles_path, output_path, stopwords=stopwords, delimiters=delimiters
    )


# Viterbi search: per word and week, keep the lowest-cost path ending in each state (normal, burst).
TITLE_WORD_BURSTS_SQL = f"""
WITH RECURSIVE {sql.TITLE_WORDS_CTES},
dated AS (
  SELECT page_id, date_trunc('week', make_timestamp(epoch_us(created_at)))::DATE AS week
  FROM page_titles WHERE created_at IS NOT NULL),
weeks AS (SELECT week, count(*) AS d, rank() OVER (ORDER BY week) AS t FROM dated GROUP BY week),
hits AS (
  SELECT word, week, count(DISTINCT page_id) AS pages
  FROM title_words JOIN dated USING (page_id) GROUP BY word, week),
rates AS (
  SELECT word, sum(pages) / (SELECT sum(d) FROM weeks) AS p FROM hits GROUP BY word HAVING p < 0.5),
series AS MATERIALIZED (
  SELECT word, week, t, coalesce(pages, 0) AS r,
         r * ln(2) + (d - r) * ln((1 - 2 * p) / (1 - p)) AS saving
  FROM rates CROSS JOIN weeks LEFT JOIN hits USING (word, week)),
markings(word, t, cost, marked) AS (
  SELECT word, 0::BIGINT, 0::DOUBLE, []::BIGINT[] FROM rates
  UNION ALL
  SELECT s.word, s.t,
         cost + bursts::INT * ((m.t NOT IN marked)::INT * burst_cost - saving) AS total,
         if(bursts, list_append(marked, s.t), marked) AS extended
  FROM markings m JOIN series s ON s.word = m.word AND s.t = m.t + 1,
       (SELECT unnest([false, true]) AS bursts, ln(max(t)) AS burst_cost FROM weeks)
  QUALIFY row_number() OVER (
    PARTITION BY s.word, bursts ORDER BY round(total, 9), len(extended)) = 1),
cheapest AS (
  FROM markings WHERE t = (SELECT max(t) FROM weeks)
  QUALIFY row_number() OVER (PARTITION BY word ORDER BY round(cost, 9), len(marked)) = 1),
bursting AS (
  SELECT *, t - row_number() OVER (PARTITION BY word ORDER BY t) AS burst
  FROM (SELECT word, unnest(marked) AS t FROM cheapest) JOIN series USING (word, t))
SELECT word, min(week) AS first_week, max(week) AS last_week, sum(r)::BIGINT AS page_count,
       sum(saving) AS weight
FROM bursting GROUP BY word, burst"""
