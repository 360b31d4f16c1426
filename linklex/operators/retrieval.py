"""Ranked page retrieval: exact BM25 top-N results, with MaxScore pruning of frequent terms.

The index stores a *champion list* for each term: its few highest-scoring pages. These give an upper
bound on the term's contribution to any score, and a lower bound (the threshold) on a query's N-th
best score. Only the rarer query terms are then scanned. Frequent terms whose upper bounds sum to
less than the threshold cannot put a page in the top N on their own, so they are only looked up for
candidate pages (Turtle and Flood, 1995).

When many queries would scan the same frequent terms, that shared prefix (*stem*) is run once as a
subquery. A page with no other query term can only be in the query's top N if it is in the stem's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from linklex.operators.ranking import DEFAULT_TOP_N, validate_top_n, top_per_group
from linklex.operators.shelves import top_pages_per_shard
from linklex.operators.skew import salted_join
from linklex.operators.tokens import prose_words
from linklex.scratch import materialize, eager_shuffle_cleanup, scratch_scope
from linklex.sources.sinks import is_complete, staged_folder, write_table
from linklex.sources.word_index import index_scan, index_sink

# BM25 parameters: term frequency saturation and document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75

# To run as a subquery, a stem needs this many queries sharing it and this many pages per term.
MIN_STEM_QUERIES = 4
STEM_PAGES = 500

# Scores equal to this many decimals are tied. Bounds use a wider tolerance so no tie is pruned.
_SCORE_DECIMALS = 9
_SCORE_TOLERANCE = 1e-8

_POSTINGS_SCHEMA = "word STRING, page_id BIGINT, saturation DOUBLE"
_CHAMPIONS_SCHEMA = (
    "word STRING, page_id BIGINT, page_count BIGINT, score DOUBLE, place BIGINT"
)
_SUMMARY_SCHEMA = "pages BIGINT, champions INT"


def build_search_index(
    lines: DataFrame, path: str, champions_per_word: int = DEFAULT_TOP_N
) -> SearchIndex:
    """Index ``page_id, line`` rows and write the result atomically to the new directory ``path``.

    Duplicate rows are all counted, and rows with a null are ignored. Searches for up to
    ``champions_per_word`` results are the cheapest to run.
    """
    spark = lines.sparkSession
    with staged_folder(spark, path) as staging_dir, scratch_scope(
        spark
    ), eager_shuffle_cleanup(spark):
        words = prose_words(lines.filter(col("page_id").isNotNull()))
        term_freqs = materialize(
            words.groupBy("word", "page_id").agg(count("*").alias("cnt"))
        )
        page_lengths = materialize(
            term_freqs.groupBy("page_id").agg(F.sum("cnt").alias("length"))
        )
        num_pages, mean_length = page_lengths.agg(count("*"), avg("length")).first()
        length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / lit(mean_length))
        saturation = ((BM25_K1 + 1) * col("cnt") / (col("cnt") + length_norm)).alias(
            "saturation"
        )
        postings = salted_join(term_freqs, page_lengths, "page_id").select(
            "word", "page_id", saturation
        )

        stored = index_sink(materialize(postings), f"{staging_dir}/postings")
        write_table(
            _top_by_score(
                _score_postings(stored, num_pages), "word", champions_per_word
            ),
            f"{staging_dir}/champions",
        )
        summary = lit(num_pages).cast("bigint").alias("pages"), lit(
            champions_per_word
        ).alias("champions")
        write_table(
            spark.range(1, numPartitions=1).select(*summary), f"{staging_dir}/summary"
        )
    return SearchIndex(spark, path)


class SearchIndex:
    """A self-contained index directory written by ``build_search_index``."""

    def __init__(self, spark: SparkSession, path: str):
        if not is_complete(spark, path):
            raise FileNotFoundError(f"{path} holds no finished search index")
        self._spark, self._path = spark, path
        self._pages, self._champions_per_word = self._table(
            "summary", _SUMMARY_SCHEMA
        ).first()

    def search(self, lines: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
        """Return the top ``n`` pages per distinct ``line`` as ``search, page_id, score, place``.

        A page must contain at least one search term, and ties go to the larger page id. Searches
        with the same set of indexed terms are evaluated once.
        """
        validate_top_n(n)
        words = prose_words(lines.select(col("line").alias("search"), "line"))
        search_terms = materialize(words.select("search", "word").distinct())
        champions = materialize(self._champions(search_terms, n))
        searches = _with_indexed_terms(search_terms, champions)
        # Single-term searches are answered from the champion lists and need no postings.
        multi_term_words = searches.filter(size("terms") > 1).select(inline("terms"))
        with eager_shuffle_cleanup(self._spark):
            return _execute_searches(
                searches, champions, materialize(self._postings(multi_term_words)), n
            )

    def _champions(self, words: DataFrame, n: int) -> DataFrame:
        if n > self._champions_per_word:
            return _top_by_score(self._postings(words), "word", n)
        stored = self._table("champions", _CHAMPIONS_SCHEMA).filter(col("place") <= n)
        return stored.join(words.select("word").distinct(), "word", "left_semi")

    def _postings(self, words: DataFrame) -> DataFrame:
        stored = index_scan(
            self._spark, f"{self._path}/postings", _POSTINGS_SCHEMA, words
        )
        return _score_postings(stored, self._pages)

    def _table(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._path}/{name}")


def _score_postings(postings: DataFrame, num_pages: int) -> DataFrame:
    idf = log(1 + (num_pages - col("page_count") + 0.5) / (col("page_count") + 0.5))
    score = (idf * col("saturation")).alias("score")
    return postings.select("word", "page_id", "page_count", score)


def _top_by_score(scores: DataFrame, group_col: str, n: int) -> DataFrame:
    return top_per_group(
        scores, [group_col], [F.round("score", _SCORE_DECIMALS), "page_id"], n
    )


def _with_indexed_terms(search_terms: DataFrame, champions: DataFrame) -> DataFrame:
    """Return each ``search`` with its ``terms``, most frequent first, and their ``word_set`` key."""
    upper_bound = (col("score") + _SCORE_TOLERANCE).alias("ceiling")
    lexicon = champions.filter(col("place") == 1).select(
        "word", "page_count", upper_bound
    )
    sorted_terms = sort_array(
        collect_list(struct("page_count", "word", "ceiling")), False
    )
    return materialize(
        salted_join(search_terms, lexicon, "word")
        .groupBy("search")
        .agg(sorted_terms.alias("terms"))
        .withColumn("word_set", array_join("terms.word", " "))
    )


def _execute_searches(
    searches: DataFrame, champions: DataFrame, postings: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` pages per ``search``, running one ``query`` per distinct word set."""
    word_sets = searches.select("word_set", "terms").dropDuplicates(["word_set"])
    queries = materialize(word_sets.withColumn("query", monotonically_increasing_id()))
    terms = materialize(_plan_terms(queries, champions, n))
    # The most frequent term is a one-word stem whose top N is already in its champion list.
    first_term_hits = salted_join(
        terms.filter(col("pos") == 0), champions.drop("page_count"), "word"
    )
    single_term_hits = first_term_hits.filter(col("words") == 1).select(
        "query", "page_id", "score"
    )
    candidates = first_term_hits.filter(col("words") > 1).select("query", "page_id")
    terms = terms.filter(col("words") > 1)

    if not (stems := _find_shared_stems(queries, terms)).isEmpty():
        stem_hits = _execute_searches(stems, champions, postings, n)
        candidates = candidates.union(stem_hits.select("search", "page_id"))
        stem_sizes = stems.select("search", size("terms")).toDF("query", "stem_size")
        is_scanned = col("is_scanned") & (col("pos") >= zeroifnull("stem_size"))
        terms = terms.join(stem_sizes, "query", "left").withColumn(
            "is_scanned", is_scanned
        )

    shard_hits = top_pages_per_shard(terms, candidates, postings, n, _SCORE_DECIMALS)
    top_hits = _top_by_score(single_term_hits.union(shard_hits), "query", n)
    results = materialize(top_hits.join(queries.select("query", "word_set"), "query"))
    search_results = salted_join(
        searches.select("search", "word_set"), results, "word_set"
    )
    return search_results.select("search", "page_id", "score", "place")


def _plan_terms(queries: DataFrame, champions: DataFrame, n: int) -> DataFrame:
    """Return each ``query, word`` with its score threshold (``floor``) and ``is_scanned`` flag."""
    terms = queries.select("query", size("terms").alias("words"), posexplode("terms"))
    terms = terms.select("query", "words", "pos", "col.*")
    lower_bounds = _sum_scores(salted_join(terms, champions.drop("page_count"), "word"))
    threshold = (col("score") - _SCORE_TOLERANCE).alias("floor")
    thresholds = (
        _top_by_score(lower_bounds, "query", n)
        .filter(col("place") == n)
        .select("query", threshold)
    )

    query_window = Window.partitionBy("query")
    is_after_first = col("pos") > 0
    can_reach_threshold = F.sum("ceiling").over(query_window.orderBy("pos")) >= col(
        "floor"
    )
    # Scanning a term is cheaper than per-candidate lookups if it has fewer postings than candidates.
    candidate_count = F.sum(when(col("is_vital"), col("page_count")).otherwise(0)).over(
        query_window
    )
    return (
        terms.join(thresholds, "query", "left")
        .fillna({"floor": 0.0})
        .withColumn("is_vital", is_after_first & can_reach_threshold)
        .withColumn(
            "is_scanned", is_after_first & (col("page_count") <= candidate_count)
        )
    )


def _find_shared_stems(queries: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each query's longest stem worth running separately, with the query id as ``search``."""
    is_costly = col("is_scanned") & (col("page_count") >= STEM_PAGES)
    stem_ends = terms.filter(is_costly & (col("pos") + 1 < col("words")))
    if stem_ends.isEmpty():
        return stem_ends
    stems = materialize(
        stem_ends.join(queries, "query")
        .select("query", F.slice("terms", 1, col("pos") + 1).alias("terms"))
        .withColumn("word_set", array_join("terms.word", " "))
    )
    frequent_stems = (
        stems.groupBy("word_set").count().filter(col("count") >= MIN_STEM_QUERIES)
    )
    shared_stems = salted_join(stems, frequent_stems, "word_set", "left_semi")
    longest_stem_aggs = (F.max(name).alias(name) for name in ("word_set", "terms"))
    return materialize(
        shared_stems.groupBy(col("query").alias("search")).agg(*longest_stem_aggs)
    )


def _sum_scores(scores: DataFrame) -> DataFrame:
    return scores.groupBy("query", "page_id").agg(F.sum("score").alias("score"))
