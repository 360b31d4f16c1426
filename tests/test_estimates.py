"""Test that each approximate query stays within its documented error bound."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, when

from linklex.operators import sketches
from linklex.plans import common_sql as sql
from linklex.plans import estimates
from tests.support import rows, fetch_sql_rows


@pytest.fixture(params=["medium_site", "odd_site"])
def site(request):
    return request.getfixturevalue(request.param)


def test_vocabulary_sketches_and_their_union_are_within_error_bound(
    spark, site, tmp_path
):
    query = f"""
        WITH {sql.PROSE_WORDS_CTES} SELECT coalesce(topic, 'unlabelled'), word
        FROM prose_words LEFT JOIN page_topics USING (page_id)"""
    word_counts = defaultdict(Counter)
    for topic, word in fetch_sql_rows(site, query):
        word_counts["topic", topic][word] += 1
        word_counts["all", "all"][word] += 1

    def assert_close(occurrences, distinct_words, exact_counts):
        assert occurrences == exact_counts.total()
        assert distinct_words == pytest.approx(len(exact_counts), rel=0.05, abs=2)

    actual = rows(estimates.approx_vocabulary_size(spark, site, str(tmp_path)))
    assert sorted(row[:2] for row in actual) == sorted(word_counts)
    for scope, topic, *metrics in actual:
        assert_close(*metrics, word_counts[scope, topic])

    sketches_df = spark.read.parquet(str(tmp_path / "vocabulary_sketches"))
    union_df = sketches.estimate_vocabulary_size(
        sketches_df.filter("topic IN ('nature', 'unlabelled')")
    )
    assert_close(
        *union_df.first(),
        word_counts["topic", "nature"] + word_counts["topic", "unlabelled"],
    )


def assert_frequent_words(actual, counts):
    total = sum(counts.values())
    reported_words = {word for word, _, _ in actual}
    assert reported_words >= {
        word for word, cnt in counts.items() if cnt >= total / 1_000
    }
    for word, estimate, reported_total in actual:
        assert counts[word] >= total / 2_000
        assert abs(estimate - counts[word]) <= total / 2_000
        assert reported_total == total


def test_frequent_words(spark, site):
    counts = dict(
        fetch_sql_rows(site, f"WITH {sql.PROSE_WORDS_CTES} FROM token_counts")
    )
    assert_frequent_words(rows(estimates.approx_frequent_words(spark, site)), counts)


def test_frequent_words_when_every_partition_exceeds_sketch_capacity(spark):
    skewed_id = floor(1_000 / (1 + pmod(F.hash("id"), lit(1_000))))
    word_col = when(col("id") % 4 == 0, skewed_id).otherwise(-col("id")).cast("string")
    words_df = spark.range(400_000, numPartitions=6).select(word_col.alias("word"))
    counts = Counter(words_df.toArrow()["word"].to_pylist())
    assert_frequent_words(rows(sketches.frequent_words(words_df)), counts)


def test_word_lookup_never_underestimates_and_rarely_exceeds_error_bound(spark, site):
    query = f"WITH {sql.PROSE_BY_TITLE_RULES_CTES} FROM ruled_prose_counts"
    counts = Counter(dict(fetch_sql_rows(site, query)))
    title_words = dict(
        fetch_sql_rows(site, f"WITH {sql.TITLE_WORDS_CTES} FROM title_counts")
    )
    actual = rows(estimates.approx_word_lookup(spark, site))
    errors = [estimate - counts[word] for word, estimate, _ in actual]
    assert sorted(word for word, _, _ in actual) == sorted(title_words)
    assert {total for _, _, total in actual} == {counts.total()}
    assert min(errors) >= 0
    assert (
        sum(error > math.ceil(counts.total() / 10_000) for error in errors)
        <= len(actual) / 100
    )


def test_distinct_linkers(spark, site):
    query = f"WITH {sql.LINKS_CTES} SELECT dst, count(*), count(DISTINCT src) FROM links GROUP BY 1"
    expected = sorted(fetch_sql_rows(site, query))
    actual = sorted(rows(estimates.approx_distinct_linkers(spark, site)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for (_, cnt, estimate), (_, _, distinct_sources) in zip(actual, expected):
        assert 1 <= estimate <= cnt
        assert estimate == pytest.approx(distinct_sources, rel=0.1, abs=1)


def test_link_count_quantiles(spark, site):
    counts = sorted(
        cnt
        for _, cnt in fetch_sql_rows(site, f"WITH {sql.LINKS_CTES} FROM link_counts")
    )
    assert sorted(rows(estimates.approx_link_count_quantiles(spark, site))) == [
        (per_mille, counts[math.ceil(len(counts) * per_mille / 1_000) - 1], len(counts))
        for per_mille in (250, 500, 750, 900, 990, 999)
    ]
