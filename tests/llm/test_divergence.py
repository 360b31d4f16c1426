"""Tests for the perfect hash, and for the source divergence audit against its reference SQL."""

import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from linklex.llm import divergence, queries
from linklex.llm.perfect_hash import PerfectHash, build_shards
from linklex.llm.terms import LETTERS, split_terms
from tests.llm.support import prose
from tests.support import assert_matches_sql, rows

SCHEMA = "lang STRING, source STRING, text STRING"


@given(st.lists(st.none() | st.text("aZz@[`{09 \n\0\x7fÉß 😀"), min_size=1))
def test_split_terms_extracts_letter_runs_and_lowercases_only_ascii(texts):
    terms = split_terms(pa.array(["passed over", *texts])[1:], LETTERS)
    assert list(zip(terms.owners, terms.vocabulary.take(terms.ids).to_pylist())) == [
        (row_index, term.encode().lower().decode())
        for row_index, text in enumerate(texts)
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


@pytest.mark.parametrize(("size", "shard_count"), [(0, 1), (3, 50), (30_000, 4)])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(spark, size, shard_count):
    shards = build_shards(
        spark.range(size).selectExpr("concat('ké', id) AS key"), shard_count
    )
    hash_table = PerfectHash(shards.toArrow(), shard_count)
    slots = hash_table.find(pa.array([f"ké{n}" for n in range(size + 5000)] + [""]))
    assert sorted(slots[:size]) == list(range(len(hash_table))) and set(
        slots[size:]
    ) == {-1}


def test_audit_matches_hand_computed_example(spark):
    docs = spark.createDataFrame(
        [("en", "a", "x x X y once"), ("en", "b", "x y1y")], SCHEMA
    )
    # The smoothed share of x is 5/8 in source a, 3/7 in b and 6/11 overall; y has the remainder.
    assert sorted(rows(divergence.audit_sources(docs, min_documents=2))) == [
        ("en", "a", "pair", "b", 36_622_276 + 40_768_193, 1),
        ("en", "a", "term", "x", 5_406_001, 1),
        ("en", "b", "pair", "a", 36_622_276 + 40_768_193, 1),
        ("en", "b", "term", "y", 13_315_798, 1),
    ]


def test_smoothed_share_avoids_int64_overflow(spark):
    count, total = 3 * 10**12 + 1, 7 * 10**13
    df = spark.range(1).withColumns({"total": lit(total), "terms": lit(5)})
    share = df.select(divergence._smoothed_share(lit(count), "total")).first()[0]
    assert share == 1 + 10**9 * (count + 2) // (total + 10)


def test_empty_input_returns_empty_result(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, small_site):
    actual = queries.source_divergences(spark, small_site).toArrow()
    assert_matches_sql(actual, small_site, queries.SOURCE_DIVERGENCES_SQL)
