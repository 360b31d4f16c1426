"""Tests for signature-based ranked search against reference SQL that scores every document."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from linklex.llm import lexical_search, queries, signatures
from linklex.llm.lexical_search import SignatureIndex
from tests.llm.support import documents
from tests.support import assert_matches_sql, rows


def items(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def text(rng, length):
    ranks = rng.choices(range(2000), [1 / n for n in range(1, 2001)], k=length)
    return "".join(f"{rng.choice('wW')}É{rank}{rng.choice(' _-')}" for rank in ranks)


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    extra_cols = {
        name: lit("mine") for name in ("score", "rank", "query", "term", "count")
    }
    docs = documents(
        spark, [(None, "cat"), (1, "cat dog"), (1, "cat"), (1, "cat"), (2, "cat")]
    )
    query_df = items(spark, [(7, "cat"), (7, "cat"), (None, "cat"), (None, "dog")])
    actual = SignatureIndex(docs.withColumns(extra_cols)).search(
        query_df.withColumns(extra_cols)
    )
    # Term weights are 105 (cat) and 1203 (dog). Document lengths 1 and 2 have factors 85 and 145.
    short_doc_tf = 10**9 // 1680
    long_doc_tf = 10**9 // 2160
    assert rows(actual.orderBy("item_id", "rank")) == [
        (None, 1, 1, (105 + 1203) * long_doc_tf),
        (None, 2, 2, 105 * short_doc_tf),
        (7, 1, 1, 105 * short_doc_tf),
        (7, 2, 2, 105 * short_doc_tf),
    ]


@pytest.mark.parametrize(("texts", "asked"), [([], ["cat"]), (["cat"], [])])
def test_empty_input_returns_empty_result(spark, texts, asked):
    actual = SignatureIndex(documents(spark, texts)).search(items(spark, asked))
    assert actual.columns == ["item_id", "rank", "doc_id", "score"] and actual.isEmpty()


def test_sample_corpus_matches_reference_sql_and_rescores_few_candidates(
    spark, medium_site, monkeypatch
):
    original_rescore = lexical_search._rescore
    candidate_counts = []

    def rescore_spy(texts, candidates, shared):
        candidate_counts.append(candidates.count())
        return original_rescore(texts, candidates, shared)

    monkeypatch.setattr(lexical_search, "_rescore", rescore_spy)
    actual = queries.benchmark_matches(spark, medium_site).toArrow()
    assert_matches_sql(actual, medium_site, queries.BENCHMARK_MATCHES_SQL)
    assert len(actual) <= candidate_counts[-1] < 3 * len(actual)
