"""Tests for union-find, bounded sampling and Bloom filter splitting."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linklex.llm import sieve
from linklex.llm.sampling import bounded_sample
from linklex.llm.union_find import components, find_component_roots
from tests.llm.support import reference_component_ids
from tests.support import rows


@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20)), max_size=30))
def test_union_find_matches_reference_components(edges):
    nodes, roots = find_component_roots(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = reference_component_ids(range(-9, 21), edges)
    assert dict(zip(nodes, roots)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        rows(bounded_sample(spark.range(0, 5000, 1, n), 50, 5000)) for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50


@pytest.mark.parametrize(
    ("words", "most_let_through"), [(sieve.BITMAP_WORDS, 1010), (4, 10_000)]
)
def test_bloom_filter_split_loses_no_rows_even_when_saturated(
    spark, monkeypatch, words, most_let_through
):
    monkeypatch.setattr(sieve, "BITMAP_WORDS", words)
    df = spark.range(10_000).toDF("doc_id")
    candidates, unmatched = map(
        rows, sieve.split_by_bloom_filter(df, df.filter("doc_id % 10 = 0"))
    )
    assert sorted(candidates + unmatched) == rows(df)
    assert (
        all(doc_id % 10 for (doc_id,) in unmatched)
        and len(candidates) <= most_let_through
    )
