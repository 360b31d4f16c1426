"""Tests for inner-product nearest-neighbour search against brute force."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from linklex.llm import queries
from linklex.llm.dimension_scan import DimensionScan
from linklex.llm.nearest import SearchSettings, nearest_neighbours
from linklex.llm.vectors import normalize_vectors
from tests.llm.support import make_embeddings_df
from tests.support import rows


def scattered(random):
    return random.normal(size=(3000, 64))


def clustered_with_uneven_lengths(random):
    centres = random.normal(size=(25, 40))
    points = centres[random.integers(0, 25, 3000)] + random.normal(0, 0.4, (3000, 40))
    return points * random.lognormal(0, 0.5, (3000, 1))


def with_hot_families(random):
    points = scattered(random)
    points[:1000] = points[0]
    points[1000:2000] = points[1000] + random.normal(0, 0.05, (1000, 64))
    return random.permutation(points)


def test_scan_prunes_distant_candidates_early_and_keeps_close_ones():
    random = np.random.default_rng(0)
    unit_vectors = normalize_vectors(random.normal(size=(400, 64)))[0]
    scan = DimensionScan.draw(64, 16, 0.002, random)
    indices = np.arange(400)
    blocks = scan.column_blocks(unit_vectors)
    distances = 2 - 2 * unit_vectors @ unit_vectors.T
    kept_at_threshold = scan.survivors(blocks, indices, blocks, indices, distances)[0]
    assert 0.99 * 400**2 < len(kept_at_threshold) < 400**2
    tight_thresholds = np.full((400, 400), 0.3)
    kept_after_one_block = scan.survivors(
        blocks[:1], indices, blocks[:1], indices, tight_thresholds
    )[0]
    assert 400 <= len(kept_after_one_block) < 0.01 * 400**2


@pytest.mark.parametrize(
    ("make", "most"), [(scattered, 0.85), (clustered_with_uneven_lengths, 0.4)]
)
def test_pruning_reduces_block_dot_products(make, most):
    random = np.random.default_rng(0)
    points = make(random)
    unit_vectors, norms = normalize_vectors(points)
    scan = DimensionScan.draw(points.shape[1], 16, 0.002, random)
    kth_scores = np.sort(points[:200] @ points.T, axis=1)[:, -20]
    thresholds = 2 - 2 * (kth_scores / norms[:200])[:, None] / norms
    blocks = scan.column_blocks(unit_vectors)
    candidates = scan.survivors(
        blocks, np.arange(200), blocks, np.arange(3000), thresholds
    )
    assert candidates.products < most * thresholds.size * len(blocks)
    assert len(candidates.queries) >= 0.99 * 200 * 20


def test_recall_on_sample_corpus(spark, small_site):
    table = pq.read_table(f"{small_site}/embeddings.parquet").to_pydict()
    ids = np.array(table["vec_id"])
    points = np.array(table["embedding"])
    scores = np.where(np.eye(len(ids)), -np.inf, points @ points.T)[ids % 20 == 0]
    nearest = zip(ids[ids % 20 == 0], ids[np.argsort(-scores)[:, :20]])
    expected = {
        (query_id, vec_id) for query_id, top_ids in nearest for vec_id in top_ids
    }
    actual = rows(
        queries.nearest_embeddings(spark, small_site).select("query_id", "vec_id")
    )
    assert len(expected) == len(actual) and len(expected & set(actual)) >= 0.95 * len(
        expected
    )


def test_query_matches_only_vectors_of_same_dimension(spark):
    embeddings = make_embeddings_df(
        spark, [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0], [1.0], [5.0]]
    )
    result = nearest_neighbours(embeddings, embeddings.filter("vec_id IN (0, 3)"), k=1)
    assert sorted(rows(result)) == [(0, 1, 2, 3.0), (3, 1, 4, 5.0)]


@pytest.mark.parametrize(
    "make", [scattered, clustered_with_uneven_lengths, with_hot_families]
)
def test_recall_and_exact_scores(spark, make):
    two_block_settings = SearchSettings(broadcast_bytes=600_000)
    points = make(np.random.default_rng(1)).astype(np.float32).astype(np.float64)
    embeddings = make_embeddings_df(spark, list(points))
    hits_by_query = defaultdict(list)
    result = nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 5 = 0"), 20, two_block_settings
    )
    for hit in sorted(result.collect()):
        hits_by_query[hit.query_id].append(hit)

    assert list(hits_by_query) == list(range(0, 3000, 5))
    true_positives = 0
    for query_id, hits in hits_by_query.items():
        scores = (points * points[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        ids = [hit.vec_id for hit in hits]
        assert [hit.rank for hit in hits] == list(range(1, 21))
        assert [hit.score for hit in hits] == scores[ids].tolist()
        assert ids == sorted(set(ids), key=lambda vec_id: (-scores[vec_id], vec_id))
        true_positives += len(set(ids) & set(np.argsort(-scores, kind="stable")[:20]))
    assert true_positives >= 0.93 * 20 * len(hits_by_query)


def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    valid = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0],
    ]
    embeddings = make_embeddings_df(
        spark, [*valid, (None, [9.0, 9.0]), *enumerate(invalid, 10)], "DOUBLE"
    )
    embeddings = embeddings.withColumns(
        {name: lit("x") for name in ("vector", "score", "rank", "list")}
    )
    result = nearest_neighbours(
        embeddings, embeddings.filter(~col("vec_id").isin(2, 4)), k=5
    )
    assert sorted(rows(result)) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)],
        *[(3, 1, 2, 5.0), (3, 2, 1, 2.0), (3, 3, 4, -2.0)],
    ]


@pytest.mark.parametrize(
    ("stored", "asked"), [([], [[1.0]]), ([[1.0]], []), ([[1.0]], [[1.0]])]
)
def test_returns_empty_result_when_no_neighbours_exist(spark, stored, asked):
    result = nearest_neighbours(
        make_embeddings_df(spark, stored), make_embeddings_df(spark, asked)
    )
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"] and result.isEmpty()
    )
