"""Test the inverted multi-index and near-duplicate vector detection against brute force."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from linklex.llm import queries, vector_duplicates
from linklex.llm.multi_index import MultiIndex
from linklex.llm.vector_duplicates import find_near_duplicate_vectors
from linklex.llm.vectors import normalize_vectors
from tests.llm.support import make_embeddings_df, reference_component_ids
from tests.support import rows


def random_unit_vectors(rng, count):
    return normalize_vectors(rng.normal(size=(count, 32)))[0]


def random_vectors_at_cosine(rng, unit_vectors, cosine):
    """Return a random unit vector with the given cosine similarity to each input vector."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )[0]
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_vector_duplicates(vectors):
    unit_vectors = normalize_vectors(vectors)[0]
    is_linked = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = reference_component_ids(
        range(len(vectors)), np.argwhere(np.triu(is_linked)).tolist()
    )
    return is_linked.sum(axis=1), np.array(
        [component_ids[i] for i in range(len(vectors))]
    )


def run_vector_dedup(spark, vectors):
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, list(vectors), "DOUBLE")
    )
    ids, n_links, component_ids, is_kept = map(np.array, zip(*sorted(rows(result_df))))
    assert (
        ids.tolist() == list(range(len(vectors)))
        and (is_kept == (ids == component_ids)).all()
    )
    return n_links, component_ids


def test_traversal_visits_all_cells_in_distance_order():
    rng = np.random.default_rng(0)
    unit_vectors = random_unit_vectors(rng, 300)
    index = MultiIndex.fit(unit_vectors, 6, rng)
    centroids = np.array(
        [[*row, *column] for row in index.codebooks[0] for column in index.codebooks[1]]
    )
    expected = ((unit_vectors[:, None] - centroids) ** 2).sum(axis=2).argsort(axis=1)
    assert (np.column_stack(list(index.traverse(unit_vectors))) == expected).all()
    assert (index.cells(unit_vectors) == expected[:, 0]).all()
    probe_counts = [
        index.visits_for_recall(unit_vectors, 0.9, recall, rng)
        for recall in (0.5, 0.99)
    ]
    assert 1 <= probe_counts[0] < probe_counts[1] < 36


def test_finds_pairs_just_above_similarity_threshold_and_none_below(spark, tmp_path):
    rng = np.random.default_rng(1)
    unit_vectors = random_unit_vectors(rng, 3000)
    vectors = np.vstack(
        [
            unit_vectors,
            random_vectors_at_cosine(rng, unit_vectors[:800], 0.901),
            random_vectors_at_cosine(rng, unit_vectors[800:], 0.899),
        ]
    )
    vectors *= rng.uniform(0.1, 10, (len(vectors), 1))
    make_embeddings_df(spark, list(vectors), "DOUBLE").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result = sorted(queries.near_duplicate_embeddings(spark, str(tmp_path)).collect())
    n_links = np.array([row.n_links for row in result])
    expected_n_links = brute_force_vector_duplicates(vectors)[0]
    assert (n_links <= expected_n_links).all()
    assert n_links.sum() >= 0.95 * expected_n_links.sum() > 0


def test_cluster_missed_by_sampling_gets_hub_from_oversized_cell(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "CROWDED_CELL", 150)
    original_find_hubs = vector_duplicates._hubs_of_crowded_cells
    hub_counts = []

    def find_hubs_spy(stored, grid):
        hubs = original_find_hubs(stored, grid)
        hub_counts.extend([len(grid.hubs), len(hubs)])
        return hubs

    monkeypatch.setattr(vector_duplicates, "_hubs_of_crowded_cells", find_hubs_spy)
    monkeypatch.setattr(vector_duplicates, "_TRIAL_VECTORS", 60)
    rng = np.random.default_rng(3)
    unit_vectors = random_unit_vectors(rng, 4000)
    vectors = np.vstack(
        [
            unit_vectors,
            random_vectors_at_cosine(
                rng, np.repeat(unit_vectors[:1], 250, axis=0), 0.99999
            ),
        ]
    )
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, list(vectors), "DOUBLE"), sample_size=60
    )
    assert [
        row.n_links for row in sorted(result_df.collect())
    ] == brute_force_vector_duplicates(vectors)[0].tolist()
    assert hub_counts == [0, 1]


def test_compares_only_vectors_of_same_dimension(spark):
    embeddings_df = make_embeddings_df(
        spark, [[1.0, 0.0], [2.0, 0.1], [0.0, 1.0], [1.0] * 3, [2.0, 2.0, 2.1]]
    )
    result_df = find_near_duplicate_vectors(embeddings_df).select(
        "vec_id", "component_id"
    )
    assert sorted(rows(result_df)) == list(enumerate([0, 0, 2, 3, 3]))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 1e299]),
        (3, [1.0, 0.0]),
        (3, [1.0, 0.0]),
        (4, [0.0, 1.0]),
    ]
    degenerate_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0],
    ]
    embeddings_df = make_embeddings_df(
        spark,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(degenerate_vectors, 10)],
        "DOUBLE",
    )
    embeddings_df = embeddings_df.withColumns(
        {name: lit("x") for name in ("vector", "kept", "hub", "links")}
    )
    assert sorted(rows(find_near_duplicate_vectors(embeddings_df))) == [
        *[(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)],
        *((vec_id, 0, vec_id, True) for vec_id in (4, *range(10, 17))),
    ]


@pytest.mark.parametrize("vectors", [[], [[2.0]]])
def test_handles_fewer_than_two_vectors(spark, vectors):
    expected = [(0, 0, 0, True)] * len(vectors)
    assert (
        rows(find_near_duplicate_vectors(make_embeddings_df(spark, vectors)))
        == expected
    )
