"""Test that topic diffusion matches a matrix product without shuffling a row per link and topic."""

import numpy as np

from linklex.graph.structure import LinkGraph
from linklex.models.classifiers import DIFFUSION_STEPS, predict_from_links
from tests.support import rows, shuffle_meter, make_well_connected_graph

PAGES, LABELLED, TOPICS = 2_000, 500, 11


def test_predictions_match_dense_matrix_product(spark):
    adjacency_df = make_well_connected_graph(spark, PAGES, 7)
    adjacency_df = adjacency_df.union(
        spark.createDataFrame([(hub, [*range(0, PAGES, 3)]) for hub in (1, 1000)])
    )
    pages_df = spark.range(PAGES).toDF("page_id")
    topic_expr = f"string(10 + page_id % {TOPICS}) topic"
    labelled_df = pages_df.filter(f"page_id < {LABELLED}").selectExpr(
        "page_id", topic_expr
    )
    with shuffle_meter(spark) as shuffle_stats:
        predictions = sorted(
            rows(predict_from_links(LinkGraph(adjacency_df), pages_df, labelled_df))
        )

    weights = np.zeros((PAGES, PAGES))
    scores = np.zeros((PAGES, TOPICS))
    for edge in LinkGraph(adjacency_df).damped_neighbours.collect():
        weights[edge.dst, edge.src] = edge.weight
    scores[range(LABELLED), np.arange(LABELLED) % TOPICS] = 1
    for _ in range(DIFFUSION_STEPS):
        propagated = weights[LABELLED:] @ scores
        scores[LABELLED:] = propagated / np.maximum(
            propagated.sum(axis=1, keepdims=True), 1e-300
        )
    assert [page for page, _ in predictions] == [*range(PAGES)]
    assert all(
        scores[page, int(topic) - 10] > scores[page].max() - 1e-12
        for page, topic in predictions
    )
    assert shuffle_stats.rows < 8 * np.count_nonzero(weights)
