"""Test that shuffle volume scales with input size, not with the number of iterations or pairs."""

from random import Random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from linklex.functions.hashing import xxhash64
from linklex.graph import iteration
from linklex.graph.communities import link_communities
from linklex.graph.cores import core_numbers
from linklex.graph.forest import TreeContraction
from linklex.graph.routes import league_path_load
from linklex.graph.scores import hubs_and_authorities, page_rank
from linklex.graph.structure import LinkGraph
from linklex.models import suggestions
from linklex.models.themes import fit_themes
from linklex.operators.retrieval import build_search_index
from linklex.scratch import IterationCheckpointer, materialize
from tests.support import (
    row_multiset,
    make_lines_df,
    rows,
    shuffle_meter,
    make_well_connected_graph,
)
from tests.test_graph import ReferenceGraph
from tests.test_retrieval import pages, reference_bm25
from tests.test_weak_points import (
    run_analysis,
    distances,
    compute_expected,
    fully_connected_layers,
)

PAGES, LINKS = 5_000, 20_000


@pytest.fixture(scope="module")
def graph(spark):
    """Build a graph where each page links to four random pages in the same block of 100 IDs."""
    block_start = col("id") - col("id") % 100
    targets = (block_start + F.abs(F.hash("id", lit(seed)) % 100) for seed in range(4))
    graph = LinkGraph(
        spark.range(PAGES).select("id", array(*targets)).toDF("src", "dsts")
    )
    assert graph.pages.count() == PAGES and graph.damped_neighbours.count() > LINKS
    return graph


def test_core_numbers_do_not_shuffle_all_pages_per_iteration(spark, graph):
    with shuffle_meter(spark) as shuffle_metrics:
        actual = rows(core_numbers(graph))
    reference_graph = ReferenceGraph(
        [(src, [dst]) for src, dst, _ in rows(graph.links)]
    )
    assert sorted(actual) == sorted(reference_graph.cores())
    assert shuffle_metrics.rows < 4 * LINKS


def test_min_cut_on_ladder_graph_does_not_checkpoint_every_iteration(spark):
    links = 2 * fully_connected_layers(
        [0], *([page, page + 1] for page in range(1, 21, 2)), [21]
    )
    links.remove((0, 1))
    with mock.patch.object(
        IterationCheckpointer,
        "save",
        autospec=True,
        side_effect=IterationCheckpointer.save,
    ) as save_spy:
        cut = run_analysis(spark, "league_min_cut", links, {0}, {21})
    assert (
        cut
        == compute_expected("league_min_cut", links, {0}, {21})
        == [(0, 1, 1), (0, 2, 2)]
    )
    assert save_spy.call_count < 10


def test_path_load_limits_tree_contraction_to_pages_beyond_wide_bfs_levels(
    spark, monkeypatch
):
    monkeypatch.setattr(iteration, "FRONTIER_GRAPH_PAGES", 0)
    graph = LinkGraph(make_well_connected_graph(spark, PAGES, 30))
    links = rows(graph.simple_links)
    with mock.patch.object(
        TreeContraction, "of", wraps=TreeContraction.of
    ) as contraction_spy:
        actual = rows(league_path_load(graph, spark.range(10).toDF("page")))
    expected_distances = distances(range(10), links)
    assert {page: distance for page, distance, _ in actual} == expected_distances
    assert sum(load for _, _, load in actual) == pytest.approx(
        sum(expected_distances.values())
    )
    assert (
        sum(call.args[0].count() for call in contraction_spy.call_args_list)
        < len(links) / 2
    )


def test_search_for_two_common_terms_does_not_shuffle_all_matching_pages(
    spark, tmp_path
):
    rng = Random(4)
    words = [f"w{n}" for n in range(40)]
    texts = [" ".join(rng.sample(words, rng.randint(15, 25))) for _ in range(2000)]
    queries = [
        f"{first} {second}" for first in words for second in words if first < second
    ]
    index = build_search_index(pages(spark, texts), str(tmp_path / "index"))
    with shuffle_meter(spark) as shuffle_metrics:
        actual = sorted(rows(index.search(make_lines_df(spark, queries))))
    assert len(actual) == 10 * len(queries)
    assert [row for row in actual if row[0] in queries[:30]] == reference_bm25(
        texts, queries[:30], 10
    )
    assert shuffle_metrics.rows < len(texts) * len(queries) / 5


def test_fit_themes_does_not_shuffle_all_tokens_per_iteration(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tokens_df = spark.range(30_000).selectExpr(
        "id div 60 page_id", "concat('w', hash(id) % 500) line"
    )
    with shuffle_meter(spark) as shuffle_metrics:
        assert len(rows(fit_themes(tokens_df).pages)) == 8 * 500
    assert shuffle_metrics.rows < 5 * 30_000


def test_suggestions_from_truncated_ranking_match_full_ranking(
    spark, graph, monkeypatch
):
    cached_circles = suggestions.close_circles(graph)
    monkeypatch.setattr(suggestions, "close_circles", lambda _: cached_circles)
    truncated_suggester = suggestions.LinkSuggester(graph)
    with shuffle_meter(spark) as shuffle_metrics:
        actual = row_multiset(truncated_suggester.by_community()), row_multiset(
            truncated_suggester.by_popularity()
        )
    assert shuffle_metrics.rows < 4 * LINKS
    monkeypatch.setattr(suggestions, "CHART_HEAD", 0)
    full_suggester = suggestions.LinkSuggester(graph)
    assert actual == (
        row_multiset(full_suggester.by_community()),
        row_multiset(full_suggester.by_popularity()),
    )


def test_numpy_xxhash64_matches_spark(spark):
    keys_df = spark.range(-50, 50).selectExpr("xxhash64(id) wide", "int(id) narrow")
    hashed_table = keys_df.withColumn("lot", F.xxhash64("wide", "narrow")).toArrow()
    long_keys, int_keys, expected_hashes = (
        column.to_numpy() for column in hashed_table.columns
    )
    assert [*xxhash64(long_keys, int_keys)] == [*expected_hashes]


def test_communities_do_not_shuffle_all_links_per_iteration(spark, graph):
    with shuffle_meter(spark) as shuffle_metrics:
        actual = rows(link_communities(graph))
    assert len(actual) == PAGES and all(
        page // 100 == community // 100 for page, community, _ in actual
    )
    assert shuffle_metrics.rows < 12 * LINKS


def test_page_rank_does_not_shuffle_all_links_per_iteration(spark, graph):
    with shuffle_meter(spark) as shuffle_metrics:
        assert sum(score for _, score in rows(page_rank(graph))) == pytest.approx(1)
    assert shuffle_metrics.rows < 4 * LINKS


def test_personalized_page_rank_does_not_shuffle_all_links_per_iteration(spark, graph):
    league_df = spark.range(2 * PAGES).select((col("id") % (PAGES - 100)).alias("page"))
    with shuffle_meter(spark) as shuffle_metrics:
        scores = dict(rows(page_rank(graph, league_df)))
    assert sum(scores.values()) == pytest.approx(1) and scores[PAGES - 1] == 0
    assert shuffle_metrics.rows < 4 * LINKS


def test_hits_does_not_shuffle_all_links_per_iteration(spark, graph):
    with shuffle_meter(spark) as shuffle_metrics:
        _, hubs, authorities = zip(*rows(hubs_and_authorities(graph)))
    assert (sum(hubs), sum(authorities)) == pytest.approx((1, 1))
    assert shuffle_metrics.rows < 4 * LINKS
