"""Test that one forward-backward search finds the giant strongly connected component."""

from linklex.graph import iteration
from linklex.graph.components import strong_components
from linklex.graph.structure import LinkGraph
from tests.support import rows, shuffle_meter, make_well_connected_graph

NUM_PAGES = 20_000


def test_core_component_skips_label_propagation(spark, monkeypatch):
    monkeypatch.setattr(iteration, "FRONTIER_GRAPH_PAGES", 0)
    periphery_df = spark.createDataFrame(
        [(-1, [0, -2]), (-2, [-1]), (5, [-3]), (-4, [-3])]
    )
    graph = LinkGraph(
        make_well_connected_graph(spark, NUM_PAGES, 7).union(periphery_df)
    )
    with shuffle_meter(spark) as shuffle_stats:
        actual = sorted(rows(strong_components(graph)))
    expected_periphery = [
        (-4, -4, 1, "other"),
        (-3, -3, 1, "out"),
        (-2, -2, 2, "in"),
        (-1, -2, 2, "in"),
    ]
    assert actual == expected_periphery + [
        (page, 0, NUM_PAGES, "core") for page in range(NUM_PAGES)
    ]
    assert shuffle_stats.rows < 60 * NUM_PAGES
