"""Test that reach sketches are shuffled in batches and long sketch lists are merged in chunks."""

from linklex.graph import reach
from linklex.graph.structure import LinkGraph
from tests.support import rows, shuffle_meter, make_well_connected_graph


def test_sketches_are_shuffled_in_batches(spark):
    num_pages = 10_000
    graph = LinkGraph(make_well_connected_graph(spark, num_pages, 7))
    with shuffle_meter(spark) as metrics:
        result = rows(reach.page_reach(graph))
    assert len(result) == 3 * num_pages
    assert 500 < sum(size for _, hops, size in result if hops == 3) / num_pages < 585
    assert metrics.rows < 22 * num_pages
