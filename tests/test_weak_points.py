"""Test gateways (dominators), path loads, min cuts and the backbone against in-memory references."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise, product
from operator import add
from random import Random
from unittest import mock

import pytest
from pyspark.sql.functions import array, col, xxhash64

from linklex.concurrency import run_concurrently
from linklex.graph import forest, gateways
from linklex.graph.backbone import link_backbone
from linklex.graph.cuts import league_min_cut
from linklex.graph.gateways import league_gateways
from linklex.graph.iteration import PartitionedEdges
from linklex.graph.routes import league_path_load
from linklex.graph.structure import LinkGraph
from linklex.plans import common_sql
from linklex.plans.catalog import QUERIES
from linklex.scratch import IterationCheckpointer
from tests.support import force_chain_contraction, rows, shuffle_meter, fetch_sql_rows


def distances(sources, links):
    successors = defaultdict(list)
    distance_by_page = dict.fromkeys(sources, 0)
    for src, dst in links:
        successors[src].append(dst)
    for page in (queue := list(distance_by_page)):
        for successor in successors[page]:
            if successor not in distance_by_page:
                distance_by_page[successor] = distance_by_page[page] + 1
                queue.append(successor)
    return distance_by_page


def gateways_by_deleting_each_page(links, members, goals):
    reachable = distances(members, links)
    dominated = {
        page: reachable.keys()
        - distances(
            members - {page}, [link for link in links if page not in link]
        ).keys()
        - {page}
        for page in reachable
    }
    immediate_dominators = {
        descendant: page for page in reachable for descendant in dominated[page]
    }
    return [
        (page, immediate_dominators.get(page), len(dominated[page]))
        for page in reachable
    ]


def loads_by_listing_all_routes(links, members, goals):
    distance_by_page = distances(members, links)
    load = Counter()
    shortest_paths = defaultdict(list, {member: [()] for member in members})
    dag_edges = {
        (src, dst)
        for src, dst in links
        if distance_by_page.get(src, -2) + 1 == distance_by_page.get(dst)
    }
    for src, dst in sorted(dag_edges, key=lambda edge: distance_by_page[edge[0]]):
        shortest_paths[dst] += [(*path, src) for path in shortest_paths[src]]
    for paths in shortest_paths.values():
        for page in (page for path in paths for page in path):
            load[page] += Fraction(1, len(paths))
    return [
        (page, distance_by_page[page], pytest.approx(float(load[page]), rel=1e-9))
        for page in distance_by_page
    ]


def cut_by_augmenting_paths(links, members, goals):
    capacities = Counter(links)
    residual = Counter(capacities)
    sources = members - goals
    while True:
        sink_distances = distances(goals, [(dst, src) for src, dst in +residual])
        if not sources & sink_distances.keys():
            cut_edges = (
                link
                for link in capacities
                if link[0] not in sink_distances and link[1] in sink_distances
            )
            return [(*link, capacities[link]) for link in cut_edges]
        next_hop = {
            a: b
            for a, b in +residual
            if sink_distances.get(b, -2) + 1 == sink_distances.get(a)
        }
        page = min(sources & sink_distances.keys())
        while page not in goals:
            residual.update({(page, next_hop[page]): -1, (next_hop[page], page): 1})
            page = next_hop[page]


def backbone_by_kruskal(links, members, goals):
    weights = Counter(tuple(sorted(link)) for link in links)
    components = {}
    forest_edges = []
    for weight, (a, b) in sorted(zip(weights.values(), weights), reverse=True):
        if b not in components.get(a, {a}):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
            forest_edges.append((a, b, weight))
    return forest_edges


# Maps each analysis name to (function, number of league arguments, reference implementation).
ANALYSES = {
    "league_gateways": (league_gateways, 1, gateways_by_deleting_each_page),
    "league_path_load": (league_path_load, 1, loads_by_listing_all_routes),
    "league_min_cut": (league_min_cut, 2, cut_by_augmenting_paths),
    "link_backbone": (link_backbone, 0, backbone_by_kruskal),
}


def chain(*pages):
    return list(pairwise(pages))


def bidirectional_chain(*pages):
    return chain(*pages) + chain(*pages[::-1])


def fully_connected_layers(*layers):
    return [
        link
        for src_layer, dst_layer in pairwise(layers)
        for link in product(src_layer, dst_layer)
    ]


def diamond_chain(first_page, count):
    entry_pages = range(first_page, first_page + 3 * count, 3)
    return [
        link
        for entry in entry_pages
        for link in fully_connected_layers([entry], [entry + 1, entry + 2], [entry + 3])
    ]


def shapes():
    """Build a graph of edge cases and return (links, members, goals).

    Covers cycles, diamonds, a ladder, bidirectional chains, longer alternate paths and
    unreachable pages.
    """
    links = [
        *chain(1, *range(100, 140), 105, 105),
        *chain(120, 200),
        *diamond_chain(200, 6),
        *fully_connected_layers(
            [218], [300, 301], [302, 303], [304, 305], [306], [307, 308]
        ),
        *bidirectional_chain(2, *range(400, 405), 3),
        *bidirectional_chain(130, *range(410, 420), 130),
        *bidirectional_chain(402, *range(420, 430)),
        *fully_connected_layers([423, 426], [440]),
        *fully_connected_layers([412, 413], [441]),
        *chain(2, 500, 501, 502, 503),
        *chain(500, *range(510, 520), 502),
        *chain(*range(600, 610), 600, 501),
        *chain(700, 701, 503, -(2**63), 2**63 - 1),
        *2 * chain(1, *range(100, 110)),
    ]
    return links, {1, 2, 3}, {307, 308, 402, 503, 3}


def make_random_sparse_graphs():
    """Build many small sparse graphs and return their combined (links, members, goals).

    Each is a tree with extra random links and a bidirectional chain with one link replaced.
    """
    rng = Random(5)
    links = []
    members = set()
    goals = set()
    ids = rng.sample(range(-2000, 2000), 1000)
    for pages in (ids[offset : offset + 20] for offset in range(0, 1000, 20)):
        links += [
            (rng.choice(pages[max(n - 5, 0) : n]), pages[n]) for n in range(1, 20)
        ]
        links += [tuple(rng.choices(pages, k=2)) for _ in range(rng.randrange(2, 25))]
        links += rng.choices(links[-30:], k=10)
        chain_pages = range(10_000 + 10 * pages[0], 10_004 + 10 * pages[0])
        links += bidirectional_chain(rng.choice(pages), *chain_pages, rng.choice(pages))
        links[rng.randrange(-10, 0)] = rng.choice(chain_pages), rng.choice(pages)
        members.update(rng.sample(pages[:3], rng.randint(1, 2)))
        goals.update(rng.sample(pages[12:], 2))
    return links + [(page, ids[19]) for page in ids[::9]], members, goals


def run_analysis(spark, name, links, *leagues):
    analysis, league_count, _ = ANALYSES[name]
    adjacency_df = spark.createDataFrame(
        [(a, [b]) for a, b in links], "src BIGINT, dsts ARRAY<BIGINT>"
    )
    member_lists = ([*pages, *pages, 99_999] for pages in leagues[:league_count])
    league_dfs = (
        spark.createDataFrame(zip(pages), "page BIGINT").coalesce(1)
        for pages in member_lists
    )
    return sorted(rows(analysis(LinkGraph(adjacency_df.coalesce(2)), *league_dfs)))


def compute_expected(name, *inputs):
    return sorted(ANALYSES[name][2](*inputs), key=lambda row: row[:2])


def load_sample_site(site_dir):
    def run_query(query):
        return fetch_sql_rows(site_dir, f"WITH {common_sql.LEAGUES_CTES} {query}")

    memberships = run_query("FROM members WHERE page IN (FROM dump_pages)")
    leagues = (
        {page for name, page in memberships if name == league}
        for league in ("featured", "disputed")
    )
    return run_query("FROM links"), *leagues


@pytest.mark.parametrize("name", ANALYSES)
class TestEachAnalysis:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(spark, small_site, compute_ahead):
        with force_chain_contraction():
            return compute_ahead(
                lambda name: run_concurrently(
                    spark,
                    lambda: run_analysis(spark, name, *shapes()),
                    lambda: sorted(rows(QUERIES[name](spark, small_site))),
                )
            )

    def test_matches_reference_on_edge_cases(self, results, name):
        assert results[name].result()[0] == compute_expected(name, *shapes())

    def test_matches_reference_on_sample_site(self, results, small_site, name):
        assert results[name].result()[1] == compute_expected(
            name, *load_sample_site(small_site)
        )


@pytest.mark.parametrize("name", ["league_gateways", "league_path_load"])
class TestOnAVeryDeepSite:
    """A directed and a bidirectional chain of 500 pages each, then 1,100 diamonds (2**1100 paths)."""

    LAST = 1000 + 3 * 1100

    @pytest.fixture(scope="class")
    @staticmethod
    def results(spark, compute_ahead):
        links = (
            chain(*range(501))
            + bidirectional_chain(*range(500, 1001))
            + diamond_chain(1000, 1100)
        )
        with mock.patch.object(
            PartitionedEdges, "send", autospec=True, side_effect=PartitionedEdges.send
        ) as send_spy:
            return (
                compute_ahead(lambda name: run_analysis(spark, name, links, {0})),
                send_spy.call_count,
            )

    def test_finishes_in_few_iterations_without_overflow(self, results, name):
        def build_expected_row(page):
            branch = max(page - 1000, 0) % 3
            downstream_count = self.LAST - page
            if name == "league_gateways":
                gateway = page - 1 if page <= 1000 else page - (branch or 3)
                return (
                    page,
                    gateway if page else None,
                    0 if branch else downstream_count,
                )
            distance = (
                page if page <= 1000 else 1000 + 2 * ((page - 1000) // 3) + bool(branch)
            )
            return (
                page,
                distance,
                pytest.approx(
                    (downstream_count + branch - 2) / 2 if branch else downstream_count
                ),
            )

        assert results[0][name].result() == list(
            map(build_expected_row, range(self.LAST + 1))
        )
        assert results[1] <= 16


def test_gateways_do_not_collect_pages_or_contract_unreachable_cycle(spark):
    leaf_links_df = spark.range(200_000).select(col("id") % 100, array(xxhash64("id")))
    cycle_rows = [
        (a, [b])
        for a, b in fully_connected_layers([100], [101, 102], [103], [104, 105], [100])
    ]
    adjacency_df = spark.createDataFrame(
        cycle_rows, "src BIGINT, dsts ARRAY<BIGINT>"
    ).union(leaf_links_df)
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    with mock.patch.object(gateways, "climb", wraps=forest.climb) as climb_spy:
        with shuffle_meter(spark) as shuffle_metrics:
            gateways_df = league_gateways(
                LinkGraph(adjacency_df), spark.range(100).toDF("page")
            )
            group_counts = Counter(
                rows(gateways_df.groupBy("gateway", "cut_off").count())
            )
    assert group_counts == Counter(
        [(None, 2000, 100), *((member, 0, 2000) for member in range(100))]
    )
    assert shuffle_metrics.largest_result < 100_000
    assert climb_spy.call_count == 1
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold


def test_min_cut_of_long_chain_is_last_lowest_capacity_link(spark):
    links = 3 * chain(*range(1000))
    for bottleneck in (10, 11), (600, 601):
        links.remove(bottleneck)
    assert run_analysis(spark, "league_min_cut", links, {0}, {999}) == [(600, 601, 2)]


def test_root_path_and_subtree_sums_are_correct_and_terminate_on_cycles(spark):
    parent_rows = [(2, 1, 5), (3, 2, 7), (4, 2, 1), (8, 9, 1), (9, 8, 1), (10, 9, 1)]
    parents_df = spark.createDataFrame(
        parent_rows, "page LONG, parent LONG, amount LONG"
    )
    roots_df = forest.climb(parents_df, amount=add).select("page", "root", "amount")
    rootless_rows = [(page, None, None) for page in (8, 9, 10)]
    assert sorted(rows(roots_df)) == [(2, 1, 5), (3, 1, 12), (4, 1, 6), *rootless_rows]
    sums_df = forest.subtree_sums(parents_df, parents_df).filter("page < 8")
    assert sorted(rows(sums_df)) == [(1, 13), (2, 13), (3, 7), (4, 1)]
