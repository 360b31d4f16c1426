"""Test graph algorithms against brute-force reference implementations on adversarial graphs."""

import random
from collections import Counter, defaultdict

import pytest

from linklex.concurrency import run_concurrently
from linklex.graph import communities, cores, paths, reach, scores
from linklex.graph.structure import LinkGraph
from linklex.plans import common_sql
from linklex.plans import graph as graph_queries
from linklex.plans.estimates import approx_page_reach
from tests import awkward_site
from tests.support import adjacency, row_multiset, rows, fetch_sql_rows


class ReferenceGraph:
    """In-memory reference implementations over ``(src, dsts)`` adjacency lists."""

    def __init__(self, dump):
        self.pages = {page for src, dsts in dump for page in (src, *dsts)}
        self.links = {(src, dst) for src, dsts in dump for dst in dsts}
        self.targets, self.sources, self.neighbours = (
            defaultdict(set) for _ in range(3)
        )
        for src, dst in self.links:
            self.targets[src].add(dst)
            self.sources[dst].add(src)
        for page in self.pages:
            self.neighbours[page] = (self.targets[page] | self.sources[page]) - {page}

    @staticmethod
    def distances(start, successors):
        dist, queue = {start: 0}, [start]
        for page in queue:
            for successor in successors[page] - dist.keys():
                dist[successor] = dist[page] + 1
                queue.append(successor)
        return dist

    def components(self):
        component_by_page = {
            page: self.distances(page, self.neighbours) for page in self.pages
        }
        return {
            (page, min(component), len(component))
            for page, component in component_by_page.items()
        }

    def strong_components(self):
        reachable = {page: self.distances(page, self.targets) for page in self.pages}
        scc_by_page = {
            page: [p for p in reachable[page] if page in reachable[p]]
            for page in self.pages
        }
        _, core = max((len(scc), min(scc)) for scc in scc_by_page.values())
        regions = {(True, True): "core", (True, False): "in", (False, True): "out"}
        return {
            (
                p,
                min(scc),
                len(scc),
                regions.get((core in reachable[p], p in reachable[core]), "other"),
            )
            for p, scc in scc_by_page.items()
        }

    def click_distance(self, league):
        candidates = defaultdict(list)
        for member in self.pages & set(league):
            for page, distance in self.distances(member, self.targets).items():
                candidates[page].append((distance, member))
        return {
            (page, *min(candidates[page], default=(None, None))) for page in self.pages
        }

    def cascade(self):
        remaining, levels = set(self.pages), []
        while orphans := {
            page for page in remaining if not self.sources[page] & remaining
        }:
            levels.append(orphans)
            remaining -= orphans
        return {
            (page, level) for level, orphans in enumerate(levels) for page in orphans
        }

    def forwarding(self):
        non_self_targets = {page: self.targets[page] - {page} for page in self.pages}
        next_hop = {
            page: min(targets)
            for page, targets in non_self_targets.items()
            if len(targets) == 1
        }
        result = set()
        for start in next_hop:
            page, hops = start, 0
            while page in next_hop and hops <= len(next_hop):
                page, hops = next_hop[page], hops + 1
            result.add((start, None, None) if page in next_hop else (start, page, hops))
        return result

    def cores(self):
        core_numbers, remaining, k = {}, set(self.pages), 0
        while remaining:
            low_degree = {
                page
                for page in remaining
                if len(self.neighbours[page] & remaining) <= k
            }
            core_numbers.update(dict.fromkeys(low_degree, k))
            remaining -= low_degree
            k += not low_degree
        return set(core_numbers.items())

    def modularity(self, membership):
        total_degree = sum(map(len, self.neighbours.values()))
        internal_degree = sum(
            membership[a] == membership[b]
            for a in self.pages
            for b in self.neighbours[a]
        )
        volumes = Counter(membership[a] for a in self.pages for _ in self.neighbours[a])
        return internal_degree / total_degree - sum(
            (volume / total_degree) ** 2 for volume in volumes.values()
        )


def chain(*pages):
    return [(src, [dst]) for src, dst in zip(pages, pages[1:])]


def make_complex_dump():
    """Build long paths and cycles, chained SCCs, a hub outside the largest SCC, and disconnected pages."""
    rng = random.Random(7)
    return [
        *chain(*range(100, 125), 200),
        *chain(*range(200, 219), 200),
        *chain(*range(300, 319), 300),
        *chain(205, 400, 401, 400, 402, 403, 402, 404, 405, 404, 310),
        *chain(311, 500, 501, 502),
        *chain(600, 601, 602, 601),
        *[(src, rng.sample(range(700, 712), 3)) for src in range(700, 712)],
        *[(src, [7, 7]) for src in range(700, 730)],
        (7, list(range(800, 830))),
        (-5, [-5]),
        (900, []),
        (2**40, [-5]),
    ]


COMPLEX_DUMP = make_complex_dump()
LEAGUE = [100, 100, 712, 713, 404, 900, 12345]


def format_dump_lines(dump):
    return [f"{src}: {' '.join(map(str, dsts))}" for src, dsts in dump]


def make_graph(spark, dump):
    return LinkGraph(adjacency(spark, format_dump_lines(dump)))


def load_dump(site):
    return fetch_sql_rows(site, f"WITH {common_sql.LINKS_CTES} FROM adjacency")


def load_reference_graph(site):
    return ReferenceGraph(load_dump(site))


def assert_rows_equal(df, expected):
    assert row_multiset(df) == Counter(expected)


# Maps each query name to its brute-force implementation, which also receives the featured league.
REFERENCE_IMPLEMENTATIONS = {
    "strong_components": lambda reference, league: reference.strong_components(),
    "core_numbers": lambda reference, league: reference.cores(),
    "link_components": lambda reference, league: reference.components(),
    "league_click_distance": lambda reference, league: reference.click_distance(league),
    "orphan_cascade": lambda reference, league: reference.cascade(),
    "forwarding_chains": lambda reference, league: reference.forwarding(),
}


@pytest.fixture(scope="module")
def tangled_site(tmp_path_factory):
    tables = {
        "link_lines": [
            ("tangle.txt", line) for line in format_dump_lines(COMPLEX_DUMP)
        ],
        "league_lines": [("featured", str(page)) for page in LEAGUE],
    }
    return awkward_site.write(tmp_path_factory.mktemp("tangled_site"), tables)


def test_large_core_numbers_match_reference(spark):
    rng = random.Random(11)
    clique = [(page, list(range(page))) for page in range(275)]
    periphery = [
        (page, rng.sample(range(page), rng.randint(1, 270))) for page in range(275, 330)
    ]
    result_df = cores.core_numbers(make_graph(spark, clique + periphery))
    assert_rows_equal(result_df, ReferenceGraph(clique + periphery).cores())


@pytest.mark.parametrize("site_name", ["small_site", "odd_site"])
def test_approx_reach_is_within_tolerance_and_monotonic(spark, request, site_name):
    site = request.getfixturevalue(site_name)
    reference = load_reference_graph(site)
    estimates = {
        (page, hops): size for page, hops, size in rows(approx_page_reach(spark, site))
    }
    assert len(estimates) == len(reference.pages) * reach.MAX_HOPS
    for hops in range(1, reach.MAX_HOPS + 1):
        num_within_tolerance = 0
        for page in reference.pages:
            exact = sum(
                distance <= hops
                for distance in reference.distances(page, reference.targets).values()
            )
            num_within_tolerance += abs(estimates[page, hops] - exact) <= max(
                2, 0.2 * exact
            )
            assert estimates[page, hops] >= estimates.get((page, hops - 1), 1)
        assert num_within_tolerance >= 0.95 * len(reference.pages)


def test_communities_match_reported_modularity(spark, medium_site, tmp_path):
    result = rows(graph_queries.link_communities(spark, medium_site, str(tmp_path)))
    reference = load_reference_graph(medium_site)
    membership = {page: community for page, community, _ in result}
    assert len(result) == len(reference.pages)
    assert reference.modularity(membership) > 0.4
    reported = spark.read.parquet(str(tmp_path / "report")).first()["modularity"]
    assert reported == pytest.approx(reference.modularity(membership))


def test_communities_are_robust_to_hubs_linking_to_all_pages(spark, medium_site):
    titled_pages = [
        page
        for (page,) in fetch_sql_rows(medium_site, "SELECT page_id FROM page_titles")
    ]
    dump = load_dump(medium_site) + [(-1, titled_pages), (-2, titled_pages)]
    result = rows(communities.link_communities(make_graph(spark, dump)))
    assert (
        ReferenceGraph(dump).modularity(
            {page: community for page, community, _ in result}
        )
        >= 0.35
    )


def test_long_chain_is_fully_traversed(spark, medium_site):
    dump = load_dump(medium_site) + chain(*range(-200, 0), 7)
    graph = make_graph(spark, dump)
    reference = ReferenceGraph(dump)
    league_df = spark.createDataFrame([(-200,)], "page BIGINT")
    run_concurrently(
        spark,
        lambda: assert_rows_equal(
            paths.click_distance(graph, league_df), reference.click_distance([-200])
        ),
        lambda: assert_rows_equal(paths.orphan_cascade(graph), reference.cascade()),
    )


def test_hits_supports_many_iterations(spark):
    result_df = scores.hubs_and_authorities(
        make_graph(spark, [(1, [2, 3]), (4, [2, 3])]), iterations=21
    )
    assert_rows_equal(
        result_df, [(1, 0.5, 0.0), (2, 0.0, 0.5), (3, 0.0, 0.5), (4, 0.5, 0.0)]
    )


def test_page_rank_is_empty_when_no_league_page_is_in_graph(spark):
    unknown_pages_df = spark.createDataFrame([(12345,)], "page BIGINT")
    assert (
        rows(scores.page_rank(make_graph(spark, COMPLEX_DUMP), unknown_pages_df)) == []
    )


def test_hits_scores_are_zero_without_links_between_pages(spark):
    result_df = scores.hubs_and_authorities(
        make_graph(spark, [(1, [1]), (2, [])]), iterations=1
    )
    assert_rows_equal(result_df, [(1, 0.0, 0.0), (2, 0.0, 0.0)])
