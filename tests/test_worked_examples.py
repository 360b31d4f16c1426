"""Test queries against results computed by hand or in plain Python, including ties and nulls."""

from collections import Counter
from datetime import date
from math import log

import pytest

from linklex.plans.catalog import QUERIES
from tests import awkward_site
from tests.awkward_site import timestamp_at, make_edit
from tests.support import rows

DUMP = [(1, [2, 3, 3]), (2, [3, 2]), (3, [1, 4]), (5, []), (6, [3]), (6, [3])]
LINKS = [(src, dst) for src, dsts in DUMP for dst in dsts]
PAGES = range(1, 7)

TABLES = {
    "link_lines": [
        *(("a", f"{src}: {' '.join(map(str, dsts))}") for src, dsts in DUMP),
        *[("a", None), ("a", "7: x")],
    ],
    "league_lines": [
        ("featured", "1 001 3 x"),
        ("featured", None),
        ("other", "3 5 99"),
    ],
    "delimiter_lines": [("_",)],
    "stop_words": [("the",), ("the",), ("The",), ("Fox",), ("cat",), (None,)],
    "page_titles": [
        (page_id, title, None)
        for page_id, title in enumerate(
            ["The_Red_Fox", "fox_red_RED", "red_owl", "the_owl", None]
        )
    ],
    "prose_lines": [
        (1, 1, "b c d e f g Cat"),
        *[(2, 1, "cat dog the cat")] * 2,
        *[(None, 1, "Cat dog dog")] * 3,
        (3, 1, None),
    ],
    "link_edits": [
        *(
            make_edit(page, 0, page, "add", timestamp_at(days=6, hours=23))
            for page in range(1, 12)
        ),
        *[make_edit(20, 0, 1, "add", timestamp_at(days=7))] * 2,
        make_edit(21, 0, 30, "add", timestamp_at(days=8), days=30),
        make_edit(22, 0, 11, "remove", timestamp_at(days=9)),
        make_edit(23, 0, 11, "add", None),
        make_edit(24, 0, 1, "add", timestamp_at(days=21)),
    ],
}


def reference_page_rank(seed_pages):
    teleport_probs = {page: (page in seed_pages) / len(seed_pages) for page in PAGES}
    scores = teleport_probs
    for _ in range(20):
        contributions = Counter()
        for page in PAGES:
            targets = [dst for src, dst in LINKS if src == page] or seed_pages
            for target in targets:
                contributions[target] += scores[page] / len(targets)
        scores = {
            page: 0.15 * teleport_probs[page] + 0.85 * contributions[page]
            for page in PAGES
        }
    return list(scores.items())


def hubs_and_authorities():
    def propagate_scores(scores, links):
        sums = {
            page: sum(scores[src] for src, dst in links if dst == page)
            for page in PAGES
        }
        return {page: total / sum(sums.values()) for page, total in sums.items()}

    links, hubs = {(src, dst) for src, dst in LINKS if src != dst}, dict.fromkeys(
        PAGES, 1
    )
    for _ in range(10):
        authorities = propagate_scores(hubs, links)
        hubs = propagate_scores(authorities, {(dst, src) for src, dst in links})
    return [(page, hubs[page], authorities[page]) for page in PAGES]


EXPECTED = {
    "page_rank": reference_page_rank(PAGES),
    "league_page_rank": reference_page_rank([1, 3]),
    "hubs_and_authorities": hubs_and_authorities(),
    "page_triangles": [
        *[(1, 2, 1, 1.0), (2, 2, 1, 1.0), (3, 4, 1, 1 / 6)],
        *[(4, 1, 0, 0.0), (5, 0, 0, 0.0), (6, 1, 0, 0.0)],
    ],
    "degree_distribution": [
        *[
            ("in", 0, 2, 1.0),
            ("in", 1, 2, 4 / 6),
            ("in", 2, 1, 2 / 6),
            ("in", 5, 1, 1 / 6),
        ],
        *[("out", 0, 2, 1.0), ("out", 2, 3, 4 / 6), ("out", 3, 1, 1 / 6)],
    ],
    "league_link_flow": [
        ("featured", "featured", 3, 3 / 5),
        ("featured", "other", 2, 2 / 5),
        ("other", "featured", 1, 1 / 2),
    ],
    "league_audit": [
        ("featured", "1", 2, 3, "ok"),
        ("featured", "3", 1, 2, "ok"),
        ("featured", "x", 1, 0, "not_integer"),
        ("other", "3", 1, 2, "ok"),
        ("other", "5", 1, 0, "no_links"),
        ("other", "99", 1, 0, "unknown"),
    ],
    "page_keywords": [
        *((1, word, 1, log(2), rank) for rank, word in enumerate("gfedc", 1)),
        *[(2, "dog", 2, 2 * log(2), 1), (2, "cat", 4, 0.0, 2)],
    ],
    # Of the 14 bigrams, 5 start with "cat" and 8 end with "dog".
    "word_collocations": [("cat", "dog", 5, 5 * 14 / (5 * 8))],
    "title_word_pairs": [("fox", "red", 2, 2 / 3)],
    "stop_list_audit": [
        ("the", 2, 2, 0),
        ("The", 1, 0, 0),
        ("Fox", 1, 0, 2),
        ("cat", 1, 0, 0),
    ],
    "stopword_scan": [("the", 2), ("The", 0), ("Fox", 0), ("cat", 8)],
    "weekly_rank_moves": [
        *((date(2024, 3, 4), 12 - rank, 1, rank, None) for rank in range(1, 11)),
        (date(2024, 3, 11), 30, 1, 1, None),
        (date(2024, 3, 11), 1, 1, 2, 11),
        (date(2024, 3, 11), 11, -1, 3, 1),
        (date(2024, 3, 25), 1, 1, 1, None),
    ],
}


@pytest.fixture(scope="class")
def results(spark, tmp_path_factory, compute_ahead):
    site_dir = awkward_site.write(tmp_path_factory.mktemp("worked_site"), TABLES)
    return compute_ahead(lambda name: rows(QUERIES[name](spark, site_dir)))


@pytest.mark.parametrize("name", EXPECTED)
class TestEachQuery:
    def test_returns_expected_rows(self, results, name):
        assert sorted(results[name].result()) == [
            tuple(
                pytest.approx(value, abs=1e-12) if isinstance(value, float) else value
                for value in row
            )
            for row in sorted(EXPECTED[name])
        ]


# The same dump with title rows for four pages. Pages 1, 2, 3 and 4 have in-degrees 1, 2, 5 and 1.
TITLED_TABLES = TABLES | {
    "page_titles": [
        (1, "Ox_ox", None),
        (2, "the", None),
        (3, "Oz", None),
        (5, None, None),
    ],
    "page_topics": [(1, "farm"), (2, None), (3, "farm"), (77, "void")],
    "prose_lines": [
        *[(1, 1, "ox")] * 2,
        (None, 1, "OX_ant_bee"),
        (2, 1, "the"),
        (3, 1, None),
    ],
    "league_lines": [("featured", "1 001 3 4 x 99")],
    "documents": [
        (1, "Ox\nox ant", "web"),
        (2, "bee", None),
        (3, "the", "mute"),
        (4, None, "web"),
    ],
}

TITLED_EXPECTED = {
    "title_tokens": [
        *[(1, 0, "Ox", "ox", False), (1, 1, "ox", "ox", False)],
        *[(2, 0, "the", "the", True), (3, 0, "Oz", "oz", False)],
    ],
    "top_titles_per_topic": [("farm", "ox", 2, 1, 2 / 3), ("farm", "oz", 1, 2, 1 / 3)],
    "top_statistics_per_source": [("unknown", 1, 1, 1, 1, 0), ("web", 1, 3, 1, 2, 1)],
    "word_count_statistics": [
        (scope, 2, 3, 1, 2, 1, 1.5, 0.25, 1.5) for scope in ("all", "top")
    ],
    "vocabulary_coverage": [
        ("ant", 1, 3, 5, 1.0),
        ("bee", 1, 2, 4, 0.8),
        ("ox", 3, 1, 3, 0.6),
    ],
    "case_variants": [("ox", 2, 3, "ox", 2)],
    "title_prose_contrast": [
        *((word, 0, 1, (1 / 7) / (2 / 9)) for word in ("ant", "bee")),
        *[("ox", 2, 3, (3 / 7) / (4 / 9)), ("oz", 1, 0, (2 / 7) / (1 / 9))],
    ],
    "link_weighted_words": [("ox", 1, 1, 0), ("oz", 1, 5, 0)],
    "title_completions": [
        *[("o", 1, "Ox_ox", 1, 2), ("o", 3, "Oz", 5, 1), ("oz", 3, "Oz", 5, 1)],
        *((prefix, 1, "Ox_ox", 1, 1) for prefix in ("ox", "ox_", "ox_o")),
        *((prefix, 2, "the", 2, 1) for prefix in ("t", "th", "the")),
    ],
    "page_degrees": [
        *[(1, 1, 3, 0, 1, 2), (2, 2, 2, 1, 1, 1), (3, 5, 2, 0, 3, 2)],
        *[(4, 1, 0, 0, 1, 0), (5, 0, 0, 0, 0, 0), (6, 0, 2, 0, 0, 1)],
    ],
    "unlinked_titles": [(5, None, "orphan")],
    "wanted_pages": [(4, 1, 1, 3)],
    "mutual_links": [(1, 3, 2, 1)],
    "top_pages_per_topic": [
        *[("farm", 1, "Ox_ox", 1, 2), ("farm", 3, "Oz", 5, 1)],
        *[("unlabelled", 2, "the", 2, 1), ("unlabelled", 5, None, 0, 2)],
    ],
    "league_member_rank": [(1, 1, 1), (3, 5, 3), (4, 1, 1), (99, 0, 0)],
}


@pytest.fixture(scope="class")
def titled_results(spark, tmp_path_factory, compute_ahead):
    site_dir = awkward_site.write(tmp_path_factory.mktemp("titled_site"), TITLED_TABLES)
    return compute_ahead(lambda name: rows(QUERIES[name](spark, site_dir)))


@pytest.mark.parametrize("name", TITLED_EXPECTED)
class TestEachQueryOnTitledPages:
    def test_returns_expected_rows(self, titled_results, name):
        expected = [pytest.approx(row) for row in sorted(TITLED_EXPECTED[name])]
        assert sorted(titled_results[name].result()) == expected
