"""Example-based and property-based tests for link counts, orphan pages and league rankings."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from linklex.operators import leagues, links
from linklex.operators.link_profile import backlink_lists
from linklex.sources.leagues import parse_league, parse_named_league
from linklex.sources.link_dump import parse_named_adjacency
from tests.support import DUMP, LEAGUE, adjacency, make_lines_df, rows

page_ids = st.integers(-2, 12)
dumps = st.lists(
    st.tuples(page_ids, st.lists(page_ids, max_size=4)), min_size=4, max_size=12
)


def test_link_count_includes_duplicates_self_links_and_orphans(spark):
    counts_df = links.link_count(adjacency(spark, DUMP))
    assert dict(rows(counts_df)) == {1: 1, 2: 3, 3: 4, 4: 0, 5: 1, 6: 0, 9: 1, 10: 1}
    assert sorted(dict(rows(links.filter_linked_pages(counts_df)))) == [
        1,
        2,
        3,
        5,
        9,
        10,
    ]


def test_self_linked_page_is_not_an_orphan(spark):
    assert sorted(rows(links.orphan_pages(adjacency(spark, DUMP)))) == [(4,), (6,)]


def test_top_popular_links_breaks_ties_by_larger_id(spark):
    adjacency_df = adjacency(spark, DUMP)
    assert rows(links.top_popular_links(adjacency_df, 3)) == [
        (10, 1, 0),
        (2, 3, 1),
        (3, 4, 2),
    ]
    assert rows(links.top_popular_links(adjacency_df, 100))[:2] == [
        (4, 0, 0),
        (6, 0, 1),
    ]


def test_league_rank_breaks_integer_id_ties_in_numeric_order(spark):
    ranking_df = leagues.league_rank(
        adjacency(spark, DUMP), parse_league(make_lines_df(spark, LEAGUE))
    )
    assert rows(ranking_df.orderBy("rank")) == [
        (9, 1, 0),
        (10, 1, 1),
        (2, 2, 2),
        (3, 4, 3),
    ]


def test_league_rank_breaks_name_ties_in_byte_order(spark):
    adjacency_df = parse_named_adjacency(make_lines_df(spark, DUMP))
    league_df = make_lines_df(spark, LEAGUE)
    ranking_df = leagues.league_rank(adjacency_df, parse_named_league(league_df))
    assert [row.page for row in ranking_df.orderBy("rank").collect()] == [
        "10",
        "9",
        "2",
        "3",
    ]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(dumps, st.lists(page_ids, max_size=8), st.integers(1, 5))
def test_results_match_reference_under_any_partitioning(
    spark, dump, members, num_partitions
):
    adjacency_df = spark.createDataFrame(
        dump, "src BIGINT, dsts ARRAY<BIGINT>"
    ).repartition(num_partitions)
    league_df = spark.createDataFrame([(page,) for page in members], "page BIGINT")
    in_degrees = Counter(dst for _, dsts in dump for dst in dsts)
    orphans = {src for src, _ in dump} - in_degrees.keys()
    member_link_counts = Counter(
        dst for src, dsts in dump if src in members for dst in dsts
    )
    expected_order = sorted(
        member_link_counts, key=lambda page: (member_link_counts[page], page)
    )

    assert dict(rows(links.link_count(adjacency_df))) == {
        **dict.fromkeys(orphans, 0),
        **in_degrees,
    }
    assert sorted(rows(links.orphan_pages(adjacency_df))) == sorted(
        (page,) for page in orphans
    )
    ranks = dict(
        rows(leagues.league_rank(adjacency_df, league_df).select("rank", "page"))
    )
    assert ranks == dict(enumerate(expected_order))
