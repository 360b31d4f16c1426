"""Test the physical plan properties that the core jobs rely on to scale."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, least, lit, md5, when

from linklex.graph.iteration import PartitionedEdges
from linklex.graph.paths import click_distance
from linklex.graph.structure import LinkGraph
from linklex.operators import leagues, links, site_health, word_counts
from linklex.operators.topics import with_topic
from linklex.sources.link_dump import parse_adjacency
from linklex.sources.site import Site
from linklex.streaming.links import LeagueRankStream
from tests.support import rows, shuffle_meter


@pytest.fixture
def site(spark, small_site):
    return Site(spark, small_site)


@pytest.fixture
def eager_skew_splitting(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df)


def test_top_titles_shuffles_once_and_reads_one_column(site):
    plan = get_physical_plan(word_counts.top_titles(site.titles(), site.title_rules()))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan
    assert "partial_count" in plan
    assert "ReadSchema: struct<line:string>" in plan
    assert "Python" not in plan


def test_link_counts_scan_and_parse_dump_once(site):
    plan = get_physical_plan(links.top_popular_links(site.adjacency()))
    assert plan.count("FileScan") == 1
    assert plan.count("split(") == 1
    assert plan.count("Exchange") == 1


def test_league_filter_is_applied_before_parsing_targets(site):
    plan = get_physical_plan(leagues.league_popularity(site.adjacency(), site.league()))
    assert plan.index("split(") < plan.index("BroadcastHashJoin")
    assert "EqualTo(league,featured)" in plan


def test_top_n_per_group_applies_partial_limit_before_shuffle(site):
    plan = get_physical_plan(word_counts.top_words_per_page(site.prose()))
    assert "row_number(), 10, Partial" in plan


def test_message_passing_does_not_shuffle_partitioned_edges(site):
    graph = LinkGraph(site.adjacency())
    with PartitionedEdges(graph.simple_links) as edges:
        plan = get_physical_plan(edges.send(graph.pages))
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


def test_bfs_hop_shuffles_only_frontier(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    graph = LinkGraph(
        spark.range(100_000).selectExpr("id AS src", "array(id + 1) AS dsts")
    )
    assert graph.pages.count() == 100_001

    def count_shuffled_rows(hops):
        with shuffle_meter(spark) as metrics:
            distances_df = click_distance(
                graph, graph.pages.filter(col("page") == 100_000 - hops)
            )
            assert rows(distances_df.filter("page = 100000").select("distance")) == [
                (hops,)
            ]
        return metrics.rows

    assert count_shuffled_rows(12) - count_shuffled_rows(2) < 500


@pytest.fixture
def hot_dump(spark):
    """Return 20,000 skewed links: half have source page 7, the other half target page 8."""
    endpoints = (
        when(col("id") % 2 == page % 2, page).otherwise(F.hash("id")) for page in (7, 8)
    )
    return spark.range(20_000).select(format_string("%d: %d", *endpoints).alias("line"))


def test_non_broadcast_league_join_splits_skewed_source(
    spark, hot_dump, eager_skew_splitting
):
    league_df = spark.range(50_000).select(least("id", lit(5_000)).alias("page"))
    with shuffle_meter(spark) as metrics:
        popularity_df = leagues.league_popularity(parse_adjacency(hot_dump), league_df)
        assert "skew=true" in get_final_plan(popularity_df)
    assert metrics.most_in_a_task < 10_000


def test_link_joins_split_skewed_sources_and_targets(
    spark, hot_dump, eager_skew_splitting
):
    pages_df = spark.range(5_000).selectExpr(
        "id AS page", "id AS page_id", "'x' AS league", "'' AS line"
    )
    adjacency_df = parse_adjacency(hot_dump)
    members_df = pages_df.select("league", "page")
    for job in (
        lambda: site_health.dead_end_pages(
            pages_df.select("page_id", "line"), adjacency_df
        ),
        lambda: leagues.all_leagues_rank(adjacency_df, members_df),
        lambda: leagues.flag_internal_links(
            links.explode_links(adjacency_df), members_df
        ),
    ):
        with shuffle_meter(spark) as metrics:
            job().collect()
        assert 0 < metrics.most_in_a_task < 10_000


def test_league_stream_micro_batch_splits_skewed_source(
    spark, hot_dump, eager_skew_splitting, tmp_path
):
    job = LeagueRankStream(spark, str(tmp_path), spark.range(5_000).toDF("page"))
    assert "Join" not in get_physical_plan(job._changes(hot_dump))
    with shuffle_meter(spark) as metrics:
        job._process_batch(job._changes(hot_dump), 0)
    assert 0 < metrics.most_in_a_task < 10_000


def test_topic_join_splits_skewed_page(spark, site, eager_skew_splitting):
    page_id = when(col("id") % 2 == 0, 42).otherwise(col("id")).alias("page_id")
    prose_df = spark.range(20_000).select(
        page_id, md5(col("id").cast("string")).alias("line")
    )
    assert "skew=true" in get_final_plan(with_topic(prose_df, site.topics()))
