"""Test that results stay correct and tasks stay balanced with skewed keys, groups and lists."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, nullif, when, zeroifnull

from linklex.operators import cooccurrence, skew
from linklex.operators.mentions import find_title_mentions
from linklex.operators.ranking import number_rows
from linklex.operators.split_window import MAX, MIN, SUM, SplitWindow
from linklex.operators.tiles import compare_in_tiles
from tests.support import row_multiset, rows, shuffle_meter

SIZE = 6_000


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and some values are null."""
    key = when(col("id") < SIZE / 2, 0).otherwise(col("id") % 500)
    value = when(col("id") % 7 != 0, F.hash("id") % 100)
    return spark.range(SIZE).select(key.alias("key"), "id", value.alias("value"))


def max_partition_share(df):
    sizes = df.rdd.glom().map(len).collect()
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, lopsided, how):
    skewed_df = lopsided.withColumn("key", nullif("key", lit(3)))
    lookup_df = spark.range(300).select(
        (col("id") % 250).alias("key"), col("id").alias("found")
    )
    assert row_multiset(
        skew.salted_join(skewed_df, lookup_df, "key", how)
    ) == row_multiset(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("fold", [SUM, MIN, MAX], ids=["sum", "min", "max"])
def test_split_window_matches_standard_window(lopsided, fold):
    split_window = SplitWindow([desc("id")], ["key"])
    actual_df = split_window.finish(
        split_window.fold_preceding(
            split_window.split(lopsided), fold, so_far=col("value")
        )
    )
    window = Window.partitionBy("key").orderBy(desc("id"))
    expected_col = fold.aggregate("value").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    if fold is SUM:
        expected_col = zeroifnull(expected_col)
    assert row_multiset(actual_df) == row_multiset(
        lopsided.withColumn("so_far", expected_col)
    )


def test_global_row_numbering_uses_multiple_partitions(lopsided):
    numbered_df = number_rows(lopsided, "pos", ["id"])
    assert numbered_df.filter("pos = id").count() == SIZE
    assert max_partition_share(numbered_df) < 0.5


def test_skewed_group_is_split_into_small_tiles_covering_each_pair_once(spark):
    def list_pairs(left, right):
        pairs = [
            (a, b) for a in left["id"].to_pylist() for b in right["id"].to_pylist()
        ]
        return pa.table(
            [*zip(*pairs), [len(pairs)] * len(pairs)], ["a", "b", "tile_size"]
        )

    df = spark.range(130).withColumn("key", greatest(col("id") - 99, lit(0)))
    left_df = df.filter(col("id") < 120).withColumn("key", col("key").cast("int"))
    row_weights = (lit(1 / 20), lit(1 / 10))
    schema = "a bigint, b bigint, tile_size bigint"
    result = compare_in_tiles(
        left_df, df, ["key"], row_weights, list_pairs, schema
    ).collect()
    expected = [
        (a, b) for a in range(120) for b in range(130) if a == b or max(a, b) < 100
    ]
    assert Counter((row.a, row.b) for row in result) == Counter(expected)
    assert max(row.tile_size for row in result) < 600


def make_skewed_lists(num_large_lists):
    rng = random.Random(num_large_lists)
    lists = [rng.sample(range(60), rng.randint(0, 6)) for _ in range(80)]
    return lists + [
        rng.sample(range(60), rng.randint(35, 55)) for _ in range(num_large_lists)
    ]


def make_memberships_df(spark, lists):
    memberships = [(index, item) for index, items in enumerate(lists) for item in items]
    return spark.createDataFrame(memberships, "list BIGINT, item BIGINT")


@pytest.mark.parametrize("giants", [0, 1, 4, 70])
def test_top_partners_matches_all_pairs_reference(spark, monkeypatch, giants):
    monkeypatch.setattr(cooccurrence, "GIANT_LIST_ITEMS", 20)
    monkeypatch.setattr(cooccurrence, "TILE_ITEMS", 2)
    lists = make_skewed_lists(giants)
    candidates_by_item = defaultdict(list)
    for (item, partner), count in Counter(
        p for xs in lists for p in permutations(xs, 2)
    ).items():
        if count >= 2:
            candidates_by_item[item].append((count, partner))
    expected = Counter(
        (item, partner, count, rank)
        for item, candidates in candidates_by_item.items()
        for rank, (count, partner) in enumerate(sorted(candidates, reverse=True)[:3], 1)
    )
    assert (
        row_multiset(cooccurrence.top_partners(make_memberships_df(spark, lists), 3))
        == expected
    )


def test_candidate_pairs_are_not_shuffled_row_by_row(spark):
    rng = random.Random(2)
    lists = [sorted(rng.sample(range(3000), 40)) for _ in range(500)]
    pair_counts = Counter(
        pair for items in lists for pair in permutations(items, 2) if pair[0] < pair[1]
    )
    with shuffle_meter(spark) as metrics:
        result = row_multiset(
            cooccurrence.find_cooccurring_pairs(make_memberships_df(spark, lists))
        )
    assert result == Counter(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )
    assert metrics.rows < len(pair_counts) / 2


def test_duplicate_large_lists_avoid_pair_explosion(spark):
    """Enumerating all item pairs in these lists would produce over a billion rows."""
    size = 50_000
    memberships_df = spark.range(2 * size).selectExpr(
        f"id div {size} AS list", f"id % {size} AS item"
    )
    summary_df = (
        cooccurrence.top_partners(memberships_df, 1)
        .groupBy("partner", "shared")
        .count()
    )
    assert sorted(rows(summary_df)) == [(size - 2, 2, 1), (size - 1, 2, size - 1)]


def test_overlapping_large_lists_give_exact_results_without_shuffling_all_pairs(spark):
    """These lists contain over 700 million item pairs."""
    is_member = np.random.default_rng(0).random((12_000, 20)) < 0.5
    memberships_df = spark.createDataFrame(
        pa.table([*np.nonzero(is_member)], ["item", "list"])
    )
    with shuffle_meter(spark) as metrics:
        result = (
            cooccurrence.top_partners(memberships_df, 10)
            .orderBy("item", "place")
            .toArrow()
        )
    assert metrics.rows < 10_000_000
    for item in range(0, 12_000, 7):
        sort_keys = (is_member & is_member[item]).sum(axis=1) * 12_000 + np.arange(
            12_000
        )
        counts, partners = np.divmod(
            np.sort(np.delete(sort_keys, item))[:-11:-1], 12_000
        )
        actual = result.slice(10 * item, 10)
        assert (actual["partner"].to_pylist(), actual["shared"].to_pylist()) == (
            [*partners],
            [*counts],
        )


def test_frequently_mentioned_duplicate_title_avoids_join_explosion(spark):
    """Joining every page to every mention would produce over a billion rows."""
    size = 40_000
    pages_df = spark.range(size).select(col("id").alias("page_id"))
    titles_df = pages_df.withColumn("line", lit("Stock_Notice"))
    mentions_df = find_title_mentions(
        titles_df, pages_df.withColumn("line", lit("a stock notice, stock notice"))
    )
    summary_df = mentions_df.groupBy("mentions", "page_count", "best_source").count()
    num_other_pages = size - 1
    assert sorted(rows(summary_df)) == [
        (num_other_pages, num_other_pages, size - 2, 1),
        (num_other_pages,) * 4,
    ]


def test_pages_with_same_title_are_not_shuffled_to_one_task(spark):
    titles_df = spark.range(SIZE).select(
        col("id").alias("page_id"), lit("Notice").alias("line")
    )
    with shuffle_meter(spark) as metrics:
        assert (
            find_title_mentions(titles_df, titles_df.filter("page_id < 2")).count()
            == SIZE
        )
    assert metrics.most_in_a_task < SIZE / 2
