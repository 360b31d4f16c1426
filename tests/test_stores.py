"""Test that stored tables apply each batch atomically and exactly once, even after a crash."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from linklex.jobs.stores import CountedLinkStore, LinkStore, WordCountStore
from linklex.plans.catalog import QUERIES
from linklex.plans.edits import LINK_DUMP_UPSERT_SQL
from linklex.scratch import materialize
from linklex.sources import buckets, stored_table
from linklex.sources.site import SCHEMAS, Site
from linklex.sources.stored_table import StoredTable
from tests.awkward_site import timestamp_at, make_edit
from tests.support import (
    SimulatedCrash,
    adjacency,
    assert_matches_sql,
    row_multiset,
    rows,
    shuffle_meter,
    fetch_sql_rows,
    crash_before_commit,
)

SCHEMA = "word STRING, cnt BIGINT"


@pytest.fixture
def counts(spark):
    return lambda **word_counts: spark.createDataFrame(
        list(word_counts.items()), SCHEMA
    )


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path), SCHEMA, ["word"])


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(buckets, "MIN_BUCKETS", 4)


def make_word_counts_df(spark, count, step=1):
    return materialize(
        spark.range(0, count, step).selectExpr("string(id) AS word", "id AS cnt")
    )


def test_upsert_inserts_updates_and_deletes(open_table, counts):
    table = open_table()
    assert rows(table.read()) == []
    table.replace(counts(a=1, b=2, c=3), "first")
    table.upsert(counts(b=20, d=4), "2024/03.04 é", deletes=counts(a=0, d=0, never=0))
    table.upsert(counts(b=99), "2024/03.04 é")
    assert dict(rows(open_table().read())) == {"b": 20, "c": 3, "d": 4}


def test_crash_before_commit_leaves_table_unchanged(open_table, counts):
    open_table().replace(counts(a=1), "first")
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        open_table().upsert(counts(a=2, b=2), "second")
    assert rows(open_table().read()) == [("a", 1)]
    open_table().upsert(counts(a=2, b=2), "second")
    assert dict(rows(open_table().read())) == {"a": 2, "b": 2}


def test_compaction_merges_change_sets_and_removes_only_own_directories(
    open_table, counts, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_CHANGE_SETS", 2)
    monkeypatch.setattr(stored_table, "COMMITS_PER_FOLDER", 2)
    open_table().replace(counts(kept=0, gone=0), "earlier run")
    (previous_snapshot,) = tmp_path.glob("snapshot-*")
    table = open_table()
    for batch_id in range(7):
        table.upsert(counts(latest=batch_id), str(batch_id), deletes=counts(gone=0))
    assert dict(rows(table.read())) == {"kept": 0, "latest": 6}
    assert open_table().has_batch("0") and open_table().has_batch("6")
    assert previous_snapshot.exists() and table.store.dead_folders() == [
        str(previous_snapshot)
    ]
    assert len(list(tmp_path.glob("*-*"))) <= 4


def test_word_count_merge_is_idempotent(spark, tmp_path, counts):
    store = WordCountStore(spark, str(tmp_path))
    store.load(counts(a=1, b=2).union(counts(a=4)))
    for _ in range(2):
        store.merge(counts(b=1, c=7), "monday")
        assert dict(rows(store.counts())) == {"a": 5, "b": 3, "c": 7}


def test_link_store_handles_out_of_order_and_replayed_batches(
    spark, odd_site, tmp_path
):
    site = Site(spark, odd_site)
    store = LinkStore(spark, str(tmp_path))
    store.load(site.adjacency())
    store.apply(site.edits().filter("edit_id IN (4, 6, 8, 11)"), "later edits")
    store.apply(site.edits().filter("edit_id NOT IN (4, 6, 8, 11)"), "earlier")
    assert_matches_sql(store.links().toArrow(), odd_site, LINK_DUMP_UPSERT_SQL)
    store.apply(site.edits(), "all again")
    assert_matches_sql(store.links().toArrow(), odd_site, LINK_DUMP_UPSERT_SQL)
    rejected_df = spark.read.parquet(str(tmp_path / "invalid_edits" / "earlier"))
    assert sorted(row.edit_id for row in rejected_df.collect()) == [14, 15, 16, 17, 18]


def test_link_counts_are_correct_after_crash_and_retry(spark, odd_site, tmp_path):
    site = Site(spark, odd_site)
    store = CountedLinkStore(spark, str(tmp_path))
    store.load(site.adjacency())
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        store.apply(site.edits(), "feed")
    store.apply(site.edits(), "feed")
    assert rows(store.apply(site.edits(), "feed under another name")) == []
    expected = Counter(
        dst for _, dst, _ in fetch_sql_rows(odd_site, LINK_DUMP_UPSERT_SQL)
    )
    assert dict(rows(store.counts().filter("cnt <> 0"))) == expected
    assert_matches_sql(store.links().toArrow(), odd_site, LINK_DUMP_UPSERT_SQL)


def test_handles_another_batch_between_crash_and_retry(spark, tmp_path):
    store = CountedLinkStore(spark, str(tmp_path))
    store.load(adjacency(spark, ["1: 3"]))
    first_batch_df, second_batch_df = (
        spark.createDataFrame(
            [make_edit(n, 1, 2, "add", timestamp_at(hours=n))], SCHEMAS["link_edits"]
        )
        for n in (1, 2)
    )
    with crash_before_commit(), pytest.raises(SimulatedCrash):
        store.apply(first_batch_df, "first")
    assert rows(store.apply(second_batch_df, "second")) == [(2, 0, 1, "first_linked")]
    assert rows(store.apply(first_batch_df, "first")) == []
    assert dict(rows(store.counts())) == {2: 1, 3: 1}


@pytest.mark.parametrize("name", ["link_count_refresh", "word_counts_merge"])
def test_rerun_returns_same_rows(spark, odd_site, tmp_path, name):
    first_run, second_run = (
        row_multiset(QUERIES[name](spark, odd_site, str(tmp_path))) for _ in range(2)
    )
    assert first_run == second_run and len({row[-1] for row in first_run}) > 1


def test_small_batch_does_not_shuffle_store_above_broadcast_threshold(
    spark, tmp_path, counts, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    link_store = CountedLinkStore(spark, str(tmp_path / "links"))
    word_store = WordCountStore(spark, str(tmp_path / "words"))
    link_store.load(
        spark.range(50_000).selectExpr("id AS src", "array(id + 1) AS dsts")
    )
    word_store.load(spark.range(50_000).selectExpr("string(id) AS word", "id AS cnt"))
    with shuffle_meter(spark) as shuffle_metrics:
        for batch_id in (1, 2):
            edits_df = spark.createDataFrame(
                [make_edit(batch_id, batch_id, 9, "add", timestamp_at())],
                SCHEMAS["link_edits"],
            )
            assert rows(link_store.apply(edits_df, str(batch_id))) == [
                (9, batch_id, batch_id + 1, "up")
            ]
            assert (
                word_store.merge(counts(**{"7": 1}), str(batch_id)).first()["cnt"]
                == 7 + batch_id
            )
    assert shuffle_metrics.rows < 100


def test_merge_without_broadcast_does_not_shuffle_bucketed_snapshot(
    spark, tmp_path, configure, small_buckets
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    word_store = WordCountStore(spark, str(tmp_path / "it's 100% a store"))
    word_store.load(make_word_counts_df(spark, 50_000))
    batch_df = make_word_counts_df(spark, 60_000, step=100)
    with shuffle_meter(spark) as shuffle_metrics:
        word_store.merge(batch_df, "monday")
        merged_counts = dict(rows(word_store.counts()))
    expected = Counter({str(n): n for n in range(50_000)})
    expected.update(dict(rows(batch_df)))
    assert merged_counts == dict(expected) and shuffle_metrics.rows < 10_000
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_key_lookup_reads_only_matching_bucket(spark, tmp_path, small_buckets):
    table = StoredTable(
        spark, str(tmp_path), "src BIGINT, dst BIGINT, cnt BIGINT", ["src", "dst"]
    )
    links_df = spark.range(20_000).selectExpr("7L AS src", "id AS dst", "-id AS cnt")
    table.replace(materialize(links_df), "first")
    dsts_by_file = {
        path: pq.read_table(path)["dst"].to_pylist()
        for path in tmp_path.glob("*/*/part-*")
    }
    assert max(map(len, dsts_by_file.values())) < 5000
    for path in (path for path, dsts in dsts_by_file.items() if 42 not in dsts):
        path.write_bytes(b"spoilt for the test, so that opening it fails")
    int_key_df = spark.createDataFrame([(7, 42)], "src INT, dst INT")
    assert rows(table.read(int_key_df)) == [(7, 42, -42)]
    assert rows(table.read(int_key_df.limit(0))) == []


def test_compacting_bucketed_snapshot_preserves_bucketing(
    spark, open_table, counts, tmp_path, monkeypatch, small_buckets
):
    monkeypatch.setattr(stored_table, "MAX_CHANGE_SETS", 1)
    table = open_table()
    table.replace(make_word_counts_df(spark, 20_000), "first")
    table.upsert(counts(new=1, **{"5": 50}), "second", deletes=counts(**{"6": 0}))
    lookup_keys_df = counts(new=0, **dict.fromkeys("567", 0))
    assert dict(rows(open_table().read(lookup_keys_df))) == {"new": 1, "5": 50, "7": 7}
    assert (
        table.read().count() == 20_000 and len(list(tmp_path.glob("*/*/_BUCKETS"))) == 2
    )


@pytest.mark.parametrize("count", [0, 3, 20_000])
def test_reload_accepts_same_rows_and_rejects_different_rows(
    spark, tmp_path, small_buckets, count
):
    for _ in range(2):
        WordCountStore(spark, str(tmp_path)).load(make_word_counts_df(spark, count))
    with pytest.raises(FileExistsError):
        WordCountStore(spark, str(tmp_path)).load(make_word_counts_df(spark, count + 1))
