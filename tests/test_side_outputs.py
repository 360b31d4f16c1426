"""Test the files and tables that queries write in addition to their main result."""

from collections import Counter

from pyspark.sql.functions import input_file_name, lit

from linklex.operators.edits import links_as_of
from linklex.operators.links import explode_links
from linklex.operators.names import resolved_adjacency
from linklex.plans import common_sql, edits, links, loading, search, words
from linklex.sources.link_dump import adjacency_scan
from linklex.sources.word_index import index_lookup
from tests.awkward_site import timestamp_at
from tests.support import row_multiset, rows, fetch_sql_rows


def load_site_links(site):
    return Counter(fetch_sql_rows(site, f"WITH {common_sql.LINKS_CTES} FROM links"))


def load_dump_links(spark, dump_dir):
    return row_multiset(explode_links(adjacency_scan(spark, str(dump_dir))))


def test_validation_splits_dump_into_clean_and_quarantined_lines(
    spark, odd_site, tmp_path
):
    loading.link_dump_validation(spark, odd_site, str(tmp_path))
    assert load_dump_links(spark, tmp_path / "clean_dump") == load_site_links(odd_site)
    quarantine = rows(spark.read.parquet(str(tmp_path / "quarantine")))
    assert len(quarantine) == 9
    assert {("b.txt", "no_colon", "7"), ("b.txt", "bad_target", "1: 2\t3")} < set(
        quarantine
    )


def test_adjacency_scan_writes_adjacency_and_edge_tables(spark, odd_site, tmp_path):
    loading.adjacency_scan(spark, odd_site, str(tmp_path))
    assert row_multiset(spark.read.parquet(str(tmp_path / "edges"))) == load_site_links(
        odd_site
    )
    adjacency_rows = rows(spark.read.parquet(str(tmp_path / "adjacency")))
    assert adjacency_rows.count((1, [2, 3, 3, 10])) == 2
    assert (11, []) in adjacency_rows


def test_backlink_dump_contains_reversed_edges(spark, odd_site, tmp_path):
    links.backlink_index(spark, odd_site, str(tmp_path))
    expected = Counter((dst, src) for src, dst in load_site_links(odd_site))
    assert load_dump_links(spark, tmp_path / "backlinks") == expected


def test_malformed_count_lines_are_quarantined(spark, odd_site, tmp_path):
    loading.counts_scan(spark, odd_site, str(tmp_path))
    malformed_df = spark.read.parquet(str(tmp_path / "unreadable_lines"))
    assert sorted(row.line for row in malformed_df.collect()) == [
        "17",
        "7\t2",
        "half\t0.5",
        "nine\t1",
    ]


def test_names_are_resolved_or_reported_with_reason(spark, odd_site, tmp_path):
    loading.resolve_named_links(spark, odd_site, str(tmp_path))
    assert load_dump_links(spark, tmp_path / "resolved_dump") == {(1, 2): 2, (1, 5): 1}
    unresolved_df = spark.read.parquet(str(tmp_path / "unresolved_names"))
    reasons = dict(rows(unresolved_df.select("name", "reason")))
    assert (reasons["blue_fox"], reasons["007"]) == ("ambiguous", "unmatched")


def test_high_count_link_is_split_across_adjacency_rows(spark):
    resolved_df = spark.createDataFrame(
        [(1, 2, 2_500)], "src BIGINT, dst BIGINT, cnt BIGINT"
    )
    assert [len(dsts) for _, dsts in rows(resolved_adjacency(resolved_df))] == [
        1_000,
        1_000,
        500,
    ]


def test_index_lookup_reads_only_one_shard(spark, odd_site, tmp_path):
    index_df = search.inverted_index(spark, odd_site, str(tmp_path))
    expected = rows(
        index_df.filter("word = 'fox'").withColumn("file", input_file_name())
    )
    # Corrupt the other shards so that reading any of them would fail.
    part_files = list((tmp_path / "word_index").glob("shards=8/shard=*/part-*"))
    assert len(part_files) > 1
    for part_file in part_files:
        if f"/{part_file.parent.name}/" not in expected[0][-1]:
            part_file.write_bytes(b"not parquet")
    result_df = index_lookup(spark, str(tmp_path / "word_index"), "fox")
    assert row_multiset(result_df) == Counter(row[:-1] for row in expected)


def test_link_history_supports_point_in_time_queries(spark, odd_site):
    history_df = edits.link_history(spark, odd_site)
    current_links = Counter(
        row[:2] for row in fetch_sql_rows(odd_site, edits.LINK_DUMP_UPSERT_SQL)
    )
    assert row_multiset(
        links_as_of(history_df, lit(timestamp_at(days=-30_000)))
    ) == Counter(set(load_site_links(odd_site)))
    assert (
        row_multiset(links_as_of(history_df, lit(timestamp_at(days=100))))
        == current_links
    )
    assert (1, 2) not in row_multiset(
        links_as_of(history_df, lit(timestamp_at(minutes=1)))
    )
    assert (1, 2) in row_multiset(
        links_as_of(history_df, lit(timestamp_at(minutes=31)))
    )
