"""Test sink output and the state of the output directory after a failure."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from linklex import files
from linklex.plans import file_jobs, loading
from linklex.sources import sinks
from linklex.sources.counts import counts_scan
from tests import awkward_site
from tests.support import (
    SimulatedCrash,
    adjacency,
    row_multiset,
    read_output_lines,
    list_part_files,
    rows,
    write_text_file,
)


def test_counts_are_written_unquoted_and_round_trip(spark, tmp_path):
    counts = [('a"b', 1), ("", 2), (" x ", 3), ("p\tq", 2**40)]
    path = str(tmp_path / "out")
    sinks.counts_sink(
        spark.createDataFrame(counts, "word STRING, cnt BIGINT"), path, "word"
    )
    assert read_output_lines(path) == ["\t2", " x \t3", 'a"b\t1', f"p\tq\t{2**40}"]
    assert row_multiset(counts_scan(spark, path, "word")) == Counter(counts)
    assert sinks.is_complete(spark, path)


@pytest.mark.parametrize("size", [100, 20_000])
@pytest.mark.parametrize(("options", "file_count"), [({}, 1), ({"parts": 4}, 4)])
def test_ranking_file_count_depends_only_on_parts_option(
    spark, tmp_path, size, options, file_count
):
    ranking_df = (
        spark.range(size).selectExpr("-id AS page", "id AS rank").repartition(5)
    )
    sinks.ranking_sink(ranking_df, str(tmp_path / "out"), **options)
    assert len(list_part_files(tmp_path / "out")) == file_count
    assert read_output_lines(tmp_path / "out") == [
        f"{-rank}\t{rank}" for rank in range(size)
    ]


def test_empty_ranking_writes_one_empty_file(spark, tmp_path):
    sinks.ranking_sink(
        spark.createDataFrame([], "page STRING, rank BIGINT"), str(tmp_path / "out")
    )
    assert [
        part_file.read_bytes() for part_file in (tmp_path / "out").rglob("part-*")
    ] == [b""]


def test_existing_output_directory_raises_even_if_empty(spark, tmp_path):
    with pytest.raises(FileExistsError):
        sinks.keys_sink(spark.range(1), str(tmp_path), "id")


def test_replace_moves_previous_output_to_hidden_backup(spark, tmp_path):
    (tmp_path / "out").mkdir()
    write_text_file(tmp_path / "out" / "part-old", ["old"])
    sinks.keys_sink(spark.range(2), f"{tmp_path}/out/", "id", replace=True)
    assert read_output_lines(tmp_path / "out") == ["0", "1"]
    (backup_dir,) = tmp_path.glob(".out.replaced-*")
    assert read_output_lines(backup_dir) == ["old"]


def test_failed_write_leaves_no_output(spark, tmp_path):
    with pytest.raises(PySparkException):
        sinks.dump_sink(adjacency(spark, ["1: 2", "broken"]), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    assert not list(tmp_path.glob("*/_SUCCESS"))


def test_crash_before_success_marker_does_not_block_rerun(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "out")
    original_rename = files.rename

    def rename_and_crash(*args):
        original_rename(*args)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "rename", rename_and_crash)
        sinks.keys_sink(spark.range(1), path, "id")
    assert list_part_files(path) and not sinks.is_complete(spark, path)
    sinks.keys_sink(spark.range(2), path, "id")
    assert read_output_lines(path) == ["0", "1"] and sinks.is_complete(spark, path)


def test_queries_preserve_bom_prefixed_word_at_start_of_file(spark, tmp_path):
    word = "\ufeffcat"
    tables = {
        "page_titles": [(1, f"x x {word}", None)],
        "prose_lines": [(1, 1, f"x x {word}")],
        "delimiter_lines": [(" ",)],
        "saved_count_lines": [
            *((run, "word", f"{word}\t3") for run in "ab"),
            ("a", "word", "cat\t4"),
        ],
    }
    site = awkward_site.write(tmp_path, tables)
    for query in (file_jobs.top_words, file_jobs.top_titles):
        assert rows(query(spark, site)) == [(word, 1, 0), ("x", 2, 1)]
    expected = Counter([("a", word, 3), ("a", "cat", 4), ("b", word, 3)])
    assert (
        row_multiset(loading.counts_scan(spark, site).select("run_name", "word", "cnt"))
        == expected
    )
    top_df = loading.top_saved_counts(spark, site, f"{site}/work")
    assert row_multiset(top_df.select("run_name", "item", "cnt")) == expected
    written_df = counts_scan(spark, f"{site}/work/top_counts/run_name=a", "word")
    assert rows(written_df) == [(word, 3), ("cat", 4)]
