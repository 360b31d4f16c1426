"""Helpers for building small inputs and comparing results."""

import os
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from linklex import files
from linklex.graph import forest
from linklex.operators.tokens import TitleRules
from linklex.sources.link_dump import parse_adjacency

# A corpus and graph small enough to compute the expected results by hand.
TITLES = [
    "The_Red_Fox",
    "red_fox_(film)",
    "Red,_White_and_Blue",
    "Blue_Fox",
    "",
    "the_BLUE_Whale",
    "Zebra",
    "Red_Zebra",
]
DELIMITERS = " _,()"
STOP_WORDS = ["the", "and", "Fox"]
PROSE = ["The cat and the Cat.", "A cat's hat; NOT a cat!", "e-mail@home"]
DUMP = ["1: 2 3 3 10", "2: 3 9", "3: 2", "4: 2 3", "5: 5", "6: 1"]
LEAGUE = ["1", "2", "4", "4", "99"]


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line STRING")


def adjacency(spark, dump_lines):
    return parse_adjacency(make_lines_df(spark, dump_lines))


def title_rules(spark, stop_words=STOP_WORDS):
    return TitleRules(DELIMITERS, make_lines_df(spark, stop_words).toDF("word"))


def rows(frame):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in frame.collect()]


def row_multiset(frame):
    """Collect a DataFrame as a multiset of tuples for order-insensitive comparison."""
    return Counter(rows(frame))


def write_text_file(path, lines):
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def list_part_files(output_dir):
    return sorted(Path(output_dir).glob("part-*"))


def read_output_lines(output_dir):
    """Return the lines of all part files in a directory, in file name order."""
    text = "".join(
        part.read_text(encoding="utf-8") for part in list_part_files(output_dir)
    )
    return text.split("\n")[:-1]


def force_chain_contraction():
    """Lower the length threshold so that even the short paths of a small graph are contracted."""
    return mock.patch.object(forest, "LONG_CHAIN", 4)


@contextmanager
def shuffle_meter(spark):
    """Collect task metrics for the Spark jobs run inside the ``with`` block.

    On exit, the yielded object holds ``rows`` (total shuffle records read), ``most_in_a_task``
    (maximum shuffle records read by one task), ``bytes`` (total shuffle bytes written) and
    ``largest_result`` (maximum task result size).
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stats = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stats
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker, status_store, task_metrics = (
        sc.statusTracker(),
        sc._jsc.sc().statusStore(),
        [],
    )
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = status_store.taskList(stage_id, 0, 10_000)
        metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        task_metrics += [m.get() for m in metrics if m.isDefined()]
    records_read = [task.shuffleReadMetrics().recordsRead() for task in task_metrics]
    stats.rows, stats.most_in_a_task = sum(records_read), max(records_read, default=0)
    stats.bytes = sum(
        task.shuffleWriteMetrics().bytesWritten() for task in task_metrics
    )
    stats.largest_result = max((task.resultSize() for task in task_metrics), default=0)


def make_well_connected_graph(spark, num_pages, links_per_page):
    """Return ``src, dsts`` for a ring graph with ``links_per_page`` extra random links per page."""
    targets = (
        pmod(xxhash64("id", lit(seed)), num_pages) for seed in range(links_per_page)
    )
    dsts = array((col("id") + 1) % num_pages, *targets)
    return spark.range(num_pages).select("id", dsts).toDF("src", "dsts")


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def crash_before_commit(table=""):
    """Simulate a crash after a batch is written to a stored table but before it is committed."""
    return _crash_at_commit(table, committed=False)


def crash_after_commit(table=""):
    """Simulate a crash immediately after a batch is committed to a stored table."""
    return _crash_at_commit(table, committed=True)


def _crash_at_commit(table, committed):
    original_create_marker = files.create_marker

    def create_marker_with_crash(spark, path):
        is_target = f"{table}/commits/" in path
        if committed or not is_target:
            original_create_marker(spark, path)
        if is_target:
            raise SimulatedCrash

    return mock.patch.object(files, "create_marker", create_marker_with_crash)


def run_sql(site_dir, query):
    """Run a DuckDB query over a site's Parquet tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(site_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(query).to_arrow_table()


def fetch_sql_rows(site_dir, query):
    return [tuple(row.values()) for row in run_sql(site_dir, query).to_pylist()]


def assert_matches_sql(table, site_dir, query):
    """Assert that an Arrow table matches the query's schema and rows, ignoring row order."""
    actual = _normalize_for_comparison(table)
    expected = _normalize_for_comparison(run_sql(site_dir, query))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    for name in actual.column_names:
        expected_values = expected[name].to_pylist()
        if pa.types.is_floating(actual[name].type):
            expected_values = pytest.approx(expected_values, rel=1e-9, abs=1e-14)
        assert actual[name].to_pylist() == expected_values, name


def _normalize_for_comparison(table):
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = [
        name
        for name, column in columns.items()
        if not pa.types.is_floating(column.type)
    ]
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])
