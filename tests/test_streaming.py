"""Test that streams match batch results despite out-of-order data, restarts and mid-batch crashes."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from linklex.cli import main
from linklex.plans import streams
from linklex.sources.site import SCHEMAS, Site
from linklex.streaming import edits, links, words
from linklex.streaming.base import read_file_stream
from tests.awkward_site import TABLES, timestamp_at, make_edit, write_table
from tests.support import (
    assert_matches_sql,
    rows,
    crash_after_commit,
    crash_before_commit,
    write_text_file,
)

# Each entry is (job class, input table, side input, SQL for the expected final result).
JOBS = [
    (
        words.TitleCountStream,
        "page_titles",
        Site.title_rules,
        streams.STREAM_TITLE_COUNT_SQL,
    ),
    (words.TopWordsStream, "prose_lines", None, streams.STREAM_TOP_WORDS_SQL),
    (
        words.WindowedTopTitlesStream,
        "page_titles",
        Site.title_rules,
        streams.STREAM_WINDOWED_TOP_TITLES_SQL,
    ),
    (links.LinkCountStream, "link_lines", None, streams.STREAM_LINK_COUNT_SQL),
    (links.LeagueRankStream, "link_lines", Site.league, streams.STREAM_LEAGUE_RANK_SQL),
    (
        edits.HourlyLinkEditsStream,
        "link_edits",
        None,
        streams.STREAM_HOURLY_LINK_EDITS_SQL,
    ),
    (edits.EditSessionsStream, "link_edits", None, streams.STREAM_EDIT_SESSIONS_SQL),
    (edits.LinkRevertsStream, "link_edits", None, streams.STREAM_LINK_REVERTS_SQL),
    (edits.LinkStateStream, "link_edits", None, streams.STREAM_LINK_STATE_SQL),
]


class FileStreamSource:
    """A file source where each `deliver` call writes one file, producing one micro-batch."""

    def __init__(self, spark, folder, table):
        folder.mkdir()
        self._folder = folder
        self._schema = SCHEMAS[table]
        self._delivered = 0
        self.stream = read_file_stream(
            spark, str(folder), self._schema, files_per_batch=1
        )

    def deliver(self, *records):
        self._delivered += 1
        staging_path = self._folder / ".draft"
        write_table(staging_path, self._schema, records)
        os.utime(staging_path, (self._delivered, self._delivered))
        staging_path.rename(self._folder / f"{self._delivered}.parquet")


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.mark.parametrize(
    ("job_class", "table", "side_input", "statement"),
    JOBS,
    ids=[job[0].__name__ for job in JOBS],
)
def test_job_matches_batch_result_after_two_crashes(
    spark, odd_site, tmp_path, folder, job_class, table, side_input, statement
):
    source = FileStreamSource(spark, tmp_path / "inbox", table)
    side_inputs = [side_input(Site(spark, odd_site))] if side_input else []
    shuffled_records = random.Random(1).sample(TABLES[table], len(TABLES[table]))

    def run_job():
        return job_class(spark, folder, *side_inputs).run(source.stream)

    source.deliver(*shuffled_records[0::3])
    with crash_after_commit(table="result"), pytest.raises(StreamingQueryException):
        run_job()
    source.deliver(*shuffled_records[1::3])
    with crash_before_commit(table="result"), pytest.raises(StreamingQueryException):
        run_job()
    source.deliver(*shuffled_records[2::3])
    assert_matches_sql(run_job().toArrow(), odd_site, statement)


def test_link_count_updates_orphans_and_quarantines_malformed_lines(
    spark, tmp_path, folder
):
    source = FileStreamSource(spark, tmp_path / "in", "link_lines")
    job = links.LinkCountStream(spark, folder)
    source.deliver(("a", "1: 2"), ("a", "3:"), ("a", "oops"))
    job.run(source.stream)
    assert sorted(rows(job.orphans())) == [(1,), (3,)]
    source.deliver(("b", "2: 1"))
    job.run(source.stream)
    assert rows(job.orphans()) == [(3,)]
    assert rows(spark.read.parquet(f"{folder}/rejects")) == [("a", "oops", "no_colon")]


def test_late_edit_merges_sessions_and_duplicate_is_ignored(spark, tmp_path, folder):
    source = FileStreamSource(spark, tmp_path / "inbox", "link_edits")
    job = edits.EditSessionsStream(spark, folder)
    first_edit = make_edit(1, 1, 2, "add", timestamp_at(minutes=0))
    source.deliver(first_edit, make_edit(3, 1, 4, "add", timestamp_at(minutes=60)))
    assert job.run(source.stream).count() == 2
    source.deliver(first_edit, make_edit(2, 1, 3, "remove", timestamp_at(minutes=30)))
    assert rows(job.run(source.stream).select("adds", "removes")) == [(2, 1)]


def test_late_remove_with_earlier_event_time_updates_revert(spark, tmp_path, folder):
    source = FileStreamSource(spark, tmp_path / "in", "link_edits")
    job = edits.LinkRevertsStream(spark, folder)
    source.deliver(make_edit(3, 1, 2, "remove", timestamp_at(minutes=110)))
    source.deliver(make_edit(1, 1, 2, "add", timestamp_at(minutes=55)))
    assert rows(job.run(source.stream).select("add_id", "remove_id")) == [(1, 3)]
    source.deliver(make_edit(2, 1, 2, "remove", timestamp_at(minutes=70)))
    assert rows(job.run(source.stream).select("add_id", "remove_id")) == [(1, 2)]


def test_invalid_and_late_edits_are_quarantined_with_reason(spark, odd_site, folder):
    streams.stream_hourly_link_edits(spark, odd_site, folder)
    reasons = dict(
        rows(spark.read.parquet(f"{folder}/rejects").select("edit_id", "reason"))
    )
    assert reasons == {7: "too_late", **dict.fromkeys(range(14, 19), "invalid")}


def test_running_job_processes_new_files(spark, tmp_path, folder):
    source = FileStreamSource(spark, tmp_path / "in", "link_edits")
    job = edits.LinkStateStream(spark, folder)
    (query,) = job.start(source.stream, interval="100 milliseconds")
    try:
        for edit in (
            make_edit(2, 1, 2, "remove", timestamp_at(hours=2)),
            make_edit(1, 1, 2, "add", timestamp_at(hours=1)),
        ):
            source.deliver(edit)
            query.processAllAvailable()
        assert rows(job.result().select("present", "edit_id")) == [(False, 2)]
    finally:
        query.stop()


def test_cli_processes_text_files_incrementally(spark, tmp_path, folder):
    (tmp_path / "inbox").mkdir()
    command = [
        "stream_top_words",
        str(tmp_path / "inbox"),
        folder,
        "--format",
        "text",
        "-n",
        "1",
    ]
    batches = [("a", "cat cat dog", ("cat", 2, 0)), ("b", "dog dog", ("dog", 3, 0))]
    for file_name, text, expected_top_row in batches:
        write_text_file(tmp_path / "inbox" / file_name, [text])
        assert main(command) == 0
        assert rows(words.TopWordsStream(spark, folder).result()) == [expected_top_row]
