"""Command-line interface. Exits with status 0 on success and 1 on any failure."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from pyspark.sql import SparkSession

from linklex.jobs import counts, dumps, graph, links, search, stores, words
from linklex.jobs.suite import SiteExport, run_all_jobs
from linklex.operators.ranking import DEFAULT_TOP_N
from linklex.plans.catalog import QUERIES
from linklex.scratch import scratch_scope
from linklex.session import build_session
from linklex.sources.leagues import league_scan
from linklex.sources.sinks import check_output_path, write_table
from linklex.streaming import edits as edit_streams
from linklex.streaming import links as link_streams
from linklex.streaming import words as word_streams
from linklex.streaming.base import StreamJob, read_file_stream

log = logging.getLogger("linklex")

FILE_JOBS = (
    words.title_count,
    words.top_titles,
    words.top_title_statistics,
    words.top_words,
    links.orphan_pages,
    links.top_popular_links,
    links.league_rank_named,
    links.league_rank,
    words.word_count,
    links.link_count,
    counts.top_saved_counts,
    words.spelling_corrections,
    words.repeated_phrases,
    words.title_word_bursts,
    search.index_pages,
    search.search_index,
    search.page_search,
    graph.league_gateways,
    graph.league_path_load,
    graph.league_min_cut,
    graph.link_backbone,
    dumps.validate_dump,
    dumps.load_dump,
    dumps.league_links,
    stores.merge_word_counts,
    stores.load_links,
    stores.apply_edits,
)

# Maps each streaming command to its job class and supported options.
STREAM_JOBS = {
    "stream_title_count": (word_streams.TitleCountStream, ["stopwords", "delimiters"]),
    "stream_top_words": (word_streams.TopWordsStream, ["n"]),
    "stream_windowed_top_titles": (
        word_streams.WindowedTopTitlesStream,
        ["stopwords", "delimiters", "n"],
    ),
    "stream_link_count": (link_streams.LinkCountStream, []),
    "stream_league_rank": (link_streams.LeagueRankStream, ["league"]),
    "stream_hourly_link_edits": (edit_streams.HourlyLinkEditsStream, []),
    "stream_edit_sessions": (edit_streams.EditSessionsStream, []),
    "stream_link_reverts": (edit_streams.LinkRevertsStream, []),
    "stream_link_state": (edit_streams.LinkStateStream, []),
}

_OPTIONS = {
    "stopwords": {"required": True, "help": "the stop list, one entry per line"},
    "delimiters": {
        "required": True,
        "help": "a file whose characters separate title words",
    },
    "league": {"required": True, "help": "the file that lists the league's members"},
    "goals": {
        "required": True,
        "help": "the file of the league that must become unreachable",
    },
    "index": {"required": True, "help": "the folder of the search index"},
    "searches": {"required": True, "help": "the file with one search on each line"},
    "n": {"type": int, "default": DEFAULT_TOP_N, "help": "the length of a top list"},
    "batch": {
        "required": True,
        "help": "a name by which a repeat of this batch is recognized",
    },
    "named": {"action": "store_true", "help": "the dump has names for ids"},
    "key_kind": {
        "required": True,
        "choices": ["word", "page"],
        "help": "what the keys are",
    },
    "on_error": {
        "choices": ["fail", "drop"],
        "default": "fail",
        "help": "what a malformed dump line does to the job",
    },
    "parts": {
        "type": int,
        "default": 1,
        "help": "write the ranking as so many ordered files",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments = vars(build_parser().parse_args(argv))
    except SystemExit as exc:
        return 1 if exc.code else 0
    command = arguments.pop("command")
    spark_conf = dict(arguments.pop("conf"))
    try:
        spark = build_session(settings=spark_conf)
        with scratch_scope(spark):
            command(spark, **arguments)
    except Exception:
        log.exception("the command failed")
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="linklex", description="Word and link analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, doc_source: Callable, handler: Callable, options: Sequence[str]
    ):
        summary = inspect.getdoc(doc_source).splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(command=handler)
        command.add_argument(
            "--conf",
            "-D",
            type=_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting; may be given several times",
        )
        for option in options:
            command.add_argument(_option_flag(option), **_OPTIONS[option])
        return command

    for job in FILE_JOBS:
        command = add_command(
            job.__name__, job, job, inspect.getfullargspec(job).kwonlyargs
        )
        command.add_argument(
            "source", nargs="+", help="the files, folders or globs to read"
        )
        command.add_argument("output", help="the folder to write")

    command = add_command("all_jobs", run_all_jobs, _run_suite, ["n", "on_error"])
    command.add_argument("output", help="the folder under which each job gets its own")
    for field in fields(SiteExport):
        command.add_argument(_option_flag(field.name), required=True, metavar="PATH")

    for name, (job, options) in STREAM_JOBS.items():
        command = add_command(name, job, partial(_run_stream, job), options)
        command.add_argument("source", help="the folder in which files arrive")
        command.add_argument(
            "folder", help="the job's own folder, for tables and checkpoints"
        )
        command.add_argument("--format", dest="file_format", default="parquet")
        command.add_argument("--files-per-batch", type=int)
        command.add_argument("--interval", help="keep running, e.g. '1 minute'")

    command = add_command("query", _run_query, _run_query, [])
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    command.add_argument("site_dir", help="the folder of the site's Parquet tables")
    command.add_argument(
        "output", help="the folder for the table 'result' and any side outputs"
    )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _option_flag(name: str) -> str:
    return "-n" if name == "n" else f"--{name.replace('_', '-')}"


def _run_suite(
    spark: SparkSession, output: str, n: int, on_error: str, **paths: str
) -> None:
    run_all_jobs(spark, SiteExport(**paths), output, n=n, on_error=on_error).show(
        truncate=False
    )


def _run_stream(
    job_class: type[StreamJob],
    spark: SparkSession,
    source: str,
    folder: str,
    file_format: str,
    files_per_batch: int | None,
    interval: str | None,
    **options,
) -> None:
    if "stopwords" in options:
        rule_paths = options.pop("stopwords"), options.pop("delimiters")
        options["rules"] = words.read_title_rules(spark, *rule_paths)
    if "league" in options:
        options["league"] = league_scan(spark, options["league"])
    stream = read_file_stream(
        spark, source, job_class.input_schema, file_format, files_per_batch
    )
    job = job_class(spark, folder, **options)
    stores.log_orphaned_folders(job.dead_folders())
    job.run(stream, interval)


def _run_query(spark: SparkSession, name: str, site_dir: str, output: str) -> None:
    """Run a ready-made query over a site's tables and write its result as Parquet."""
    query = QUERIES[name]
    result_path = f"{output}/result"
    check_output_path(spark, result_path)
    accepts_work_dir = "work_dir" in inspect.signature(query).parameters
    query_kwargs = {"work_dir": f"{output}/work"} if accepts_work_dir else {}
    write_table(query(spark, site_dir, **query_kwargs), result_path)
