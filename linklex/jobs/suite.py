"""A resumable pipeline that runs all eight word and link jobs over one site export."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring_index, when, zeroifnull

from linklex.concurrency import once, run_concurrently
from linklex.functions.integers import parse_integer
from linklex.jobs import words
from linklex.jobs.links import league_rank, league_rank_named
from linklex.jobs.words import statistics_sink
from linklex.operators.links import link_count, filter_unlinked_pages
from linklex.operators.ranking import DEFAULT_TOP_N, validate_top_n, top_n
from linklex.operators.word_counts import title_count, top_statistics
from linklex.scratch import materialize
from linklex.sources.link_dump import OnError, adjacency_scan
from linklex.sources.sinks import (
    counts_sink,
    is_complete,
    keys_sink,
    move_to_backup,
    top_list_sink,
)
from linklex.sources.text import Paths, text_scan

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SiteExport:
    """Paths to the text files of a site export."""

    titles: Paths
    stopwords: Paths
    delimiters: Paths
    prose: Paths
    links: Paths
    league: Paths
    named_links: Paths
    named_league: Paths


def run_all_jobs(
    spark: SparkSession,
    export: SiteExport,
    output: str,
    *,
    n: int = DEFAULT_TOP_N,
    on_error: OnError = "fail",
) -> DataFrame:
    """Run every job, each writing to its own directory under ``output``, and return a summary.

    Completed outputs are kept and the rest are recomputed, so an interrupted run can be resumed
    with the same arguments. A failed job does not block the others; its error is raised after they
    finish. The summary has ``job``, ``line_count`` and ``value_sum``, the sum of the integers
    after each line's last tab.
    """
    validate_top_n(n)
    jobs = _bind_jobs(spark, export, n, on_error)
    folders = {name: f"{output}/{name}" for name in jobs}
    run_concurrently(
        spark, *(partial(_run_job, spark, jobs[name], folders[name]) for name in jobs)
    )
    summaries = (
        _summarize_output(spark, name, folder) for name, folder in folders.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def _bind_jobs(
    spark: SparkSession, export: SiteExport, n: int, on_error: OnError
) -> dict[str, Callable[[str], None]]:
    """Map each job name to a callable with every argument bound except the output path.

    Five of the outputs derive from two shared count tables, each computed lazily and at most once.
    """

    @once
    def get_title_counts() -> DataFrame:
        rules = words.read_title_rules(spark, export.stopwords, export.delimiters)
        return materialize(title_count(text_scan(spark, export.titles), rules))

    @once
    def get_link_counts() -> DataFrame:
        return materialize(link_count(adjacency_scan(spark, export.links, on_error)))

    def bind_ranking_job(
        job: Callable[..., None], dump: Paths, league: Paths
    ) -> Callable[[str], None]:
        return partial(job, spark, dump, league=league, on_error=on_error)

    return {
        "title_count": lambda path: counts_sink(get_title_counts(), path, "word"),
        "top_titles": lambda path: top_list_sink(
            top_n(get_title_counts(), "word", n), path, "word"
        ),
        "top_title_statistics": lambda path: statistics_sink(
            top_statistics(get_title_counts(), n), path
        ),
        "top_words": partial(words.top_words, spark, export.prose, n=n),
        "orphan_pages": lambda path: keys_sink(
            filter_unlinked_pages(get_link_counts()), path, "page"
        ),
        "top_popular_links": lambda path: top_list_sink(
            top_n(get_link_counts(), "page", n), path, "page"
        ),
        "league_rank_named": bind_ranking_job(
            league_rank_named, export.named_links, export.named_league
        ),
        "league_rank": bind_ranking_job(league_rank, export.links, export.league),
    }


def _run_job(spark: SparkSession, job: Callable[[str], None], folder: str) -> None:
    if is_complete(spark, folder):
        log.info("keeping the finished output in %s", folder)
        return
    move_to_backup(spark, folder)
    try:
        job(folder)
    except Exception:
        log.error("could not produce %s", folder)
        raise


def _summarize_output(spark: SparkSession, name: str, folder: str) -> DataFrame:
    line = col("line")
    value = when(line.contains("\t"), parse_integer(substring_index(line, "\t", -1)))
    return text_scan(spark, folder).agg(
        lit(name).alias("job"),
        count("*").alias("line_count"),
        zeroifnull(F.sum(value)).alias("value_sum"),
    )
