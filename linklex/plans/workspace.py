"""Helpers for query work directories and for exporting site tables as text file inputs."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linklex.concurrency import run_concurrently
from linklex.scratch import create_scratch_dir
from linklex.sources.sinks import write_lines, write_table
from linklex.sources.site import DISPUTED_LEAGUE, Site

log = logging.getLogger(__name__)


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Return ``work_dir`` if given, otherwise the path of a new scratch directory."""
    return work_dir or create_scratch_dir(spark, "work").path


def publish_report(metrics_df: DataFrame, output_dir: str) -> None:
    """Write a single row of quality metrics to the ``report`` table and log it."""
    path = f"{output_dir}/report"
    log.info("%s: %s", path, write_table(metrics_df, path).first().asDict())


def export_text(site: Site, *names: str) -> list[str]:
    """Export the named site inputs as directories of text files and return their paths.

    Valid names are ``disputed_league`` and the fields of ``linklex.jobs.suite.SiteExport``. Null
    lines are dropped.
    """
    return run_concurrently(
        site.spark, *(partial(_export_input, site, name) for name in names)
    )


def _export_input(site: Site, name: str) -> str:
    path = f"{create_scratch_dir(site.spark, 'export').path}/{name}"
    write_lines(_read_raw_lines(site, name).dropna(), path)
    return path


def _read_raw_lines(site: Site, name: str) -> DataFrame:
    if name == "league":
        return site.league_lines()
    if name == "disputed_league":
        return site.league_lines(DISPUTED_LEAGUE)
    table, column = {
        "titles": ("page_titles", "line"),
        "stopwords": ("stop_words", "word"),
        "delimiters": ("delimiter_lines", "line"),
        "prose": ("prose_lines", "line"),
        "links": ("link_lines", "line"),
        "named_links": ("named_link_lines", "line"),
        "named_league": ("named_league_lines", "line"),
    }[name]
    return site.table(table).select(column)
