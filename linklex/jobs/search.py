"""Jobs that build a reusable search index of a site's pages and run query files against it."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from linklex.operators.ranking import DEFAULT_TOP_N
from linklex.operators.retrieval import SearchIndex, build_search_index
from linklex.sources.sinks import is_complete, check_output_path, write_table
from linklex.sources.site import Site
from linklex.sources.text import Paths, to_path_list, text_scan

log = logging.getLogger(__name__)


def index_pages(spark: SparkSession, source: Paths, output: str) -> None:
    """Index the page titles and text in one or more directories of site tables."""
    page_dfs = (Site(spark, site_dir).page_lines() for site_dir in to_path_list(source))
    build_search_index(reduce(DataFrame.union, page_dfs), output)


def search_index(
    spark: SparkSession,
    source: Paths,
    output: str,
    *,
    index: str,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Run one query per input line and write the N most relevant pages for each to Parquet."""
    check_output_path(spark, output)
    return write_table(
        SearchIndex(spark, index).search(text_scan(spark, source), n), output
    )


def page_search(
    spark: SparkSession,
    source: Paths,
    output: str,
    *,
    index: str,
    searches: Paths,
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Run queries over site tables, building the index first unless a complete one exists."""
    check_output_path(spark, output)
    if is_complete(spark, index):
        log.info("using the index %s; the pages are not read", index)
    else:
        index_pages(spark, source, index)
    return search_index(spark, searches, output, index=index, n=n)
