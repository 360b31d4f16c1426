"""Jobs that validate a link dump, load it into typed tables, or filter it to a league."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linklex.operators import leagues
from linklex.operators.audits import dump_fault_report
from linklex.operators.links import explode_links
from linklex.scratch import materialize
from linklex.sources import link_dump
from linklex.sources.leagues import league_scan
from linklex.sources.link_dump import OnError
from linklex.sources.sinks import dump_sink, check_output_path, write_lines, write_table
from linklex.sources.text import Paths, text_scan_by_file


def validate_dump(spark: SparkSession, source: Paths, output: str) -> None:
    """Split a dump into clean and quarantined lines, and report them by file and error type."""
    check_output_path(spark, output)
    write_table(
        quarantine_invalid_lines(text_scan_by_file(spark, source), output),
        f"{output}/report",
    )


def load_dump(
    spark: SparkSession,
    source: Paths,
    output: str,
    *,
    named: bool = False,
    on_error: OnError = "fail",
) -> None:
    """Load a dump into two typed tables, one with a row per line and one with a row per link."""
    check_output_path(spark, output)
    scan = link_dump.adjacency_scan_named if named else link_dump.adjacency_scan
    write_adjacency_tables(scan(spark, source, on_error), output)


def league_links(
    spark: SparkSession,
    source: Paths,
    output: str,
    *,
    league: Paths,
    on_error: OnError = "fail",
) -> None:
    """Filter a dump to the lines of a league's members and write them as a new dump."""
    check_output_path(spark, output)
    adjacency = link_dump.adjacency_scan(spark, source, on_error)
    dump_sink(
        leagues.filter_league_links(adjacency, league_scan(spark, league)), output
    )


def quarantine_invalid_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write ``quarantine`` and ``clean_dump`` from ``file_name, line`` rows; return the report.

    Lines are written unchanged. The link jobs accept the clean dump without dropping any lines.
    """
    classified = materialize(link_dump.classify_lines(lines))
    malformed = classified.filter(col("status").isin(*link_dump.MALFORMED_STATUSES))
    well_formed = classified.filter(col("status").isin(*link_dump.WELL_FORMED_STATUSES))
    write_table(
        malformed.select("file_name", "status", "line"), f"{output_dir}/quarantine"
    )
    write_lines(well_formed.select("line"), f"{output_dir}/clean_dump")
    return dump_fault_report(classified)


def write_adjacency_tables(adjacency: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``adjacency`` and ``edges`` tables, and return a scan of ``adjacency``."""
    stored_adjacency = write_table(adjacency, f"{output_dir}/adjacency")
    write_table(explode_links(stored_adjacency), f"{output_dir}/edges")
    return stored_adjacency
