"""Jobs that read saved count files and do not need the original text or link dump."""

from __future__ import annotations

from pyspark.sql import SparkSession

from linklex.operators.ranking import DEFAULT_TOP_N, top_n
from linklex.operators.saved_runs import sum_counts
from linklex.sources.counts import KeyKind, counts_scan
from linklex.sources.sinks import check_output_path, top_list_sink
from linklex.sources.text import Paths


def top_saved_counts(
    spark: SparkSession,
    source: Paths,
    output: str,
    *,
    key_kind: KeyKind,
    n: int = DEFAULT_TOP_N,
) -> None:
    """Sum saved counts by key and write the top N keys to a single file."""
    check_output_path(spark, output)
    totals = sum_counts(counts_scan(spark, source, key_kind), key_kind)
    top_list_sink(top_n(totals, key_kind, n), output, key_kind)
