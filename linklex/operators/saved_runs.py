"""Rebuild top-N lists from saved count files, without the source text or dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from linklex.operators.ranking import DEFAULT_TOP_N, top_per_group

RUN_KEY = ["run_name", "key_kind"]


def sum_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum ``cnt``."""
    return counts.groupBy(*keys).agg(F.sum("cnt").alias("cnt"))


def top_per_run(counts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each run's top ``n`` keys by summed count as ``item, cnt, pos``, in ascending order.

    Each row of ``counts`` has either ``word`` or ``page`` set, so ties are broken by byte order for
    words and numerically for pages.
    """
    totals = sum_counts(counts, *RUN_KEY, "word", "page")
    item = coalesce("word", col("page").cast("string"))
    pos = count("*").over(Window.partitionBy(*RUN_KEY)) - col("place")
    top = top_per_group(totals, RUN_KEY, ["cnt", "word", "page"], n)
    return top.select(*RUN_KEY, item.alias("item"), "cnt", pos.alias("pos"))
