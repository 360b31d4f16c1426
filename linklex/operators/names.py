"""Resolve the page names in a link dump to page ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
)

from linklex.functions.text import normalize
from linklex.operators.links import count_link_pairs
from linklex.operators.skew import salted_multi_join
from linklex.scratch import materialize

# A link with more occurrences than this is split across multiple dump lines.
TARGETS_PER_LINE = 1_000


def build_name_lookup(titles: DataFrame) -> DataFrame:
    """Map each normalized title (``name``) to its ``page``, or to null if several pages share it."""
    return (
        titles.filter(col("line").isNotNull())
        .groupBy(normalize(col("line")).alias("name"))
        .agg(when(count("*") == 1, F.min("page_id")).alias("page"))
    )


def resolve_links(named_adjacency: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Return distinct links as ``src_name, dst_name, src, dst, cnt``; unresolved ids are null."""
    links = materialize(
        count_link_pairs(named_adjacency).toDF("src_name", "dst_name", "cnt")
    )
    lookups = {
        f"{side}_name": name_lookup.toDF(f"{side}_name", side)
        for side in ("src", "dst")
    }
    return salted_multi_join(links, lookups, "left").select(
        "src_name", "dst_name", "src", "dst", "cnt"
    )


def resolved_adjacency(resolved: DataFrame) -> DataFrame:
    """Return the fully resolved links as ``src, dsts``, preserving each link's occurrence count."""
    chunk_offset = explode(sequence(lit(0), col("cnt") - 1, lit(TARGETS_PER_LINE)))
    chunk_size = least(col("cnt") - col("listed"), lit(TARGETS_PER_LINE)).cast("int")
    return (
        resolved.dropna(subset=["src", "dst"])
        .withColumn("listed", chunk_offset)
        .select("src", array_repeat("dst", chunk_size).alias("dsts"))
    )


def unresolved_names(resolved: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Return each unresolved ``name`` with its occurrence count (``listings``) and ``reason``.

    A name is ``unmatched`` if it matches no page title and ``ambiguous`` if it matches several.
    """
    unresolved_cols = [
        when(col(side).isNull(), col(f"{side}_name")) for side in ("src", "dst")
    ]
    ambiguous = name_lookup.filter(col("page").isNull()).select(
        "name", lit("ambiguous")
    )
    return (
        resolved.select(explode(array(*unresolved_cols)).alias("name"), "cnt")
        .filter(col("name").isNotNull())
        .groupBy("name")
        .agg(F.sum("cnt").alias("listings"))
        .join(ambiguous.toDF("name", "reason"), "name", "left")
        .fillna({"reason": "unmatched"})
    )
