"""Approximate counts of the pages reachable within a few clicks of each page."""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    struct,
    when,
)

from linklex.functions.evaluation import prevent_filter_pushdown
from linklex.graph.iteration import PartitionedEdges
from linklex.graph.structure import LinkGraph, reverse_edges, add_self_loops
from linklex.operators.parcels import apply_in_buckets, estimate_bucket_count
from linklex.operators.skew import SaltingPlan
from linklex.scratch import materialize

MAX_HOPS = 3

# 2^8 registers give a standard error of 6.5% in under 200 bytes per page.
REACH_SKETCH_BITS = 8

# Maximum number of a page's sketches merged in one batch.
SKETCHES_PER_BATCH = 256


def page_reach(graph: LinkGraph, max_hops: int = MAX_HOPS) -> DataFrame:
    """Estimate the pages within 1 to ``max_hops`` clicks of each page: ``page, hops, reach``.

    Each page holds a HyperLogLog sketch of the pages it reaches, itself included, and merges in its
    targets' sketches at every hop (Boldi, Rosa and Vigna, WWW 2011). Paths are never enumerated.
    """
    links = add_self_loops(graph.simple_links, graph.pages)
    by_source = links.groupBy(col("src").alias("page"))
    sketches = materialize(
        by_source.agg(hll_sketch_agg("dst", REACH_SKETCH_BITS).alias("sketch"))
    )
    estimate = hll_sketch_estimate("sketch").alias("estimate")
    estimates = [sketches.select("page", estimate)]
    num_buckets = estimate_bucket_count(
        links.sparkSession, links.count() * 2**REACH_SKETCH_BITS
    )
    is_hot = SaltingPlan(
        links.withColumnRenamed("src", "page"), "page", num_buckets
    ).is_hot()
    with PartitionedEdges(reverse_edges(links)) as reversed_edges:
        for hops in range(2, max_hops + 1):
            batches = _merge_sketches(
                reversed_edges.send(sketches).withColumn("is_hot", is_hot), num_buckets
            )
            # After the last hop, a fully merged sketch is needed only for its estimate.
            retained_sketch = when(col("is_part") | lit(hops < max_hops), col("sketch"))
            batches = materialize(
                batches.select(
                    "page", "is_part", estimate, retained_sketch.alias("sketch")
                )
            )
            partials = batches.filter("is_part").groupBy("page")
            merged_partials = partials.agg(
                hll_union_agg("sketch").alias("sketch")
            ).select("*", estimate)
            merged = (
                batches.filter(~col("is_part"))
                .drop("is_part")
                .unionByName(merged_partials)
            )
            estimates.append(merged.select("page", "estimate"))
            sketches = merged.select("page", "sketch")
    hop_estimates = (
        df.withColumn("hops", lit(hops)) for hops, df in enumerate(estimates, 1)
    )
    # Take a running maximum: an estimate can drop between hops by chance, but the true count cannot.
    reach = F.max("estimate").over(Window.partitionBy("page").orderBy("hops"))
    return reduce(DataFrame.unionByName, hop_estimates).select(
        "page", "hops", reach.alias("reach")
    )


def _merge_sketches(heard: DataFrame, num_buckets: int) -> DataFrame:
    """Union each ``page``'s incoming sketches into one row, or into several marked ``is_part``."""
    page_type = heard.schema["page"].dataType.simpleString()
    batches = apply_in_buckets(
        heard,
        struct("page", when(col("is_hot"), col("src"))),
        num_buckets,
        partial(_batch_sketches, SKETCHES_PER_BATCH),
        f"page {page_type}, is_part BOOLEAN, pile ARRAY<BINARY>",
        combine=lambda table: table.drop_columns("src"),
    )
    merged_sketch = aggregate(
        F.slice("pile", 2, SKETCHES_PER_BATCH), col("pile")[0], _union_sketches
    )
    return batches.select(
        "page", "is_part", prevent_filter_pushdown(merged_sketch).alias("sketch")
    )


def _union_sketches(one: Column, other: Column) -> Column:
    return hll_union(one, other)


def _batch_sketches(height: int, heard: pa.Table) -> pa.Table:
    page_codes = heard["page"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(page_codes, kind="stable")
    counts = np.bincount(page_codes)
    ranks = np.arange(len(page_codes)) - np.repeat(np.cumsum(counts) - counts, counts)
    batch_offsets = np.flatnonzero(ranks % height == 0)
    sketches = heard["sketch"].take(order).combine_chunks()
    first_rows = order[batch_offsets]
    return pa.table(
        {
            "page": heard["page"].take(first_rows),
            "is_part": heard["is_hot"].to_numpy()[first_rows]
            | (counts[page_codes[first_rows]] > height),
            "pile": pa.ListArray.from_arrays(
                np.append(batch_offsets, len(page_codes)), sketches
            ),
        }
    )
