"""Approximate queries that use bounded-size sketches in exchange for a bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linklex.graph.reach import page_reach
from linklex.graph.structure import LinkGraph
from linklex.operators import sketches, tokens
from linklex.operators.topics import with_topic
from linklex.plans.workspace import resolve_work_dir
from linklex.sources.sinks import write_table
from linklex.sources.site import Site


def approx_vocabulary_size(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct prose words per topic and overall from stored ``vocabulary_sketches``."""
    site = Site(spark, site_dir)
    words = tokens.prose_words(with_topic(site.prose(), site.topics()))
    path = f"{resolve_work_dir(spark, work_dir)}/vocabulary_sketches"
    stored_sketches = write_table(sketches.vocabulary_sketches(words, "topic"), path)
    per_topic = stored_sketches.withColumn("scope", lit("topic"))
    overall = stored_sketches.withColumns({"scope": lit("all"), "topic": lit("all")})
    return sketches.estimate_vocabulary_size(
        per_topic.unionByName(overall), ["scope", "topic"]
    )


def approx_frequent_words(spark: SparkSession, site_dir: str) -> DataFrame:
    """Find the case-sensitive words that make up at least 0.1% of the prose (heavy hitters)."""
    prose_tokens = tokens.prose_tokens(Site(spark, site_dir).prose())
    return sketches.frequent_words(prose_tokens.withColumnRenamed("token", "word"))


def approx_word_lookup(
    spark: SparkSession, site_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate each title word's frequency in the prose from the stored ``word_sketch``."""
    site = Site(spark, site_dir)
    rules = site.title_rules()
    sketch = sketches.build_count_min_sketch(tokens.title_words(site.prose(), rules))
    stored_sketch = write_table(
        sketch, f"{resolve_work_dir(spark, work_dir)}/word_sketch"
    )
    return sketches.count_min_lookup(
        stored_sketch, tokens.title_words(site.titles(), rules)
    )


def approx_distinct_linkers(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return each target's inbound link count and approximate number of distinct sources."""
    return sketches.estimate_distinct_sources(Site(spark, site_dir).adjacency())


def approx_link_count_quantiles(spark: SparkSession, site_dir: str) -> DataFrame:
    """Estimate the 50th, 90th, 99th and 99.9th percentiles of the inbound link counts."""
    return sketches.link_count_quantiles(Site(spark, site_dir).adjacency())


def approx_page_reach(spark: SparkSession, site_dir: str) -> DataFrame:
    """Estimate the number of pages within one, two and three hops of each page."""
    return page_reach(LinkGraph(Site(spark, site_dir).adjacency()))
