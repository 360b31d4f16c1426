"""Near-duplicate detection with SuperMinHash, LSH banding, exact verification and union-find.

LSH buckets are never expanded into all pairs. The algorithm has three steps:

1. Documents with identical shingle sets are collapsed into one representative.
2. Each bucket member is verified against one pivot, the bucket's most central member. This connects
   a cluster of any size with a roughly linear number of comparisons.
3. If a bucket still spans several connected components, members that share too few shingles with
   other components are pruned by an overlap count. The rest are compared in tiles of bounded size.

Every pair that shares a band and meets the similarity threshold thus ends up in the same component.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    first,
    least,
    lit,
    posexplode,
    struct,
)

from linklex.llm.sieve import split_by_bloom_filter
from linklex.llm.superminhash import (
    compute_band_keys,
    max_rows_per_band,
    hash_shingles,
    compute_signatures,
)
from linklex.llm.union_find import components, find_component_roots
from linklex.llm.workers import to_list_array, map_texts, matrix_to_list_array
from linklex.operators.skew import salted_join
from linklex.operators.tiles import compare_in_tiles, intersection_sizes
from linklex.scratch import materialize

# Approximate limits on the number of documents and shingles on each side of a tile.
TILE_DOCUMENTS = 512
TILE_SHINGLES = 500_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    The LSH bands are sized so that a pair exactly at the threshold is missed with probability at
    most ``miss_chance``.
    """

    shingle_words: int = 5
    percent: int = 80
    signature_size: int = 140
    miss_chance: float = 2e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be from 1 to 100"
            )

    def is_reached(self, overlap, first_size, second_size):
        """Return whether sets of these sizes sharing ``overlap`` shingles meet the threshold."""
        return 100 * overlap >= self.percent * (first_size + second_size - overlap)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster ``doc_id, text`` rows, returning ``doc_id, n_shingles, component_id, kept`` per id.

    ``component_id`` is the smallest id in the connected component, and only that document is
    ``kept``. A text that is null or has no words has no shingles and matches nothing. Rows with the
    same id count as one document, with the matches of all its texts and the largest shingle count.
    Rows with a null id are dropped. Texts are compared in full, regardless of length. Other columns
    are ignored, and empty input returns no rows.
    """
    return _cluster_documents(docs, similarity).drop("n_rows")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` cluster, preserving all columns.

    Among rows with the same id, the one whose text sorts first is kept, with ties broken by the
    string representation of the row. All rows with a null id are kept.
    """
    needs_dedup = ~col("kept") | (col("n_rows") > 1)
    affected = materialize(
        _cluster_documents(docs, similarity)
        .filter(needs_dedup)
        .select("doc_id", "kept")
    )
    # Wrap the input columns in a struct to avoid name collisions with the helper columns.
    candidates, unaffected = split_by_bloom_filter(
        docs.select("doc_id", struct("*").alias("row")), affected
    )
    id_window = Window.partitionBy("doc_id").orderBy(
        "row.text", col("row").cast("string")
    )
    row_number = F.row_number().over(id_window)
    first_rows = candidates.withColumn("place", row_number).filter(col("place") == 1)
    deduplicated = first_rows.join(affected.filter(~col("kept")), "doc_id", "left_anti")
    return deduplicated.select("row.*").union(unaffected.select("row.*"))


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(col("doc_id").cast("bigint"), "text").filter(
        col("doc_id").isNotNull()
    )
    sketches = texts.select("doc_id", _minhash_sketch(similarity).alias("sketch"))
    sketches = materialize(sketches.select("doc_id", "sketch.*"))
    non_empty = sketches.filter(col("n_shingles") > 0)
    min_id, max_id = F.min("doc_id"), F.max("doc_id")
    distinct = materialize(
        non_empty.groupBy("digest").agg(
            min_id.alias("original"),
            (min_id < max_id).alias("is_copied"),
            first("bands").alias("bands"),
        )
    )
    originals = distinct.filter("is_copied").select("digest", "original")
    exact_duplicates = materialize(
        salted_join(
            non_empty.select("doc_id", "digest"), materialize(originals), "digest"
        )
    )

    buckets = distinct.select(
        col("original").alias("doc_id"), explode("bands").alias("band")
    )
    edges = _find_similarity_edges(
        texts, materialize(_build_candidate_stars(buckets)), similarity
    )
    clusters = components(
        edges.union(exact_duplicates.drop("digest"))
    ).withColumnRenamed("node", "doc_id")
    size_aggs = F.max("n_shingles").alias("n_shingles"), count("*").alias("n_rows")
    return (
        sketches.groupBy("doc_id")
        .agg(*size_aggs)
        .join(clusters, "doc_id", "left")
        .withColumn("component_id", coalesce("component", "doc_id"))
        .withColumn("kept", col("component_id") == col("doc_id"))
        .drop("component")
    )


def _minhash_sketch(similarity: SimilarityConfig) -> Column:
    size = similarity.signature_size
    rows_per_band = max_rows_per_band(
        size, similarity.percent / 100, similarity.miss_chance
    )

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = hash_shingles(texts, similarity.shingle_words)
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(s.tobytes()) for s in shingle_sets], pa.binary()
            ),
            "bands": matrix_to_list_array(
                compute_band_keys(compute_signatures(shingle_sets, size), rows_per_band)
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    return_type = "struct<n_shingles: bigint, digest: binary, bands: array<bigint>>"
    return map_texts("text", compute_sketches, return_type)


def _shingle_hashes(similarity: SimilarityConfig) -> Column:
    def compute_hashes(texts: pa.Array) -> pa.Array:
        shingle_sets = hash_shingles(texts, similarity.shingle_words)
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64), list(map(len, shingle_sets))
        )

    return map_texts("text", compute_hashes, "array<bigint>")


def _find_similarity_edges(
    texts: DataFrame, stars: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that yield the same components as verifying all pairs within each star."""
    endpoints = stars.select(
        posexplode(array("pivot", "doc_id")).alias("end", "doc_id")
    )
    role_flags = (F.min("end") == 0).alias("is_pivot"), (F.max("end") == 1).alias(
        "is_member"
    )
    doc_roles = materialize(endpoints.groupBy("doc_id").agg(*role_flags))
    candidates = (
        split_by_bloom_filter(texts, doc_roles)[0].join(doc_roles, "doc_id").distinct()
    )
    shingle_sets = materialize(
        candidates.withColumn("shingles", _shingle_hashes(similarity)).drop("text")
    )
    pivot_sets, shingle_sets = (
        shingle_sets.filter(role).select("doc_id", "shingles")
        for role in ("is_pivot", "is_member")
    )

    pairs = salted_join(stars, pivot_sets.toDF("pivot", "of_pivot"), "pivot").join(
        shingle_sets, "doc_id"
    )
    set_columns = (array_intersect("shingles", "of_pivot"), "shingles", "of_pivot")
    is_match = similarity.is_reached(
        *(F.size(column).cast("bigint") for column in set_columns)
    )
    clusters = components(pairs.filter(is_match).select("doc_id", "pivot"))
    return clusters.union(
        _find_non_pivot_edges(stars, clusters, shingle_sets, similarity)
    )


def _build_candidate_stars(buckets: DataFrame) -> DataFrame:
    """Return distinct ``pivot, doc_id`` pairs linking each bucket's pivot to its other members.

    The pivot is the member with the largest total size over its shared buckets. It is the most
    central document of its cluster, so it matches most of the others.
    """
    bucket_sizes = (
        buckets.groupBy("band").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    shared_buckets = salted_join(buckets, materialize(bucket_sizes), "band")
    total_bucket_size = F.sum("size").over(Window.partitionBy("doc_id"))
    shared_buckets = materialize(
        shared_buckets.select("band", "doc_id", (-total_bucket_size).alias("rank"))
    )
    pivots = shared_buckets.groupBy("band").agg(
        F.min(struct("rank", "doc_id"))["doc_id"].alias("pivot")
    )
    members = salted_join(shared_buckets, materialize(pivots), "band")
    return (
        members.filter(col("doc_id") != col("pivot"))
        .select("pivot", "doc_id")
        .distinct()
    )


def _find_non_pivot_edges(
    stars: DataFrame,
    clusters: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return pairs of components connected by a match between two non-pivot members of a star."""
    members = stars.join(clusters.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    members = _filter_multi_group_stars(
        members.withColumn("component", coalesce("component", "doc_id"))
    )
    doc_components = materialize(members.select("doc_id", "component").distinct())
    candidates = materialize(
        split_by_bloom_filter(shingle_sets, doc_components)[0].join(
            doc_components, "doc_id"
        )
    )
    overlapping_ids = _filter_by_shingle_overlap(candidates, similarity)
    members = _filter_multi_group_stars(
        members.join(overlapping_ids, "doc_id", "left_semi")
    )
    members = materialize(members.join(candidates.drop("component"), "doc_id"))

    # Members of a star's largest component do not need to be compared with each other.
    non_main_members = members.filter(col("component") != col("main"))
    load = least(1 / TILE_DOCUMENTS + F.size("shingles") / TILE_SHINGLES, lit(1.0))
    compare = partial(_find_linked_groups, similarity=similarity)
    schema = "one bigint, other bigint"
    return compare_in_tiles(
        non_main_members, members, ["pivot"], (load, load), compare, schema
    )


def _filter_multi_group_stars(members: DataFrame) -> DataFrame:
    """Keep members of stars that span several components, adding the largest one as ``main``."""
    members = materialize(members.select("pivot", "doc_id", "component"))
    multi_component_stars = (
        members.groupBy("pivot", "component")
        .count()
        .groupBy("pivot")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            count("*").alias("groups"),
        )
        .filter(col("groups") > 1)
        .select("pivot", col("largest.component").alias("main"))
    )
    return salted_join(members, materialize(multi_component_stars), "pivot")


def _filter_by_shingle_overlap(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``doc_id`` that shares enough shingles with other components to allow a match."""
    size = F.size("shingles").cast("bigint").alias("size")
    exploded = candidates.select(
        "doc_id", "component", size, explode("shingles").alias("shingle")
    )
    is_shared = F.min("component") != F.max("component")
    shared = (
        exploded.groupBy("shingle")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
    )
    overlaps = salted_join(
        exploded, materialize(shared.select("shingle")), "shingle", "left_semi"
    )
    counts = overlaps.groupBy("doc_id", "size").count()
    return counts.filter(100 * col("count") >= similarity.percent * col("size")).select(
        "doc_id"
    )


def _find_linked_groups(
    left: pa.Table, right: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Return enough component pairs to preserve the connectivity of all matches in a tile."""
    sizes = [
        pc.list_value_length(side["shingles"]).to_numpy() for side in (left, right)
    ]
    overlap = intersection_sizes(left["shingles"], right["shingles"])
    rows, columns = np.nonzero(
        similarity.is_reached(overlap, sizes[0][:, None], sizes[1])
    )
    endpoints = (
        left["component"].to_numpy()[rows],
        right["component"].to_numpy()[columns],
    )
    return pa.table(list(find_component_roots(*endpoints)), ["one", "other"])
