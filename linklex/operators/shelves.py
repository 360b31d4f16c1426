"""Score queries against index shards: sets of whole pages with a bounded number of postings.

Query-page pairs are only generated inside a task, in chunks of bounded size. A task emits just the
top pages per query for its shard, so the pairs are never shuffled or written to disk.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from linklex.scratch import materialize
from linklex.shipping import distribute_library

POSTINGS_PER_SHARD = 2_000_000
QUERIES_PER_BATCH = 500_000
MAX_PAIRS_PER_CHUNK = 1_000_000

_SCORES_SCHEMA = "query BIGINT, page_id BIGINT, score DOUBLE"
_TILE_KEY = ("batch", "shelf")


def top_pages_per_shard(
    terms: DataFrame, candidates: DataFrame, postings: DataFrame, n: int, decimals: int
) -> DataFrame:
    """Return the top ``n`` pages per query and shard as ``query, page_id, score``.

    A page is considered if it is among the query's ``candidates`` or contains an ``is_scanned``
    term, and must score at least the query's ``floor``. Scores are ranked after rounding to
    ``decimals`` places, with ties broken by the larger page id.
    """
    distribute_library()
    unscanned_bound = zeroifnull(F.sum(when(~col("is_scanned"), col("ceiling"))))
    plans = terms.groupBy("query").agg(
        F.max("floor").alias("floor"),
        (F.max("floor") - unscanned_bound).alias("needed"),
        sort_array(collect_list(struct("word", "is_scanned"))).alias("terms"),
    )
    candidate_sets = candidates.groupBy("query").agg(
        collect_set("page_id").alias("hopefuls")
    )
    plans = materialize(plans.join(candidate_sets, "query"))
    cores = plans.sparkSession.sparkContext.defaultParallelism
    grid_size = {
        "batch": max(1, math.ceil(plans.count() / QUERIES_PER_BATCH)),
        "shelf": cores
        * max(1, math.ceil(postings.count() / POSTINGS_PER_SHARD / cores)),
    }

    def group_by_tile(
        df: DataFrame, key: str, hash_dim: str, copy_dim: str
    ) -> GroupedData:
        df = df.withColumn(hash_dim, pmod(F.hash(key), lit(grid_size[hash_dim])))
        df = df.withColumn(
            copy_dim, explode(sequence(lit(0), lit(grid_size[copy_dim] - 1)))
        )
        df = df.withColumn("tile", col("batch") * grid_size["shelf"] + col("shelf"))
        return (
            df.drop(*_TILE_KEY)
            .repartitionById(math.prod(grid_size.values()), "tile")
            .groupBy("tile")
        )

    shards = group_by_tile(
        postings.select("word", "page_id", "score"), "page_id", *reversed(_TILE_KEY)
    )
    tiles = group_by_tile(plans, "query", *_TILE_KEY).cogroup(shards)
    return tiles.applyInArrow(
        lambda batch, shard: _search_shard(batch, shard, n, decimals), _SCORES_SCHEMA
    )


def _search_shard(
    plans: pa.Table, postings: pa.Table, n: int, decimals: int
) -> pa.Table:
    if not len(plans) or not len(postings):
        return pa.table({})
    shard = _IndexShard(postings)
    terms = plans["terms"].combine_chunks()
    term_queries = pc.list_parent_indices(terms).to_numpy()
    words = shard.numbers_of(terms.flatten().field("word"))
    is_scanned = terms.flatten().field("is_scanned").to_numpy(zero_copy_only=False)
    candidates = plans["hopefuls"].combine_chunks()
    page_idx = (
        pc.index_in(candidates.flatten(), pa.array(shard.ids)).fill_null(-1).to_numpy()
    )
    inputs = [
        (term_queries[is_scanned], words[is_scanned]),
        (term_queries[~is_scanned], words[~is_scanned]),
        (
            pc.list_parent_indices(candidates).to_numpy()[page_idx >= 0],
            page_idx[page_idx >= 0],
        ),
    ]
    scan_sizes = np.bincount(
        term_queries, np.diff(shard.firsts)[words] * is_scanned, len(plans)
    )
    pair_counts = (1 + scan_sizes) * (
        1 + np.bincount(term_queries, ~is_scanned, len(plans))
    )
    bounds = [
        0,
        *(1 + np.flatnonzero(np.diff(np.cumsum(pair_counts) // MAX_PAIRS_PER_CHUNK))),
        len(plans),
    ]
    query_ids, min_scores, min_partial = (
        plans[name].to_numpy() for name in ("query", "floor", "needed")
    )
    results = []
    for chunk in zip(bounds, bounds[1:]):
        queries, pages, scores = shard.score(
            *(_select_query_range(chunk, *rows) for rows in inputs), min_partial
        )
        hits = np.flatnonzero(scores >= min_scores[queries])
        hits = hits[
            np.lexsort((-pages[hits], -scores[hits].round(decimals), queries[hits]))
        ]
        top = hits[
            np.arange(len(hits)) - np.searchsorted(queries[hits], queries[hits]) < n
        ]
        results.append((query_ids[queries[top]], shard.ids[pages[top]], scores[top]))
    return pa.table(
        [*map(np.concatenate, zip(*results))], ["query", "page_id", "score"]
    )


class _IndexShard:
    """In-memory inverted index, with postings sorted by zero-based word and page index.

    One extra word index is reserved for out-of-vocabulary words.
    """

    def __init__(self, postings: pa.Table):
        words = postings["word"].combine_chunks().dictionary_encode()
        self.ids, pages = np.unique(postings["page_id"].to_numpy(), return_inverse=True)
        keys = words.indices.to_numpy().astype(np.int64) * len(self.ids) + pages
        order = np.argsort(keys)
        self._words = words.dictionary
        self._keys = keys[order]
        self._pages = pages[order]
        self._scores = postings["score"].to_numpy()[order]
        self.firsts = np.searchsorted(
            self._keys, np.arange(len(self._words) + 2) * len(self.ids)
        )

    def numbers_of(self, words: pa.Array) -> np.ndarray:
        """Return the dictionary index of each word."""
        indices = pc.index_in(words, self._words).fill_null(len(self._words))
        return indices.to_numpy().astype(np.int64)

    def score(
        self,
        scan_terms: tuple,
        lookup_terms: tuple,
        candidates: tuple,
        min_partial: np.ndarray,
    ) -> tuple:
        """Return queries, pages and full scores where the scanned terms score at least ``min_partial``."""
        (term_queries, words), num_pages = scan_terms, len(self.ids)
        term_idx, rows = _expand_ranges(self.firsts[words], self.firsts[words + 1])
        candidate_pairs = candidates[0] * num_pages + candidates[1]
        pairs = np.concatenate(
            [term_queries[term_idx] * num_pages + self._pages[rows], candidate_pairs]
        )
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
        term_scores = np.append(self._scores[rows], np.zeros(len(candidate_pairs)))[
            order
        ]
        is_first = np.diff(pairs, prepend=-1) > 0
        scores = np.bincount(np.cumsum(is_first) - 1, term_scores)
        queries, pages = np.divmod(pairs[is_first], num_pages)
        qualifies = scores >= min_partial[queries]
        queries, pages, scores = queries[qualifies], pages[qualifies], scores[qualifies]

        term_queries, words = lookup_terms
        pair_idx, term_idx = _expand_ranges(
            *(
                np.searchsorted(term_queries, queries, side)
                for side in ("left", "right")
            )
        )
        keys = words[term_idx] * num_pages + pages[pair_idx]
        rows = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        lookup_scores = np.bincount(
            pair_idx, self._scores[rows] * (self._keys[rows] == keys), len(pages)
        )
        return queries, pages, (scores + lookup_scores).astype(np.float64)


def _select_query_range(
    query_range: tuple[int, int], queries: np.ndarray, values: np.ndarray
) -> tuple:
    rows = slice(*np.searchsorted(queries, query_range))
    return queries[rows], values[rows]


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten half-open ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) + (ends - np.cumsum(sizes))[range_idx]
