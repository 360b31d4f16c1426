"""Approximate inner-product nearest neighbour search with an IVF index and adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid, and vectors are stored sorted
by list. Queries are broadcast in blocks of bounded size, and each task streams its partition of the
index against them. Searching therefore shuffles only each task's top-k hits, never the vectors.

A query probes its lists in rounds, called waves. The first wave probes the most promising list to
establish a lower bound on the score. Each wave tightens that bound for the next, where candidates
are pruned after scanning only some of their dimensions. The probe count is tuned on a sample of
queries to reach the target recall against brute-force search.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from linklex.llm import vectors
from linklex.llm.dimension_scan import TopKScores, DimensionScan, inner_products
from linklex.llm.vectors import VectorTable
from linklex.llm.workers import Batches, list_array_to_matrix, map_batches
from linklex.operators.ranking import number_rows
from linklex.scratch import IterationCheckpointer, materialize

log = logging.getLogger(__name__)

# Cumulative fraction of a query's probes at which each wave after the initial one ends.
PROBE_ROUND_FRACTIONS = (1 / 8, 1)

# Maximum number of queries and of indexed vectors per scan step.
_QUERIES_PER_STEP = 1024
_MAX_CHUNK_LENGTH = 256

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchSettings:
    """The target ``recall`` and the size limits of the two samples used to fit the index.

    Centroids are trained on ``sample_size`` vectors, and the probe count is tuned on
    ``trial_queries`` queries. ``significance`` is the level of each pruning test in the scan. A
    query block uses at most ``broadcast_bytes`` of memory per task.
    """

    recall: float = 0.97
    sample_size: int = 20_000
    trial_queries: int = 200
    block_width: int = 16
    significance: float = 0.002
    broadcast_bytes: int = 2**26
    seed: int = 0


@dataclass(frozen=True)
class _InvertedLists:
    centroids: np.ndarray
    sizes: np.ndarray

    @classmethod
    def measure(cls, centroids: np.ndarray, index: DataFrame) -> _InvertedLists:
        counts = dict(index.groupBy("list").count().collect())
        return cls(
            centroids,
            np.array([counts.get(list_id, 0) for list_id in range(len(centroids))]),
        )

    def probe_order(self, queries: np.ndarray) -> np.ndarray:
        return np.argsort(-(queries @ self.centroids.T), axis=1, kind="stable")

    def waves(self, queries: np.ndarray, k: int, n_probes: int) -> np.ndarray:
        """Return the wave in which each query probes each list, or one past the last if never.

        The initial wave covers the fewest lists that are guaranteed to yield ``k`` results.
        """
        order = self.probe_order(queries)
        is_initial = np.cumsum(self.sizes[order], axis=1) - self.sizes[order] <= k
        later_waves = 1 + np.searchsorted(
            PROBE_ROUND_FRACTIONS, np.arange(len(self.sizes)) / n_probes, "right"
        )
        waves = np.empty(order.shape, np.uint8)
        np.put_along_axis(waves, order, np.where(is_initial, 0, later_waves), axis=1)
        return waves


@dataclass(frozen=True)
class _QueryBlock:
    """A broadcast block of queries, with their ``_InvertedLists.waves`` and the scan to apply."""

    ids: np.ndarray
    points: np.ndarray
    waves: np.ndarray
    scan: DimensionScan
    k: int

    def search(
        self, batches: Batches, wave: int, initial_bounds: np.ndarray
    ) -> Batches:
        """Yield each query's top-k hits among the ``vec_id, vector, list`` rows a wave probes."""
        unit_queries, query_norms = vectors.normalize_vectors(self.points)
        query_columns = self.scan.column_blocks(unit_queries)
        top_k = TopKScores(len(self.ids), self.k)
        for chunk, points in vectors.iter_vector_chunks(batches):
            ids, (unit_vectors, norms) = chunk[
                "vec_id"
            ].to_numpy(), vectors.normalize_vectors(points)
            vector_columns = self.scan.column_blocks(unit_vectors)
            for query_rows, vector_rows in self._steps(chunk["list"].to_numpy(), wave):
                bounds = np.maximum(
                    initial_bounds[query_rows], top_k.bounds(query_rows)
                )
                limits = (
                    2
                    - (2 * bounds / query_norms[query_rows])[:, None]
                    / norms[vector_rows]
                )
                query_idx, vector_idx, _ = self.scan.survivors(
                    query_columns, query_rows, vector_columns, vector_rows, limits
                )
                is_not_self = self.ids[query_idx] != ids[vector_idx]
                query_idx = query_idx[is_not_self]
                vector_idx = vector_idx[is_not_self]
                top_k.offer(
                    query_idx,
                    ids[vector_idx],
                    inner_products(self.points, query_idx, points, vector_idx),
                )
        yield from _to_hits_table(top_k, self.ids).to_batches()

    def _steps(
        self, list_ids: np.ndarray, wave: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # Start the initial wave with a small chunk so that queries get a score bound early.
        first_chunk_size = 2 * self.k if wave == 0 else _MAX_CHUNK_LENGTH
        for list_id, members in vectors.group_indices_by_value(list_ids).items():
            query_rows = np.flatnonzero(self.waves[:, list_id] == wave)
            for vector_rows in np.split(
                members, range(first_chunk_size, len(members), _MAX_CHUNK_LENGTH)
            ):
                for start in range(0, len(query_rows), _QUERIES_PER_STEP):
                    yield query_rows[start : start + _QUERIES_PER_STEP], vector_rows


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return up to ``k`` approximate neighbours per query as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id, embedding`` columns. A query searches only vectors of the same
    dimension and never matches its own id. Scores are exact double-precision inner products, with
    ties broken by the smaller id. Rows with a null id are excluded, as are vectors that are null,
    zero or contain a null or non-finite component. Duplicate ids keep the vector that sorts first.
    Other columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    tables, query_tables = map(
        VectorTable.by_length, map(vectors.usable_vectors, (embeddings, queries))
    )
    results = [
        _top_k_hits(
            embeddings.sparkSession.createDataFrame([], _HITS_SCHEMA).limit(0), k
        )
    ]
    for dimension in tables.keys() & query_tables.keys():
        results += _index_and_search(
            tables[dimension], query_tables[dimension], k, settings
        )
    return reduce(DataFrame.union, results)


def exact_neighbours(
    rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int
) -> DataFrame:
    """Search all ``vec_id, vector`` rows by brute force. The queries must fit in task memory."""

    def search_partition(batches: Batches) -> Batches:
        top_k = TopKScores(len(ids), k)
        query_rows = np.arange(len(ids))
        for chunk, points in vectors.iter_vector_chunks(batches):
            scores = queries @ points.T
            vec_ids = chunk["vec_id"].to_numpy()
            is_candidate = (scores >= top_k.bounds(query_rows)[:, None]) & (
                ids[:, None] != vec_ids
            )
            query_idx, vector_idx = np.nonzero(is_candidate)
            top_k.offer(query_idx, vec_ids[vector_idx], scores[query_idx, vector_idx])
        yield from _to_hits_table(top_k, ids).to_batches()

    return _top_k_hits(
        map_batches(rows.select("vec_id", "vector"), search_partition, _HITS_SCHEMA), k
    )


def _index_and_search(
    table: VectorTable, query_table: VectorTable, k: int, settings: SearchSettings
) -> Iterator[DataFrame]:
    """Build an index over ``table`` and yield the search results for each query block."""
    rng = np.random.default_rng(settings.seed)
    sample = table.sample(settings.sample_size)[1]
    n_lists = max(1, min(math.isqrt(table.count), len(sample) // 10))
    centroids = vectors.fit_kmeans(sample, n_lists, rng)
    index = materialize(
        _assign_to_lists(_drop_excess_duplicates(table.rows, k), centroids).orderBy(
            "list", "vec_id"
        )
    )
    lists = _InvertedLists.measure(centroids, index)
    n_probes = _tune_probe_count(index, query_table, lists, k, settings)
    scan = DimensionScan.draw(
        table.dimension, settings.block_width, settings.significance, rng
    )

    # Per query, a task holds the raw, normalized and rotated vectors, the waves and the top-k hits.
    block_rows = max(
        1, settings.broadcast_bytes // (3 * 8 * table.dimension + n_lists + 16 * k)
    )
    for block in _blocks(query_table, centroids, block_rows):
        ids = block["vec_id"].to_numpy()
        points = list_array_to_matrix(block["vector"])
        chunks = np.split(
            points, range(vectors.CHUNK_ROWS, len(points), vectors.CHUNK_ROWS)
        )
        waves = np.vstack([lists.waves(chunk, k, n_probes) for chunk in chunks])
        yield _search_block(index, _QueryBlock(ids, points, waves, scan, k))


def _blocks(
    query_table: VectorTable, centroids: np.ndarray, size: int
) -> Iterator[pa.Table]:
    """Yield blocks of at most ``size`` queries, grouped by centroid so each probes few lists."""
    if query_table.count <= size:
        yield query_table.rows.toArrow()
        return
    numbered = number_rows(
        _assign_to_lists(query_table.rows, centroids), "place", ["list", "vec_id"]
    )
    numbered = materialize(numbered)
    for start in range(0, query_table.count, size):
        yield numbered.filter(col("place").between(start, start + size - 1)).toArrow()


def _search_block(index: DataFrame, block: _QueryBlock) -> DataFrame:
    broadcast_block = index.sparkSession.sparkContext.broadcast(block)

    def probe(wave: int, kth_scores: dict[int, float]) -> DataFrame:
        bounds = np.array(
            [kth_scores.get(query_id, -np.inf) for query_id in block.ids.tolist()]
        )
        list_ids = np.flatnonzero((block.waves == wave).any(axis=0)).tolist()
        probed = index.filter(col("list").isin(list_ids))
        return map_batches(
            probed,
            lambda batches: broadcast_block.value.search(batches, wave, bounds),
            _HITS_SCHEMA,
        )

    checkpointer = IterationCheckpointer()
    top_k = checkpointer.save(_top_k_hits(probe(0, {}), block.k))
    for wave in range(1, 1 + len(PROBE_ROUND_FRACTIONS)):
        kth_scores = dict(
            top_k.filter(col("rank") == block.k).select("query_id", "score").collect()
        )
        top_k = checkpointer.save(
            _top_k_hits(top_k.drop("rank").union(probe(wave, kth_scores)), block.k)
        )
    broadcast_block.destroy()
    return top_k


def _drop_excess_duplicates(rows: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids of each distinct vector.

    Identical vectors always tie, so only the first ``k`` can be returned, plus one more in case the
    query's own id is among them.
    """
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    numbered = rows.withColumn("digest", vectors.vector_digest()).withColumn(
        "place", row_number
    )
    return numbered.filter(col("place") <= k + 1).select("vec_id", "vector")


def _assign_to_lists(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Batches) -> Batches:
        for chunk, points in vectors.iter_vector_chunks(batches):
            yield vectors.append_columns(
                chunk, list=vectors.nearest_codewords(points, centroids)
            )

    return map_batches(rows, assign, vectors.extend_schema(rows, "list bigint"))


def _tune_probe_count(
    index: DataFrame,
    query_table: VectorTable,
    lists: _InvertedLists,
    k: int,
    settings: SearchSettings,
) -> int:
    ids, queries = query_table.sample(settings.trial_queries)
    ground_truth = broadcast(exact_neighbours(index, ids, queries, k))
    neighbour_lists = (
        index.join(ground_truth, "vec_id").select("query_id", "list").collect()
    )
    probe_ranks = dict(zip(ids.tolist(), lists.probe_order(queries).argsort(axis=1)))
    required_probes = [
        probe_ranks[query_id][list_id] + 1 for query_id, list_id in neighbour_lists
    ] or [1]
    n_probes = int(np.quantile(required_probes, settings.recall, method="higher"))
    recall = np.mean(np.array(required_probes) <= n_probes)
    log.info(
        "probing %d of %d lists reaches %.3f of brute force",
        n_probes,
        len(lists.sizes),
        recall,
    )
    return n_probes


def _to_hits_table(top_k: TopKScores, query_ids: np.ndarray) -> pa.Table:
    query_idx, ids, scores = top_k.entries()
    return pa.table({"query_id": query_ids[query_idx], "vec_id": ids, "score": scores})


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
