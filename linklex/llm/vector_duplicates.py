"""Near-duplicate detection for embeddings using an inverted multi-index.

Each vector is indexed in its own cell and probes as many of the nearest cells as the target recall
requires. The resulting candidates are verified by exact cosine similarity.

Nearby cells are grouped into large shards, and a vector is shuffled to a shard once for all of its
probes there. For any two shards, only one queries the other, so each pair is searched only once.

Two optimizations avoid pairwise comparison within large clusters. Exact duplicates are collapsed
into one weighted vector. A cluster that appears in the sample or overfills a cell gets a *hub*: by
the triangle inequality, all vectors within half the threshold angle of a hub are linked to each
other, so they only need to be counted.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    xxhash64,
    zeroifnull,
)

from linklex.llm import vectors
from linklex.llm.multi_index import MultiIndex
from linklex.llm.union_find import components, find_component_roots
from linklex.llm.vectors import VectorTable
from linklex.llm.workers import Batches, list_array_to_matrix, map_batches
from linklex.operators.skew import salted_join
from linklex.operators.tiles import compare_in_tiles
from linklex.scratch import materialize

log = logging.getLogger(__name__)

# Approximate limits on query and indexed vectors per tile, scaled down for higher dimensions.
TILE_VISITORS = 65_536
TILE_VECTORS = 65_536
_TILE_DIMENSION = 64

# The largest cells with more vectors than this are searched for additional hubs. Clusters without
# a hub fall back to pairwise comparison.
CROWDED_CELL = 1000
_CELLS_SEARCHED = 512
_SAMPLE_PER_CELL = 40

_VECTORS_PER_CELL = 48
_VISITORS_PER_PRODUCT = 128

# Sample size for estimating recall and detecting hubs. A hub needs at least ten sampled members.
_TRIAL_VECTORS = 2000
_HUB_MEMBERS = 10
_NO_HUB = -1

_FINDINGS = "vec_id bigint, links bigint, joins bigint"


@dataclass(frozen=True)
class _CandidateIndex:
    index: MultiIndex
    visits: int
    shards: np.ndarray
    hubs: np.ndarray
    angle: float

    def hub_of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's first hub within half the threshold angle, with a safety margin."""
        is_close = unit_vectors @ self.hubs.T > math.cos(self.angle / 2) + 1e-9
        return np.column_stack([~is_close.any(axis=1), is_close]).argmax(axis=1) - 1

    def hubs_to_visit(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a mask of the groups each vector must probe: no hub, hub 0, hub 1 and so on.

        Each pair is searched only from the side with the lower hub index.
        """
        own_hub = self.hub_of(unit_vectors)[:, None]
        in_range = unit_vectors @ self.hubs.T >= math.cos(1.5 * self.angle) - 1e-9
        return np.column_stack(
            [own_hub == _NO_HUB, in_range & (own_hub < np.arange(len(self.hubs)))]
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    cosine: float = 0.9,
    recall: float = 0.98,
    sample_size: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``vec_id, embedding`` rows, returning ``vec_id, n_links, component_id, kept`` per id.

    Pairs with similarity below ``cosine`` are never linked. Recall is about ``recall`` at the
    threshold and higher for more similar pairs. Codebooks are fitted on at most ``sample_size``
    vectors, but all vectors are indexed. ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true only for that vector.

    Vectors that are null, zero or contain a null or non-finite element are never linked, and the
    rest are compared only with vectors of the same dimension. Duplicate ids resolve to their
    smallest valid vector, and rows with a null id are dropped. Other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 < cosine <= 1:
        raise ValueError(f"the cosine must be above 0 and at most 1, got {cosine}")
    rows = vectors.usable_vectors(embeddings).withColumn(
        "digest", vectors.vector_digest()
    )
    deduplicated = materialize(
        rows.groupBy("digest").agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            any_value("vector").alias("vector"),
        )
    )
    id_mapping = salted_join(
        rows.drop("vector"),
        deduplicated.select("digest", col("vec_id").alias("original")),
        "digest",
    )
    link_dfs = [embeddings.sparkSession.createDataFrame([], _FINDINGS).limit(0)]
    for table in VectorTable.by_length(deduplicated.drop("digest")).values():
        link_dfs.append(_find_duplicate_links(table, cosine, recall, sample_size, seed))
    links = materialize(reduce(DataFrame.union, link_dfs))
    clusters = components(links.select("vec_id", "joins")).withColumnRenamed(
        "node", "vec_id"
    )
    link_counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    results = link_counts.join(clusters, "vec_id", "left")
    results = materialize(results.withColumnRenamed("vec_id", "original"))
    results = salted_join(
        materialize(id_mapping.drop("digest")), results, "original", "left"
    )

    ids = embeddings.select(col("vec_id").cast("bigint")).dropna().distinct()
    component = coalesce("component", "original", "vec_id")
    return ids.join(results, "vec_id", "left").select(
        "vec_id",
        zeroifnull("links").alias("n_links"),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
    )


def _find_duplicate_links(
    table: VectorTable, cosine: float, recall: float, sample_size: int, seed: int
) -> DataFrame:
    """Return partial ``links`` counts per ``vec_id``, with an optional connected id in ``joins``."""
    sample = vectors.normalize_vectors(table.sample(sample_size)[1])[0]
    size_factor = max(1.0, table.dimension / _TILE_DIMENSION)
    # Size shards to fit in a tile with headroom, and use at least one per core even for small inputs.
    cores = table.rows.sparkSession.sparkContext.defaultParallelism
    shard_count = max(cores, 1.25 * table.count * size_factor / TILE_VECTORS)
    grid = _fit_candidate_index(
        sample, table.count, shard_count, cosine, recall, np.random.default_rng(seed)
    )
    schema_template = vectors.extend_schema(table.rows, "shard bigint, hub bigint, {}")

    def index_vectors(grid: _CandidateIndex) -> DataFrame:
        schema = schema_template.format("cell bigint")
        return materialize(map_batches(table.rows, partial(_store, grid), schema))

    stored = index_vectors(grid)
    if len(hubs := _hubs_of_crowded_cells(stored, grid)) > len(grid.hubs):
        grid = replace(grid, hubs=hubs)
        stored = index_vectors(grid)
    schema = schema_template.format("is_local boolean, cells array<bigint>")
    queries = map_batches(table.rows, partial(_route_to_shards, grid), schema)
    row_weights = lit(size_factor / TILE_VISITORS), lit(size_factor / TILE_VECTORS)
    verify = partial(_verify_candidates, cosine)
    verified = compare_in_tiles(
        queries, stored, ["shard", "hub"], row_weights, verify, _FINDINGS
    )

    by_hub = stored.filter(col("hub") != _NO_HUB).groupBy("hub")
    hubs = by_hub.agg(F.sum("copies").alias("members"), F.min("vec_id").alias("joins"))
    # Safe to broadcast: the number of hubs is bounded by the sample size.
    implied_links = stored.join(broadcast(hubs), "hub", "left").select(
        "vec_id", (coalesce("members", "copies") - 1).alias("links"), "joins"
    )
    return verified.union(implied_links.filter(col("links") > 0))


def _fit_candidate_index(
    sample: np.ndarray,
    count: int,
    shard_count: float,
    cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> _CandidateIndex:
    angle = math.acos(cosine)
    hubs = _add_hubs(sample[:0], sample[:_TRIAL_VECTORS], angle)
    # Collapse each hub's cluster to one point, or it would take many codewords and skew nearby cells.
    sample = np.vstack(
        [sample[(sample @ hubs.T <= math.cos(angle / 2)).all(axis=1)], hubs]
    )
    codebook_size = max(
        1, min(math.isqrt(count // _VECTORS_PER_CELL), len(sample) // 10)
    )
    index = MultiIndex.fit(sample, codebook_size, rng)
    num_probes = index.visits_for_recall(sample[:_TRIAL_VECTORS], cosine, recall, rng)
    log.info(
        "visiting %d of %d cells finds %.2f of the hardest pairs",
        num_probes,
        codebook_size**2,
        recall,
    )
    return _CandidateIndex(
        index, num_probes, index.shards(math.ceil(math.sqrt(shard_count))), hubs, angle
    )


def _hubs_of_crowded_cells(stored: DataFrame, grid: _CandidateIndex) -> np.ndarray:
    """Return the existing hubs, followed by any found by sampling the oversized cells."""
    unassigned = stored.filter(col("hub") == _NO_HUB)
    hubs = grid.hubs
    cell_sizes = unassigned.groupBy("cell").count().filter(col("count") > CROWDED_CELL)
    hot_cells = [
        cell
        for cell, _ in cell_sizes.orderBy(desc("count"), "cell").take(_CELLS_SEARCHED)
    ]
    if hot_cells:
        sample_rank = row_number().over(
            Window.partitionBy("cell").orderBy(xxhash64("vec_id"))
        )
        sampled = unassigned.filter(col("cell").isin(hot_cells)).withColumn(
            "turn", sample_rank
        )
        sampled = (
            sampled.filter(col("turn") <= _SAMPLE_PER_CELL).toArrow().sort_by("vec_id")
        )
        unit_vectors = vectors.normalize_vectors(
            list_array_to_matrix(sampled["vector"])
        )[0]
        for cell in hot_cells:
            hubs = _add_hubs(
                hubs, unit_vectors[sampled["cell"].to_numpy() == cell], grid.angle
            )
    return hubs


def _add_hubs(hubs: np.ndarray, unit_vectors: np.ndarray, angle: float) -> np.ndarray:
    """Append the normalized centroid of each sampled cluster that has no hub, largest first."""
    is_close = unit_vectors @ unit_vectors.T > math.cos(angle / 2)
    is_close[:, (unit_vectors @ hubs.T > math.cos(angle / 2)).any(axis=1)] = False
    while (
        in_cluster := is_close[is_close.sum(axis=1).argmax()].copy()
    ).sum() >= _HUB_MEMBERS:
        hubs = np.vstack(
            [
                hubs,
                vectors.normalize_vectors(
                    unit_vectors[in_cluster].mean(axis=0, keepdims=True)
                )[0],
            ]
        )
        is_close[:, in_cluster | (unit_vectors @ hubs[-1] > math.cos(angle / 2))] = (
            False
        )
    return hubs


def _store(grid: _CandidateIndex, batches: Batches) -> Batches:
    for chunk, points in vectors.iter_vector_chunks(batches):
        unit_vectors = vectors.normalize_vectors(points)[0]
        cells = grid.index.cells(unit_vectors)
        shards = grid.shards[cells]
        yield vectors.append_columns(
            chunk, shard=shards, hub=grid.hub_of(unit_vectors), cell=cells
        )


def _route_to_shards(grid: _CandidateIndex, batches: Batches) -> Batches:
    for chunk, points in vectors.iter_vector_chunks(batches):
        unit_vectors = vectors.normalize_vectors(points)[0]
        nearest_cells = np.column_stack(
            list(islice(grid.index.traverse(unit_vectors), grid.visits))
        )
        rows, hubs = np.nonzero(grid.hubs_to_visit(unit_vectors))
        query_ids = np.repeat(np.arange(len(rows)), grid.visits)
        cells = nearest_cells[rows].ravel()
        source_shards = grid.shards[nearest_cells[rows, 0]]
        should_probe = (hubs[query_ids] > 0) | _should_send_to_shard(
            source_shards[query_ids], grid.shards[cells]
        )
        query_ids = query_ids[should_probe]
        cells = cells[should_probe]
        query_ids, shards, cells = vectors.group_by_shard(
            query_ids, cells, grid.shards[cells]
        )
        route = {
            "shard": shards,
            "hub": hubs[query_ids] - 1,
            "is_local": shards == source_shards[query_ids],
        }
        yield vectors.append_columns(chunk.take(rows[query_ids]), **route, cells=cells)


def _should_send_to_shard(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Pick one direction per shard pair, so each shard sends to itself and half of the others."""
    return (source < target) == ((source + target) % 2 == 1)


def _verify_candidates(cosine: float, visitors: pa.Table, stored: pa.Table) -> pa.Table:
    """Count a tile's links at both endpoints, keeping only enough edges to preserve connectivity."""
    combined = pa.concat_tables(
        side.select(["vec_id", "copies", "vector"]) for side in (visitors, stored)
    )
    ids = combined["vec_id"].to_numpy()
    copies = combined["copies"].to_numpy()
    unit_vectors = vectors.normalize_vectors(list_array_to_matrix(combined["vector"]))[
        0
    ]
    is_symmetric = visitors["is_local"].to_numpy() & (
        visitors["hub"].to_numpy() == _NO_HUB
    )
    link_counts = np.zeros(len(combined), np.int64)
    root_edges = [np.empty((2, 0), np.int64)]
    for query_rows, stored_rows in vectors.visits(visitors["cells"], stored["cell"]):
        stored_rows = stored_rows + len(visitors)
        for chunk in np.split(
            query_rows,
            range(_VISITORS_PER_PRODUCT, len(query_rows), _VISITORS_PER_PRODUCT),
        ):
            is_linked = unit_vectors[chunk] @ unit_vectors[stored_rows].T >= cosine
            is_linked &= ~is_symmetric[chunk, None] | (
                ids[chunk, None] < ids[stored_rows]
            )
            if is_linked.any():
                link_counts[chunk] += is_linked @ copies[stored_rows]
                link_counts[stored_rows] += copies[chunk] @ is_linked
                rows, columns = np.nonzero(is_linked)
                root_edges.append(
                    np.stack(
                        find_component_roots(
                            ids[chunk][rows], ids[stored_rows][columns]
                        )
                    )
                )
    roots = dict(zip(*find_component_roots(*np.hstack(root_edges))))
    linked_ids = ids[link_counts > 0]
    root_ids = pa.array(map(roots.get, linked_ids), pa.int64())
    return pa.table(
        {"vec_id": linked_ids, "links": link_counts[link_counts > 0], "joins": root_ids}
    )
