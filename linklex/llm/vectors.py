"""Shared utilities for the embedding operators: vector validation and small k-means codebooks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    concat_ws,
    lit,
    xxhash64,
)

from linklex.llm.sampling import bounded_sample
from linklex.llm.workers import Batches, list_array_to_matrix, to_list_array
from linklex.scratch import materialize

# Number of vectors compared with a codebook at once, which bounds the distance matrix size.
CHUNK_ROWS = 1024


@dataclass(frozen=True)
class VectorTable:
    """Materialized ``vec_id, vector`` rows with their row count and dimension."""

    rows: DataFrame
    count: int
    dimension: int

    @classmethod
    def by_length(cls, df: DataFrame) -> dict[int, VectorTable]:
        """Return one table per dimension, since only equal-length vectors are comparable."""
        length = F.size("vector")
        counts = df.groupBy(length).count().collect()
        return {
            size: cls(df.filter(length == size), count, size) for size, count in counts
        }

    def sample(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and vectors of up to ``size`` rows, in arbitrary but deterministic order."""
        rows = bounded_sample(self.rows, size, self.count).toArrow()
        return rows["vec_id"].to_numpy(), list_array_to_matrix(rows["vector"])


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Materialize the smallest valid ``vector`` for each id in ``vec_id, embedding`` rows.

    A valid vector has a non-null id, is nonzero, and contains only finite elements.
    """
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    min_value = array_min(vector)
    max_value = array_max(vector)
    # NaN sorts highest, and array_contains returns null if there is no match but a null element.
    is_finite = ~array_contains(vector, float("-inf")) & (max_value < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )
    by_id = embeddings.filter(is_valid).groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    )
    return materialize(by_id.agg(F.min(vector).alias("vector")))


def vector_digest() -> Column:
    """Return a 128-bit hash of ``vector`` for exact deduplication."""
    return concat_ws(" ", *(F.hex(xxhash64(lit(seed), "vector")) for seed in (1, 2)))


def extend_schema(df: DataFrame, fields: str) -> str:
    """Return the DDL schema of ``df`` with ``fields`` appended."""
    return ", ".join([*(f"{name} {dtype}" for name, dtype in df.dtypes), fields])


def append_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """Return ``batch`` with the given columns appended."""
    return pa.record_batch({**dict(zip(batch.column_names, batch.columns)), **columns})


def iter_vector_chunks(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of at most ``CHUNK_ROWS`` rows, each with its ``vector`` column as a matrix."""
    for batch in batches:
        for offset in range(0, len(batch), CHUNK_ROWS):
            chunk = batch.slice(offset, CHUNK_ROWS)
            yield chunk, list_array_to_matrix(chunk["vector"])


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms, scaling first to avoid overflow and underflow."""
    scales = np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.linalg.norm(vectors / scales, axis=1, keepdims=True)
    return vectors / scales / norms, (scales * norms).ravel()


def codeword_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared point-to-codeword distances, minus each point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def nearest_codewords(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest codeword."""
    chunks = np.split(points, range(CHUNK_ROWS, len(points), CHUNK_ROWS))
    return np.concatenate(
        [codeword_distances(chunk, codebook).argmin(axis=1) for chunk in chunks]
    )


def fit_kmeans(
    points: np.ndarray, size: int, rng: np.random.Generator, iterations: int = 8
) -> np.ndarray:
    """Fit a codebook of at most ``size`` codewords using Lloyd's algorithm."""
    codebook = points[rng.permutation(len(points))[:size]]
    for _ in range(iterations):
        assignments = nearest_codewords(points, codebook)
        counts = np.bincount(assignments, minlength=len(codebook))
        for axis, values in enumerate(points.T):
            sums = np.bincount(assignments, values, len(codebook))
            np.divide(sums, counts, out=codebook[:, axis], where=counts > 0)
    return codebook


def group_by_shard(
    rows: np.ndarray, cells: np.ndarray, shards: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Group ``(row, cell, shard)`` probes into one ``(row, shard, cells)`` per row and shard.

    Each vector is then shuffled once per shard, regardless of how many cells it probes there.
    """
    order = np.lexsort((shards, rows))
    rows, shards = rows[order], shards[order]
    starts = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(shards, prepend=-1))
    lengths = np.diff(starts, append=len(rows))
    return (
        rows[starts],
        shards[starts],
        to_list_array(cells[order].astype(np.int64), lengths),
    )


def visits(
    probed_cells: pa.ChunkedArray, stored_cells: pa.ChunkedArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and stored row indices for each cell of a tile that has both."""
    probed_cells = probed_cells.combine_chunks()
    query_rows = pc.list_parent_indices(probed_cells).to_numpy()
    stored_by_cell = group_indices_by_value(stored_cells.to_numpy())
    for cell, positions in group_indices_by_value(
        probed_cells.flatten().to_numpy()
    ).items():
        if cell in stored_by_cell:
            yield query_rows[positions], stored_by_cell[cell]


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to the indices where it occurs. Values must be non-negative."""
    order = np.argsort(values, kind="stable")
    boundaries = np.flatnonzero(np.diff(values[order], prepend=-1, append=-1))
    return {
        int(values[order[start]]): order[start:end]
        for start, end in pairwise(boundaries)
    }
