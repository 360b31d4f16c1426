"""Adaptive dimension scanning (based on Gao and Long, 2023) for inner-product search.

A candidate ``x`` exceeds a score ``t`` for the query ``q`` if and only if the squared distance
between their unit vectors is less than ``2 - 2t / (|q| |x|)``. After a random rotation, the first
``d`` of ``D`` dimensions account for a Beta(d/2, (D-d)/2) fraction of any squared distance. After
each column block, the scan tests the hypothesis that a candidate is within its distance threshold
and prunes the rejected candidates.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Prevents floating-point error from pruning a candidate that ties with the bound.
_TOLERANCE = 1e-9

# Use dense matrix multiplication while more than this fraction of pairs is still active.
_DENSE_SHARE = 0.75

_PAIRS_PER_PRODUCT = 8192
_NO_ID = np.iinfo(np.int64).max


class ScanResult(NamedTuple):
    """The pairs that were not pruned, and the number of block ``products`` computed."""

    queries: np.ndarray
    stored: np.ndarray
    products: int


@dataclass(frozen=True)
class DimensionScan:
    """A rotation, its column blocks, and each block's critical fraction of the distance threshold."""

    rotation: np.ndarray
    edges: tuple[int, ...]
    critical_shares: tuple[float, ...]

    @classmethod
    def draw(
        cls,
        dimension: int,
        block_width: int,
        significance: float,
        rng: np.random.Generator,
    ) -> DimensionScan:
        """Create a random scan with a per-test false rejection rate of at most ``significance``."""
        rotation = np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
        inner_edges = range(block_width, dimension, block_width)
        quantiles = [
            _beta_quantile(d / 2, (dimension - d) / 2, 1 - significance)
            for d in inner_edges
        ]
        return cls(rotation, (0, *inner_edges, dimension), (*quantiles, 1.0))

    def column_blocks(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Rotate unit vectors and return one array per block of dimensions."""
        return [
            unit_vectors @ self.rotation[:, start:end]
            for start, end in pairwise(self.edges)
        ]

    def survivors(
        self,
        query_blocks: list[np.ndarray],
        query_rows: np.ndarray,
        stored_blocks: list[np.ndarray],
        stored_rows: np.ndarray,
        thresholds: np.ndarray,
    ) -> ScanResult:
        """Return the pairs of ``query_rows`` and ``stored_rows`` that pass every threshold test.

        While most pairs are active, each block is one dense matrix product, which is far cheaper
        per pair. After that, only the active pairs are evaluated.
        """
        pending_blocks = list(zip(query_blocks, stored_blocks, self.critical_shares))
        partial_dist, is_active, n_products = (
            np.zeros(thresholds.shape),
            np.ones(thresholds.shape, bool),
            0,
        )
        while pending_blocks and is_active.mean() > _DENSE_SHARE:
            query_block, stored_block, fraction = pending_blocks.pop(0)
            query_block = query_block[query_rows]
            stored_block = stored_block[stored_rows]
            partial_dist += (-2 * query_block) @ stored_block.T
            partial_dist += (query_block**2).sum(axis=1)[:, None] + (
                stored_block**2
            ).sum(axis=1)
            is_active &= partial_dist <= thresholds * fraction + _TOLERANCE
            n_products += partial_dist.size

        rows, columns = np.nonzero(is_active)
        active_pairs = (
            query_rows[rows],
            stored_rows[columns],
            partial_dist[is_active],
            thresholds[is_active],
        )
        for query_block, stored_block, fraction in pending_blocks:
            query_rows, stored_rows, partial_dist, thresholds = active_pairs
            differences = query_block.take(query_rows, axis=0) - stored_block.take(
                stored_rows, axis=0
            )
            partial_dist += np.einsum("ij,ij->i", differences, differences)
            is_active = partial_dist <= thresholds * fraction + _TOLERANCE
            active_pairs, n_products = [
                values[is_active] for values in active_pairs
            ], n_products + len(partial_dist)
        return ScanResult(*active_pairs[:2], n_products)


class TopKScores:
    """Tracks the ``k`` highest scores for each query. Ties are broken by the smaller id."""

    def __init__(self, n_queries: int, k: int):
        self._scores = np.full((n_queries, k), -np.inf)
        self._ids = np.full((n_queries, k), _NO_ID)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's k-th highest score, which a new candidate must reach."""
        return self._scores[queries, -1]

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored candidates into the top k. A query may have any number of candidates."""
        meets_bound = scores >= self.bounds(queries)
        updated_queries = np.unique(queries[meets_bound])
        k = self._ids.shape[1]
        entry_queries = np.concatenate(
            [np.repeat(updated_queries, k), queries[meets_bound]]
        )
        ids = np.concatenate([self._ids[updated_queries].ravel(), ids[meets_bound]])
        scores = np.concatenate(
            [self._scores[updated_queries].ravel(), scores[meets_bound]]
        )
        order = np.lexsort((ids, -scores, entry_queries))
        top_k = order[
            np.searchsorted(entry_queries[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self._ids[updated_queries], self._scores[updated_queries] = (
            ids[top_k],
            scores[top_k],
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, ids and scores of all retained entries."""
        is_filled = self._scores > -np.inf
        return np.nonzero(is_filled)[0], self._ids[is_filled], self._scores[is_filled]


def inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each pair of rows.

    The summation order is fixed so that identical vectors always get identical scores.
    """
    scores = np.empty(len(left_rows))
    for start in range(0, len(scores), _PAIRS_PER_PRODUCT):
        batch = slice(start, start + _PAIRS_PER_PRODUCT)
        scores[batch] = (left[left_rows[batch]] * right[right_rows[batch]]).sum(axis=1)
    return scores


def _beta_quantile(
    a: float, b: float, probability: float, steps: int = 10_000
) -> float:
    midpoints = (np.arange(steps) + 0.5) / steps
    log_density = (a - 1) * np.log(midpoints) + (b - 1) * np.log1p(-midpoints)
    cumulative_mass = np.cumsum(np.exp(log_density - log_density.max()))
    return min(
        1.0,
        (
            np.searchsorted(cumulative_mass, probability * cumulative_mass[-1], "right")
            + 1
        )
        / steps,
    )
