"""The inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Each half of a vector has its own codebook, and each pair of codewords defines a cell in the product
grid. Two small codebooks therefore give a very fine partition of the vector space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from linklex.llm.vectors import codeword_distances, fit_kmeans, nearest_codewords


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of equal size. Codewords ``i`` and ``j`` map to cell ``i * size + j``."""

    codebooks: tuple[np.ndarray, ...]

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, size: int, rng: np.random.Generator
    ) -> MultiIndex:
        """Train each codebook independently with k-means."""
        return cls(tuple(fit_kmeans(half, size, rng) for half in _halves(unit_vectors)))

    @property
    def size(self) -> int:
        """The number of codewords per codebook."""
        return len(self.codebooks[0])

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell that each vector is assigned to."""
        rows, columns = map(nearest_codewords, _halves(unit_vectors), self.codebooks)
        return rows * self.size + columns

    def shards(self, num_bands: int) -> np.ndarray:
        """Return each cell's shard, grouping nearby codewords into ``num_bands`` bands per half."""
        rows, columns = (
            _partition_into_bands(codebook, min(num_bands, self.size))
            for codebook in self.codebooks
        )
        return (rows[:, None] * num_bands + columns).ravel()

    def traverse(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells from nearest to farthest, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the next cell is always the first unvisited cell in
        some row of the grid, so only that frontier is compared rather than the whole grid.
        """
        distances = list(map(codeword_distances, _halves(unit_vectors), self.codebooks))
        row_order, column_order = (
            np.argsort(half, axis=1, kind="stable") for half in distances
        )
        row_dists, column_dists = (np.sort(half, axis=1) for half in distances)
        column_dists = np.column_stack(
            [column_dists, np.full(len(unit_vectors), np.inf)]
        )
        frontier = row_dists + column_dists[:, :1]
        next_column = np.zeros(row_dists.shape, np.int64)
        vector_idx = np.arange(len(unit_vectors))
        for step in range(self.size**2):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = next_column[vector_idx, row]
            yield row_order[vector_idx, row] * self.size + column_order[
                vector_idx, column
            ]
            next_column[vector_idx, row] = column + 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row] + column_dists[vector_idx, column + 1]
            )

    def visits_for_recall(
        self,
        unit_vectors: np.ndarray,
        cosine: float,
        recall: float,
        rng: np.random.Generator,
    ) -> int:
        """Estimate how many cells to probe to reach ``recall`` at a similarity of ``cosine``.

        Neighbours exactly at the threshold are the hardest to find. They are synthesized by
        rotating each vector towards another, so the estimate holds even if the sample has no
        near-duplicate pairs or consists of one large cluster.
        """
        orthogonal = np.roll(unit_vectors, 1, axis=0) + rng.normal(
            0, 1e-3, unit_vectors.shape
        )
        orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(
            axis=1, keepdims=True
        )
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        target_cells = self.cells(
            cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal
        )
        is_found = np.zeros(len(unit_vectors), bool)
        for num_probes, cells in enumerate(self.traverse(unit_vectors), 1):
            is_found |= cells == target_cells
            if is_found.mean() >= recall:
                return num_probes
        return self.size**2


def _partition_into_bands(codewords: np.ndarray, num_bands: int) -> np.ndarray:
    """Assign codewords to equal-sized bands by recursively splitting on their principal axis."""
    band_ids = np.zeros(len(codewords), np.int64)
    if num_bands > 1 and codewords.size:
        centred = codewords - codewords.mean(axis=0)
        lower_bands = num_bands // 2
        order = np.argsort(centred @ np.linalg.svd(centred, full_matrices=False)[2][0])
        lower, upper = np.split(order, [len(order) * lower_bands // num_bands])
        band_ids[lower] = _partition_into_bands(codewords[lower], lower_bands)
        band_ids[upper] = lower_bands + _partition_into_bands(
            codewords[upper], num_bands - lower_bands
        )
    return band_ids


def _halves(unit_vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(unit_vectors, 2, axis=1)
