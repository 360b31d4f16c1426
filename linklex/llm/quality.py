"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the model is
linear and its normal equations can be summed across partitions. Training uses all labelled rows,
and only fixed-size aggregates reach the driver: moments, one square matrix and a histogram.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_pop, zeroifnull

from linklex.llm.text_statistics import STATISTICS, compute_text_statistics
from linklex.llm.workers import (
    Batches,
    list_array_to_matrix,
    map_batches,
    map_texts,
    matrix_to_list_array,
)
from linklex.scratch import materialize, scratch_scope

DEFAULT_THRESHOLD = 0.7

# Standard deviation floor, so scaling doesn't amplify near-constant training features.
_MIN_SPREAD = 0.05

# Bin width of the calibration histogram, which covers ridge scores from -1 to 2.
_CALIBRATION_STEP = 0.002


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate ``exp(-|(x - y) / length_scales|^2 / 2)``."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample frequencies from the kernel's spectral density, with uniform random phases."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            inputs @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with the mean label as its intercept and an isotonic calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    mean_label: float
    curve: tuple[Sequence[float], Sequence[float]]

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the full text has label 1. Null is treated as empty."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            raw_scores = (
                self.features(compute_text_statistics(texts)) @ self.weights
                + self.mean_label
            )
            # Round off floating-point noise, which varies with the batch shape.
            return pa.array(np.interp(raw_scores, *self.curve).round(9))

        return map_texts(text_col, predict_proba, "double")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    bandwidth: float = 1.5,
    l2_penalty: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Train on ``docs`` (``doc_id, text``) and binary ``labels`` (``doc_id, quality``).

    The kernel width is ``bandwidth`` times the typical distance of a text's statistics from their
    mean. Calibration uses leave-one-out scores, so it needs no holdout set.

    Rows with a null id or quality are dropped. Duplicate rows count once, and conflicting labels
    for an id are averaged. Other columns are ignored. If there are no labels, every text scores 1.
    """
    with scratch_scope(docs.sparkSession):
        train_df = materialize(_build_training_examples(docs, labels))
        stddevs = [stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS))]
        mean_label, *stddevs = train_df.agg(
            avg("label"), *map(zeroifnull, stddevs)
        ).first()
        length_scales = (
            np.maximum(stddevs, _MIN_SPREAD) * bandwidth * np.sqrt(len(STATISTICS))
        )
        feature_map = FourierFeatures.draw(length_scales, n_features, seed)
        if mean_label is None:
            return QualityModel(feature_map, np.zeros(n_features), 1.0, ([1.0], [1.0]))

        gram, moments = _compute_normal_equations(train_df, feature_map, mean_label)
        gram_inverse = np.linalg.inv(gram + l2_penalty * np.eye(n_features))
        weights = gram_inverse @ moments
        bins = _leave_one_out_histogram(
            train_df, feature_map, weights, gram_inverse, mean_label
        )
    return QualityModel(feature_map, weights, mean_label, fit_isotonic_regression(bins))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add or overwrite ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the text, which is never truncated, so identical texts get identical
    scores and other columns may be null. Null text is scored as empty. Empty input yields no rows.
    """
    scored_df = docs.withColumn("score", model.score())
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def keep_good_documents(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Filter to the rows that ``score_quality`` predicts as good, unmodified and without a shuffle.

    Duplicate rows are either all kept or all dropped. Empty input yields no rows.
    """
    return docs.filter(model.score() >= threshold)


def fit_isotonic_regression(
    bins: Sequence[tuple[float, float, float]],
) -> tuple[list[float], list[float]]:
    """Fit a non-decreasing curve to ascending ``(score, label sum, count)`` bins.

    Uses the pool adjacent violators algorithm (PAVA) and returns the curve as ``(xs, ys)``.
    """
    pools = []
    for score, label_sum, count in bins:
        min_score = score
        while pools and pools[-1][2] * count >= label_sum * pools[-1][3]:
            min_score, _, prev_sum, prev_count = pools.pop()
            label_sum, count = label_sum + prev_sum, count + prev_count
        pools.append((min_score, score, label_sum, count))
    points = {
        x: label_sum / count for *bounds, label_sum, count in pools for x in bounds
    }
    return list(points), list(points.values())


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``statistics, label`` rows for the labelled documents.

    Computing statistics for every document is cheaper than shuffling the raw text for the join.
    """
    stats_col = map_texts(
        "text",
        lambda texts: matrix_to_list_array(compute_text_statistics(texts)),
        "array<double>",
    )
    stats_df = docs.select("doc_id", stats_col.alias("statistics")).distinct()
    avg_labels_df = labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
    return stats_df.join(avg_labels_df, "doc_id").select("statistics", "label")


def _featurize_batches(
    batches: Batches, feature_map: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in filter(len, batches):
        yield feature_map(list_array_to_matrix(batch["statistics"])), batch[
            "label"
        ].to_numpy()


def _compute_normal_equations(
    train_df: DataFrame, feature_map: FourierFeatures, mean_label: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'y``, reducing per-partition sums by matrix row on the executors."""
    n_features = len(feature_map.phases)
    schema = "row bigint, cells array<double>"

    def to_sparse_batch(sums: np.ndarray) -> pa.RecordBatch:
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        return pa.record_batch(
            {"row": nonzero_rows, "cells": matrix_to_list_array(sums[nonzero_rows])}
        )

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = np.zeros((n_features, n_features + 1))
        for features, labels in _featurize_batches(batches, feature_map):
            sums += features.T @ np.column_stack([features, labels - mean_label])
        yield to_sparse_batch(sums)

    def merge_sums(batches: Batches) -> np.ndarray:
        sums = np.zeros((n_features, n_features + 1))
        for batch in filter(len, batches):
            np.add.at(
                sums, batch["row"].to_numpy(), list_array_to_matrix(batch["cells"])
            )
        return sums

    partial_sums_df = map_batches(train_df, compute_partial_sums, schema).repartition(
        "row"
    )
    totals_df = map_batches(
        partial_sums_df,
        lambda batches: iter([to_sparse_batch(merge_sums(batches))]),
        schema,
    )
    equations = merge_sums(totals_df.toArrow().to_batches())
    return equations[:, :-1], equations[:, -1]


def _leave_one_out_histogram(
    train_df: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
    mean_label: float,
) -> list[tuple[float, float, float]]:
    """Return ascending ``(score, label sum, count)`` bins of the leave-one-out scores."""

    def bin_loo_scores(batches: Batches) -> Batches:
        for features, labels in _featurize_batches(batches, feature_map):
            leverage = np.einsum("ij,ij->i", features @ gram_inverse, features)
            scores = (features @ weights + mean_label - leverage * labels) / (
                1 - leverage
            )
            bin_ids = np.round(np.clip(scores, -1, 2) / _CALIBRATION_STEP).astype(
                np.int64
            )
            yield pa.record_batch({"step": bin_ids, "label": labels})

    binned_df = map_batches(train_df, bin_loo_scores, "step bigint, label double")
    bins = binned_df.groupBy("step").agg(F.sum("label"), F.count("*")).collect()
    return [
        (bin_id * _CALIBRATION_STEP, label_sum, count)
        for bin_id, label_sum, count in sorted(bins)
    ]
