"""Tests for the document quality classifier."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, lit

from linklex.llm import quality, queries
from linklex.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.support import documents, get_physical_plan, prose
from tests.support import rows

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def sample_text(seed):
    """Generate prose, deliberately corrupted when the seed is a multiple of three."""
    words = prose(seed, Random(seed).randrange(40, 300)).split(" ")
    corrupted = [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 40)]
    return " ".join(words) if seed % 3 else corrupted[seed // 3 % 3]


@pytest.fixture(scope="module")
def model(spark):
    records = [(seed, sample_text(seed)) for seed in range(240)]
    labels = [(seed, int(seed % 3 > 0)) for seed in range(240)]
    docs = documents(
        spark, [*records, *records[:9], (None, "x"), (900, "unlabelled"), (901, None)]
    )
    edge_case_labels = [*labels[:9], (None, 0), (900, None), (999, 0)]
    docs_with_collisions = docs.withColumns(
        {"quality": lit(0), "label": lit("x"), "statistics": lit(1)}
    )
    return quality.fit_quality_model(
        docs_with_collisions,
        spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA),
    )


def test_text_statistics_match_known_values():
    stats = compute_text_statistics(
        pa.array(["", "Go go go go.\nNO 12 |\n\n Go go go go. ", " \n"])
    )
    assert not stats[[0, 2]].any()
    assert dict(zip(STATISTICS, stats[1])) == pytest.approx(
        {
            "log_words": np.log(12),
            "log_word_length": np.log1p(23 / 11),
            "log_words_per_line": np.log1p(11 / 3),
            "short_words": 1,
            "long_words": 0,
            "upper_case_words": 1 / 11,
            "capitalised_words": 2 / 11,
            "symbol_words": 1 / 11,
            "numeric_words": 1 / 11,
            "sentence_ends": 2 / 11,
            "clause_ends": 0,
            "vocabulary_growth": np.log(7) / np.log(12),
            "commonest_word": 4 / 11,
            "doubled_words": 2 / 11,
            "repeated_trigrams": 2 / 9,
            "repeated_lines": 1 / 3,
        }
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = quality.FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(5, 9)), min_size=1, max_size=12)
)
def test_isotonic_regression_matches_max_min_formula(bins):
    def pooled_mean(first, last):
        return np.divide(*np.sum(bins[first : last + 1], axis=0))

    n = len(bins)
    expected = [
        max(min(pooled_mean(i, j) for j in range(x, n)) for i in range(x + 1))
        for x in range(n)
    ]
    curve = quality.fit_isotonic_regression(
        [(x, *counts) for x, counts in enumerate(bins)]
    )
    assert np.interp(range(n), *curve) == pytest.approx(expected)


def test_distributed_fit_matches_closed_form_ridge_despite_edge_case_rows(model):
    features = model.features(
        compute_text_statistics(pa.array(map(sample_text, range(240))))
    )
    targets = (np.arange(240) % 3 > 0) - 2 / 3
    expected = np.linalg.solve(
        features.T @ features + 0.05 * np.eye(features.shape[1]), features.T @ targets
    )
    assert model.weights == pytest.approx(expected, abs=1e-6)


def test_filters_unseen_documents_by_quality(spark, model):
    docs = documents(spark, [(seed, sample_text(seed)) for seed in range(300, 420)])
    filtered = quality.keep_good_documents(docs.withColumn("score", lit("mine")), model)
    assert rows(filtered.drop("text")) == [
        (seed, "mine") for seed in range(300, 420) if seed % 3
    ]
    assert "Exchange" not in get_physical_plan(filtered)


def test_edge_case_rows_are_scored_by_text_only(spark, model):
    records = [
        (1, None),
        (2, ""),
        (None, prose(1)),
        (3, prose(1)),
        (3, prose(1)),
        (4, "a " * 10**6),
    ]
    scored = quality.score_quality(
        documents(spark, records).withColumn("score", lit("x")), model
    )
    scores, predicted = zip(*rows(scored.select("score", "predicted")))
    assert scores[0] == scores[1] and scores[2] == scores[3] == scores[4]
    assert all(0 <= score <= 1 for score in scores)
    assert predicted == tuple(int(score >= 0.7) for score in scores)
    assert quality.score_quality(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(0, 1)], 1.0), ([(0, 0), (1, 0)], 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, [prose(0), "JUNK!!", None])
    model = quality.fit_quality_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert rows(quality.score_quality(docs, model).select("score")) == [(score,)] * 3


def test_calibration_uses_leave_one_out_scores(spark):
    texts = list(map(sample_text, range(40)))
    labels = np.random.default_rng(0).integers(0, 2, 40)
    labels[::3] = 0
    labels_df = spark.createDataFrame(enumerate(labels.tolist()), LABELS_SCHEMA)
    fitted = quality.fit_quality_model(
        documents(spark, texts), labels_df, n_features=16
    )
    features = fitted.features(compute_text_statistics(pa.array(texts)))
    bin_ids = []
    for held_out, train_mask in zip(features, ~np.eye(40, dtype=bool)):
        gram = features[train_mask].T @ features[train_mask] + 0.05 * np.eye(16)
        weights = np.linalg.solve(
            gram, features[train_mask].T @ (labels[train_mask] - labels.mean())
        )
        bin_ids.append(
            round((held_out @ weights + labels.mean()) / quality._CALIBRATION_STEP)
        )
    bins = [
        (
            bin_id * quality._CALIBRATION_STEP,
            labels[np.equal(bin_ids, bin_id)].sum(),
            bin_ids.count(bin_id),
        )
        for bin_id in sorted(set(bin_ids))
    ]
    assert np.array(fitted.curve) == pytest.approx(
        np.array(quality.fit_isotonic_regression(bins))
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    is_held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(40)]
    labels = spark.createDataFrame(
        enumerate(int(not held_out) for held_out in is_held_out), LABELS_SCHEMA
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    documents(spark, map(sample_text, range(40))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores = sorted(rows(queries.quality_scores(spark, str(tmp_path))))
    assert scores == [
        (doc_id, held_out, 1.0, 1) for doc_id, held_out in enumerate(is_held_out)
    ]


def test_held_out_accuracy_on_sample_corpus(spark, medium_site):
    scores = queries.quality_scores(spark, medium_site).filter("held_out")
    labelled_scores = scores.join(
        queries.read_table(spark, medium_site, "labels"), "doc_id"
    )
    is_correct = (col("predicted") == col("quality")).cast("int")
    accuracy_by_label = dict(
        labelled_scores.groupBy("quality").agg(avg(is_correct)).collect()
    )
    assert accuracy_by_label[1] >= 0.97 and accuracy_by_label[0] >= 0.9
