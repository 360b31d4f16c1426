"""Test that models beat their baselines on held-out labels and handle edge-case rows."""

import random
from collections import Counter

import numpy as np
import pytest
from linklex.models.classifiers import TitleClassifier
from linklex.plans import common_sql as sql
from tests.support import rows, fetch_sql_rows, title_rules


def load_labels(site):
    return dict(fetch_sql_rows(site, "FROM page_topics WHERE topic IS NOT NULL"))


def majority_class_share(labels):
    counts = Counter(labels)
    return max(counts.values()) / counts.total()


def read_report(spark, output_dir):
    return spark.read.parquet(str(output_dir / "report")).first()


def test_saved_title_classifier_predicts_unseen_titles(spark, tmp_path):
    examples = [
        ("Red_Fox", "nature"),
        ("Blue_Whale", "nature"),
        ("Red_Guitar", "music"),
    ]
    train_df = spark.createDataFrame(examples, ["line", "topic"])
    rules = title_rules(spark)
    TitleClassifier.fit(train_df, rules).save(str(tmp_path))
    titles_df = spark.createDataFrame(
        enumerate(["Old_GUITAR", "Grey_Fox", None]), ["page_id", "line"]
    )
    predictions_df = TitleClassifier.load(spark, str(tmp_path)).predict(
        titles_df, rules
    )
    assert [row.predicted for row in sorted(predictions_df.collect())] == [
        "music",
        "nature",
        "nature",
    ]
