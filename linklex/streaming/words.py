"""Streaming word counts and top-N lists computed from titles or prose.

Counts never decrease, so a word can enter a top-N list only in a batch that updates its count. Each
new list is therefore computed from just the previous list and the updated counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linklex.operators.ranking import (
    DEFAULT_TOP_N,
    validate_top_n,
    top_n,
    top_per_group,
)
from linklex.operators.tokens import TitleRules, title_words
from linklex.operators.word_counts import count_words, word_count
from linklex.streaming.base import StreamJob


class TitleCountStream(StreamJob):
    """Maintain a running count of every title word."""

    input_schema = "line STRING"
    result_schema = "word STRING, cnt BIGINT"
    result_key = ("word",)
    stores_changes_directly = True

    def __init__(self, spark: SparkSession, folder: str, rules: TitleRules):
        super().__init__(spark, folder)
        self._rules = rules

    def _changes(self, stream: DataFrame) -> DataFrame:
        return count_words(title_words(stream, self._rules))


class TopWordsStream(StreamJob):
    """Maintain the ``n`` most frequent words in free text, counted case-sensitively."""

    input_schema = "line STRING"
    result_schema = "word STRING, cnt BIGINT, pos BIGINT"
    result_key = ("word",)

    def __init__(self, spark: SparkSession, folder: str, n: int = DEFAULT_TOP_N):
        validate_top_n(n)
        super().__init__(spark, folder)
        self._n = n

    def _changes(self, stream: DataFrame) -> DataFrame:
        return word_count(stream)

    def _store(self, changes: DataFrame, batch: str) -> None:
        candidates = _merge_latest_counts(self.result().drop("pos"), changes)
        self._result.replace(top_n(candidates, "word", self._n), batch)


class WindowedTopTitlesStream(StreamJob):
    """Maintain the ``n`` most frequent title words per seven-day sliding window.

    A window starts at each UTC midnight. A late title updates the seven windows that contain its
    ``created_at``; titles with a null ``created_at`` are dropped.
    """

    input_schema = "line STRING, created_at TIMESTAMP"
    result_schema = "window_start TIMESTAMP, word STRING, cnt BIGINT, place BIGINT"
    result_key = ("window_start", "place")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: TitleRules,
        n: int = DEFAULT_TOP_N,
    ):
        validate_top_n(n)
        super().__init__(spark, folder)
        self._rules = rules
        self._n = n

    def _changes(self, stream: DataFrame) -> DataFrame:
        window = F.window("created_at", "7 days", "1 day")
        words = title_words(stream, self._rules).withColumn(
            "window_start", window["start"]
        )
        return count_words(words, by=["window_start"])

    def _store(self, changes: DataFrame, batch: str) -> None:
        affected_windows = changes.select("window_start").distinct()
        stored_top = (
            self.result()
            .drop("place")
            .join(affected_windows, "window_start", "left_semi")
        )
        candidates = _merge_latest_counts(stored_top, changes)
        top_words = top_per_group(
            candidates, ["window_start"], ["cnt", "word"], self._n
        )
        self._result.upsert(top_words, batch)


def _merge_latest_counts(stored_counts: DataFrame, changes: DataFrame) -> DataFrame:
    key_cols = [name for name in changes.columns if name != "cnt"]
    return (
        stored_counts.unionByName(changes)
        .groupBy(*key_cols)
        .agg(F.max("cnt").alias("cnt"))
    )
