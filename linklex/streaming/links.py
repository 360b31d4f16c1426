"""Streaming link counts and rankings computed from link dump lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linklex.operators.leagues import league_popularity, rank_by_count
from linklex.operators.links import link_count
from linklex.scratch import materialize
from linklex.sources.link_dump import (
    MALFORMED_STATUSES,
    classify_lines,
    parse_adjacency,
)
from linklex.streaming.base import StreamJob


class LinkCountStream(StreamJob):
    """Maintain each page's inbound link count and the table of orphan pages.

    Malformed lines go to ``rejects`` with their status and do not fail the job.
    """

    input_schema = "line STRING"
    result_schema = "page BIGINT, cnt BIGINT, is_orphan BOOLEAN"
    result_key = ("page",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._orphans = self._table("orphans", "page BIGINT", ["page"])

    def orphans(self) -> DataFrame:
        """Return the pages with no inbound links so far."""
        return self._orphans.read()

    def _changes(self, stream: DataFrame) -> DataFrame:
        counts = link_count(parse_adjacency(stream, on_error="drop"))
        return counts.withColumn("is_orphan", col("cnt") == 0)

    def _rejects(self, stream: DataFrame) -> DataFrame:
        classified = classify_lines(stream).drop("links")
        return classified.filter(col("status").isin(*MALFORMED_STATUSES))

    def _store(self, changes: DataFrame, batch: str) -> None:
        self._result.upsert(changes, batch)
        linked_pages = changes.filter(~col("is_orphan"))
        self._orphans.upsert(changes.filter("is_orphan"), batch, deletes=linked_pages)


class LeagueRankStream(StreamJob):
    """Maintain the ranking of the pages that a league links to."""

    input_schema = "line STRING"
    result_schema = "page BIGINT, cnt BIGINT, rank BIGINT"
    result_key = ("page",)

    def __init__(self, spark: SparkSession, folder: str, league: DataFrame):
        super().__init__(spark, folder)
        self._league = league
        self._counts = self._table("counts", "page BIGINT, cnt BIGINT", ["page"])

    def _changes(self, stream: DataFrame) -> DataFrame:
        # The league join runs per micro-batch, where AQE can split a skewed source page.
        return parse_adjacency(stream, on_error="drop")

    def _store(self, changes: DataFrame, batch: str) -> None:
        batch_counts = materialize(league_popularity(changes, self._league))
        by_page = (
            self._counts.read(keys=batch_counts)
            .unionByName(batch_counts)
            .groupBy("page")
        )
        self._counts.upsert(by_page.agg(F.sum("cnt").alias("cnt")), batch)
        # One changed count can shift every rank, so overwrite the ranking instead of upserting.
        self._result.replace(rank_by_count(self._counts.read()), batch)
