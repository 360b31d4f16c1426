"""Streaming jobs that consume the link edit feed."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from linklex.functions.times import DAY, HOUR, elapsed_micros, period_index
from linklex.operators import edits
from linklex.scratch import materialize
from linklex.sources.site import SCHEMAS
from linklex.streaming.base import StreamJob

# Edits received more than this long after their event time are excluded from the hourly counts.
MAX_LATENESS = DAY


class _DeduplicatedEditsStream(StreamJob):
    """Base class for jobs that process each valid edit once, in the batch where it first arrives.

    Edits from earlier batches are tracked in the ``seen`` table. Duplicates are combined before any
    shuffle, so a burst of redeliveries does not cause task skew.
    """

    input_schema = SCHEMAS["link_edits"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = self._table(
            "seen", "edited_at TIMESTAMP, edit_id BIGINT", edits.EDIT_ORDER
        )

    def _changes(self, stream: DataFrame) -> DataFrame:
        return edits.filter_valid_edits(stream)

    def _store(self, changes: DataFrame, batch: str) -> None:
        deduped = edits.deduplicate_edits(changes)
        seen = self._seen.read(keys=deduped).filter(
            col("edited_at") >= _edit_time_lower_bound(changes, 0)
        )
        new_edits = materialize(deduped.join(seen, edits.EDIT_ORDER, "left_anti"))
        # Commit the result first, or a batch replayed after a failure would drop its edits as seen.
        self._take_in(new_edits, batch)
        self._seen.upsert(new_edits, batch)

    @abstractmethod
    def _take_in(self, new_edits: DataFrame, batch: str) -> None:
        """Update the result with edits that did not appear in any earlier batch."""


class HourlyLinkEditsStream(_DeduplicatedEditsStream):
    """Count the links added and removed per page and UTC hour.

    Invalid edits and edits over a day late go to ``rejects`` with a ``reason``. Lateness is
    ``received_at`` minus ``edited_at``, so it does not depend on batch boundaries.
    """

    result_schema = "hour_start TIMESTAMP, page BIGINT, adds BIGINT, removes BIGINT"
    result_key = ("hour_start", "page")

    def _changes(self, stream: DataFrame) -> DataFrame:
        return edits.filter_valid_edits(stream.filter(~_exceeds_max_lateness()))

    def _take_in(self, new_edits: DataFrame, batch: str) -> None:
        batch_counts = edits.hourly_counts(new_edits)
        recent = self.result().filter(
            col("hour_start") >= _edit_time_lower_bound(new_edits, HOUR)
        )
        stored_counts = recent.join(batch_counts, list(self.result_key), "left_semi")
        sum_exprs = [F.sum("adds").alias("adds"), F.sum("removes").alias("removes")]
        merged = (
            stored_counts.unionByName(batch_counts)
            .groupBy(*self.result_key)
            .agg(*sum_exprs)
        )
        self._result.upsert(merged, batch)

    def _rejects(self, stream: DataFrame) -> DataFrame:
        reason = when(~edits.is_valid(), "invalid").when(
            _exceeds_max_lateness(), "too_late"
        )
        return stream.withColumn("reason", reason).dropna(subset="reason")


class LinkStateStream(StreamJob):
    """Maintain the latest state of every edited link.

    A removed link is kept as a tombstone, so an older add that arrives late cannot restore it.
    """

    input_schema = SCHEMAS["link_edits"]
    result_schema = edits.LINK_STATE_SCHEMA
    result_key = ("src", "dst")
    stores_changes_directly = True

    def _changes(self, stream: DataFrame) -> DataFrame:
        return edits.get_latest_link_states(edits.filter_valid_edits(stream))


class EditSessionsStream(_DeduplicatedEditsStream):
    """Sessionize each page's edits, splitting on inactivity gaps of over 30 minutes.

    A late edit may extend a stored session or merge two. The superseded sessions are deleted in
    the same commit that writes the new one.
    """

    result_schema = "src BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, adds BIGINT, removes BIGINT"
    result_key = ("src", "started_at")

    def _take_in(self, new_edits: DataFrame, batch: str) -> None:
        edited_pages = new_edits.select("src").distinct()
        recent = self.result().filter(
            col("ended_at") >= _edit_time_lower_bound(new_edits, edits.SESSION_GAP)
        )
        affected = materialize(recent.join(edited_pages, "src", "left_semi"))
        merged = edits.merge_sessions(
            affected.unionByName(edits.aggregate_edit_bursts(new_edits))
        )
        self._result.upsert(merged, batch, deletes=affected)


class LinkRevertsStream(StreamJob):
    """Detect links that are removed within an hour of being added.

    Valid edits are stored in the ``edits`` table. Each batch re-matches only the stored edits for
    the same link as a new edit, in the same or an adjacent hour. A late remove can give an add an
    earlier match but never leaves it unmatched, so stored reverts are never deleted.
    """

    input_schema = SCHEMAS["link_edits"]
    result_schema = (
        "add_id BIGINT, remove_id BIGINT, src BIGINT, dst BIGINT, "
        "added_at TIMESTAMP, removed_at TIMESTAMP"
    )
    result_key = ("add_id",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._edits = self._table(
            "edits", edits.VALID_EDIT_SCHEMA, edits.LINK_KEY + edits.EDIT_ORDER
        )

    def _changes(self, stream: DataFrame) -> DataFrame:
        return edits.filter_valid_edits(stream)

    def _store(self, changes: DataFrame, batch: str) -> None:
        self._edits.upsert(edits.deduplicate_edits(changes), batch)
        hour = period_index(col("edited_at"), edits.REVERT_WINDOW)
        adjacent_hours = explode(sequence(hour - 1, hour + 1)).alias("hour")
        affected_keys = changes.select(*edits.LINK_KEY, adjacent_hours).distinct()
        cutoff = _edit_time_lower_bound(changes, edits.REVERT_WINDOW)
        recent = (
            self._edits.read()
            .filter(col("edited_at") >= cutoff)
            .withColumn("hour", hour)
        )
        candidates = recent.join(affected_keys, [*edits.LINK_KEY, "hour"], "left_semi")
        self._result.upsert(edits.find_link_reverts(candidates), batch)


def _exceeds_max_lateness() -> Column:
    return elapsed_micros(col("edited_at"), col("received_at")) > MAX_LATENESS


def _edit_time_lower_bound(changes: DataFrame, margin_micros: int) -> Column:
    """Return the batch's earliest edit time minus the margin, as a constant for file pruning."""
    min_edit_micros = changes.agg(F.min(unix_micros("edited_at"))).first()[0]
    return timestamp_micros(lit(min_edit_micros).cast("bigint") - margin_micros)
