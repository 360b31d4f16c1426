"""Incrementally updated tables of word counts, links and link counts.

Updates are idempotent by batch name. An interrupted update can be retried under the same name, and
rerunning a completed one is a no-op that returns the same report. A batch looks up only its own
keys, so it reads only the buckets it needs and never shuffles a large snapshot.
"""

from __future__ import annotations

import logging
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from linklex.operators import edits
from linklex.operators.links import explode_links
from linklex.operators.saved_runs import sum_counts
from linklex.operators.vocabulary import merge_counts
from linklex.scratch import materialize
from linklex.sources.counts import counts_scan
from linklex.sources.link_dump import OnError, adjacency_scan
from linklex.sources.sinks import is_complete, write_table
from linklex.sources.site import SCHEMAS
from linklex.sources.stored_table import TableSchema, Store
from linklex.sources.text import Paths, to_path_list

log = logging.getLogger(__name__)

_WORD_COUNTS_LAYOUT = TableSchema("word STRING, cnt BIGINT", ["word"])
_PAGE_COUNTS_LAYOUT = TableSchema("page BIGINT, cnt BIGINT", ["page"])
_LINK_STATES_LAYOUT = TableSchema(edits.LINK_STATE_SCHEMA, edits.LINK_KEY)


class WordCountStore:
    """A word count table that is updated incrementally from batches of counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path, {"counts": _WORD_COUNTS_LAYOUT})

    def load(self, counts: DataFrame) -> None:
        """Initialize the table from ``word, cnt`` rows, summing the counts of duplicate words."""
        self.store.load({"counts": sum_counts(counts, "word")})

    def merge(
        self, counts: DataFrame, batch: str, list_kept: bool = False
    ) -> DataFrame:
        """Merge a batch of ``word, cnt`` rows and return a report of each word's outcome.

        With ``list_kept``, the report also includes all other words, which copies the full table.
        """
        if not self.store.has_batch(batch):
            batch_counts = materialize(sum_counts(counts, "word"))
            stored_counts = self.store.read(
                "counts", keys=None if list_kept else batch_counts
            )
            report = materialize(merge_counts(stored_counts, batch_counts))
            updated_counts = report.filter(col("outcome") != "kept")
            self.store.upsert({"counts": updated_counts}, batch, report=report)
        return self.store.report(batch)

    def counts(self) -> DataFrame:
        """Return the current ``word, cnt`` rows."""
        return self.store.read("counts")


class LinkStore:
    """A site's current links, loaded from a dump and updated by upserting batches of edits.

    A removed link is kept as a tombstone with its removal time. Batches can therefore arrive out of
    order, and a late-arriving older add cannot restore the link.
    """

    _LAYOUTS = {"links": _LINK_STATES_LAYOUT}

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self.store = Store(spark, path, self._LAYOUTS)

    def load(self, adjacency: DataFrame) -> None:
        """Initialize the store from a dump. Fails if it was initialized from a different dump."""
        self.store.load({"links": _initial_link_states(adjacency)})

    def apply(self, raw_edits: DataFrame, batch: str) -> None:
        """Merge raw edit rows, quarantining invalid ones in ``invalid_edits/<batch>``."""
        if not self.store.has_batch(batch):
            self.store.upsert({"links": self._sort_out(raw_edits, batch)}, batch)

    def links(self) -> DataFrame:
        """Return active links as ``src, dst, added_at``; ``added_at`` is null if never edited."""
        active_links = self.store.read("links").filter("present")
        return active_links.select(*edits.LINK_KEY, col("edited_at").alias("added_at"))

    def _sort_out(self, raw_edits: DataFrame, batch: str) -> DataFrame:
        """Quarantine invalid edits and return the link states to upsert for the valid ones."""
        quarantine_path = f"{self._path}/invalid_edits/{quote(batch, safe='')}"
        if not is_complete(self._spark, quarantine_path):
            write_table(edits.invalid_edits(raw_edits), quarantine_path, replace=True)
        incoming_states = materialize(
            edits.get_latest_link_states(edits.filter_valid_edits(raw_edits))
        )
        return edits.filter_newer_states(
            self.store.read("links", keys=incoming_states), incoming_states
        )


class CountedLinkStore(LinkStore):
    """A link store that also maintains the number of distinct sources linking to each page.

    Links, counts and the batch report are committed atomically, so they are always consistent.
    """

    _LAYOUTS = {"links": _LINK_STATES_LAYOUT, "counts": _PAGE_COUNTS_LAYOUT}

    def load(self, adjacency: DataFrame) -> None:
        """Initialize both tables from a dump. Fails if they were loaded from a different dump."""
        links = materialize(_initial_link_states(adjacency))
        counts = links.groupBy(col("dst").alias("page")).agg(count("*").alias("cnt"))
        self.store.load({"links": links, "counts": counts})

    def apply(self, raw_edits: DataFrame, batch: str) -> DataFrame:
        """Merge edits and report the pages whose count changed. Other pages are not recounted."""
        if not self.store.has_batch(batch):
            link_states = materialize(self._sort_out(raw_edits, batch))
            stored_counts = self.store.read(
                "counts", keys=link_states.select("dst").distinct().toDF("page")
            )
            count_changes = materialize(
                edits.compute_count_changes(stored_counts, link_states)
            )
            updated_counts = count_changes.select("page", col("new_cnt").alias("cnt"))
            self.store.upsert(
                {"links": link_states, "counts": updated_counts},
                batch,
                report=count_changes,
            )
        return self.store.report(batch)

    def counts(self) -> DataFrame:
        """Return the current ``page, cnt`` rows, including pages whose count dropped to 0."""
        return self.store.read("counts")


def merge_word_counts(
    spark: SparkSession, source: Paths, output: str, *, batch: str
) -> None:
    """Merge count files into the word count table at ``output``, exactly once per batch."""
    word_store = WordCountStore(spark, output)
    word_store.merge(counts_scan(spark, source, "word"), batch)
    log_orphaned_folders(word_store.store.dead_folders())


def load_links(
    spark: SparkSession, source: Paths, output: str, *, on_error: OnError = "fail"
) -> None:
    """Initialize the link and inbound count tables at ``output`` from a dump."""
    CountedLinkStore(spark, output).load(adjacency_scan(spark, source, on_error))


def apply_edits(spark: SparkSession, source: Paths, output: str, *, batch: str) -> None:
    """Merge Parquet files of link edits into the link and count tables at ``output``."""
    reader = spark.read.schema(SCHEMAS["link_edits"]).option(
        "recursiveFileLookup", True
    )
    link_store = CountedLinkStore(spark, output)
    link_store.apply(reader.parquet(*to_path_list(source)), batch)
    log_orphaned_folders(link_store.store.dead_folders())


def log_orphaned_folders(folders: list[str]) -> None:
    """Log folders orphaned by earlier runs, since a run only deletes what it wrote itself."""
    for folder in folders:
        log.info("no longer needed, and safe to remove: %s", folder)


def _initial_link_states(adjacency: DataFrame) -> DataFrame:
    default_state = {
        "present": lit(True),
        "edit_id": lit(None).cast("bigint"),
        "edited_at": lit(None).cast("timestamp"),
    }
    return (
        explode_links(adjacency)
        .select(*edits.LINK_KEY)
        .distinct()
        .withColumns(default_state)
    )
