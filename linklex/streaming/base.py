"""Base class for streaming jobs: output directory, checkpointing and exactly-once micro-batches.

On restart, Spark replays the batch that was in progress when the job stopped. Every result is a
``StoredTable``, which skips batches it has already committed, so input is neither lost nor counted
twice. No job sets a watermark, so results stay exact for late and out-of-order rows.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linklex.scratch import materialize, scratch_scope
from linklex.session import temporary_settings
from linklex.sources.stored_table import StoredTable

# State grows with the vocabulary and the edits, so keep it on disk in RocksDB and upload only the
# changelog after each batch. Values already set on the session take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_SECONDS = 5

_start_lock = threading.Lock()


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from ``path`` recursively. For ``text``, use the schema ``line STRING``."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


class StreamJob(ABC):
    """Incrementally maintain the ``result`` table in ``folder``. Reuse the folder to resume."""

    input_schema: str
    result_schema: str
    result_key: Sequence[str]

    # True if each batch is written to the result unchanged, and is therefore read only once.
    stores_changes_directly = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoints = f"{folder}/checkpoints"
        self._tables: list[StoredTable] = []
        self._result = self._table("result", self.result_schema, self.result_key)

    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self._result.read()

    def dead_folders(self) -> list[str]:
        """List obsolete directories from earlier runs, which the caller can safely delete."""
        return [
            folder for table in self._tables for folder in table.store.dead_folders()
        ]

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> list[StreamingQuery]:
        """Start the queries, triggering every ``interval``, or with ``availableNow`` if omitted.

        ``state_partitions`` defaults to ``spark.sql.shuffle.partitions``; the first run fixes it.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        update_writer = self._changes(stream).writeStream.outputMode("update")
        writers = {"result": update_writer.foreachBatch(self._process_batch)}
        rejects = self._rejects(stream)
        if rejects is not None:
            rejects_writer = rejects.writeStream.option(
                "path", f"{self.folder}/rejects"
            )
            writers["rejects"] = rejects_writer.format("parquet")
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in STATE_STORE_DEFAULTS.items()
        }
        if state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        # A query copies the session config when it starts, so jobs must start one at a time.
        with _start_lock, temporary_settings(self.spark, settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.checkpoints}/{name}"
                )
                for name, writer in writers.items()
            ]

    def run(
        self,
        stream: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> DataFrame:
        """Call ``start``, block until the job finishes or fails, and return its result."""
        queries = running = self.start(stream, interval, state_partitions)
        try:
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.result()

    @abstractmethod
    def _changes(self, stream: DataFrame) -> DataFrame:
        """Return the streaming DataFrame whose new or updated rows form each micro-batch."""

    def _rejects(self, stream: DataFrame) -> DataFrame | None:
        """Return the rows for the ``rejects`` dead-letter table, or None if the job has none."""
        return None

    def _store(self, changes: DataFrame, batch: str) -> None:
        """Apply one micro-batch to the stored tables."""
        self._result.upsert(changes, batch)

    def _table(self, name: str, schema: str, key: Sequence[str]) -> StoredTable:
        self._tables.append(
            StoredTable(self.spark, f"{self.folder}/{name}", schema, key)
        )
        return self._tables[-1]

    def _process_batch(self, changes: DataFrame, batch_id: int) -> None:
        # Spark commits a batch's state only if the batch is fully evaluated. Force evaluation even
        # for a replayed batch, which the tables would otherwise skip without reading.
        batch = str(batch_id)
        if not self.stores_changes_directly:
            # Materializing also moves the rows into the job's own session, where AQE is enabled.
            with scratch_scope(self.spark):
                self._store(materialize(changes, self.spark), batch)
        elif self._result.has_batch(batch):
            changes.write.format("noop").mode("overwrite").save()
        else:
            self._store(changes, batch)
