"""Keyed Parquet tables that apply each batch of changes atomically and exactly once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, lit, struct, xxhash64
from pyspark.sql.types import StructType

from linklex import files
from linklex.sources.buckets import Observer, scan_bucketed, write_bucketed

# Once this many change sets accumulate, the next upsert compacts them into a new snapshot.
MAX_CHANGE_SETS = 16

# Commit markers are grouped in numbered directories, so a long-lived store never relists them all.
COMMITS_PER_FOLDER = 50

_SNAPSHOT = "snapshot"
_CHANGES = "changes"

# Batch name for the initial load. It covers only the first table, as the others derive from it.
_LOAD_NAME = "load of {count} rows with checksum {checksum}"

Tables = Mapping[str, DataFrame]


class TableSchema(NamedTuple):
    """The schema and primary key columns of a stored table. Keys are never null."""

    schema: str
    key: Sequence[str]


class _Commit(NamedTuple):
    folder: str
    batch: str


class Store:
    """Merge-on-read tables that are committed together.

    Each table is a snapshot plus change sets, and reads return the latest row for each key.

    An upsert writes only the changed rows. Each batch is written to its own directory and is
    committed by an empty marker file in ``commits`` that names the directory and the batch. An
    interruption at any point therefore leaves either all tables updated or none, and replaying a
    batch is idempotent. Concurrent writers are not supported.

    Large snapshots are bucketed by key. Batches never shuffle them, and a small batch reads only
    the buckets that contain its keys.
    """

    def __init__(
        self, spark: SparkSession, path: str, layouts: Mapping[str, TableSchema]
    ):
        self._spark = spark
        self._path = path
        self._layouts = layouts
        self._columns = {
            name: StructType.fromDDL(layout.schema).fieldNames()
            for name, layout in layouts.items()
        }
        self._known_commits: list[_Commit] = []
        self._written: list[files.ManagedFolder] = []

    def has_batch(self, batch: str) -> bool:
        """Return whether ``batch`` has been committed."""
        return any(commit.batch == batch for commit in self._commits())

    def read(self, table: str, keys: DataFrame | None = None) -> DataFrame:
        """Return a table's current rows, optionally filtered to ``keys``.

        ``keys`` should be materialized: it is read more than once, and is broadcast if Spark
        knows it is small.
        """
        return self._merge(table, _get_active_dirs(self._commits()), keys)

    def report(self, batch: str) -> DataFrame:
        """Return the report committed with ``batch``."""
        (folder,) = (
            commit.folder for commit in self._commits() if commit.batch == batch
        )
        return self._spark.read.parquet(f"{self._path}/reports/{folder}")

    def dead_folders(self) -> list[str]:
        """List obsolete directories that no reader needs. A run deletes only those it wrote."""
        commits = self._commits()
        retained_dirs = {*_get_active_dirs(commits), *_get_active_dirs(commits[:-1])}
        candidates = set(files.list_names(self._spark, self._path)) - retained_dirs
        return sorted(
            f"{self._path}/{n}"
            for n in candidates
            if n.startswith((_SNAPSHOT, _CHANGES))
        )

    def load(self, tables: Tables) -> None:
        """Run the initial load. Reloading the same rows is a no-op; different rows are rejected."""
        first_table, columns = next(iter(self._columns.items()))
        if commits := self._commits():
            input_metrics = (
                tables[first_table].agg(*_checksum_aggregates(columns)).first()
            )
            if commits[0].batch != _LOAD_NAME.format_map(input_metrics):
                raise FileExistsError(
                    f"{self._path} holds a store that began with other rows"
                )
            return
        observation = Observation()
        observers = {
            first_table: lambda rows: rows.observe(
                observation, *_checksum_aggregates(columns)
            )
        }
        folder = self._write_snapshot(tables, observers)
        self._commit(folder, _LOAD_NAME.format_map(observation.get))

    def replace(self, tables: Tables, batch: str) -> None:
        """Overwrite all tables, unless ``batch`` is already committed."""
        if not self.has_batch(batch):
            self._commit(self._write_snapshot(tables), batch)

    def upsert(
        self,
        tables: Tables,
        batch: str,
        deletes: Tables | None = None,
        report: DataFrame | None = None,
    ) -> None:
        """Upsert into every table and apply ``deletes``, unless ``batch`` is already committed.

        Input rows must be unique by key. An upsert takes precedence over a delete of the same key.
        """
        if self.has_batch(batch):
            return
        prior_commits = self._commits()
        folder = self._new_folder(_CHANGES)
        for name, layout in self._layouts.items():
            changes = tables[name].select(
                *self._columns[name], lit(True).alias("_live")
            )
            if deletes and name in deletes:
                tombstones = deletes[name].select(
                    *layout.key, lit(False).alias("_live")
                )
                changes = changes.unionByName(tombstones, allowMissingColumns=True)
            versioned_df = changes.withColumn("_version", lit(len(prior_commits)))
            versioned_df.write.parquet(f"{folder.path}/{name}")
        active_dirs = [*_get_active_dirs(prior_commits), folder.name]
        if len(active_dirs) > MAX_CHANGE_SETS:
            folder = self._write_snapshot(
                {name: self._merge(name, active_dirs) for name in tables}
            )
        if report is not None:
            report.write.parquet(f"{self._path}/reports/{folder.name}")
        self._commit(folder, batch)

    def _merge(
        self, table: str, folders: Sequence[str], keys: DataFrame | None = None
    ) -> DataFrame:
        schema = self._layouts[table].schema
        key = list(self._layouts[table].key)
        paths = [f"{self._path}/{name}/{table}" for name in folders]

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows
                if keys is None
                else rows.join(keys, key, "left_semi").select(*rows.columns)
            )

        if has_snapshot := any(name.startswith(_SNAPSHOT) for name in folders):
            snapshot = filter_by_keys(
                scan_bucketed(self._spark, paths.pop(0), schema, key, keys)
            )
        else:
            snapshot = self._spark.read.schema(schema).parquet()
        if not paths:
            return snapshot
        reader = self._spark.read.schema(f"{schema}, _live BOOLEAN, _version INT")
        changes = filter_by_keys(reader.parquet(*paths))
        value_columns = [name for name in snapshot.columns if name not in key]
        latest_df = (
            changes.groupBy(*key)
            .agg(F.max(struct("_version", "_live", *value_columns)).alias("newest"))
            .select(*key, "newest.*")
            .filter("_live")
        )
        if has_snapshot:
            unchanged_df = snapshot.join(changes, key, "left_anti")
            latest_df = latest_df.unionByName(unchanged_df, allowMissingColumns=True)
        return latest_df.select(*snapshot.columns)

    def _new_folder(self, kind: str) -> files.ManagedFolder:
        self._written.append(files.ManagedFolder(self._spark, self._path, kind))
        return self._written[-1]

    def _write_snapshot(
        self, tables: Tables, observers: Mapping[str, Observer] | None = None
    ) -> files.ManagedFolder:
        folder = self._new_folder(_SNAPSHOT)
        for name, layout in self._layouts.items():
            rows = tables[name].select(*self._columns[name])
            write_bucketed(
                rows, f"{folder.path}/{name}", layout.key, (observers or {}).get(name)
            )
        return folder

    def _commits(self) -> list[_Commit]:
        """Return all commits, oldest first, reading only the markers added since the last call."""
        commits = list(self._known_commits)
        while True:
            segment, offset = divmod(len(commits), COMMITS_PER_FOLDER)
            markers = files.list_names(self._spark, f"{self._path}/commits/{segment}")
            marker_fields = (marker.split(".", 2) for marker in markers[offset:])
            commits += [
                _Commit(folder, unquote(batch)) for _, folder, batch in marker_fields
            ]
            if len(markers) < COMMITS_PER_FOLDER:
                self._known_commits = commits
                return commits

    def _commit(self, folder: files.ManagedFolder, batch: str) -> None:
        prior_commits = self._commits()
        marker = f"{len(prior_commits):010d}.{folder.name}.{quote(batch, safe='')}"
        segment = len(prior_commits) // COMMITS_PER_FOLDER
        files.create_marker(self._spark, f"{self._path}/commits/{segment}/{marker}")
        # Retain the previous version for in-flight queries.
        retained_dirs = {folder.name, *_get_active_dirs(prior_commits)}
        for obsolete_dir in [
            written_dir
            for written_dir in self._written
            if written_dir.name not in retained_dirs
        ]:
            obsolete_dir.discard()
            self._written.remove(obsolete_dir)


class StoredTable:
    """A single-table wrapper around ``Store``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.store = Store(spark, path, {"rows": TableSchema(schema, key)})

    def has_batch(self, batch: str) -> bool:
        """Return whether ``batch`` has been committed."""
        return self.store.has_batch(batch)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to ``keys``. Empty until the first write."""
        return self.store.read("rows", keys)

    def replace(self, rows: DataFrame, batch: str) -> None:
        """Overwrite the table with ``rows``, unless ``batch`` is already committed."""
        self.store.replace({"rows": rows}, batch)

    def upsert(
        self, rows: DataFrame, batch: str, deletes: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``deletes``, unless ``batch`` is committed."""
        self.store.upsert(
            {"rows": rows}, batch, None if deletes is None else {"rows": deletes}
        )


def _checksum_aggregates(columns: Sequence[str]) -> list[Column]:
    return [count("*").alias("count"), bit_xor(xxhash64(*columns)).alias("checksum")]


def _get_active_dirs(commits: Sequence[_Commit]) -> list[str]:
    """Return the directories of the latest snapshot and all later change sets, oldest first."""
    folders = [commit.folder for commit in commits]
    snapshot_indices = [
        index for index, name in enumerate(folders) if name.startswith(_SNAPSHOT)
    ]
    return folders[max(snapshot_indices, default=0) :]
