"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage of a long plan, and tells Spark its true
size, so that the choice between a broadcast and a shuffle rests on a measurement.
"""

from __future__ import annotations

import re
import tempfile
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from linklex.files import ManagedFolder
from linklex.session import temporary_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"

# The driver can comfortably broadcast hundreds of tables of this on-disk size.
SMALL_BROADCAST_BYTES = 2**18

_application_dirs: dict[tuple[str, str], ManagedFolder] = {}
_scope_dir: ContextVar[ManagedFolder | None] = ContextVar("scope_folder", default=None)

# Threads share session settings, so the last to exit ``_override_setting`` restores the old value.
_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_overrides: dict[tuple[SparkSession, str], ExitStack] = {}


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_dir(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create a unique scratch directory that no other job or run uses.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    parent_dir = _scope_dir.get() or _get_application_dir(spark)
    return ManagedFolder(spark, parent_dir.path, prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created within the context on exit.

    Use this in long-running applications to wrap work whose results are persisted elsewhere.
    """
    scope_dir = create_scratch_dir(spark, "scope")
    token = _scope_dir.set(scope_dir)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        scope_dir.discard()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files as soon as each action within the context completes.

    Otherwise they remain until garbage collection and accumulate on disk across iterations.
    """
    return _override_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


def limit_broadcast_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the auto-broadcast join threshold at ``SMALL_BROADCAST_BYTES`` within the context.

    Spark's default suits a single join, but every broadcast passes through the driver at many
    times its on-disk size, and iterative jobs run several broadcasts per iteration.
    """
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return _override_setting(
        spark, BROADCAST_SETTING, str(min(threshold, SMALL_BROADCAST_BYTES))
    )


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using the ``spark`` session if given."""
    spark = spark or df.sparkSession
    return _write_and_scan(df, create_scratch_dir(spark, "table"), spark)


class IterationCheckpointer:
    """Checkpoint the state of an iterative algorithm, keeping only the latest state on disk.

    Checkpoints belong to the scratch scope active at construction, so an iteration can open its own.
    """

    def __init__(self) -> None:
        self._scope = _scope_dir.get()
        self._folder: ManagedFolder | None = None

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize the next state. The previous checkpoint is deleted and becomes unreadable."""
        spark = df.sparkSession
        parent_dir = self._scope or _get_application_dir(spark)
        previous_dir, self._folder = self._folder, ManagedFolder(
            spark, parent_dir.path, "state"
        )
        checkpoint_df = _write_and_scan(df, self._folder, spark)
        if previous_dir is not None:
            previous_dir.discard()
        return checkpoint_df

    def save_and_count(self, df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
        """Like ``save``, but also count the rows matching ``condition`` during the write."""
        observation = Observation()
        checkpoint_df = self.save(
            df.observe(observation, count_if(condition).alias("rows"))
        )
        return checkpoint_df, observation.get["rows"]


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    key = spark, name
    with _settings_lock:
        if not _setting_ref_counts[key]:
            stack = _setting_overrides[key] = ExitStack()
            stack.enter_context(temporary_settings(spark, {name: value}))
        _setting_ref_counts[key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts[key] -= 1
            if not _setting_ref_counts[key]:
                del _setting_ref_counts[key]
                _setting_overrides.pop(key).close()


def _get_application_dir(spark: SparkSession) -> ManagedFolder:
    root = get_shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_dirs:
        app_dir = ManagedFolder(spark, root, "linklex")
        app_dir.discard_on_exit()
        _application_dirs[cache_key] = app_dir
    return _application_dirs[cache_key]


def _write_and_scan(
    df: DataFrame, output_dir: ManagedFolder, spark: SparkSession
) -> DataFrame:
    df.write.mode("append").parquet(output_dir.path)
    return spark.read.schema(df.schema).parquet(output_dir.path)
