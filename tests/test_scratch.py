"""Test the storage location and cleanup of intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from linklex import files, scratch
from linklex.concurrency import run_concurrently


def make_fake_session(master, conf):
    """Return a stub SparkSession, since no cluster is available in tests."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def get_input_dir(df):
    return Path(df.inputFiles()[0].removeprefix("file:")).parent


def test_shared_root_is_read_from_session_conf():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.get_shared_root(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(make_fake_session(master, {}))


def test_local_mode_defaults_to_local_directory():
    assert scratch.get_shared_root(make_fake_session("local[8]", {})).startswith(
        "file://"
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        (scoped_dir,) = run_concurrently(
            spark, lambda: get_input_dir(scratch.materialize(spark.range(3)))
        )
        assert scoped_dir.exists()
    assert not scoped_dir.exists()
    assert unscoped_df.count() == 3


def test_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df = checkpointer.save(spark.range(3))
    second_df = checkpointer.save(first_df.selectExpr("id + 1 AS id"))
    assert not get_input_dir(first_df).exists()
    assert sorted(row.id for row in second_df.collect()) == [1, 2, 3]


def test_rename_raises_if_target_directory_exists(spark, tmp_path):
    for name in ("source", "target"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        files.rename(spark, str(tmp_path / "source"), str(tmp_path / "target"))
