"""Test that block-partitioned graph iterations match plain sums and clean up shuffle files."""

from pathlib import Path
from random import Random

from pyspark.sql.functions import col
from linklex.scratch import SHUFFLE_CLEANUP_SETTING, materialize, eager_shuffle_cleanup
from tests.support import rows


def test_shuffle_files_are_deleted_after_materialization(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with eager_shuffle_cleanup(spark):
        with eager_shuffle_cleanup(spark):
            repartitioned_df = spark.range(1000).repartition(4, col("id") % 7)
        materialized_df = materialize(repartitioned_df)
    assert len(materialized_df.collect()) == 1000
    assert list_shuffle_files() <= files_before
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
