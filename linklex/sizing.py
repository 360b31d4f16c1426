"""Choose partition counts from data size estimates, without running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Default maximum size of a Parquet row group. Each row group is read by a single task.
_ROW_GROUP_BYTES = 128 * 2**20

# Minimum and target input size per task, in compressed bytes.
_MIN_TASK_BYTES = 2**18
_TARGET_TASK_BYTES = 2 * 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is based on input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_input_bytes(df: DataFrame) -> int:
    """Return the total input file size of ``df``. Unlike an estimate, joins do not inflate it."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaf_nodes = (leaves.apply(i) for i in range(leaves.size()))
    scans = (node for node in leaf_nodes if node.nodeName() == "LogicalRelation")
    return sum(scan.relation().sizeInBytes() for scan in scans)


def choose_partition_count(df: DataFrame) -> int:
    """Choose the partition count for a shuffle of ``df`` that AQE is not allowed to coalesce.

    Uses the session's shuffle partition count, reduced for small data but not below one per core.
    """
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _TARGET_TASK_BYTES,
    )
    return min(get_shuffle_partitions(spark), target_partitions)


def repartition_if_few_row_groups(df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan that may have far fewer row groups than there are cores.

    Tokenizing text costs much more than shuffling it. Large scans are returned unchanged.
    """
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    has_few_row_groups = (
        size_bytes < _ROW_GROUP_BYTES * num_partitions / 4
        and len(df.inputFiles()) <= num_partitions / 4
    )
    return df.repartition(num_partitions) if has_few_row_groups else df
