"""Backfill a streaming job from a static table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from linklex import files
from linklex.scratch import create_scratch_dir
from linklex.sizing import choose_partition_count
from linklex.streaming.base import StreamJob, read_file_stream

REPLAY_BATCHES = 3


def backfill(
    job: StreamJob, df: DataFrame, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Run a new job over all rows of ``df`` and return its result."""
    if files.exists(job.spark, job.checkpoints):
        raise FileExistsError(
            f"{job.folder} holds a job that has already read other input"
        )
    input_df = df.select(*StructType.fromDDL(job.input_schema).fieldNames())
    return job.run(
        replay_as_stream(input_df, num_batches),
        state_partitions=choose_partition_count(df),
    )


def replay_as_stream(df: DataFrame, num_batches: int = REPLAY_BATCHES) -> DataFrame:
    """Replay all rows of ``df`` unchanged as a file stream of about ``num_batches`` batches."""
    spark = df.sparkSession
    path = create_scratch_dir(spark, "replay").path
    rows_per_batch = math.ceil(df.count() / num_batches)
    df.write.option("maxRecordsPerFile", rows_per_batch).mode("append").parquet(path)
    file_count = sum(name.startswith("part-") for name in files.list_names(spark, path))
    files_per_batch = max(1, round(file_count / num_batches))
    return read_file_stream(
        spark, path, df.schema.toDDL(), files_per_batch=files_per_batch
    )
