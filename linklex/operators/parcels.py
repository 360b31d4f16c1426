"""Shuffle large numbers of small rows as compressed Arrow batches and process them per bucket.

Each task groups its rows by bucket and compresses them in columnar form, which takes far fewer bytes
than a row-based shuffle. The bucket count is chosen so that each bucket fits in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from linklex.shipping import distribute_library

BUCKET_COLUMN = "bucket"

# In uncompressed bytes: the target bucket size, and how much a task buffers before serializing.
BUCKET_BYTES = 96 * 2**20
MAX_BUFFER_BYTES = 48 * 2**20

Transform = Callable[[pa.Table], pa.Table]


def estimate_bucket_count(spark: SparkSession, total_bytes: int) -> int:
    """Return a bucket count for ``total_bytes``, as a multiple of the core count to balance load."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(total_bytes / BUCKET_BYTES / cores))


def apply_in_buckets(
    df: DataFrame,
    key: Column,
    num_buckets: int,
    func: Transform,
    schema: str,
    combine: Transform = lambda table: table,
) -> DataFrame:
    """Hash-partition ``df`` by ``key`` and apply ``func`` to each non-empty bucket.

    The input must have no hot keys, unless ``combine`` reduces their rows before the shuffle.
    ``combine`` must preserve the ``BUCKET_COLUMN`` column.
    """
    distribute_library()

    def serialize_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(combine, _buffer_batches(batches)):
            buckets, table = (
                table[BUCKET_COLUMN].to_numpy(),
                table.drop_columns(BUCKET_COLUMN).combine_chunks(),
            )
            order = np.argsort(buckets, kind="stable")
            offsets = np.flatnonzero(np.diff(buckets[order], prepend=-1))
            payloads = [
                _serialize_compressed(table.take(indices))
                for indices in np.split(order, offsets[1:])
            ]
            yield pa.record_batch(
                {BUCKET_COLUMN: buckets[order[offsets]], "parcel": payloads}
            )

    def process_bucket(payloads: pa.Table) -> pa.Table:
        streams = (
            pa.ipc.open_stream(payload.as_py()) for payload in payloads["parcel"]
        )
        return func(
            pa.concat_tables(stream.read_all() for stream in streams).combine_chunks()
        )

    bucketed = df.withColumn(
        BUCKET_COLUMN, pmod(xxhash64(key), lit(num_buckets)).cast("int")
    )
    serialized = bucketed.mapInArrow(
        serialize_buckets, f"{BUCKET_COLUMN} INT, parcel BINARY"
    )
    return (
        serialized.repartitionById(num_buckets, BUCKET_COLUMN)
        .groupBy(BUCKET_COLUMN)
        .applyInArrow(process_bucket, schema)
    )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= MAX_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_compressed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()
