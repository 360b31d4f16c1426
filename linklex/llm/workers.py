"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from linklex.shipping import distribute_library

# Bounds worker memory, since intermediate arrays are about twenty times the size of the input text.
SLICE_BYTES = 2 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def map_texts(
    text_col: str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to slices of whole texts as an Arrow UDF. Nulls are passed as ``""``."""
    prepare_session()

    @arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                yield func(texts[row_slice].fill_null(""))
            # Workers are reused and would otherwise retain their peak memory in later stages.
            pa.default_memory_pool().release_unused()

    return text_udf(sanitize_utf8(text_col))


def sanitize_utf8(text_col: str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD so that Python can decode the column."""
    return make_valid_utf8(col(text_col).cast("string"))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with this library available on the workers."""
    prepare_session()
    return df.mapInArrow(func, schema)


def rows_to_batches(
    rows: Iterator[tuple], row_type: pa.StructType, batch_size: int
) -> Batches:
    """Group an iterator of rows into record batches of at most ``batch_size`` rows."""
    while chunk := list(islice(rows, batch_size)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``SLICE_BYTES``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values, lengths) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric lists to a float64 matrix."""
    return pc.list_flatten(lists).to_numpy().astype(np.float64).reshape(len(lists), -1)


def prepare_session() -> None:
    """Distribute the library and set a small Arrow batch size unless one is already configured.

    Both the JVM and the Python worker hold several copies of a batch, all off-heap.
    """
    distribute_library()
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)
