"""All-pairs comparison of two tables within each group, in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from linklex.scratch import materialize
from linklex.shipping import distribute_library

_BLOCK_COLUMNS = ("_left_block", "_right_block")
_COLUMNS_PER_PRODUCT = 4096


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    group: Sequence[str],
    row_weights: tuple[Column, Column],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to tiles that cover each left-right row pair in a ``group`` exactly once.

    ``row_weights`` are the fractions of a block that a left and a right row occupy. A side of a
    group that exceeds one block is hash-partitioned into several, and each pair of blocks is a tile.
    So no task holds a whole hot group, and pairs exist only as cells of a tile's matrices.
    ``compare`` is never called with an empty side. Both tables are read twice.
    """
    distribute_library()
    # Align the key types, because cogroup partitions by a hash that depends on the type.
    right = right.withColumns(
        {name: col(name).cast(left.schema[name].dataType) for name in group}
    )
    weights = left.select(
        *group, row_weights[0].alias("left"), lit(0.0).alias("right")
    ).union(right.select(*group, lit(0.0), row_weights[1]))
    block_counts = array(*(ceil(F.sum(side)) for side in ("left", "right")))
    # Keep only the groups that need splitting. Spark picks the join strategy from their actual size.
    hot_groups = (
        weights.groupBy(*group)
        .agg(block_counts.alias("_blocks"))
        .filter(array_max("_blocks") > 1)
    )
    hot_groups = materialize(hot_groups)

    def group_by_tile(df: DataFrame, side: int) -> DataFrame:
        own_blocks, other_blocks = (
            greatest(col("_blocks")[i], lit(1)) for i in (side, 1 - side)
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from one table.
        return (
            df.toDF(*df.columns)
            .join(hot_groups, list(group), "left")
            .withColumn(_BLOCK_COLUMNS[side], pmod(xxhash64(*df.columns), own_blocks))
            .withColumn(
                _BLOCK_COLUMNS[1 - side], explode(sequence(lit(0), other_blocks - 1))
            )
            .drop("_blocks")
            .groupBy(*group, *_BLOCK_COLUMNS)
        )

    def compare_tile(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        if not len(left_block) or not len(right_block):
            return pa.table({})
        return compare(left_block, right_block)

    return (
        group_by_tile(left, 0)
        .cogroup(group_by_tile(right, 1))
        .applyInArrow(compare_tile, schema)
    )


def intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the intersection size of each left set with each right set.

    Computed as the product of the two sides' indicator matrices over their shared elements.
    """
    left_elements = pc.unique(pc.list_flatten(left))
    shared = left_elements.filter(pc.is_in(left_elements, pc.list_flatten(right)))
    coordinates = [
        (
            pc.list_parent_indices(side.combine_chunks()).to_numpy(),
            pc.index_in(pc.list_flatten(side), shared).fill_null(-1).to_numpy(),
        )
        for side in (left, right)
    ]
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), _COLUMNS_PER_PRODUCT):
        width = min(_COLUMNS_PER_PRODUCT, len(shared) - start)
        matrices = []
        for height, (rows, columns) in zip(sizes.shape, coordinates):
            in_chunk = (columns >= start) & (columns < start + width)
            matrices.append(np.zeros((height, width), np.float32))
            matrices[-1][rows[in_chunk], columns[in_chunk] - start] = 1
        sizes += (matrices[0] @ matrices[1].T).astype(np.int64)
    return sizes
