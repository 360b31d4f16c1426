"""Top-N selection, ordering and numbering of count tables.

Every top-N keeps the largest ``(count, key)`` pairs, so ties go to the larger key and the result
does not depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from linklex.operators.split_window import SUM, SplitWindow
from linklex.scratch import materialize

DEFAULT_TOP_N = 10


def validate_top_n(n: int) -> None:
    """Raise ``ValueError`` if ``n`` is negative."""
    if n < 0:
        raise ValueError(f"N must not be negative, got {n}")


def take_largest(counts: DataFrame, key: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``n`` largest rows by ``(cnt, key)``. Each task emits only its local top ``n``."""
    validate_top_n(n)
    return counts.orderBy(desc("cnt"), desc(key)).limit(n)


def top_n(counts: DataFrame, key: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``n`` largest rows as ``key, cnt, pos``, ascending (most frequent last)."""
    ascending = sort_array(collect_list(struct("cnt", key)))
    return (
        take_largest(counts, key, n)
        .agg(ascending.alias("top"))
        .select(posexplode("top").alias("pos", "entry"))
        .select(f"entry.{key}", "entry.cnt", col("pos").cast("bigint"))
    )


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str | Column],
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return each group's ``n`` largest rows by ``order_by``, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so even a huge group shuffles at most ``n`` rows
    from each task (for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    validate_top_n(n)
    rank_window = Window.partitionBy(*group).orderBy(*map(desc, order_by))
    return (
        df.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= n)
        .withColumn("place", col("place").cast("bigint"))
    )


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str | Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive 0-based row numbers within each group, or across the whole table."""
    if group:
        return sum_preceding(df, output_col, lit(1), order_by, group)
    # Ids are consecutive within each sorted partition, so a per-partition offset makes them global.
    id_cols = {
        "_partition": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    with_ids = materialize(df.orderBy(*order_by).withColumns(id_cols))
    partition_stats = (
        with_ids.groupBy("_partition").agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (max(partition_stats, default=[0])[0] + 1)
    preceding_rows = 0
    for partition, first_id, row_count in sorted(partition_stats):
        offsets[partition] = preceding_rows - first_id
        preceding_rows += row_count
    offset = lit(offsets)[col("_partition")]
    return with_ids.withColumn(output_col, col(output_col) + offset).drop("_partition")


def sum_preceding(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str | Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``: the exclusive prefix sum of ``value`` per group, 0 for the first row."""
    window = SplitWindow(order_by, group)
    return window.finish(
        window.fold_preceding(window.split(df), SUM, **{output_col: value})
    )


def sorted_counts(counts: DataFrame, key: str) -> DataFrame:
    """Add ``pos`` to a count table: the 0-based index of each key in sorted order."""
    return number_rows(counts, "pos", [key])


def count_histogram(
    df: DataFrame, value_col: str = "cnt", group: Sequence[str] = ()
) -> DataFrame:
    """Count the rows equal to (``size``) and less than (``below``) each value of ``value_col``.

    Counts that sum to T have at most about sqrt(2T) distinct values. The histogram is therefore
    much smaller than its input, yet gives exact ranks, medians and quantiles.
    """
    frequencies = df.groupBy(*group, value_col).agg(count("*").alias("size"))
    return sum_preceding(frequencies, "below", col("size"), [value_col], group)
